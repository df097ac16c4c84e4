"""Rating prediction by matrix factorisation on observed ratings only (Koren, Bell and Volinsky, 2009).

    prediction = movie bias + user bias + user factors . movie factors

The biases are regularised means, and MLlib's alternating least squares (ALS) fits the factors to the residuals.
"""

import math
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.errors import TooLargeError
from fitloom.functions.randomness import SEED
from fitloom.operators.joins import lookup_join
from fitloom.operators.ranking import with_ordered_rank
from fitloom.operators.recommenders import aggregate_ratings
from fitloom.runtime import materialise

RANK, ITERATIONS, PENALTY = 20, 10, 0.1
# Pseudo-count: each bias is shrunk toward the mean as if it had this many additional average ratings.
SHRINKAGE = 5
BLOCK_CELLS, FEWEST_BLOCKS = 2_000_000, 4
# Each iteration shuffles a user's factors to every block containing a movie they rated, so movie blocks are this many times larger.
MOVIE_BLOCK_FACTOR = 10


def _compute_biases(interactions: DataFrame, side: str) -> DataFrame:
    """Return the bias (`offset`), `mean` rating and index (`number`) of each user or movie.

    The index is needed because MLlib does not support 64-bit ids.
    """
    bias = (F.sum("rest") / (F.count("*") + SHRINKAGE)).alias("offset")
    biases = materialise(
        interactions.groupBy(side).agg(bias, F.avg("rating").alias("mean"))
    )
    if biases.count() >= 2**31:
        raise TooLargeError(f"Found more values of {side} than MLlib can number.")
    return materialise(
        with_ordered_rank(biases, [], [side], "number").drop("number_total")
    )


def _subtract_biases(
    interactions: DataFrame, biases: DataFrame, side: str
) -> DataFrame:
    joined = lookup_join(interactions, biases.drop("mean"), [side]).withColumnRenamed(
        "number", f"{side}_number"
    )
    return materialise(
        joined.withColumn("rest", F.col("rest") - F.col("offset")).drop("offset")
    )


@dataclass(frozen=True)
class FactorModel:
    """User and movie biases (`offset`) and latent `factors`, plus each movie's `mean` rating and the global mean."""

    users: DataFrame
    movies: DataFrame
    mean: float

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        rank: int = RANK,
        penalty: float = PENALTY,
        seed: int = SEED,
    ) -> "FactorModel":
        """Fit the model on the mean rating of each observed (user, movie) pair."""
        interactions = materialise(aggregate_ratings(ratings).drop("rating_count"))
        count, global_mean = interactions.agg(
            F.count("*"), F.coalesce(F.avg("rating"), F.lit(0.0))
        ).first()
        interactions = interactions.withColumn("rest", F.col("rating") - global_mean)
        movies = _compute_biases(interactions, "movie_id")
        interactions = _subtract_biases(interactions, movies, "movie_id")
        users = _compute_biases(interactions, "user_id")

        column_params = {
            "userCol": "user_id_number",
            "itemCol": "movie_id_number",
            "ratingCol": "rest",
        }
        als = ALS(
            rank=rank, maxIter=ITERATIONS, regParam=penalty, seed=seed, **column_params
        )
        als.setNumUserBlocks(max(math.ceil(count / BLOCK_CELLS), FEWEST_BLOCKS))
        als.setNumItemBlocks(
            max(math.ceil(count / BLOCK_CELLS / MOVIE_BLOCK_FACTOR), FEWEST_BLOCKS)
        )
        factor_dfs = [users.select("number", F.array())] * 2
        if count:
            als_model = als.fit(_subtract_biases(interactions, users, "user_id"))
            factor_dfs = als_model.userFactors, als_model.itemFactors

        def with_factors(biases: DataFrame, factors: DataFrame) -> DataFrame:
            joined = biases.join(factors.toDF("number", "factors"), "number").drop(
                "number"
            )
            return materialise(
                joined.withColumn("factors", F.col("factors").cast("array<double>"))
            )

        movies = movies.withColumn("offset", F.col("offset") + global_mean)
        return cls(
            *map(with_factors, (users.drop("mean"), movies), factor_dfs), global_mean
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `baseline` (the movie's mean rating) and `prediction`. Both default to the global mean for unknown movies."""
        movies = self.movies.withColumnsRenamed(
            {"offset": "_offset", "factors": "_factors", "mean": "_mean"}
        )
        users = self.users.withColumnsRenamed(
            {"offset": "_own_offset", "factors": "_own_factors"}
        )
        joined = lookup_join(
            lookup_join(pairs, movies, ["movie_id"], "left"), users, ["user_id"], "left"
        )
        products = F.zip_with(
            "_own_factors",
            "_factors",
            lambda user_factor, movie_factor: user_factor * movie_factor,
        )
        user_adjustment = F.coalesce(
            F.aggregate(products, F.col("_own_offset"), lambda acc, x: acc + x),
            F.lit(0.0),
        )
        baseline, prediction = (
            F.coalesce(value, F.lit(self.mean))
            for value in ("_mean", F.col("_offset") + user_adjustment)
        )
        return joined.select(
            *pairs.columns, baseline.alias("baseline"), prediction.alias("prediction")
        )
