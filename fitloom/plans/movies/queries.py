"""Queries on `movie_ratings`. A valid row has both ids and a finite rating; rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.metrics import regression_metrics
from fitloom.operators.rating_factors import FactorModel
from fitloom.operators.recommenders import (
    NUM_RECOMMENDATIONS,
    RatingMatrix,
    precision_at_k,
    aggregate_ratings,
    filter_relevant_ratings,
    filter_valid_ratings,
)
from fitloom.operators.splits import TEST, TRAIN, leave_one_out_split
from fitloom.runtime import materialise
from fitloom.sources.reports import ReportWriter
from fitloom.sources.tables import load_table


def _load_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_valid_ratings(load_table(spark, sf_dir, "movie_ratings"))


def _load_mean_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return materialise(
        aggregate_ratings(_load_ratings(spark, sf_dir)).drop("rating_count")
    )


def user_movie_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean rating for each observed user-movie pair; `seen` is true if the mean is above 0."""
    return aggregate_ratings(_load_ratings(spark, sf_dir)).withColumn(
        "seen", F.col("rating") > 0
    )


def ratings_leave_one_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all valid ratings, marking one random row as test for each user with at least five ratings."""
    train_df, test_df = leave_one_out_split(
        _load_ratings(spark, sf_dir), "user_id", ["movie_id", "rated_at"]
    )
    return train_df.withColumn("split", F.lit(TRAIN)).unionByName(
        test_df.withColumn("split", F.lit(TEST))
    )


def recommend_user_based(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten unseen movies per user, based on the ratings of the 25 most similar users."""
    return RatingMatrix(_load_ratings(spark, sf_dir)).user_based()


def recommend_item_based(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten unseen movies per user, based on similarity to the movies the user has rated."""
    return RatingMatrix(_load_ratings(spark, sf_dir)).item_based()


def recommend_svd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten unseen movies per user, based on a rank-20 SVD reconstruction of the rating matrix."""
    return RatingMatrix(_load_ratings(spark, sf_dir)).low_rank()
