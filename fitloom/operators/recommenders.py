"""Three recommenders that each serve all users, or a table of chosen ones, in one plan.

All return rows of user_id, rank, movie_id and score, and never a movie that the user has seen,
which means a positive cell. Equal scores favour the smaller movie_id.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import (
    top_k_per_row,
    flatten_list_column,
    list_lengths,
    to_single_row_list,
    slices,
    to_matrix,
)
from fitloom.functions.parsing import finite_or_null
from fitloom.functions.scores import rounded_sort_key
from fitloom.functions.sparse import iter_join_indices
from fitloom.operators.cleaning import union_with_source
from fitloom.operators.factorisation import movie_factors, project
from fitloom.operators.item_scores import reduce_item_scores
from fitloom.operators.joins import lookup_join
from fitloom.operators.ranking import top_k
from fitloom.operators.similarity import exact_neighbours
from fitloom.operators.tiles import Blocks, Pairing, Tile, reduce_tiles
from fitloom.runtime import repartition_round_robin, materialise, task_count

NUM_RECOMMENDATIONS = 10
SVD_RANK = 20
MIN_RELEVANT_RATING = 4
# The largest catalogue whose movie-by-movie matrix is broadcast: 128 MiB.
MAX_BROADCAST_MOVIES = 4096
USERS_PER_BLOCK = 512
MOVIES_PER_BLOCK = 2048
BLOCKS_PER_TASK = 200
# The products of the movies are made and summed in stripes of so many movies.
MOVIES_PER_STRIPE = 64

_USER_BASED_DECIMALS, _DECIMALS = 9, 6
_CANDIDATE_SCHEMA = "user_id long, movie_id long, score double"


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """The rating events with both ids and a finite rating; repeats stay."""
    return ratings.where(is_valid_rating())


def is_valid_rating() -> Column:
    """The condition of `usable_ratings`."""
    return (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & finite_or_null(F.col("rating")).isNotNull()
    )


def aggregate_ratings(ratings: DataFrame, *more: Column) -> DataFrame:
    """One row per user and movie: the mean `rating`, its rating_count and any further aggregates."""
    return ratings.groupBy("user_id", "movie_id").agg(
        F.avg("rating").alias("rating"), F.count("*").alias("rating_count"), *more
    )


def _rank_candidates(candidates: DataFrame, k: int, decimals: int) -> DataFrame:
    order = [rounded_sort_key(F.col("score"), decimals).desc(), "movie_id"]
    return top_k(candidates, ["user_id"], order, k).select(
        "user_id", "rank", "movie_id", "score"
    )


def _top_k_candidates(
    users: np.ndarray, movies: np.ndarray, scores: np.ndarray, k: int, decimals: int
) -> dict:
    rows, columns, _ = top_k_per_row(scores, k, decimals)
    return {
        "user_id": users[rows],
        "movie_id": movies[columns],
        "score": scores[rows, columns],
    }


def _neighbourhood_means(
    deliveries: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Users, movies and their scores, from one row per neighbour with its users and its ratings."""
    user_slots, users = pd.factorize(
        flatten_list_column(deliveries["users"]), sort=True
    )
    movie_slots, movies = pd.factorize(
        flatten_list_column(deliveries["movies"]), sort=True
    )
    weights = flatten_list_column(deliveries["weights"])
    ratings = flatten_list_column(deliveries["ratings"])
    senders = np.repeat(np.arange(len(deliveries)), list_lengths(deliveries["users"]))
    # A user's own ratings count with a weight of minus infinity, which rules those movies out.
    weights = np.where(
        users[user_slots] == deliveries["neighbour_id"].to_numpy()[senders],
        -np.inf,
        weights,
    )

    weighted, support = np.zeros((2, len(users) * len(movies)))
    for links, offers in iter_join_indices(senders, list_lengths(deliveries["movies"])):
        cells = user_slots[links] * len(movies) + movie_slots[offers]
        np.add.at(support, cells, weights[links])
        np.add.at(weighted, cells, weights[links] * ratings[offers])
    scores = np.divide(
        weighted, support, out=np.full_like(weighted, -np.inf), where=support > 0
    )
    return users, movies, scores.reshape(len(users), -1)


def _to_matrix_entries(
    frame: DataFrame, row: str, column: str, value: Column | str, flag: bool
) -> DataFrame:
    return frame.select(row, F.col(column).cast("long"), value, F.lit(flag)).toDF(
        "row", "column", "value", "flag"
    )


def _build_user_profiles(cells: DataFrame, users: int) -> DataFrame:
    """The `movies` and `ratings` of each of so many users."""
    tasks = task_count(cells, math.ceil(users / USERS_PER_BLOCK), BLOCKS_PER_TASK)
    by_user = cells.repartition(tasks, "user_id").groupBy("user_id")
    return by_user.agg(
        F.collect_list("movie_id").alias("movies"),
        F.collect_list("rating").alias("ratings"),
    )


def _to_dense_ratings(profiles: pa.RecordBatch, catalogue: np.ndarray) -> np.ndarray:
    """A row for each of some `_profiles`, and a column for each movie of the sorted catalogue."""
    ratings = np.zeros((len(profiles), len(catalogue)))
    owners = np.repeat(np.arange(len(profiles)), list_lengths(profiles["movies"]))
    ratings[owners, catalogue.searchsorted(flatten_list_column(profiles["movies"]))] = (
        flatten_list_column(profiles["ratings"])
    )
    return ratings


class RatingMatrix:
    """The sparse user-by-movie matrix of mean ratings, and the recommenders on top of it.

    While the catalogue is small, the movie side of a model is broadcast and each user is scored in
    one step. Beyond BROADCAST_CATALOGUE movies the same results come from tiled products.
    With `requests`, a table with a user_id, only those users are scored; the models still use everyone.
    """

    def __init__(self, ratings: DataFrame, requests: DataFrame | None = None):
        self.cells = materialise(aggregate_ratings(ratings).drop("rating_count"))
        self.users, self.movies = self.cells.agg(
            F.count_distinct("user_id"), F.count_distinct("movie_id")
        ).first()
        self.served, self.served_users = self.cells, self.users
        if requests is not None:
            wanted = materialise(requests.select("user_id").distinct())
            self.served = materialise(
                lookup_join(self.cells, wanted, ["user_id"], "left_semi")
            )
            self.served_users = min(wanted.count(), self.users)
        self.seen = self.served.where(F.col("rating") > 0)

    def user_based(
        self, k: int = NUM_RECOMMENDATIONS, neighbours: DataFrame | None = None
    ) -> DataFrame:
        """Score a movie by the similarity-weighted mean rating of the neighbours who have seen it.

        `neighbours` defaults to the exact ones. A neighbour's ratings travel once to each block of
        users who need them, so someone who is everyone's neighbour causes no hot spot.
        """
        if neighbours is None:
            neighbours = exact_neighbours(
                self.cells, asking=None if self.served is self.cells else self.served
            )
        elif self.served is not self.cells:
            neighbours = neighbours.join(
                self.served.select("user_id").distinct(), "user_id", "left_semi"
            )
        groups = max(math.ceil(self.served_users / USERS_PER_BLOCK), 1)
        shelves = max(math.ceil(self.movies / MOVIES_PER_BLOCK), 1)
        # A link to themselves brings along what users have seen.
        own = self.seen.select("user_id", "user_id", F.lit(0.0)).distinct()
        links = neighbours.select("user_id", "neighbour_id", "similarity").union(own)
        requests = links.groupBy(
            "neighbour_id", F.pmod(F.xxhash64("user_id"), F.lit(groups)).alias("group")
        ).agg(
            F.collect_list("user_id").alias("users"),
            F.collect_list("similarity").alias("weights"),
        )
        shelf = F.pmod(F.xxhash64("movie_id"), F.lit(shelves)).alias("shelf")
        offers = (
            self.cells.where(F.col("rating") > 0)
            .groupBy(F.col("user_id").alias("neighbour_id"), shelf)
            .agg(
                F.collect_list("movie_id").alias("movies"),
                F.collect_list("rating").alias("ratings"),
            )
        )

        def score(deliveries: pa.Table) -> pa.Table:
            return pa.table(
                _top_k_candidates(
                    *_neighbourhood_means(deliveries), k, _USER_BASED_DECIMALS
                )
            )

        delivered = lookup_join(
            materialise(requests), materialise(offers), ["neighbour_id"]
        )
        numbered = delivered.withColumn(
            "block", F.col("group") * shelves + F.col("shelf")
        )
        blocks = repartition_round_robin(
            numbered, "block", groups * shelves, BLOCKS_PER_TASK
        ).groupBy("block")
        return _rank_candidates(
            blocks.applyInArrow(score, _CANDIDATE_SCHEMA), k, _USER_BASED_DECIMALS
        )

    def item_based(self, k: int = NUM_RECOMMENDATIONS) -> DataFrame:
        """Score a movie by the sum of rating times positive similarity over all seen movies."""
        if self.movies > MAX_BROADCAST_MOVIES:
            best = partial(_top_k_candidates, k=k, decimals=_DECIMALS)
            candidates = reduce_item_scores(
                self.cells, self.seen, self.served_users, best, _CANDIDATE_SCHEMA
            )
            return _rank_candidates(candidates, k, _DECIMALS)

        norms = np.sqrt(np.diag(self._gram))
        cosines = np.divide(
            self._gram,
            np.outer(norms, norms),
            out=np.zeros_like(self._gram),
            where=self._gram > 0,
        )
        return self._broadcast(
            cosines, lambda ratings, model: np.maximum(ratings, 0) @ model, k, floor=0.0
        )

    def low_rank(self, k: int = NUM_RECOMMENDATIONS, rank: int = SVD_RANK) -> DataFrame:
        """Score a movie by the truncated SVD of the matrix, absent cells being 0 (Cremonesi et al., 2010)."""
        rank = max(2, min(rank, self.users - 1, self.movies - 1))
        if self.movies > MAX_BROADCAST_MOVIES:
            movies = movie_factors(self.cells, rank)
            users = materialise(
                project(self.served, movies, "movie_id", "user_id", rank)
            )
            sides = [
                _to_matrix_entries(
                    factors.select(owner, F.posexplode("vector")),
                    owner,
                    "pos",
                    "col",
                    False,
                )
                for factors, owner in ((users, "user_id"), (movies, "movie_id"))
            ]
            return self._tiled(*sides, k)

        leading = np.ascontiguousarray(
            np.linalg.eigh(self._gram).eigenvectors[:, -rank:]
        )
        return self._broadcast(
            leading, lambda ratings, model: ratings @ model @ model.T, k, floor=-np.inf
        )

    @cached_property
    def _catalogue(self) -> np.ndarray:
        return np.sort(
            self.cells.select("movie_id").distinct().toArrow()["movie_id"].to_numpy()
        )

    @cached_property
    def _gram(self) -> np.ndarray:
        """The dot products of all movies of a small catalogue.

        Users pass through a task a block at a time, so it holds one triangle of sums however many there are.
        """
        catalogue = self._catalogue
        starts = range(0, self.movies, MOVIES_PER_STRIPE)

        def multiply(batches):
            stripes = dict.fromkeys(starts, 0)
            for block in slices(batches, USERS_PER_BLOCK):
                ratings = _to_dense_ratings(block, catalogue)
                for start in starts:
                    stripes[start] += (
                        ratings[:, start : start + MOVIES_PER_STRIPE].T
                        @ ratings[:, start:]
                    )
            for start, dots in stripes.items():
                if np.any(dots):
                    yield pa.record_batch(
                        [[start], to_single_row_list(dots.ravel())], ["start", "dots"]
                    )

        def add(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            dots = sum(to_matrix(batch["dots"]).sum(axis=0) for batch in batches)
            yield pa.record_batch(
                [[key[0].as_py()], to_single_row_list(dots)], ["start", "dots"]
            )

        schema = "start long, dots array<double>"
        gram = np.zeros((self.movies, self.movies))
        partials = _build_user_profiles(self.cells, self.users).mapInArrow(
            multiply, schema
        )
        summed = partials.groupBy("start").applyInArrow(add, schema).toArrow()
        for start, dots in zip(summed["start"].to_pylist(), summed["dots"]):
            gram[start : start + MOVIES_PER_STRIPE, start:] = (
                dots.values.to_numpy().reshape(-1, self.movies - start)
            )
        return np.triu(gram) + np.triu(gram, 1).T

    def _broadcast(
        self, model: np.ndarray, predict: Callable, k: int, floor: float
    ) -> DataFrame:
        """Score whole user profiles against a movie-side model; only scores above `floor` count."""
        shared = self.cells.sparkSession.sparkContext.broadcast(
            (self._catalogue, model)
        )

        def recommend(batches):
            catalogue, weights = shared.value
            for block in slices(batches, USERS_PER_BLOCK):
                ratings = _to_dense_ratings(block, catalogue)
                scores = predict(ratings, weights)
                scores[(ratings > 0) | (scores <= floor)] = -np.inf
                rows, columns, ranks = top_k_per_row(scores, k, _DECIMALS)
                found = [
                    block["user_id"].take(rows),
                    ranks,
                    catalogue[columns],
                    scores[rows, columns],
                ]
                yield pa.record_batch(found, ["user_id", "rank", "movie_id", "score"])

        lists = _build_user_profiles(self.served, self.served_users)
        return lists.mapInArrow(
            recommend, "user_id long, rank int, movie_id long, score double"
        )

    def _tiled(self, users: DataFrame, movies: DataFrame, k: int) -> DataFrame:
        """The best products of user rows with movie rows.

        Users flag the movies they have seen and each movie flags itself, so the product of the
        flags marks exactly the seen pairs.
        """

        def best(tile: Tile) -> dict:
            tile.dots[tile.flags > 0] = -np.inf
            return _top_k_candidates(
                tile.left_ids, tile.right_ids, tile.dots, k, _DECIMALS
            )

        catalogue = self.cells.select("movie_id").distinct()
        left = Blocks.by_hash(
            users.union(
                _to_matrix_entries(self.seen, "user_id", "movie_id", F.lit(0.0), True)
            )
        )
        right = Blocks.by_hash(
            movies.union(
                _to_matrix_entries(catalogue, "movie_id", "movie_id", F.lit(0.0), True)
            )
        )
        return _rank_candidates(
            reduce_tiles(
                left, right, Pairing.ALL, partial(map, best), _CANDIDATE_SCHEMA
            ),
            k,
            _DECIMALS,
        )


def filter_relevant_ratings(held_out: DataFrame) -> DataFrame:
    """User and movie of the held-out ratings that a recommender should bring back."""
    return held_out.where(F.col("rating") >= MIN_RELEVANT_RATING).select(
        "user_id", "movie_id"
    )


def precision_at_k(
    held_out: DataFrame, lists: dict[str, DataFrame], k: int
) -> DataFrame:
    """Per user whose one held-out rating is relevant: hits divided by k, for each named recommender."""
    relevant = filter_relevant_ratings(held_out)
    hits = relevant.join(
        union_with_source(lists, "model"), ["user_id", "movie_id"], "left"
    ).groupBy("user_id", "movie_id")
    precisions = [
        (F.count_if(F.col("model") == name) / k).alias(f"{name}_precision_at_k")
        for name in lists
    ]
    return hits.agg(*precisions).withColumnRenamed("movie_id", "held_out_movie_id")
