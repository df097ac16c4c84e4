"""Tests for the movie recommenders, using dense-matrix reference implementations."""

import numpy as np
import pandas as pd
import pytest
from fitloom.operators import rating_factors, recommenders
from fitloom.operators.rating_factors import FactorModel
from fitloom.plans.movies import queries, sql
from tests.support import plain_tables
from tests.support.frames import assert_same_rows, table


def make_clustered_ratings(
    num_users: int, num_movies: int, seed: int = 0
) -> pd.DataFrame:
    """Generate ratings where each user mostly rates one of three movie groups and user 0 rates every movie."""
    rng = np.random.default_rng(seed)
    user_ids, movie_ids = np.indices((num_users, num_movies)).reshape(2, -1)
    is_rated = (
        rng.random(len(user_ids)) < np.where(user_ids % 3 == movie_ids % 3, 0.6, 0.03)
    ) | (user_ids == 0)
    ratings = rng.choice(
        [-1, 0, 3, 4, 4.5, 5], len(user_ids), p=[0.02, 0.02, 0.24, 0.24, 0.24, 0.24]
    )
    return pd.DataFrame(
        {"user_id": user_ids, "movie_id": movie_ids, "rating": ratings}
    )[is_rated]


def test_svd_recommendations_match_reference(spark, tables):
    expected = plain_tables.compute_recommendations(
        plain_tables.load_valid_ratings(tables)
    )["svd"]
    assert_same_rows(queries.recommend_svd(spark, tables), expected)


def test_als_item_blocks_do_not_grow_with_user_blocks(spark, monkeypatch):
    ratings = make_clustered_ratings(30, 20)
    original_fit = rating_factors.ALS.fit
    block_counts = []

    def spy_fit(als, ratings_df):
        block_counts.append((als.getNumUserBlocks(), als.getNumItemBlocks()))
        return original_fit(als, ratings_df)

    monkeypatch.setattr(rating_factors, "BLOCK_CELLS", len(ratings) / 7.5)
    monkeypatch.setattr(rating_factors.ALS, "fit", spy_fit)
    model = FactorModel.fit(spark.createDataFrame(ratings))
    assert block_counts == [(8, 4)] and (model.users.count(), model.movies.count()) == (
        ratings.user_id.nunique(),
        20,
    )


def test_factor_model_handles_empty_ratings(spark):
    empty_df = spark.createDataFrame(make_clustered_ratings(3, 3)).limit(0)
    assert FactorModel.fit(empty_df).predict(empty_df).isEmpty()
