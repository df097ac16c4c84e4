"""Tests that compare silhouette score bounds with the exact scores."""

import numpy as np
import pytest

from fitloom.operators import silhouette_bounds
from fitloom.operators.kmeans import sweep_k_with_bounds, sweep_k
from fitloom.operators.points import Points
from fitloom.operators.silhouette_bounds import bound_silhouettes
from fitloom.plans.shoppers import study
from fitloom.runtime import create_small_dataframe
from fitloom.sources.tables import load_table
from tests.support.plain_tables import pairwise_distances, silhouettes


def race(spark, coords: np.ndarray, clusterings: list[np.ndarray]) -> tuple[dict, dict]:
    rows = zip(
        range(len(coords)),
        coords.tolist(),
        np.column_stack(clusterings).astype(int).tolist(),
    )
    points = Points.of(
        create_small_dataframe(
            spark, rows, "key long, point array<double>, labels array<int>"
        ),
        "labels",
    )
    distances, exact = pairwise_distances(coords), {}
    for i, labels in enumerate(clusterings):
        if len(set(labels[non_noise := labels >= 0])) > 1:
            exact[i] = silhouettes(
                distances[np.ix_(non_noise, non_noise)], labels[non_noise].astype(int)
            ).mean()
    bounds = bound_silhouettes(points)
    assert bounds.keys() == exact.keys()
    assert all(
        bounds[i].lower - 1e-12 <= exact[i] <= bounds[i].upper + 1e-12 for i in exact
    )
    assert max(bounds, key=lambda i: bounds[i].middle) == max(exact, key=exact.get)
    return bounds, exact


def make_blobs(n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate three Gaussian clusters with one outlier and a third of all rows duplicated at a single point."""
    rng = np.random.default_rng(n_dims)
    labels = np.arange(3000) % 3
    coords = rng.normal(0, 0.3, (3000, n_dims)) + 2.0 * labels[:, None]
    coords[:1000], labels[:1000], coords[-1] = coords[0], 0, 12
    return coords, labels


@pytest.mark.parametrize("width", [1, 2, 3])
def test_skips_exact_scoring_when_bounds_identify_best_clustering(
    spark, monkeypatch, width
):
    monkeypatch.setattr(silhouette_bounds, "cluster_quality", None)
    coords, labels = make_blobs(width)
    singleton_labels = np.append(labels[:-1] % 2, 2)
    noisy_labels = np.where(np.arange(3000) % 7 == 0, -1, np.arange(3000) % 5)
    bounds, _ = race(
        spark,
        coords,
        [labels * 0, coords[:, 0] > 2, labels, singleton_labels, noisy_labels, labels],
    )
    assert bounds[2] == bounds[5] and all(
        0 < upper - lower <= 0.02 for lower, upper in bounds.values()
    )


def test_only_near_ties_are_refined_and_scored_exactly(spark):
    coords, labels = make_blobs(2)
    near_tie_labels = np.where(np.arange(3000) == 2000, -1, labels)
    bounds, _ = race(spark, coords, [coords[:, 0] > 2, labels, near_tie_labels])
    assert [upper == lower for lower, upper in bounds.values()] == [False, True, True]


def test_bounded_search_selects_same_k_and_dbscan_params_as_exact_search(spark, large):
    shoppers_df = load_table(spark, large, "mall_shoppers").distinct()
    points = Points.of(
        study.prepare_shopper_features(
            shoppers_df, "shopper_id", "annual_income_k", "spending_score"
        )
    )
    bounded = sweep_k_with_bounds(points, study.CLUSTER_COUNTS)
    exact = sweep_k(points, study.CLUSTER_COUNTS, anchors=None)
    assert bounded.best_k == exact.best_k and any(
        lower < upper for lower, upper in bounded.bounds.values()
    )
    assert all(
        lower - 1e-12 <= exact.silhouettes[k] <= upper + 1e-12
        for k, (lower, upper) in bounded.bounds.items()
    )
    search = study.DensitySearch.race(points)
    scores = study.score_dbscan_params(search.points, len(study.DBSCAN_PARAM_GRID))
    assert search.best == study.DensitySearch(search.points, scores).best
    assert [score[:2] for score in search.scores] == [score[:2] for score in scores]
    assert all(
        lower - 1e-12 <= scores[i].silhouette <= upper + 1e-12
        for i, (lower, upper) in search.bounds.items()
    )
