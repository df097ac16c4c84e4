"""Tests for the shopper segmentation study and its queries."""

import numpy as np
import pytest

from fitloom.operators.dbscan import score_dbscan_params
from fitloom.operators.points import Points
from fitloom.plans.shoppers import queries, sql, study
from fitloom.sources.tables import load_table
from tests.support.frames import (
    assert_same_rows,
    to_pandas,
    run_duckdb_sql,
    table,
    read_csv_output,
)
from tests.support.plain_tables import reference_dbscan, pairwise_distances, silhouettes


def scaled(folder: str):
    shoppers = run_duckdb_sql(folder, sql.SHOPPER_SCALED_FEATURES).sort_values(
        "shopper_id"
    )
    return shoppers, pairwise_distances(shoppers[["income_z", "spending_z"]])


def test_dbscan_matches_reference(spark, odd):
    shoppers, distances = scaled(odd)
    shoppers["cluster"], shoppers["is_core"] = reference_dbscan(distances, 0.5, 5)
    spending = shoppers.groupby("cluster").spending
    expected = shoppers[["shopper_id", "cluster", "is_core"]].assign(
        cluster_size=spending.transform("size"),
        avg_spending_score=spending.transform("mean"),
    )
    assert_same_rows(queries.shopper_dbscan(spark, odd), expected)


def test_dbscan_grid_search_matches_reference(spark, odd):
    _, distances = scaled(odd)
    actual = to_pandas(queries.shopper_dbscan_search(spark, odd))
    assert list(actual.setting_no) == list(range(1, 37))
    for row in actual.itertuples():
        labels, _ = reference_dbscan(distances, row.eps, row.min_samples)
        non_noise = labels >= 0
        expected = (
            silhouettes(
                distances[np.ix_(non_noise, non_noise)], labels[non_noise]
            ).mean()
            if labels.max() > 0
            else np.nan
        )
        assert (row.clusters, row.noise_rows) == (labels.max() + 1, (~non_noise).sum())
        assert row.silhouette == pytest.approx(expected, abs=1e-11, nan_ok=True)
    assert list(actual.index[actual.is_best]) == [actual.silhouette.round(9).idxmax()]


def test_estimated_dbscan_scores_are_close_to_exact_scores(spark, medium):
    shoppers_df = load_table(spark, medium, "mall_shoppers").distinct()
    points = Points.of(
        study.prepare_shopper_features(
            shoppers_df, "shopper_id", "annual_income_k", "spending_score"
        )
    )
    exact = study.DensitySearch.run(points)
    for estimated, score in zip(
        score_dbscan_params(exact.points, len(exact.scores), anchors=400), exact.scores
    ):
        assert tuple(estimated) == pytest.approx(tuple(score), abs=0.02)


def test_kmeans_sweep_metrics_are_consistent_with_centroids(spark, medium):
    shoppers, distances = scaled(medium)
    coords = shoppers[["income_z", "spending_z"]].to_numpy()
    actual = to_pandas(queries.shopper_kmeans_sweep(spark, medium))
    assert (
        list(actual.k.unique()) == list(range(2, 11))
        and actual.inertia.is_monotonic_decreasing
    )
    assert set(actual.k[actual.is_best]) == {actual.k[actual.silhouette.idxmax()]}
    for k, clusters in actual.groupby("k"):
        centroids = clusters[["centre_income", "centre_spending"]].to_numpy()
        squared_distances = np.square(coords[:, None] - centroids).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        assert clusters.centre_income.is_monotonic_increasing and list(
            clusters["size"]
        ) == list(np.bincount(labels))
        assert np.allclose(
            centroids,
            [coords[labels == label].mean(axis=0) for label in range(k)],
            atol=0.01,
        )
        assert np.allclose(clusters.inertia, squared_distances.min(axis=1).sum())
        assert np.allclose(
            clusters.silhouette, silhouettes(distances, labels).mean(), atol=0.01
        )


def test_study_runs_on_csv_with_alternative_headers(spark, small, tmp_path):
    headers = [
        "CustomerID",
        "Gender",
        "Age",
        "Annual Income (k$)",
        "Spending Score (1-100)",
    ]
    table(small, "mall_shoppers").to_csv(
        tmp_path / "mall.csv", index=False, header=headers
    )
    actual = to_pandas(
        study.run(spark, str(tmp_path / "mall.csv"), str(tmp_path / "out"))
    ).sort_values("CustomerID")
    assert list(actual.columns) == [*headers, "kmeans_cluster", "dbscan_cluster"]

    shoppers, distances = scaled(small)
    (best,) = (
        read_csv_output(tmp_path / "out/dbscan_search").query("is_best").itertuples()
    )
    assert np.array_equal(
        actual.dbscan_cluster,
        reference_dbscan(distances, best.eps, best.min_samples)[0],
    )
    best_silhouette = read_csv_output(
        tmp_path / "out/kmeans_diagnostics"
    ).silhouette.max()
    assert silhouettes(distances, actual.kmeans_cluster).mean() == pytest.approx(
        best_silhouette
    )
    means = read_csv_output(
        tmp_path / "out/kmeans_avg_spending_by_cluster"
    ).avg_spending_score
    expected = shoppers.spending.groupby(actual.kmeans_cluster.to_numpy()).mean()
    assert list(means) == pytest.approx(sorted(expected, reverse=True))
    assert len(read_csv_output(tmp_path / "out/customer_clusters_with_labels")) == len(
        shoppers
    )
