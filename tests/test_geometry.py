"""Tests for nearest neighbours, connected components, DBSCAN, k-means and silhouettes against brute-force references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fitloom.operators import components, kmeans, neighbours, silhouette
from fitloom.operators.dbscan import DbscanParams, dbscan
from fitloom.operators.points import Points, join_point_labels
from fitloom.runtime import create_small_dataframe
from tests.support.frames import assert_same_rows, to_pandas
from tests.support.plain_tables import reference_dbscan, pairwise_distances, silhouettes

pytestmark = pytest.mark.usefixtures("scattered")


def members(spark, coords):
    return create_small_dataframe(
        spark, enumerate(np.asarray(coords, float)), "key long, point array<double>"
    )


def make_blobs(num_points: int, num_dims: int = 2, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(0, 3, (4, num_dims))[rng.integers(0, 4, num_points)] + rng.normal(
        0, 0.3, (num_points, num_dims)
    )


@pytest.mark.parametrize(
    "places",
    [
        np.vstack([make_blobs(300, 3), np.zeros((150, 3)), [[1e4, 0, 0]]]),
        np.random.default_rng(1).integers(0, 6, (300, 3)),
        [[0], [2], [3]],
        [[1, 1]],
    ],
    ids=["crowd and outlier", "ties on a lattice", "fewer than k", "alone"],
)
@pytest.mark.parametrize(
    "sample_values", [10_000, 12], ids=["many regions", "crowded regions"]
)
def test_nearest_neighbours_are_exact(spark, monkeypatch, places, sample_values):
    monkeypatch.setattr(neighbours, "MAX_SAMPLE_VALUES", sample_values)
    monkeypatch.setattr(neighbours, "MAX_BLOCK_VALUES", 300)
    monkeypatch.setattr(neighbours, "REGION_ROWS", 12)
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS_PER_REGION", 2)
    distances = pairwise_distances(places)
    expected = []
    for key, row in enumerate(distances):
        nearest = [
            neighbour
            for neighbour in np.argsort(row.round(9), kind="stable")
            if neighbour != key
        ][:5]
        expected += [
            (key, rank, neighbour, row[neighbour])
            for rank, neighbour in enumerate(nearest, start=1)
        ]
    actual = neighbours.nearest_neighbours(members(spark, places), 5)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


@pytest.mark.parametrize("task_edges", [1000, 0], ids=["in one task", "by contraction"])
def test_connected_components_of_shuffled_path_and_star_graphs(
    spark, monkeypatch, task_edges
):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    path = np.random.default_rng(2).permutation(20).tolist()
    edges = [(0, a, b) for a, b in zip(path, path[1:])]
    edges += [(1, 9, leaf) for leaf in range(5, 9)] + [(1, 2, 1), (1, 3, 3)]
    actual = components.connected_components(
        create_small_dataframe(spark, edges, "graph int, a long, b long")
    )
    expected = (
        {(0, node, 0) for node in range(1, 20)}
        | {(1, node, 5) for node in range(6, 10)}
        | {(1, 2, 1)}
    )
    assert set(actual.where("node <> root").collect()) == expected


def make_facing_arcs(gap: float) -> np.ndarray:
    """Generate two dense arcs, `gap` apart at their midpoints and rotated so they do not align with the grid."""
    offsets = np.linspace(-0.3, 0.3, 61)
    arcs = np.concatenate(
        [side * (gap / 2 + 0.3 * offsets**2) + 1j * offsets for side in (1, -1)]
    ) * np.exp(0.4j)
    return np.column_stack([arcs.real, arcs.imag])


def test_dbscan_matches_reference_implementation(spark):
    exactly_eps_apart = [[20, 0]] * 2 + [[20.5, 0]] * 2
    shared_border = [[31, 0]] * 3 + [[30.5, 0], [30, 0], [29.5, 0]] + [[29, 0]] * 3
    uniform_points = np.random.default_rng(6).uniform(-4, 4, (250, 2))
    arcs = [make_facing_arcs(0.49999) + 10, make_facing_arcs(0.50001) - 10]
    coords = np.vstack(
        [uniform_points, make_blobs(150), exactly_eps_apart, shared_border, *arcs]
    )
    param_grid = [
        DbscanParams(eps, min_samples)
        for eps in (0.25, 0.5, 0.9)
        for min_samples in (1, 4, 8)
    ]
    df = members(spark, coords)
    actual = to_pandas(
        join_point_labels(df, dbscan(Points.of(df), param_grid).rows)
    ).sort_values("key")
    for i, params in enumerate(param_grid):
        labels, core_mask = reference_dbscan(pairwise_distances(coords), *params)
        assert np.array_equal(np.stack(actual.cores)[:, i], core_mask)
        assert np.array_equal(np.stack(actual.labels)[:, i], labels)


def test_dbscan_labels_all_points_as_noise_without_core_points(spark):
    actual = dbscan(Points.of(members(spark, [[0, 0], [5, 5]])), [DbscanParams(0.5, 5)])
    assert [row.labels for row in actual.rows.collect()] == [[-1], [-1]]


def make_labelled_points(spark, coords: np.ndarray, labels: np.ndarray) -> Points:
    rows = zip(range(len(coords)), coords, labels.tolist())
    return Points.of(
        create_small_dataframe(
            spark, rows, "key long, point array<double>, labels array<int>"
        ),
        "labels",
    )


@pytest.mark.parametrize(("width", "dense_clusters"), [(2, 48), (3, 0)])
def test_exact_silhouettes_across_blocks(spark, monkeypatch, width, dense_clusters):
    monkeypatch.setattr(silhouette, "_DENSE_CLUSTERS", dense_clusters)
    monkeypatch.setattr(silhouette, "BLOCK_POINTS", 40)
    coords = make_blobs(400, width).round(1)
    labels_with_noise = np.r_[7, np.random.default_rng(7).integers(-1, 3, 399)]
    labels = np.column_stack(
        [coords[:, 0] > 0, labels_with_noise, np.zeros(400)]
    ).astype(int)
    cluster_metrics = silhouette.cluster_quality(
        make_labelled_points(spark, coords, labels)
    )
    assert [quality[:2] for quality in cluster_metrics] == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (1, 2),
        (1, 7),
        (2, 0),
    ]
    assert cluster_metrics[-1].silhouette is None
    for labelling, cluster, size, inertia, score in cluster_metrics[:-1]:
        non_noise = labels[:, labelling] >= 0
        in_cluster = labels[non_noise, labelling] == cluster
        assert (size, inertia) == (
            in_cluster.sum(),
            pytest.approx(
                in_cluster.sum() * coords[non_noise][in_cluster].var(axis=0).sum()
            ),
        )
        expected = silhouettes(
            pairwise_distances(coords[non_noise]), labels[non_noise, labelling]
        )[in_cluster].mean()
        assert score == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("anchor_values", [10**6, 0], ids=["broadcast", "striped"])
def test_estimated_silhouettes_are_robust_to_outliers(
    spark, monkeypatch, anchor_values
):
    monkeypatch.setattr(silhouette, "MAX_ANCHOR_VALUES", anchor_values)
    monkeypatch.setattr(silhouette, "BLOCK_POINTS", 700)
    coords = np.random.default_rng(8).standard_t(1.5, (4000, 3))
    labels = (coords[:, :1] > 0.5).astype(int)
    exact_scores = silhouettes(pairwise_distances(coords), labels[:, 0])
    for quality in silhouette.cluster_quality(
        make_labelled_points(spark, coords, labels), anchors=1000
    ):
        assert quality.silhouette == pytest.approx(
            exact_scores[labels[:, 0] == quality.cluster].mean(), abs=0.02
        )


def test_kmeans_recovers_true_clusters_from_few_candidates(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "CANDIDATES_PER_ROUND", 8)
    true_centres = np.array([[0, 0], [0, 6], [6, 0], [6, 6]])
    coords = np.repeat(true_centres, 150, axis=0) + np.random.default_rng(9).normal(
        0, 0.7, (600, 2)
    )
    sweep = kmeans.sweep_k(Points.of(members(spark, coords)), [2, 4])
    best = sweep.clusterings[sweep.best_k]
    squared_distances = np.square(coords[:, None] - best.centres).sum(axis=2)
    assert sweep.best_k == 4 and list(best.sizes) == [150] * 4
    assert best.inertia == pytest.approx(squared_distances.min(axis=1).sum())
    assert np.allclose(
        best.centres,
        [coords[squared_distances.argmin(axis=1) == i].mean(axis=0) for i in range(4)],
        atol=0.01,
    )


def test_k_never_exceeds_distinct_point_count(spark):
    assert list(
        kmeans.sweep_k(
            Points.of(members(spark, [[0], [0], [1], [5]])), range(2, 6)
        ).clusterings
    ) == [2, 3]
    duplicates_df = members(spark, [[1], [1]])
    assert duplicates_df.select(
        kmeans.sweep_k(Points.of(duplicates_df), [2]).best_cluster(F.col("point"))
    ).collect() == [(0,), (0,)]


def test_kmeans_isolates_two_outliers_regardless_of_partitioning(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    inliers = np.random.default_rng(10).normal([60, 50], 25, (100_000, 2)).round(1)
    coords = np.vstack([inliers, [[20_000, 50], [20_100, 50]]])
    coords = (coords - coords.mean(axis=0)) / coords.std(axis=0)
    points = Points.of(members(spark, coords))
    clusterings = kmeans.fit_kmeans(points, range(2, 11))
    sorted_inliers = coords[:-2][np.argsort(inliers[:, 1])]
    for k, clustering in clusterings.items():
        baseline_clusters = [coords[-2:], *np.array_split(sorted_inliers, k - 1)]
        assert clustering.inertia <= 1.001 * sum(
            len(cluster) * cluster.var(axis=0).sum() for cluster in baseline_clusters
        )
        assert clustering.sizes[-1] == 2
    coalesced_clusterings = kmeans.fit_kmeans(
        Points(points.rows.coalesce(3), points.count, points.width), [2, 3]
    )
    assert all(
        np.allclose(coalesced_clusterings[k].centres, clusterings[k].centres)
        for k in coalesced_clusterings
    )


def test_silhouettes_handle_many_clusters_and_duplicate_labellings(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    coords = make_blobs(1200)
    rng = np.random.default_rng(11)
    labels = np.column_stack([rng.permutation(1200) // 2 for _ in range(30)])
    labels = np.column_stack([labels, labels[:, 0]])
    mean_scores = silhouette.mean_silhouettes(
        silhouette.cluster_quality(make_labelled_points(spark, coords, labels))
    )
    for i in (0, 17, 30):
        assert mean_scores[i] == pytest.approx(
            silhouettes(pairwise_distances(coords), labels[:, i]).mean()
        )
