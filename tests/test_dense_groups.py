"""Tests for high-dimensional DBSCAN, range joins and LSH nearest neighbours against brute-force distances."""

import numpy as np
import pandas as pd
import pytest

from fitloom.errors import InputError
from fitloom.operators import hashed_neighbours as hashing
from fitloom.operators import kmeans, neighbours
from fitloom.operators.dbscan import DbscanParams, dbscan
from fitloom.operators.points import Points
from fitloom.operators.range_joins import nearest_distances
from fitloom.plans.exams.queries import student_outlier_screening
from fitloom.plans.loans import queries as loans
from fitloom.runtime import create_small_dataframe
from tests.support.frames import assert_same_rows, to_pandas, table, read_csv_output
from tests.support.plain_tables import reference_dbscan, pairwise_distances


def members(spark, coords: np.ndarray):
    return create_small_dataframe(
        spark, enumerate(coords.tolist()), "key long, point array<double>"
    )


@pytest.fixture
def small_regions(monkeypatch):
    monkeypatch.setattr(neighbours, "REGION_ROWS", 16)
    monkeypatch.setattr(neighbours, "MAX_BLOCK_VALUES", 40)


@pytest.mark.usefixtures("small_regions")
def test_dbscan_merges_dense_groups_beyond_nearest_neighbours(spark):
    rng = np.random.default_rng(4)
    dense_groups = rng.uniform(0, 4, (60, 4)).repeat(8, axis=0) + rng.normal(
        0, 0.02, (480, 4)
    )
    chain = np.outer(np.arange(12).repeat(2), [1, 0, 0, 0]) + 9
    coords = rng.permutation(
        np.vstack(
            [dense_groups, rng.uniform(-1, 5, (90, 4)), chain, [dense_groups[0]] * 300]
        )
    )
    param_grid = [DbscanParams(1.0, 5), DbscanParams(0.6, 1), DbscanParams(0.001, 999)]
    actual = to_pandas(dbscan(Points.of(members(spark, coords)), param_grid).rows)
    for i, params in enumerate(param_grid):
        labels, core_mask = reference_dbscan(pairwise_distances(coords), *params)
        assert list(actual.labels.str[i]) == list(labels[actual.first_key])
        assert list(actual.cores.str[i]) == list(core_mask[actual.first_key])


@pytest.mark.usefixtures("small_regions")
def test_nearest_distances_are_exact_at_any_range(spark):
    rng = np.random.default_rng(6)
    reference_points = rng.integers(0, 6, (300, 5)).astype(float)
    query_points = np.vstack(
        [rng.normal(3, 3, (200, 5)), rng.normal(0, 1e4, (5, 5)), reference_points[:5]]
    )
    actual = to_pandas(
        nearest_distances(
            members(spark, query_points), members(spark, reference_points)
        )
    ).sort_values("key")
    assert list(actual.distance) == pytest.approx(
        np.linalg.norm(query_points[:, None] - reference_points, axis=2).min(axis=1)
    )


@pytest.mark.parametrize(
    "folder, density", [("medium", (0.7, 5)), ("odd", (1.3, 4)), ("odd", (0.01, 50))]
)
def test_outlier_screening_matches_reference_dbscan(
    spark, request, outputs, folder, density
):
    folder = request.getfixturevalue(folder)
    students = (
        table(folder, "student_records")
        .drop_duplicates("student_id")
        .set_index("student_id")
        .sort_index()
    )
    features = students.drop(columns="exam_score").select_dtypes("number").astype(float)
    complete_rows = features[np.isfinite(features).all(axis=1)]
    distances = pairwise_distances(
        (complete_rows - complete_rows.mean()) / complete_rows.std(ddof=0).replace(0, 1)
    )
    labels, core_mask = reference_dbscan(distances, *density)
    status = np.select([core_mask, labels >= 0], ["core", "border"], "outlier")
    core_distance = distances[:, core_mask].min(axis=1) if core_mask.any() else np.nan
    expected = pd.DataFrame(
        {"status": status, "cluster": labels, "core_distance": core_distance},
        complete_rows.index,
    )
    expected = (
        expected.reindex(students.index).fillna({"status": "incomplete"}).reset_index()
    )
    assert features.shape[1] == 7
    assert_same_rows(
        student_outlier_screening(spark, folder, DbscanParams(*density)), expected, 1e-6
    )
    outliers = read_csv_output(outputs / "student_outlier_screening/outliers")
    assert list(outliers.columns) == ["student_id", *students.columns, "core_distance"]
    assert set(outliers.student_id) == set(
        expected.student_id[expected.status == "outlier"]
    )


def test_outlier_screening_handles_no_complete_records(spark, small, tmp_path):
    table(small, "student_records").assign(sleep_hours=np.nan).to_parquet(
        tmp_path / "student_records.parquet"
    )
    actual = student_outlier_screening(spark, str(tmp_path))
    assert actual.drop("student_id").distinct().collect() == [
        ("incomplete", None, None)
    ]


def test_lsh_returns_neighbours_for_every_point_with_90_percent_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(hashing, "BLOCK_POINTS", 100)
    rng = np.random.default_rng(8)
    coords = rng.normal(0, 1, (2400, 6)) @ rng.normal(0, 1, (6, 24)) + 50
    coords[:800] = coords[0]
    actual = to_pandas(hashing.lsh_nearest_neighbours(members(spark, coords), 5))
    distances = pairwise_distances(coords)
    assert (actual.groupby("key").neighbour.nunique() == 5).sum() == len(coords) and (
        actual.key != actual.neighbour
    ).all()
    assert list(actual.distance) == pytest.approx(
        distances[actual.key, actual.neighbour]
    )
    assert (
        0.9
        <= (actual.distance <= np.sort(distances)[actual.key, 5] + 1e-9)[
            actual.key >= 800
        ].mean()
        < 1
    )
    with pytest.raises(InputError):
        hashing.lsh_nearest_neighbours(members(spark, coords), 5, recall=1, tables=1)
    assert hashing.lsh_nearest_neighbours(members(spark, coords[-3:]), 5).count() == 6
    assert hashing.lsh_nearest_neighbours(members(spark, coords[:1]), 5).isEmpty()


def test_approximate_smote_mostly_samples_exact_neighbours(spark, large):
    exact = to_pandas(loans.loan_minority_neighbours(spark, large))
    synthetic = to_pandas(loans.loan_smote_approx(spark, large))
    exact_pairs = set(zip(exact.loan_id, exact.neighbour_id))
    assert (
        sorted(synthetic.synthetic_no) == list(range(1, len(synthetic) + 1))
        and len(synthetic) > 5 * exact.loan_id.nunique()
    )
    assert (
        np.mean(
            [
                pair in exact_pairs
                for pair in zip(synthetic.source_id, synthetic.neighbour_id)
            ]
        )
        >= 0.9
    )


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SEEDING_STEPS", 0)
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    with pytest.raises(InputError, match="not converged"):
        kmeans.fit_kmeans(
            Points.of(members(spark, np.random.default_rng(1).normal(size=(200, 3)))),
            [4],
            starts=1,
        )
