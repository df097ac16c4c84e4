"""Tests for the exam score regression study and its queries."""

import numpy as np
import pytest

from fitloom.errors import InputError
from fitloom.plans.exams import queries, study
from tests.support import plain_tables
from tests.support.frames import (
    assert_same_rows,
    to_pandas,
    table,
    read_csv_output,
    read_text_output,
)


def test_linear_predictions(spark, tables):
    features, scores, train_mask = plain_tables.load_students(tables)
    design_matrix = plain_tables.build_design_matrix(features, train_mask, scale=True)
    expected = scores[~train_mask].reset_index()
    expected["prediction"] = plain_tables.predict_least_squares(
        design_matrix[train_mask], scores[train_mask], design_matrix[~train_mask]
    )
    axis_values = expected[["exam_score", "prediction"]].to_numpy()
    expected = expected.assign(axis_min=axis_values.min(), axis_max=axis_values.max())
    assert_same_rows(queries.exam_linear_predictions(spark, tables), expected)


def test_ablations_never_drop_all_features():
    assert study.build_ablations(["Sleep_Hours"]) == {}
    assert list(study.build_ablations(["x", "School Type"])) == [
        "Academic support: School Type"
    ]


def test_student_clusters_are_converged_and_numbered_by_id(spark, medium, outputs):
    features = (
        table(medium, "student_records")
        .drop_duplicates()
        .set_index("student_id")
        .select_dtypes("number")
    )
    features = features.drop(columns="exam_score").dropna().sort_index()
    scaled_features = plain_tables.build_design_matrix(
        features, np.ones(len(features), bool), scale=True
    )
    actual = (
        to_pandas(queries.student_clusters(spark, medium))
        .set_index("student_id")
        .sort_index()
    )
    assert actual.index.equals(scaled_features.index)
    assert list(actual.cluster.unique()) == list(range(actual.k.max()))
    centroids = scaled_features.groupby(actual.cluster).mean().to_numpy()
    nearest_cluster = (
        np.square(scaled_features.to_numpy()[:, None] - centroids)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest_cluster == actual.cluster).mean() >= 0.99
    exact_silhouette = plain_tables.silhouettes(
        plain_tables.pairwise_distances(scaled_features), actual.cluster
    ).mean()
    diagnostics = read_csv_output(outputs / "student_clusters/cluster_diagnostics")
    assert diagnostics.silhouette.max() == pytest.approx(exact_silhouette, abs=0.02)


def test_study_runs_from_csv_file(spark, small, tmp_path):
    table(small, "student_records").to_csv(tmp_path / "students.csv", index=False)
    ranking = to_pandas(
        study.run(spark, str(tmp_path / "students.csv"), str(tmp_path / "out"))
    )
    assert_same_rows(ranking, queries.exam_score_study(spark, small))
    assert_same_rows(ranking, read_csv_output(tmp_path / "out/model_comparison"))
    assert (
        list(ranking["rank"]) == list(range(1, 17))
        and ranking.r2.round(9).is_monotonic_decreasing
    )

    features, scores, train_mask = plain_tables.load_students(small)
    design_matrix = plain_tables.build_design_matrix(
        features.drop(columns=["physical_activity", "sleep_hours"]),
        train_mask,
        scale=True,
    )
    residuals = (
        plain_tables.predict_least_squares(
            design_matrix[train_mask], scores[train_mask], design_matrix[~train_mask]
        )
        - scores[~train_mask]
    )
    ablated = ranking.set_index("name").loc[
        "Linear Regression (without Wellbeing: physical_activity, sleep_hours)"
    ]
    assert ablated.mae == pytest.approx(residuals.abs().mean())
    assert ablated.r2 == pytest.approx(
        1 - (residuals**2).mean() / scores[~train_mask].var(ddof=0)
    )
    assert read_csv_output(tmp_path / "out/target_histogram").row_count.sum() == len(
        scores
    )
    assert "- duplicates_removed: 4" in read_text_output(tmp_path / "out/run_summary")


def test_study_raises_on_missing_target_column(spark, tmp_path):
    (tmp_path / "students.csv").write_text("a,b\n1,2\n")
    with pytest.raises(InputError, match="No target column"):
        study.run(spark, str(tmp_path / "students.csv"))
