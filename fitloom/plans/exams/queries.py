"""Queries on `student_records`. Rows are deduplicated, and 20% of students are held out for testing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.parsing import finite_or_null
from fitloom.operators.cleaning import filter_finite_rows, labelled, to_examples
from fitloom.operators.dbscan import DbscanParams
from fitloom.operators.encoding import fit_encoder
from fitloom.operators.linear_scorer import LinearScorer
from fitloom.operators.metrics import regression_metrics
from fitloom.operators.profiling import with_axis_range
from fitloom.operators.splits import random_split
from fitloom.plans.common import filter_test_rows, filter_train_rows
from fitloom.plans.exams.screening import DEFAULT_DBSCAN_PARAMS, screen_students
from fitloom.plans.exams.study import (
    cluster_students,
    run_exam_study,
    with_polynomial_features,
)
from fitloom.runtime import materialise, create_small_dataframe
from fitloom.sources.reports import ReportWriter
from fitloom.sources.tables import load_table


def _load_students(spark: SparkSession, sf_dir: str, *feature_cols: str) -> DataFrame:
    students_df = load_table(spark, sf_dir, "student_records")
    if feature_cols:
        students_df = students_df.select("student_id", "exam_score", *feature_cols)
    return to_examples(
        students_df.distinct(),
        "student_id",
        "exam_score",
        finite_or_null(F.col("exam_score")),
    )


def _load_scored_students(
    spark: SparkSession, sf_dir: str, *feature_cols: str
) -> DataFrame:
    """Load distinct students with an exam score as materialised examples, using `feature_cols` or all features."""
    return materialise(labelled(_load_students(spark, sf_dir, *feature_cols)))


def exam_random_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deterministically assign exactly 20% of students, rounded up, to the test split."""
    scores_df = load_table(spark, sf_dir, "student_records").select(
        "student_id", "exam_score"
    )
    return random_split(
        materialise(filter_finite_rows(scores_df, [F.col("exam_score")]).distinct()),
        "student_id",
    )


def exam_design_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each student's standardised numeric and non-zero one-hot features, fitting on training rows only."""
    split_df = random_split(_load_scored_students(spark, sf_dir), "key")
    feature_entries = fit_encoder(filter_train_rows(split_df), scale=True).entries()
    long_df = split_df.select(
        F.col("key").alias("student_id"), "split", F.inline(feature_entries)
    )
    return long_df.select("student_id", "feature", "split", "value")


def exam_linear_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return actual test scores and linear model predictions, with an axis range that covers both."""
    split_df = random_split(_load_scored_students(spark, sf_dir), "key")
    prediction = LinearScorer.fit(filter_train_rows(split_df)).prediction()
    scored_df = (
        filter_test_rows(split_df)
        .select("key", "label", prediction)
        .toDF("student_id", "exam_score", "prediction")
    )
    return with_axis_range(scored_df, "exam_score", "prediction")


def student_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster students on their numeric features, choosing k from 2 to 6 by silhouette score."""
    clusters_df = cluster_students(
        _load_students(spark, sf_dir), ReportWriter(spark, "student_clusters")
    )
    return clusters_df.withColumnRenamed("key", "student_id")


def student_outlier_screening(
    spark: SparkSession,
    sf_dir: str,
    dbscan_params: DbscanParams = DEFAULT_DBSCAN_PARAMS,
) -> DataFrame:
    """Classify students as DBSCAN core, border or outlier points, with the distance to the nearest core point."""
    students_df = load_table(spark, sf_dir, "student_records")
    return screen_students(
        students_df, ReportWriter(spark, "student_outlier_screening"), dbscan_params
    )


def exam_score_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full regression study and return the models ranked by test R2."""
    return run_exam_study(
        load_table(spark, sf_dir, "student_records"),
        ReportWriter(spark, "exam_score_study"),
    )
