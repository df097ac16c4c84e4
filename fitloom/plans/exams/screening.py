"""Outlier screening job: detect multivariate outliers in students' numeric features with DBSCAN."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.roles import require_role_column, quoted_col
from fitloom.operators.cleaning import (
    filter_finite_rows,
    numeric_columns,
    to_examples,
    with_row_key,
)
from fitloom.operators.dbscan import DbscanParams, dbscan
from fitloom.operators.encoding import fit_encoder
from fitloom.operators.joins import shuffle_join
from fitloom.operators.labels import class_sizes
from fitloom.operators.points import Points, join_point_labels
from fitloom.operators.range_joins import nearest_distances
from fitloom.operators.silhouette import NOISE
from fitloom.plans.common import deduplicate_with_counts
from fitloom.runtime import materialise
from fitloom.sources.csv_files import read_csv
from fitloom.sources.reports import ReportWriter

DEFAULT_DBSCAN_PARAMS = DbscanParams(eps=0.7, min_samples=5)
SCREENING_COLUMNS = ("status", "cluster", "core_distance")


def classify_points(points: Points, dbscan_params: DbscanParams) -> DataFrame:
    """Return each `point` with its `status` (core, border or outlier), `cluster` and distance to the nearest core point."""
    dbscan_cols = (
        F.col("first_key").alias("key"),
        F.col("labels")[0].alias("cluster"),
        F.col("cores")[0].alias("core"),
    )
    clustered_df = dbscan(points, [dbscan_params]).rows.select("point", *dbscan_cols)
    distances_df = shuffle_join(
        clustered_df,
        nearest_distances(clustered_df.filter("NOT core"), clustered_df.filter("core")),
        "key",
        "left",
    )
    status = (
        F.when(F.col("core"), "core")
        .when(F.col("cluster") != NOISE, "border")
        .otherwise("outlier")
    )
    core_distance = F.when(F.col("core"), 0.0).otherwise(F.col("distance"))
    return distances_df.select("point", status, "cluster", core_distance).toDF(
        "point", *SCREENING_COLUMNS
    )


def screen_students(
    raw_df: DataFrame,
    reports: ReportWriter,
    dbscan_params: DbscanParams = DEFAULT_DBSCAN_PARAMS,
) -> DataFrame:
    """Classify distinct rows by their standardised numeric features (excluding id and score) and write the outliers.

    Rows missing any of these features get the status incomplete and are excluded from scaling and clustering.
    """
    deduped_df, dedup_counts = deduplicate_with_counts(raw_df)
    keyed_df, key_col = with_row_key(deduped_df)
    examples_df = to_examples(
        keyed_df, key_col, require_role_column(raw_df.columns, "exam", "target")
    )
    numeric_cols = [
        F.col("inputs")[name].alias(name)
        for name in numeric_columns(examples_df.schema["inputs"].dataType)
    ]
    if not numeric_cols:
        raise InputError("Screening needs a numeric column besides the score.")
    complete_df = materialise(
        filter_finite_rows(examples_df, numeric_cols).select(
            "key", F.struct(*numeric_cols).alias("inputs")
        )
    )
    points_df = complete_df.select(
        "key",
        fit_encoder(complete_df, scale=True)
        .point()
        .cast("array<double>")
        .alias("point"),
    )
    classified_df = join_point_labels(
        points_df, classify_points(Points.of(points_df), dbscan_params)
    ).drop("point")

    records_df = keyed_df.select(
        quoted_col(key_col).alias("key"),
        F.struct(*map(quoted_col, raw_df.drop(*SCREENING_COLUMNS).columns)).alias(
            "row"
        ),
    )
    screened_df = materialise(
        shuffle_join(records_df, classified_df, "key", "left").fillna(
            "incomplete", "status"
        )
    )
    reports.csv(
        outliers=screened_df.filter("status = 'outlier'").select(
            "row.*", "core_distance"
        )
    )
    reports.summary(
        **dedup_counts, **dbscan_params._asdict(), **class_sizes(screened_df, "status")
    )
    return screened_df.select(F.col("key").alias(key_col), *SCREENING_COLUMNS)


def run(
    spark: SparkSession,
    csv: str,
    output: str | None = None,
    eps: float = DEFAULT_DBSCAN_PARAMS.eps,
    min_samples: int = DEFAULT_DBSCAN_PARAMS.min_samples,
) -> DataFrame:
    """Run DBSCAN outlier screening on a CSV file of students with a header row."""
    reports = ReportWriter(spark, "student_outlier_screening", output)
    return screen_students(
        read_csv(spark, csv), reports, DbscanParams(eps, min_samples)
    )
