"""Exam score study: regression model comparison, feature ablation and student clustering."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.roles import (
    ROLE_CANDIDATES,
    find_role_column,
    normalise_header,
    require_role_column,
)
from fitloom.functions.scores import rounded_sort_key
from fitloom.operators.cleaning import (
    to_finite_double,
    filter_finite_rows,
    labelled,
    numeric_columns,
    to_examples,
    with_row_key,
)
from fitloom.operators.encoding import Encoder, fit_encoder
from fitloom.operators.kmeans import sweep_k
from fitloom.operators.labels import label_to_index
from fitloom.operators.least_squares import fit_subsets, linear_predictions
from fitloom.operators.metrics import regression_metrics
from fitloom.operators.points import Points
from fitloom.operators.profiling import histograms, with_axis_range
from fitloom.operators.ranking import build_leaderboard
from fitloom.operators.splits import random_split
from fitloom.plans.common import (
    filter_test_rows,
    filter_train_rows,
    deduplicate_with_counts,
)
from fitloom.runtime import run_concurrently, materialise, create_small_dataframe
from fitloom.sources.csv_files import read_csv
from fitloom.sources.reports import ReportWriter

SCORE_BINS = 25
MAX_DEGREE = 3
CLUSTER_COUNTS = range(2, 7)
MIN_CLUSTERING_ROWS = 10
MIN_CLUSTERING_COLUMNS = 2

# Each column whose name contains one of these keywords gets its own single-column ablation.
ABLATION_KEYWORDS = (
    "sleep",
    "participation",
    "attendance",
    "internet",
    "tutoring",
    "parental",
    "physical",
    "extracurricular",
)
# Columns whose names contain any of a theme's keywords are ablated as a group.
ABLATION_THEMES = {
    "Sleep": ("sleep",),
    "Participation": ("participation",),
    "Wellbeing": ("sleep", "physical"),
    "Engagement": ("participation", "attendance", "extracurricular"),
    "Home support": ("parental", "family", "internet"),
    "Academic support": ("tutoring", "teacher", "school"),
}


def build_ablations(columns: Sequence[str]) -> dict[str, list[str]]:
    """Map each ablation's description to the columns it excludes."""

    def match_columns(keywords: Sequence[str]) -> list[str]:
        return sorted(
            name
            for name in columns
            if any(keyword in normalise_header(name) for keyword in keywords)
        )

    by_column = {name: [name] for name in match_columns(ABLATION_KEYWORDS)}
    by_theme = {
        f"{theme}: {', '.join(match_columns(keywords))}": match_columns(keywords)
        for theme, keywords in ABLATION_THEMES.items()
    }
    return {
        description: excluded
        for description, excluded in (by_column | by_theme).items()
        if 0 < len(excluded) < len(columns)
    }


def with_polynomial_features(
    examples: DataFrame, encoder: Encoder, predictor: str | None
) -> tuple[DataFrame, list[int]]:
    """Encode the examples and append polynomial terms of a numeric predictor to the feature vector.

    Also returns the feature indices of degrees 1 to MAX_DEGREE, or an empty list if the predictor is not a numeric feature.
    """
    encoded_df = encoder.encode(examples)
    for index, feature in enumerate(encoder.numbers):
        if feature.column == predictor:
            poly_terms = {
                f"power{degree}": feature.scaled() ** degree
                for degree in range(2, MAX_DEGREE + 1)
            }
            assembler = VectorAssembler(
                inputCols=["linear", *poly_terms], outputCol="features"
            )
            assembled_df = assembler.transform(
                encoded_df.withColumnRenamed("features", "linear").withColumns(
                    poly_terms
                )
            )
            num_features = len(encoder.names)
            return assembled_df.select(*encoded_df.columns), [
                index,
                *range(num_features, num_features + len(poly_terms)),
            ]
    return encoded_df, []


def _feature_indices_by_model(
    columns: Sequence[str],
    encoder: Encoder,
    predictor: str | None,
    poly_indices: Sequence[int],
) -> dict[str, Sequence[int]]:
    """Map each model name to the indices of the features it uses."""
    column_sets = {"all features": set(columns)}
    column_sets |= {
        f"without {description}": set(columns) - set(excluded)
        for description, excluded in build_ablations(columns).items()
    }
    if predictor:
        column_sets[f"{predictor} only"] = {predictor}
    indices_by_model = {
        f"Linear Regression ({description})": [
            index
            for index, source_column in enumerate(encoder.origins)
            if source_column in included
        ]
        for description, included in column_sets.items()
    }
    for degree in range(2, len(poly_indices) + 1):
        indices_by_model[f"Polynomial (degree={degree}, {predictor} only)"] = (
            poly_indices[:degree]
        )
    return indices_by_model


def compare_regressions(
    examples: DataFrame, predictor: str | None, reports: ReportWriter
) -> DataFrame:
    """Rank the full, ablated, single-feature and polynomial models by test R2.

    Fitting and scoring each take a single pass over the data, regardless of the number of models.
    """
    split_df = materialise(random_split(examples, "key"))
    encoder = fit_encoder(filter_train_rows(split_df), scale=True)
    if not encoder.names:
        raise InputError("There are no training rows with a score and feature values.")
    features_df, poly_indices = with_polynomial_features(split_df, encoder, predictor)
    indices_by_model = _feature_indices_by_model(
        examples.schema["inputs"].dataType.names, encoder, predictor, poly_indices
    )

    weights = fit_subsets(
        filter_train_rows(features_df),
        len(encoder.names) + len(poly_indices[1:]),
        list(indices_by_model.values()),
    )
    predictions = F.posexplode(linear_predictions(F.col("features"), weights)).alias(
        "model", "prediction"
    )
    scored_df = materialise(
        filter_test_rows(features_df).select("key", "label", predictions)
    )
    named_df = scored_df.withColumn(
        "name", F.get(F.lit(list(indices_by_model)), "model")
    )
    metrics_df = regression_metrics(named_df, ["name"]).select(
        "name", "r2", "mae", "rmse"
    )
    leaderboard_df = build_leaderboard(
        metrics_df, rounded_sort_key(F.col("r2"), 9).desc(), "name"
    )

    is_best = F.col("name") == leaderboard_df.first().name
    best_predictions_df = named_df.filter(is_best).select(
        "key", F.col("label").alias("actual"), "prediction"
    )
    reports.csv(
        model_comparison=leaderboard_df,
        best_model_predictions=with_axis_range(
            best_predictions_df, "actual", "prediction"
        ),
    )
    return leaderboard_df


def cluster_students(examples: DataFrame, reports: ReportWriter) -> DataFrame:
    """Cluster the examples with complete numeric inputs and return each one's key, the selected k and its cluster.

    Clusters are numbered in order of their smallest key. The result is empty if there are too few rows or columns.
    """
    spark = examples.sparkSession
    numeric_cols = [
        F.col("inputs")[name].alias(name)
        for name in numeric_columns(examples.schema["inputs"].dataType)
    ]
    empty_df = examples.select(
        "key", F.lit(0).alias("k"), F.lit(0).alias("cluster")
    ).filter(F.lit(False))
    if len(numeric_cols) < MIN_CLUSTERING_COLUMNS:
        return empty_df
    complete_df = materialise(
        filter_finite_rows(examples, numeric_cols).select(
            "key", F.struct(*numeric_cols).alias("inputs")
        )
    )
    if complete_df.count() < MIN_CLUSTERING_ROWS:
        return empty_df

    points_df = complete_df.select(
        "key", fit_encoder(complete_df, scale=True).point().alias("point")
    )
    sweep = sweep_k(Points.of(points_df), CLUSTER_COUNTS)
    assignments_df = materialise(
        points_df.select("key", sweep.best_cluster(F.col("point")).alias("found"))
    )
    clusters = sorted(
        assignments_df.groupBy("found").agg(F.min("key"), F.count("*")).collect(),
        key=lambda row: row[1],
    )
    sizes_df = create_small_dataframe(
        spark,
        [(index, row[2]) for index, row in enumerate(clusters)],
        "cluster int, size long",
    )
    reports.csv(
        cluster_diagnostics=sweep.diagnostics(spark), cluster_sizes=sizes_df.coalesce(1)
    )
    cluster_id = label_to_index(F.col("found"), [row.found for row in clusters])
    return assignments_df.select(
        "key", F.lit(len(clusters)).alias("k"), cluster_id.alias("cluster")
    )


def run_exam_study(raw_df: DataFrame, reports: ReportWriter) -> DataFrame:
    """Run the study, resolving column roles from the headers, and return the model comparison."""
    target = require_role_column(raw_df.columns, "exam", "target")
    predictor = find_role_column(raw_df.columns, ROLE_CANDIDATES["exam"]["predictor"])
    deduplicated_df, dedup_stats = deduplicate_with_counts(raw_df)
    keyed_df, key = with_row_key(deduplicated_df)
    examples = to_examples(keyed_df, key, target, to_finite_double(keyed_df, target))
    leaderboard_df, *_ = run_concurrently(
        raw_df.sparkSession,
        lambda: compare_regressions(labelled(examples), predictor, reports),
        lambda: cluster_students(examples, reports),
        lambda: reports.csv(
            target_histogram=histograms(examples, {target: F.col("label")}, SCORE_BINS)
        ),
        lambda: reports.summary(
            **dedup_stats, key=key, target=target, predictor=predictor
        ),
    )
    return leaderboard_df


def run(spark: SparkSession, csv: str, output: str | None = None) -> DataFrame:
    """Compare exam score regression models and cluster the students in a CSV with a header row."""
    return run_exam_study(
        read_csv(spark, csv), ReportWriter(spark, "exam_score_study", output)
    )
