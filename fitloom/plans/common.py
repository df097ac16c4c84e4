"""Pipeline steps shared by several studies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.cleaning import union_with_source
from fitloom.operators.metrics import (
    confusion_counts,
    confusion_matrix,
    multiclass_metrics,
)
from fitloom.operators.networks import Training
from fitloom.operators.ranking import build_leaderboard
from fitloom.operators.splits import TEST, TRAIN
from fitloom.runtime import run_concurrently, materialise, create_small_dataframe
from fitloom.sources.reports import ReportWriter

MEDIA_COMPARISON_SCHEMA = (
    "model string, test_rows long, accuracy double, f1_macro double, rank int"
)


def deduplicate_with_counts(raw_df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return the materialised distinct rows and the deduplication counts for reporting."""
    deduped_df, count_before = run_concurrently(
        raw_df.sparkSession, lambda: materialise(raw_df.distinct()), raw_df.count
    )
    count_after = deduped_df.count()
    return deduped_df, {
        "rows_before": count_before,
        "duplicates_removed": count_before - count_after,
        "rows_after": count_after,
    }


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose `split` is train."""
    return df.filter(F.col("split") == TRAIN)


def filter_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose `split` is test."""
    return df.filter(F.col("split") == TEST)


def compare_media_models(
    reports: ReportWriter,
    predictions: Mapping[str, DataFrame],
    training_runs: Mapping[str, Training],
    classes: Sequence,
) -> DataFrame:
    """Rank media classifiers by test macro F1, and write their predictions, confusion matrices and per-epoch accuracy."""
    prediction_dfs = {
        name: df.select("file_path", "label", "prediction")
        for name, df in predictions.items()
    }
    scored_df = materialise(union_with_source(prediction_dfs, "model"))
    counts_df = confusion_counts(scored_df, ["model"])
    leaderboard_df = build_leaderboard(
        multiclass_metrics(counts_df, ["model"]).drop("f1_weighted"),
        F.desc("f1_macro"),
        "model",
    )
    epoch_rows = [
        (name, *epoch)
        for name, training_run in training_runs.items()
        for epoch in training_run.history
    ]
    epoch_schema = "model string, epoch int, train_accuracy double, val_accuracy double"
    reports.csv(
        model_comparison=leaderboard_df,
        test_predictions=scored_df,
        confusion_counts=confusion_matrix(counts_df, ["model"], classes),
        accuracy_per_epoch=create_small_dataframe(
            reports.spark, epoch_rows, epoch_schema
        ).coalesce(1),
    )
    return leaderboard_df
