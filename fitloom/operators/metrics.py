"""Exact evaluation metrics for scored rows, computed for any number of models or series at once.

Scored rows have a `label` and a `prediction`, or a 0/1 `label` and a `probability`. The `groups`
parameter lists the columns to group by. MLlib's evaluators are not used because they bin the
curves, interpolate precision and have no macro F1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.scores import THRESHOLD, apply_threshold, safe_divide
from fitloom.operators.ranking import with_running_totals

MIN_DENOMINATOR = 1e-9
EXACT_FIT_TOLERANCE = 1e-6

_CLASS_METRIC_NAMES = ("precision", "recall", "f1")


def regression_metrics(scored_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute test_rows, mae, rmse, mape (in percent) and r2. For constant labels, r2 is 1 for an exact fit, else 0."""
    label = F.col("label")
    abs_error = F.abs(label - F.col("prediction"))
    mse = F.avg(abs_error * abs_error)
    r2 = F.when(
        F.min(label) == F.max(label), (F.sqrt(mse) < EXACT_FIT_TOLERANCE).cast("double")
    )
    return scored_df.groupBy(*groups).agg(
        F.count("*").alias("test_rows"),
        F.avg(abs_error).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        (
            100 * F.avg(abs_error / F.greatest(F.abs(label), F.lit(MIN_DENOMINATOR)))
        ).alias("mape"),
        r2.otherwise(1 - F.try_divide(mse, F.var_pop(label))).alias("r2"),
    )


def accuracy(scored_df: DataFrame) -> float:
    """Return the fraction of correct predictions, or 0 for empty input."""
    return (
        scored_df.agg(
            F.avg((F.col("label") == F.col("prediction")).cast("int"))
        ).first()[0]
        or 0.0
    )


def confusion_counts(scored_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Count rows per observed (actual, predicted) pair. The result is the input to the class metrics."""
    pair_cols = [F.col("label").alias("actual"), F.col("prediction").alias("predicted")]
    return scored_df.groupBy(*groups, *pair_cols).agg(F.count("*").alias("row_count"))


def confusion_matrix(
    counts_df: DataFrame, groups: Sequence[str] = (), classes: Sequence | None = None
) -> DataFrame:
    """Zero-fill the confusion counts over all observed classes and any additional `classes`."""
    observed_classes = F.array_union(
        F.collect_set("actual"), F.collect_set("predicted")
    )
    all_classes = (
        F.array_union(observed_classes, F.lit(list(classes)))
        if classes
        else observed_classes
    )
    zeros_df = (
        counts_df.groupBy(*groups)
        .agg(all_classes.alias("classes"))
        .withColumn("actual", F.explode("classes"))
        .select(
            *groups,
            "actual",
            F.explode("classes").alias("predicted"),
            F.lit(0).alias("row_count"),
        )
    )
    grouped = counts_df.unionByName(zeros_df).groupBy(*groups, "actual", "predicted")
    return grouped.agg(F.sum("row_count").alias("row_count"))


def _per_class_metrics(counts_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("row_count")).otherwise(0))

    exploded_df = counts_df.withColumn(
        "class", F.explode(F.array_distinct(F.array("actual", "predicted")))
    )
    support = count_where(F.col("actual") == F.col("class"))
    predicted_positives = count_where(F.col("predicted") == F.col("class"))
    true_positives = count_where(F.col("actual") == F.col("predicted"))
    return exploded_df.groupBy(*groups, "class").agg(
        safe_divide(true_positives, predicted_positives).alias("precision"),
        safe_divide(true_positives, support).alias("recall"),
        safe_divide(2 * true_positives, support + predicted_positives).alias("f1"),
        support.alias("support"),
        true_positives.alias("hits"),
    )


def _support_weighted_mean(score: str) -> Column:
    return safe_divide(F.sum(F.col(score) * F.col("support")), F.sum("support"))


def _accuracy() -> Column:
    return safe_divide(F.sum("hits"), F.sum("support"))


def multiclass_metrics(counts_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute test_rows, accuracy, f1_macro (over all observed classes) and f1_weighted from confusion counts."""
    return (
        _per_class_metrics(counts_df, groups)
        .groupBy(*groups)
        .agg(
            F.sum("support").alias("test_rows"),
            _accuracy().alias("accuracy"),
            F.avg("f1").alias("f1_macro"),
            _support_weighted_mean("f1").alias("f1_weighted"),
        )
    )


def classification_report(
    counts_df: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class precision, recall, f1 and support from confusion counts, plus three summary rows."""
    class_metrics_df = _per_class_metrics(counts_df, groups)
    averages = {
        "accuracy": lambda _: _accuracy(),
        "macro avg": F.avg,
        "weighted avg": _support_weighted_mean,
    }
    entries = [
        F.struct(
            F.lit(entry).alias("entry"),
            *(average(score).alias(score) for score in _CLASS_METRIC_NAMES),
            F.sum("support").alias("support"),
        )
        for entry, average in averages.items()
    ]
    summary_df = (
        class_metrics_df.groupBy(*groups)
        .agg(F.array(*entries).alias("entries"))
        .select(*groups, F.inline("entries"))
    )
    per_class_df = class_metrics_df.select(
        *groups,
        F.col("class").cast("string").alias("entry"),
        *_CLASS_METRIC_NAMES,
        "support",
    )
    return per_class_df.unionByName(summary_df.filter(F.col("support") > 0))


def _threshold_metric_exprs(
    positives: Column, negatives: Column, predicted: Column
) -> list[Column]:
    """Build metric aggregates over rows that hold counts of positive and negative examples."""
    row_count = F.sum(positives + negatives)
    actual_positives = F.sum(positives)
    true_positives = F.sum(positives * predicted)
    predicted_positives = F.sum((positives + negatives) * predicted)
    return [
        F.coalesce(row_count, F.lit(0)).alias("row_count"),
        F.coalesce(actual_positives, F.lit(0)).alias("positives"),
        safe_divide(
            true_positives + F.sum(negatives * (1 - predicted)), row_count
        ).alias("accuracy"),
        safe_divide(true_positives, predicted_positives).alias("precision"),
        safe_divide(true_positives, actual_positives).alias("recall"),
        safe_divide(2 * true_positives, actual_positives + predicted_positives).alias(
            "f1"
        ),
    ]


def threshold_metrics(
    scored_df: DataFrame, groups: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Compute row_count, positives, accuracy, precision, recall and f1 at a decision threshold."""
    label = F.col("label").cast("int")
    predicted = apply_threshold(F.col("probability"), threshold)
    return scored_df.groupBy(*groups).agg(
        *_threshold_metric_exprs(label, 1 - label, predicted)
    )


def cumulative_score_counts(
    scored_df: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct score, with true and false positive counts accumulated from the highest score."""
    score_counts_df = scored_df.groupBy(
        *groups, F.col("probability").alias("threshold")
    ).agg(
        F.count_if(F.col("label") == 1).alias("gained"),
        F.count_if(F.col("label") == 0).alias("lost"),
    )
    increments = {
        "point_no": F.lit(1),
        "true_positives": F.col("gained"),
        "false_positives": F.col("lost"),
    }
    return with_running_totals(
        score_counts_df, groups, [F.desc("threshold")], increments
    )


def _precision_at_threshold() -> Column:
    return F.col("true_positives") / (
        F.col("true_positives") + F.col("false_positives")
    )


def binary_metrics(
    score_counts_df: DataFrame, groups: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the `threshold_metrics`, roc_auc and avg_precision from `cumulative_score_counts`.

    Tied scores count as half in roc_auc, which is null unless both labels occur. avg_precision is a
    step-wise sum without interpolation, and is null if there are no positives.
    """
    positives = F.col("gained")
    negatives = F.col("lost")
    concordant_pairs = F.sum(negatives * (F.col("true_positives") - positives / 2))
    return score_counts_df.groupBy(*groups).agg(
        *_threshold_metric_exprs(
            positives, negatives, apply_threshold(F.col("threshold"), threshold)
        ),
        F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
        F.try_divide(
            F.sum(positives * _precision_at_threshold()), F.sum(positives)
        ).alias("avg_precision"),
    )


def precision_recall_curve(
    score_counts_df: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute precision and recall per threshold from `cumulative_score_counts`. Point 0 predicts no positives."""
    recall = F.coalesce(
        F.try_divide("true_positives", "true_positives_total"), F.lit(1.0)
    )
    curve_df = score_counts_df.select(
        *groups,
        "point_no",
        "threshold",
        "true_positives",
        "false_positives",
        _precision_at_threshold().alias("precision"),
        recall.alias("recall"),
    )
    group_keys_df = (
        score_counts_df.select(*groups).distinct()
        if groups
        else score_counts_df.sparkSession.range(1, numPartitions=1)
    )
    start_points_df = group_keys_df.select(
        *groups, *map(F.lit, (0, None, 0, 0, 1.0, 0.0))
    )
    return curve_df.union(start_points_df)
