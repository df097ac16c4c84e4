"""Queries on `cover_plots`. Rows are deduplicated, and plots without a cover type are excluded from training."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators import metrics, splits
from fitloom.operators.cleaning import numeric_columns, to_examples
from fitloom.operators.encoding import fit_encoder
from fitloom.operators.folds import k_fold_splits
from fitloom.operators.joins import lookup_join
from fitloom.operators.labels import label_to_index, class_sizes, class_weights
from fitloom.operators.learners import fit_forest_classifier
from fitloom.operators.medians import approximate_medians
from fitloom.operators.points import Points
from fitloom.operators.ranking import with_ordered_rank
from fitloom.operators.silhouette import cluster_quality
from fitloom.operators.tuning import WEIGHTED_F1, Search, build_search_report, tune
from fitloom.plans.common import filter_train_rows
from fitloom.runtime import materialise, materialise_lookup, create_small_dataframe
from fitloom.sources.reports import ReportWriter
from fitloom.sources.tables import load_table

SILHOUETTE_ANCHORS = 4096


def _load_plots(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "cover_plots").filter(
        F.col("cover_type").isNotNull()
    )


def _load_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load one label per plot. Rows sharing an id are exact duplicates, so two columns suffice to deduplicate."""
    return _load_plots(spark, sf_dir).select("plot_id", "cover_type").distinct()


def _numeric_feature_columns(plots_df: DataFrame) -> list[str]:
    return numeric_columns(plots_df.drop("plot_id", "cover_type").schema)


def _build_examples(plots_df: DataFrame) -> DataFrame:
    return materialise(to_examples(plots_df.distinct(), "plot_id", "cover_type"))


def _load_split_examples(
    spark: SparkSession, sf_dir: str, num_folds: int = 0
) -> DataFrame:
    return materialise(
        splits.stratified_split(
            _build_examples(_load_plots(spark, sf_dir)), "key", "label", folds=num_folds
        )
    )


def cover_class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each class's row count, its balancing weights, and whether it is the rarest class."""
    return class_weights(_load_labels(spark, sf_dir), "cover_type")


def cover_approx_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate medians for imputing all numeric features in one pass, including unlabelled plots."""
    plots_df = load_table(spark, sf_dir, "cover_plots")
    feature_cols = _numeric_feature_columns(plots_df)
    return approximate_medians(
        plots_df.select("plot_id", *feature_cols).distinct(),
        {name: F.col(name) for name in feature_cols},
    )


def cover_stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an exact 80/20 stratified split, and report single-row classes, which cannot appear in both splits."""
    labels_df = materialise(_load_labels(spark, sf_dir))
    single_row_classes = [
        label
        for label, size in class_sizes(labels_df, "cover_type").items()
        if size == 1
    ]
    ReportWriter(spark, "cover_stratified_split").summary(
        single_row_classes=single_row_classes
    )
    return splits.stratified_split(labels_df, "plot_id", "cover_type")


def cover_stratified_sample(
    spark: SparkSession, sf_dir: str, fraction: float = 0.25
) -> DataFrame:
    """Return a stratified sample of an exact fraction of the plots, numbered by id within each class."""
    sample_df = splits.stratified_sample(
        materialise(_load_labels(spark, sf_dir)), "plot_id", "cover_type", fraction
    )
    return with_ordered_rank(sample_df, ["cover_type"], ["plot_id"], "draw_no").select(
        "cover_type", "draw_no", "plot_id"
    )


def cover_stratified_folds(
    spark: SparkSession, sf_dir: str, num_folds: int = 3
) -> DataFrame:
    """Assign stratified cross-validation folds whose sizes differ by at most one, per class and overall."""
    return splits.stratified_folds(
        materialise(_load_labels(spark, sf_dir)), "plot_id", "cover_type", num_folds
    )


def _soil_baseline_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive confusion counts from aggregates for a baseline that predicts each soil's most frequent cover type."""
    plots_df = (
        _load_plots(spark, sf_dir).select("plot_id", "soil", "cover_type").distinct()
    )
    # Wrap the join key in a struct to make the join null-safe.
    counts_df = materialise_lookup(
        plots_df.groupBy(
            F.struct("soil").alias("soil"), F.col("cover_type").alias("actual")
        ).count()
    )
    modes_df = counts_df.groupBy("soil").agg(
        F.min_by("actual", F.struct(-F.col("count"), "actual")).alias("predicted")
    )
    return (
        lookup_join(counts_df, modes_df, ["soil"])
        .groupBy("actual", "predicted")
        .agg(F.sum("count").alias("row_count"))
    )


def cover_confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the confusion matrix for the soil-only baseline, including zero counts."""
    return metrics.confusion_matrix(_soil_baseline_counts(spark, sf_dir))


def cover_classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-class and overall precision, recall and F1 for the soil-only baseline."""
    return metrics.classification_report(_soil_baseline_counts(spark, sf_dir))


def cover_silhouette_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each cover type's silhouette score on the standardised numeric features, in linear time."""
    plots_df = _load_plots(spark, sf_dir)
    examples_df = _build_examples(
        plots_df.select("plot_id", "cover_type", *_numeric_feature_columns(plots_df))
    )
    classes = list(class_sizes(examples_df, "label"))
    labels_col = F.array(label_to_index(F.col("label"), classes)).alias("labels")
    points_df = examples_df.select(
        "key", fit_encoder(examples_df, scale=True).point().alias("point"), labels_col
    )
    cluster_stats = (
        cluster_quality(Points.of(points_df, "labels"), SILHOUETTE_ANCHORS)
        if classes
        else []
    )
    rows = [
        (classes[stats.cluster], stats.size, stats.silhouette)
        for stats in cluster_stats
    ]
    return create_small_dataframe(
        spark, rows, "cover_type int, size long, silhouette double"
    )


def cover_feature_importance(
    spark: SparkSession, sf_dir: str, num_trees: int = 30, max_depth: int = 8
) -> DataFrame:
    """Rank all encoded features by their impurity-based importance in a random forest."""
    forest_search = Search.fixed(
        fit_forest_classifier, trees=num_trees, max_depth=max_depth
    )
    importances_df = tune(
        _build_examples(_load_plots(spark, sf_dir)),
        {"forest": forest_search},
        WEIGHTED_F1,
    )["forest"].importances(spark)
    ReportWriter(spark, "cover_feature_importance").csv(
        feature_importance=importances_df
    )
    return importances_df
