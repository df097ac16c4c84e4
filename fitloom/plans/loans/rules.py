"""Explainability job: export a tuned loan approval tree as a rule table with per-node loan counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.roles import require_role_column, quoted_col
from fitloom.operators import metrics
from fitloom.operators.cleaning import labelled, to_examples, with_row_key
from fitloom.operators.encoding import Encoder
from fitloom.operators.folds import k_fold_splits
from fitloom.operators.labels import class_sizes
from fitloom.operators.splits import TEST, TRAIN, stratified_split
from fitloom.operators.trees import LEAF, Tree
from fitloom.operators.tuning import BINARY_F1, Search, build_search_report, tune
from fitloom.plans.common import filter_test_rows, filter_train_rows
from fitloom.plans.loans.study import NUM_FOLDS, FULL_SEARCHES, build_label_parser
from fitloom.runtime import materialise, create_small_dataframe
from fitloom.sources.csv_files import read_csv
from fitloom.sources.reports import ReportWriter

RULES_SCHEMA = (
    "path string, feature string, threshold double, category string, "
    "train_rows long, train_positives long, test_rows long, test_positives long, probability double"
)


def build_rule_table(spark: SparkSession, tree: Tree, encoder: Encoder) -> DataFrame:
    """Describe each node of a binary classifier by its input column, positive-class `probability` and `fill_value`.

    After imputation, a numeric value goes left if it is at most `threshold`, and a categorical one if it differs from `category`.
    """
    numeric_specs = [
        (feature.column, None, str(feature.median)) for feature in encoder.numbers
    ]
    feature_specs = numeric_specs + [
        (feature.column, value, feature.mode)
        for feature in encoder.categories
        for value in feature.values
    ]
    rows = []
    for path, feature_index, threshold, class_probs in zip(
        tree.paths(), tree.features, tree.thresholds, tree.values
    ):
        column, category, fill_value = (
            (None, None, None)
            if feature_index == LEAF
            else feature_specs[feature_index]
        )
        rows.append(
            (
                path,
                column,
                threshold if LEAF < feature_index < len(numeric_specs) else None,
                category,
                class_probs[1],
                fill_value,
            )
        )
    schema = "path string, feature string, threshold double, category string, probability double, fill_value string"
    return create_small_dataframe(spark, rows, schema)


def count_rows_per_node(encoded_df: DataFrame, tree: Tree) -> DataFrame:
    """Count train and test rows and positives per visited node `path`. Only leaf counts are exploded, not input rows."""
    leaf_counts_df = encoded_df.groupBy(
        tree.leaf_path(F.col("features")).alias("leaf"), "split", "label"
    ).count()
    exploded_df = leaf_counts_df.withColumn(
        "turns", F.explode(F.sequence(F.lit(0), F.length("leaf")))
    )
    count_exprs = {"rows": F.col("count"), "positives": F.col("count") * F.col("label")}
    return exploded_df.groupBy(F.left("leaf", "turns").alias("path")).agg(
        *(
            F.sum(F.when(F.col("split") == split, count_expr).otherwise(0)).alias(
                f"{split}_{name}"
            )
            for split in (TRAIN, TEST)
            for name, count_expr in count_exprs.items()
        )
    )


def explain_decisions(
    examples: DataFrame,
    reports: ReportWriter,
    search: Search = FULL_SEARCHES["tree_weighted"],
) -> DataFrame:
    """Tune a tree on 80% of the materialised, binary-labelled examples, then write and return one row per node.

    `path` encodes the branches from the root as L and R. The result is empty unless the training set has both classes.
    """
    spark = examples.sparkSession
    split_df = materialise(stratified_split(examples, "key", "label", folds=NUM_FOLDS))
    empty_df = create_small_dataframe(spark, [], RULES_SCHEMA)
    if len(class_sizes(filter_train_rows(split_df), "label")) < 2:
        return empty_df
    models = tune(
        filter_train_rows(split_df),
        {"tree": search},
        BINARY_F1,
        k_fold_splits(NUM_FOLDS),
    )
    encoder, (tree,) = models["tree"].encoder, models["tree"].model.trees

    nodes_df = build_rule_table(spark, tree, encoder).join(
        count_rows_per_node(encoder.encode(split_df), tree), "path"
    )
    rules_df = reports.table("rules", nodes_df.select(*empty_df.columns, "fill_value"))
    fill_values = [(feature.column, str(feature.median)) for feature in encoder.numbers]
    fill_values += [(feature.column, feature.mode) for feature in encoder.categories]
    metrics_df = metrics.binary_metrics(
        metrics.cumulative_score_counts(
            models["tree"].score(filter_test_rows(split_df))
        )
    )
    reports.csv(
        fill_values=create_small_dataframe(
            spark, fill_values, "feature string, fill_value string"
        ).coalesce(1),
        test_metrics=metrics_df.select(
            "accuracy", "precision", "recall", "f1", "roc_auc"
        ),
    )
    reports.settings("best_model_params", build_search_report(models))
    return rules_df.drop("fill_value")


def run(
    spark: SparkSession,
    csv: str,
    output: str | None = None,
    positive: str | None = None,
    text_order: bool = False,
) -> DataFrame:
    """Explain the loan decisions in a CSV with a header row, using the rules of a tuned decision tree."""
    raw_df = read_csv(spark, csv)
    target = require_role_column(raw_df.columns, "loans", "target")
    label = build_label_parser(raw_df, target, positive, text_order)(quoted_col(target))
    examples = labelled(
        to_examples(*with_row_key(materialise(raw_df.distinct())), target, label)
    )
    return explain_decisions(
        materialise(examples), ReportWriter(spark, "loan_decision_rules", output)
    )
