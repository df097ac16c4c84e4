"""Imbalanced classification study: logistic regression and decision trees, comparing class weights with SMOTE."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.parsing import token
from fitloom.functions.roles import require_role_column, quoted_col
from fitloom.operators import metrics
from fitloom.operators.cleaning import labelled, to_examples, with_row_key
from fitloom.operators.folds import k_fold_splits
from fitloom.operators.forests import decision_tree
from fitloom.operators.labels import (
    infer_binary_mappings,
    class_sizes,
    parse_binary_label,
)
from fitloom.operators.learners import BINARY_CLASSES, UNLIMITED_DEPTH, logistic
from fitloom.operators.ranking import build_leaderboard
from fitloom.operators.splits import stratified_split
from fitloom.operators.tuning import (
    BINARY_F1,
    Search,
    score_models_long,
    build_search_report,
    tune,
)
from fitloom.plans.common import (
    filter_test_rows,
    filter_train_rows,
    deduplicate_with_counts,
)
from fitloom.runtime import collect_bounded, run_concurrently, materialise
from fitloom.sources.csv_files import read_csv
from fitloom.sources.reports import ReportWriter

NUM_FOLDS = 4
MAX_DISTINCT_LABELS = 1000

# Hyperparameter search spaces. The SMOTE searches omit class weights because oversampling already balances the classes.
LOGISTIC_GRID = {"c": (0.1, 0.3, 1.0, 3.0, 10.0)}
TREE_GRID = {
    "max_depth": (3, 5, 8, 12, UNLIMITED_DEPTH),
    "min_split": (2, 5, 10, 20),
    "min_leaf": (1, 2, 5, 10),
    "criterion": ("gini", "entropy"),
}
PRUNING_PARAMS = ("max_depth", "min_split")
BALANCED_WEIGHT_GRID = {"class_weight": ("balanced",)}
FULL_SEARCHES = {
    "logistic_weighted": Search(
        logistic, LOGISTIC_GRID | BALANCED_WEIGHT_GRID, draws=10
    ),
    "tree_weighted": Search(
        decision_tree, TREE_GRID | BALANCED_WEIGHT_GRID, draws=12, nested=PRUNING_PARAMS
    ),
    "logistic_smote": Search(logistic, LOGISTIC_GRID, draws=10, oversample=True),
    "tree_smote": Search(
        decision_tree, TREE_GRID, draws=12, oversample=True, nested=PRUNING_PARAMS
    ),
}
# The same search spaces with fewer sampled configurations.
LIGHT_SEARCHES = {
    name: search.narrowed(draws=2 if search.learner is logistic else 4)
    for name, search in FULL_SEARCHES.items()
}


def report_label_mapping(
    df: DataFrame, target: str, label: Column, reports: ReportWriter
) -> None:
    """Write the mapping from raw target values to labels, and quarantine rows with a null label."""
    grouped = df.groupBy(quoted_col(target).alias("raw_value"), label.alias("label"))
    run_concurrently(
        df.sparkSession,
        lambda: reports.csv(label_mapping=grouped.agg(F.count("*").alias("row_count"))),
        lambda: reports.table("quarantine", df.filter(label.isNull())),
    )


def build_label_parser(
    df: DataFrame, target: str, positive: str | None = None, text_order: bool = False
) -> Callable[[Column], Column]:
    """Return a function that parses the target column into 0/1 labels.

    If `positive` is given, it maps to 1 and any other non-empty value to 0. Otherwise numeric 0 and 1 are
    preserved and other values are matched against the known label strings. A target with two distinct
    strings, one of them unrecognised, is encoded in sort order only if `text_order` is set.
    """
    if positive is not None:
        return lambda col: F.when(
            token(col) != "", (token(col) == token(F.lit(positive))).cast("int")
        )
    raw_values_df = df.select(
        F.lit(target).alias("source"),
        quoted_col(target).cast("string").alias("raw_value"),
    ).dropna()
    allowed_rules = ["numeric", "order"] if text_order else ["numeric"]
    mappings_df = infer_binary_mappings(raw_values_df, "source").filter(
        F.col("rule").isin(allowed_rules)
    )
    pairs = collect_bounded(
        mappings_df.select("raw_value", "label"),
        MAX_DISTINCT_LABELS,
        "spellings of the target",
    )
    if not pairs:
        return parse_binary_label
    label_map = F.create_map(*(F.lit(item) for pair in pairs for item in pair))
    return lambda col: F.try_element_at(label_map, col.cast("string"))


def compare_classifiers(
    split_df: DataFrame, searches: Mapping[str, Search], reports: ReportWriter
) -> DataFrame:
    """Tune the models, rank them by test F1, recall and precision, and report the best model's feature importances.

    The best model is selected on the test set, so its score is slightly optimistic.
    """
    models = tune(
        filter_train_rows(split_df), searches, BINARY_F1, k_fold_splits(NUM_FOLDS)
    )
    scored_df = score_models_long(
        models, filter_test_rows(split_df), ["probability", "prediction"]
    )
    score_counts_df = materialise(metrics.cumulative_score_counts(scored_df, ["model"]))
    metrics_df = (
        metrics.binary_metrics(score_counts_df, ["model"])
        .drop("positives")
        .withColumnRenamed("row_count", "test_rows")
    )
    leaderboard_df = build_leaderboard(
        metrics_df, F.desc("f1"), F.desc("recall"), F.desc("precision"), "model"
    )
    best_name = leaderboard_df.first().model
    reports.csv(
        model_comparison_binary=leaderboard_df,
        confusion_counts=metrics.confusion_matrix(
            metrics.confusion_counts(scored_df, ["model"]), ["model"], BINARY_CLASSES
        ),
        precision_recall_curves=metrics.precision_recall_curve(
            score_counts_df, ["model"]
        ),
        feature_importance_best_model=models[best_name].importances(
            split_df.sparkSession
        ),
    )
    reports.settings("best_model_params", {best_name: models[best_name].setting})
    reports.settings("searches", build_search_report(models))
    return leaderboard_df


def run_loan_study(
    raw_df: DataFrame,
    reports: ReportWriter,
    searches: Mapping[str, Search] = FULL_SEARCHES,
    label_parser: Callable[[Column], Column] = parse_binary_label,
) -> DataFrame:
    """Run the study, resolving column roles from the headers, and return the model comparison."""
    target = require_role_column(raw_df.columns, "loans", "target")
    label = label_parser(quoted_col(target))
    deduplicated_df, dedup_stats = deduplicate_with_counts(raw_df)
    examples = labelled(to_examples(*with_row_key(deduplicated_df), target, label))
    split_df, _ = run_concurrently(
        raw_df.sparkSession,
        lambda: materialise(
            stratified_split(examples, "key", "label", folds=NUM_FOLDS)
        ),
        lambda: report_label_mapping(deduplicated_df, target, label, reports),
    )
    class_counts = class_sizes(filter_train_rows(split_df), "label")
    reports.summary(**dedup_stats, target=target, training_class_counts=class_counts)
    if len(class_counts) < 2:
        raise InputError(f"The training rows of {target} must hold both classes.")
    return compare_classifiers(split_df, searches, reports)


def run(
    spark: SparkSession,
    csv: str,
    output: str | None = None,
    positive: str | None = None,
    text_order: bool = False,
    light: bool = False,
) -> DataFrame:
    """Tune and compare loan approval classifiers on a CSV with a header row."""
    raw_df = read_csv(spark, csv)
    label_parser = build_label_parser(
        raw_df,
        require_role_column(raw_df.columns, "loans", "target"),
        positive,
        text_order,
    )
    return run_loan_study(
        raw_df,
        ReportWriter(spark, "loan_approval_study", output),
        LIGHT_SEARCHES if light else FULL_SEARCHES,
        label_parser,
    )
