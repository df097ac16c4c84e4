"""Queries on `loan_applications`. Rows are deduplicated; the label is 1 for approved and 0 for rejected."""

from collections.abc import Mapping

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.parsing import finite_or_null, token
from fitloom.operators import metrics
from fitloom.operators.cleaning import labelled, to_examples
from fitloom.operators.encoding import fit_encoder
from fitloom.operators.folds import k_fold_splits
from fitloom.operators.labels import class_sizes, parse_binary_label
from fitloom.operators.learners import logistic
from fitloom.operators.neighbours import nearest_neighbours
from fitloom.operators.oversampling import (
    SMOTE_NEIGHBOURS,
    minority_deficit,
    generate_smote_rows,
)
from fitloom.operators.splits import stratified_folds, stratified_split
from fitloom.operators.tuning import (
    BINARY_F1,
    Search,
    TuningResult,
    mean_cv_score,
    score_models_wide,
    build_search_report,
    tune,
)
from fitloom.plans.common import filter_test_rows, filter_train_rows
from fitloom.plans.loans.rules import explain_decisions
from fitloom.plans.loans.study import (
    NUM_FOLDS,
    FULL_SEARCHES,
    report_label_mapping,
    run_loan_study,
)
from fitloom.runtime import run_concurrently, materialise, create_small_dataframe
from fitloom.sources.reports import ReportWriter
from fitloom.sources.tables import load_table


def _load_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    loans_df = load_table(spark, sf_dir, "loan_applications").distinct()
    return materialise(
        labelled(
            to_examples(
                loans_df,
                "loan_id",
                "loan_status",
                parse_binary_label(F.col("loan_status")),
            )
        )
    )


def loan_target_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each loan's normalised status and 0/1 label; unknown statuses get a null label and are quarantined."""
    loans_df = materialise(load_table(spark, sf_dir, "loan_applications").distinct())
    status = F.col("loan_status")
    report_label_mapping(
        loans_df,
        "loan_status",
        parse_binary_label(status),
        ReportWriter(spark, "loan_target_encoding"),
    )
    return loans_df.select(
        "loan_id",
        token(status).alias("token"),
        parse_binary_label(status).alias("label"),
    )


def _bureau_score_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    loans_df = (
        load_table(spark, sf_dir, "loan_applications")
        .select("loan_id", "loan_status", "bureau_score")
        .distinct()
    )
    scored_df = loans_df.select(
        parse_binary_label(F.col("loan_status")), finite_or_null(F.col("bureau_score"))
    ).toDF("label", "probability")
    return metrics.cumulative_score_counts(scored_df.dropna())


def loan_score_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the bureau score as an approval predictor: metrics at threshold 0.5, exact ROC AUC and average precision."""
    return metrics.binary_metrics(_bureau_score_counts(spark, sf_dir))


def loan_precision_recall_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct bureau score."""
    return metrics.precision_recall_curve(_bureau_score_counts(spark, sf_dir))


def _load_minority_class(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, int, int]:
    """Return the minority class's unscaled feature vectors, its label and the row count needed to balance the classes."""
    examples = _load_examples(spark, sf_dir)
    encoder, class_counts = run_concurrently(
        spark, lambda: fit_encoder(examples), lambda: class_sizes(examples, "label")
    )
    minority_label, deficit = minority_deficit(class_counts)
    encoded_df = encoder.encode(examples.filter(F.col("label") == minority_label))
    return (
        encoded_df.select("key", vector_to_array("features").alias("point")),
        minority_label,
        deficit,
    )


def loan_minority_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each minority-class loan's five exact nearest neighbours within that class."""
    points_df, _, _ = _load_minority_class(spark, sf_dir)
    return nearest_neighbours(points_df, SMOTE_NEIGHBOURS).toDF(
        "loan_id", "rank", "neighbour_id", "distance"
    )


def loan_smote(
    spark: SparkSession, sf_dir: str, approximate: bool = False
) -> DataFrame:
    """Generate enough SMOTE rows to balance the classes, each interpolated between two minority-class neighbours."""
    points_df, minority_label, deficit = _load_minority_class(spark, sf_dir)
    synthetic_df = generate_smote_rows(points_df, deficit, approximate=approximate)
    output_df = synthetic_df.select(
        "synthetic_no", F.lit(minority_label), "source", "neighbour", "step", "point"
    )
    return output_df.toDF(
        "synthetic_no", "label", "source_id", "neighbour_id", "step", "features"
    )


def loan_smote_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `loan_smote` with approximate neighbours from random-projection LSH, with recall measured on probe rows."""
    return loan_smote(spark, sf_dir, approximate=True)


def loan_logistic_scores(spark: SparkSession, sf_dir: str, c: float = 1.0) -> DataFrame:
    """Predict each test loan's approval probability with class-weighted, L2-regularised logistic regression."""
    split_df = materialise(
        stratified_split(_load_examples(spark, sf_dir), "key", "label")
    )
    search = Search.fixed(logistic, c=c, class_weight="balanced")
    model = tune(filter_train_rows(split_df), {"logistic": search}, BINARY_F1)[
        "logistic"
    ]
    ReportWriter(spark, "loan_logistic_scores").csv(
        coefficients=model.importances(spark)
    )
    scored_df = model.score(filter_test_rows(split_df)).select(
        "key", "label", "probability", "prediction"
    )
    return scored_df.toDF("loan_id", "label", "probability", "predicted")


def _cross_validate(
    spark: SparkSession, sf_dir: str, model_name: str, job_name: str, **grid: list
) -> tuple[TuningResult, DataFrame]:
    """Cross-validate one search on all labelled loans, and write the refitted best model's parameters and importances."""
    folds_df = materialise(
        stratified_folds(
            _load_examples(spark, sf_dir), "key", "label", NUM_FOLDS, even_totals=False
        )
    )
    result = tune(
        folds_df,
        {model_name: FULL_SEARCHES[model_name].narrowed(**grid)},
        BINARY_F1,
        k_fold_splits(NUM_FOLDS),
    )[model_name]
    reports = ReportWriter(spark, job_name)
    reports.settings("best_model_params", {model_name: result.setting})
    reports.csv(feature_importance=result.importances(spark))
    return result, folds_df


def loan_logistic_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-fold F1 for five regularisation strengths over four folds, refitting all preprocessing in each fold."""
    result, folds_df = _cross_validate(
        spark, sf_dir, "logistic_weighted", "loan_logistic_search"
    )
    fold_sizes = class_sizes(folds_df, "fold")
    rows = [
        (
            index + 1,
            fold,
            params["c"],
            fold_sizes.get(fold, 0),
            f1 or 0.0,
            index == result.best,
        )
        for index, params in enumerate(result.search.settings())
        for fold, f1 in enumerate(result.scores[index])
    ]
    schema = "setting_no int, fold int, c double, validation_rows long, f1 double, is_best boolean"
    return create_small_dataframe(spark, rows, schema)


def loan_tree_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-fold F1 for twelve sampled decision tree configurations on the same four folds, flagging the best."""
    result, _ = _cross_validate(
        spark, sf_dir, "tree_weighted", "loan_tree_search", min_split=[2]
    )
    rows = []
    for index, params in enumerate(result.search.settings()):
        scores = [f1 or 0.0 for f1 in result.scores[index]]
        param_values = params["max_depth"], params["min_leaf"], params["criterion"]
        rows += [
            (
                index + 1,
                fold,
                *param_values,
                f1,
                mean_cv_score(scores),
                index == result.best,
            )
            for fold, f1 in enumerate(scores)
        ]
    schema = (
        "setting_no int, fold int, max_depth int, min_leaf int, criterion string, "
        "f1 double, mean_f1 double, is_best boolean"
    )
    return create_small_dataframe(spark, rows, schema)


def loan_tree_scores(
    spark: SparkSession, sf_dir: str, searches: Mapping[str, Search] = FULL_SEARCHES
) -> DataFrame:
    """Predict every loan's approval probability with a class-weighted tree and a tree trained with SMOTE."""
    split_df = materialise(
        stratified_split(_load_examples(spark, sf_dir), "key", "label", folds=NUM_FOLDS)
    )
    tree_searches = {name: searches[name] for name in ("tree_weighted", "tree_smote")}
    models = tune(
        filter_train_rows(split_df), tree_searches, BINARY_F1, k_fold_splits(NUM_FOLDS)
    )
    ReportWriter(spark, "loan_tree_scores").settings(
        "searches", build_search_report(models)
    )
    scored_df = score_models_wide(models, split_df, "probability").select(
        "key", "split", "label", *tree_searches
    )
    return scored_df.toDF(
        "loan_id", "split", "label", "weighted_probability", "smote_probability"
    )


def loan_decision_rules(
    spark: SparkSession, sf_dir: str, search: Search = FULL_SEARCHES["tree_weighted"]
) -> DataFrame:
    """Return one rule per node of a tuned decision tree, with counts of the train and test loans that reach it."""
    return explain_decisions(
        _load_examples(spark, sf_dir),
        ReportWriter(spark, "loan_decision_rules"),
        search,
    )


def loan_approval_study(
    spark: SparkSession, sf_dir: str, searches: Mapping[str, Search] = FULL_SEARCHES
) -> DataFrame:
    """Run the full imbalanced classification study and return its four models ranked by test F1."""
    return run_loan_study(
        load_table(spark, sf_dir, "loan_applications"),
        ReportWriter(spark, "loan_approval_study"),
        searches,
    )
