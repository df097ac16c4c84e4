"""Tests for ranking, joins, medians, splits, encoding, profiling and metrics on small in-memory tables."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fitloom.errors import InputError, TooLargeError
from fitloom.operators import encoding, joins, medians, metrics, ranking, splits
from fitloom.operators.cleaning import FINGERPRINT_COLUMN, to_examples, with_row_key
from fitloom.operators.profiling import profile_columns, histograms
from fitloom.runtime import create_small_dataframe
from tests.support.frames import assert_same_rows, to_pandas

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.fixture
def skewed() -> pd.DataFrame:
    """Return skewed data in which about half the rows share one group key and a few have a null key."""
    rng = np.random.default_rng(3)
    groups = rng.choice(
        np.array(["hot", "b", "c", None]), 400, p=[0.5, 0.3, 0.19, 0.01]
    )
    return pd.DataFrame(
        {"id": rng.permutation(400), "group": groups, "amount": rng.integers(0, 9, 400)}
    )


def test_running_totals_span_partitions(spark, skewed):
    actual = ranking.with_running_totals(
        spark.createDataFrame(skewed),
        ["group"],
        [F.desc("id")],
        {"sum": F.col("amount")},
    )
    amounts = (
        skewed.sort_values("id", ascending=False).groupby("group", dropna=False).amount
    )
    assert_same_rows(
        actual, skewed.assign(sum_total=amounts.transform("sum"), sum=amounts.cumsum())
    )


def test_bucketed_top_k_matches_partial_top_k(spark, skewed, monkeypatch):
    df = spark.createDataFrame(skewed)
    expected = to_pandas(ranking.top_k(df, ["group"], ["id"], 90))
    monkeypatch.setattr(ranking, "_PARTIAL_TOP_K", 10)
    assert_same_rows(ranking.top_k(df, ["group"], ["id"], 90), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_join_matches_unsalted_join(
    spark, skewed, monkeypatch, configure, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.createDataFrame(skewed)
    lookup_df = create_small_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("c", 3), ("absent", 4)],
        "group string, code int",
    )
    joined_df = joins.lookup_join(df, lookup_df, ["group"], how)
    assert_same_rows(joined_df, df.join(lookup_df, "group", how))
    assert (
        joined_df.where("group = 'hot'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_replicate_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "COPIES_PER_TASK", 4)
    counts = {"none": 0, "one": 1, "even": 8, "many": 11}
    replicated_df = joins.replicate_rows(
        create_small_dataframe(spark, counts.items(), "name string, copies long"),
        "copies",
    )
    assert Counter(row.name for row in replicated_df.collect()) == Counter(counts)


def test_exact_medians_refine_buckets_until_resolved(spark, monkeypatch):
    monkeypatch.setattr(medians, "ZOOM_BUCKETS", 4)
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        {
            "narrow": 1e9 + rng.random(300),
            "signed": rng.normal(size=300) * 10.0 ** rng.integers(-200, 200, 300),
            "tied": rng.choice([-0.0, 0.0, 1.0, np.inf, np.nan], 300),
            "empty": np.nan,
        }
    )
    filters = [F.lit(True), F.col("signed") > 0]
    actual = medians.exact_medians(
        spark.createDataFrame(pdf), list(map(F.col, pdf)), filters
    )
    for subset_medians, subset in zip(actual, (pdf, pdf[pdf.signed > 0])):
        assert subset_medians == [*subset.replace(np.inf, np.nan).median()[:3], None]


def test_encoder_fits_only_on_filtered_rows(spark):
    rows = [
        (1, 1.0, "b", True),
        (2, 2.0, "", None),
        (3, 3.0, "b", False),
        (4, 4.0, "", None),
    ]
    rows = [
        (*row, None, 0.1, 0)
        for row in [*rows, (5, math.nan, None, None), (6, 99.0, "unseen", True)]
    ]
    schema = "id long, `a.b` double, weight string, flag boolean, void double, same double, label int"
    examples_df = to_examples(
        create_small_dataframe(spark, rows, schema), "id", "label"
    )
    (encoder,) = encoding.fit_encoders(examples_df, [F.col("key") < 6], scale=True)
    one_hot_names = [
        "cat__weight_",
        "cat__weight_b",
        "cat__flag_false",
        "cat__flag_true",
    ]
    assert encoder.names == ["num__a.b", "num__same", *one_hot_names]
    features = dict(
        encoder.encode(examples_df).select("key", vector_to_array("features")).collect()
    )
    assert features[1] == pytest.approx([-1.5, 0, 0, 1, 0, 1])
    assert features[5] == pytest.approx([0, 0, 1, 0, 1, 0])
    assert features[6] == pytest.approx([96.5, 0, 0, 0, 0, 1])


def test_unseen_categories_encode_as_zeros_at_any_cardinality(spark):
    rows = [(1, "a", "x", 0), (2, "b", "x", 0), (3, "c", "x", 0), (4, "new", "new", 0)]
    examples_df = to_examples(
        create_small_dataframe(
            spark, rows, "id long, wide string, narrow string, y int"
        ),
        "id",
        "y",
    )
    encoded_df = encoding.fit_encoder(examples_df.where("key < 4")).encode(
        examples_df.where("key > 2")
    )
    assert dict(encoded_df.select("key", vector_to_array("features")).collect()) == {
        3: [0, 0, 1, 1],
        4: [0, 0, 0, 0],
    }


def test_encoder_raises_on_too_many_categories(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_CATEGORIES", 5)
    with pytest.raises(TooLargeError):
        encoding.fit_encoder(
            spark.range(6).select(F.struct(F.col("id").cast("string")).alias("inputs"))
        )


def test_non_unique_id_is_not_used_as_key_or_feature(spark):
    df, key = with_row_key(
        create_small_dataframe(
            spark, [(1, 5, 0), (1, 6, 0)], "`Row ID` int, x int, y int"
        )
    )
    assert key == FINGERPRINT_COLUMN and df.select(key).distinct().count() == 2
    assert to_examples(df, key, "y").schema["inputs"].dataType.names == ["x"]


def test_proportional_allocation_uses_largest_remainder_method():
    assert splits.allocate_proportionally({"a": 1, "b": 1, "c": 8}, 2) == {
        "a": 0,
        "b": 0,
        "c": 2,
    }
    assert splits.allocate_proportionally({2: 5, 1: 5}, 3) == {1: 2, 2: 1}
    assert (
        sum(
            splits.allocate_proportionally(
                {0: 10**13 + 1, 1: 3 * 10**12}, 10**12 + 7
            ).values()
        )
        == 10**12 + 7
    )


def test_splits_have_exact_sizes_regardless_of_partitioning(spark, skewed):
    input_df = spark.createDataFrame(skewed.fillna("rare").head(110))
    for split_fn, expected_sizes in [
        (lambda df: splits.random_split(df, "id", 0.1), {"train": 99, "test": 11}),
        (
            lambda df: splits.stratified_split(df, "id", "group"),
            {"train": 88, "test": 22},
        ),
        (
            lambda df: splits.three_way_split(df, "id", "group"),
            {"train": 77, "test": 17, "validation": 16},
        ),
    ]:
        actual = to_pandas(split_fn(input_df))
        assert Counter(actual.split) == expected_sizes
        assert_same_rows(split_fn(input_df.repartition(7, "amount")), actual)


def test_cross_validation_folds_divide_each_training_class_evenly(spark, skewed):
    actual = to_pandas(
        splits.stratified_split(
            spark.createDataFrame(skewed.fillna("rare")), "id", "group", folds=4
        )
    )
    assert (actual.fold.isna() == (actual.split == "test")).all()
    fold_sizes = pd.crosstab(actual.group, actual.fold)
    assert (
        list(fold_sizes.columns) == [0, 1, 2, 3]
        and np.ptp(fold_sizes.to_numpy(), axis=1).max() <= 1
    )


@pytest.mark.parametrize("fraction", [0, -0.1, 1.01, math.nan])
def test_stratified_sample_raises_on_invalid_fraction(spark, fraction):
    with pytest.raises(InputError):
        splits.stratified_sample(spark.range(1), "id", "id", fraction)


def test_profiling_handles_constant_and_all_null_columns(spark):
    df = create_small_dataframe(
        spark, [(0.0, None), (-0.0, None), (math.nan, None)], "zero double, void double"
    )
    assert sorted(profile_columns(df).collect()) == [
        ("void", "numeric", 3, 3, 0),
        ("zero", "numeric", 3, 1, 1),
    ]
    bins_df = histograms(df, {"seven": F.lit(7.0), "void": F.col("void")}, 2)
    assert sorted(bins_df.collect()) == [
        ("seven", 0, 6.5, 7.0, 0),
        ("seven", 1, 7.0, 7.5, 3),
    ]


def test_binary_metrics_per_group(spark):
    groups = {
        "mixed": [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)],
        "tied": [(0, 0.5), (1, 0.5)],
        "no positives": [(0, 0.2), (0, 0.3)],
    }
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    counts_df = metrics.cumulative_score_counts(
        create_small_dataframe(
            spark, rows, "model string, label int, probability double"
        ),
        ["model"],
    )
    actual = {
        row.model: row[3:]
        for row in metrics.binary_metrics(counts_df, ["model"]).collect()
    }
    assert actual["mixed"] == pytest.approx((0.75, 1, 0.5, 2 / 3, 0.75, 5 / 6))
    assert actual["tied"] == pytest.approx((0.5, 0.5, 1, 2 / 3, 0.5, 0.5))
    assert actual["no positives"] == (1, 0, 0, 0, None, None)
    curve_df = (
        metrics.precision_recall_curve(counts_df, ["model"])
        .where("model = 'no positives'")
        .orderBy("point_no")
    )
    assert [row.recall for row in curve_df.collect()] == [0, 1, 1]


def test_macro_f1_includes_classes_only_seen_in_predictions(spark):
    predictions_df = create_small_dataframe(
        spark,
        [("a", "a"), ("a", "c"), ("b", "b"), ("b", "b")],
        "label string, prediction string",
    )
    counts_df = metrics.confusion_counts(predictions_df)
    assert tuple(metrics.multiclass_metrics(counts_df).first()) == pytest.approx(
        (4, 0.75, 5 / 9, 5 / 6)
    )
    assert metrics.confusion_matrix(counts_df, classes="abcd").count() == 16


def test_r2_with_constant_labels(spark):
    rows = [("exact", 0.1, 0.1)] * 3 + [("off", 0.0, 1e-3)] * 3
    predictions_df = create_small_dataframe(
        spark, rows, "model string, label double, prediction double"
    )
    actual = metrics.regression_metrics(predictions_df, ["model"])
    assert {row.model: (row.r2, round(row.mape)) for row in actual.collect()} == {
        "exact": (1, 0),
        "off": (0, 10**8),
    }
