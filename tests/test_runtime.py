"""Tests for shared storage, concurrent actions, hyperparameter search and lookup materialisation."""

from types import SimpleNamespace

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fitloom import runtime
from fitloom.operators.folds import k_fold_splits
from fitloom.operators.tuning import Goal, Search, tune


def test_temp_paths_are_under_configured_checkpoint_dir(spark):
    assert runtime.new_folder_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_concurrent_actions_preserve_order_and_local_properties(spark):
    spark_context = spark.sparkContext
    spark_context.setLocalProperty("purpose", "test")
    results = runtime.concurrent_map(
        spark, lambda item: (item, spark_context.getLocalProperty("purpose")), range(20)
    )
    assert results == [(item, "test") for item in range(20)]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_fold_preprocessing_and_oversampling_exclude_validation_rows(spark):
    rows = [
        (key, int(key < 6), (None if key == 19 else float(key % 2 * 100),), key % 2)
        for key in range(20)
    ]
    examples_df = runtime.create_small_dataframe(
        spark, rows, "key long, label int, inputs struct<x: double>, fold int"
    )

    def collect_feature_values(df) -> list[float]:
        return sorted(
            row[0] for row in df.select(vector_to_array("features")[0]).collect()
        )

    def stub_learner(training, quality):
        return SimpleNamespace(
            score=lambda df: (
                collect_feature_values(training.rows),
                collect_feature_values(df),
                quality,
            )
        )

    fold_features = []
    goal = Goal(
        lambda result: fold_features.append(result[:2]) or result[2], classes=(0, 1)
    )
    search = Search(
        stub_learner, {"quality": (0.1, 0.7, 0.7)}, draws=3, oversample=True
    )
    tuning_result = tune(examples_df, {"model": search}, goal, k_fold_splits(2))[
        "model"
    ]
    assert tuning_result.best == 1
    assert sorted(fold_features)[::3] == [
        ([0.0] * 14, [0.0] + [100.0] * 9),
        ([100.0] * 14, [0.0] * 10),
    ]


def test_sampled_hyperparameters_are_distinct_and_deterministic():
    search = Search(F.lit, {"a": range(5), "b": range(5)}, draws=12)
    assert (
        search.settings() == search.settings()
        and len({tuple(params.values()) for params in search.settings()}) == 12
    )


@pytest.mark.parametrize(
    ("rows", "source"), [(3, "LocalTableScan"), (4, "ExistingRDD")]
)
def test_only_small_lookups_are_inlined_in_query_plan(
    spark, monkeypatch, capsys, rows, source
):
    monkeypatch.setattr(runtime, "PINNED_ROWS", 3)
    lookup_df = runtime.materialise_lookup(spark.range(rows))
    lookup_df.explain()
    assert source in capsys.readouterr().out and lookup_df.count() == rows
