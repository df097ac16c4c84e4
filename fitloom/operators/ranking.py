"""Ranks, running totals and top-k that never sort a whole table or group in one task.

Rows are split into buckets along the sort order. Each bucket is ranked independently and offset by
the totals of the preceding buckets, so only one row per bucket has to be gathered in a single task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from fitloom.functions.randomness import SEED, shuffle_key
from fitloom.runtime import (
    collect_bounded,
    materialise,
    get_shuffle_partitions,
    create_small_dataframe,
)

BUCKETS_PER_PARTITION = 8
MAX_CONTESTANTS = 10_000

# Up to this k, Spark limits each group to its top k rows before the shuffle.
_PARTIAL_TOP_K = 1000


def _grouped_offsets(
    bucket_totals: DataFrame, groups: Sequence[str], total_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*(F.col("_slot")[name] for name in groups)).orderBy(
        "_slot._bucket"
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = [
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0)) for name in total_cols
    ]
    return bucket_totals.select(
        "_slot", *offsets, *(F.sum(name).over(full_window) for name in total_cols)
    )


def _global_offsets(bucket_totals: DataFrame, total_cols: Sequence[str]) -> DataFrame:
    """Compute ungrouped offsets on the driver. With one row per bucket, they are small enough to broadcast."""
    rows, running_totals = [], [0] * len(total_cols)
    for bucket_key, *amounts in sorted(bucket_totals.collect()):
        rows.append((tuple(bucket_key), *running_totals))
        running_totals = [
            total + amount for total, amount in zip(running_totals, amounts)
        ]
    value_fields = [StructField(str(i), LongType()) for i in range(2 * len(total_cols))]
    schema = StructType([bucket_totals.schema["_slot"], *value_fields])
    return F.broadcast(
        create_small_dataframe(
            bucket_totals.sparkSession,
            [(*row, *running_totals) for row in rows],
            schema,
        )
    )


def _bucketed_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Like `with_running_totals`, given a low-cardinality `bucket` that is non-decreasing in the sort order."""
    # Wrapping the join key in a struct makes the join null-safe for group values.
    bucketed = df.withColumn("_slot", F.struct(*groups, bucket.alias("_bucket")))
    bucket_totals = bucketed.groupBy("_slot").agg(
        *(F.sum(value).alias(name) for name, value in amounts.items())
    )
    total_cols = list(amounts)
    offsets = (
        _grouped_offsets(bucket_totals, groups, total_cols)
        if groups
        else _global_offsets(bucket_totals, total_cols)
    )

    temp_cols = ["_slot", *(f"_before_{name}" for name in total_cols)]
    joined = bucketed.join(
        offsets.toDF(*temp_cols, *(f"{name}_total" for name in total_cols)), "_slot"
    )
    bucket_window = (
        Window.partitionBy("_slot")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(f"_before_{name}") + F.sum(value).over(bucket_window)
        for name, value in amounts.items()
    }
    return joined.withColumns(running_totals).drop(*temp_cols)


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each integer amount's running total as `name` and its group total as `name_total`.

    The sort order must have no ties. Spark's range partitions are used as the buckets.
    """
    partitioned = df.repartitionByRange(*groups, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range bounds are sampled, so materialise to ensure both branches of the plan see the same partitions.
    return _bucketed_running_totals(
        materialise(partitioned), groups, F.col("_range"), order, amounts
    ).drop("_range")


def with_ordered_rank(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add the 1-based row number within each group as `name` and the group size as `name_total`."""
    return with_running_totals(df, groups, order, {name: F.lit(1)})


def hash_bucket(df: DataFrame, ticket: str) -> Column:
    """Return a prefix of the hex hash column `ticket`. Hashes are uniform, so buckets are balanced and fit in a task."""
    return F.substring(
        ticket,
        1,
        math.ceil(math.log(BUCKETS_PER_PARTITION * get_shuffle_partitions(df), 16)),
    )


def with_random_rank(
    df: DataFrame, groups: Sequence[str], key: str, name: str, seed: int = SEED
) -> DataFrame:
    """Like `with_ordered_rank`, but in a reproducible random order."""
    hashed = df.withColumn("_ticket", shuffle_key(seed, key))
    bucket = hash_bucket(hashed, "_ticket")
    return _bucketed_running_totals(
        hashed, groups, bucket, ["_ticket", key], {name: F.lit(1)}
    ).drop("_ticket")


def top_k(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first k rows of each group, ranked from 1."""
    if k <= _PARTIAL_TOP_K:
        ranked = df.withColumn(
            name, F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
        )
    else:
        ranked = with_ordered_rank(df, groups, order, name).drop(f"{name}_total")
    return ranked.filter(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))


def build_leaderboard(scores: DataFrame, *order: Column | str) -> DataFrame:
    """Sort the scores (one row per model) and add a 1-based `rank`, collecting them so they are computed only once."""
    rows = collect_bounded(scores.orderBy(*order), MAX_CONTESTANTS, "models")
    schema = StructType([*scores.schema.fields, StructField("rank", IntegerType())])
    ranked = [(*row, rank) for rank, row in enumerate(rows, start=1)]
    return create_small_dataframe(scores.sparkSession, ranked, schema).coalesce(1)
