"""Random splits, samples and folds with exact sizes.

Rows are selected by their rank on a seeded hash of a unique key, so results do not depend on row
order or partitioning. The input is scanned several times; materialise it if it is expensive to compute.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.errors import InputError
from fitloom.functions.randomness import SEED, shuffle_key
from fitloom.operators.joins import lookup_join, replicate_rows
from fitloom.operators.labels import MAX_CLASSES, class_sizes
from fitloom.operators.ranking import with_random_rank, hash_bucket
from fitloom.runtime import (
    collect_bounded,
    materialise,
    materialise_lookup,
    create_small_dataframe,
)

TEST_FRACTION = 0.2
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
UNLABELLED = "unlabelled"


def to_exact_fraction(fraction: float) -> Fraction:
    """Convert a float in (0, 1] to its exact decimal fraction, so that 0.3 of 10 rows is exactly 3."""
    if not 0 < fraction <= 1:
        raise InputError(f"A share must lie in (0, 1], not at {fraction}.")
    return Fraction(str(fraction))


def allocate_proportionally(sizes: Mapping, num_rows: int) -> dict:
    """Allocate `num_rows` across classes in proportion to their sizes, using the largest remainder method.

    Ties are broken by the smaller label.
    """
    total = max(sum(sizes.values()), 1)
    quotas = {label: num_rows * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(num_rows * sizes[label] % total), label)
    )
    for label in by_remainder[: num_rows - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _holdout_counts(sizes: Mapping, fraction: float) -> dict:
    return allocate_proportionally(
        sizes, math.ceil(to_exact_fraction(fraction) * sum(sizes.values()))
    )


def _with_class_value(
    df: DataFrame, values: Mapping, col_name: str, data_type: str
) -> DataFrame:
    """Add a column that maps each row's `_class` to its value. The class count is bounded, so broadcasting is safe."""
    if len(values) == 1:
        return df.withColumn(col_name, F.lit(*values.values()).cast(data_type))
    schema = StructType(
        [df.schema["_class"], *StructType.fromDDL(f"{col_name} {data_type}")]
    )
    return df.join(
        F.broadcast(create_small_dataframe(df.sparkSession, values.items(), schema)),
        "_class",
    )


def _hashes_at_ranks(
    hashed: DataFrame, bucket_counts: DataFrame, ranks: Mapping
) -> dict[tuple, str]:
    """Return the hash at each requested 1-based rank, keyed by (class, rank). Only buckets with those ranks are sorted."""
    running_count = F.sum("count").over(Window.partitionBy("_class").orderBy("_bucket"))
    bucket_ranges = _with_class_value(
        bucket_counts.withColumn("before", running_count - F.col("count")),
        ranks,
        "places",
        "array<long>",
    )
    exploded = bucket_ranges.withColumn("place", F.explode(F.array_distinct("places")))
    target_buckets = exploded.filter("place between before + 1 and before + count")
    candidates = hashed.select("_class", "_bucket", "_ticket").join(
        F.broadcast(target_buckets), ["_class", "_bucket"]
    )
    ranked = candidates.withColumn(
        "inside",
        F.row_number().over(Window.partitionBy("_class", "place").orderBy("_ticket")),
    )
    matches = (
        ranked.filter("before + inside = place")
        .select("_class", "place", "_ticket")
        .collect()
    )
    return {(cls, rank): row_hash for cls, rank, row_hash in matches}


def _with_split_index(
    df: DataFrame,
    key: str,
    label: Column,
    compute_quotas: Callable[[Mapping], Sequence[Mapping]],
    seed: int,
) -> DataFrame:
    """Add the split index as `_lot`. In hash order, each class fills its quota for split 0, then split 1, and so on.

    `compute_quotas` derives the quotas from the class sizes; remaining rows go to one extra split. The full
    dataset is not shuffled: each row just compares its hash with the last hash of every split.
    """
    hashed = df.withColumns(
        {"_class": label, "_ticket": shuffle_key(seed, key)}
    ).dropna(subset="_class")
    hashed = hashed.withColumn("_bucket", hash_bucket(hashed, "_ticket"))
    bucket_counts = materialise_lookup(hashed.groupBy("_class", "_bucket").count())
    sizes = dict(
        sorted(
            collect_bounded(
                bucket_counts.groupBy("_class").sum("count"), MAX_CLASSES, "classes"
            )
        )
    )

    quotas = compute_quotas(sizes)
    end_ranks = {cls: list(accumulate(quota[cls] for quota in quotas)) for cls in sizes}
    hashes = _hashes_at_ranks(hashed, bucket_counts, end_ranks)
    boundaries = {
        cls: [hashes.get((cls, rank), "") for rank in end_ranks[cls]] for cls in sizes
    }
    past_boundary = [
        (F.col("_ticket") > F.col("_lasts")[i]).cast("int") for i in range(len(quotas))
    ]
    return _with_class_value(hashed, boundaries, "_lasts", "array<string>").withColumn(
        "_lot", sum(past_boundary)
    )


def _split_name_column(*names: str) -> Column:
    return F.get(F.lit(list(names)), "_lot").alias("split")


def random_split(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a `split` column: test for `test_fraction` of the rows, rounded up, and train for the rest."""
    assigned = _with_split_index(
        df, key, F.lit(0), lambda sizes: [_holdout_counts(sizes, test_fraction)], seed
    )
    return assigned.select(*df.columns, _split_name_column(TEST, TRAIN))


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    test_fraction: float = TEST_FRACTION,
    folds: int = 0,
    seed: int = SEED,
) -> DataFrame:
    """Split like `random_split`, preserving class proportions. If `folds` is set, training rows also get a `fold`."""

    def compute_quotas(sizes: Mapping) -> list[dict]:
        test_counts = _holdout_counts(sizes, test_fraction)
        fold_counts = [
            {cls: (sizes[cls] - test_counts[cls] + fold) // folds for cls in sizes}
            for fold in range(folds)
        ]
        return [test_counts, *fold_counts]

    split_index = F.col("_lot")
    split = F.when(split_index == 0, TEST).otherwise(TRAIN).alias("split")
    fold = F.when(split_index > 0, split_index - 1).alias("fold")
    return _with_split_index(df, key, F.col(label), compute_quotas, seed).select(
        *df.columns, split, *([fold] if folds else [])
    )


def three_way_split(
    df: DataFrame,
    key: str,
    label: str,
    holdout_fraction: float = 0.3,
    test_fraction: float = 0.5,
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` column by holding out a fraction of each class, then dividing the holdout into test and validation."""

    def compute_quotas(sizes: Mapping) -> list[dict]:
        holdout_counts = _holdout_counts(sizes, holdout_fraction)
        test_counts = _holdout_counts(holdout_counts, test_fraction)
        return [
            test_counts,
            {cls: holdout_counts[cls] - test_counts[cls] for cls in sizes},
        ]

    assigned = _with_split_index(df, key, F.col(label), compute_quotas, seed)
    return assigned.select(*df.columns, _split_name_column(TEST, VALIDATION, TRAIN))


def stratified_sample(
    df: DataFrame, key: str, label: str, fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample a fraction of the rows, rounded down, preserving class proportions."""
    exact_fraction = to_exact_fraction(fraction)
    if exact_fraction == 1:
        return df

    def compute_quotas(sizes: Mapping) -> list[dict]:
        return [
            allocate_proportionally(
                sizes, math.floor(exact_fraction * sum(sizes.values()))
            )
        ]

    return (
        _with_split_index(df, key, F.col(label), compute_quotas, seed)
        .filter("_lot = 0")
        .select(*df.columns)
    )


def stratified_folds(
    df: DataFrame,
    key: str,
    label: str,
    folds: int,
    even_totals: bool = True,
    seed: int = SEED,
) -> DataFrame:
    """Add a `fold` column by assigning each class's rows to folds round-robin, in random order.

    With `even_totals`, each class continues where the previous one stopped, so total fold sizes also differ
    by at most one row. Otherwise every class starts at fold 0, which avoids computing the class sizes.
    """
    ranked = with_random_rank(
        df.withColumn("_class", F.col(label)), ["_class"], key, "_draw", seed
    )
    offset = F.lit(0)
    if even_totals:
        sizes = class_sizes(df, label)
        offsets = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
        ranked = _with_class_value(ranked, offsets, "_start", "long")
        offset = F.col("_start")
    return ranked.select(
        *df.columns, ((offset + F.col("_draw") - 1) % folds).cast("int").alias("fold")
    )


def leave_one_out_split(
    df: DataFrame,
    group_col: str,
    hash_cols: Sequence[str],
    min_rows: int = 5,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return the training and held-out rows, holding out one row from each group with at least `min_rows` rows.

    The row is selected by a seeded hash of `group_col` and `hash_cols`, with ties broken by the smallest row.
    No unique key is required: exact duplicates of the held-out row stay in the training set. The input is
    scanned once for the selection, using partial aggregation, and again for the training rows. Skewed
    groups are salted.
    """
    row = F.struct(*df.columns).alias("row")
    min_hash_row = F.min(
        F.struct(shuffle_key(seed, group_col, *hash_cols), row, "_copies")
    ).alias("winner")
    deduplicated = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    selected = deduplicated.groupBy(F.col(group_col).alias("owner")).agg(
        min_hash_row, F.sum("_copies").alias("count")
    )
    duplicate_count = (F.col("winner._copies") - 1).alias("twins")
    eligible = selected.filter(F.isnotnull("owner") & (F.col("count") >= min_rows))
    held_out = materialise(
        eligible.select("owner", "count", "winner.row", duplicate_count)
    )

    rows = df.select(F.col(group_col).alias("owner"), row)
    held_out_lookup = held_out.select("owner", F.col("row").alias("held"))
    joined = lookup_join(
        rows, held_out_lookup, ["owner"], "left", held_out.select("owner", "count")
    )
    remaining = joined.filter(~F.col("row").eqNullSafe(F.col("held"))).select("row")
    return remaining.union(
        replicate_rows(held_out.select("row", "twins"), "twins")
    ).select("row.*"), held_out.select("row.*")
