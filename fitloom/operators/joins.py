"""Joins and row replication that keep tasks balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from fitloom.functions.roles import quoted_col

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 1_000_000
HOT_KEYS = 10_000
COPIES_PER_TASK = 100_000


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            F.lit(8),
        )
    if isinstance(kind, ArrayType):
        zero = F.lit(0).cast("long")
        content_bytes = F.aggregate(
            value,
            zero,
            lambda acc, item: acc + _estimate_value_bytes(item, kind.elementType),
        )
    elif isinstance(kind, (StringType, BinaryType, MapType)):
        content_bytes = F.octet_length(value.cast("string")).cast("long")
    else:
        return F.lit(8)
    return 16 + F.coalesce(content_bytes, F.lit(0))


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame by scanning its rows."""
    row_bytes = sum(
        (
            _estimate_value_bytes(quoted_col(field.name), field.dataType)
            for field in df.schema
        ),
        F.lit(8),
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data.

    The planner estimates sizes from the compressed source files, so without the hint it could broadcast a huge table.
    """
    return left.join(right.hint("merge"), on, how)


class Salting:
    """Joins skewed rows to lookup tables with few rows per key, by salting the hot keys.

    The rows of each hot key are spread over as many tasks as they need, and only those keys'
    lookup rows are replicated. Milder skew is left to adaptive query execution.
    """

    def __init__(self, counts: DataFrame):
        """`counts` holds the join keys and their row `count`; rare keys may be omitted."""
        self.on = [name for name in counts.columns if name != "count"]
        salt_counts = counts.select(
            *self.on, F.ceil(F.col("count") / ROWS_PER_SALT).alias("_salts")
        )
        hot_keys = (
            salt_counts.filter("_salts > 1")
            .orderBy(F.desc("_salts"))
            .limit(HOT_KEYS)
            .toArrow()
        )
        self.hot = (
            F.broadcast(
                counts.sparkSession.createDataFrame(hot_keys, salt_counts.schema)
            )
            if len(hot_keys)
            else None
        )

    @classmethod
    def of(cls, rows: DataFrame, *on: str) -> "Salting":
        """Create a `Salting` by counting `rows` per join key."""
        return cls(rows.groupBy(*on).count())

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Shuffle-join `rows` to `lookup`, regardless of the planner's size estimates."""
        if self.hot is None:
            return shuffle_join(rows, lookup, self.on, how)
        num_salts = F.coalesce("_salts", F.lit(1))
        # Hashing the partition id spreads duplicate rows across salts; a retried task sees the same id.
        salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *map(quoted_col, rows.columns)),
            num_salts,
        )
        salted_rows = (
            rows.join(self.hot, self.on, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        replicated_lookup = (
            lookup.join(self.hot, self.on, "left")
            .withColumn("_salt", all_salts)
            .drop("_salts")
        )
        return shuffle_join(
            salted_rows, replicated_lookup, [*self.on, "_salt"], how
        ).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with few rows per key.

    The lookup is broadcast if its measured size allows; otherwise the hot keys are salted, which
    takes an extra pass over `rows` unless per-key `counts` are given.
    The lookup is read twice, so materialise it if it is expensive to compute.
    """
    if estimate_size_bytes(lookup) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(on), how)
    return (Salting.of(rows, *on) if counts is None else Salting(counts)).join(
        rows, lookup, how
    )


def replicate_rows(df: DataFrame, copies: str) -> DataFrame:
    """Replicate each row by the count in its `copies` column, splitting large counts across tasks."""
    num_copies = F.col(copies)
    chunk_starts = F.sequence(F.lit(0), num_copies - 1, F.lit(COPIES_PER_TASK))
    chunks = df.filter(num_copies > 0).withColumn("_start", F.explode(chunk_starts))
    chunk_size = F.least(num_copies - F.col("_start"), F.lit(COPIES_PER_TASK))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop(copies, "_start", "_copy")
    )
