"""Exact and approximate medians of multiple columns.

Spark's exact `median` collects a column's distinct values in a single task. Here a histogram locates
the bucket containing the middle rank, and further histograms subdivide that bucket until it holds one
distinct value. Each pass is a partial aggregation with a bounded result; two or three passes are typical.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fitloom.functions.parsing import finite_or_null
from fitloom.runtime import create_small_dataframe

# Doubles span about 2,100 powers of two (octaves), which bounds the size of the first histogram.
BUCKETS_PER_OCTAVE = 16
ZOOM_BUCKETS = 4096
SKETCH_ACCURACY = 10_000


class _Bracket(NamedTuple):
    """A search interval: the target has zero-based `rank` among the column's values in [low, high]."""

    column: int
    low: float
    high: float
    rank: int


def unpivot_with_scopes(
    df: DataFrame, values: Sequence[Column], scopes: Sequence[Column]
) -> DataFrame:
    """Unpivot to `column` and `value` rows, with a `scopes` array flagging the conditions each input row meets."""
    flagged_df = df.withColumn("_scopes", F.array(*scopes))
    return flagged_df.select(
        F.col("_scopes").alias("scopes"),
        F.posexplode(F.array(*values)).alias("column", "value"),
    )


def count_rows_per_scope(scope_count: int) -> Column:
    """Aggregate the output of `unpivot_with_scopes` into an array of row counts, one per scope."""
    return F.array(
        *(F.count_if(F.col("scopes")[scope]) for scope in range(scope_count))
    )


def _collect_histograms(
    unpivoted_df: DataFrame, group_col: str, bucket: Column, scope_count: int
) -> dict[int, list[Row]]:
    buckets_df = unpivoted_df.groupBy(group_col, bucket).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count_rows_per_scope(scope_count).alias("rows"),
    )
    histograms = defaultdict(list)
    for row in sorted(buckets_df.collect(), key=lambda row: row.low):
        histograms[row[group_col]].append(row)
    return histograms


def _find_bracket(column: int, histogram: list[Row], scope: int, rank: int) -> _Bracket:
    for bucket in histogram:
        if rank < bucket.rows[scope]:
            return _Bracket(column, bucket.low, bucket.high, rank)
        rank -= bucket.rows[scope]
    raise RuntimeError("The input changed between two passes of a median.")


def exact_medians(
    df: DataFrame,
    numeric_cols: Sequence[Column],
    scopes: Sequence[Column] | None = None,
) -> list[list[float | None]]:
    """Return the median of each column's finite values within each scope (a row filter).

    An even count averages the two middle values, and no values gives None. All scopes share each pass.
    """
    scopes = scopes or [F.lit(True)]
    unpivoted_df = unpivot_with_scopes(
        df, [finite_or_null(col) for col in numeric_cols], scopes
    ).dropna(subset="value")
    value = F.col("value")
    log_bucket = F.struct(
        F.signum(value), F.floor(F.log2(F.abs(value)) * BUCKETS_PER_OCTAVE)
    )

    brackets = {}
    for column, histogram in _collect_histograms(
        unpivoted_df, "column", log_bucket, len(scopes)
    ).items():
        for scope in range(len(scopes)):
            if count := sum(bucket.rows[scope] for bucket in histogram):
                brackets[scope, column, "lower"] = _find_bracket(
                    column, histogram, scope, (count - 1) // 2
                )
                brackets[scope, column, "upper"] = _find_bracket(
                    column, histogram, scope, count // 2
                )

    while spans := sorted(
        {bracket[:3] for bracket in brackets.values() if bracket.low < bracket.high}
    ):
        span_rows = [(span_id, *span) for span_id, span in enumerate(spans)]
        spans_df = create_small_dataframe(
            df.sparkSession, span_rows, "span int, column int, start double, end double"
        )
        in_range_df = unpivoted_df.join(F.broadcast(spans_df), "column").filter(
            value.between(F.col("start"), F.col("end"))
        )
        linear_bucket = F.floor(
            (value - F.col("start")) / (F.col("end") - F.col("start")) * ZOOM_BUCKETS
        )
        span_histograms = _collect_histograms(
            in_range_df, "span", linear_bucket, len(scopes)
        )
        for (scope, column, side), bracket in brackets.items():
            if bracket.low < bracket.high:
                brackets[scope, column, side] = _find_bracket(
                    column,
                    span_histograms[spans.index(bracket[:3])],
                    scope,
                    bracket.rank,
                )

    def get_median(scope: int, column: int) -> float | None:
        if (scope, column, "lower") not in brackets:
            return None
        return (
            brackets[scope, column, "lower"].low / 2
            + brackets[scope, column, "upper"].low / 2
        )

    return [
        [get_median(scope, column) for column in range(len(numeric_cols))]
        for scope in range(len(scopes))
    ]


def approximate_medians(df: DataFrame, numeric_cols: Mapping[str, Column]) -> DataFrame:
    """Compute each column's approximate median and exact value and missing counts in a single pass.

    The median's relative rank error is at most 1 / SKETCH_ACCURACY.
    """
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(finite_or_null(col)).alias("value_count"),
            F.count_if(finite_or_null(col).isNull()).alias("missing_count"),
            F.percentile_approx(finite_or_null(col), 0.5, SKETCH_ACCURACY).alias(
                "median"
            ),
        )
        for name, col in numeric_cols.items()
    ]
    return df.agg(F.array(*summaries).alias("columns")).select(F.inline("columns"))
