"""Time series operators: aggregation, rolling windows, decomposition, features and chronological splits.

Window frames are row-based, not time-based, and gaps are not filled. A series that is too long for
one task is split into overlapping chunks that include the neighbouring rows their frames need.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fitloom.functions.dates import CALENDAR_FEATURES, calendar_features
from fitloom.functions.parsing import parse_timestamp_ntz
from fitloom.functions.roles import quoted_col
from fitloom.operators.cleaning import to_finite_double, with_columns_no_pushdown
from fitloom.operators.joins import lookup_join
from fitloom.operators.ranking import with_ordered_rank
from fitloom.operators.splits import (
    TEST,
    TEST_FRACTION,
    TRAIN,
    VALIDATION,
    to_exact_fraction,
)
from fitloom.runtime import materialise, materialise_lookup

CHUNK_ROWS = 500_000
FOLDS = 4

# Window frame sizes, in rows.
LAGS = (1, 2, 4, 8)
MEAN_ROWS = (4, 12)
DEVIATION_ROWS = 4
TREND_BEFORE = 6
TREND_AFTER = 5
TREND_MIN_ROWS = 6
HISTORY = max(*LAGS, *MEAN_ROWS, DEVIATION_ROWS)

TIME_FEATURES = (
    *CALENDAR_FEATURES,
    *(f"lag_{n}" for n in LAGS),
    *(f"rolling_mean_{n}" for n in MEAN_ROWS),
    f"rolling_std_{DEVIATION_ROWS}",
)


def parse_and_validate_rows(
    rows: DataFrame, date: str, measure: str, date_format: str | None = None
) -> DataFrame:
    """Add the parsed `ts` and `amount` columns, and a `status` of ok, bad_date or bad_amount."""
    parsed_df = with_columns_no_pushdown(
        rows,
        ts=parse_timestamp_ntz(quoted_col(date), date_format),
        amount=to_finite_double(rows, measure),
    )
    status = (
        F.when(F.isnull("ts"), "bad_date")
        .when(F.isnull("amount"), "bad_amount")
        .otherwise("ok")
    )
    return parsed_df.withColumn("status", status)


def usable_rows(parsed_df: DataFrame) -> DataFrame:
    """Filter the output of `parse_and_validate_rows` to rows with a non-null timestamp and amount."""
    return parsed_df.filter(F.isnotnull("ts") & F.isnotnull("amount"))


def stable_sum(amount: Column) -> Column:
    """Sum the integer parts (exactly) and fractional parts separately, so row order barely affects the result."""
    return F.sum(F.rint(amount)) + F.sum(amount - F.rint(amount))


def sum_by_timestamp(
    rows: DataFrame, keys: Sequence[str], amount: str, name: str
) -> DataFrame:
    """Sum an amount by key and exact timestamp `ts`, and add each group's `row_count`."""
    return rows.groupBy(*keys, "ts").agg(
        stable_sum(F.col(amount)).alias(name), F.count("*").alias("row_count")
    )


def partition_by_series(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Repartition raw rows by series if every series fits in one task; also return the largest series' row count.

    Deduplication, aggregation and windows then all reuse this one shuffle. If the keys are skewed,
    the repartition is skipped so that each step can aggregate before it shuffles.
    """
    max_length = rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    return rows.repartition(*keys) if max_length <= CHUNK_ROWS else rows, max_length


@dataclass(frozen=True)
class Series:
    """A collection of time series. `rows` holds the keys, `ts`, the value, a 1-based `position` and `length`."""

    rows: DataFrame
    keys: Sequence[str]
    value: str
    chunked: bool

    @classmethod
    def of(
        cls,
        totals_df: DataFrame,
        keys: Sequence[str],
        value: str,
        max_length: int | None = None,
    ) -> "Series":
        """Build ordered series from totals that are unique by keys and `ts`.

        `max_length` is any upper bound on the row count of a series. If omitted, all series are chunked.
        """
        totals_df = totals_df.select(*keys, "ts", value)
        if max_length is None or max_length > CHUNK_ROWS:
            ranked_df = with_ordered_rank(
                totals_df, keys, ["ts"], "position"
            ).withColumnRenamed("position_total", "length")
            return cls(ranked_df, keys, value, chunked=True)
        window = Window.partitionBy(*keys).orderBy("ts")
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        position_cols = {
            "position": F.row_number().over(window).cast("long"),
            "length": F.count("*").over(unbounded_window),
        }
        return cls(totals_df.withColumns(position_cols), keys, value, chunked=False)

    def with_frames(
        self, build_columns: Callable[[WindowSpec], dict], before: int, after: int = 0
    ) -> DataFrame:
        """Add window columns whose frames span at most `before` preceding and `after` following rows."""
        if not self.chunked:
            return self.rows.withColumns(
                build_columns(Window.partitionBy(*self.keys).orderBy("ts"))
            )

        def get_chunk_id(offset: int) -> Column:
            return F.floor((F.col("position") + offset) / CHUNK_ROWS)

        chunked_df = self.rows.withColumn(
            "_chunk", F.explode(F.sequence(get_chunk_id(-after), get_chunk_id(before)))
        )
        windowed_df = chunked_df.withColumns(
            build_columns(Window.partitionBy(*self.keys, "_chunk").orderBy("ts"))
        )
        return windowed_df.filter(F.col("_chunk") == get_chunk_id(0)).drop("_chunk")

    def attach(self, rows: DataFrame, per_series_df: DataFrame) -> DataFrame:
        """Join a table with one row per series to `rows` on the series keys."""
        if self.chunked:
            return lookup_join(rows, materialise(per_series_df), self.keys)
        return rows.join(per_series_df, list(self.keys))


def _window_mean(value: str, window: WindowSpec, min_rows: int) -> Column:
    return F.when(F.count(value).over(window) >= min_rows, F.avg(value).over(window))


def with_rolling_averages(series: Series) -> DataFrame:
    """Add rolling means over the last 4 and 12 rows, including the current row; null until the frame is full."""

    def build_rolling_means(window: WindowSpec) -> dict[str, Column]:
        return {
            f"rolling_{n}": _window_mean(series.value, window.rowsBetween(1 - n, 0), n)
            for n in MEAN_ROWS
        }

    return series.with_frames(build_rolling_means, before=max(MEAN_ROWS)).drop(
        "position", "length"
    )


def seasonal_decomposition(series: Series) -> DataFrame:
    """Decompose values into a centred `trend`, a `seasonal` mean per calendar month and a `residual`."""

    def build_trend(window: WindowSpec) -> dict[str, Column]:
        return {
            "trend": _window_mean(
                series.value,
                window.rowsBetween(-TREND_BEFORE, TREND_AFTER),
                TREND_MIN_ROWS,
            )
        }

    df = series.with_frames(build_trend, TREND_BEFORE, TREND_AFTER).withColumn(
        "_month", F.month("ts")
    )
    detrended = F.col(series.value) - F.col("trend")
    season_keys = [*series.keys, "_month"]
    if series.chunked:
        df = materialise(df)
        df = lookup_join(
            df,
            df.groupBy(*season_keys).agg(F.avg(detrended).alias("seasonal")),
            season_keys,
        )
    else:
        df = df.withColumn(
            "seasonal", F.avg(detrended).over(Window.partitionBy(*season_keys))
        )
    residual = (detrended - F.col("seasonal")).alias("residual")
    return df.select(*series.keys, "ts", series.value, "trend", "seasonal", residual)


def with_time_features(series: Series) -> DataFrame:
    """Compute TIME_FEATURES for rows with full history. No feature uses the current or a future value.

    `position` and `length` are adjusted to count only the remaining rows.
    """
    value = series.value

    def build_history_features(window: WindowSpec) -> dict[str, Column]:
        return {
            **{f"lag_{n}": F.lag(value, n).over(window) for n in LAGS},
            **{
                f"rolling_mean_{n}": F.avg(value).over(window.rowsBetween(-n, -1))
                for n in MEAN_ROWS
            },
            f"rolling_std_{DEVIATION_ROWS}": F.stddev_samp(value).over(
                window.rowsBetween(-DEVIATION_ROWS, -1)
            ),
        }

    df = series.with_frames(build_history_features, before=HISTORY).filter(
        F.col("position") > HISTORY
    )
    position_cols = [
        (F.col(name) - HISTORY).alias(name) for name in ("position", "length")
    ]
    return df.withColumns(calendar_features(F.col("ts"))).select(
        *series.keys, "ts", value, *TIME_FEATURES, *position_cols
    )


def _train_row_count(length: Column, test_fraction: float) -> Column:
    train_fraction = 1 - to_exact_fraction(test_fraction)
    return F.floor(length * train_fraction.numerator / train_fraction.denominator)


def _validation_fold(position: Column, length: Column, folds: int) -> Column:
    """Return a row's validation fold, or -1 for the initial block, which is only used for training."""
    blocks_from_end = F.floor(
        F.try_divide(length - position, F.floor(length / (folds + 1)))
    )
    return F.greatest(folds - 1 - blocks_from_end, F.lit(-1)).cast("int")


def chronological_split(
    rows: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add `split` from `position` and `length`, marking the last `test_fraction` of each series (rounded up) as test."""
    is_train = F.col("position") <= _train_row_count(F.col("length"), test_fraction)
    return rows.withColumn("split", F.when(is_train, TRAIN).otherwise(TEST))


def expanding_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Explode each row into one per expanding-window `fold` that uses it, with its `role` in that fold.

    Each fold validates on one of the equal-sized blocks at the end of the series and trains on all
    earlier rows. Series with no more rows than folds are dropped.
    """
    validation_fold = _validation_fold(F.col("position"), F.col("length"), folds)
    fold_ids = F.sequence(F.greatest(validation_fold, F.lit(0)), F.lit(folds - 1))
    exploded_df = rows.filter(F.col("length") > folds).withColumn(
        "fold", F.explode(fold_ids)
    )
    return exploded_df.withColumn(
        "role", F.when(F.col("fold") == validation_fold, VALIDATION).otherwise(TRAIN)
    )


def global_time_split(
    rows: DataFrame, test_fraction: float = TEST_FRACTION, folds: int = FOLDS
) -> DataFrame:
    """Add `split` and the validation `fold` using the same cut-off timestamps for all series.

    A model shared by all series needs this to avoid leaking future data from one series into another.
    """
    timestamps_df = with_ordered_rank(
        rows.select("ts").distinct(), [], ["ts"], "position"
    )
    position = F.col("position")
    train_count = _train_row_count(F.col("position_total"), test_fraction)
    split_lookup_df = timestamps_df.select(
        "ts",
        F.when(position <= train_count, TRAIN).otherwise(TEST).alias("split"),
        F.when(
            position <= train_count, _validation_fold(position, train_count, folds)
        ).alias("fold"),
    )
    return lookup_join(rows, materialise_lookup(split_lookup_df), ["ts"])
