"""Queries on `store_weeks`.

Raw rows are deduplicated, unparseable rows are dropped, and amounts are summed by store,
department and timestamp. Each (store, department) pair is one time series.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.scores import rounded_sort_key
from fitloom.operators import timeseries
from fitloom.operators.metrics import regression_metrics
from fitloom.operators.ranking import top_k
from fitloom.operators.timeseries import (
    TIME_FEATURES,
    Series,
    parse_and_validate_rows,
    usable_rows,
)
from fitloom.operators.tuning import Search
from fitloom.plans.common import filter_test_rows, filter_train_rows
from fitloom.plans.sales.planning import DEFAULT_MODEL_PARAMS, forecast_quarter
from fitloom.runtime import run_concurrently, materialise
from fitloom.sources.reports import ReportWriter
from fitloom.sources.tables import load_table

SERIES_KEYS = ["store_id", "dept_id"]
BASELINES = ["lag_1", "rolling_mean_4", "rolling_mean_12"]
# With less than a year of weekly data, a per-series regression on 15 features mostly fits noise.
MIN_TRAINING_ROWS = 52


def _load_weekly_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "store_weeks")


def _deduplicate_and_validate(raw_df: DataFrame) -> DataFrame:
    return parse_and_validate_rows(raw_df.distinct(), "week_date", "weekly_sales")


def _load_series(spark: SparkSession, sf_dir: str, next_week: bool = False) -> Series:
    """Load all series. If `next_week` is set, append a row with null sales seven days after each one's last row."""
    raw_df, max_length = timeseries.partition_by_series(
        _load_weekly_sales(spark, sf_dir), SERIES_KEYS
    )
    totals = timeseries.sum_by_timestamp(
        usable_rows(_deduplicate_and_validate(raw_df)), SERIES_KEYS, "amount", "sales"
    )
    if not next_week:
        return Series.of(totals, SERIES_KEYS, "sales", max_length)
    totals = materialise(totals)
    next_week_df = totals.groupBy(*SERIES_KEYS).agg(
        (F.max("ts") + F.expr("interval 7 days")).alias("ts")
    )
    return Series.of(
        totals.unionByName(next_week_df, allowMissingColumns=True),
        SERIES_KEYS,
        "sales",
        max_length + 1,
    )


def sales_row_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct raw row with its parsed timestamp, amount and status, and quarantine invalid rows."""
    validated_df = materialise(
        _deduplicate_and_validate(_load_weekly_sales(spark, sf_dir))
    )
    reports = ReportWriter(spark, "sales_row_validation")
    run_concurrently(
        spark,
        lambda: reports.table(
            "usable_rows",
            usable_rows(validated_df).drop("week_date", "weekly_sales", "status"),
        ),
        lambda: reports.table(
            "quarantine", validated_df.filter(F.col("status") != "ok")
        ),
    )
    return validated_df


def sales_total_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum sales across all stores and departments by exact timestamp."""
    return timeseries.sum_by_timestamp(
        usable_rows(_deduplicate_and_validate(_load_weekly_sales(spark, sf_dir))),
        [],
        "amount",
        "sales",
    )


def sales_rolling_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute trailing 4-row and 12-row rolling averages for each series."""
    return timeseries.with_rolling_averages(_load_series(spark, sf_dir))


def sales_seasonal_decomposition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each series into a centred trend, a monthly seasonal component and a residual."""
    return timeseries.seasonal_decomposition(_load_series(spark, sf_dir))


def sales_time_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 15 calendar, lag and rolling features for each series, starting at its 13th row."""
    return timeseries.with_time_features(_load_series(spark, sf_dir)).drop(
        "position", "length"
    )


def sales_chronological_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each series chronologically into 80% train and 20% test, using only rows with full lag history."""
    split_df = timeseries.chronological_split(
        timeseries.with_time_features(_load_series(spark, sf_dir))
    )
    return split_df.select(
        *SERIES_KEYS, "ts", "sales", F.col("position").cast("int"), "split"
    )


def sales_expanding_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build four expanding-window folds per series, each training only on rows before its validation period."""
    return timeseries.expanding_folds(_load_series(spark, sf_dir).rows).select(
        *SERIES_KEYS, "fold", "ts", "sales", "role"
    )


def sales_baseline_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate and rank three naive forecasts per series on the test set, as baselines for trained models."""
    test_df = filter_test_rows(
        timeseries.chronological_split(
            timeseries.with_time_features(_load_series(spark, sf_dir))
        )
    )
    # Unlike `unpivot`, a generator preserves the partitioning by series, which avoids another shuffle.
    forecasts = F.array(
        *(
            F.struct(F.lit(name).alias("model"), F.col(name).alias("prediction"))
            for name in BASELINES
        )
    )
    predictions = test_df.select(
        *SERIES_KEYS, F.col("sales").alias("label"), F.inline(forecasts)
    )
    errors = regression_metrics(predictions, [*SERIES_KEYS, "model"])
    return top_k(
        errors,
        SERIES_KEYS,
        [rounded_sort_key(F.col("rmse"), 6), "model"],
        len(BASELINES),
    )


def sales_quarter_forecast(
    spark: SparkSession, sf_dir: str, setting: Mapping = DEFAULT_MODEL_PARAMS
) -> DataFrame:
    """Forecast each series 13 weeks ahead with regularised gradient boosting, and backtest on the last quarter."""
    return forecast_quarter(
        _load_weekly_sales(spark, sf_dir),
        SERIES_KEYS,
        ReportWriter(spark, "sales_quarter_forecast"),
        setting,
    )
