"""Planning job: forecast every series one quarter ahead with regularised gradient boosting, and backtest it."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.roles import require_role_column
from fitloom.operators.boosting import penalised_boosting
from fitloom.operators.cleaning import union_with_source
from fitloom.operators.encoding import Encoder
from fitloom.operators.folds import build_training_set
from fitloom.operators.forecasting import forecast_ahead
from fitloom.operators.labels import class_sizes
from fitloom.operators.metrics import regression_metrics
from fitloom.operators.timeseries import (
    Series,
    parse_and_validate_rows,
    sum_by_timestamp,
    usable_rows,
)
from fitloom.plans.common import deduplicate_with_counts
from fitloom.plans.sales.study import feature_examples
from fitloom.runtime import concurrent_map, run_concurrently, materialise
from fitloom.sources.csv_files import read_csv
from fitloom.sources.reports import ReportWriter

FORECAST_HORIZON_WEEKS = 13
DEFAULT_MODEL_PARAMS = {
    "trees": 200,
    "max_depth": 4,
    "rate": 0.05,
    "row_share": 0.85,
    "column_share": 0.85,
    "penalty": 5.0,
}


def forecast_weeks(
    series: Series, params: Mapping, weeks: int = FORECAST_HORIZON_WEEKS
) -> DataFrame:
    """Fit one model across all series and forecast recursively. Return no rows if there is no training data."""
    series = replace(series, rows=materialise(series.rows))
    examples = materialise(feature_examples(series))
    encoder = Encoder.plain(examples)
    num_examples = examples.count()
    if not num_examples:
        return forecast_ahead(
            series, lambda df: df.withColumn("prediction", F.lit(0.0)), 1
        ).limit(0)
    model = penalised_boosting(
        build_training_set(
            encoder.encode(examples), len(encoder.names), {0: num_examples}
        ),
        **params,
    )
    return forecast_ahead(series, lambda df: model.score(encoder.encode(df)), weeks)


def forecast_quarter(
    raw_df: DataFrame,
    keys: Sequence[str],
    reports: ReportWriter,
    params: Mapping = DEFAULT_MODEL_PARAMS,
    date_format: str | None = None,
) -> DataFrame:
    """Forecast and backtest each series in a raw table, and write the forecasts and backtest errors.

    The `run` column identifies the run. "forecast" trains on all rows. "backtest" trains only on rows at least
    a quarter before the latest timestamp, so its `actual` values can be used to compare the model with a naive
    last-value baseline over the horizon.
    """
    spark = raw_df.sparkSession
    date_col = require_role_column(raw_df.columns, "weekly", "date", also=["weekdate"])
    measure_col = require_role_column(raw_df.columns, "weekly", "measure")
    deduped_df, dedup_counts = deduplicate_with_counts(raw_df)
    validated_df = parse_and_validate_rows(
        deduped_df, date_col, measure_col, date_format
    )
    totals, status_counts = run_concurrently(
        spark,
        lambda: materialise(
            sum_by_timestamp(usable_rows(validated_df), keys, "amount", "sales").drop(
                "row_count"
            )
        ),
        lambda: class_sizes(validated_df, "status"),
    )
    series_stats = totals.groupBy(*keys).agg(
        F.count("*").alias("rows"), F.max("ts").alias("ts")
    )
    max_length, cutoff = series_stats.agg(
        F.max("rows"),
        F.max("ts") - F.make_dt_interval(F.lit(7 * FORECAST_HORIZON_WEEKS)),
    ).first()
    is_within_cutoff = F.col("ts") <= F.lit(cutoff and cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    history_by_run = {"forecast": totals, "backtest": totals.filter(is_within_cutoff)}

    def forecast(run_name: str) -> DataFrame:
        return forecast_weeks(
            Series.of(history_by_run[run_name], keys, "sales", max_length or 0), params
        )

    predictions = union_with_source(
        dict(zip(history_by_run, concurrent_map(spark, forecast, history_by_run))),
        "run",
    )
    joined_df = predictions.join(
        totals.withColumnRenamed("sales", "actual"), [*keys, "ts"], "left"
    )
    forecasts = materialise(joined_df.select(*predictions.columns, "actual"))

    backtest_df = forecasts.filter("run = 'backtest' AND actual IS NOT NULL")
    renamed_df = backtest_df.withColumnsRenamed(
        {"actual": "label", "prediction": "boosting"}
    )
    unpivoted_df = renamed_df.unpivot(
        ["step", "label"], ["boosting", "baseline"], "model", "prediction"
    )
    errors = regression_metrics(unpivoted_df, ["step", "model"]).orderBy(
        "step", "model"
    )
    reports.csv(forecasts=forecasts, backtest_errors=errors)
    reports.settings("model_params", {"boosting": params})
    reports.summary(
        **dedup_counts,
        unreadable_rows=sum(status_counts.values()) - status_counts.get("ok", 0),
        rows_by_status=status_counts,
    )
    return forecasts


def run(
    spark: SparkSession,
    csv: str,
    series: str = "",
    output: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Forecast the next 13 weeks of every sales series in a CSV with a header row, and backtest that horizon."""
    raw_df = read_csv(spark, csv)
    keys = [name for name in series.split(",") if name]
    if missing_cols := set(keys) - set(raw_df.columns):
        raise InputError(f"{csv} has no column {', '.join(sorted(missing_cols))}.")
    return forecast_quarter(
        raw_df,
        keys,
        ReportWriter(spark, "sales_quarter_forecast", output),
        date_format=date_format,
    )
