"""Recursive multi-step forecasting: a one-step model's predictions are fed back as inputs for later steps.

Each series is reduced to one row holding its most recent values, so each step is a projection over one row per
series, regardless of series length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.dates import calendar_features
from fitloom.operators.timeseries import (
    DEVIATION_ROWS,
    HISTORY,
    LAGS,
    MEAN_ROWS,
    TIME_FEATURES,
    Series,
)
from fitloom.runtime import materialise


def next_step_features(values: Column, ts: Column) -> Column:
    """Build a struct of TIME_FEATURES for the row at `ts`, given an array of the preceding values."""
    lagged_values = [F.element_at(values, -lag) for lag in range(1, HISTORY + 1)]

    def rolling_mean(window_size: int) -> Column:
        return sum(reversed(lagged_values[:window_size])) / window_size

    sum_of_squares = sum(
        (value - rolling_mean(DEVIATION_ROWS)) ** 2
        for value in lagged_values[:DEVIATION_ROWS]
    )
    history_features = [
        *(lagged_values[lag - 1] for lag in LAGS),
        *map(rolling_mean, MEAN_ROWS),
        F.sqrt(sum_of_squares / (DEVIATION_ROWS - 1)),
    ]
    features = [*calendar_features(ts).values(), *history_features]
    return F.struct(
        *(
            feature.alias(name)
            for name, feature in zip(TIME_FEATURES, features, strict=True)
        )
    )


def forecast_ahead(
    series: Series,
    predict: Callable[[DataFrame], DataFrame],
    horizon: int,
    step_days: int = 7,
) -> DataFrame:
    """Forecast each series with a full history, returning `ts`, `prediction` and `baseline` per `step` (1 to `horizon`).

    Steps are `step_days` apart, counted from each series' last timestamp. `predict` adds a `prediction` column to a
    DataFrame with `inputs`. The baseline is the naive forecast, which repeats the last observed value.
    """

    def timestamp_at(step: Column) -> Column:
        return F.col("_last") + F.make_dt_interval(step * step_days)

    recent = series.rows.filter(F.col("position") > F.col("length") - HISTORY).filter(
        F.col("length") >= HISTORY
    )
    sorted_history = F.sort_array(F.collect_list(F.struct("ts", series.value)))
    state = recent.groupBy(*series.keys).agg(
        F.max("ts").alias("_last"), sorted_history[series.value].alias("_values")
    )
    state = state.filter(F.isnotnull("_last"))
    for step in range(1, horizon + 1):
        scored = predict(
            state.withColumn(
                "inputs",
                next_step_features(F.col("_values"), timestamp_at(F.lit(step))),
            )
        )
        extended_values = F.array_append("_values", F.col("prediction")).alias(
            "_values"
        )
        state = materialise(scored.select(*series.keys, "_last", extended_values))

    exploded, step = state.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ), F.col("step")
    prediction = F.element_at("_values", HISTORY + step)
    baseline = F.element_at("_values", HISTORY)
    return exploded.select(
        *series.keys,
        step,
        timestamp_at(step).alias("ts"),
        prediction.alias("prediction"),
        baseline.alias("baseline")
    )
