"""Tests for chunked time series processing, time-based splits, row validation and baseline forecasts."""

import re

import numpy as np
import pandas as pd
import pytest

from fitloom.operators import timeseries
from fitloom.operators.timeseries import TIME_FEATURES
from fitloom.plans.sales import queries, sql
from tests.support.frames import assert_same_rows, to_pandas, run_duckdb_sql, table
from tests.support.plain_tables import predict_least_squares

SERIES_KEYS = ["store_id", "dept_id"]


def reference_features(sales: pd.Series) -> pd.DataFrame:
    """Compute the expected calendar, lag and rolling features for one time-indexed series."""
    time = sales.index.to_series().dt
    lagged = sales.shift(1)
    calendar = [
        time.year,
        time.month,
        time.day,
        time.weekday,
        time.isocalendar().week,
        time.quarter,
    ]
    lag_features = [
        *map(sales.shift, (1, 2, 4, 8)),
        lagged.rolling(4).mean(),
        lagged.rolling(12).mean(),
    ]
    columns = [
        *calendar,
        time.is_month_start,
        time.is_month_end,
        *lag_features,
        lagged.rolling(4).apply(pd.Series.std),
    ]
    return pd.concat(columns, axis=1, keys=TIME_FEATURES).astype(float)[12:]


def iter_sales_series(folder: str):
    for key, series_pdf in run_duckdb_sql(folder, sql.SALES_ROLLING_AVERAGES).groupby(
        SERIES_KEYS
    ):
        yield key, series_pdf.set_index("ts").sales.sort_index()


@pytest.fixture(params=[500_000, 20], ids=["whole", "chunked"])
def either_layout(request, monkeypatch):
    monkeypatch.setattr(timeseries, "CHUNK_ROWS", request.param)


@pytest.mark.usefixtures("scattered")
@pytest.mark.parametrize(
    "name",
    ["sales_rolling_averages", "sales_seasonal_decomposition", "sales_time_features"],
)
def test_window_frames_span_chunk_boundaries(spark, odd, monkeypatch, name):
    monkeypatch.setattr(timeseries, "CHUNK_ROWS", 7)
    assert_same_rows(
        getattr(queries, name)(spark, odd),
        run_duckdb_sql(odd, getattr(sql, name.upper())),
    )


def test_global_time_split_has_no_lookahead(spark):
    weeks = pd.DataFrame(
        {"ts": pd.date_range("2020-01-04", periods=28, freq="7D").repeat(2)}
    )
    actual = (
        to_pandas(timeseries.global_time_split(spark.createDataFrame(weeks)))
        .drop_duplicates()
        .sort_values("ts")
    )
    assert list(actual.split) == ["train"] * 22 + ["test"] * 6
    assert list(actual.fold[:22]) == [-1] * 6 + sorted([0, 1, 2, 3] * 4)


def reference_smoothing(sales: pd.Series) -> pd.DataFrame:
    trend = sales.rolling(12, center=True, min_periods=6).mean()
    seasonal = (sales - trend).groupby(sales.index.month).transform("mean")
    rolling_means = {
        f"rolling_{window}": sales.rolling(window).mean() for window in (4, 12)
    }
    components = {
        "trend": trend,
        "seasonal": seasonal,
        "residual": sales - trend - seasonal,
    }
    return pd.DataFrame({"sales": sales, **rolling_means, **components}).reset_index()


def test_expanding_folds_match_reference(spark, odd):
    expected_rows = []
    for key, sales in iter_sales_series(odd):
        fold_size = len(sales) // 5
        for fold in range(4 if fold_size else 0):
            roles = ["train"] * (len(sales) - (4 - fold) * fold_size) + [
                "validation"
            ] * fold_size
            expected_rows += [
                (*key, fold, *week, role) for week, role in zip(sales.items(), roles)
            ]
    actual = queries.sales_expanding_folds(spark, odd)
    assert_same_rows(actual, pd.DataFrame(expected_rows, columns=actual.columns), 1e-6)


def test_validation_deduplicates_and_quarantines_invalid_rows(spark, tmp_path, outputs):
    raw_rows = [
        *[(" 2020-02-29 ", "-1e1")] * 2,
        ("2021-02-29", "x"),
        ("2020-01-04 10:00:00", "1,204.50"),
    ]
    weeks = pd.DataFrame(raw_rows, columns=["week_date", "weekly_sales"]).assign(
        store_id=1, dept_id=2, is_holiday=True
    )
    weeks.to_parquet(tmp_path / "store_weeks.parquet")
    queries.sales_row_validation(spark, str(tmp_path))
    folder = outputs / "sales_row_validation"
    valid = pd.read_parquet(folder / "usable_rows")
    quarantine = pd.read_parquet(folder / "quarantine")
    assert valid[["ts", "amount"]].values.tolist() == [
        [pd.Timestamp("2020-02-29"), -10]
    ]
    assert dict(zip(quarantine.weekly_sales, quarantine.status)) == {
        "x": "bad_date",
        "1,204.50": "bad_amount",
    }


def test_chronological_split_and_baselines_match_reference(spark, odd):
    split_rows, leaderboard_rows = [], []
    for key, sales in iter_sales_series(odd):
        train_size, features = 4 * (len(sales) - 12) // 5, reference_features(sales)
        split_rows += [
            (*key, *week, i + 1, "train" if i < train_size else "test")
            for i, week in enumerate(sales[12:].items())
        ]
        errors = features[queries.BASELINES].sub(sales[12:], axis=0)[train_size:]
        mae, rmse = errors.abs().mean(), np.sqrt(np.square(errors).mean()).dropna()
        ranking = sorted(rmse.index, key=lambda name: (round(rmse[name], 6), name))
        leaderboard_rows += [
            (*key, name, len(errors), mae[name], rmse[name], rank)
            for rank, name in enumerate(ranking, 1)
        ]
    actual = queries.sales_chronological_split(spark, odd)
    assert_same_rows(actual, pd.DataFrame(split_rows, columns=actual.columns), 1e-6)
    actual = queries.sales_baseline_leaderboard(spark, odd).drop("mape", "r2")
    assert_same_rows(
        actual, pd.DataFrame(leaderboard_rows, columns=actual.columns), 1e-6
    )
