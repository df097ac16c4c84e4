"""Helpers for reading job output and comparing DataFrames."""

from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def to_pandas(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas() if isinstance(df, DataFrame) else df


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def run_duckdb_sql(folder: str, query: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).arrow().read_all().to_pandas()


def read_csv_output(folder: Path, **options) -> pd.DataFrame:
    return pd.concat(
        [
            pd.read_csv(part_file, **options)
            for part_file in sorted(folder.glob("*.csv"))
        ],
        ignore_index=True,
    )


def read_text_output(folder: Path) -> str:
    return "".join(part_file.read_text() for part_file in sorted(folder.glob("*.txt")))


def assert_same_rows(
    actual: DataFrame | pd.DataFrame,
    expected: DataFrame | pd.DataFrame,
    tolerance: float = 1e-7,
):
    """Assert that columns and rows match, ignoring row order and comparing floats within an absolute tolerance."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    sort_columns = sorted(
        actual.columns, key=lambda name: actual[name].dtype.kind == "f"
    )
    actual, expected = (
        df.sort_values(sort_columns, ignore_index=True) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-9, atol=tolerance
    )
