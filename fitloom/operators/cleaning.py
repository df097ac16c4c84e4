"""Helpers for deduplication, row keys and preparing training examples."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from fitloom.functions.parsing import parse_decimal, finite_or_null
from fitloom.functions.roles import (
    ID_COLUMN_CANDIDATES,
    find_role_column,
    normalise_header,
    quoted_col,
)

FINGERPRINT_COLUMN = "row_fingerprint"


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union DataFrames by name, keeping duplicates. With `allow_missing_columns`, missing columns become null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=allow_missing_columns),
        dfs,
    )


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames by name, prepending a column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(source_column), "*") for name, df in dfs.items()
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but stop Spark re-evaluating expensive expressions in every filter on them.

    Predicates are not pushed down through a generator, so the values are produced by exploding a one-element array.
    """
    values = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    exploded_df = df.withColumn("_once", F.explode(F.array(values)))
    return exploded_df.withColumns(
        {name: F.col("_once")[name] for name in columns}
    ).drop("_once")


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row of full-row deduplication counts: rows_before, duplicates_removed and rows_after."""
    counts_df = df.groupBy(*map(quoted_col, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    rows_before = F.coalesce(F.sum("_copies"), F.lit(0))
    rows_after = F.count("*")
    return counts_df.agg(
        rows_before.alias("rows_before"),
        (rows_before - rows_after).alias("duplicates_removed"),
        rows_after.alias("rows_after"),
    )


def numeric_columns(schema: StructType) -> list[str]:
    """Return the names of the numeric columns. All others, including booleans, are treated as categorical."""
    return [field.name for field in schema if isinstance(field.dataType, NumericType)]


def to_finite_double(df: DataFrame, column_name: str) -> Column:
    """Convert a numeric or string column to double, mapping unparseable and non-finite values to null."""
    return (
        finite_or_null if column_name in numeric_columns(df.schema) else parse_decimal
    )(quoted_col(column_name))


def filter_finite_rows(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Keep the rows in which all the given columns are finite."""
    return df.filter(
        reduce(
            operator.and_, (finite_or_null(column).isNotNull() for column in columns)
        )
    )


def with_row_key(distinct_df: DataFrame) -> tuple[DataFrame, str]:
    """Return the DataFrame and its key column: the id column if unique and non-null, otherwise an added row hash."""
    id_column = find_role_column(distinct_df.columns, ID_COLUMN_CANDIDATES)
    if (
        id_column
        and distinct_df.agg(
            F.count_distinct(quoted_col(id_column)) == F.count("*")
        ).first()[0]
    ):
        return distinct_df, id_column
    row_json = F.to_json(F.struct(*map(quoted_col, distinct_df.columns)))
    return (
        distinct_df.withColumn(FINGERPRINT_COLUMN, F.sha2(row_json, 256)),
        FINGERPRINT_COLUMN,
    )


def to_examples(
    df: DataFrame, key: str, target: str, label: Column | None = None
) -> DataFrame:
    """Reshape rows to `key`, `label` and an `inputs` struct of all columns except the key, ids and target.

    The struct prevents name collisions between user columns and columns added by jobs. `label` is the
    target expression used for training, and defaults to the target column unchanged.
    """
    input_columns = [
        name
        for name in df.columns
        if name not in (key, target)
        and normalise_header(name) not in ID_COLUMN_CANDIDATES
    ]
    return df.select(
        quoted_col(key).alias("key"),
        (quoted_col(target) if label is None else label).alias("label"),
        F.struct(*map(quoted_col, input_columns)).alias("inputs"),
    )


def labelled(examples_df: DataFrame) -> DataFrame:
    """Return the examples with a non-null label."""
    return examples_df.filter(F.col("label").isNotNull())
