"""Data profiling: missing values, distinct counts, histograms and group means."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from fitloom.functions.roles import quoted_col
from fitloom.operators.cleaning import numeric_columns
from fitloom.runtime import create_small_dataframe

# Prevents floating-point error from assigning a value on a bin edge to the lower bin.
_BIN_EDGE_TOLERANCE = 1e-9


def _to_comparable_string(field: StructField) -> Column:
    value = quoted_col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        # Adding zero normalises -0.0 to 0.0 so that they count as one value.
        value = F.when(~F.isnan(value), value + 0.0)
    return value.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's kind, row count, missing count (null or NaN) and exact distinct count."""
    numeric_cols = numeric_columns(df.schema)
    column_metadata = create_small_dataframe(
        df.sparkSession,
        [
            (position, name, "numeric" if name in numeric_cols else "categorical")
            for position, name in enumerate(df.columns)
        ],
        "position int, column_name string, kind string",
    )
    counts = (
        df.select(
            F.posexplode(F.array(*map(_to_comparable_string, df.schema))).alias(
                "position", "value"
            )
        )
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("missing_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    return column_metadata.join(counts, "position", "left").drop("position").fillna(0)


def histograms(
    df: DataFrame, measures: Mapping[str, Column], num_bins: int
) -> DataFrame:
    """Count rows in equal-width bins over each measure's range, including empty bins.

    The last bin includes its upper edge. Nulls are ignored. A constant measure uses its value +/- 0.5 as the range.
    """
    measure_structs = [
        F.struct(F.lit(name).alias("measure"), value.alias("value"))
        for name, value in measures.items()
    ]
    values = df.select(F.inline(F.array(*measure_structs))).dropna()
    bounds = values.groupBy("measure").agg(F.min("value"), F.max("value")).collect()
    ranges = create_small_dataframe(
        df.sparkSession,
        [
            (name, low, high) if low < high else (name, low - 0.5, high + 0.5)
            for name, low, high in bounds
        ],
        "measure string, low double, high double",
    )
    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_index = F.least(
        F.floor(num_bins * (F.col("value") - low) / span + _BIN_EDGE_TOLERANCE),
        F.lit(num_bins - 1),
    )
    counts = (
        values.join(F.broadcast(ranges), "measure")
        .groupBy("measure", bin_index.cast("int").alias("bin"))
        .count()
    )
    return (
        ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1))))
        .join(counts, ["measure", "bin"], "left")
        .select(
            "measure",
            "bin",
            (low + span * F.col("bin") / num_bins).alias("lower_edge"),
            (low + span * (F.col("bin") + 1) / num_bins).alias("upper_edge"),
            F.coalesce("count", F.lit(0)).alias("row_count"),
        )
    )


def group_means(
    df: DataFrame, group_col: str, measure_col: str, output_col: str
) -> DataFrame:
    """Return each group's `size` and mean of `measure_col`, sorted by descending mean."""
    means = df.groupBy(group_col).agg(
        F.avg(measure_col).alias(output_col), F.count("*").alias("size")
    )
    return means.orderBy(F.desc(output_col), group_col)


def with_axis_range(df: DataFrame, actual_col: str, predicted_col: str) -> DataFrame:
    """Add axis_min and axis_max, the shared axis limits for a predicted-versus-actual plot."""
    low, high = df.agg(
        F.min(F.least(actual_col, predicted_col)),
        F.max(F.greatest(actual_col, predicted_col)),
    ).first()
    return df.withColumns(
        {"axis_min": F.lit(low).cast("double"), "axis_max": F.lit(high).cast("double")}
    )
