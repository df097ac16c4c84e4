"""Read CSV files with a header row and infer their column types."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.parsing import infer_column_type, null_if_missing
from fitloom.functions.roles import quoted_col
from fitloom.operators.joins import lookup_join
from fitloom.runtime import materialise_lookup
from fitloom.sources.quoted_lines import (
    assemble_csv_records,
    leaves_quote_open,
    read_lines,
)

# Quotes inside quoted fields are escaped by doubling, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SPARK_TYPES = {
    "integer": "long",
    "decimal": "double",
    "boolean": "boolean",
    "text": "string",
}


@contextmanager
def translate_missing_path_error(path: str) -> Iterator[None]:
    """Re-raise Spark's PATH_NOT_FOUND error as an InputError."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise InputError(f"No input found at {path}.") from error


def read_records(
    spark: SparkSession, path: str, schema: str | None = None, header: bool = False
) -> DataFrame:
    """Read CSV records, as strings unless a schema is given. Files with multiline fields remain splittable."""
    with translate_missing_path_error(path):
        open_quote_lines = spark.read.text(path).filter(
            leaves_quote_open(F.col("value"))
        )
    multiline_files = materialise_lookup(
        open_quote_lines.select(F.col("_metadata.file_path").alias("file")).distinct()
    )
    reader = spark.read.options(header=header, **CSV_OPTIONS)
    if multiline_files.isEmpty():
        return reader.csv(path, schema)

    # This reads only the first record, to get the column names, which may themselves contain line breaks.
    header_df = reader.csv(path, schema, multiLine=True)
    row_schema = header_df.toDF(
        *(name.removesuffix("\r") for name in header_df.columns)
    ).schema
    single_line_df = reader.csv(path, row_schema, multiLine=False)
    file_rows = single_line_df.select(
        "_metadata.file_path", F.struct(*map(quoted_col, row_schema.names))
    ).toDF("file", "row")
    records = assemble_csv_records(
        lookup_join(read_lines(spark, path), multiline_files, ["file"], "left_semi")
    )
    data_records = records.filter(~F.col("is_first")) if header else records
    multiline_rows = data_records.select(
        F.from_csv("record", row_schema.toDDL(), CSV_OPTIONS).alias("row")
    )
    return (
        lookup_join(file_rows, multiline_files, ["file"], "left_anti")
        .select("row")
        .union(multiline_rows)
        .select("row.*")
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder with a header, replace missing-value tokens with null and infer column types.

    Spark's built-in schema inference would type a numeric column as string if it contained a single `NA`.
    """
    raw_df = read_records(spark, path, header=True)
    if not raw_df.columns or raw_df.isEmpty():
        raise InputError(f"{path} holds no records.")

    string_cols = [null_if_missing(quoted_col(name)) for name in raw_df.columns]
    text = F.col("text")
    overflows_long = F.bool_or((F.length(text) > 18) & text.try_cast("long").isNull())
    inferred_type = infer_column_type(text)
    column_types = dict(
        raw_df.select(F.posexplode(F.array(*string_cols)).alias("position", "text"))
        .groupBy("position")
        .agg(
            F.when((inferred_type == "integer") & overflows_long, "decimal").otherwise(
                inferred_type
            )
        )
        .collect()
    )
    return raw_df.select(
        *(
            string_cols[i].try_cast(_SPARK_TYPES[column_types[i]]).alias(name)
            for i, name in enumerate(raw_df.columns)
        )
    )
