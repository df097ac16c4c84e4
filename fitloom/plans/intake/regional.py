"""Ingest sales files with differing date formats, reporting every dropped record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.parsing import parse_decimal, parse_timestamp_ntz
from fitloom.functions.roles import ROLE_CANDIDATES
from fitloom.functions.scores import array_argmax
from fitloom.operators.joins import lookup_join
from fitloom.operators.timeseries import sum_by_timestamp
from fitloom.runtime import run_concurrently, materialise
from fitloom.sources import uploads
from fitloom.sources.reports import ReportWriter

DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "dd-MM-yyyy")
SALES_ROLES = {
    **ROLE_CANDIDATES["weekly"],
    "date": (*ROLE_CANDIDATES["weekly"]["date"], "weekdate"),
}


def ingest_sales(
    files_df: DataFrame, reports: ReportWriter, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Sum sales by file and timestamp, including each file's date_format, bad_dates and bad_amounts.

    Records are deduplicated on all fields. Each file uses the entry in `formats` that parses the most records,
    with ties going to the first, so an ambiguous date such as 03/04/2020 is parsed consistently within a file.
    """
    if not formats:
        raise InputError("Name at least one date format.")
    parsed_files_df = uploads.with_role_positions(
        uploads.parse_csv_files(files_df), SALES_ROLES
    )
    records_df = uploads.extract_role_records(parsed_files_df, list(SALES_ROLES))
    candidate_timestamps = F.array(
        *(parse_timestamp_ntz(F.col("date"), pattern) for pattern in formats)
    )
    parsed_cols = {
        "readings": candidate_timestamps,
        "amount": parse_decimal(F.col("measure")),
    }
    deduplicated_df = materialise(
        records_df.groupBy(*records_df.columns).count().withColumns(parsed_cols)
    )

    timestamp_cols = [F.col("readings")[index] for index in range(len(formats))]
    format_index = F.col("chosen")
    parse_counts_df = deduplicated_df.groupBy("file_path").agg(
        F.array(*map(F.count, timestamp_cols)).alias("dated"),
        F.array(
            *(F.count_if(ts.isNotNull() & F.isnull("amount")) for ts in timestamp_cols)
        ).alias("unpriced"),
        F.count("*").alias("records"),
        F.sum(F.col("count") - 1).alias("duplicates"),
    )
    file_stat_cols = {
        "date_format": F.get(F.lit(list(formats)), format_index),
        "bad_dates": F.col("records") - F.get("dated", format_index),
        "bad_amounts": F.get("unpriced", format_index),
    }
    file_stats_df = parse_counts_df.withColumn(
        "chosen", array_argmax(F.col("dated"))
    ).withColumns(file_stat_cols)
    file_stats_df = materialise(file_stats_df.drop("dated", "unpriced"))

    timestamped_df = lookup_join(
        deduplicated_df, file_stats_df, ["file_path"]
    ).withColumn("ts", F.get("readings", format_index))
    validated_df = timestamped_df.withColumn(
        "reason",
        F.when(F.isnull("ts"), "bad_date").when(F.isnull("amount"), "bad_amount"),
    )
    totals_df = sum_by_timestamp(
        validated_df.filter(F.isnull("reason")),
        ["file_path", *file_stat_cols],
        "amount",
        "sales",
    )
    totals_df = totals_df.select(
        "file_path",
        "ts",
        "sales",
        F.col("row_count").alias("record_count"),
        *file_stat_cols
    )
    quarantine_df = validated_df.filter(F.isnotnull("reason")).select(
        "file_path", "fields", "reason"
    )
    return run_concurrently(
        files_df.sparkSession,
        lambda: reports.table("totals", totals_df),
        lambda: reports.table("quarantine", quarantine_df),
        lambda: reports.csv(
            files=file_stats_df.drop("chosen"),
            rejected_files=uploads.get_rejected_files(parsed_files_df),
        ),
    )[0]


def run(
    spark: SparkSession,
    uploads_dir: str,
    output: str | None = None,
    date_formats: str = ",".join(DATE_FORMATS),
) -> DataFrame:
    """Sum uploaded sales by file and date, detecting each file's date format."""
    reports = ReportWriter(spark, "sales_regional_ingest", output)
    return ingest_sales(
        uploads.read_files(spark, uploads_dir), reports, date_formats.split(",")
    )
