"""Photo ingestion: decode a table of image bytes, including JPEG, to fixed-size tensors and quarantine corrupt files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.images import picture_tensors
from fitloom.runtime import materialise
from fitloom.sources.csv_files import translate_missing_path_error
from fitloom.sources.jpegs import with_jpegs_decoded
from fitloom.sources.media import IMAGE
from fitloom.sources.reports import WIDE_ROW_PARQUET_OPTIONS, ReportWriter

SUMMARY_COLUMNS = (
    "file_path",
    "label",
    "status",
    "width",
    "height",
    "mean_red",
    "mean_green",
    "mean_blue",
    "corner_mean",
)


def decode_photos(files: DataFrame) -> DataFrame:
    """Decode each file at `label/name.ext`, setting `status` to "ok" with a tensor or "undecodable" with a `reason`."""
    tensors = with_jpegs_decoded(
        IMAGE.listed(files), partial(picture_tensors, reason="reason")
    )
    return tensors.withColumn(
        "status", F.when(F.isnull("reason"), "ok").otherwise("undecodable")
    )


def ingest_photos(files: DataFrame, reports: ReportWriter) -> DataFrame:
    """Write the tensors, quarantine undecodable files, and return each image's dimensions and pixel statistics."""
    photos = materialise(decode_photos(files))
    reports.table(
        "tensors",
        photos.filter(F.isnull("reason")).select("file_path", "label", "tensor"),
        WIDE_ROW_PARQUET_OPTIONS,
    )
    reports.table(
        "quarantine", photos.filter(F.isnotnull("reason")).select("file_path", "reason")
    )
    return photos.select(*SUMMARY_COLUMNS)


def run(spark: SparkSession, files: str, output: str | None = None) -> DataFrame:
    """Convert a table of image files to 64x64 tensors."""
    with translate_missing_path_error(files):
        files_df = spark.read.parquet(files)
    return ingest_photos(files_df, ReportWriter(spark, "sign_jpeg_ingest", output))
