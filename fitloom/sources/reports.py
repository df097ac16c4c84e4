"""Write a job's reports and tables to its output folder."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime import concurrent_map, new_folder_path, create_small_dataframe
from fitloom.sources.csv_files import CSV_OPTIONS, read_records

OUTPUT_DIR_CONFIG_KEY = "spark.fitloom.output.dir"

# Parquet options that limit reader and writer memory use for rows of hundreds of kilobytes.
WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "4",
    "parquet.enable.dictionary": "false",
    # Pixel data needs entropy coding to compress well, which Snappy lacks.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_CSV_OPTIONS = {"header": True, "lineSep": "\n", **CSV_OPTIONS}

log = logging.getLogger("fitloom")


class ReportWriter:
    """Writes a job's named outputs. Each write overwrites only the output of the same name.

    Outputs go to `folder` if given, otherwise to a folder named after the job under the session's
    `spark.fitloom.output.dir`. If neither is set, they go to a new folder under the shared checkpoint folder.
    """

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        output_root = spark.conf.get(OUTPUT_DIR_CONFIG_KEY, None)
        self.spark = spark
        self.job = job
        self.folder = folder or (
            f"{output_root}/{job}" if output_root else new_folder_path(spark, job)
        )
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def csv(self, **dfs: DataFrame) -> None:
        """Write each DataFrame under its keyword name as UTF-8 CSV with a header, one file per partition."""

        def write(name: str) -> None:
            dfs[name].write.mode("overwrite").options(**_CSV_OPTIONS).csv(
                self.path(name)
            )

        concurrent_map(self.spark, write, dfs)

    def read_csv(self, name: str, schema: str) -> DataFrame:
        """Read an output written by `csv`, preserving string values exactly."""
        return read_records(self.spark, self.path(name), schema, header=True)

    def table(
        self, name: str, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.mode("overwrite").options(**(options or {})).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def settings(self, name: str, sections: Mapping[str, Mapping[str, object]]) -> None:
        """Write and log `- key: value` lines under a heading for each section."""
        lines = []
        for heading, values in sections.items():
            lines += [heading, *(f"- {key}: {value}" for key, value in values.items())]
        text = "\n".join(lines)
        log.info("%s", text)
        create_small_dataframe(self.spark, [(text,)], "text string").write.mode(
            "overwrite"
        ).text(self.path(name))

    def summary(self, **run_info: object) -> None:
        """Write and log a summary of the run's counts and parameters."""
        self.settings("run_summary", {self.job: run_info})
