"""Load Parquet tables from a folder by name."""

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a folder of part files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
