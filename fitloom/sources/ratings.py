"""Read movie ratings and titles from a file system."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.roles import ROLE_CANDIDATES, find_role_column
from fitloom.sources.csv_files import translate_missing_path_error, read_records
from fitloom.sources.uploads import ingest_titles, read_files, cast_ratings


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings files of any size in a format supported by `uploads.ingest_ratings`.

    The format is detected from the first line and applied to every file under the path, so that Spark can split files.
    """
    with translate_missing_path_error(path):
        lines = spark.read.text(path)
    first_line = lines.filter(F.col("value") != "").first()
    if first_line is None:
        raise InputError(f"{path} holds no ratings.")

    roles = ROLE_CANDIDATES["ratings"]
    header = next(csv.reader([first_line.value]))
    role_columns = [
        find_role_column(header, candidates) for candidates in roles.values()
    ]
    last_positions = {name: i for i, name in enumerate(header)}
    positions = (
        [last_positions[name] for name in role_columns]
        if all(role_columns)
        else range(len(roles))
    )
    schema = ", ".join(f"field{i} string" for i in range(max(len(header), len(roles))))
    if len(header) < len(roles):
        records = spark.read.options(sep="\t", quote="").csv(path, schema)
    else:
        records = read_records(spark, path, schema)
    return cast_ratings(records, *(F.col(f"field{i}") for i in positions))


def read_titles(spark: SparkSession, path: str) -> DataFrame:
    """Read line_no, movie_id and title from files in a format supported by `uploads.ingest_titles`."""
    titles = ingest_titles(read_files(spark, path))
    return titles.select(
        F.struct("file_path", "record_no").alias("line_no"), "movie_id", "title"
    )
