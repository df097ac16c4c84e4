"""Queries on `audio_files`.

The queries use the decodable files at `genre/name.wav`. Each is downmixed to mono, resampled to 22,050 Hz
and truncated to the 30-second window that the genre features are defined on.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from fitloom.operators.tuning import Search
from fitloom.runtime import materialise, spread
from fitloom.sources.media import AUDIO
from fitloom.sources.reports import WIDE_ROW_PARQUET_OPTIONS, ReportWriter
from fitloom.sources.tables import load_table


def _load_clips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(AUDIO.listed(load_table(spark, sf_dir, "audio_files")), "file_path")
