"""Queries that run each streaming job over a stored table and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from fitloom.operators.cleaning import to_finite_double, labelled, to_examples
from fitloom.operators.linear_scorer import LinearScorer
from fitloom.plans.common import filter_train_rows
from fitloom.plans.signs.recognition import recognise_signs, start_recognition_stream
from fitloom.runtime import materialise, new_folder_path, create_small_dataframe, spread
from fitloom.sources.media import AUDIO
from fitloom.sources.tables import load_table
