"""Queries on `sign_images`. They use the decodable images at `label/name.ext`, as 64x64 RGB tensors."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.randomness import SEED
from fitloom.operators.folds import Preprocessing
from fitloom.operators.labels import class_sizes
from fitloom.operators.learners import fit_softmax
from fitloom.operators.metrics import accuracy
from fitloom.operators.splits import stratified_split
from fitloom.operators.tuning import MACRO_F1, Search, tune
from fitloom.plans.common import filter_test_rows, filter_train_rows
from fitloom.plans.signs.study import (
    pixel_recipe,
    split_images,
    decode_and_split_images,
    run_sign_study,
)
from fitloom.runtime import materialise, create_small_dataframe
from fitloom.sources.jpegs import with_jpegs_decoded
from fitloom.sources.media import IMAGE
from fitloom.sources.reports import WIDE_ROW_PARQUET_OPTIONS, ReportWriter
from fitloom.sources.tables import load_table


def _load_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    return IMAGE.listed(load_table(spark, sf_dir, "sign_images"))


def sign_three_way_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an exact 70/15/15 train/validation/test split, stratified by class."""
    return split_images(_load_images(spark, sf_dir))
