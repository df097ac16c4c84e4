"""Cross-validation folds, encoded and materialised for MLlib.

Each fold's encoder, class counts and synthetic rows come from its training rows only, which prevents
leakage from the validation rows. Statistics for all folds are computed in shared passes over the data.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.operators.encoding import Encoder, fit_encoders
from fitloom.operators.labels import MAX_CLASSES
from fitloom.operators.learners import TrainingSet
from fitloom.operators.oversampling import minority_deficit, generate_smote_rows
from fitloom.runtime import (
    collect_bounded,
    concurrent_map,
    run_concurrently,
    materialise,
)

# Partition counts depend only on row counts, so the fitted model is independent of cluster size.
MIN_PARTITION_ROWS = 12_000
MAX_PARTITION_ROWS = 500_000
FEW_PARTITIONS = 8
MIN_TRAINING_ROWS = 2


class Preprocessing(Enum):
    """Preprocessing to apply: none (inputs are all finite numbers), imputation, or imputation and standardisation."""

    NONE = "none"
    FILL = "fill"
    SCALE = "scale"


@dataclass(frozen=True)
class Fold:
    """Predicates that select a fold's training and validation rows; `validation` is None for a final fit."""

    training: Column
    validation: Column | None = None


def k_fold_splits(num_folds: int) -> list[Fold]:
    """Build splits that validate on each value of the `fold` column and train on all the others."""
    return [Fold(F.col("fold") != i, F.col("fold") == i) for i in range(num_folds)]


def expanding_window_splits(num_folds: int) -> list[Fold]:
    """Build splits that validate on each value of the `fold` column from 0 and train on all lower values."""
    return [Fold(F.col("fold") < i, F.col("fold") == i) for i in range(num_folds)]


@dataclass(frozen=True)
class PreparedFold:
    """A fold's encoder, its training sets keyed by whether they are oversampled, and its encoded validation rows."""

    encoder: Encoder
    training: Mapping[bool, TrainingSet]
    validation: DataFrame | None

    @property
    def partitions(self) -> int:
        """The largest partition count among the training sets, i.e. the maximum tasks per training pass."""
        return max(
            _partition_count(training_set.class_sizes)
            for training_set in self.training.values()
        )


def _partition_count(sizes: Mapping) -> int:
    num_rows = sum(sizes.values())
    return max(
        math.ceil(num_rows / MAX_PARTITION_ROWS),
        min(math.ceil(num_rows / MIN_PARTITION_ROWS), FEW_PARTITIONS),
    )


def _count_training_rows(
    examples: DataFrame, folds: Sequence[Fold], classes: Sequence | None
) -> list[dict | None]:
    """Count each fold's training rows by class; a fold with too few training or validation rows gets None."""

    def count_split_rows(fold: Fold) -> Column:
        is_validation = F.lit(True) if fold.validation is None else fold.validation
        return F.struct(
            F.count_if(fold.training).alias("training"),
            F.count_if(is_validation).alias("validation"),
        )

    label = F.lit(0).alias("label") if classes is None else F.col("label")
    counts = dict(
        collect_bounded(
            examples.groupBy(label).agg(F.array(*map(count_split_rows, folds))),
            MAX_CLASSES,
            "classes",
        )
    )

    def get_class_sizes(fold_idx: int) -> dict | None:
        training_counts = {
            class_label: fold_counts[fold_idx].training
            for class_label, fold_counts in counts.items()
        }
        if sum(training_counts.values()) < MIN_TRAINING_ROWS or not any(
            fold_counts[fold_idx].validation for fold_counts in counts.values()
        ):
            return None
        return dict(sorted((dict.fromkeys(classes or (), 0) | training_counts).items()))

    return list(map(get_class_sizes, range(len(folds))))


def _oversample_minority(rows: DataFrame, sizes: Mapping) -> tuple[DataFrame, Mapping]:
    label, deficit = minority_deficit(sizes)
    points = rows.select("key", "label", vector_to_array("features").alias("point"))
    synthetic = generate_smote_rows(points.filter(F.col("label") == label), deficit)
    oversampled = points.withColumn("key", F.xxhash64("key")).unionByName(
        synthetic.select(
            F.col("synthetic_no").alias("key"), F.lit(label).alias("label"), "point"
        )
    )
    # The new vector deliberately has no metadata: interpolating between rows makes one-hot indicators fractional.
    return oversampled.withColumn("features", array_to_vector("point")), {
        **sizes,
        label: sizes[label] + deficit,
    }


def repartition_deterministically(rows: DataFrame, sizes: Mapping) -> DataFrame:
    """Repartition and sort by key, as MLlib's sampling depends on row layout. The class `sizes` set the partition count."""
    return rows.repartition(_partition_count(sizes), "key").sortWithinPartitions("key")


def build_training_set(
    rows: DataFrame, width: int, sizes: Mapping, oversample: bool = False
) -> TrainingSet:
    """Materialise encoded rows, optionally oversampled, after `repartition_deterministically`."""
    if oversample:
        rows, sizes = _oversample_minority(rows, sizes)
    key_hash = F.xxhash64("key").alias("ticket")
    return TrainingSet(
        materialise(
            repartition_deterministically(rows, sizes).select(
                key_hash, "features", "label"
            )
        ),
        width,
        sizes,
    )


def prepare_folds(
    examples: DataFrame,
    folds: Sequence[Fold],
    preprocessing: Preprocessing,
    classes: Sequence | None,
    oversample_options: set[bool],
) -> list[PreparedFold | None]:
    """Encode and materialise each fold, returning None for folds with too few rows or no features.

    `classes` lists the classes to include even if absent, or is None for regression, where all rows
    count as class 0. `oversample_options` selects plain training sets, oversampled ones, or both.
    """
    spark = examples.sparkSession

    def fit_fold_encoders() -> list[Encoder]:
        if preprocessing is Preprocessing.NONE:
            return [Encoder.plain(examples)] * len(folds)
        return fit_encoders(
            examples,
            [fold.training for fold in folds],
            scale=preprocessing is Preprocessing.SCALE,
        )

    encoders, sizes_by_fold = run_concurrently(
        spark, fit_fold_encoders, lambda: _count_training_rows(examples, folds, classes)
    )

    def prepare_fold(fold_idx: int) -> PreparedFold | None:
        fold = folds[fold_idx]
        encoder = encoders[fold_idx]
        sizes = sizes_by_fold[fold_idx]
        if sizes is None or not encoder.names:
            return None

        def build_validation_set() -> DataFrame | None:
            if fold.validation is None:
                return None
            return materialise(
                encoded.filter(fold.validation).select("key", "features", "label")
            )

        encoded = encoder.encode(examples)
        build_training = partial(
            build_training_set, encoded.filter(fold.training), len(encoder.names), sizes
        )
        validation_df, *training_sets = run_concurrently(
            spark,
            build_validation_set,
            *(partial(build_training, oversample) for oversample in oversample_options),
        )
        return PreparedFold(
            encoder, dict(zip(oversample_options, training_sets)), validation_df
        )

    return concurrent_map(spark, prepare_fold, range(len(folds)))
