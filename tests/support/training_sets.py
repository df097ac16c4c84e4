"""Synthetic training sets just large enough to be binned, and a helper for counting Spark jobs."""

import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector

from fitloom.operators.learners import TrainingSet
from fitloom.runtime import materialise

_rng = np.random.default_rng(0)
SAMPLING_KEYS = _rng.integers(-(2**63), 2**63, 6000)
# Three numeric features, a rare binary indicator and a constant column.
FEATURE_MATRIX = np.column_stack(
    [_rng.integers(-5, 15, (6000, 3)), _rng.random(6000) < 0.1, np.ones(6000)]
)
REGRESSION_TARGETS = (
    FEATURE_MATRIX[:, 0] + 8 * FEATURE_MATRIX[:, 3] + _rng.normal(0, 1, 6000)
)
CLASS_LABELS = np.select([FEATURE_MATRIX[:, 1] > 12, REGRESSION_TARGETS > 6], [2, 1], 0)


def make_training_set(spark, labels: np.ndarray) -> TrainingSet:
    """Build a three-partition training set from FEATURE_MATRIX and the given class labels or regression targets."""
    df = spark.createDataFrame(
        pd.DataFrame(
            {
                "ticket": SAMPLING_KEYS,
                "features": FEATURE_MATRIX.tolist(),
                "label": labels,
            }
        )
    )
    class_counts = (
        dict(enumerate(np.bincount(labels).tolist()))
        if labels.dtype == int
        else {0: len(labels)}
    )
    partitioned_df = df.repartition(3, "ticket").sortWithinPartitions("ticket")
    return TrainingSet(
        materialise(partitioned_df.withColumn("features", array_to_vector("features"))),
        5,
        class_counts,
    )


def run_and_count_jobs(spark, action: Callable) -> tuple[object, int]:
    """Run an action and return its result with the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
