"""Distributed vector aggregation for one pass of an iterative model fit."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_over_partitions(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Return the element-wise sum of the model-sized vectors that `aggregate_partition` computes per partition.

    The sum is grouped by element index, so no task receives the full vectors of all partitions.
    """

    def compute_partials(batches):
        values = aggregate_partition(batches).ravel()
        nonzero_indices = np.flatnonzero(values)
        yield pa.record_batch(
            [nonzero_indices, values[nonzero_indices].astype(float)], ["slot", "value"]
        )

    partials = df.mapInArrow(compute_partials, "slot long, value double")
    summed = partials.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[summed["slot"].to_numpy()] = summed["value"].to_numpy()
    return total
