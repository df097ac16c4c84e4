"""Integer quantisation of embeddings, which makes sums and distances exact and independent of evaluation order."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.errors import TooLargeError
from fitloom.functions.arrays import to_matrix


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null, non-empty and contains only finite numbers."""
    # NaN sorts above infinity. For an absent value, array_contains returns null exactly when the array has a null.
    in_range = (F.array_max(vector) < float("inf")) & (
        F.array_min(vector) > float("-inf")
    )
    return F.coalesce(in_range & ~F.array_contains(vector, float("inf")), F.lit(False))


@dataclass(frozen=True)
class QuantisationGrid:
    """Quantises vectors of `width` components by mapping each component x to the integer floor(`scale` * x)."""

    width: int
    scale: float

    def fitting(self, vectors: DataFrame) -> DataFrame:
        """Keep the rows with a valid `embedding`: exactly `width` components, all finite."""
        return vectors.filter(
            (F.size("embedding") == self.width) & is_finite(F.col("embedding"))
        )

    def integers(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Quantise valid embeddings to a matrix. Raise `TooLargeError` if squared distances could overflow int64."""
        if not len(embeddings):
            return np.zeros((0, self.width), np.int64)
        values = np.floor(to_matrix(embeddings).astype(np.float64) * self.scale)
        if np.abs(values).max() >= np.sqrt(2.0**60 / self.width):
            raise TooLargeError(
                f"An embedding is too large for exact distances at a scale of {self.scale}."
            )
        return values.astype(np.int64)

    def first(self, vectors: DataFrame, sort_key: Column, count: int) -> np.ndarray:
        """Collect and quantise the first `count` valid vectors by `sort_key`, nulls last. Components break ties."""
        keyed_df = self.fitting(vectors).select(sort_key.alias("order"), "embedding")
        top_df = keyed_df.orderBy(F.asc_nulls_last("order"), "embedding").limit(count)
        return self.integers(top_df.toArrow()["embedding"])


def sum_batch_summaries(
    df: DataFrame, summarise: Callable[[pa.RecordBatch], np.ndarray], shape: tuple
) -> np.ndarray:
    """Sum the model-sized integer arrays that `summarise` returns for each batch.

    Each task emits one partial sum. These are aggregated by element index, so no single task receives every array.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = sum(
            (summarise(batch) for batch in batches if len(batch)),
            np.zeros(shape, np.int64),
        ).ravel()
        yield pa.record_batch(
            [np.flatnonzero(values), values[values != 0]], ["slot", "value"]
        )

    summed = (
        df.mapInArrow(sum_partition, "slot long, value long")
        .groupBy("slot")
        .sum("value")
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.reshape(-1)[summed[0].to_numpy()] = summed[1].to_numpy()
    return totals


def sum_rows_by_group(
    group_ids: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows in each of `num_groups` groups."""
    order = np.argsort(group_ids, kind="stable")
    unique_ids, starts = np.unique(group_ids[order], return_index=True)
    totals = np.zeros((num_groups, rows.shape[1]), np.int64)
    totals[unique_ids] = np.add.reduceat(rows[order], starts)
    return totals


def append_count_column(rows: np.ndarray) -> np.ndarray:
    """Append a column of ones, so that summing the rows also gives their count."""
    return np.pad(rows, ((0, 0), (0, 1)), constant_values=1)


def floored_means(totals: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Compute floor(sum / count) from summed `append_count_column` rows, using `fallback` where the count is 0."""
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), fallback)
