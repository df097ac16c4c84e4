"""Executor-side Arrow/NumPy conversions, plus distance and top-k kernels for bounded-size blocks."""

from collections.abc import Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of at most `max_rows` rows."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def group_batches(batches: Iterable[Sized], min_rows: int) -> Iterator[list]:
    """Buffer batches and yield them as a list once they reach `min_rows` rows. The last list may have fewer."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= min_rows:
            yield buffer
            buffer, row_count = [], 0
    if row_count:
        yield buffer


def flatten_list_column(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a 1-D NumPy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in a column."""
    return pc.list_value_length(column).to_numpy()


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return flatten_list_column(column).reshape(len(column), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def to_single_row_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Wrap the values in a single-row list column."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances from coordinate differences, preserving precision for nearby points."""
    sq_dists = np.zeros((len(left), len(right)))
    diff = np.empty_like(sq_dists)
    for left_coords, right_coords in zip(left.T, np.ascontiguousarray(right.T)):
        np.subtract(left_coords[:, None], right_coords, out=diff)
        sq_dists += np.square(diff, out=diff)
    return np.sqrt(sq_dists, out=sq_dists)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared distances with one matmul: faster than `euclidean_distances`, but less precise near zero."""
    sq_dists = left @ (-2 * right.T)
    sq_dists += np.square(left).sum(axis=1)[:, None]
    sq_dists += np.square(right).sum(axis=1)
    return np.maximum(sq_dists, 0, out=sq_dists)


def find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left index, right index and Euclidean distance of each pair within its left row's radius.

    A matmul first prunes pairs that exceed the radius by more than its floating-point error. Exact distances are
    computed only for the remaining candidates.
    """
    left_shifted, right_shifted = (
        np.subtract(side, right[0], dtype=float) for side in (left, right)
    )
    left_sq_norms, right_sq_norms = (
        np.square(side).sum(axis=1) * (1 - 1e-6)
        for side in (left_shifted, right_shifted)
    )
    partial_sq_dists = left_shifted @ (-2 * right_shifted.T)
    partial_sq_dists += right_sq_norms
    is_pruned = (
        partial_sq_dists > (np.square(radii) * (1 + 1e-6) - left_sq_norms)[:, None]
    )
    rows, columns = np.divmod(np.flatnonzero(~is_pruned), len(right))
    distances = np.zeros(len(rows))
    for left_coords, right_coords in zip(left.T, right.T):
        distances += np.square(left_coords[rows] - right_coords[columns])
    in_radius = np.sqrt(distances, out=distances) <= radii[rows]
    return rows[in_radius], columns[in_radius], distances[in_radius]


def row_number_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's 1-based row number within its run of equal values in a sorted array."""
    return np.arange(1, len(sorted_values) + 1) - sorted_values.searchsorted(
        sorted_values
    )


def top_k_per_row(
    scores: np.ndarray, k: int, decimals: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, column index and rank of the top k scores in each row.

    Scores are rounded to `decimals` places for comparison, and ties are broken by the lower column index.
    Entries set to negative infinity are never selected.
    """
    scale = 10.0**decimals
    # The k-th largest maximum over disjoint column groups is a cheap lower bound on the k-th largest score.
    n_groups = min(4 * k, scores.shape[1])
    maxima = (
        scores[:, : scores.shape[1] // n_groups * n_groups]
        .reshape(len(scores), -1, n_groups)
        .max(axis=1)
    )
    lower_bound = np.maximum(
        np.sort(maxima, axis=1)[:, max(n_groups - k, 0)] - 1 / scale,
        np.finfo(float).min,
    )
    rows, columns = np.divmod(
        np.flatnonzero(scores >= lower_bound[:, None]), scores.shape[1]
    )
    order = np.lexsort((-np.rint(scores[rows, columns] * scale), rows))
    rows, columns = rows[order], columns[order]
    ranks = row_number_in_runs(rows)
    in_top_k = ranks <= k
    return rows[in_top_k], columns[in_top_k], ranks[in_top_k].astype(np.int32)
