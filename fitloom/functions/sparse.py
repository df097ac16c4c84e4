"""Sparse matrix multiplication of two bounded-size row blocks within a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

# Approximate number of dense multiply-adds that cost as much as one scatter-add.
_DENSE_SPEEDUP = 180
# Chunk sizes that keep temporary arrays in the CPU cache.
_DENSE_ROWS = 256
_DENSE_COLUMNS = 512
_SCATTERED_TERMS = 1 << 16
_LOOKUP_CELLS = 1 << 17
_MAX_STRIP_LENGTH = 32


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Stable argsort of non-negative integers. Downcasting lets NumPy use radix sort for small values."""
    return np.argsort(values.astype(np.min_scalar_type(values.max())), kind="stable")


class Entries(NamedTuple):
    """Non-zero entries in coordinate (COO) format: block-local row index, arbitrary column id and value."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "Entries":
        """Return the entries selected by `indices`."""
        return Entries(self.rows[indices], self.columns[indices], self.values[indices])

    def of_rows(self, row_range: slice) -> "Entries":
        """Return the entries in a row range, with rows reindexed from 0."""
        selected = self.take(
            np.flatnonzero(
                (self.rows >= row_range.start) & (self.rows < row_range.stop)
            )
        )
        return selected._replace(rows=selected.rows - row_range.start)

    def by_row(self) -> "Entries":
        """Return the entries sorted by row."""
        return (
            self.take(_stable_argsort(self.rows))
            if (np.diff(self.rows) < 0).any()
            else self
        )

    def pattern(self) -> "Entries":
        """Return the sparsity pattern, with every value set to 1."""
        return self._replace(values=np.ones(len(self.values)))


def iter_join_indices(
    list_ids: np.ndarray, lengths: np.ndarray, chunk_size: int = _SCATTERED_TERMS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join each item of `list_ids` to every element of the list it references, in chunks of about `chunk_size` pairs.

    The lists have the given `lengths` and are stored contiguously. Each chunk is (item indices, element indices).
    """
    end_offsets = np.cumsum(lengths)
    cumulative_pairs = np.cumsum(lengths[list_ids])
    for item_idx in np.split(
        np.arange(len(list_ids)),
        np.flatnonzero(np.diff(cumulative_pairs // chunk_size)) + 1,
    ):
        repeats = lengths[list_ids[item_idx]]
        offsets = np.repeat(
            end_offsets[list_ids[item_idx]] - np.cumsum(repeats), repeats
        )
        yield np.repeat(item_idx, repeats), np.arange(len(offsets)) + offsets


def _to_dense(
    entries: Entries, n_rows: int, columns: np.ndarray, n_cols: int
) -> np.ndarray:
    column_positions = np.full(n_cols, -1)
    column_positions[columns] = np.arange(len(columns))
    selected = entries.take(np.flatnonzero(column_positions[entries.columns] >= 0))
    matrix = np.zeros((n_rows, len(columns)), entries.values.dtype)
    matrix[selected.rows, column_positions[selected.columns]] = selected.values
    return matrix


def _reindex_columns(left: Entries, right: Entries) -> tuple[Entries, Entries, int]:
    """Map both blocks' column ids to a shared 0-based index, and return the blocks and the distinct column count."""
    codes, ids = pd.factorize(np.concatenate([left.columns, right.columns]), sort=True)
    return (
        left._replace(columns=codes[: len(left.rows)]),
        right._replace(columns=codes[len(left.rows) :]),
        len(ids),
    )


def paired_dot_products(
    left: Entries, right: Entries, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each row pair (`left_rows[i]`, `right_rows[i]`). `left_rows` must be ascending."""
    dots = np.zeros(len(left_rows))
    if not len(left_rows):
        return dots
    left, right, n_cols = _reindex_columns(left.by_row(), right.by_row())
    row_nnz = np.bincount(right.rows, minlength=right_rows.max() + 1)
    chunk_rows = max(_LOOKUP_CELLS // max(n_cols, 1), 1)
    lookup = np.zeros(chunk_rows * n_cols)
    for start in np.unique(left_rows // chunk_rows) * chunk_rows:
        entry_slice, pair_slice = (
            slice(*rows.searchsorted([start, start + chunk_rows]))
            for rows in (left.rows, left_rows)
        )
        lookup_idx = (left.rows[entry_slice] - start) * n_cols + left.columns[
            entry_slice
        ]
        row_offsets = (left_rows[pair_slice] - start) * n_cols
        lookup[lookup_idx] = left.values[entry_slice]
        for pair_idx, right_idx in iter_join_indices(right_rows[pair_slice], row_nnz):
            products = (
                lookup[row_offsets[pair_idx] + right.columns[right_idx]]
                * right.values[right_idx]
            )
            dots[pair_slice] += np.bincount(pair_idx, products, len(row_offsets))
        lookup[lookup_idx] = 0
    return dots


def _build_column_strips(
    entries: Entries, n_rows: int, n_cols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack each column's entries into fixed-length strips, returning (strips per column, row indices, values).

    The last strip of each column is padded with the sentinel row index `n_rows`, one past the last valid row.
    """
    col_nnz = np.bincount(entries.columns, minlength=n_cols)
    strip_length = min(
        max(col_nnz @ col_nnz // (3 * len(entries.rows)), 1), _MAX_STRIP_LENGTH
    )
    padding = -col_nnz % strip_length
    strip_counts = (col_nnz + padding) // strip_length
    entries = entries.take(_stable_argsort(entries.columns))
    positions = (
        np.arange(len(entries.rows)) + (np.cumsum(padding) - padding)[entries.columns]
    )
    rows = np.full(
        (strip_counts.sum(), strip_length), n_rows, np.min_scalar_type(n_rows)
    )
    values = np.zeros(rows.shape, entries.values.dtype)
    rows.ravel()[positions], values.ravel()[positions] = entries.rows, entries.values
    return strip_counts, rows, values


def _accumulate_sparse_products(
    out: np.ndarray, left: Entries, right: Entries, n_cols: int
) -> None:
    """Add the products of left and right entries that share a column to `out`, vectorised over right-side strips."""
    if not len(left.rows) or not len(right.rows):
        return
    left, stride = left.by_row(), out.shape[1] + 1
    strip_counts, strip_rows, strip_values = _build_column_strips(
        right, out.shape[1], n_cols
    )
    index_dtype = np.min_scalar_type(-len(out) * stride)
    for left_idx, strip_idx in iter_join_indices(
        left.columns, strip_counts, _SCATTERED_TERMS // 2 // strip_rows.shape[1]
    ):
        if len(rows := left.rows[left_idx]):
            flat_idx = strip_rows.take(strip_idx, axis=0).astype(index_dtype)
            products = strip_values.take(strip_idx, axis=0)
            flat_idx += ((rows - rows[0]) * stride).astype(index_dtype)[:, None]
            products *= left.values[left_idx, None]
            out_view = out[rows[0] : rows[-1] + 1]
            sums = np.bincount(
                flat_idx.ravel(), products.ravel(), len(out_view) * stride
            )
            out_view += sums.astype(out.dtype, copy=False).reshape(-1, stride)[:, :-1]


def all_pairs_dot_products(
    left: Entries, right: Entries, shape: tuple[int, int]
) -> np.ndarray:
    """Compute the dot product of every left row with every right row. `shape` is (left row count, right row count).

    Each column takes the cheaper path: a dense matmul for frequent columns, or scatter-adds for rare ones.
    Single-precision values are multiplied and accumulated in single precision.
    """
    dots = np.zeros(shape, np.result_type(left.values, right.values, np.float32))
    left, right, n_cols = _reindex_columns(left, right)
    right_col_nnz = np.bincount(right.columns, minlength=n_cols)
    is_dense = (
        np.bincount(left.columns, minlength=n_cols) * right_col_nnz * _DENSE_SPEEDUP
        > dots.size
    )

    dense_columns = np.flatnonzero(is_dense)
    for col_start in range(0, len(dense_columns), _DENSE_COLUMNS):
        columns = dense_columns[col_start : col_start + _DENSE_COLUMNS]
        left_dense, right_dense = (
            _to_dense(side, n_rows, columns, n_cols)
            for side, n_rows in zip((left, right), shape)
        )
        for row_start in range(0, len(left_dense), _DENSE_ROWS):
            dots[row_start : row_start + _DENSE_ROWS] += (
                left_dense[row_start : row_start + _DENSE_ROWS] @ right_dense.T
            )

    _accumulate_sparse_products(
        dots,
        *(side.take(np.flatnonzero(~is_dense[side.columns])) for side in (left, right)),
        n_cols,
    )
    return dots
