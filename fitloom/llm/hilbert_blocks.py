"""Exact nearest-neighbour search in a codebook, for integer points stored in flat blocks along a Hilbert curve.

Consecutive points on the curve are close together, so each block has a small bounding box. A codebook entry is
pruned if its minimum distance to the box exceeds another entry's maximum distance, since it cannot be nearest to
any point inside.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fitloom.functions.arrays import flatten_list_column, to_lists, to_matrix
from fitloom.llm.texts import lengths_to_offsets
from fitloom.llm.vectors import append_count_column, sum_rows_by_group

BLOCK_POINTS = 128
BLOCK_SCHEMA = (
    "lows array<long>, highs array<long>, totals array<long>, points array<int>"
)

_CELL_BITS = 8


def hilbert_keys(cells: np.ndarray, bits: int = _CELL_BITS) -> np.ndarray:
    """Return the Hilbert index, as bytes, of each row of uint8 coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_bits = np.uint8((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits
            swap_mask = (axes[0] ^ axis) & (low_bits ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    axes ^= np.bitwise_xor.reduce(
        [(axes[-1] >> level & 1) * np.uint8((1 << level) - 1) for level in range(bits)]
    )
    return np.packbits(
        np.concatenate([axes >> level & 1 for level in reversed(range(bits))]).T, axis=1
    )


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve through the hypercube from `low` to `high`. Points outside it are clipped to its bounds."""

    low: int
    high: int

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return a byte string key for each point. The keys sort in Hilbert order."""
        cells = ((np.clip(points, self.low, self.high) - self.low) << _CELL_BITS) // (
            self.high - self.low + 1
        )
        keys = np.ascontiguousarray(hilbert_keys(cells.astype(np.uint8)))
        return keys.view(f"S{keys.shape[1]}").ravel()


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _nearest_entry_indices(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Find each point's nearest entry with exact integer arithmetic, using the faster int32 when it cannot overflow."""
    max_abs = int(max(np.abs(points).max(), np.abs(entries).max()))
    if 3 * points.shape[1] * max_abs**2 < 2**31:
        points = points.astype(np.int32)
        entries = entries.astype(np.int32)
    return (
        np.einsum("ij,jk->ik", points, np.ascontiguousarray(-2 * entries.T))
        + _squared_norms(entries)
    ).argmin(axis=1)


@dataclass(frozen=True)
class Blocks:
    """Contiguous blocks of `points`, each with a bounding box and `totals` (coordinate sums, then point count)."""

    lows: np.ndarray
    highs: np.ndarray
    totals: np.ndarray
    points: np.ndarray

    @classmethod
    def cut(cls, points: np.ndarray) -> "Blocks":
        """Split a non-empty array of points, already in Hilbert order, into blocks."""
        starts = np.arange(0, len(points), BLOCK_POINTS)
        bounds = np.minimum.reduceat(points, starts), np.maximum.reduceat(
            points, starts
        )
        return cls(
            *bounds, np.add.reduceat(append_count_column(points), starts), points
        )

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> "Blocks":
        """Deserialise a batch of the columns written by `stored`."""
        lows, highs, totals = (
            to_matrix(batch[name]) for name in ("lows", "highs", "totals")
        )
        return cls(
            lows,
            highs,
            totals,
            flatten_list_column(batch["points"])
            .reshape(-1, lows.shape[1])
            .astype(np.int64),
        )

    def stored(self) -> dict[str, pa.Array]:
        """Serialise to the columns of `BLOCK_SCHEMA`, with one row per block."""
        offsets = lengths_to_offsets(self.totals[:, -1]) * self.points.shape[1]
        points = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self.points.astype(np.int32).ravel()
        )
        return {
            name: to_lists(getattr(self, name)) for name in ("lows", "highs", "totals")
        } | {"points": points}

    def shortlists(self, entries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each block's candidates: the indices of entries that could be nearest to a point in its bounding box."""
        indices = np.arange(len(entries))
        for low, high in zip(self.lows, self.highs):
            below, above = low - entries, entries - high
            min_dist = _squared_norms(np.maximum(np.maximum(below, above), 0))
            max_dist = _squared_norms(np.minimum(below, above))
            best_idx = max_dist.argmin()
            # Ties go to the lowest index, so an entry that can only tie with `best_idx` is kept only if it comes first.
            yield np.flatnonzero(min_dist < max_dist[best_idx] + (indices <= best_idx))

    def _each(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(
            np.split(self.points, lengths_to_offsets(self.totals[:, -1])[1:-1]),
            self.shortlists(entries),
        )

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry and squared distance to it. Ties go to the lowest index."""
        labels = np.concatenate(
            [
                candidates[_nearest_entry_indices(block, entries[candidates])]
                for block, candidates in self._each(entries)
            ]
        )
        return labels, _squared_norms(self.points - entries[labels])

    def totals_by_entry(self, entries: np.ndarray) -> np.ndarray:
        """Return, for each entry, the coordinate sums followed by the count of the points nearest to it.

        A block with a single candidate contributes its precomputed totals, without scanning its points.
        """
        labels, rows = [], []
        for totals, (block, candidates) in zip(self.totals, self._each(entries)):
            has_one_candidate = len(candidates) == 1
            labels.append(
                candidates
                if has_one_candidate
                else candidates[_nearest_entry_indices(block, entries[candidates])]
            )
            rows.append(
                totals[None] if has_one_candidate else append_count_column(block)
            )
        return sum_rows_by_group(
            np.concatenate(labels), np.concatenate(rows), len(entries)
        )
