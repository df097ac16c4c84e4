"""Vectorised tokenisation, hashing and span utilities that run on the raw bytes of a text batch within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
LONG_WORD_BYTES = 64
# Odd multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
HASH_MULTIPLIERS = (
    np.uint64(0x9E3779B97F4A7C15),
    np.uint64(0xBF58476D1CE4E5B9),
    np.uint64(0x94D049BB133111EB),
)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a fixed pseudo-random permutation of 64-bit integers."""
    values = values ^ (values >> 30)
    values *= HASH_MULTIPLIERS[1]
    values ^= values >> 27
    values *= HASH_MULTIPLIERS[2]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of integers. An empty run sums to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    """Look up the value of each query key, or `default` if it is missing. `keys` must be sorted and distinct."""
    result = np.full(len(query_keys), default, values.dtype)
    if len(keys):
        # A bitmap of the low bits rejects most missing keys more cheaply than a binary search.
        mask = (1 << min(len(keys).bit_length() + 3, 26)) - 1
        bitmap = np.zeros(mask + 1, bool)
        bitmap[keys & mask] = True
        candidates = np.flatnonzero(bitmap[query_keys & mask])
        positions = np.minimum(keys.searchsorted(query_keys[candidates]), len(keys) - 1)
        is_match = keys[positions] == query_keys[candidates]
        result[candidates[is_match]] = values[positions[is_match]]
    return result


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian integer, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int, variant: int = 0
) -> np.ndarray:
    """Compute a polynomial rolling hash of each window `hashes[start:start + width]` using prefix sums."""
    base = HASH_MULTIPLIERS[variant]
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.full(len(hashes), base).cumprod(), out=prefix_sums[1:])
    inverse_powers = np.full(
        len(hashes), np.uint64(pow(int(base), -1, 1 << 64))
    ).cumprod()
    return mix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge non-empty spans into their sorted union. Adjacent spans are merged unless they meet at an offset."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = run_start_mask(offsets.searchsorted(starts, "right"))
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one contiguous byte buffer. Text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from a string or binary column, which must not contain nulls."""
        array = column.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def slices(self, target_bytes: int = SLICE_BYTES) -> Iterator["Texts"]:
        """Yield one or more slices of whole texts, about `target_bytes` each, to keep intermediate arrays small."""
        boundaries = np.flatnonzero(run_start_mask(self.offsets[:-1] // target_bytes))
        for start, end in pairwise([0, *boundaries[1:], len(self)]):
            offsets = self.offsets[start : end + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets)

    def words(self) -> "Words":
        """Tokenise on ASCII whitespace."""
        return self._runs(
            (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        )

    def terms(self) -> "Words":
        """Tokenise into runs of digits, letters and non-ASCII characters, with ASCII letters lowercased."""
        lowered = self.lowered()
        data = lowered.data
        return lowered._runs(
            (data - np.uint8(ord("0")) < 10)
            | (data - np.uint8(ord("a")) < 26)
            | (data > 127)
        )

    def _runs(self, in_word: np.ndarray) -> "Words":
        continues = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues[1:-1])
        continues[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        return Words(
            self,
            starts,
            np.flatnonzero(in_word & ~continues[1:]) + 1,
            starts.searchsorted(self.offsets),
        )

    def span_lists(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Group sorted spans of `data` into one list per text, with positions relative to the start of that text."""
        list_offsets = starts.searchsorted(self.offsets)
        text_starts = np.repeat(self.offsets[:-1], np.diff(list_offsets))
        bounds = [(bound - text_starts).astype(np.int32) for bound in (starts, ends)]
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32),
            pa.StructArray.from_arrays(bounds, ["start", "end"]),
        )


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in a batch of texts. Text i contains words `offsets[i]:offsets[i + 1]`."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix` bytes."""
        lengths = (
            self.ends - self.starts
            if prefix is None
            else np.minimum(self.ends - self.starts, prefix)
        )
        chunks = uint64_windows(self.texts.data)
        seeds = lengths.astype(np.uint64) * HASH_MULTIPLIERS[0]
        hashes = mix64(
            seeds ^ (chunks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        # One hash chain can be inverted to forge a word with any hash. The sum of two with different seeds cannot.
        pending = multi_chunk = np.flatnonzero(lengths > 8)
        second_chain = np.empty_like(hashes)
        second_chain[multi_chunk] = (
            hashes[multi_chunk] * HASH_MULTIPLIERS[0] + HASH_MULTIPLIERS[1]
        )
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                chunks[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            second_chain[pending] = mix64(second_chain[pending] + chunk)
            pending = pending[remaining > 8]
        hashes[multi_chunk] += second_chain[multi_chunk]
        for word_index in pending:
            content = self.texts.data[self.starts[word_index] :][: lengths[word_index]]
            hashes[word_index] = int.from_bytes(
                blake2b(content, digest_size=8).digest()
            )
        return hashes

    def room(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, including the word itself."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.starts)
        )

    def phrases(self, start_indices: np.ndarray, width: int) -> pa.Array:
        """Return the n-gram of `width` words at each start index, joined by single spaces."""
        bounds = np.stack([self.starts, self.ends], axis=1).ravel()
        buffers = [
            None,
            pa.py_buffer(np.append(bounds, len(self.texts.data))),
            pa.py_buffer(self.texts.data),
        ]
        words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(bounds), buffers)
        columns = [
            words_and_gaps.take(2 * (start_indices + step)) for step in range(width)
        ]
        return pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary()))

    def cover(
        self, start_indices: np.ndarray, widths: np.ndarray | int
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return, per text, the number of words covered by the given windows and their merged byte spans."""
        starts, ends = merge_spans(start_indices, start_indices + widths, self.offsets)
        covered_counts = run_sums(ends - starts, starts.searchsorted(self.offsets))
        return covered_counts, self.texts.span_lists(
            self.starts[starts], self.ends[ends - 1]
        )
