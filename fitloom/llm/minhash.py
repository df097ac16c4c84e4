"""Shingle sets and their circulant MinHash signatures (Li and Li 2022).

Classic MinHash needs one permutation per signature coordinate. Circulant MinHash needs only two: sigma removes any
structure among the shingles, and coordinate k is the minimum of pi, circularly shifted by k.

    signature[k] = min over shingles s of pi((sigma(s) - k) mod 2**32)
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.arrays import to_lists
from fitloom.functions.randomness import SEED
from fitloom.llm.texts import (
    Texts,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    run_sums,
    mix64,
    window_hashes,
)

# Small enough that a batch's shingles stay in the CPU cache across all shifts.
SIGNATURE_BATCH_BYTES = 1 << 18


def _permute(values: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Permute the 32-bit integers. This is a bijection, as odd multiplication and xorshift are both invertible."""
    values = values * multipliers[0]
    values ^= values >> 15
    values *= multipliers[1]
    return values


@dataclass(frozen=True)
class CirculantMinHash:
    """Circulant MinHash with LSH bands of `rows` coordinates each.

    The number of bands is chosen so that a pair at the threshold shares no band with probability at most `miss`.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A shingle set holds the 64-bit hashes of the
    text's n-grams of `shingle` words. A shorter text yields one shingle, and a text without words an empty set.
    """

    shingle: int = 5
    threshold: float = 0.8
    rows: int = 5
    miss: float = 1e-6
    seed: int = SEED

    def __post_init__(self):
        if (
            min(self.shingle, self.rows) < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss < 1
        ):
            raise InputError(
                "Shingles and bands need a size, and the threshold and miss must be probabilities."
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands in a signature."""
        if self.threshold == 1:
            return 1
        return math.ceil(math.log(self.miss) / math.log1p(-(self.threshold**self.rows)))

    def sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted shingle set, concatenated into one array, and the offsets of the sets."""
        words = texts.lowered().words()
        word_counts = np.diff(words.offsets)
        widths = np.minimum(word_counts, self.shingle)
        counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
        hashes = window_hashes(
            words.hashes(),
            concat_ranges(words.offsets[:-1], counts),
            np.repeat(widths, counts),
        )
        offsets = lengths_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_mask = run_start_mask(hashes)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return hashes[distinct_mask], lengths_to_offsets(
            run_sums(distinct_mask, offsets)
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature of `bands * rows` coordinates per set, all zeros for an empty set."""
        sigma, pi = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, 2), dtype=np.uint32
        ) | np.uint32(1)
        permuted = _permute(shingles.astype(np.uint32), sigma)
        non_empty = np.flatnonzero(np.diff(offsets))
        signatures = np.zeros((self.bands * self.rows, len(offsets) - 1), np.uint32)
        for shift, coordinate in enumerate(signatures, 1):
            coordinate[non_empty] = np.minimum.reduceat(
                _permute(permuted - np.uint32(shift), pi), offsets[non_empty]
            )
        return signatures.T

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to a bucket key. The band index is included to keep bands separate."""
        bands = signatures.reshape(len(signatures), self.bands, self.rows)
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = mix64(keys ^ bands[:, :, row])
        return keys.view(np.int64)

    def sketch(self, text: Column) -> Column:
        """Return the shingle count, 128-bit shingle set digest and LSH buckets for a column of UTF-8 bytes."""

        @F.arrow_udf("n_shingles long, digest array<long>, buckets array<long>")
        def sketch(column: pa.Array) -> pa.Array:
            chunks = []
            for texts in Texts.of(column).slices(SIGNATURE_BATCH_BYTES):
                shingles, offsets = self.sets(texts)
                digest = np.stack(
                    [run_sums(shingles, offsets), run_sums(mix64(shingles), offsets)],
                    axis=1,
                )
                buckets = self.buckets(self.signatures(shingles, offsets))
                columns = [
                    np.diff(offsets),
                    to_lists(digest.view(np.int64)),
                    to_lists(buckets),
                ]
                chunks.append(
                    pa.StructArray.from_arrays(
                        columns, ["n_shingles", "digest", "buckets"]
                    )
                )
            return pa.concat_arrays(chunks)

        return sketch(text)

    def shingles(self, text: Column) -> Column:
        """Return the full shingle set for a column of UTF-8 bytes."""

        @F.arrow_udf("array<long>")
        def shingles(column: pa.Array) -> pa.Array:
            chunks = (self.sets(texts) for texts in Texts.of(column).slices())
            lists = [
                pa.ListArray.from_arrays(offsets.astype(np.int32), sets.view(np.int64))
                for sets, offsets in chunks
            ]
            return pa.concat_arrays(lists)

        return shingles(text)
