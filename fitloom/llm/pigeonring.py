"""Exact Hamming distance self-join based on the pigeonring principle (Qin and Xiao, 2018).

Split the bits into m segments arranged in a ring. If two values differ in at most d bits, there is a starting segment
from which every chain of l consecutive segments has at most l * d / m differing bits. With m = d + 1 the first segment
must match exactly, so values are bucketed by each starting segment, and longer chains prune the pairs in each bucket.

Oversized buckets are split recursively instead of being searched pairwise. Their members share one segment, so the
remaining bits form a smaller ring to which the same principle applies.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.arrays import flatten_list_column, list_lengths, slices
from fitloom.llm.texts import lengths_to_offsets
from fitloom.operators.cleaning import union_all
from fitloom.operators.components import find_local_roots
from fitloom.operators.joins import Salting
from fitloom.runtime import materialise

BUCKET_SIZE = 1024
# Above this distance, segments are too short to be selective.
MAX_DISTANCE = 15

_BUCKETS_AT_ONCE = 256
_HELD_LINKS = 1 << 20


@dataclass(frozen=True)
class Ring:
    """The low `width` bits of a long, split into `distance` + 1 equal segments, with leftover bits in the last."""

    width: int
    distance: int

    @property
    def segments(self) -> int:
        """The number of segments."""
        return self.distance + 1

    @property
    def segment_bits(self) -> int:
        """The number of bits per segment."""
        return self.width // self.segments

    def inner(self) -> "Ring":
        """Return the ring formed by the bits that remain after removing one segment."""
        return Ring(self.width - self.segment_bits, self.distance)

    def chains(self) -> list[tuple[np.uint64, int]]:
        """Return a (bit mask, maximum distance) pair for each chain length from 2 to `segments` - 1.

        The mask covers the chain's bits after its first segment. A chain that spans the leftover bits covers only
        part of its last segment, which weakens pruning but does not affect correctness.
        """
        return [
            (
                np.uint64((1 << (length - 1) * self.segment_bits) - 1),
                length * self.distance // self.segments,
            )
            for length in range(2, self.segments)
        ]

    def starts(self, bucket: Column, bits: Column) -> Column:
        """Return one struct per segment: the `bucket` key refined by it, and the remaining `bits` in ring order."""

        def low_bits(value: Column, n_bits: int) -> Column:
            return value if n_bits == 64 else value.bitwiseAND((1 << n_bits) - 1)

        def split_at_segment(segment: int) -> Column:
            offset = segment * self.segment_bits
            rotated = F.shiftrightunsigned(bits, offset).bitwiseOR(
                F.shiftleft(low_bits(bits, offset), self.width - offset)
            )
            # A hash collision only merges buckets, which is safe because every edge is verified on full fingerprints.
            key = F.xxhash64(
                bucket, F.lit(segment), low_bits(rotated, self.segment_bits)
            )
            remaining_bits = low_bits(
                F.shiftrightunsigned(rotated, self.segment_bits), self.inner().width
            )
            return F.struct(key.alias("bucket"), remaining_bits.alias("bits"))

        return F.array(*map(split_at_segment, range(self.segments)))

    def viable(self, differences: np.ndarray) -> np.ndarray:
        """Return the indices of the `differences` (XORs of the bits after a matching segment) that pass every chain."""
        indices = np.arange(len(differences))
        for mask, max_distance in self.chains():
            passing = np.flatnonzero(
                np.bitwise_count(differences & mask) <= max_distance
            )
            indices = indices[passing]
            differences = differences[passing]
        return indices

    def close_pairs(
        self, fingerprints: np.ndarray, bits: np.ndarray, bucket_sizes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield fingerprint pairs within `distance` from concatenated buckets, as one 2 x n array per index offset."""
        bits = bits.view(np.uint64)
        full_bits = fingerprints.view(np.uint64)
        bucket_ends = np.repeat(lengths_to_offsets(bucket_sizes)[1:], bucket_sizes)
        left_idx = np.arange(len(bits))
        for offset in range(1, bucket_sizes.max(initial=0)):
            left_idx = left_idx[left_idx + offset < bucket_ends[left_idx]]
            candidates = left_idx[self.viable(bits[left_idx] ^ bits[left_idx + offset])]
            matches = candidates[
                np.bitwise_count(full_bits[candidates] ^ full_bits[candidates + offset])
                <= self.distance
            ]
            yield np.stack([fingerprints[matches], fingerprints[matches + offset]])


def _spanning_forest(pairs: Iterator[np.ndarray]) -> np.ndarray:
    """Reduce the pairs to at most one edge per node, preserving their connected components."""

    def compact(edges: list[np.ndarray]) -> np.ndarray:
        stars = np.stack(find_local_roots(*np.concatenate(edges, axis=1)))
        return stars[:, stars[0] != stars[1]]

    buffer, count = [np.zeros((2, 0), np.int64)], 0
    for batch in pairs:
        buffer = [*buffer, batch]
        count = count + batch.shape[1]
        if count > _HELD_LINKS:
            buffer, count = [compact(buffer)], 0
    return compact(buffer)


def _search_buckets(members: DataFrame, ring: Ring) -> DataFrame:
    def search(batches):
        for batch in slices(batches, _BUCKETS_AT_ONCE):
            pairs = ring.close_pairs(
                *map(flatten_list_column, batch.columns), list_lengths(batch["bits"])
            )
            yield pa.record_batch(list(_spanning_forest(pairs)), ["a", "b"])

    buckets = members.groupBy("bucket").agg(
        F.collect_list(F.struct("fingerprint", "bits")).alias("members")
    )
    candidate_buckets = buckets.filter(F.size("members") > 1).select(
        "members.fingerprint", "members.bits"
    )
    return candidate_buckets.mapInArrow(search, "a long, b long")


def find_hamming_links(
    fingerprints: DataFrame, distance: int = 3, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (a, b) that connect all distinct `fingerprint` values within `distance` bits of each other.

    The edges have the same connected components as the full set of matching pairs, but there is at most one per
    bucket member, so two matching values may be connected only transitively. Buckets with more than `bucket_size`
    values are split without losing any matches.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise InputError(f"The distance must be from 0 to {MAX_DISTANCE} bits.")
    ring, edges = Ring(64, distance), []
    pending = fingerprints.select(
        "fingerprint", F.lit(0).alias("bucket"), F.col("fingerprint").alias("bits")
    )
    while True:
        members = pending.select(
            "fingerprint", F.inline(ring.starts(F.col("bucket"), F.col("bits")))
        )
        # A ring too small to split has so few free bits that its bucket sizes are already bounded.
        limit = bucket_size if ring.inner().segment_bits else 1 << 62
        oversized = materialise(
            members.groupBy("bucket").count().filter(F.col("count") > limit)
        )
        if oversized.isEmpty():
            return union_all([*edges, _search_buckets(members, ring)])
        flagged = materialise(Salting(oversized).join(members, oversized, "left"))
        edges.append(_search_buckets(flagged.filter(F.isnull("count")), ring))
        pending = flagged.filter(F.isnotnull("count"))
        ring = ring.inner()
