"""Find anchors that occur more than once in a corpus.

An anchor is the hash of a short text span, chosen so that any two long matching passages share one. Text
around a unique anchor can therefore be skipped. Each shard pre-aggregates its anchor counts, so frequent
anchors do not cause data skew. Hash collisions only add work and do not affect correctness.
"""

from collections.abc import Callable

import numpy as np

from fitloom.llm.shards import RecordLayout, Packed, Records, Shard, ShardedCorpus
from fitloom.llm.texts import lookup_sorted

MAX_ANCHOR_COUNT = 2**16 - 1
# The upper 32 bits of a hash determine its group; the lower 32 bits (`tag`) identify the anchor within that group.
ANCHOR_COUNT_LAYOUT = RecordLayout({"tag": "u4", "count": "u2"})


def _partitioned_keys(hashes: np.ndarray, groups: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(groups) >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _find_repeated_anchors(tallies: Records) -> Records:
    _, anchor_idx = np.unique(tallies["tag"], return_inverse=True)
    counts = np.minimum(np.bincount(anchor_idx, tallies["count"]), MAX_ANCHOR_COUNT)[
        anchor_idx
    ]
    is_repeated = counts > 1
    return {
        "group": tallies["origin"][is_repeated],
        "tag": tallies["tag"][is_repeated],
        "count": counts[is_repeated],
    }


def count_anchors(
    corpus: ShardedCorpus, extract_anchors: Callable[[Shard], np.ndarray]
) -> Packed:
    """Return the corpus-wide counts of each shard's repeated anchors. Look them up with `occurrences`."""
    groups = corpus.count

    def count_shard_anchors(shard: Shard) -> Records:
        keys, counts = np.unique(
            _partitioned_keys(extract_anchors(shard), groups), return_counts=True
        )
        return {
            "group": keys >> 32,
            "tag": keys,
            "count": np.minimum(counts, MAX_ANCHOR_COUNT),
        }

    return corpus.scan(count_shard_anchors, ANCHOR_COUNT_LAYOUT).per_group(
        _find_repeated_anchors, ANCHOR_COUNT_LAYOUT
    )


def occurrences(hashes: np.ndarray, anchor_counts: Records, groups: int) -> np.ndarray:
    """Look up the corpus-wide count of each anchor in a shard, capped at `MAX_ANCHOR_COUNT`."""
    keys = anchor_counts["origin"].astype(np.uint64) << 32 | anchor_counts["tag"]
    order = np.argsort(keys)
    return lookup_sorted(
        keys[order], anchor_counts["count"][order], _partitioned_keys(hashes, groups), 1
    )
