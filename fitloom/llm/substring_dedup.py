"""Deduplicate repeated word sequences using difference-cover anchors.

A difference cover modulo v is a set of residues whose pairwise differences include every residue. For any two
occurrences of a passage, some shift below v moves both start positions onto the cover. It is therefore enough
to hash, at cover positions only, anchors that are v - 1 words shorter than the window: two equal windows always
contain an equal anchor at the same offset (Burkhardt and Kärkkäinen 2003).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.llm.anchors import count_anchors, occurrences
from fitloom.llm.columns import SPANS_SCHEMA, remove_spans_from_text
from fitloom.llm.shards import RecordLayout, Records, Shard, ShardedCorpus, select
from fitloom.llm.texts import (
    Words,
    merge_spans,
    offsets_to_run_ids,
    concat_ranges,
    run_start_mask,
    window_hashes,
)

# Perfect difference sets, keyed by modulus.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
MIN_ANCHOR_WORDS = 8

WINDOW_LAYOUT = RecordLayout(
    {
        "hash": "u8",
        "check": "u4",
        "doc": "i8",
        "position": "u4",
        "word": "u4",
        "repeated": "?",
    }
)
REPEAT_LAYOUT = RecordLayout({"word": "u4"})


class DifferenceCoverAnchors:
    """Selects the sparsest anchors for a window size that are still long enough to make chance matches rare."""

    def __init__(self, window: int):
        self.window = window
        self.period = max(
            period
            for period in DIFFERENCE_COVERS
            if period <= max(window - MIN_ANCHOR_WORDS + 1, 1)
        )
        self.width = window - self.period + 1

    def of(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the hash of every anchor."""
        on_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        positions = np.arange(len(hashes)) - np.repeat(
            words.offsets[:-1], np.diff(words.offsets)
        )
        anchor_starts = np.flatnonzero(
            on_cover[positions % self.period] & (words.room() >= self.width)
        )
        return anchor_starts, window_hashes(hashes, anchor_starts, self.width)

    def extend(self, words: Words, anchor_starts: np.ndarray) -> np.ndarray:
        """Return the starting word index of every window that contains one of the given anchors."""
        text_idx = offsets_to_run_ids(words.offsets)[anchor_starts]
        starts = np.maximum(anchor_starts - self.period + 1, words.offsets[text_idx])
        ends = np.minimum(anchor_starts, words.offsets[text_idx + 1] - self.window) + 1
        starts, ends = merge_spans(
            starts[starts < ends], ends[starts < ends], words.offsets
        )
        return concat_ranges(starts, ends - starts)


def _has_earlier_duplicate(windows: Records) -> np.ndarray:
    """Return a mask of the windows that duplicate one starting earlier."""
    order = np.lexsort([windows[name] for name in ("position", "doc", "check", "hash")])
    ordered = select(windows, order)
    is_run_start = run_start_mask(ordered["hash"], ordered["check"])
    first_idx = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = (ordered["doc"] != ordered["doc"][first_idx]) | (
        ordered["position"] != ordered["position"][first_idx]
    )
    return is_duplicate


def _find_repeated_windows(windows: Records) -> Records:
    is_duplicate = windows["repeated"].copy()
    unresolved = np.flatnonzero(~is_duplicate)
    is_duplicate[unresolved] = _has_earlier_duplicate(select(windows, unresolved))
    return {
        "group": windows["origin"][is_duplicate],
        "word": windows["word"][is_duplicate],
    }


def find_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Add `n_words`, `n_removed` and `spans`, the byte spans of the runs of repeated words.

    Words are split on ASCII whitespace and compared without normalisation. A word is repeated if it is part of
    `window` consecutive words that also occur earlier: under a smaller doc_id, or at an earlier position
    under the same one. Null ids are treated as a single id that sorts last. Rows that share an id are thus
    compared by position, and exact duplicate rows get the same result.

    Only anchors that occur more than once are extended to their windows, which are compared by fingerprints of
    more than 96 bits. Each shard deduplicates locally first, so a passage that appears in every document sends
    only one record per shard to its group.
    """
    if window < 1:
        raise InputError("A window has at least one word.")
    anchors = DifferenceCoverAnchors(window)
    corpus = ShardedCorpus(docs)
    num_groups = corpus.count

    def hash_anchors(shard: Shard) -> np.ndarray:
        word_batches = (texts.words() for texts in shard.texts.slices())
        return np.concatenate(
            [anchors.of(words, words.hashes())[1] for words in word_batches]
        )

    def build_candidate_windows(shard: Shard, counts: Records) -> Records:
        words = shard.texts.words()
        hashes = words.hashes()
        anchor_starts, anchor_hashes = anchors.of(words, hashes)
        starts = anchors.extend(
            words, anchor_starts[occurrences(anchor_hashes, counts, num_groups) > 1]
        )
        text_idx = words.offsets.searchsorted(starts, "right") - 1
        windows = {
            "hash": window_hashes(hashes, starts, window, 1),
            "check": window_hashes(hashes, starts, window, 2),
            "doc": shard.ids[text_idx],
            "position": starts - words.offsets[text_idx],
        }
        is_duplicate = _has_earlier_duplicate(windows)
        group = np.where(
            is_duplicate, shard.number, (windows["check"] >> 32) % num_groups
        )
        # Known duplicates only pass through the shuffle, so zero their fields to make them compress well.
        windows = {name: values * ~is_duplicate for name, values in windows.items()}
        return windows | {"group": group, "word": starts, "repeated": is_duplicate}

    def build_span_columns(shard: Shard, duplicates: Records) -> list:
        words = shard.texts.words()
        return [
            np.diff(words.offsets),
            *words.cover(duplicates["word"].astype(np.int64), window),
        ]

    windows = corpus.rescan(
        count_anchors(corpus, hash_anchors), build_candidate_windows, WINDOW_LAYOUT
    )
    duplicates = windows.per_group(_find_repeated_windows, REPEAT_LAYOUT)
    return corpus.annotate(
        duplicates,
        build_span_columns,
        f"n_words long, n_removed long, spans {SPANS_SCHEMA}",
    )


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Run `find_repeated_words` and remove the spans from `text`, preserving all other bytes and null texts."""
    return find_repeated_words(docs, window).withColumn(
        "text", remove_spans_from_text(F.col("text"), F.col("spans"))
    )
