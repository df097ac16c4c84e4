"""Remove byte substrings that also occur in an earlier document, using a leveled suffix array index.

An index over the whole corpus would not fit in one task, so suffixes are partitioned by the minimizer of their
first `length` bytes: the smallest hash of any shorter n-gram in them (Roberts et al. 2004). Matching suffixes
share a minimizer and so land in the same group, and each group builds its own index. Adjacent suffixes usually
share one too and are shuffled together as a single text segment. A minimizer that occurs in only one document
cannot match, so its suffixes are not shuffled. Hashes are used only for partitioning; matching compares bytes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.llm.anchors import count_anchors, occurrences
from fitloom.llm.columns import SPANS_SCHEMA, remove_spans_from_text
from fitloom.llm.shards import (
    RecordLayout,
    Records,
    Shard,
    ShardedCorpus,
    concat_records,
    select,
)
from fitloom.llm.suffix_levels import LeveledSuffixIndex
from fitloom.llm.texts import (
    HASH_MULTIPLIERS,
    Texts,
    uint64_windows,
    merge_spans,
    concat_ranges,
    run_start_mask,
    mix64,
)

CHUNK_BYTES = 1 << 15
# A minimizer in more documents than this is a hot key; its suffixes are partitioned individually by their own hash.
CROWDED_DOCUMENTS = 20_000
# Runs per output batch, slightly more than a full shard has. Only a very long text needs multiple batches.
LOT_RUNS = 700_000
BATCH_PIECES = 8_192
FEWEST_BATCHES = 8

REPEATS = RecordLayout({"start": "u4", "suffixes": "u2"})


class MinimizerSplitter:
    """Splits texts into segments: consecutive suffixes that share a minimizer, along with the bytes they span."""

    def __init__(self, length: int):
        self.length = length
        self.gram = max(length // 16, 1) * 8
        self.reach = length - self.gram + 1
        self.width = length + self.reach - 1
        fields = {"bytes": f"S{self.width}", "doc": "i8", "repeated": "?"}
        self.layout = RecordLayout(fields | dict(REPEATS.fields))

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        block_hashes = uint64_windows(data) * HASH_MULTIPLIERS[0]
        block_hashes ^= block_hashes >> 32
        num_grams = len(data) - self.gram + 1
        min_hashes = np.zeros(num_grams, np.uint64)
        for offset in range(0, self.gram, 8):
            min_hashes += block_hashes[offset : offset + num_grams]
            min_hashes *= HASH_MULTIPLIERS[1]
        window_size = 1
        while window_size < self.reach:
            step = min(window_size, self.reach - window_size)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            window_size = window_size + step
        return min_hashes

    def runs(self, texts: Texts) -> Records:
        """Return the start, suffix count, minimizer and text index of each run of suffixes long enough to match."""
        last_starts = texts.offsets[1:] - self.length
        bounds = np.unique(np.concatenate([texts.offsets, last_starts + 1]))
        end = len(texts.data) - self.length + 1
        starts = [np.zeros(0, np.int64)]
        minimizers = [np.zeros(0, np.uint64)]
        for chunk_start in range(0, end, CHUNK_BYTES):
            min_hashes = self._minimizers(
                texts.data[chunk_start : chunk_start + CHUNK_BYTES + self.length - 1]
            )
            is_run_start = run_start_mask(min_hashes)
            is_run_start[
                bounds[
                    slice(
                        *bounds.searchsorted(
                            [chunk_start, chunk_start + len(min_hashes)]
                        )
                    )
                ]
                - chunk_start
            ] = True
            positions = np.flatnonzero(is_run_start)
            starts.append(positions + chunk_start)
            minimizers.append(min_hashes[positions])
        starts = np.concatenate(starts)
        text_idx = texts.offsets.searchsorted(starts, "right") - 1
        runs = {
            "start": starts,
            "suffixes": np.diff(starts, append=end),
            "text": text_idx,
        }
        return select(
            runs | {"key": mix64(np.concatenate(minimizers))},
            starts <= last_starts[text_idx],
        )

    def cut(self, shard: Shard, runs: Records, max_suffixes: int) -> Records:
        """Split runs into segments of at most `max_suffixes`, flagging duplicates of the shard's earlier documents."""
        counts = -(-runs["suffixes"] // max_suffixes)
        segments = select(runs, np.repeat(np.arange(len(counts)), counts))
        offsets = concat_ranges(np.zeros_like(counts), counts) * max_suffixes
        starts = segments["start"] + offsets
        suffix_counts = np.minimum(segments["suffixes"] - offsets, max_suffixes)

        padded = np.concatenate([shard.texts.data, np.zeros(self.width, np.uint8)])
        matrix = np.lib.stride_tricks.sliding_window_view(padded, self.width)[starts]
        matrix *= np.arange(self.width) < (suffix_counts + self.length - 1)[:, None]
        content = matrix.view(f"S{self.width}").ravel()
        doc_ids = shard.ids[segments["text"]]

        order = np.argsort(content, kind="stable")
        is_run_start = run_start_mask(content[order], suffix_counts[order])
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = (
            doc_ids[order] > doc_ids[order[is_run_start]][np.cumsum(is_run_start) - 1]
        )
        content[is_duplicate] = b""
        return segments | {
            "start": starts,
            "suffixes": suffix_counts,
            "bytes": content,
            "doc": doc_ids,
            "repeated": is_duplicate,
        }

    def scatter(self, shard: Shard, segments: Records) -> Records:
        """Explode segments into one segment per suffix, keyed by a hash of all its `length` bytes."""
        runs = {name: segments[name] for name in ("start", "suffixes", "text", "key")}
        exploded = self.cut(shard, runs, 1)
        blocks = uint64_windows(shard.texts.data)
        for offset in (*range(0, self.length - 8, 8), self.length - 8):
            exploded["key"] = mix64(
                exploded["key"] ^ blocks[exploded["start"] + offset]
            )
        return exploded

    def shared(self, shard: Shard, counts: Records, groups: int) -> Iterator[Records]:
        """Yield bounded batches of segments whose minimizer occurs in multiple documents, with their target `group`."""
        runs = self.runs(shard.texts)
        runs["documents"] = occurrences(runs["key"], counts, groups)
        runs = select(runs, runs["documents"] > 1)
        for batch_start in range(0, len(runs["key"]) or 1, LOT_RUNS):
            segments = self.cut(
                shard,
                select(runs, slice(batch_start, batch_start + LOT_RUNS)),
                self.reach,
            )
            is_hot_key = (segments.pop("documents") > CROWDED_DOCUMENTS) & ~segments[
                "repeated"
            ]
            if is_hot_key.any():
                segments = concat_records(
                    [
                        select(segments, ~is_hot_key),
                        self.scatter(shard, select(segments, is_hot_key)),
                    ]
                )
            yield segments | {
                "group": np.where(
                    segments["repeated"], shard.number, segments["key"] % groups
                )
            }

    def find_repeats(self, segments: Records) -> Records:
        """Index one group's segments in document order and return the runs of repeated suffixes."""
        field_names = ("origin", "start", "suffixes")
        matches = [{name: segments[name][segments["repeated"]] for name in field_names}]
        unresolved = np.flatnonzero(~segments["repeated"])
        unresolved = unresolved[np.argsort(segments["doc"][unresolved], kind="stable")]
        batch_size = min(BATCH_PIECES, math.ceil(len(unresolved) / FEWEST_BATCHES)) or 1
        suffix_index = LeveledSuffixIndex(self.length)
        for batch_start in range(0, len(unresolved), batch_size):
            batch = select(segments, unresolved[batch_start : batch_start + batch_size])
            starts = concat_ranges(
                np.arange(len(batch["doc"])) * self.width, batch["suffixes"]
            )
            doc_ids = np.repeat(batch["doc"], batch["suffixes"])
            starts = starts[
                suffix_index.add(batch["bytes"].view(np.uint8), starts, doc_ids)
                < doc_ids
            ]
            run_starts = np.flatnonzero(run_start_mask(starts - np.arange(len(starts))))
            segment_idx, offsets = np.divmod(starts[run_starts], self.width)
            runs = (
                batch["origin"][segment_idx],
                batch["start"][segment_idx] + offsets,
                np.diff(run_starts, append=len(starts)),
            )
            matches.append(dict(zip(field_names, runs)))
        duplicates = concat_records(matches)
        return duplicates | {"group": duplicates["origin"]}


def find_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Add `spans`: the maximal UTF-8 byte ranges covered by `length`-byte substrings also found under a smaller doc_id.

    Matches never cross document boundaries, and repeats within a single document are kept. Rows that share an id
    are not deduplicated against each other; null ids are treated as a single id that sorts last.
    """
    if not 8 <= length <= 1_000:
        raise InputError("The length of a match must be 8 to 1,000 bytes.")
    splitter = MinimizerSplitter(length)
    corpus = ShardedCorpus(docs)
    groups = corpus.count

    def get_distinct_minimizers_per_doc(shard: Shard) -> np.ndarray:
        runs = splitter.runs(shard.texts)
        pair_keys = runs["key"] + runs["text"].astype(np.uint64)
        order = np.argsort(pair_keys)
        return runs["key"][order[run_start_mask(pair_keys[order], runs["text"][order])]]

    def build_span_columns(shard: Shard, duplicates: Records) -> list:
        starts = duplicates["start"].astype(np.int64)
        spans = merge_spans(
            starts, starts + duplicates["suffixes"] + (length - 1), shard.texts.offsets
        )
        return [shard.texts.span_lists(*spans)]

    counts = count_anchors(corpus, get_distinct_minimizers_per_doc)
    segments = corpus.rescan_in_lots(
        counts, partial(splitter.shared, groups=groups), splitter.layout
    )
    return corpus.annotate(
        segments.per_group(splitter.find_repeats, REPEATS),
        build_span_columns,
        f"spans {SPANS_SCHEMA}",
    )


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Run `find_repeated_bytes` and remove the spans from `text`. Partially covered characters are removed entirely."""
    return find_repeated_bytes(docs, length).withColumn(
        "text", remove_spans_from_text(F.col("text"), F.col("spans"))
    )
