"""Detection of benchmark contamination in training documents, using a broadcast hash set of benchmark n-grams."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import list_lengths
from fitloom.functions.roles import quoted_col
from fitloom.llm.columns import (
    SPANS_SCHEMA,
    let,
    lower_ascii,
    text_or_empty,
    remove_spans_from_text,
    utf8_bytes,
)
from fitloom.llm.texts import (
    Texts,
    Words,
    lookup_sorted,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    window_hashes,
)
from fitloom.operators.joins import estimate_size_bytes
from fitloom.runtime import materialise

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_BYTES = 64 << 20
FINDINGS = f"n_words long, n_hit long, items array<string>, spans {SPANS_SCHEMA}"


def build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return distinct rows of n-gram (`phrase`), source benchmark `item` and `width` in words."""

    def build_ngrams(terms: Column) -> Column:
        width = F.least(F.size(terms), F.lit(window))
        starts = F.when(width > 0, F.sequence(F.lit(1), F.size(terms) - width + 1))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(terms, start, width), " ")
        )

    terms = F.array_remove(F.split(lower_ascii(text_or_empty()), SEPARATORS), "")
    ngrams_df = benchmark.select(
        F.explode(let(terms, build_ngrams)).alias("phrase"),
        F.col("item_id").cast("string"),
    )
    return (
        ngrams_df.toDF("phrase", "item")
        .distinct()
        .withColumn("width", F.size(F.split("phrase", " ")))
    )


@dataclass(frozen=True)
class WindowSet:
    """Distinct n-grams sorted by hash. The items of n-gram i start at `item_offsets[i]` in `item_numbers`."""

    hashes: np.ndarray
    phrases: pa.Array
    widths: np.ndarray
    item_offsets: np.ndarray
    item_numbers: np.ndarray
    item_names: pa.Array

    @classmethod
    def of(cls, ngrams: pa.Table) -> "WindowSet":
        """Build an index from the output of `build_benchmark_ngrams`."""
        phrases = (
            ngrams["phrase"]
            .cast(pa.large_binary())
            .combine_chunks()
            .dictionary_encode()
        )
        items = (
            ngrams["item"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        terms = Texts.of(phrases.dictionary).terms()
        hashes = window_hashes(
            terms.hashes(), terms.offsets[:-1], np.diff(terms.offsets)
        )
        order = np.argsort(hashes)
        ngram_ids = np.argsort(order)[phrases.indices.to_numpy()]
        return cls(
            hashes[order],
            phrases.dictionary.take(order),
            np.unique(ngrams["width"]),
            lengths_to_offsets(np.bincount(ngram_ids)),
            items.indices.to_numpy()[np.argsort(ngram_ids)],
            items.dictionary,
        )

    def hits(self, terms: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word, width and n-gram index of every match. Words are compared to rule out hash collisions."""
        hashes = terms.hashes()
        words_remaining = terms.room()
        run_starts = np.flatnonzero(run_start_mask(self.hashes))
        matches = [np.zeros((3, 0), np.int64)]
        for width in self.widths.tolist():
            starts = np.flatnonzero(words_remaining >= width)
            ngram_ids = lookup_sorted(
                self.hashes[run_starts],
                run_starts,
                window_hashes(hashes, starts, width),
                -1,
            )
            starts = starts[ngram_ids >= 0]
            ngram_ids = ngram_ids[ngram_ids >= 0]
            n_candidates = (
                self.hashes.searchsorted(self.hashes[ngram_ids], "right") - ngram_ids
            )
            starts = np.repeat(starts, n_candidates)
            ngram_ids = concat_ranges(ngram_ids, n_candidates)
            is_match = pc.equal(
                terms.phrases(starts, width), self.phrases.take(ngram_ids)
            ).to_numpy(zero_copy_only=False)
            matches.append(
                np.stack([starts, np.full_like(starts, width), ngram_ids])[:, is_match]
            )
        return tuple(np.concatenate(matches, axis=1))

    def items(
        self, text_ids: np.ndarray, ngram_ids: np.ndarray, count: int
    ) -> pa.ListArray:
        """Return the distinct benchmark items matched by each of `count` texts."""
        text_ids, ngram_ids = np.divmod(
            np.unique(text_ids * len(self.hashes) + ngram_ids), len(self.hashes) or 1
        )
        sizes = self.item_offsets[ngram_ids + 1] - self.item_offsets[ngram_ids]
        item_indices = self.item_numbers[
            concat_ranges(self.item_offsets[ngram_ids], sizes)
        ]
        pair_keys = np.unique(
            np.repeat(text_ids, sizes) * len(self.item_names) + item_indices
        )
        text_ids, item_indices = np.divmod(pair_keys, len(self.item_names) or 1)
        offsets = text_ids.searchsorted(np.arange(count + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.item_names.take(item_indices))

    def scan(self, texts: Texts, prior_spans: pa.ListArray) -> pa.StructArray:
        """Return the `FINDINGS` struct for each text, merging new matches with the byte spans in `prior_spans`."""
        terms = texts.terms()
        match_starts, widths, ngram_ids = self.hits(terms)
        items = self.items(
            terms.offsets.searchsorted(match_starts, "right") - 1, ngram_ids, len(texts)
        )
        text_offsets, spans = np.repeat(
            texts.offsets[:-1], list_lengths(prior_spans)
        ), pc.list_flatten(prior_spans)
        starts, ends = (
            terms.starts.searchsorted(text_offsets + spans.field(bound).to_numpy())
            for bound in ("start", "end")
        )
        n_hit, spans = terms.cover(
            np.concatenate([match_starts, starts]),
            np.concatenate([widths, ends - starts]),
        )
        columns = [np.diff(terms.offsets), n_hit, items, spans]
        return pa.StructArray.from_arrays(
            columns, ["n_words", "n_hit", "items", "spans"]
        )


def _make_scan_udf(ngrams_df: DataFrame):
    broadcast_index = ngrams_df.sparkSession.sparkContext.broadcast(
        vars(WindowSet.of(ngrams_df.toArrow()))
    )

    @F.arrow_udf(FINDINGS)
    def scan(column: pa.Array, prior_spans: pa.Array) -> pa.Array:
        ngram_index = WindowSet(**broadcast_index.value)
        results = []
        offset = 0
        for texts in Texts.of(column).slices():
            results.append(
                ngram_index.scan(texts, prior_spans.slice(offset, len(texts)))
            )
            offset += len(texts)
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so that a filter on its output does not evaluate it a second time.
    return scan.asNondeterministic()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `items`, `spans` and `contaminated`, given a benchmark with `item_id` and `text`.

    Words are ASCII-lowercased runs of digits, letters and non-ASCII characters. Each item contributes all
    its n-grams of `window` words, a single shorter n-gram if it has fewer words, or none if it has no words.
    `n_hit` counts the document words covered by any matching n-gram. `spans` holds the byte spans of the
    matched runs, and `items` the sorted ids, as strings, of the matched items. An item with a null id can
    match but is not listed. `doc_id` is not used.

    The documents are never shuffled. If the n-grams exceed `broadcast_bytes`, they are hash-partitioned
    and the documents are scanned once per partition.
    """
    ngrams_df = materialise(build_benchmark_ngrams(benchmark, window))
    n_passes = max(math.ceil(estimate_size_bytes(ngrams_df) / broadcast_bytes), 1)
    row = F.struct(*map(quoted_col, docs.columns)).alias("row")
    state = docs.select(
        row,
        F.array().cast("array<string>").alias("items"),
        F.array().cast(SPANS_SCHEMA).alias("spans"),
    )
    for pass_idx in range(n_passes):
        scan = _make_scan_udf(
            ngrams_df.filter(
                F.pmod(F.xxhash64("phrase", "item"), F.lit(n_passes)) == pass_idx
            )
        )
        scanned_df = (materialise(state) if pass_idx else state).withColumn(
            "found", scan(utf8_bytes("row.text"), "spans")
        )
        items = F.array_sort(
            F.array_compact(F.array_union("items", "found.items"))
        ).alias("items")
        state = scanned_df.select(
            "row", "found.n_words", "found.n_hit", items, "found.spans"
        )
    state = state.withColumn("contaminated", F.col("n_hit") > 0)
    added_cols = state.columns[1:]
    return state.select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in added_cols
        ),
        *added_cols,
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Run `find_contamination` and remove the matched spans from `text`, preserving all other bytes and nulls."""
    return find_contamination(docs, benchmark, window).withColumn(
        "text", remove_spans_from_text(F.col("text"), F.col("spans"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    nested_df = docs.select(
        "text", F.struct(*map(quoted_col, docs.columns)).alias("document")
    )
    return (
        find_contamination(nested_df, benchmark, window)
        .filter(~F.col("contaminated"))
        .select("document.*")
    )
