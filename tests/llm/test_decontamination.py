"""Test benchmark decontamination against brute-force n-gram matching."""

import re

import numpy as np
import pyarrow as pa
import pytest

from fitloom.llm import decontamination
from fitloom.llm.decontamination import (
    WindowSet,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from fitloom.llm.texts import Texts
from fitloom.runtime import create_small_dataframe
from tests.llm import corpora
from tests.llm.corpora import (
    make_edge_case_corpus,
    create_documents_df,
    lower,
    assert_rows_equal,
)


def terms(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def brute_force_contamination(rows, benchmark_items):
    items_by_ngram = {}
    for item_id, words in (
        (item_id, terms(text)) for item_id, text in benchmark_items if terms(text)
    ):
        for start in range(max(len(words) - 9, 1)):
            items_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, text in rows:
        words, matched_positions, matched_items = terms(text), set(), set()
        for start, width in (
            (start, width)
            for width in set(map(len, items_by_ngram))
            for start in range(len(words))
        ):
            if (
                start + width <= len(words)
                and words[start : start + width] in items_by_ngram
            ):
                matched_positions.update(range(start, start + width))
                matched_items |= items_by_ngram[words[start : start + width]]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_items - {None})
        ), bool(matched_positions)


def create_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 12_000])
def test_single_and_multi_pass_match_brute_force(spark, scattered, broadcast_bytes):
    rows = make_edge_case_corpus()
    items = [
        (10, rows[0][1]),
        (9, rows[0][1].replace(" ", ", ")),
        (None, rows[5][1]),
        (7, rows[-3][1]),
        (7, "KA-lo"),
    ]
    items += [
        (1, "A"),
        (2, None),
        (3, "?!"),
        (4, "ab ab ab"),
        (4, "ab ab ab"),
        (5, "x" * 300),
    ]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        broadcast_bytes=broadcast_bytes,
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "items", "contaminated"),
        list(brute_force_contamination(rows, items)),
    )


def test_resolves_hash_collisions_by_comparing_words(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda _, starts, widths: np.zeros(len(starts), np.uint64),
    )
    windows = WindowSet.of(
        pa.table({"phrase": ["a b", "c d"], "item": ["1", "2"], "width": [2, 2]})
    )
    starts, _, phrase_indices = windows.hits(Texts.of(pa.array(["b c d a"])).terms())
    assert starts.tolist() == [1] and windows.phrases.take(
        phrase_indices
    ).to_pylist() == [b"c d"]


def test_removes_contaminated_spans_or_documents(spark):
    docs = create_documents_df(
        spark,
        [(1, "Ask: what is TWO plus two? Four."), (2, "Two plus three."), (3, None)],
    )
    benchmark_df = create_benchmark_df(spark, [(1, "What is two plus two")])
    cleaned_df = remove_contaminated_spans(docs, benchmark_df).select("doc_id", "text")
    assert_rows_equal(
        cleaned_df, [(1, "Ask: ? Four."), (2, "Two plus three."), (3, None)]
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark_df), [(2, "Two plus three."), (3, None)]
    )


def test_handles_empty_input_and_clashing_columns(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    docs = corpora.with_clashing_columns(create_documents_df(spark, [(1, "a")]))
    empty_benchmark_df = create_benchmark_df(spark, [])
    corpora.assert_columns_preserved(
        find_contamination(docs, empty_benchmark_df), {"spans", "n_words", "items"}
    )
    corpora.assert_columns_preserved(drop_contaminated(docs, empty_benchmark_df), set())
