"""Test suffix-array deduplication against a brute-force index of byte substrings."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.llm import suffix_dedup
from fitloom.llm.columns import remove_spans_from_bytes, text_or_empty
from fitloom.llm.suffix_dedup import find_repeated_bytes, remove_repeated_bytes
from fitloom.llm.suffix_levels import LeveledSuffixIndex
from tests.llm import corpora
from tests.llm.corpora import (
    make_edge_case_corpus,
    create_documents_df,
    id_sort_key,
    make_random_text,
    assert_rows_equal,
)


def brute_force_suffix_dedup(rows, min_length):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_substring = {}
    for doc_id, data in sorted(encoded_rows, key=lambda row: id_sort_key(row[0])):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                first_doc_by_substring.setdefault(
                    data[start : start + min_length], doc_id
                )
                != doc_id
            ):
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, repr(spans), bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, min_length):
    result = find_repeated_bytes(create_documents_df(spark, rows), min_length)
    result = result.select(
        "doc_id", "spans", remove_spans_from_bytes(text_or_empty(), F.col("spans"))
    ).collect()
    actual = [
        (doc_id, repr(list(map(tuple, spans))), bytes(cleaned_bytes))
        for doc_id, spans, cleaned_bytes in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_suffix_dedup(rows, min_length), key=repr
    )


@pytest.mark.parametrize("length", [8, 50, 101])
def test_edge_cases_match_brute_force(spark, scattered, length):
    assert_matches_brute_force(spark, make_edge_case_corpus(), length)


def test_splitting_hot_minimizer_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWDED_DOCUMENTS", 3)
    rng = random.Random(2)
    shared_line = "a line that is in a third of all the rows"
    rows = [
        (20_000 + i, make_random_text(rng, 9) + shared_line + make_random_text(rng, 9))
        for i in range(200)
    ]
    assert_matches_brute_force(spark, rows + make_edge_case_corpus(2), 50)


def test_chunking_long_texts_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "LOT_RUNS", 300)
    rng = random.Random(3)
    long_text = make_random_text(rng, 5_000)
    assert_matches_brute_force(
        spark,
        [
            (2, long_text),
            (1, long_text[9_000:]),
            (3, make_random_text(rng, 99) + long_text * 2),
            (4, None),
        ],
        50,
    )


def test_index_levels_merge_in_powers_of_two():
    rng = np.random.default_rng(0)
    index = LeveledSuffixIndex(5)
    first_doc_by_substring = {}
    for batch in range(1, 14):
        text, starts = rng.integers(0, 3, 40, dtype=np.uint8), np.arange(36)
        doc_ids = 2 * batch + starts // 18
        expected = [
            first_doc_by_substring.setdefault(text[start : start + 5].tobytes(), doc_id)
            for start, doc_id in zip(starts, doc_ids)
        ]
        assert index.add(text, starts, doc_ids).tolist() == expected
        assert [level.batches for level in index.levels] == [
            size for size in (8, 4, 2, 1) if batch & size
        ]
    assert sum(len(level.starts) for level in index.levels) == len(
        first_doc_by_substring
    )


def test_cleaned_text_has_no_partial_utf8_characters(spark):
    shared_text = "q" * 60
    rows = [(1, f"é{shared_text}é"), (2, f"a©{shared_text}èb"), (3, None)]
    assert_rows_equal(
        remove_repeated_bytes(create_documents_df(spark, rows)).select(
            "doc_id", "text"
        ),
        [rows[0], (2, "ab"), (3, None)],
    )


def test_handles_empty_input_and_clashing_columns(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).count() == 0
    docs = corpora.with_clashing_columns(create_documents_df(spark, [(1, "a")]))
    corpora.assert_columns_preserved(remove_repeated_bytes(docs), {"spans"})


def test_all_passes_reuse_single_text_shuffle(spark, small):
    result_df = find_repeated_bytes(spark.read.parquet(f"{small}/documents.parquet"))
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1 and "hashpartitioning" not in final_plan
