"""Test how documents are partitioned into shards."""

import pytest
from pyspark.sql import functions as F

from fitloom.llm import shards
from fitloom.llm.class_model import fit_and_score
from fitloom.llm.shards import ShardedCorpus
from fitloom.llm.substring_dedup import find_repeated_words
from fitloom.llm.suffix_dedup import find_repeated_bytes
from tests.llm.corpora import (
    make_edge_case_corpus,
    create_documents_df,
    assert_rows_equal,
)

SMALL_SHARD_BYTES = 60_000


@pytest.mark.parametrize(
    "row",
    [
        lambda n: (7, f"text {n}"),
        lambda n: (None, f"text {n}"),
        lambda n: (n, "one text"),
        lambda n: (7, "one text"),
        lambda n: (None, None),
    ],
    ids=["one id", "no id", "one text", "one row", "only nulls"],
)
def test_hot_id_or_text_does_not_skew_shards(spark, monkeypatch, row):
    monkeypatch.setattr(shards, "SHARD_BYTES", SMALL_SHARD_BYTES)
    corpus = ShardedCorpus(create_documents_df(spark, list(map(row, range(2_000)))))
    shard_sizes = [size for _, size in corpus.rows.groupBy("shard").count().collect()]
    assert len(shard_sizes) == corpus.count > 1 and max(shard_sizes) < 1.3 * min(
        shard_sizes
    )


def class_model_scores(docs):
    scores_df = fit_and_score(docs, F.lit(True))[1]
    return scores_df.select(
        "doc_id", "n_tokens", "n_known", F.round("base_score", 4), F.round("score", 4)
    )


@pytest.mark.parametrize(
    "operator", [find_repeated_bytes, find_repeated_words, class_model_scores]
)
def test_results_are_unchanged_when_duplicate_rows_span_all_shards(
    spark, monkeypatch, operator
):
    rows = make_edge_case_corpus()
    docs = create_documents_df(spark, rows + [rows[3]] * 300 + [(None, None)] * 700)
    expected = list(map(tuple, operator(docs).collect()))
    monkeypatch.setattr(shards, "SHARD_BYTES", SMALL_SHARD_BYTES)
    assert_rows_equal(operator(docs), expected)
