"""Test near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from fitloom.llm import near_dedup
from fitloom.llm.minhash import CirculantMinHash
from fitloom.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from fitloom.operators import components, joins
from tests.llm import corpora
from tests.llm.corpora import (
    make_edge_case_corpus,
    create_documents_df,
    id_sort_key,
    lower,
    mutate_text,
    make_random_text,
    assert_rows_equal,
    split,
)


def brute_force_near_dedup(rows, shingle_size, threshold):
    tokenized_docs = [split(lower(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in tokenized_docs
    ]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and b not in groups[a]
            and Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= threshold
        ):
            merged = groups[a] | groups[b]
            groups = [
                merged if index in merged else group
                for index, group in enumerate(groups)
            ]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        yield doc_id, len(shingles), min(
            (rows[index][0] for index in group), key=id_sort_key
        )


def make_near_duplicate_corpus():
    """Build a large near-duplicate group around the threshold, a chain of edits, and texts dominated by a shared passage."""
    rng = random.Random(4)
    base_text = make_random_text(rng, 120)
    passage = make_random_text(rng, 60)
    chain = [make_random_text(rng, 100)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 2))
    texts = [mutate_text(rng, base_text, rng.randint(1, 6)) for _ in range(150)] + chain
    suffixes = [make_random_text(rng, rng.randint(2, 30)) for _ in range(80)]
    texts += [passage + suffix for suffix in suffixes] + [
        passage + suffix + "too" for suffix in suffixes[:20]
    ]
    return list(zip(rng.sample(range(20_000, 30_000), len(texts)), texts))


def assert_matches_brute_force(spark, rows, shingle_size, threshold):
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows),
        CirculantMinHash(shingle_size, float(threshold)),
    )
    assert_rows_equal(
        groups_df.drop("kept"),
        list(brute_force_near_dedup(rows, shingle_size, Fraction(threshold))),
    )


@pytest.mark.parametrize("width, threshold", [(3, "0.85"), (5, "0.8")])
def test_edge_cases_and_large_groups_match_brute_force(spark, width, threshold):
    assert_matches_brute_force(
        spark, make_edge_case_corpus() + make_near_duplicate_corpus(), width, threshold
    )


def test_large_group_code_paths_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(near_dedup, "MATRIX_COLUMNS", 50)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(components, "TASK_EDGES", 10)
    assert_matches_brute_force(spark, make_near_duplicate_corpus(), 3, "0.85")


def test_tiling_balances_large_star_and_generates_each_pair_once(spark, configure):
    configure("spark.sql.shuffle.partitions", 100)
    leaves_df = spark.range(900).selectExpr(
        "0L AS centre", "id AS node", "least(id, 300) AS root", "10 AS size"
    )
    tiles = near_dedup._assign_tiles(leaves_df).toPandas()
    assert tiles.groupby(["asking", "asked"]).size().max() < len(tiles) / 50
    pairs = tiles[tiles.asks].merge(tiles[~tiles.asks], on=["asking", "asked"])
    assert len(pairs) == len(set(zip(pairs.node_x, pairs.node_y))) == 300 * 900


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, " ".join(map(str, range(20)))),
        (2, " ".join(map(str, range(17)))),
        (3, " ".join(map(str, range(14)))),
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), CirculantMinHash(1, 0.85)
    )
    assert_rows_equal(
        groups_df, [(1, 20, 1, True), (2, 17, 1, False), (3, 14, 3, True)]
    )


def test_signature_and_band_collision_rates_match_jaccard_similarity():
    minhash, num_pairs = CirculantMinHash(), 2_000
    unions = np.random.default_rng(0).integers(
        1 << 64, size=(num_pairs, 100), dtype=np.uint64
    )
    offsets = np.arange(num_pairs + 1) * 90
    left_signatures, right_signatures = (
        minhash.signatures(subset.ravel(), offsets)
        for subset in (unions[:, :90], unions[:, 10:])
    )
    band_matches = (
        minhash.buckets(left_signatures) == minhash.buckets(right_signatures)
    ).sum(axis=1)
    match_prob = 0.8**minhash.rows
    assert (left_signatures == right_signatures).mean() == pytest.approx(0.8, abs=0.005)
    assert band_matches.mean() == pytest.approx(minhash.bands * match_prob, rel=0.03)
    assert (
        band_matches.var()
        == pytest.approx(minhash.bands * match_prob * (1 - match_prob), rel=0.15)
        and band_matches.min() > 0
    )


def test_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (None, "c"),
        (2, "d"),
        (7, None),
        (8, ""),
    ]
    assert_rows_equal(
        drop_near_duplicates(create_documents_df(spark, rows)),
        [(2, "A  b"), (None, "c"), (2, "d"), (7, None), (8, "")],
    )


def test_handles_empty_input_and_clashing_columns(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0
    docs = corpora.with_clashing_columns(create_documents_df(spark, [(1, "a")]))
    corpora.assert_columns_preserved(drop_near_duplicates(docs), set())
