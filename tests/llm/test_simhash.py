"""Test SimHash grouping and the pigeonring join against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.llm import pigeonring, queries, simhash
from fitloom.llm.pigeonring import Ring, find_hamming_links
from fitloom.llm.simhash import fingerprint, find_simhash_groups
from fitloom.operators import joins
from fitloom.runtime import create_small_dataframe
from tests.llm.corpora import (
    make_edge_case_corpus,
    create_documents_df,
    id_sort_key,
    lower,
    mutate_text,
    make_random_text,
    assert_rows_equal,
    split,
    with_clashing_columns,
)
from tests.support.frames import table


def reference_simhash(text: str | None, shingle_size: int) -> int:
    words = split(lower(text))
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        "u8",
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def group_by_hamming_distance(fingerprints, max_distance: int) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in pairs
            if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
        ),
    )


def brute_force_simhash_dedup(
    rows, shingle_size: int, max_distance: int
) -> list[tuple]:
    fingerprints = [
        (doc_id, signed(reference_simhash(text, shingle_size))) for doc_id, text in rows
    ]
    groups = group_by_hamming_distance(
        [value for _, value in fingerprints], max_distance
    )
    min_id_by_group = {}
    for doc_id, value in sorted(fingerprints, key=lambda row: id_sort_key(row[0])):
        min_id_by_group.setdefault(groups[value], doc_id)
    return [
        (
            doc_id,
            value,
            min_id_by_group[groups[value]],
            doc_id == min_id_by_group[groups[value]],
        )
        for doc_id, value in fingerprints
    ]


def make_clustered_fingerprints(seed: int) -> list[int]:
    """Build isolated fingerprints, tight clusters, a long chain, and many values with the same low 32 bits."""
    rng, fingerprints = random.Random(seed), {0, 1, 2**63, 2**64 - 1}
    for centre in [rng.getrandbits(64) for _ in range(12)]:
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
            for _ in range(25)
        }
    fingerprints |= {rng.getrandbits(32) << 32 | 0xBEEF for _ in range(80)} | {
        (1 << 3 * step) - 1 for step in range(22)
    }
    return [
        signed(value)
        for value in fingerprints | {rng.getrandbits(64) for _ in range(100)}
    ]


@pytest.mark.usefixtures("scattered")
@pytest.mark.parametrize("width, distance", [(3, 3), (1, 6)])
def test_groups_match_brute_force(spark, monkeypatch, width, distance):
    monkeypatch.setattr(simhash, "PIECE_BYTES", 5)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    rng = random.Random(3)
    long_text = make_random_text(rng, 900)
    rows = [
        *make_edge_case_corpus(),
        *((20_000 + i, mutate_text(rng, long_text, i % 9)) for i in range(30)),
        (2**63 - 1, "last"),
    ]
    expected = brute_force_simhash_dedup(rows, width, distance)
    assert len({row[1] for row in expected if row[2] == expected[-2][2]}) > 3
    assert_rows_equal(
        find_simhash_groups(
            with_clashing_columns(create_documents_df(spark, rows)), width, distance
        ),
        expected,
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    texts_df = create_small_dataframe(
        spark, [("Één\tTWO ",), ("x" * 100,)], "text string"
    )
    expected_hash = F.xxhash64(F.trim(F.translate("text", "\tTWO", " two")))
    assert all(
        row[0]
        for row in texts_df.select(
            fingerprint(F.col("text").cast("binary")) == expected_hash
        ).collect()
    )


@pytest.mark.parametrize(
    "distance, bucket_size", [(3, 1024), (3, 12), (4, 30), (1, 8), (0, 1)]
)
def test_hamming_link_components_match_brute_force(
    spark, monkeypatch, distance, bucket_size
):
    monkeypatch.setattr(pigeonring, "_HELD_LINKS", 10)
    fingerprints = make_clustered_fingerprints(distance)
    links_df = find_hamming_links(
        create_small_dataframe(spark, zip(fingerprints), "fingerprint long"),
        distance,
        bucket_size,
    )
    assert find_connected_components(
        fingerprints, links_df.collect()
    ) == group_by_hamming_distance(fingerprints, distance)


def test_connects_dense_cluster_without_emitting_all_pairs(spark):
    cluster_df = spark.range(512).select((F.col("id") * 2**20).alias("fingerprint"))
    links = find_hamming_links(cluster_df).collect()
    assert (
        len(links) < 4 * 512
        and len(set(find_connected_components(range(0, 2**29, 2**20), links).values()))
        == 1
    )


@given(st.integers(11, 64), st.integers(1, 7), st.data())
def test_pairs_within_distance_have_viable_chain_from_some_segment(
    num_bits, max_distance, data
):
    ring = Ring(num_bits, max_distance)
    xor_diff = sum(
        1 << bit
        for bit in data.draw(
            st.sets(st.integers(0, num_bits - 1), max_size=max_distance)
        )
    )
    offsets = [segment * ring.segment_bits for segment in range(ring.segments)]
    rotations = [
        divmod(
            (xor_diff >> offset | xor_diff << num_bits - offset) % 2**num_bits,
            2**ring.segment_bits,
        )
        for offset in offsets
    ]
    assert len(
        ring.viable(
            np.array(
                [
                    remaining_bits
                    for remaining_bits, first_segment in rotations
                    if not first_segment
                ],
                np.uint64,
            )
        )
    )


def test_chain_filter_prunes_candidates_with_one_matching_segment():
    xor_diffs = np.array(
        [0b11, 0b1 | 0b11 << 16, 0b1 | 0b1 << 16 | 0b1 << 32, 0b111 << 32], np.uint64
    )
    assert list(Ring(64, 3).viable(xor_diffs)) == [2, 3]


def test_handles_empty_input_and_rejects_invalid_distance(spark):
    assert find_simhash_groups(create_documents_df(spark, [])).collect() == []
    with pytest.raises(InputError):
        find_hamming_links(spark.range(1).toDF("fingerprint"), 40)


def test_simhash_duplicates_query_matches_brute_force(spark, medium):
    rows = table(medium, "documents")[["doc_id", "text"]].values.tolist()
    expected = [
        (doc_id, f"{value % 2**64:016x}", *rest)
        for doc_id, value, *rest in brute_force_simhash_dedup(rows, 3, 3)
    ]
    assert_rows_equal(queries.simhash_duplicates(spark, medium), expected)
