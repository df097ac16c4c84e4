"""Test product quantization with Hilbert blocks against a brute-force nearest-centroid search."""

from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fitloom.errors import InputError
from fitloom.llm import hilbert_blocks, queries
from fitloom.llm.hilbert_blocks import Blocks, HilbertCurve, hilbert_keys
from fitloom.llm.vector_codes import fit_codebooks
from tests.llm.corpora import (
    assert_columns_preserved,
    id_sort_key,
    assert_rows_equal,
    with_clashing_columns,
)
from tests.llm.embeddings import (
    make_edge_case_vectors,
    lloyd_kmeans,
    quantize_vectors,
    filter_valid_vectors,
    create_vectors_df,
)
from tests.support.frames import table


def brute_force_product_quantization(
    rows: list[tuple],
    dim: int,
    num_subvectors: int,
    num_centroids: int,
    num_iterations: int,
) -> tuple[np.ndarray, list]:
    valid_rows = sorted(
        filter_valid_vectors(rows, dim),
        key=lambda row: (id_sort_key(row[0]), list(row[1])),
    )
    subvectors = np.split(quantize_vectors(valid_rows, 1024), num_subvectors, axis=1)
    codebooks, codes, errors = zip(
        *(lloyd_kmeans(points, num_centroids, num_iterations) for points in subvectors)
    )
    encoded_rows = zip(valid_rows, zip(*codes), zip(*errors))
    return np.array(codebooks), [
        (row[0], bytes(code), sum(error), row[2]) for row, code, error in encoded_rows
    ]


def summarize_codes(codebooks: np.ndarray, encoded_rows: list[tuple]) -> list[tuple]:
    error_by_label = {
        label: sum(row[2] for row in encoded_rows if row[3] == label)
        for label in {row[3] for row in encoded_rows}
    }
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in encoded_rows
    ]


@pytest.mark.parametrize("axes, bits", [(1, 8), (2, 5), (3, 4), (5, 2), (9, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)), np.uint8)
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)].astype(int)
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


@given(st.integers(0, 2**32), st.integers(1, 5), st.sampled_from([1, 3, 500, 2**24]))
def test_candidate_pruning_preserves_nearest_centroid_and_ties(seed, dim, bound):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-bound, bound + 1, (count, dim)) for count in (700, 12)
    )
    points = points[np.argsort(HilbertCurve(-bound, bound).keys(points))]
    blocks = Blocks.cut(points)
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    nearest, errors = blocks.nearest(centroids)
    assert (nearest == distances.argmin(axis=1)).all() and (
        errors == distances.min(axis=1)
    ).all()
    totals = [
        [*points[nearest == cluster].sum(axis=0), (nearest == cluster).sum()]
        for cluster in range(len(centroids))
    ]
    assert blocks.totals_by_entry(centroids).tolist() == totals


def test_most_blocks_of_clustered_points_have_one_candidate_centroid():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (32, 16))
    points = rng.permutation(centroids.repeat(2000, axis=0)) + rng.integers(
        -5, 6, (64_000, 16)
    )
    blocks = Blocks.cut(points[np.argsort(HilbertCurve(-1000, 1000).keys(points))])
    assert (
        np.mean([len(candidates) == 1 for candidates in blocks.shortlists(centroids)])
        > 0.8
    )


@pytest.mark.usefixtures("scattered")
@pytest.mark.parametrize(
    "width, parts, entries, rounds", [(8, 4, 7, 4), (6, 1, 256, 1), (6, 2, 3, 0)]
)
def test_codes_match_reference_lloyd_kmeans(
    spark, monkeypatch, width, parts, entries, rounds
):
    monkeypatch.setattr(hilbert_blocks, "BLOCK_POINTS", 4)
    rows = make_edge_case_vectors(width)
    vectors_df = with_clashing_columns(create_vectors_df(spark, rows)).selectExpr(
        "*", "1 AS Code", "2 AS salt", "3 AS part"
    )
    expected_codebooks, expected_rows = brute_force_product_quantization(
        rows, width, parts, entries, rounds
    )
    codebooks = fit_codebooks(vectors_df, parts, entries, rounds)
    assert codebooks.entries.tolist() == expected_codebooks.tolist()
    assert_rows_equal(
        codebooks.encode(vectors_df).select("vec_id", "code", "error", "label"),
        expected_rows,
    )
    assert_columns_preserved(codebooks.encode(vectors_df), set())


def test_centroid_vectors_round_trip_within_half_a_quantization_step(spark):
    rows = [
        (vec_id, vector.tolist(), 0)
        for vec_id, vector in enumerate(
            np.random.default_rng(2).random((200, 8), np.float32)
        )
    ]
    codebooks = fit_codebooks(vectors_df := create_vectors_df(spark, rows))
    decoded = (
        codebooks.decode(codebooks.encode(vectors_df).select("vec_id", "code"))
        .orderBy("vec_id")
        .collect()
    )
    assert (
        np.abs(
            np.array([row.embedding for row in decoded]) - [row[1] for row in rows]
        ).max()
        <= 0.5 / 1024
    )
    with pytest.raises(InputError):
        fit_codebooks(vectors_df, entries=257)


def test_embedding_codes_query_matches_brute_force(spark, large):
    rows = table(large, "embeddings").values.tolist()
    assert_rows_equal(
        queries.embedding_codes(spark, large),
        summarize_codes(*brute_force_product_quantization(rows, 64, 4, 256, 4)),
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_vectors(64, 400), [(1, None, None)], []],
    ids=["odd", "unusable", "empty"],
)
def test_embedding_codes_query_handles_edge_cases(spark, tmp_path, rows):
    create_vectors_df(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = (
        summarize_codes(*brute_force_product_quantization(rows, 64, 4, 256, 4))
        if filter_valid_vectors(rows, 64)
        else []
    )
    assert_rows_equal(queries.embedding_codes(spark, str(tmp_path)), expected)
