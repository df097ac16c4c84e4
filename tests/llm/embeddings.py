"""Small synthetic embedding tables and a brute-force reference implementation of k-means (Lloyd's algorithm)."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime import create_small_dataframe

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_edge_case_vectors(dim: int, num_random_vectors: int = 150) -> list[tuple]:
    """Build rows with distance ties, many duplicate vectors, outliers, duplicate and null IDs, and invalid vectors."""
    rng = np.random.default_rng(dim)
    vectors = [
        *rng.normal(0, 0.15, (num_random_vectors, dim)),
        *rng.integers(-1, 2, (30, dim)) / 64,
        *[np.zeros(dim)] * 3,
    ]
    vectors += [vectors[0]] * 70 + [
        np.full(dim, -300.5),
        np.full(dim, -1e-9),
        np.arange(dim) * 9.0,
    ]
    valid = [np.float32(vector).tolist() for vector in vectors]
    invalid = [[*valid[0][1:], value] for value in (None, np.nan, np.inf, -np.inf)]
    embeddings = [*valid, *invalid, None, [], valid[1][:-1], valid[1] * 2]
    ids = (rng.permutation(len(embeddings)) - 9).tolist()
    rows = [
        (vec_id, vector, vec_id % 4 or None) for vec_id, vector in zip(ids, embeddings)
    ]
    return [
        *rows,
        rows[2],
        (rows[3][0], valid[9], 1),
        (None, valid[4], None),
        (2**63 - 1, valid[5], 2),
    ]


def create_vectors_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, SCHEMA).repartition(3)


def filter_valid_vectors(rows: list[tuple], dim: int) -> list[tuple]:
    rows_matching_dim = [
        row for row in rows if row[1] is not None and len(row[1]) == dim
    ]
    return [
        row for row in rows_matching_dim if np.isfinite(np.array(row[1], float)).all()
    ]


def quantize_vectors(rows: list[tuple], scale: int) -> np.ndarray:
    return np.floor(np.array([row[1] for row in rows], float) * scale).astype(int)


def lloyd_kmeans(
    points: np.ndarray, k: int, num_iterations: int
) -> tuple[np.ndarray, list[int], list[int]]:
    """Return the centroids, initialized from the first k points, and each point's cluster and squared distance."""
    centroids = points[:k].copy()
    for iteration in range(num_iterations + 1):
        distances = np.square(points[:, None] - centroids).sum(axis=2)
        assignments = distances.argmin(axis=1)
        for cluster in set(assignments) if iteration < num_iterations else ():
            centroids[cluster] = (
                points[assignments == cluster].sum(axis=0)
                // (assignments == cluster).sum()
            )
    return centroids, assignments.tolist(), distances.min(axis=1).tolist()
