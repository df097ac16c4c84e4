"""Approximate Euclidean nearest neighbours by random-projection LSH, for too many dimensions to partition spatially.

Each table hashes a point by a few quantised Gaussian projections (Datar et al., 2004). Their bits are interleaved,
so sorting by hash keeps together the points that share a bucket at any width (Tao et al., 2009), and no single width
has to suit both dense and sparse regions. The sorted points are split into blocks by rank, so a skewed bucket does
not increase block size, and each block is searched exactly.
"""

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.errors import InputError
from fitloom.functions.arrays import (
    top_k_per_row,
    euclidean_distances,
    slices,
    to_lists,
    to_matrix,
)
from fitloom.functions.randomness import SEED, shuffle_key
from fitloom.functions.scores import rounded_sort_key
from fitloom.operators.cleaning import union_all
from fitloom.operators.neighbours import DECIMALS
from fitloom.operators.ranking import with_ordered_rank, top_k
from fitloom.runtime import materialise

BLOCK_POINTS = 256
PROJECTIONS = 8
TABLES_PER_STEP, MAX_TABLES = 4, 128
PROBES = 512
# Target recall on the probe sample. It is several standard errors above 0.9, so that overall recall reaches 0.9.
RECALL = 0.95

_NAMES = ["key", "neighbour", "distance"]


def _neighbour_schema(points: DataFrame) -> StructType:
    return points.select("key", "key", F.lit(None).cast("double")).toDF(*_NAMES).schema


def _local_knn_candidates(
    queries: pa.Table, references: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return candidate pairs that include each query's k nearest other points, breaking ties by smaller key."""
    references = references.sort_by("key")
    distances = euclidean_distances(
        to_matrix(queries["point"]), to_matrix(references["point"])
    )
    query_idx, reference_idx, _ = top_k_per_row(-distances, k + 1, DECIMALS)
    return pa.table(
        [
            queries["key"].take(query_idx),
            references["key"].take(reference_idx),
            distances[query_idx, reference_idx],
        ],
        _NAMES,
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    non_self_pairs = candidates.filter(F.col("key") != F.col("neighbour"))
    return materialise(
        top_k(
            non_self_pairs,
            ["key"],
            [rounded_sort_key(F.col("distance"), DECIMALS), "neighbour"],
            k,
        )
    )


def _lsh_hashes(tables: range, max_norm: float, seed: int) -> Column:
    """Return an array with one hash of `point` per table. Points must be within `max_norm` of the origin."""

    def hash_vectors(vectors: np.ndarray, table: int) -> np.ndarray:
        rng = np.random.default_rng([seed, table])
        directions = rng.normal(size=(vectors.shape[1], PROJECTIONS))
        scaled_projections = (
            vectors @ (directions / np.linalg.norm(directions, axis=0)) / max_norm + 1
        ) / 4
        quantised = (
            (np.maximum(scaled_projections, 0) + rng.uniform(0, 0.49, PROJECTIONS))
            * 2**32
        ).astype(">u4")
        bits = np.unpackbits(quantised.view(np.uint8)).reshape(
            len(vectors), PROJECTIONS, -1
        )
        return np.packbits(bits.transpose(0, 2, 1).reshape(len(vectors), -1), axis=1)

    @F.arrow_udf("array<binary>")
    def hash_udf(column: pa.Array) -> pa.Array:
        keys = np.stack(
            [hash_vectors(to_matrix(column), table) for table in tables], axis=1
        )
        return to_lists(
            np.array([[key.tobytes() for key in row] for row in keys], object)
        )

    return hash_udf("point")


def _search_hash_tables(
    points: DataFrame, count: int, hashes: Column, k: int
) -> DataFrame:
    exploded = points.select(
        "key", "point", F.posexplode(hashes).alias("table", "hash")
    )
    ranked = with_ordered_rank(exploded, ["table"], ["hash", "key"], "place")
    # Blocks are evenly sized with more than k points (unless the dataset is smaller), so every point gets k neighbours.
    num_blocks = max(count // max(BLOCK_POINTS, k + 2), 1)
    with_blocks = ranked.withColumn(
        "block", F.floor((F.col("place") - 1) * (num_blocks / count))
    ).drop("hash")
    return with_blocks.groupBy("table", "block").applyInArrow(
        lambda block: _local_knn_candidates(block, block, k), _neighbour_schema(points)
    )


def _probe_radii(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Compute the exact distance to the k-th nearest neighbour, as `radius`, for a random sample of probe points."""
    probes = points.orderBy(shuffle_key(seed, "key")).limit(PROBES).toArrow()

    def search_partition(batches):
        return (
            result
            for batch in slices(batches, 4096)
            for result in _local_knn_candidates(probes, batch, k).to_batches()
        )

    exact_neighbours = _rank_candidates(
        points.mapInArrow(search_partition, _neighbour_schema(points)), k
    )
    return materialise(
        exact_neighbours.groupBy("key").agg(F.max("distance").alias("radius"))
    )


def lsh_nearest_neighbours(
    points: DataFrame,
    k: int,
    recall: float = RECALL,
    tables: int = MAX_TABLES,
    seed: int = SEED,
) -> DataFrame:
    """Approximate `neighbours.nearest_neighbours` in near-linear time, with exact distances and the same row count.

    Hash tables are added until, for a few hundred probe points, a fraction `recall` of the neighbours found are within
    the exact k-th nearest distance. Raises InputError if the target is not met with `tables` tables.
    """
    points = materialise(points.select("key", "point"))
    norm = F.sqrt(F.aggregate("point", F.lit(0.0), lambda acc, x: acc + x * x))
    count, max_norm = points.agg(F.count("*"), F.max(norm)).first()
    if count < 2:
        return (
            points.select("key", F.lit(1), "key", F.lit(0.0))
            .toDF("key", "rank", *_NAMES[1:])
            .limit(0)
        )
    radii = _probe_radii(points, k, seed)
    previous_neighbours = []
    step = min(TABLES_PER_STEP, math.ceil(count / BLOCK_POINTS))
    for tables_used in range(step, tables + step, step):
        hashes = _lsh_hashes(
            range(tables_used - step, tables_used), max_norm or 1.0, seed
        )
        candidates = union_all(
            [_search_hash_tables(points, count, hashes, k), *previous_neighbours]
        )
        neighbours = _rank_candidates(
            candidates.repartition("key").dropDuplicates(["key", "neighbour"]), k
        )
        is_within_radius = F.col("distance") <= F.col("radius") + 10.0**-DECIMALS
        measured_recall = (
            neighbours.join(F.broadcast(radii), "key")
            .agg(F.avg(is_within_radius.cast("int")))
            .first()[0]
        )
        logging.getLogger("fitloom").info(
            "%d hash tables reach a recall of %.3f", tables_used, measured_recall
        )
        if measured_recall >= recall:
            return neighbours.select("key", "rank", *_NAMES[1:])
        previous_neighbours = [neighbours.drop("rank")]
    raise InputError(
        f"{tables} hash tables do not reach a recall of {recall}; allow more, or ask for less."
    )
