"""Per-cluster size, inertia and silhouette (Rousseeuw, 1987), computed for many labellings at once.

Distances are Euclidean; MLlib's evaluator uses squared distances, so its values differ. A point's
silhouette depends only on its summed distance to each cluster. In exact mode, each task accumulates
those sums for one stripe of distinct points while streaming over all points in blocks. No point pairs
or partial distance sums are shuffled, but the computation is quadratic in the number of distinct points.
Approximate mode scores every point against a bounded sample of anchor points, in linear time.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fitloom.functions.arrays import (
    euclidean_distances,
    slices,
    squared_distances,
    to_matrix,
)
from fitloom.functions.randomness import SEED, uniform
from fitloom.operators.points import Points
from fitloom.runtime import (
    collect_bounded,
    repartition_round_robin,
    materialise,
    task_count,
)

# Label for points that a labelling does not assign to any cluster.
NOISE = -1
BLOCK_POINTS = 2048
# Budget for the number of distance sums (points times clusters) held per stripe.
STRIPE_VALUES = 8_000_000
MAX_STRIPE_POINTS = 100_000
# Clusters are collected into a list, which must fit in driver memory.
MAX_CLUSTERS = 2_000_000
MAX_ANCHOR_VALUES = 16_000_000

# Distances are computed in chunks that fit in a CPU core's cache.
_PIECE_VALUES = 1 << 17
# Up to this many clusters per labelling, summing distances by matrix multiplication is faster than sorting.
_DENSE_CLUSTERS = 48
_TOTALS_SCHEMA = "slot long, total double"


class ClusterQuality(NamedTuple):
    """Quality metrics for one cluster. `silhouette` is None if it is the only cluster in its labelling."""

    labelling: int
    cluster: int
    size: int
    inertia: float
    silhouette: float | None


@dataclass(frozen=True)
class Slots:
    """Cluster statistics as parallel arrays, with one index (slot) per (labelling, cluster) in sorted order."""

    labellings: np.ndarray
    clusters: np.ndarray
    sizes: np.ndarray
    centres: np.ndarray
    inertias: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, moments: Iterable[Row]) -> "Slots":
        """Build the slots from rows returned by `cluster_moments`."""
        return cls(*map(np.array, zip(*moments)))

    def each_labelling(
        self, labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each labelling, yield its slots, the indices of its non-noise points and the slot of each such point."""
        for labelling in np.unique(self.labellings):
            slots = np.flatnonzero(self.labellings == labelling)
            point_indices = np.flatnonzero(labels[:, labelling] != NOISE)
            yield slots, point_indices, slots[
                np.searchsorted(self.clusters[slots], labels[point_indices, labelling])
            ]

    def distance_sums(
        self,
        coords: np.ndarray,
        targets: tuple[np.ndarray, ...],
        metric=euclidean_distances,
    ) -> np.ndarray:
        """Return a points-by-slots matrix of weighted distance sums from each point to the targets in each cluster."""
        target_coords, weights, labels = targets
        assignments = list(self.each_labelling(labels))
        sums = np.zeros((len(coords), len(self.sizes)))
        step = max(_PIECE_VALUES // len(target_coords), 32)
        chunks = (
            (sums[i : i + step], metric(coords[i : i + step], target_coords))
            for i in range(0, len(coords), step)
        )
        if len(self.sizes) <= _DENSE_CLUSTERS * len(assignments):
            membership = np.zeros((len(target_coords), len(self.sizes)))
            for _, target_indices, target_slots in assignments:
                membership[target_indices, target_slots] = weights[target_indices]
            for chunk_sums, distances in chunks:
                np.matmul(distances, membership, out=chunk_sums)
            return sums

        _, target_indices, target_slots = map(np.concatenate, zip(*assignments))
        target_indices = target_indices[np.argsort(target_slots, kind="stable")]
        unique_slots, starts = np.unique(np.sort(target_slots), return_index=True)
        for chunk_sums, distances in chunks:
            chunk_sums[:, unique_slots] = np.add.reduceat(
                distances[:, target_indices] * weights[target_indices], starts, axis=1
            )
        return sums

    def silhouette_totals(
        self,
        sums: np.ndarray,
        weights: np.ndarray,
        labels: np.ndarray,
        inter_sums: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        """Compute the weighted sum of silhouettes per slot from each point's distance sums to all slots.

        If given, `inter_sums` replaces `sums` for inter-cluster distances, i.e. to all clusters but a point's own.
        """
        totals = np.zeros(len(self.sizes))
        inter_sums = sums if inter_sums is None else inter_sums
        for slots, point_indices, point_slots in self.each_labelling(labels):
            intra_dist = sums[point_indices, point_slots] / np.maximum(
                self.sizes[point_slots] - 1, 1
            )
            mean_dists = inter_sums[np.ix_(point_indices, slots)] / self.sizes[slots]
            inter_dist = np.where(
                slots == point_slots[:, None], np.inf, mean_dists
            ).min(axis=1)
            max_dist = np.maximum(intra_dist, inter_dist)
            is_defined = (max_dist > 0) & (self.sizes[point_slots] > 1)
            scores = np.divide(
                inter_dist - intra_dist,
                max_dist,
                out=np.zeros(len(point_indices)),
                where=is_defined,
            )
            totals += np.bincount(
                point_slots, scores * weights[point_indices], len(totals)
            )
        return pa.record_batch(
            [np.flatnonzero(totals), totals[totals != 0]], ["slot", "total"]
        )


def unpack_points(
    batch: pa.StructArray | pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the coordinates, weights and labels of a batch of points as NumPy arrays."""
    if isinstance(batch, pa.StructArray):
        batch = pa.RecordBatch.from_struct_array(batch)
    return (
        to_matrix(batch["point"]),
        batch["weight"].to_numpy(),
        to_matrix(batch["labels"]),
    )


def cluster_moments(points: Points) -> list[Row]:
    """Collect each cluster's size, centre, inertia and membership hash, sorted by labelling and cluster."""
    weight, size = F.col("weight"), F.sum("weight")
    coords = [F.col("point")[axis] for axis in range(points.width)]
    inertia = sum(
        (F.sum(weight * x * x) - F.sum(weight * x) ** 2 / size for x in coords),
        F.lit(0.0),
    )
    moments = (
        points.rows.select(
            "point",
            "weight",
            "first_key",
            F.posexplode("labels").alias("labelling", "cluster"),
        )
        .filter(F.col("cluster") != NOISE)
        .groupBy("labelling", "cluster")
        .agg(
            size.alias("size"),
            F.array(*(F.sum(weight * x) / size for x in coords)).alias("centre"),
            F.greatest(inertia, F.lit(0.0)).alias("inertia"),
            F.bit_xor(F.xxhash64("first_key")).alias("members"),
        )
    )
    return sorted(collect_bounded(moments, MAX_CLUSTERS, "clusters"))


def group_identical_labellings(moments: Sequence[Row]) -> list[list[list[Row]]]:
    """Group the moments of identical labellings, skipping labellings with fewer than two clusters."""
    by_signature = {}
    for _, clusters in groupby(moments, key=lambda row: row.labelling):
        rows = list(clusters)
        if len(rows) > 1:
            by_signature.setdefault(
                tuple((row.size, row.members) for row in rows), []
            ).append(rows)
    return list(by_signature.values())


def _blocks(points: Points, count: int) -> DataFrame:
    """Hash the points into `count` blocks, returning one row per `block` with its `members`."""
    with_block = points.rows.withColumn(
        "block", F.pmod(F.xxhash64("first_key"), F.lit(count))
    )
    members = F.sort_array(
        F.collect_list(F.struct("first_key", "point", "weight", "labels"))
    ).alias("members")
    return with_block.groupBy("block").agg(members)


def _striped_silhouette_totals(
    points: Points, targets: Points, slots: Slots, scale: np.ndarray | float = 1.0
) -> DataFrame:
    """Compute silhouette totals from point-to-target distances, multiplying the distance sums by `scale`."""
    max_stripe_size = max(min(STRIPE_VALUES // len(slots.sizes), MAX_STRIPE_POINTS), 1)
    num_blocks = math.ceil(points.count / BLOCK_POINTS)
    num_stripes = max(
        math.ceil(points.count / max_stripe_size),
        task_count(points.rows, num_blocks * num_blocks, num_blocks * num_blocks),
    )
    stripes = _blocks(points, num_stripes).select(
        F.col("block").alias("stripe"), F.lit(-1).alias("block"), "members"
    )
    stripe_ids = F.explode(F.sequence(F.lit(0), F.lit(num_stripes - 1))).alias("stripe")
    target_blocks = _blocks(targets, math.ceil(targets.count / BLOCK_POINTS)).select(
        stripe_ids, "block", "members"
    )

    def score_stripes(batches):
        rows = (row for batch in batches for row in batch.to_struct_array())
        for _, stripe_rows in groupby(rows, key=lambda row: row["stripe"].as_py()):
            first_row = next(stripe_rows)
            if first_row["block"].as_py() < 0:
                coords, weights, labels = unpack_points(first_row["members"].values)
                sums = sum(
                    slots.distance_sums(coords, unpack_points(row["members"].values))
                    for row in stripe_rows
                )
                yield slots.silhouette_totals(scale * sums, weights, labels)

    partitioned = repartition_round_robin(
        stripes.union(target_blocks), "stripe", num_stripes, 1
    ).sortWithinPartitions("stripe", "block")
    return partitioned.mapInArrow(score_stripes, _TOTALS_SCHEMA)


def _sample_anchors(points: Points, slots: Slots, anchors_per_cluster: int) -> Points:
    """Sample anchor points, reweighting each by its inverse inclusion probability.

    Points with a high weight or far from their centre are more likely to be sampled, which limits the
    variance from heavily duplicated points and outliers. Small clusters are included in full.
    """
    radii = np.maximum(np.sqrt(slots.inertias / slots.sizes), 1e-6)

    def sample_partition(batches):
        for batch in batches:
            coords, weights, labels = unpack_points(batch)
            probs = np.zeros(len(batch))
            for _, point_indices, point_slots in slots.each_labelling(labels):
                relative_dist = (
                    np.linalg.norm(
                        coords[point_indices] - slots.centres[point_slots], axis=1
                    )
                    / radii[point_slots]
                )
                raw_probs = (
                    anchors_per_cluster
                    * weights[point_indices]
                    / slots.sizes[point_slots]
                    * (1 + relative_dist)
                    / 2
                )
                probs[point_indices] = np.clip(raw_probs, probs[point_indices], 1.0)
            is_sampled = batch["draw"].to_numpy() < probs
            anchors = batch.filter(is_sampled).select(["first_key", "point", "labels"])
            yield anchors.append_column(
                "weight", pa.array(weights[is_sampled] / probs[is_sampled])
            )

    rows = points.rows.select(
        "first_key", "point", "labels", F.col("weight").cast("double")
    )
    with_random = rows.withColumn("draw", uniform(SEED, "first_key", F.lit("anchor")))
    sample = materialise(with_random.mapInArrow(sample_partition, rows.schema))
    return Points(sample, sample.count(), points.width)


def _estimate_silhouette_totals(
    points: Points, slots: Slots, anchors_per_cluster: int
) -> DataFrame:
    """Estimate silhouette totals from sampled anchors, which are broadcast if small enough and streamed otherwise."""
    anchors = _sample_anchors(points, slots, anchors_per_cluster)
    estimated_sizes = {row[:2]: row.size for row in cluster_moments(anchors)}
    scale = slots.sizes / [
        estimated_sizes[key] for key in zip(slots.labellings, slots.clusters)
    ]
    if anchors.count * (len(scale) + points.width) > MAX_ANCHOR_VALUES:
        return _striped_silhouette_totals(points, anchors, slots, scale)

    broadcast_anchors = points.rows.sparkSession.sparkContext.broadcast(
        unpack_points(anchors.rows.toArrow())
    )

    def fast_distances(coords: np.ndarray, target_coords: np.ndarray) -> np.ndarray:
        squared = squared_distances(coords, target_coords)
        return np.sqrt(squared, out=squared)

    def score_partition(batches):
        for batch in slices(batches, BLOCK_POINTS):
            coords, *weights_and_labels = unpack_points(batch)
            yield slots.silhouette_totals(
                scale
                * slots.distance_sums(coords, broadcast_anchors.value, fast_distances),
                *weights_and_labels,
            )

    return points.rows.select("point", "weight", "labels").mapInArrow(
        score_partition, _TOTALS_SCHEMA
    )


def cluster_quality(points: Points, anchors: int | None = None) -> list[ClusterQuality]:
    """Compute quality metrics for every cluster, given points whose `labels` array has one cluster id per labelling.

    Silhouettes are exact unless `anchors` is given, in which case about that many anchors are sampled per
    cluster, for a standard error near 0.25 / sqrt(anchors). Identical labellings are evaluated only once.
    """
    moments = cluster_moments(points)
    cluster_groups = [
        group
        for labellings in group_identical_labellings(moments)
        for group in zip(*labellings)
    ]
    means = {}
    if cluster_groups:
        slots = Slots.of(group[0] for group in cluster_groups)
        totals = (
            _estimate_silhouette_totals(points, slots, anchors)
            if anchors
            else _striped_silhouette_totals(points, points, slots)
        )
        slot_totals = dict(totals.groupBy("slot").agg(F.sum("total")).collect())
        means = {
            row[:2]: slot_totals.get(slot, 0.0) / row.size
            for slot, group in enumerate(cluster_groups)
            for row in group
        }
    return [
        ClusterQuality(
            row.labelling, row.cluster, row.size, row.inertia, means.get(row[:2])
        )
        for row in moments
    ]


def mean_silhouettes(qualities: Sequence[ClusterQuality]) -> dict[int, float]:
    """Return the mean silhouette over all non-noise rows, for each labelling with two or more clusters."""
    scored = (quality for quality in qualities if quality.silhouette is not None)
    means = {}
    for labelling, group in groupby(scored, key=lambda quality: quality.labelling):
        sizes, silhouettes = zip(
            *((quality.size, quality.silhouette) for quality in group)
        )
        means[labelling] = float(np.average(silhouettes, weights=sizes))
    return means
