"""Batched k-means over multiple values of k and multiple initialisations.

A sweep has about 90 runs. Fitted one by one with MLlib, each would scan the data dozens of
times; here all runs share every scan. Initialisation uses k-means|| (Bahmani et al., 2012): a few
passes over all points sample candidates by weight times squared distance, and each run applies
k-means++ and Lloyd iterations to them. Every run is then refined on all points until it converges,
with momentum to speed up Lloyd's algorithm on data without well-separated clusters.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.arrays import (
    flatten_list_column,
    to_single_row_list,
    slices,
    squared_distances,
    to_lists,
    to_matrix,
)
from fitloom.functions.randomness import SEED, uniform
from fitloom.operators.points import Points
from fitloom.operators.silhouette import cluster_quality, mean_silhouettes
from fitloom.operators.silhouette_bounds import SilhouetteInterval, bound_silhouettes
from fitloom.operators.sums import sum_over_partitions
from fitloom.runtime import cached, create_small_dataframe, task_count

STARTS = 10
SEEDING_ROUNDS, CANDIDATES_PER_ROUND = 4, 1024
BLOCK_POINTS = 256
SEEDING_STEPS = 300
# Every pass lowers the inertia, so runs are expected to converge. Exceeding this limit is an error.
MAX_PASSES = 10_000
# Convergence threshold on the sum of squared centre shifts. Assumes standardised features.
TOLERANCE = 1e-4
MOMENTUM = 0.9
SILHOUETTE_ANCHORS = 1024


@dataclass(frozen=True)
class Clustering:
    """Cluster centres with the sizes, means and inertia computed in one pass over the points."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float

    @classmethod
    def from_totals(cls, centres: np.ndarray, totals: np.ndarray) -> "Clustering":
        """Build a clustering from the output of `_cluster_totals`. An empty cluster keeps its centre."""
        sizes = totals[:, :1]
        means = np.divide(totals[:, 2:], sizes, out=centres.copy(), where=sizes > 0)
        return cls(centres, sizes.ravel(), means, float(totals[:, 1].sum()))

    @property
    def moves(self) -> np.ndarray:
        """The squared distance from each centre to the mean of its points."""
        return np.square(self.means - self.centres).sum(axis=1)

    def overshot(self, previous: "Clustering") -> bool:
        """Return whether the step from `previous` increased the inertia or emptied a cluster."""
        emptied_cluster = np.count_nonzero(self.sizes) < np.count_nonzero(
            previous.sizes
        )
        return emptied_cluster or np.float32(self.inertia) > np.float32(
            previous.inertia
        )

    def in_order(self) -> "Clustering":
        """Return a copy with clusters sorted lexicographically by centre coordinates."""
        order = np.lexsort(self.centres.T[::-1])
        return Clustering(
            self.centres[order], self.sizes[order], self.means[order], self.inertia
        )


def _cluster_totals(
    coords: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return each cluster's total weight and weighted sums of squared distances and coordinates."""
    sq_distances = squared_distances(centres, coords)
    nearest = sq_distances.argmin(axis=0)
    terms = (1.0, sq_distances.min(axis=0), *coords.T)
    return np.column_stack(
        [np.bincount(nearest, weights * term, len(centres)) for term in terms]
    )


def _kmeans_plus_plus(
    coords: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centres = coords[rng.choice(len(coords), 1, p=weights / weights.sum())]
    min_sq_distances = np.full(len(coords), np.inf)
    while len(centres) < k:
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(coords - centres[-1]).sum(axis=1)
        )
        sampling_weights = weights * min_sq_distances + np.finfo(float).tiny
        trials = coords[
            rng.choice(len(coords), 3, p=sampling_weights / sampling_weights.sum())
        ]
        centres = np.vstack(
            [
                centres,
                trials[
                    (
                        np.minimum(min_sq_distances, squared_distances(trials, coords))
                        @ weights
                    ).argmin()
                ],
            ]
        )
    for _ in range(SEEDING_STEPS):
        clustering = Clustering.from_totals(
            centres, _cluster_totals(coords, weights, centres)
        )
        centres = clustering.means
        if clustering.moves.sum() <= TOLERANCE / 100:
            break
    return centres


def _sample_candidates(
    rows: DataFrame, candidates: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Sample up to `count` points by weight times squared distance to the nearest existing candidate."""

    def compute_sampling_keys(batches):
        for batch in slices(batches, 16 * BLOCK_POINTS):
            coords = to_matrix(batch["point"])
            min_sq_distances = 1.0
            if len(candidates):
                blocks = np.split(
                    coords, range(BLOCK_POINTS, len(coords), BLOCK_POINTS)
                )
                nearest = np.concatenate(
                    [
                        squared_distances(block, candidates).argmin(axis=1)
                        for block in blocks
                    ]
                )
                min_sq_distances = np.square(coords - candidates[nearest]).sum(axis=1)
            # Taking the largest keys gives a weighted sample without replacement (Efraimidis and Spirakis, 2006).
            keys = (
                batch["weight"].to_numpy()
                * min_sq_distances
                / -np.log1p(-batch["draw"].to_numpy() - 2.0**-53)
            )
            yield batch.select(["point"]).append_column("bid", pa.array(keys)).filter(
                keys > 0
            )

    draws_df = rows.select(
        "point",
        "weight",
        uniform(seed, F.lit(len(candidates)), "first_key").alias("draw"),
    )
    sample_df = (
        draws_df.mapInArrow(compute_sampling_keys, "point array<double>, bid double")
        .orderBy(F.desc("bid"), "point")
        .limit(count)
    )
    return flatten_list_column(sample_df.toArrow()["point"]).reshape(
        -1, candidates.shape[1]
    )


def _initial_centres(
    points: Points, k_values: Sequence[int], starts: int, seed: int
) -> list[np.ndarray]:
    """Initialise each run on the executors, from weighted candidates that summarise their nearest points."""
    candidates = np.zeros((0, points.width))
    count = max(CANDIDATES_PER_ROUND, 2 * max(k_values))
    for _ in range(SEEDING_ROUNDS):
        if len(candidates) < points.count:
            candidates = np.vstack(
                [candidates, _sample_candidates(points.rows, candidates, count, seed)]
            )
    (clustering,) = _evaluate_runs(points.rows.select("point", "weight"), [candidates])
    # Round so that the order in which partitions are summed cannot affect sampling.
    coords = clustering.means[clustering.sizes > 0].round(9)
    weights = clustering.sizes[clustering.sizes > 0]

    def initialise_runs(batches):
        for run_id in (
            run_id for batch in batches for run_id in batch["id"].to_pylist()
        ):
            k = k_values[run_id % len(k_values)]
            start = run_id // len(k_values)
            centres = _kmeans_plus_plus(
                coords, weights, k, np.random.default_rng([seed, k, start])
            )
            yield pa.record_batch(
                [[run_id], to_single_row_list(centres.ravel())], ["run", "centres"]
            )

    count = len(k_values) * starts
    runs_df = points.rows.sparkSession.range(
        count, numPartitions=task_count(points.rows, count, count)
    )
    centre_rows = sorted(
        runs_df.mapInArrow(initialise_runs, "run long, centres array<double>").collect()
    )
    return [np.reshape(row.centres, (-1, points.width)) for row in centre_rows]


def _evaluate_runs(rows: DataFrame, runs: Sequence[np.ndarray]) -> list[Clustering]:
    """Compute cluster statistics for all runs in a single pass over the points."""
    shape = (sum(map(len, runs)), runs[0].shape[1] + 2)

    def aggregate_partition(batches) -> np.ndarray:
        totals = np.zeros(shape)
        for batch in slices(
            batches,
            max(
                BLOCK_POINTS * CANDIDATES_PER_ROUND // max(map(len, runs)), BLOCK_POINTS
            ),
        ):
            coords, weights = to_matrix(batch["point"]), batch["weight"].to_numpy()
            totals += np.vstack(
                [_cluster_totals(coords, weights, centres) for centres in runs]
            )
        return totals

    totals = sum_over_partitions(
        rows, aggregate_partition, shape[0] * shape[1]
    ).reshape(shape)
    return list(
        map(
            Clustering.from_totals,
            runs,
            np.split(totals, np.cumsum([len(run) for run in runs])),
        )
    )


def fit_kmeans(
    points: Points, k_values: Iterable[int], starts: int = STARTS, seed: int = SEED
) -> dict[int, Clustering]:
    """Return the lowest-inertia clustering for each k, skipping any k above the number of distinct points."""
    k_values = [k for k in k_values if k <= points.count]
    active_runs = (
        [
            (centres, None)
            for centres in _initial_centres(points, k_values, starts, seed)
        ]
        if k_values
        else []
    )
    converged_by_k = {k: [] for k in k_values}
    with cached(points.rows.select("point", "weight")) as rows:
        for _ in range(MAX_PASSES):
            if not active_runs:
                break
            (run_centres, previous_runs), active_runs = zip(*active_runs), []
            for run, previous in zip(_evaluate_runs(rows, run_centres), previous_runs):
                if previous and run.overshot(previous):
                    active_runs.append((previous.means, None))
                elif run.moves.sum() <= TOLERANCE:
                    converged_by_k[len(run.centres)].append(run)
                else:
                    active_runs.append(
                        (
                            run.means
                            + MOMENTUM * (run.means - (previous or run).means),
                            run,
                        )
                    )
    if active_runs:
        raise InputError(
            f"K-means has not converged after {MAX_PASSES:,} passes; are the features standardised?"
        )
    # Compare inertias at single precision so that summation order cannot affect which run is selected.
    return {
        k: min(runs, key=lambda run: np.float32(run.inertia)).in_order()
        for k, runs in converged_by_k.items()
    }


def assign_clusters(point: Column, clusterings: Iterable[Clustering]) -> Column:
    """Return an array column with the point's cluster index in each clustering."""
    all_centres = [clustering.centres for clustering in clusterings]

    @F.arrow_udf("array<int>")
    def assign(column: pa.Array) -> pa.Array:
        coords = to_matrix(column)
        nearest = [
            squared_distances(centres, coords).argmin(axis=0) for centres in all_centres
        ]
        return to_lists(
            np.array(nearest, dtype=np.int32).reshape(len(all_centres), len(coords)).T
        )

    return assign(point)


@dataclass(frozen=True)
class KSweepResult:
    """The best clustering and its mean silhouette for each k. Only `sweep_k_with_bounds` sets `bounds`."""

    clusterings: dict[int, Clustering]
    silhouettes: dict[int, float]
    bounds: dict[int, SilhouetteInterval] = field(default_factory=dict)

    @property
    def best_k(self) -> int | None:
        """The smallest k with the highest silhouette, or None if all points are identical."""
        return max(self.silhouettes, key=self.silhouettes.get, default=None)

    def best_cluster(self, point: Column) -> Column:
        """Return the point's cluster index for the best k."""
        return (
            F.lit(0)
            if self.best_k is None
            else assign_clusters(point, [self.clusterings[self.best_k]])[0]
        )

    def diagnostics(self, spark: SparkSession) -> DataFrame:
        """Return one row per k with inertia, silhouette and is_best."""
        rows = [
            (k, clustering.inertia, self.silhouettes[k], k == self.best_k)
            for k, clustering in self.clusterings.items()
        ]
        return create_small_dataframe(
            spark, rows, "k int, inertia double, silhouette double, is_best boolean"
        ).coalesce(1)


def sweep_k(
    points: Points, k_values: Iterable[int], anchors: int | None = SILHOUETTE_ANCHORS
) -> KSweepResult:
    """Fit each k and score it by silhouette. `anchors` is passed to `silhouette.cluster_quality`."""
    clusterings = fit_kmeans(points, k_values)
    if not clusterings:
        return KSweepResult({}, {})
    labelled = points.labelled(assign_clusters(F.col("point"), clusterings.values()))
    scores = mean_silhouettes(cluster_quality(labelled, anchors))
    return KSweepResult(
        clusterings, {k: scores.get(index, 0.0) for index, k in enumerate(clusterings)}
    )


def sweep_k_with_bounds(points: Points, k_values: Iterable[int]) -> KSweepResult:
    """Fit each k and use bounds to find the one with the best exact silhouette. See `silhouette_bounds`."""
    clusterings = fit_kmeans(points, k_values)
    if not clusterings:
        return KSweepResult({}, {})
    intervals = bound_silhouettes(
        points.labelled(assign_clusters(F.col("point"), clusterings.values()))
    )
    bounds = {
        k: intervals.get(index, SilhouetteInterval(0.0, 0.0))
        for index, k in enumerate(clusterings)
    }
    return KSweepResult(
        clusterings, {k: interval.middle for k, interval in bounds.items()}, bounds
    )
