"""Select the labelling with the best silhouette without computing all pairwise distances.

Points are aggregated by grid cell and label combination into a total weight, a centroid c and the mean squared
distance r^2 to that centroid. By Jensen's inequality, a point's mean distance to the cell's members lies between d and
sqrt(d^2 + r^2), where d is its distance to c. The gap shrinks quadratically with the cell's side length. One pass of
all points against the cell summaries therefore gives lower and upper bounds on every silhouette. Only labellings that
could still be the best, or whose bounds are too wide, are re-evaluated on a finer grid. Exact scoring takes over once
the grid no longer saves much work.
"""

from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import euclidean_distances, slices
from fitloom.operators.points import Points
from fitloom.operators.silhouette import (
    BLOCK_POINTS,
    MAX_ANCHOR_VALUES,
    NOISE,
    STRIPE_VALUES,
    Slots,
    cluster_moments,
    cluster_quality,
    group_identical_labellings,
    mean_silhouettes,
    unpack_points,
)
from fitloom.runtime import materialise

# Initial cell side length, as a fraction of the points' RMS distance from their centre.
FIRST_SIDE = 0.25
REFINEMENT = 2
# A labelling that cannot be the best is still refined until its midpoint is this close to its exact silhouette.
TOLERANCE = 0.01
# Minimum average number of points per cell. Below this, exact scoring costs barely more.
MIN_POINTS_PER_CELL = 3

# Absorbs floating-point error and avoids pruning labellings that tie to nine decimal places.
_MARGIN = 1e-7


class SilhouetteInterval(NamedTuple):
    """Guaranteed lower and upper bounds on a mean silhouette. They are equal if it was computed exactly."""

    lower: float
    upper: float

    @property
    def middle(self) -> float:
        """The midpoint of the interval, used as the point estimate."""
        return (self.lower + self.upper) / 2


def _restrict_to_labellings(points: Points, labellings: list[int]) -> Points:
    """Keep the labels of the given labellings and set all others to NOISE."""
    labels = F.transform(
        "labels",
        lambda label, index: F.when(index.isin(labellings), label).otherwise(NOISE),
    )
    return replace(points, rows=points.rows.withColumn("labels", labels))


def _rms_radius(slots: Slots) -> float:
    centre = np.average(slots.centres, axis=0, weights=slots.sizes)
    sum_of_squares = slots.inertias.sum() + slots.sizes @ np.square(
        slots.centres - centre
    ).sum(axis=1)
    return float(np.sqrt(sum_of_squares / slots.sizes.sum())) or 1.0


def summarise_cells(points: Points, side: float) -> DataFrame:
    """Aggregate points by grid cell and `labels` into a total `weight`, centroid `point` and RMS radius `spread`."""
    weight = F.col("weight")
    axes = range(points.width)
    grid_coords = [F.rint(F.col("point")[axis] / side) * side for axis in axes]
    offsets = [F.col("point")[axis] - F.col("corner")[axis] for axis in axes]
    mean_offsets = [F.sum(weight * offset) / F.sum(weight) for offset in offsets]
    mean_square = F.sum(weight * sum(offset * offset for offset in offsets)) / F.sum(
        weight
    )
    return (
        points.rows.withColumn("corner", F.array(*grid_coords))
        .groupBy("corner", "labels")
        .agg(
            F.sum(weight).alias("weight"),
            F.array(
                *(F.col("corner")[axis] + mean_offsets[axis] for axis in axes)
            ).alias("point"),
            F.sqrt(
                F.greatest(
                    mean_square - sum(mean * mean for mean in mean_offsets), F.lit(0.0)
                )
            ).alias("spread"),
        )
        .drop("corner")
    )


def _compute_bounds(
    points: Points, slots: Slots, cells: pa.Table
) -> dict[int, SilhouetteInterval]:
    centroids, *cell_weights_and_labels = unpack_points(cells)
    # Append the spread as an extra coordinate (0 for the points), so the upper bound is a plain Euclidean distance.
    augmented = np.column_stack([centroids, cells["spread"].to_numpy()])
    broadcast_cells = points.rows.sparkSession.sparkContext.broadcast(
        (augmented, *cell_weights_and_labels)
    )

    def centroid_distances(coords: np.ndarray, cell_coords: np.ndarray) -> np.ndarray:
        return euclidean_distances(coords[:, :-1], cell_coords[:, :-1])

    def compute_partials(batches):
        for batch in slices(
            batches, max(min(STRIPE_VALUES // len(slots.sizes), BLOCK_POINTS), 1)
        ):
            coords, *weights_and_labels = unpack_points(batch)
            coords = np.pad(coords, ((0, 0), (0, 1)))
            min_sums, max_sums = (
                slots.distance_sums(coords, broadcast_cells.value, metric)
                for metric in (centroid_distances, euclidean_distances)
            )
            for endpoint, (intra_sums, inter_sums) in enumerate(
                [(max_sums, min_sums), (min_sums, max_sums)]
            ):
                totals = slots.silhouette_totals(
                    intra_sums, *weights_and_labels, inter_sums
                )
                labellings = slots.labellings[totals["slot"].to_numpy()]
                yield pa.record_batch(
                    [labellings, np.full(len(totals), endpoint), totals["total"]],
                    ["at", "end", "total"],
                )

    partials = points.rows.select("point", "weight", "labels").mapInArrow(
        compute_partials, "at long, end long, total double"
    )
    totals = {
        row[:2]: row[2] for row in partials.groupBy("at", "end").sum("total").collect()
    }

    def mean_bound(labelling: int, endpoint: int) -> float:
        return totals.get((labelling, endpoint), 0.0) / int(
            slots.sizes[slots.labellings == labelling].sum()
        )

    return {
        idx: SilhouetteInterval(
            mean_bound(idx, 0) - _MARGIN, mean_bound(idx, 1) + _MARGIN
        )
        for idx in set(slots.labellings.tolist())
    }


def bound_silhouettes(points: Points) -> dict[int, SilhouetteInterval]:
    """Bound the mean silhouette of each labelling with two or more clusters, refining until the best is identified.

    The labelling with the highest `middle` has the highest exact silhouette, and labellings whose exact
    silhouettes tie with it have the same `middle`. Every `middle` is within TOLERANCE of the exact silhouette.
    Identical labellings are evaluated only once.
    """
    groups = {
        group[0][0].labelling: group
        for group in group_identical_labellings(cluster_moments(points))
    }
    pending, intervals, side = list(groups), {}, None
    while pending:
        slots, active_points = Slots.of(
            [row for idx in pending for row in groups[idx][0]]
        ), _restrict_to_labellings(points, pending)
        side = side / REFINEMENT if side else FIRST_SIDE * _rms_radius(slots)
        cells = materialise(summarise_cells(active_points, side))
        num_cells, max_spread = cells.agg(F.count("*"), F.max("spread")).first()
        exceeds_broadcast_limit = (
            num_cells * (len(slots.sizes) + points.width) > MAX_ANCHOR_VALUES
        )
        if (
            exceeds_broadcast_limit
            or num_cells * MIN_POINTS_PER_CELL > points.count
            or not max_spread
        ):
            intervals |= {
                idx: SilhouetteInterval(score, score)
                for idx, score in mean_silhouettes(
                    cluster_quality(active_points)
                ).items()
            }
            break
        intervals |= _compute_bounds(active_points, slots, cells.toArrow())
        best_lower_bound = max(interval.lower for interval in intervals.values())
        candidates = {
            idx
            for idx, interval in intervals.items()
            if interval.upper >= best_lower_bound
        }
        unconverged = {
            idx
            for idx, interval in intervals.items()
            if interval.upper - interval.middle > TOLERANCE
        }
        pending = sorted(
            unconverged | candidates if len(candidates) > 1 else unconverged
        )
    return dict(
        sorted(
            (rows[0].labelling, intervals[idx])
            for idx, group in groups.items()
            for rows in group
        )
    )
