"""Exact Euclidean nearest neighbours without comparing all pairs.

A k-d tree, fitted on a sample with median splits, partitions space into regions. A search within a
point's own region gives an upper bound on the distance to its neighbours, and only the regions within
that distance are then searched. The sample affects partition balance, never the result. If it is too
small to keep regions near REGION_ROWS points, each task splits its region further in the same way.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.functions.arrays import (
    euclidean_distances,
    flatten_list_column,
    to_single_row_list,
    find_pairs_within_radius,
    row_number_in_runs,
    slices,
    to_matrix,
)
from fitloom.functions.randomness import SEED, uniform
from fitloom.functions.scores import rounded_sort_key
from fitloom.operators.joins import lookup_join
from fitloom.operators.ranking import top_k
from fitloom.runtime import materialise, task_count

REGION_ROWS = 512
SAMPLE_ROWS_PER_REGION = 32
MAX_SAMPLE_VALUES = 16_000_000
MAX_BLOCK_VALUES = 1_000_000
REGIONS_PER_TASK = 500
DECIMALS = 9

_COLUMNS = ("key", "rank", "neighbour", "distance")


@dataclass(frozen=True)
class _Cuts:
    """A k-d tree stored as a complete binary tree in heap order: node n has children 2n and 2n + 1.

    `extents` holds each node's lower and upper bounds along its split axis, as set by its ancestors' splits.
    """

    axes: np.ndarray
    thresholds: np.ndarray
    extents: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_regions: int) -> "_Cuts":
        """Build `num_regions` leaves (a power of two) by splitting at the median of the highest-variance axis."""
        axes = np.zeros(num_regions, dtype=int)
        thresholds = np.full(num_regions, np.inf)
        points_by_node = {1: sample}
        for node in range(1, num_regions):
            points = points_by_node.pop(node)
            if len(points):
                axes[node] = points.var(axis=0).argmax()
                values = points[:, axes[node]]
                thresholds[node] = min(
                    np.median(values), np.nextafter(values.max(), -np.inf)
                )
            is_left = points[:, axes[node]] <= thresholds[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[is_left],
                points[~is_left],
            )
        extents = np.repeat([[-np.inf], [np.inf]], num_regions, axis=1)
        children = np.arange(num_regions)
        while (parents := children // 2).any():
            same_axis = (parents > 0) & (axes[parents] == axes)
            np.maximum(
                extents[0],
                thresholds[parents],
                out=extents[0],
                where=same_axis & (children % 2 == 1),
            )
            np.minimum(
                extents[1],
                thresholds[parents],
                out=extents[1],
                where=same_axis & (children % 2 == 0),
            )
            children = parents
        return cls(axes, thresholds, extents)

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, region) pairs where the region's bounding box is within the point's radius.

        Uses incremental distance calculation (Arya and Mount, 1993).
        """
        point_idx = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        slack = np.square(radii) * (1 + 1e-9)
        for _ in range(len(self.axes).bit_length() - 1):
            values = points[point_idx, self.axes[nodes]]
            split_offsets = values - self.thresholds[nodes]
            crossing = np.flatnonzero(
                (split_offsets <= radii[point_idx])
                & (split_offsets > -radii[point_idx])
            )
            # For the far child, the distance to the split replaces the distance to the box along that axis.
            box_offsets = values[crossing] - values[crossing].clip(
                *self.extents[:, nodes[crossing]]
            )
            far_slack = (
                slack[crossing]
                + np.square(box_offsets)
                - np.square(split_offsets[crossing])
            )
            crossing = crossing[far_slack >= 0]
            far_slack = far_slack[far_slack >= 0]
            nodes = 2 * nodes + (split_offsets > 0)
            point_idx = np.concatenate([point_idx, point_idx[crossing]])
            slack = np.concatenate([slack, far_slack])
            nodes = np.concatenate([nodes, nodes[crossing] ^ 1])
        return point_idx, nodes - len(self.axes)

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the region that contains each point."""
        point_idx, region_ids = self.within(points, np.zeros(len(points)))
        return region_ids[np.argsort(point_idx)]


def _region_count(points: int) -> int:
    return 2 ** max(math.ceil(math.log2(points / REGION_ROWS)), 0)


def _group_by_region(
    point_idx: np.ndarray, region_ids: np.ndarray
) -> dict[int, np.ndarray]:
    order = np.lexsort((point_idx, region_ids))
    unique_regions, starts = np.unique(region_ids[order], return_index=True)
    return dict(zip(unique_regions, np.split(point_idx[order], starts[1:])))


def iter_candidate_batches(
    queries: np.ndarray, radii: np.ndarray, references: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield small batches of query and reference indexes that together cover all pairs within the query radii."""

    def split_batches(indexes: np.ndarray) -> list[np.ndarray]:
        return np.array_split(indexes, math.ceil(len(indexes) / (4 * REGION_ROWS)))

    tree = _Cuts.fit(references, max(_region_count(len(references)) // 2, 1))
    references_by_region = _group_by_region(
        np.arange(len(references)), tree.homes(references)
    )
    for region, query_idx in _group_by_region(*tree.within(queries, radii)).items():
        if region in references_by_region:
            yield from product(
                split_batches(query_idx), split_batches(references_by_region[region])
            )


def _knn_radius_bounds(coords: np.ndarray, k: int) -> np.ndarray:
    """Return a radius per point that covers at least k points, including ties, or infinity if none is found."""
    radii = np.full(len(coords), np.inf)
    for query_idx, reference_idx in iter_candidate_batches(
        coords, np.zeros(len(coords)), coords
    ):
        if len(reference_idx) >= k:
            radii[query_idx] = np.partition(
                euclidean_distances(coords[query_idx], coords[reference_idx]),
                k - 1,
                axis=1,
            )[:, k - 1]
    return radii + 2 * 10.0**-DECIMALS


def _search_region(
    visitors: pa.StructArray, radii: np.ndarray, members: pa.StructArray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield (key, neighbour, distance) candidates for the query points in `visitors`.

    The candidates include each query's k nearest `members` within its radius.
    """
    queries = to_matrix(visitors.field("point"))
    references = to_matrix(members.field("point"))
    for query_idx, reference_idx in iter_candidate_batches(queries, radii, references):
        rows, columns, distances = find_pairs_within_radius(
            queries[query_idx], references[reference_idx], radii[query_idx]
        )
        order = np.lexsort((np.rint(distances * 10.0**DECIMALS), rows))
        if len(nearest := order[row_number_in_runs(rows[order]) <= k]):
            keys = visitors.field("key").take(query_idx[rows[nearest]]), members.field(
                "key"
            ).take(reference_idx[columns[nearest]])
            yield pa.record_batch(
                [*keys, distances[nearest]], ["key", "neighbour", "distance"]
            )


def _partition_space(
    points: DataFrame, count: int, width: int
) -> tuple[_Cuts, np.ndarray]:
    """Fit a k-d tree on a sample and return it with the estimated number of blocks each region needs."""
    max_regions = max(MAX_SAMPLE_VALUES // (SAMPLE_ROWS_PER_REGION * width), 1)
    num_regions = min(_region_count(count), 2 ** int(math.log2(max_regions)))
    fraction = min(num_regions * SAMPLE_ROWS_PER_REGION / count, 1.0)
    sample_df = points.filter(uniform(SEED, "key", F.lit("cuts")) < fraction)
    sample = flatten_list_column(sample_df.select("point").toArrow()["point"]).reshape(
        -1, width
    )
    tree = _Cuts.fit(sample, num_regions)
    expected_rows = np.bincount(tree.homes(sample), minlength=num_regions) / fraction
    return tree, 1 + (expected_rows * width // MAX_BLOCK_VALUES).astype(int)


@dataclass(frozen=True)
class Regions:
    """A spatial partitioning of rows with a unique `key` and a `point`.

    Rows are grouped into `blocks` by region. Skewed regions are salted into several `parts`.
    """

    cuts: _Cuts
    parts: np.ndarray
    tasks: int
    blocks: DataFrame | None = None

    @classmethod
    def of(cls, points: DataFrame, size: tuple[int, int] | None = None) -> "Regions":
        """Partition a non-empty set of points. Pass `size` as (count, dimensions) if already known."""
        count, width = size or points.agg(F.count("*"), F.max(F.size("point"))).first()
        regions = cls(
            *_partition_space(points, count, width),
            task_count(points, _region_count(count), REGIONS_PER_TASK),
        )
        return replace(regions, blocks=materialise(regions._blocks(points)))

    def _placed(self, points: DataFrame) -> DataFrame:
        tree, part_counts = self.cuts, self.parts

        @F.arrow_udf("struct<region: long, part: long>")
        def assign_block(point: pa.Array, salt: pa.Array) -> pa.Array:
            region_ids = tree.homes(to_matrix(point))
            return pa.StructArray.from_arrays(
                [region_ids, salt.to_numpy() % part_counts[region_ids]],
                ["region", "part"],
            )

        return points.withColumn(
            "place", assign_block("point", F.xxhash64("key"))
        ).select("place.*", *points.columns)

    def _blocks(self, points: DataFrame) -> DataFrame:
        members = F.sort_array(F.collect_list(F.struct(*points.columns))).alias(
            "members"
        )
        return (
            self._placed(points)
            .repartition(self.tasks, "region", "part")
            .groupBy("region", "part")
            .agg(members)
        )

    def gather(self, queries: DataFrame) -> DataFrame:
        """Pack query points into `members` arrays without a shuffle. Array size is bounded regardless of skew."""

        def pack_batches(batches):
            for batch in slices(batches, 8 * REGION_ROWS):
                yield pa.record_batch(
                    [to_single_row_list(batch.to_struct_array())], ["members"]
                )

        return queries.mapInArrow(
            pack_batches, f"members array<{queries.schema.simpleString()}>"
        )

    def visit(
        self,
        query_blocks: DataFrame,
        route_fn: Callable,
        compare_fn: Callable,
        schema: str | StructType,
    ) -> DataFrame:
        """Route query points to the regions they must search and compare them with the blocks in those regions.

        `route_fn` takes one `members` array of queries and returns their radii, then paired query indexes and regions.
        `compare_fn` takes queries, their radii and a block's members, and yields batches matching `schema`.
        """
        part_counts = self.parts
        join_keys = ["region", "part"]

        def route_queries(batches):
            for query_block in (
                row.values for batch in batches for row in batch["members"]
            ):
                radii, *routes = route_fn(query_block)
                if queries_by_region := _group_by_region(*routes):
                    order, offsets = np.concatenate(list(queries_by_region.values())), [
                        0,
                        *accumulate(map(len, queries_by_region.values())),
                    ]
                    list_arrays = [
                        pa.ListArray.from_arrays(offsets, values.take(order))
                        for values in (query_block, radii)
                    ]
                    region_ids = list(queries_by_region)
                    yield pa.record_batch(
                        [region_ids, part_counts[region_ids], *list_arrays],
                        ["region", "parts", "visitors", "radii"],
                    )

        def compare_blocks(batches):
            for batch in batches:
                for queries, radii, members in zip(
                    batch["visitors"], batch["radii"], batch["members"]
                ):
                    yield from compare_fn(
                        queries.values, radii.values.to_numpy(), members.values
                    )

        members_type = query_blocks.schema["members"].dataType.simpleString()
        routed = query_blocks.mapInArrow(
            route_queries,
            f"region long, parts long, visitors {members_type}, radii array<double>",
        )
        replicated = routed.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        reference_blocks = self.blocks.repartition(self.tasks, *join_keys).hint("merge")
        return (
            replicated.repartition(self.tasks, *join_keys)
            .join(reference_blocks, join_keys)
            .mapInArrow(compare_blocks, schema)
        )


def _knn_candidates(points: DataFrame, count: int, width: int, k: int) -> DataFrame:
    """Return (key, neighbour, distance) candidates that include each point's k nearest, counting the point itself."""
    regions = Regions.of(points.select("key", "point"), (count, width))
    tree = regions.cuts
    key_type = points.schema["key"].dataType.simpleString()

    def route_block(block: pa.StructArray) -> tuple[np.ndarray, ...]:
        coords = to_matrix(block.field("point"))
        radii = _knn_radius_bounds(coords, k)
        return radii, *tree.within(coords, radii)

    schema = f"key {key_type}, neighbour {key_type}, distance double"
    return regions.visit(
        regions.blocks, route_block, partial(_search_region, k=k), schema
    )


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Find the k nearest other rows for each row with a unique `key` and a `point` array.

    Returns key, rank, neighbour and distance. Neighbours are ranked by distance rounded to nine decimals, then by key.
    """
    points = points.select("key", "point")
    # Only the first k + 1 duplicates of a point can be a neighbour of any row, so search only those.
    representatives = materialise(top_k(points, ["point"], ["key"], k + 1, "copy"))
    count, width, max_copies = representatives.agg(
        F.count("*"), F.max(F.size("point")), F.max("copy")
    ).first()
    if not count:
        return representatives.select("key", "copy", "key", F.lit(0.0)).toDF(*_COLUMNS)
    candidates = _knn_candidates(representatives, count, width, k + 1)
    order = [rounded_sort_key(F.col("distance"), DECIMALS), "neighbour"]

    if max_copies == k + 1:
        # Duplicates excluded from the search reuse the result of a representative at the same point.
        candidates = materialise(top_k(candidates, ["key"], order, k + 1).drop("rank"))
        candidates_by_point = (
            representatives.filter(F.col("copy") == max_copies)
            .join(candidates, "key")
            .drop("key", "copy")
        )
        duplicate_candidates = lookup_join(
            points.join(representatives, "key", "left_anti"),
            candidates_by_point,
            ["point"],
        )
        candidates = candidates.unionByName(duplicate_candidates.drop("point"))
    nearest = top_k(
        candidates.filter(F.col("key") != F.col("neighbour")), ["key"], order, k
    )
    return nearest.select(*_COLUMNS)
