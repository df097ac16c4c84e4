"""Exact Euclidean distance joins in any number of dimensions, using the spatial partitioning in `neighbours`.

Neither join emits a row for every matching pair: each task aggregates its pairs locally.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import euclidean_distances, to_matrix
from fitloom.operators.components import find_local_roots
from fitloom.operators.joins import shuffle_join
from fitloom.operators.neighbours import Regions, iter_candidate_batches
from fitloom.runtime import materialise


def nearest_distances(queries: DataFrame, references: DataFrame) -> DataFrame:
    """Return the `distance` from each query's `point` to the nearest reference point, by `key`, with no distance limit.

    A first pass over each query's own region bounds its search radius. The result is empty if `references` is empty.
    Both DataFrames are read several times, so they should be materialised.
    """
    if references.isEmpty():
        return queries.select("key", F.lit(0.0).alias("distance")).limit(0)
    regions = Regions.of(references.select("key", "point"))
    tree = regions.cuts

    def compute_min_distances(
        visitors: pa.StructArray, radii: np.ndarray, members: pa.StructArray
    ) -> Iterator[pa.RecordBatch]:
        query_coords = to_matrix(visitors.field("point"))
        reference_coords = to_matrix(members.field("point"))
        min_distances = radii + np.inf
        for query_idx, reference_idx in iter_candidate_batches(
            query_coords, radii, reference_coords
        ):
            min_distances[query_idx] = np.minimum(
                min_distances[query_idx],
                euclidean_distances(
                    query_coords[query_idx], reference_coords[reference_idx]
                ).min(axis=1),
            )
        yield pa.record_batch(
            [visitors.field("key"), min_distances], ["key", "distance"]
        ).filter(np.isfinite(min_distances))

    def route_by_radius(block: pa.StructArray) -> tuple[np.ndarray, ...]:
        radii = block.field("radius").to_numpy()
        return radii, *tree.within(to_matrix(block.field("point")), radii)

    def search(df: DataFrame) -> DataFrame:
        schema = queries.select(
            "key", F.lit(None).cast("double").alias("distance")
        ).schema
        candidates = regions.visit(
            regions.gather(df.select("key", "point", "radius")),
            route_by_radius,
            compute_min_distances,
            schema,
        )
        return candidates.groupBy("key").agg(F.min("distance").alias("distance"))

    upper_bounds = search(queries.withColumn("radius", F.lit(0.0)))
    radius = F.coalesce("distance", F.lit(float("inf")))
    return search(
        shuffle_join(queries, upper_bounds, "key", "left").withColumn("radius", radius)
    )


def link_nearby_groups(points: DataFrame, max_distance: float) -> DataFrame:
    """Return edges (a, b) that connect, directly or transitively, any two groups with points within `max_distance`.

    Points have a `key`, a `point` and a `group`, and should be materialised. A point in its region's dominant (most
    frequent) group skips all regions dominated by that same group, because points of other groups in those regions
    find the pair from their side. This makes the interior of a large group very cheap to process, however dense it is.
    """
    regions = Regions.of(points.select("key", "point", "group"))
    edge_cols = ["a", "b"]
    group_counts = (
        regions.blocks.select("region", F.inline("members"))
        .groupBy("region", "group")
        .count()
    )
    dominant_groups = (
        group_counts.groupBy("region")
        .agg(F.max_by("group", F.struct("count", "group")).alias("group"))
        .toArrow()
    )
    tree = regions.cuts
    encoded_dominant = dominant_groups["group"].combine_chunks().dictionary_encode()
    dominant_by_region = np.full(len(regions.parts), -1)
    dominant_by_region[dominant_groups["region"].to_numpy()] = (
        encoded_dominant.indices.to_numpy()
    )

    def route_with_pruning(block: pa.StructArray) -> tuple[np.ndarray, ...]:
        coords = to_matrix(block.field("point"))
        radii = np.full(len(block), max_distance * (1 + 1e-9))
        dominant_code = dominant_by_region[tree.homes(coords[:1])[0]]
        in_dominant_group = pc.equal(
            block.field("group"), encoded_dominant.dictionary[dominant_code]
        ).to_numpy(zero_copy_only=False)
        point_idx, region_ids = tree.within(coords, radii)
        needs_search = ~in_dominant_group[point_idx] | (
            dominant_by_region[region_ids] != dominant_code
        )
        return radii, point_idx[needs_search], region_ids[needs_search]

    def find_edges(
        queries: pa.StructArray, radii: np.ndarray, references: pa.StructArray
    ) -> Iterator[pa.RecordBatch]:
        groups = pa.concat_arrays(
            [queries.field("group"), references.field("group")]
        ).dictionary_encode()
        query_groups, reference_groups = np.split(
            groups.indices.to_numpy(), [len(queries)]
        )
        query_coords = to_matrix(queries.field("point"))
        reference_coords = to_matrix(references.field("point"))
        for query_idx, reference_idx in iter_candidate_batches(
            query_coords, radii, reference_coords
        ):
            is_cross_group = (
                query_groups[query_idx, None] != reference_groups[reference_idx]
            )
            rows, columns = np.nonzero(
                is_cross_group
                & (
                    euclidean_distances(
                        query_coords[query_idx], reference_coords[reference_idx]
                    )
                    <= max_distance
                )
            )
            nodes, roots = find_local_roots(
                query_groups[query_idx[rows]], reference_groups[reference_idx[columns]]
            )
            yield pa.record_batch(
                [
                    groups.dictionary.take(endpoints[nodes != roots])
                    for endpoints in (nodes, roots)
                ],
                edge_cols,
            )

    schema = points.select("group", "group").toDF(*edge_cols).schema
    return materialise(
        regions.visit(regions.blocks, route_with_pruning, find_edges, schema).distinct()
    )
