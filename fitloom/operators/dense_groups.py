"""Exact DBSCAN in any number of dimensions, where a grid would have too many neighbouring cells.

No step enumerates all pairs within eps. A point's k nearest neighbours determine whether it is a core point, and for
a non-core point they cover its entire eps-neighbourhood. They also connect most core points of a cluster, so a range
join only has to handle the few places where two of the resulting groups are within eps of each other.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.components import connected_components
from fitloom.operators.joins import lookup_join, shuffle_join
from fitloom.operators.neighbours import nearest_neighbours
from fitloom.operators.points import Points
from fitloom.operators.range_joins import link_nearby_groups
from fitloom.operators.ranking import with_ordered_rank
from fitloom.runtime import materialise


def _merge_linked_groups(
    cores: DataFrame, edges: DataFrame, join_fn: Callable
) -> DataFrame:
    """Replace each `group` with the smallest one connected to it by `edges` (a, b); `join_fn` should suit the group sizes."""
    roots = connected_components(edges.withColumn("graph", F.lit(0))).select(
        F.col("node").alias("group"), "root"
    )
    with_roots = join_fn(cores, materialise(roots), ["group"], "left")
    return materialise(
        with_roots.select("key", "point", F.coalesce("root", "group").alias("group"))
    )


def find_dense_clusters(points: Points, eps: float, min_samples: int) -> DataFrame:
    """Return the `first_key`, `cluster` and `core` flag of each non-noise point, as defined by `dbscan.dbscan`."""
    points_df = points.rows.select(F.col("first_key").alias("key"), "point", "weight")
    knn = nearest_neighbours(points_df, max(min_samples - 1, 1))
    neighbours = materialise(
        knn.filter(F.col("distance") <= eps).select("key", "neighbour")
    )
    neighbour_weights = shuffle_join(
        neighbours, points_df.selectExpr("key AS neighbour", "weight"), "neighbour"
    ).select("key", "weight")
    neighbour_counts = (
        neighbour_weights.union(points_df.select("key", "weight"))
        .groupBy("key")
        .agg(F.sum("weight").alias("rows"))
    )
    dense_points = shuffle_join(
        points_df,
        neighbour_counts.filter(F.col("rows") >= min_samples),
        "key",
        "left_semi",
    )
    cores = materialise(
        dense_points.select("key", "point", F.col("key").alias("group"))
    )
    if cores.isEmpty():
        return cores.select("key", F.lit(0), F.lit(True)).toDF(
            "first_key", "cluster", "core"
        )

    core_neighbours = materialise(
        shuffle_join(
            neighbours, cores.selectExpr("key AS neighbour"), "neighbour", "left_semi"
        )
    )
    cores = _merge_linked_groups(
        cores,
        shuffle_join(core_neighbours, cores, "key", "left_semi").toDF("a", "b"),
        shuffle_join,
    )
    cores = _merge_linked_groups(cores, link_nearby_groups(cores, eps), lookup_join)
    ranked_groups = with_ordered_rank(
        cores.select("group").distinct(), [], ["group"], "place"
    )
    cluster_ids = materialise(
        ranked_groups.select("group", (F.col("place") - 1).cast("int").alias("cluster"))
    )
    core_labels = materialise(
        lookup_join(cores, cluster_ids, ["group"]).select("key", "cluster")
    )

    border_edges = shuffle_join(core_neighbours, core_labels, "key", "left_anti")
    candidate_clusters = shuffle_join(
        border_edges, core_labels.toDF("neighbour", "cluster"), "neighbour"
    )
    border_labels = (
        candidate_clusters.groupBy("key")
        .agg(F.min("cluster"))
        .withColumn("core", F.lit(False))
    )
    return (
        core_labels.withColumn("core", F.lit(True))
        .union(border_labels)
        .toDF("first_key", "cluster", "core")
    )
