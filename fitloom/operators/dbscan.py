"""Exact DBSCAN (Ester et al., 1996) for many parameter sets at once; non-2D points go to `find_dense_clusters`.

Dense data has quadratically many pairs within eps, so pair enumeration is avoided with a grid whose
cells have a diagonal just under eps (Gan and Tao, 2015). A cell with enough rows holds only core
points, so only points in sparse cells need a neighbour count. The core points of a cell share a
cluster, so clusters are connected components of a graph of cells. Each parameter set has its own
`graph` id; a `patch` is a cell, or a subdivision of a cell that needed refinement.
"""

import math
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.scores import safe_divide
from fitloom.operators.cleaning import union_all
from fitloom.operators.components import connected_components
from fitloom.operators.dense_groups import find_dense_clusters
from fitloom.operators.joins import lookup_join, shuffle_join
from fitloom.operators.points import Points
from fitloom.operators.silhouette import (
    NOISE,
    cluster_moments,
    cluster_quality,
    mean_silhouettes,
)
from fitloom.operators.silhouette_bounds import SilhouetteInterval, bound_silhouettes
from fitloom.runtime import (
    concurrent_map,
    run_concurrently,
    materialise,
    create_small_dataframe,
)

SILHOUETTE_DECIMALS = 9

# Side-to-diagonal ratio of a square, reduced slightly so that floating-point error cannot violate a bound.
_CELL_SIDE_RATIO = (1 - 1e-9) / math.sqrt(2)
_NEIGHBOUR_OFFSETS = list(product(range(-2, 3), repeat=2))
_COMPASS_DIRECTIONS = [
    (1, 0),
    (1, 1),
    (0, 1),
    (-1, 1),
    (-1, 0),
    (-1, -1),
    (0, -1),
    (1, -1),
]
_SUBDIVISIONS = 8


class DbscanParams(NamedTuple):
    """DBSCAN parameters: a core point has at least `min_samples` rows, including its own, at distance `eps` or less."""

    eps: float
    min_samples: int


class DbscanScore(NamedTuple):
    """Clustering metrics for one parameter set; the silhouette excludes noise."""

    clusters: int
    noise_rows: int
    silhouette: float | None


def _is_within_eps(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy) <= F.col("eps")


def _replicate_to_cells(df: DataFrame, offsets: Sequence[tuple[int, int]]) -> DataFrame:
    """Replicate each row to the cells at the given offsets from its own cell."""
    exploded = df.withColumn(
        "step", F.explode(F.lit([list(offset) for offset in offsets]))
    )
    offset = F.col("step")
    return exploded.withColumns(
        {"column": F.col("column") + offset[0], "row": F.col("row") + offset[1]}
    ).drop("step")


def _sparse_cell_pairs(grid_points: DataFrame, min_samples: int) -> DataFrame:
    """Pair each point in a sparse cell (the query point, `seeker`) with every point within eps of it.

    A sparse cell has fewer than `min_samples` points, so any point joins to a bounded number of query points.
    """
    cell_keys = ["eps", "column", "row"]
    sparse_cells = (
        grid_points.groupBy(*cell_keys)
        .agg(F.sum("weight").alias("rows"))
        .filter(F.col("rows") < min_samples)
        .select(*cell_keys)
    )
    query_points = lookup_join(
        grid_points, materialise(sparse_cells), cell_keys
    ).select(
        *cell_keys,
        F.col("first_key").alias("seeker"),
        F.col("x").alias("seeker_x"),
        F.col("y").alias("seeker_y"),
    )
    candidates = lookup_join(
        grid_points,
        materialise(_replicate_to_cells(query_points, _NEIGHBOUR_OFFSETS)),
        cell_keys,
    )
    neighbours = candidates.filter(
        _is_within_eps(F.col("x") - F.col("seeker_x"), F.col("y") - F.col("seeker_y"))
    )
    return materialise(neighbours.select("seeker", *grid_points.columns))


def _summarise_patches(cores: DataFrame) -> DataFrame:
    """Aggregate the core points of each `patch` to their smallest key and their extreme points (`rim`)."""
    x, y = F.col("x"), F.col("y")
    extreme_points = F.array(
        *(F.max_by(F.struct(x, y), x * dx + y * dy) for dx, dy in _COMPASS_DIRECTIONS)
    )
    return materialise(
        cores.groupBy("graph", "eps", "patch").agg(
            F.min("first_key").alias("key"), extreme_points.alias("rim")
        )
    )


def _prune_patch_pairs(pairs: DataFrame) -> DataFrame:
    """Drop patch pairs whose axis-aligned or rotated bounding boxes are beyond eps; flag those with extreme points within eps."""

    def box_gap(dx: int, dy: int) -> Column:
        def signed_gap(upper_col: str, lower_col: str) -> Column:
            start = F.col(upper_col)[_COMPASS_DIRECTIONS.index((-dx, -dy))]
            end = F.col(lower_col)[_COMPASS_DIRECTIONS.index((dx, dy))]
            return (start["x"] - end["x"]) * dx + (start["y"] - end["y"]) * dy

        return F.greatest(
            signed_gap("rim_a", "rim_b"), signed_gap("rim_b", "rim_a"), F.lit(0.0)
        )

    aligned_near = _is_within_eps(box_gap(1, 0), box_gap(0, 1))
    rotated_near = _is_within_eps(
        box_gap(1, 1) * _CELL_SIDE_RATIO, box_gap(1, -1) * _CELL_SIDE_RATIO
    )
    is_linked = F.exists(
        "rim_a",
        lambda a: F.exists(
            "rim_b", lambda b: _is_within_eps(a["x"] - b["x"], a["y"] - b["y"])
        ),
    )
    return materialise(
        pairs.filter(aligned_near & rotated_near).withColumn("linked", is_linked)
    )


def _as_pair_side(patches: DataFrame, side: str, *columns: Column | str) -> DataFrame:
    """Select patches as one side of a pair, suffixing `patch` and `rim` with the side (a or b)."""
    suffixed_cols = [F.col(name).alias(f"{name}_{side}") for name in ("patch", "rim")]
    return patches.select("graph", "eps", *suffixed_cols, *columns)


def _neighbour_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return each pair of neighbouring cells once, with their keys in `a` and `b`."""
    cells_with_coords = cells.withColumns(
        {"column": F.col("patch")[0], "row": F.col("patch")[1]}
    )
    left, right = (
        _as_pair_side(
            cells_with_coords, side, "column", "row", F.col("key").alias(side)
        )
        for side in "ab"
    )
    return _replicate_to_cells(
        left, [offset for offset in _NEIGHBOUR_OFFSETS if offset > (0, 0)]
    ).join(right, ["graph", "eps", "column", "row"])


def _subdivide_patches(cores: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the core points of the paired patches, reassigned to a finer grid over each patch's bounding box."""
    sides = (
        pairs.select("graph", f"patch_{side}", f"rim_{side}").toDF(
            "graph", "patch", "rim"
        )
        for side in "ab"
    )
    patch_cores = lookup_join(cores, union_all(sides).distinct(), ["graph", "patch"])

    def subcell_index(axis: str) -> Column:
        low = F.array_min(f"rim.{axis}")
        high = F.array_max(f"rim.{axis}")
        return F.floor(safe_divide(F.col(axis) - low, high - low) * _SUBDIVISIONS)

    return materialise(
        patch_cores.withColumn(
            "patch", F.concat("patch", F.array(subcell_index("x"), subcell_index("y")))
        ).drop("rim")
    )


def _expand_to_child_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Replace each pair of patches with all pairs of their child patches."""
    pairs = pairs.select(
        "graph",
        "eps",
        "a",
        "b",
        *(F.col(f"patch_{side}").alias(f"parent_{side}") for side in "ab"),
    )
    for side in "ab":
        parent = F.slice("patch", 1, F.size("patch") - 2).alias(f"parent_{side}")
        pairs = pairs.join(
            _as_pair_side(children, side, parent), ["graph", "eps", f"parent_{side}"]
        )
    return pairs


def _find_cell_roots(cores: DataFrame) -> DataFrame:
    """Return each cell that has core points, with the smallest core key of its cluster as `root`.

    Two cells are linked if a core point of one is within eps of a core point of the other. Bounding
    boxes and extreme points resolve nearly all neighbouring pairs. An unresolved pair matters only
    if it would merge two clusters; it is then subdivided and checked again. This terminates because
    a pair of single-point patches is always resolved.
    """
    cells = _summarise_patches(cores)
    pairs, edges = _neighbour_cell_pairs(cells), []
    while True:
        pruned_pairs = _prune_patch_pairs(pairs)
        edges.append(pruned_pairs.filter("linked").select("graph", "a", "b"))
        components = connected_components(union_all(edges)).withColumnRenamed(
            "node", "key"
        )
        root = F.coalesce("root", "key").alias("root")
        cell_roots = materialise(
            cells.join(components, ["graph", "key"], "left").select(
                "graph", "patch", "key", root
            )
        )

        pairs = pruned_pairs.filter("not linked")
        for side in "ab":
            side_roots = cell_roots.select("graph", "key", "root").toDF(
                "graph", side, f"root_{side}"
            )
            pairs = pairs.join(side_roots, ["graph", side])
        pairs = materialise(pairs.filter("root_a <> root_b"))
        if pairs.isEmpty():
            return cell_roots
        cores = _subdivide_patches(cores, pairs)
        pairs = _expand_to_child_pairs(pairs, _summarise_patches(cores))


def _assign_cell_clusters(cores: DataFrame) -> DataFrame:
    """Assign a `cluster` to each cell that has core points, numbered per graph by smallest core key."""
    # Standardised points occupy at most about sqrt(rows) / eps cells, so this window stays small.
    cluster = F.dense_rank().over(Window.partitionBy("graph").orderBy("root")) - 1
    return materialise(
        _find_cell_roots(cores).select("graph", "patch", cluster.alias("cluster"))
    )


def _assign_grid_cells(points: Points, param_sets: Sequence[DbscanParams]) -> DataFrame:
    """Return one row per point and `eps`, with the `column` and `row` of its cell in that grid."""
    eps_values = F.explode(F.lit(sorted({float(params.eps) for params in param_sets})))
    x = F.col("point")[0]
    y = F.col("point")[1]
    cell_size = F.col("eps") * _CELL_SIDE_RATIO
    grid_cols = {
        "x": x,
        "y": y,
        "column": F.floor(x / cell_size),
        "row": F.floor(y / cell_size),
    }
    return (
        points.rows.withColumn("eps", eps_values)
        .withColumns(grid_cols)
        .select("first_key", "weight", "eps", *grid_cols)
    )


def _with_cluster_labels(
    points: Points, assignments: DataFrame, num_param_sets: int
) -> Points:
    """Collect each point's (graph, cluster, core) assignments into arrays, treating a missing assignment as noise."""
    by_graph = F.map_from_entries(
        F.collect_list(F.struct("graph", F.struct("cluster", "core")))
    )
    point_assignments = assignments.groupBy("first_key").agg(by_graph.alias("found"))
    assignment_array = F.transform(
        F.sequence(F.lit(0), F.lit(num_param_sets - 1)),
        lambda graph: F.try_element_at("found", graph),
    )
    labelled = shuffle_join(points.rows, point_assignments, "first_key", "left").select(
        *points.rows.columns,
        F.transform(
            assignment_array,
            lambda assignment: F.coalesce(assignment["cluster"], F.lit(NOISE)),
        ).alias("labels"),
        F.transform(
            assignment_array,
            lambda assignment: F.coalesce(assignment["core"], F.lit(False)),
        ).alias("cores"),
    )
    return Points(materialise(labelled), points.count, points.width)


def dbscan(points: Points, param_sets: Sequence[DbscanParams]) -> Points:
    """Cluster points of any dimension, adding `labels` and `cores` arrays with one entry per parameter set.

    Clusters are numbered from 0 in order of their smallest core key. A non-core point gets the
    lowest-numbered cluster that has a core point within eps, or NOISE if there is none.
    """
    if points.width != 2:
        results = concurrent_map(
            points.rows.sparkSession,
            lambda params: find_dense_clusters(points, *params),
            param_sets,
        )
        assignments = union_all(
            df.withColumn("graph", F.lit(graph)) for graph, df in enumerate(results)
        )
        return _with_cluster_labels(points, assignments, len(param_sets))
    grid_points = _assign_grid_cells(points, param_sets)
    pairs = _sparse_cell_pairs(
        grid_points, max(params.min_samples for params in param_sets)
    )
    by_query_point = pairs.groupBy("eps", F.col("seeker").alias("first_key"))
    neighbour_counts = materialise(by_query_point.agg(F.sum("weight").alias("support")))
    param_rows = [
        (i, float(eps), min_samples) for i, (eps, min_samples) in enumerate(param_sets)
    ]
    params_df = create_small_dataframe(
        points.rows.sparkSession, param_rows, "graph int, eps double, min_samples int"
    )

    def filter_core_points(df: DataFrame) -> DataFrame:
        """Emit each row once per graph in which its point is a core point. Points in dense cells have null `support`."""
        with_counts = lookup_join(
            df, neighbour_counts, ["eps", "first_key"], "left"
        ).join(F.broadcast(params_df), "eps")
        return with_counts.filter(
            "support is null or support >= min_samples"
        ).withColumn("patch", F.array("column", "row"))

    cores = filter_core_points(grid_points).select(
        "graph", "eps", "first_key", "x", "y", "patch"
    )
    clusters = _assign_cell_clusters(cores)
    cell_keys = ["graph", "patch"]
    core_labels = lookup_join(cores, clusters, cell_keys).select(
        "graph", "first_key", "cluster", F.lit(True).alias("core")
    )

    core_neighbours = lookup_join(filter_core_points(pairs), clusters, cell_keys)
    candidate_clusters = core_neighbours.groupBy(
        *params_df.columns, F.col("seeker").alias("first_key")
    )
    min_clusters = candidate_clusters.agg(F.min("cluster").alias("cluster")).join(
        neighbour_counts, ["eps", "first_key"]
    )
    border_labels = min_clusters.filter("support < min_samples").select(
        "graph", "first_key", "cluster", F.lit(False)
    )
    return _with_cluster_labels(
        points, core_labels.union(border_labels), len(param_sets)
    )


def _build_scores(
    labelled: Points, num_param_sets: int, clusters: Sequence, silhouettes: dict
) -> list[DbscanScore]:
    total_rows = labelled.rows.agg(F.sum("weight")).first()[0] or 0
    sizes = [
        [cluster.size for cluster in clusters if cluster.labelling == i]
        for i in range(num_param_sets)
    ]
    return [
        DbscanScore(len(sizes[i]), total_rows - sum(sizes[i]), silhouettes.get(i))
        for i in range(num_param_sets)
    ]


def score_dbscan_params(
    labelled: Points, num_param_sets: int, anchors: int | None = None
) -> list[DbscanScore]:
    """Score each parameter set of a `dbscan` result; `anchors` is passed to `silhouette.cluster_quality`."""
    qualities = cluster_quality(labelled, anchors)
    return _build_scores(
        labelled, num_param_sets, qualities, mean_silhouettes(qualities)
    )


def race_dbscan_params(
    labelled: Points, num_param_sets: int
) -> tuple[list[DbscanScore], dict[int, SilhouetteInterval]]:
    """Return approximate scores and their bounds; the best parameter set matches exact scoring. See `silhouette_bounds`."""
    spark = labelled.rows.sparkSession
    bounds, clusters = run_concurrently(
        spark, lambda: bound_silhouettes(labelled), lambda: cluster_moments(labelled)
    )
    return (
        _build_scores(
            labelled,
            num_param_sets,
            clusters,
            {i: interval.middle for i, interval in bounds.items()},
        ),
        bounds,
    )


def best_score_index(scores: Sequence[DbscanScore]) -> int | None:
    """Return the index of the first score with the highest silhouette, or None if no score has one."""
    scored_indices = [
        i for i, score in enumerate(scores) if score.silhouette is not None
    ]
    return max(
        scored_indices,
        key=lambda i: round(scores[i].silhouette, SILHOUETTE_DECIMALS),
        default=None,
    )
