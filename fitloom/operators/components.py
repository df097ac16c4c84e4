"""Compute connected components for multiple graphs at once."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.joins import lookup_join
from fitloom.runtime import materialise

TASK_EDGES = 1_000_000


def find_local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the edges (a, b) and the smallest node in each node's component.

    Uses vectorised union-find: link each edge's larger root to its smaller root until all endpoints agree.
    """
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return nodes, nodes[roots]


def _find_components_in_task(edges: pa.Table) -> pa.Table:
    nodes_and_roots = find_local_roots(edges["a"].to_numpy(), edges["b"].to_numpy())
    columns = [pa.array(values, edges["a"].type) for values in nodes_and_roots]
    return pa.table(
        [pa.repeat(edges["graph"][0], len(nodes_and_roots[0])), *columns],
        ["graph", "a", "b"],
    )


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    ordered_df = edges.select(
        "graph", F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return materialise(ordered_df.filter(F.col("a") != F.col("b")).distinct())


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbour_df = edges.groupBy("graph", "a").agg(
        F.least("a", F.min("b")).alias("lowest")
    )
    return lookup_join(edges, min_neighbour_df, ["graph", "a"])


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Alternate the large-star and small-star steps of Kiveris et al. (2014) until convergence."""
    edges = _canonicalise_edges(edges)
    while True:
        symmetric_df = edges.union(edges.select("graph", "b", "a"))
        larger_neighbours_df = _with_min_neighbour(symmetric_df).filter(
            F.col("b") > F.col("a")
        )
        large_star_df = _with_min_neighbour(
            _canonicalise_edges(
                larger_neighbours_df.select("graph", F.col("lowest").alias("a"), "b")
            )
        )
        small_star_df = large_star_df.select(
            "graph", F.explode(F.array("a", "b")).alias("a"), F.col("lowest").alias("b")
        )
        previous_edges = edges
        edges = _canonicalise_edges(small_star_df)
        if (
            edges.subtract(previous_edges)
            .union(previous_edges.subtract(edges))
            .isEmpty()
        ):
            return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Map edges (graph, a, b) to rows of (graph, node, root), where `root` is the smallest node in the component.

    A node missing from the result is its own root. If every graph has at most TASK_EDGES edges, each is processed
    within a single task; otherwise all graphs use star contraction, which takes a logarithmic number of joins.
    """
    edges = materialise(edges.select("graph", "a", "b"))
    if edges.groupBy("graph").count().filter(F.col("count") > TASK_EDGES).isEmpty():
        components_df = edges.groupBy("graph").applyInArrow(
            _find_components_in_task, edges.schema
        )
    else:
        components_df = _contract_to_stars(edges)
    return components_df.toDF("graph", "node", "root")
