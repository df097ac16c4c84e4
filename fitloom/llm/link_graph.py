"""TrustRank and Anti-TrustRank over a host link graph (Gyöngyi et al. 2004; Krishnan and Raj 2006).

Trust is personalised PageRank from trusted seeds, since good hosts mostly link to good hosts. Distrust is the same
random walk from blocked seeds over reversed edges, so a host is penalised for its outlinks, not its inlinks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.operators.cleaning import union_all
from fitloom.operators.joins import Salting
from fitloom.runtime import cached, materialise, get_shuffle_partitions

KINDS = ("trust", "distrust")
PART = ["kind", "host", "part"]
PART_EDGES = 250_000
# Every task leaves files behind on each iteration. Up to this many edges and seeds, run in one task with no shuffle.
TASK_ROWS = 200_000


def _sum_by_kind(state: DataFrame, column: str) -> dict[str, float]:
    return dict(state.groupBy("kind").sum(column).collect())


def _salt_bucket_count() -> Column:
    return F.ceil(F.col("count") / PART_EDGES)


def _partition_edges(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Partition and sort the edges by the join key of each iteration, salting high-degree hosts to avoid skew."""
    salted_edges = (
        Salting(degrees)
        .join(edges, degrees)
        .withColumn("part", F.pmod(F.xxhash64("next"), _salt_bucket_count()))
    )
    return (
        salted_edges.select(*PART, "next")
        .repartition(get_shuffle_partitions(edges), *PART)
        .sortWithinPartitions(*PART)
    )


def _coalesce_if_small(rows: DataFrame, small: bool) -> DataFrame:
    return rows.coalesce(1) if small else rows


def _advance(
    state: DataFrame,
    laid_out: DataFrame,
    degrees: DataFrame,
    damping: float,
    small: bool,
) -> DataFrame:
    """Run one iteration and return the residual `mass` and cumulative `visits`. The edges are not reshuffled."""
    if small:
        laid_out = F.broadcast(laid_out)
        degrees = F.broadcast(degrees)
    mass_per_edge = (damping * F.col("mass") / F.col("count")).alias("mass")
    salt = F.explode(F.sequence(F.lit(0), _salt_bucket_count() - 1)).alias("part")
    outgoing = (
        state.filter("mass > 0")
        .join(degrees, ["kind", "host"])
        .select("kind", "host", salt, mass_per_edge)
    )
    incoming = laid_out.join(outgoing, PART).select("kind", "next", "mass", "mass")
    combined = _coalesce_if_small(
        state.withColumn("mass", F.lit(0.0)).union(incoming), small
    )
    return _coalesce_if_small(
        materialise(
            combined.groupBy("kind", "host").sum("mass", "visits").toDF(*state.columns)
        ),
        small,
    )


def propagate_trust(
    edges: DataFrame,
    trusted: DataFrame,
    blocked: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return `host`, `trust` and `distrust` for every host reached by either walk over `source` -> `target` edges.

    The seed tables have a `host` column. Each score sums to its number of seeds, so 1 is the mass of one seed
    regardless of graph size. A walk restarts at the seeds with probability 1 - `damping`, and always at dangling
    nodes. Iteration continues until every score is within `tolerance` of its limit, regardless of the seed count.
    Edges and seeds are deduplicated; null hosts and self-loops are ignored.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise InputError(
            "Damping must be at least 0 and below 1, and the tolerance positive."
        )
    links = edges.select("source", "target").filter("source != target").distinct()
    directions = [
        (F.lit(KINDS[0]), "source", "target"),
        (F.lit(KINDS[1]), "target", "source"),
    ]
    walk_edges = materialise(
        union_all(
            [
                links.select(*direction).toDF("kind", "host", "next")
                for direction in directions
            ]
        )
    )

    seeds = [
        hosts.select(F.lit(kind).alias("kind"), "host")
        for kind, hosts in zip(KINDS, (trusted, blocked))
    ]
    state = materialise(
        union_all(seeds)
        .dropna()
        .distinct()
        .withColumns({"mass": F.lit(1.0), "visits": F.lit(1.0)})
    )
    seed_counts = residual_mass = _sum_by_kind(state, "mass")
    small = walk_edges.count() + sum(seed_counts.values()) <= TASK_ROWS
    walk_edges, state = _coalesce_if_small(walk_edges, small), _coalesce_if_small(
        state, small
    )
    degrees = materialise(walk_edges.groupBy("kind", "host").count())
    partitioned_edges = _partition_edges(walk_edges, degrees)
    with cached(
        partitioned_edges.repartition(1) if small else partitioned_edges
    ) as cached_edges:
        # Populate the cache first: the planner only knows its partitioning once it is materialised.
        cached_edges.count()
        # This geometric series bounds the mass that all remaining iterations add, and so the change in any score.
        while any(
            mass * damping / (1 - damping) > tolerance
            for mass in residual_mass.values()
        ):
            state = _advance(state, cached_edges, degrees, damping, small)
            residual_mass = _sum_by_kind(state, "mass")

    # Restarts only repeat the same walk, so they reduce to one normalisation factor per kind.
    scale_factors = {
        kind: seed_counts[kind] / mass
        for kind, mass in _sum_by_kind(state, "visits").items()
    }
    visit_sums = {
        kind: F.sum(F.when(F.col("kind") == kind, F.col("visits")).otherwise(0.0))
        for kind in KINDS
    }
    return state.groupBy("host").agg(
        *(
            (visit_sums[kind] * scale_factors.get(kind, 0.0)).alias(kind)
            for kind in KINDS
        )
    )
