"""Synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.randomness import SEED, uniform
from fitloom.operators.hashed_neighbours import lsh_nearest_neighbours
from fitloom.operators.joins import lookup_join
from fitloom.operators.neighbours import nearest_neighbours
from fitloom.operators.ranking import with_random_rank
from fitloom.runtime import run_concurrently, materialise, task_count

SMOTE_NEIGHBOURS = 5
ROWS_PER_TASK = 1_000_000


def minority_deficit(class_counts: Mapping[int, int]) -> tuple[int, int]:
    """Return the minority label (0 or 1) and the number of synthetic rows needed to balance the classes.

    The number is zero if there are fewer than two minority rows to interpolate between.
    """
    label = int(class_counts.get(1, 0) <= class_counts.get(0, 0))
    minority_count = class_counts.get(label, 0)
    return label, (
        class_counts.get(1 - label, 0) - minority_count if minority_count >= 2 else 0
    )


def generate_smote_rows(
    minority: DataFrame,
    count: int,
    num_neighbours: int = SMOTE_NEIGHBOURS,
    seed: int = SEED,
    approximate: bool = False,
) -> DataFrame:
    """Generate `count` points, each interpolated by a random `step` from a minority row toward one of its neighbours.

    Minority rows have a `key` and a `point`. The result has synthetic_no (starting at 1), source, neighbour,
    step and point. Exact search is expensive with many similarly scaled features; `approximate` uses LSH instead.
    """
    points = materialise(minority.select("key", "point"))
    neighbour_pairs, sources, minority_count = run_concurrently(
        points.sparkSession,
        lambda: (lsh_nearest_neighbours if approximate else nearest_neighbours)(
            points, num_neighbours
        ),
        lambda: with_random_rank(points, [], "key", "source_no", seed),
        points.count,
    )
    endpoints = points.toDF("neighbour", "end")
    segments = materialise(
        lookup_join(neighbour_pairs.join(sources, "key"), endpoints, ["neighbour"])
    )

    def draw_uniform(salt: str) -> Column:
        return uniform(seed, F.lit(salt), "synthetic_no")

    synthetic_ids = points.sparkSession.range(
        1, count + 1, numPartitions=task_count(points, count, ROWS_PER_TASK)
    )
    draws = synthetic_ids.toDF("synthetic_no").withColumns(
        {
            "source_no": F.floor(draw_uniform("source") * minority_count) + 1,
            "rank": F.floor(
                draw_uniform("rank") * min(num_neighbours, minority_count - 1)
            ).cast("int")
            + 1,
            "step": draw_uniform("step"),
        }
    )
    interpolated = F.zip_with(
        "point", "end", lambda start, end: start + F.col("step") * (end - start)
    )
    return lookup_join(draws, segments, ["source_no", "rank"]).select(
        "synthetic_no",
        F.col("key").alias("source"),
        "neighbour",
        "step",
        interpolated.alias("point"),
    )
