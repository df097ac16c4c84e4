"""Input to the clustering operators: deduplicated points weighted by row count."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.operators.joins import lookup_join
from fitloom.runtime import materialise, task_count

MIN_TASK_POINTS = 2048
MAX_TASK_POINTS = 1_000_000


@dataclass(frozen=True)
class Points:
    """Deduplicated points. `rows` has `point`, `weight` and `first_key`, the smallest key at that point.

    Deduplicating first means that many rows at the same point cost no more to process than one.
    """

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def of(cls, df: DataFrame, *group_cols: str) -> "Points":
        """Deduplicate rows by their `point` array and any `group_cols`. Each input row has a unique `key`."""
        deduplicated = df.groupBy("point", *group_cols).agg(
            F.count("*").alias("weight"), F.min("key").alias("first_key")
        )
        rows = materialise(deduplicated)
        count, width = rows.agg(F.count("*"), F.max(F.size("point"))).first()
        num_tasks = task_count(
            rows, math.ceil(count / MIN_TASK_POINTS), MAX_TASK_POINTS // MIN_TASK_POINTS
        )
        if rows.rdd.getNumPartitions() < num_tasks:
            rows = materialise(rows.repartition(num_tasks, "first_key"))
        return cls(rows, count, width or 0)

    def labelled(self, labels: Column) -> "Points":
        """Return the points with a `labels` array holding one cluster label per clustering."""
        return Points(
            materialise(self.rows.withColumn("labels", labels)), self.count, self.width
        )


def join_point_labels(df: DataFrame, labelled_points: DataFrame) -> DataFrame:
    """Join the columns of `labelled_points` to each row on `point`."""
    return lookup_join(df, materialise(labelled_points), ["point"])
