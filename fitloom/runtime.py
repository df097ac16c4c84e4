"""Execution helpers shared by all jobs: checkpointing, size checks and concurrent actions."""

import gc
import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.errors import TooLargeError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 12
# Target number of tasks per core across all concurrent model fits.
TASKS_PER_CORE = 8
PINNED_ROWS = 10_000

_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions may leave it unset."""
    context = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
        if folder is None:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="fitloom-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialise(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to storage that survives executor loss, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialise_lookup(frame: DataFrame) -> DataFrame:
    """Materialise a narrow, usually small lookup table: inline it in the plan if small, otherwise checkpoint it."""
    rows = frame.limit(PINNED_ROWS + 1).toArrow()
    return (
        materialise(frame)
        if len(rows) > PINNED_ROWS
        else frame.sparkSession.createDataFrame(rows, frame.schema)
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a `with` block and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise TooLargeError instead of truncating if there are more than `limit`."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"Found more than {limit:,} {description}.")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it does not start a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def cores(frame: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's cluster."""
    return frame.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the session's shuffle partition count before adaptive coalescing."""
    conf = frame.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def task_count(frame: DataFrame, num_units: int, max_per_task: int) -> int:
    """Return a task count for `num_units` expensive work units that fills the cluster and keeps each task short.

    Adaptive execution sizes partitions by bytes, which is a poor estimate for compute-bound stages.
    """
    return max(min(num_units, cores(frame)), math.ceil(num_units / max_per_task), 1)


def repartition_round_robin(
    frame: DataFrame, unit_col: str, num_units: int, max_per_task: int
) -> DataFrame:
    """Assign work units, numbered from 0, to partitions round-robin. Hash partitioning on few keys causes skew."""
    num_tasks = task_count(frame, num_units, max_per_task)
    if num_units >= 2**31:
        return frame.repartition(num_tasks, unit_col)
    return frame.withColumn(unit_col, frame[unit_col].cast("int")).repartitionById(
        num_tasks, unit_col
    )


def spread(frame: DataFrame, key: str) -> DataFrame:
    """Repartition a batch scan by `key` ahead of expensive work, but only if it has fewer partitions than cores."""
    if frame.isStreaming or frame.rdd.getNumPartitions() >= cores(frame):
        return frame
    return frame.repartition(cores(frame), key)


def max_concurrent_fits(frame: DataFrame, num_partitions: int) -> int:
    """Return how many model fits may run concurrently. Each caches its input, so large fits run two at a time."""
    return min(
        max(TASKS_PER_CORE * cores(frame) // num_partitions, 2), CONCURRENT_ACTIONS
    )


@cache
def configure_worker_for_short_tasks() -> None:
    """Tune the Python worker for thousands of millisecond-scale tasks. Call this from inside a task."""
    # Otherwise the garbage collector scans all loaded modules after every task.
    gc.collect()
    gc.freeze()
    # Freeing a block this large raises glibc's mmap threshold, so smaller arrays reuse memory instead of remapping it.
    bytes(30 << 20)


@contextmanager
def background_executor(
    spark: SparkSession, at_once: int
) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits an action and its arguments to a thread pool. Cancel queued actions on exit."""
    with ThreadPoolExecutor(at_once) as pool:
        try:
            # Each call gets its own copy of the caller's job group and other local properties.
            yield lambda action, *args: pool.submit(
                inheritable_thread_target(spark)(action), *args
            )
        finally:
            pool.shutdown(cancel_futures=True)


def concurrent_map(
    spark: SparkSession,
    action: Callable,
    items: Iterable,
    at_once: int = CONCURRENT_ACTIONS,
) -> list:
    """Apply a function that triggers Spark jobs to the items concurrently and return the results in input order."""
    with background_executor(spark, at_once) as submit:
        futures = [submit(action, item) for item in items]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    return concurrent_map(spark, lambda action: action(), actions)
