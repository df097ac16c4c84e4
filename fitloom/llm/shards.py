"""Shuffle word- or byte-level records of a corpus without the overhead of one Spark row per record.

Documents are partitioned into shards of a few megabytes. A task maps each shard to fixed-width records
and assigns each record to a group. All of a task's records for one group are packed into a single row, with
one binary column per field. Spark groups those rows, then cogroups the results with the original documents.
"""

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.functions.roles import quoted_col
from fitloom.llm.columns import utf8_bytes
from fitloom.llm.texts import Texts, run_start_mask
from fitloom.runtime import materialise, get_shuffle_partitions

SHARD_BYTES = 8 << 20
ROW_BYTES = 100
MOST_TASKS = 100_000
LAST_ID = 2**63 - 1

Records = dict[str, np.ndarray]


def select(records: Records, rows: np.ndarray | slice) -> Records:
    """Select the given rows from every field."""
    return {name: values[rows] for name, values in records.items()}


def concat_records(parts: Iterable[Records]) -> Records:
    """Concatenate one or more record batches."""
    parts = list(parts)
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def group_round_robin(rows: DataFrame, group_col: str, count: int) -> GroupedData:
    """Group rows by an id below `count`, assigning groups to partitions round-robin to avoid hash partitioning skew."""
    return rows.repartitionById(min(count, MOST_TASKS), group_col).groupBy(group_col)


@dataclass(frozen=True)
class RecordLayout:
    """The NumPy dtype of each record field. Records passed to `pack` must also have a `group` field."""

    fields: Mapping[str, str]

    @property
    def schema(self) -> str:
        """The Spark schema of packed rows."""
        return ", ".join(
            ["group int", "origin int", *(f"{name} binary" for name in self.fields)]
        )

    def pack(self, records: Records, origin: int = 0) -> pa.Table:
        """Pack records into one row per group, preserving their order within each group."""
        order = np.argsort(records["group"], kind="stable")
        groups = records["group"][order].astype(np.int32)
        bounds = np.append(np.flatnonzero(run_start_mask(groups)), len(groups))
        columns = {
            "group": groups[bounds[:-1]],
            "origin": np.full(len(bounds) - 1, origin, np.int32),
        }
        for name, dtype in self.fields.items():
            values = records[name][order].astype(dtype, copy=False)
            offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
            buffers = [None, offsets, pa.py_buffer(values.view(np.uint8))]
            columns[name] = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
        return pa.table(columns)

    def unpack(self, rows: pa.Table | pa.RecordBatch) -> Records:
        """Unpack rows into records, tagging each record with the `origin` of its row."""
        records = {}
        for name, dtype in self.fields.items():
            column = Texts.of(rows[name])
            records[name] = column.data.view(dtype)
            record_counts = np.diff(column.offsets) // np.dtype(dtype).itemsize
        return records | {
            "origin": np.repeat(np.asarray(rows["origin"], np.int64), record_counts)
        }


@dataclass(frozen=True)
class Packed:
    """A DataFrame of packed rows, with its record layout and number of groups."""

    rows: DataFrame
    layout: RecordLayout
    groups: int

    def grouped(self) -> GroupedData:
        """Group the rows by their `group` column."""
        return group_round_robin(self.rows, "group", self.groups)

    def per_group(
        self, func: Callable[[Records], Records], layout: RecordLayout
    ) -> "Packed":
        """Apply `func` to each group's records and pack its output."""
        input_layout = self.layout

        def apply(key, rows):
            return layout.pack(func(input_layout.unpack(rows)), key[0].as_py())

        return Packed(
            self.grouped().applyInArrow(apply, layout.schema), layout, self.groups
        )


@dataclass(frozen=True)
class Shard:
    """A subset of the documents, sorted by id with nulls last. The order is the same in every pass."""

    number: int
    ids: np.ndarray
    texts: Texts


def _load_shard(key: tuple, rows: pa.Table) -> tuple[pa.Table, Shard]:
    rows = rows.sort_by([("id", "ascending"), ("bytes", "ascending")])
    texts = Texts.of(rows["bytes"].fill_null(b""))
    return rows, Shard(key[0].as_py(), rows["id"].to_numpy(), texts)


class ShardedCorpus:
    """Documents partitioned into shards based on the measured corpus size. All passes reuse a single shuffle.

    The shard key is a hash of both id and text, so neither duplicate texts nor duplicate ids cause skew.
    If the duplicates of one (id, text) pair would fill a shard, only row position can distinguish them. Rows are
    then sharded by position and materialised, since a retried task might read them in a different order.
    Results do not depend on the sharding.
    """

    def __init__(self, docs: DataFrame):
        doc_id = F.col("doc_id").cast("long")
        content_hash = F.xxhash64(doc_id, "text")
        size, max_duplicate_bytes = _measure_corpus_bytes(docs, content_hash)
        is_skewed = max_duplicate_bytes > SHARD_BYTES
        shard_key = (
            F.xxhash64(F.monotonically_increasing_id()) if is_skewed else content_hash
        )
        self.count = _shard_count_for_size(docs, size)
        self.columns = docs.columns
        other_cols = [quoted_col(name) for name in docs.columns if name != "text"]
        rows = docs.select(
            F.pmod(shard_key, F.lit(self.count)).cast("int").alias("shard"),
            F.coalesce(doc_id, F.lit(LAST_ID)).alias("id"),
            F.col("text").cast("binary").alias("bytes"),
            F.struct(*other_cols).alias("others"),
        )
        self.rows = materialise(rows) if is_skewed else rows

    def scan(self, func: Callable[[Shard], Records], layout: RecordLayout) -> Packed:
        """Apply `func` to each shard and pack the records it returns."""

        def apply(key, rows):
            _, shard = _load_shard(key, rows)
            return layout.pack(func(shard), shard.number)

        return Packed(
            self._grouped().applyInArrow(apply, layout.schema), layout, self.count
        )

    def rescan(
        self,
        results: Packed,
        func: Callable[[Shard, Records], Records],
        layout: RecordLayout,
    ) -> Packed:
        """Apply `func` to each shard and the `results` whose group is that shard, and pack its output."""
        return self.rescan_in_lots(
            results, lambda shard, shard_results: [func(shard, shard_results)], layout
        )

    def rescan_in_lots(
        self,
        results: Packed,
        func: Callable[[Shard, Records], Iterable[Records]],
        layout: RecordLayout,
    ) -> Packed:
        """Like `rescan`, but `func` yields one or more record batches; each is packed before the next is produced."""
        input_layout = results.layout

        def apply(key, rows, result_rows):
            _, shard = _load_shard(key, rows)
            return pa.concat_tables(
                layout.pack(batch, shard.number)
                for batch in func(shard, input_layout.unpack(result_rows))
            )

        return Packed(
            self._beside(results).applyInArrow(apply, layout.schema), layout, self.count
        )

    def annotate(
        self, results: Packed, func: Callable[[Shard, Records], list], schema: str
    ) -> DataFrame:
        """Return the documents with the columns that `func` computes from each shard and its `results`."""
        input_layout = results.layout
        added_schema = StructType.fromDDL(schema)
        fields = list(to_arrow_schema(added_schema))

        def apply(key, rows, result_rows):
            rows, shard = _load_shard(key, rows)
            columns = func(shard, input_layout.unpack(result_rows))
            annotations = pa.StructArray.from_arrays(
                [pa.array(column) for column in columns], fields=fields
            )
            return rows.select(["bytes", "others"]).append_column("found", annotations)

        passthrough_schema = self.rows.select("bytes", "others").schema
        annotated = self._beside(results).applyInArrow(
            apply, passthrough_schema.add("found", added_schema)
        )
        columns = {
            name: F.col("others")[name]
            for name in self.columns
            if name.lower() not in added_schema.names
        }
        columns["text"] = F.col("bytes").cast("string")
        columns |= {name: F.col("found")[name] for name in added_schema.names}
        return annotated.select(
            *(column.alias(name) for name, column in columns.items())
        )

    def _grouped(self) -> GroupedData:
        return group_round_robin(self.rows, "shard", self.count)

    def _beside(self, results: Packed):
        return self._grouped().cogroup(results.grouped())


def _row_bytes() -> Column:
    return F.length(utf8_bytes()).cast("long") + ROW_BYTES


def _measure_corpus_bytes(docs: DataFrame, content_hash: Column) -> tuple[int, int]:
    """Return the total bytes of all rows and the maximum bytes added by the duplicates of any one content hash."""
    sizes_by_hash = docs.groupBy(content_hash).agg(
        F.sum(_row_bytes()).alias("all"), F.max(_row_bytes()).alias("one")
    )
    size, max_duplicate_bytes = sizes_by_hash.agg(
        F.sum("all"), F.max(F.col("all") - F.col("one"))
    ).first()
    return size or 0, max_duplicate_bytes or 0


def _shard_count_for_size(docs: DataFrame, size: int) -> int:
    return max(get_shuffle_partitions(docs), math.ceil(size / SHARD_BYTES))


def estimate_shard_count(docs: DataFrame) -> int:
    """Estimate the number of shards needed for each to cover at most about SHARD_BYTES of text."""
    return _shard_count_for_size(docs, docs.agg(F.sum(_row_bytes())).first()[0] or 0)
