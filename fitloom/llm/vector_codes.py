"""Product quantisation of embeddings to one byte per subvector (Jegou et al., 2011).

Subvectors are shuffled once into Hilbert curve order and stored as flat blocks. Each training iteration makes one
pass over those blocks and shuffles only per-task partial sums. Encoding sorts each batch locally, so rows keep
their order and their other columns.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.arrays import to_lists, to_matrix
from fitloom.llm.hilbert_blocks import BLOCK_SCHEMA, Blocks, HilbertCurve
from fitloom.llm.texts import Texts
from fitloom.llm.vectors import (
    QuantisationGrid,
    sum_batch_summaries,
    floored_means,
    is_finite,
)
from fitloom.runtime import materialise

MAX_CODEBOOK_ENTRIES = 256


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow binary array holding the raw bytes of each row."""
    fixed_size = pa.Array.from_buffers(
        pa.binary(rows[:1].nbytes), len(rows), [None, pa.py_buffer(rows.tobytes())]
    )
    return fixed_size.cast(pa.binary())


def _split_by_part(batch: pa.RecordBatch) -> list[tuple[int, pa.RecordBatch]]:
    return [
        (part, batch.filter(pc.equal(batch["part"], part)))
        for part in pc.unique(batch["part"]).to_pylist()
    ]


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks. `entries[p, e]` is centroid e for subvector p, in grid coordinates."""

    grid: QuantisationGrid
    entries: np.ndarray

    @property
    def curve(self) -> HilbertCurve:
        """The Hilbert curve over the bounding cube of the centroids."""
        return HilbertCurve(int(self.entries.min()), int(self.entries.max()))

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Return the rows with valid embeddings, adding `code` and `error`. Empty codebooks return no rows.

        The code has one byte per subvector: the index of its nearest centroid, with ties going to the lowest index.
        The error is the squared distance between the vector and its reconstruction, in grid coordinates.
        """

        @F.arrow_udf("code binary, error long")
        def encode_batch(embeddings: pa.Array) -> pa.Array:
            codes, errors = np.zeros((2, len(embeddings), len(self.entries)), np.int64)
            for part, points in enumerate(self._parts(embeddings)):
                order = np.argsort(self.curve.keys(points))
                codes[order, part], errors[order, part] = Blocks.cut(
                    points[order]
                ).nearest(self.entries[part])
            return pa.StructArray.from_arrays(
                [_to_binary_array(codes.astype(np.uint8)), errors.sum(axis=1)],
                ["code", "error"],
            )

        encoded = encode_batch("embedding")
        valid_df = self.grid.fitting(vectors).filter(F.lit(self.entries.size > 0))
        return valid_df.withColumns({name: encoded[name] for name in ("code", "error")})

    def decode(self, codes: DataFrame) -> DataFrame:
        """Add the `embedding` reconstructed from each `code`, using grid cell midpoints. Codes must not be null."""

        @F.arrow_udf("array<double>")
        def decode_batch(column: pa.Array) -> pa.Array:
            parts = np.arange(len(self.entries))
            vectors = self.entries[parts, Texts.of(column).data.reshape(-1, len(parts))]
            return to_lists(
                (vectors.reshape(-1, self.grid.width) + 0.5) / self.grid.scale
            )

        return codes.withColumn("embedding", decode_batch("code"))

    def blocks(self, vectors: DataFrame) -> DataFrame:
        """Pack the subvectors of valid embeddings into Hilbert-ordered blocks, each belonging to a single `part`."""

        def compute_hilbert_keys(batches):
            for batch in filter(len, batches):
                for part, points in enumerate(self._parts(batch["embedding"])):
                    columns = [
                        _to_binary_array(self.curve.keys(points)),
                        batch["salt"],
                        to_lists(points.astype(np.int32)),
                    ]
                    yield pa.record_batch(
                        [np.full(len(batch), part), *columns],
                        ["part", "key", "salt", "point"],
                    )

        def build_blocks(batches):
            for part, rows in (
                group for batch in batches for group in _split_by_part(batch)
            ):
                columns = Blocks.cut(to_matrix(rows["point"]).astype(np.int64)).stored()
                yield pa.record_batch(
                    {"part": np.full(len(columns["lows"]), part), **columns}
                )

        # Salting spreads duplicate vectors across range partitions. The sums are exact, so order does not matter.
        salt = F.hash("vec_id", F.spark_partition_id()).alias("salt")
        salted_df = self.grid.fitting(vectors).select("embedding", salt)
        keyed_df = salted_df.mapInArrow(
            compute_hilbert_keys, "part long, key binary, salt int, point array<int>"
        )
        sorted_df = keyed_df.repartitionByRange(
            "part", "key", "salt"
        ).sortWithinPartitions("part", "key")
        return sorted_df.select("part", "point").mapInArrow(
            build_blocks, f"part long, {BLOCK_SCHEMA}"
        )

    def moved(self, blocks: DataFrame) -> "Codebooks":
        """Return codebooks with each centroid updated to the floored mean of its assigned subvectors, if any."""
        num_parts, num_entries, width = self.entries.shape

        def summarise(batch: pa.RecordBatch) -> np.ndarray:
            totals = np.zeros((num_parts, num_entries, width + 1), np.int64)
            for part, rows in _split_by_part(batch):
                totals[part] = Blocks.read(rows).totals_by_entry(self.entries[part])
            return totals

        totals = sum_batch_summaries(
            blocks, summarise, (num_parts, num_entries, width + 1)
        )
        return replace(self, entries=floored_means(totals, self.entries))

    def _parts(self, embeddings: pa.Array) -> list[np.ndarray]:
        return (
            np.split(self.grid.integers(embeddings), len(self.entries), axis=1)
            if len(embeddings)
            else []
        )


def infer_embedding_width(vectors: DataFrame, parts: int) -> int:
    """Return the most common length of finite embeddings that is divisible by `parts`. Ties go to the shortest."""
    valid_df = vectors.filter(
        is_finite(F.col("embedding")) & (F.size("embedding") % parts == 0)
    )
    return (
        valid_df.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
        or parts
    )


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = MAX_CODEBOOK_ENTRIES,
    rounds: int = 4,
    scale: float = 1024,
) -> Codebooks:
    """Fit one codebook per subvector on all `vec_id` and `embedding` rows, using Lloyd's algorithm in exact integers.

    Rows are skipped if their embedding is null, has a null or non-finite component, or differs in length from
    `infer_embedding_width`. Centroids are initialised from the vectors with the smallest ids, with null ids last.
    Rows are not deduplicated. With fewer vectors than `entries`, each codebook has one centroid per vector, so an
    empty input gives empty codebooks. The result does not depend on partitioning.
    """
    if not 1 <= entries <= MAX_CODEBOOK_ENTRIES:
        raise InputError(
            f"A byte tells from 1 to {MAX_CODEBOOK_ENTRIES} entries apart."
        )
    grid = QuantisationGrid(infer_embedding_width(vectors, parts), scale)
    initial_centroids = grid.first(vectors, F.col("vec_id"), entries)
    codebooks = Codebooks(grid, np.stack(np.split(initial_centroids, parts, axis=1)))
    if len(initial_centroids) and rounds:
        blocks = materialise(codebooks.blocks(vectors))
        for _ in range(rounds):
            codebooks = codebooks.moved(blocks)
    return codebooks
