"""K-means clustering of embeddings, with exact integer distances computed from bit planes.

Bit b of 64 components is packed into one machine word. The dot product of two vectors is then a weighted sum
of popcounts of the bitwise ANDs of their planes. Vectors are packed once, to a fraction of their original size
when components need only a few bits. Each iteration is one pass over the planes and shuffles only per-task sums.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import flatten_list_column, list_lengths, to_lists
from fitloom.llm.texts import lengths_to_offsets
from fitloom.llm.vectors import (
    QuantisationGrid,
    append_count_column,
    sum_batch_summaries,
    floored_means,
    sum_rows_by_group,
)
from fitloom.runtime import run_concurrently, materialise

WORD_BITS = 64

# Chunk size (vectors x centroids x words), chosen so that the working arrays fit in a core's cache.
_CHUNK_WORDS = 1 << 15


@dataclass(frozen=True)
class BitPlanes:
    """Integer vectors as two's complement bit planes. `words[v, b]` holds bit b of all components of vector v."""

    words: np.ndarray

    @classmethod
    def pack(cls, vectors: np.ndarray) -> "BitPlanes":
        """Pack vectors into the fewest planes that fit every component. The last plane holds the sign bits."""
        depth = (
            int(max(vectors.max(initial=0), ~vectors.min(initial=0))).bit_length() + 1
        )
        padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % WORD_BITS)))
        planes = [
            np.packbits((padded >> bit & 1).astype(np.uint8), axis=1)
            for bit in range(depth)
        ]
        return cls(np.stack(planes, axis=1).view(np.uint64))

    @classmethod
    def read(cls, column: pa.Array, width: int) -> "BitPlanes":
        """Deserialise a column written by `stored`. Vectors packed with fewer planes are sign-extended."""
        words_per_plane = -(-width // WORD_BITS)
        depths = list_lengths(column) // words_per_plane
        plane_indices = lengths_to_offsets(depths)[:-1, None] + np.minimum(
            np.arange(depths.max()), depths[:, None] - 1
        )
        return cls(
            flatten_list_column(column)
            .view(np.uint64)
            .reshape(-1, words_per_plane)[plane_indices]
        )

    def stored(self) -> pa.ListArray:
        """Serialise to an Arrow list column with one row of packed words per vector."""
        n_vectors, depth, words_per_plane = self.words.shape
        return to_lists(
            self.words.reshape(n_vectors, depth * words_per_plane).view(np.int64)
        )

    @property
    def weights(self) -> np.ndarray:
        """The two's complement place value of each plane."""
        powers = 1 << np.arange(self.words.shape[1])
        return np.append(powers[:-1], -powers[-1])

    def unpack(self, width: int) -> np.ndarray:
        """Unpack the planes into a matrix with one row per vector."""
        bits = np.unpackbits(self.words.view(np.uint8), axis=2, count=width)
        return sum(weight * bits[:, plane] for plane, weight in enumerate(self.weights))

    def squared_norms(self) -> np.ndarray:
        """Return the squared L2 norm of each vector."""
        popcounts = np.bitwise_count(self.words[:, :, None] & self.words[:, None]).sum(
            axis=3, dtype=np.int64
        )
        return popcounts @ self.weights @ self.weights

    def dots(self, other: "BitPlanes") -> np.ndarray:
        """Return the pairwise dot products of these vectors with those in `other`."""
        dots = np.zeros((len(self.words), len(other.words)), np.int64)
        combinations = product(
            enumerate(self.weights),
            enumerate(other.weights),
            range(self.words.shape[2]),
        )
        for (plane, weight), (other_plane, other_weight), word in combinations:
            common_bits = (
                self.words[:, plane, word, None] & other.words[:, other_plane, word]
            )
            dots += weight * other_weight * np.bitwise_count(common_bits)
        return dots

    def nearest(self, centroids: "BitPlanes") -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid and squared distance to it. Ties go to the lowest index."""
        clusters, distances = np.zeros((2, len(self.words)), np.int64)
        norms = centroids.squared_norms()
        chunk_size = max(_CHUNK_WORDS // centroids.words[:, 0].size, 1)
        for start in range(0, len(self.words), chunk_size):
            rows = slice(start, start + chunk_size)
            chunk = BitPlanes(self.words[rows])
            distance_matrix = (
                chunk.squared_norms()[:, None] - 2 * chunk.dots(centroids) + norms
            )
            clusters[rows], distances[rows] = distance_matrix.argmin(
                axis=1
            ), distance_matrix.min(axis=1)
        return clusters, distances


@dataclass(frozen=True)
class Centroids:
    """Cluster `centres` on a quantisation grid, indexed by cluster id."""

    grid: QuantisationGrid
    centres: np.ndarray

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return the rows that fit the grid, with their nearest `cluster` and the squared `distance` to it.

        Ties go to the lowest cluster id. The result is empty if there are no centres.
        """
        grid = self.grid
        planes = BitPlanes.pack(self.centres)

        @F.arrow_udf("cluster int, distance long")
        def find_nearest(embeddings: pa.Array) -> pa.Array:
            clusters, distances = BitPlanes.pack(grid.integers(embeddings)).nearest(
                planes
            )
            return pa.StructArray.from_arrays(
                [clusters.astype(np.int32), distances], ["cluster", "distance"]
            )

        assignment = find_nearest("embedding")
        valid_df = grid.fitting(vectors).filter(F.lit(len(self.centres) > 0))
        return valid_df.withColumns(
            {name: assignment[name] for name in ("cluster", "distance")}
        )

    def moved(self, packed_df: DataFrame) -> "Centroids":
        """Update each centre to the floored mean of its assigned `planes` vectors. Empty clusters are unchanged."""
        (count, width), planes = self.centres.shape, BitPlanes.pack(self.centres)

        def summarise(batch: pa.RecordBatch) -> np.ndarray:
            vectors = BitPlanes.read(batch["planes"], width)
            return sum_rows_by_group(
                vectors.nearest(planes)[0],
                append_count_column(vectors.unpack(width)),
                count,
            )

        return Centroids(
            self.grid,
            floored_means(
                sum_batch_summaries(packed_df, summarise, (count, width + 1)),
                self.centres,
            ),
        )


def fit_centroids(
    vectors: DataFrame,
    grid: QuantisationGrid,
    clusters: int = 16,
    rounds: int = 3,
    seed: int = 1,
) -> Centroids:
    """Run Lloyd's algorithm on the (`vec_id`, `embedding`) rows that fit the grid, ignoring all other rows.

    The initial centroids are the vectors with the smallest SHA-256 of `seed:vec_id`, in hash order. Null ids sort
    last. Duplicate rows count once per occurrence and may each initialise a centroid. With fewer vectors than
    `clusters` there is one centroid per vector, so none for an empty table. The result is independent of partitioning.
    """

    @F.arrow_udf("array<long>")
    def pack_planes(embeddings: pa.Array) -> pa.Array:
        return BitPlanes.pack(grid.integers(embeddings)).stored()

    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    initial_centres, packed_df = run_concurrently(
        vectors.sparkSession,
        lambda: grid.first(vectors, sort_key, clusters),
        lambda: materialise(
            grid.fitting(vectors).select(pack_planes("embedding").alias("planes"))
        ),
    )
    centroids = Centroids(grid, initial_centres)
    for _ in range(rounds if len(initial_centres) else 0):
        centroids = centroids.moved(packed_df)
    return centroids
