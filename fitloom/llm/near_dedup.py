"""Group near-duplicate documents using circulant MinHash, LSH banding and exact Jaccard verification.

The result is the same as verifying every pair in every bucket, without generating all those pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each bucket becomes a star graph around its most central member, and the star's edges are verified.
3. If a star's leaves still span several components, a leaf remains a candidate only if enough of its shingles
   occur in other components. This prunes documents that only share a passage or are too heavily edited.
4. Candidates outside a star's largest component are compared with its other candidates in bounded-size blocks.
"""

import math
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.arrays import flatten_list_column, list_lengths
from fitloom.functions.roles import quoted_col
from fitloom.llm.columns import utf8_bytes
from fitloom.llm.minhash import CirculantMinHash
from fitloom.operators.components import connected_components, find_local_roots
from fitloom.operators.joins import Salting
from fitloom.runtime import materialise, get_shuffle_partitions

# The block size shrinks from BLOCK_DOCUMENTS toward SMALL_BLOCK_DOCUMENTS to avoid idle partitions.
BLOCK_DOCUMENTS = 1_024
SMALL_BLOCK_DOCUMENTS = 32
BLOCK_SHINGLES = 1 << 20
MATRIX_COLUMNS = 4_096
ROW = ["unnamed", "id", "text_hash"]

# Tests whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes.
SimilarityPredicate = Callable[
    [Column | np.ndarray, Column | np.ndarray], Column | np.ndarray
]


def _find_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edge list with the `root` of its connected component."""
    return materialise(
        connected_components(edges.withColumn("graph", F.lit(0))).drop("graph")
    )


def _build_stars(nodes: DataFrame) -> DataFrame:
    """Return (`centre`, `node`) edges such that any two nodes sharing a bucket belong to a common star."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_counts = materialise(members.groupBy("bucket").count().filter("count > 1"))
    salting = Salting(bucket_counts)
    # The node with the largest buckets is the most central in its group, so the most likely to match all the others.
    centrality = F.sum("count").over(Window.partitionBy("node"))
    scored = materialise(
        salting.join(members, bucket_counts).select(
            "bucket", "node", centrality.alias("centrality")
        )
    )
    centres = scored.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("centre")
    )
    stars = salting.join(scored, materialise(centres))
    return materialise(
        stars.filter("centre != node").select("centre", "node").distinct()
    )


def _link_centres_to_leaves(
    stars: DataFrame, shingle_sets: DataFrame, is_similar: SimilarityPredicate
) -> DataFrame:
    pairs = Salting.of(stars, "centre").join(
        stars.join(shingle_sets, "node"), shingle_sets.toDF("centre", "theirs")
    )
    intersection_size = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    pairs = pairs.filter(
        is_similar(
            intersection_size, F.size("shingles").cast("long") + F.size("theirs")
        )
    )
    return pairs.select(F.col("centre").alias("a"), F.col("node").alias("b"))


def _filter_multi_root_stars(leaves: DataFrame) -> DataFrame:
    """Keep the leaves of stars whose leaves span more than one component."""
    stars = (
        leaves.groupBy("centre")
        .agg((F.min("root") < F.max("root")).alias("divided"))
        .filter("divided")
    )
    return materialise(
        Salting.of(leaves, "centre").join(leaves, materialise(stars), "left_semi")
    )


def _find_unresolved_leaves(
    stars: DataFrame,
    roots: DataFrame,
    shingle_sets: DataFrame,
    is_similar: SimilarityPredicate,
) -> DataFrame:
    """Return `centre`, `node`, `root` and `size` for leaves that could still match a leaf in another component."""
    leaves = _filter_multi_root_stars(
        materialise(
            stars.join(roots, "node", "left").withColumn(
                "root", F.coalesce("root", "node")
            )
        )
    )
    nodes = leaves.select("node", "root").distinct().join(shingle_sets, "node")
    exploded = nodes.select(
        "node",
        "root",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_stats = exploded.groupBy("shingle").agg(
        F.count("*").alias("count"), (F.min("root") < F.max("root")).alias("shared")
    )
    shared_shingles = materialise(shingle_stats.filter("shared").drop("shared"))
    shared_counts = (
        Salting(shared_shingles)
        .join(exploded, shared_shingles, "left_semi")
        .groupBy("node", "size")
        .count()
    )
    # Similarity upper bound: the other set contains all of this leaf's shared shingles and is the smallest in the star.
    count, size = F.col("count"), F.col("size")
    candidates = materialise(
        leaves.join(shared_counts.filter(is_similar(count, size + count)), "node")
    )
    star_stats = materialise(
        candidates.groupBy("centre").agg(
            F.count("*").alias("count"), F.min(size).alias("smallest")
        )
    )
    with_min_size = Salting(star_stats.drop("smallest")).join(
        candidates, star_stats.drop("count")
    )
    unresolved = with_min_size.filter(
        is_similar(count, size + F.greatest(count, "smallest"))
    )
    return materialise(unresolved.select("centre", "node", "root", "size"))


def _intersection_sizes(
    shingle_sets: pa.ChunkedArray, is_query: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the query sets (rows) and the remaining sets (columns)."""
    set_ids = np.repeat(np.arange(len(is_query)), list_lengths(shingle_sets))
    _, shingle_ids = np.unique(flatten_list_column(shingle_sets), return_inverse=True)
    on_both_sides = (np.bincount(shingle_ids, is_query[set_ids]) > 0) & (
        np.bincount(shingle_ids, ~is_query[set_ids]) > 0
    )
    set_ids = set_ids[on_both_sides[shingle_ids]]
    columns = (np.cumsum(on_both_sides) - 1)[shingle_ids[on_both_sides[shingle_ids]]]
    intersections = np.zeros((is_query.sum(), (~is_query).sum()), np.int64)
    for start in range(0, on_both_sides.sum(), MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + MATRIX_COLUMNS)
        matrix = np.zeros(
            (len(is_query), columns[in_chunk].max() - start + 1), np.float32
        )
        matrix[set_ids[in_chunk], columns[in_chunk] - start] = 1
        intersections += (matrix[is_query] @ matrix[~is_query].T).astype(np.int64)
    return intersections


def _choose_block_size(n_leaves: float, n_pairs: float, n_partitions: int) -> int:
    """Choose a block size so that each tile holds about one partition's share of the leaves or of the pairs."""
    balanced_size = math.ceil(
        max(n_leaves / (2 * n_partitions), math.sqrt(n_pairs / n_partitions))
    )
    return min(max(balanced_size, SMALL_BLOCK_DOCUMENTS), BLOCK_DOCUMENTS)


def _assign_tiles(leaves: DataFrame) -> DataFrame:
    """Assign each star's leaves to tiles, each pairing one query block (`asks`) with one block of all its leaves."""
    components = leaves.groupBy("centre", "root").agg(
        F.count("*").alias("count"), F.sum("size").alias("size")
    )
    stars = components.groupBy("centre").agg(
        F.max(F.struct("count", "size", "root")), F.sum("count"), F.sum("size")
    )
    largest = F.col("main")
    count = F.col("count")
    size = F.col("size")
    stars = materialise(
        stars.toDF("centre", "main", "count", "size").filter(count > largest["count"])
    )
    workload = stars.agg(
        F.sum(count), F.sum(count.cast("double") * (count - largest["count"]))
    ).first()
    block_size = _choose_block_size(
        *(total or 0 for total in workload), get_shuffle_partitions(leaves)
    )

    def count_blocks(n_docs: Column, n_shingles: Column) -> Column:
        return F.ceil(
            F.greatest(
                n_docs / block_size, F.least(n_shingles / BLOCK_SHINGLES, n_docs)
            )
        )

    block_counts = stars.select(
        "centre",
        largest["root"].alias("main"),
        count_blocks(count - largest["count"], size - largest["size"]).alias("asking"),
        count_blocks(count, size).alias("asked"),
    )
    joined = Salting.of(leaves, "centre").join(leaves, block_counts)

    def replicate_to_tiles(
        rows: DataFrame, hash_col: str, explode_col: str
    ) -> DataFrame:
        rows = rows.withColumn(
            hash_col, F.pmod(F.xxhash64("node"), hash_col)
        ).withColumn("asks", F.lit(hash_col == "asking"))
        return rows.withColumn(
            explode_col, F.explode(F.sequence(F.lit(0), F.col(explode_col) - 1))
        ).drop("main", "size")

    return replicate_to_tiles(
        joined.filter("root != main"), "asking", "asked"
    ).unionByName(replicate_to_tiles(joined, "asked", "asking"))


def _link_similar_leaves(
    leaves: DataFrame, shingle_sets: DataFrame, is_similar: SimilarityPredicate
) -> DataFrame:
    """Return edges between roots that connect all components with a similar pair of leaves in the same star."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        is_query = tile["asks"].to_numpy()
        roots = tile["root"].to_numpy()
        sizes = list_lengths(tile["shingles"])
        size_sums = sizes[is_query, None].astype(np.int64) + sizes[~is_query]
        query_idx, match_idx = np.nonzero(
            is_similar(_intersection_sizes(tile["shingles"], is_query), size_sums)
        )
        nodes, local_roots = find_local_roots(
            roots[is_query][query_idx], roots[~is_query][match_idx]
        )
        return pa.table(
            {"a": nodes[nodes != local_roots], "b": local_roots[nodes != local_roots]}
        )

    return (
        _assign_tiles(leaves)
        .join(shingle_sets, "node")
        .groupBy("centre", "asking", "asked")
        .applyInArrow(find_tile_edges, "a long, b long")
    )


def _find_component_roots(
    stars: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return `node` and component `root` for every node that matches at least one other node."""
    numerator, denominator = (
        Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
    )

    def is_similar(intersection_size, size_sum):
        return intersection_size * (numerator + denominator) >= size_sum * numerator

    roots = _find_components(_link_centres_to_leaves(stars, shingle_sets, is_similar))
    edges = _link_similar_leaves(
        _find_unresolved_leaves(stars, roots, shingle_sets, is_similar),
        shingle_sets,
        is_similar,
    )
    return _find_components(edges.union(roots))


def _row_identity_columns() -> list[Column]:
    """Return the composite key columns that identify a row even when ids are duplicated or null."""
    key_columns = (
        F.isnull("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
        F.xxhash64("text"),
    )
    return [column.alias(name) for column, name in zip(key_columns, ROW)]


def _assign_duplicate_groups(docs: DataFrame, minhash: CirculantMinHash) -> DataFrame:
    sketches = docs.select(
        "doc_id", *_row_identity_columns(), minhash.sketch(utf8_bytes()).alias("sketch")
    )
    sketches = materialise(
        sketches.select(
            "doc_id", *ROW, "sketch.*", F.monotonically_increasing_id().alias("node")
        )
    )
    non_empty = sketches.filter("n_shingles > 0")
    row_key = F.struct(*ROW)

    distinct_sets = non_empty.groupBy("digest").agg(
        F.min("node").alias("node"), F.min(row_key).alias("first"), F.count("*")
    )
    distinct_sets = materialise(distinct_sets.toDF("digest", "node", "first", "count"))
    stars = _build_stars(non_empty.join(distinct_sets, "node", "left_semi"))
    candidates = distinct_sets.join(
        stars.select(F.explode(F.array("centre", "node")).alias("node")).distinct(),
        "node",
    )
    texts = docs.select(*_row_identity_columns(), utf8_bytes().alias("text")).join(
        candidates.select("first.*", "node"), ROW
    )
    shingle_sets = materialise(
        _drop_exact_duplicates(texts).select(
            "node", minhash.shingles(F.col("text")).alias("shingles")
        )
    )

    with_roots = distinct_sets.join(
        _find_component_roots(stars, shingle_sets, minhash.threshold), "node", "left"
    )
    with_roots = materialise(
        with_roots.select("digest", "first", F.coalesce("root", "node").alias("root"))
    )
    canonical_keys = materialise(
        with_roots.groupBy("root").agg(F.min("first").alias("keeper"))
    )
    canonical_keys = (
        Salting.of(with_roots, "root")
        .join(with_roots, canonical_keys)
        .select("digest", "keeper")
    )
    grouped = Salting(distinct_sets.select("digest", "count")).join(
        non_empty, canonical_keys
    )
    grouped = grouped.unionByName(
        sketches.filter("n_shingles = 0").withColumn("keeper", row_key)
    )
    component_id = F.when(~F.col("keeper.unnamed"), F.col("keeper.id")).alias(
        "component_id"
    )
    return grouped.select(
        "doc_id",
        "n_shingles",
        component_id,
        (row_key == F.col("keeper")).alias("kept"),
        *ROW,
    )


def _drop_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows by id and text hash."""
    row_number = F.row_number().over(Window.partitionBy(*ROW).orderBy(*ROW))
    return rows.withColumn("place", row_number).filter("place = 1").drop("place")


def find_near_duplicate_groups(
    docs: DataFrame, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Return only `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Two documents match if the Jaccard similarity of their full shingle sets meets the threshold. `component_id` is
    the smallest doc_id in the connected component, and the document with that id is kept. A text without words
    matches nothing. Rows that share an id are each compared using their own text. Null ids sort last, and ties
    between equal ids are broken by a hash of the text.
    """
    return _assign_duplicate_groups(docs, minhash).drop(*ROW)


def drop_near_duplicates(
    docs: DataFrame, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Return the kept row of each group from `find_near_duplicate_groups`, unchanged and without exact duplicates."""
    kept = _assign_duplicate_groups(docs, minhash).filter("kept")
    keyed_docs = docs.select(
        *_row_identity_columns(),
        F.struct(*map(quoted_col, docs.columns)).alias("document"),
    )
    return _drop_exact_duplicates(keyed_docs.join(kept, ROW, "left_semi")).select(
        "document.*"
    )
