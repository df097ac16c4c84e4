"""Group near-duplicate documents by SimHash fingerprint (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated before the similarity search,
so a large group of exact duplicates costs the same as a single document.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fitloom.llm.columns import utf8_bytes
from fitloom.llm.pigeonring import find_hamming_links
from fitloom.operators.components import connected_components
from fitloom.operators.joins import Salting
from fitloom.runtime import materialise, spread

HASH_SEED = 42
# Texts are split on whitespace into chunks of about this size to bound memory use during tokenisation.
PIECE_BYTES = 1 << 18

_SPACE = re.compile(rb"\s")


def _iter_chunks(text: bytes) -> Iterator[bytes]:
    start = 0
    while match := _SPACE.search(text, start + PIECE_BYTES):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles of each chunk, including those that start in the previous chunk."""
    words, word_count = [], 0
    for chunk in _iter_chunks(text):
        chunk_words = chunk.lower().split()
        words, word_count = words[
            max(len(words) - width + 1, 0) :
        ] + chunk_words, word_count + len(chunk_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    if 0 < word_count < width:
        yield iter([b" ".join(words)])


def _simhash_bits(text: bytes, width: int) -> np.ndarray:
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _iter_shingles(text, width):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    return 2 * bit_counts > shingle_count


def fingerprint(text: Column, shingle: int = 5) -> Column:
    """Compute the 64-bit SimHash of a binary text column, as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Each shingle is
    `shingle` consecutive words, ASCII-lowercased and joined by spaces; duplicate shingles count every time.
    A text with fewer words forms a single shingle, and a text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        bits = np.array([_simhash_bits(text.as_py(), shingle) for text in texts], bool)
        return pa.array(np.packbits(bits).view("<i8"))

    return fingerprints(text)


def find_simhash_groups(
    docs: DataFrame, shingle: int = 5, distance: int = 3
) -> DataFrame:
    """Group near duplicates, returning only `doc_id`, `fingerprint`, `component_id` and `kept` for each row.

    Documents are linked if the Hamming distance between their fingerprints is at most `distance`; the search has no
    false negatives. `component_id` is the smallest doc_id in the connected component, and rows with that id are kept.
    Null and empty texts both have fingerprint 0 and are linked like any other. Each row is fingerprinted from its own
    text, even if its id is duplicated. Null ids sort last, so a component has a null id only if all its rows do.
    """
    texts = spread(docs.select("doc_id", utf8_bytes().alias("text")), "doc_id")
    hashed_docs = materialise(
        texts.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint"))
    )
    deduped = materialise(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("count")
        )
    )

    edges = find_hamming_links(deduped.select("fingerprint"), distance).withColumn(
        "graph", F.lit(0)
    )
    roots = connected_components(edges).select(
        F.col("node").alias("fingerprint"), "root"
    )
    root = F.coalesce("root", "fingerprint")
    with_roots = materialise(
        deduped.join(roots, "fingerprint", "left").withColumn("root", root)
    )
    component_ids = with_roots.groupBy("root").agg(F.min("first").alias("component_id"))
    components = (
        Salting.of(with_roots, "root")
        .join(with_roots, component_ids)
        .select("fingerprint", "component_id")
    )
    grouped = Salting(deduped.select("fingerprint", "count")).join(
        hashed_docs, components
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return grouped.select(
        "doc_id", "fingerprint", "component_id", is_kept.alias("kept")
    )
