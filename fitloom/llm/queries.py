"""Corpus operators with their production settings, run over a directory of Parquet tables."""

from collections.abc import Sequence
from hashlib import sha256
from itertools import cycle, islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm import web_archives
from fitloom.llm.centroids import fit_centroids
from fitloom.llm.class_model import fit_and_score
from fitloom.llm.columns import remove_spans_from_bytes, text_or_empty, total, words
from fitloom.llm.decontamination import find_contamination
from fitloom.llm.minhash import CirculantMinHash
from fitloom.llm.mixing import Source, plan_mix
from fitloom.llm.near_dedup import find_near_duplicate_groups
from fitloom.llm.quality import evaluate_quality
from fitloom.llm.simhash import find_simhash_groups
from fitloom.llm.substring_dedup import remove_repeated_words
from fitloom.llm.suffix_dedup import find_repeated_bytes
from fitloom.llm.toxicity import SeverityModel, fit_severity_model
from fitloom.llm.url_filter import UrlRule, classify_urls
from fitloom.llm.vector_codes import fit_codebooks
from fitloom.llm.vectors import QuantisationGrid
from fitloom.operators.joins import lookup_join
from fitloom.runtime import (
    materialise,
    new_folder_path,
    materialise_lookup,
    create_small_dataframe,
)
from fitloom.sources.tables import load_table

URL_RULES = (
    UrlRule("net", "/", allow=False),
    UrlRule("example.net", "/en/", allow=True),
    UrlRule("example.com", "/de/", allow=False),
    UrlRule("org", "/fr/", allow=True),
)


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


def _digest(values: np.ndarray) -> str:
    return sha256(",".join(map(str, values.ravel())).encode()).hexdigest()


def _rotating_weights(sources: Sequence[Source]) -> list[float]:
    return list(islice(cycle((3, 1, 2)), len(sources)))


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the word count, with source weights cycling 3, 1, 2 and at most two copies per document."""
    return plan_mix(docs, _rotating_weights, share=1.5, max_copies=2)


def fit_standard_severity_model(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit a four-grade model from binary `toxic` labels: non-toxic, and toxic with few, several or many markers."""
    return fit_severity_model(
        docs, labels.select("doc_id", F.col("toxic").alias("grade")), refine_at=(8, 16)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that `plan_standard_mix` samples from each document."""
    plan = plan_standard_mix(load_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each text after removing the 50-byte substrings that also occur in an earlier document."""
    spans = F.col("spans")
    return find_repeated_bytes(_load_texts(spark, data_dir), length=50).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total(spans, lambda span: span["end"] - span["start"]).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(remove_spans_from_bytes(text_or_empty(), spans), 256).alias(
            "kept_sha256"
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to its host's trust and distrust scores."""
    # With this damping factor, a single blocked host does not block the rest of a large domain, but many do.
    classified = classify_urls(
        load_table(spark, data_dir, "pages"), URL_RULES, damping=0.5
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text with a class-based bigram model, holding out one seventh of the texts from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    return fit_and_score(
        _load_texts(spark, data_dir).withColumn("held_out", held_out),
        ~F.col("held_out"),
    )[1]


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each text after removing the 20-word sequences that also occur earlier in the corpus."""
    digest = F.sha2(F.array_join(words(text_or_empty()), " "), 256).alias("kept_sha256")
    return remove_repeated_words(_load_texts(spark, data_dir), window=20).select(
        "doc_id", "n_words", "n_removed", digest
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of each text covered by 10-word benchmark windows, and summarise the matching items."""
    return find_contamination(
        _load_texts(spark, data_dir),
        load_table(spark, data_dir, "benchmark"),
        window=10,
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's toxicity flag, probability, expected severity and grade."""
    docs = _load_texts(spark, data_dir)
    scored = fit_standard_severity_model(
        docs, load_table(spark, data_dir, "labels")
    ).score(docs)
    return scored.select(
        "doc_id",
        "toxic",
        (1 - F.col("probabilities")[0]).alias("p_toxic"),
        "severity",
        "grade",
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document- and line-level quality metrics, and flag whether enough text remains to keep the document."""
    doc_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    line_cols = (
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
    )
    return evaluate_quality(_load_texts(spark, data_dir)).select(
        "doc_id", *doc_cols, *line_cols
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to ZIP-packaged web archives in the shared directory, and read their records back."""
    packages = web_archives.write_packages(
        load_table(spark, data_dir, "pages"), new_folder_path(spark, "archives")
    )
    records = web_archives.read_records(web_archives.read_index(packages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 3-word shingle sets have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        _load_texts(spark, data_dir), CirculantMinHash(shingle=3, threshold=0.85)
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over 3-word shingles are within a Hamming distance of 3."""
    groups = find_simhash_groups(_load_texts(spark, data_dir), shingle=3, distance=3)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters after three iterations, with the inertia and a centroid digest."""
    vectors = load_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    centroids = fit_centroids(
        vectors, QuantisationGrid(width=64, scale=64), clusters=16, rounds=3, seed=1
    )
    assigned = materialise(centroids.assign(vectors).drop("embedding"))
    inertias = dict(assigned.groupBy("cluster").sum("distance").collect())
    total_inertia = sum(inertias.values())
    rows = [
        (cluster, inertia, total_inertia, _digest(centroids.centres[cluster]))
        for cluster, inertia in inertias.items()
    ]
    clusters = create_small_dataframe(
        spark,
        rows,
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        *assigned.columns, *clusters.columns[1:]
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 4-byte code and quantisation error, its label's total error, and a codebook digest."""
    vectors = load_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = fit_codebooks(vectors, parts=4, entries=256, rounds=4, scale=1024)
    # Wrap the label in a struct to make the join null-safe.
    encoded = materialise(
        codebooks.encode(vectors).select(
            "vec_id", "code", "error", F.struct("label").alias("label")
        )
    )
    label_errors = materialise_lookup(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    code = F.lower(F.hex("code")).alias("code")
    digest = F.lit(_digest(codebooks.entries)).alias("codebooks_sha256")
    return lookup_join(encoded, label_errors, ["label"]).select(
        "vec_id", code, "error", "label_error", digest
    )
