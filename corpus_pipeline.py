"""Pipeline that turns raw documents into a training data mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT [STAGES_FOLDER]

Each stage takes the Spark session, the previous stage's output and the tables directory. Every stage preserves its
input columns, regardless of their names; the last one adds or replaces `size` and `copy`. Empty input produces empty
output, and texts are never truncated. Null and empty texts pass the filters but are excluded from the mix.
Duplicate rows are removed during near-deduplication. Ties are broken by the smaller id, with null ids last.
"""

import sys
from contextlib import suppress
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.roles import quoted_col
from fitloom.llm.decontamination import drop_contaminated
from fitloom.llm.minhash import CirculantMinHash
from fitloom.llm.mixing import expand_copies
from fitloom.llm.near_dedup import drop_near_duplicates
from fitloom.llm.queries import plan_standard_mix, fit_standard_severity_model
from fitloom.llm.substring_dedup import remove_repeated_words
from fitloom.runtime import new_folder_path
from fitloom.session import build_session
from fitloom.sources.csv_files import translate_missing_path_error
from fitloom.sources.tables import load_table

# Long enough to avoid removing common phrases, following Lee et al. (2022).
PASSAGE_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`."""
    model = fit_standard_severity_model(
        load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def drop_near_duplicate_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near duplicates (at least 80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs, CirculantMinHash(shingle=5, threshold=0.8))


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage, update `n_chars`, and drop documents that lose all words."""
    nested_df = docs.select(
        "doc_id",
        "text",
        F.struct(*map(quoted_col, docs.drop("text").columns)).alias("document"),
    )
    deduped_df = remove_repeated_words(nested_df, PASSAGE_WORDS).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns = {name: F.col("document")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(
            F.col("n_removed") == 0, columns["n_chars"]
        ).otherwise(F.length("text"))
    return deduped_df.select(*(column.alias(name) for name, column in columns.items()))


def decontaminate_docs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document copy in the mix, with its word count (`size`) and copy number (`copy`)."""
    document = F.struct(*map(quoted_col, docs.drop("size", "copy").columns)).alias(
        "document"
    )
    nested_df = docs.select("doc_id", "text", "source", document)
    return expand_copies(plan_standard_mix(nested_df)).select(
        "document.*", "size", "copy"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicate_docs),
    ("substring_dedup", remove_duplicate_passages),
    ("decontamination", decontaminate_docs),
    ("mixing", mix_sources),
]


def _exists(spark: SparkSession, path: str) -> bool:
    with suppress(InputError), translate_missing_path_error(path):
        spark.read.format("binaryFile").load(path)
        return True
    return False


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each stage's output to Parquet.

    Outputs go to a new directory in shared storage by default. If `folder` is given, they are written there
    instead, and a rerun skips the completed stages.
    """
    docs, folder = load_table(spark, sf_dir, "documents"), folder or new_folder_path(
        spark, "corpus"
    )
    for name, stage in STAGES:
        # Leave partial output from failed attempts in place; each retry writes to a new path.
        attempt_paths = (f"{folder}/{name}-{attempt}" for attempt in count(1))
        path = next(
            path
            for path in attempt_paths
            if not _exists(spark, path) or _exists(spark, f"{path}/_SUCCESS")
        )
        if not _exists(spark, path):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    tables, output, *stages_folder = sys.argv[1:]
    run(build_session(), tables, *stages_folder).write.parquet(output)
