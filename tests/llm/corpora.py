"""Small synthetic corpora and shared test helpers."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.runtime import create_small_dataframe

SYLLABLES = "ka lo mi ne ru sa te vo ä ño 語 Z".split()
# Names that the operators use for output or intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "id",
    "shard",
    "others",
    "bytes",
    "found",
    "group",
    "count",
    "spans",
    "n_words",
    "SIZE",
    "score",
    "kept",
    "items",
    "grade",
    "document",
    "training",
    "place",
    "a.b",
)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_random_text(rng: random.Random, num_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [". ", "\n", "\t", "  "]) for word in words
    )


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = split(text)
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = make_random_text(rng, 1).strip()
    return " ".join(words)


def make_edge_case_corpus(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Build a corpus with shared passages, periodic and very long texts, nulls, and duplicate texts, rows and IDs."""
    rng = random.Random(seed)
    passages = [
        make_random_text(rng, num_words) for num_words in (3, 7, 8, 19, 20, 21, 33, 70)
    ]
    texts = [
        make_random_text(rng, rng.randint(0, 40))
        + rng.choice(passages)
        + make_random_text(rng, rng.randint(0, 40))
        for _ in range(90)
    ]
    texts += [
        *texts[:8],
        *passages,
        passages[-1] * 3,
        mutate_text(rng, passages[-1], 1),
        passages[-1].upper(),
    ]
    texts += [
        None,
        None,
        "",
        " \n\t",
        "a",
        "A",
        "a b",
        "x" * 49,
        "x" * 50,
        "x" * 300,
        "ab " * 90,
        "\0" * 70,
        "\0" * 55,
    ]
    texts += ["w" * 100 + suffix + " \u00a0\u2003\x1c tail" for suffix in "12"]
    texts += [
        "é" + "q" * 60 + "é",
        "©" + "q" * 60 + "è",
        make_random_text(rng, 30_000) + passages[-1],
    ]
    rows = list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (rows[1][0], passages[-2] + "more"),
        (None, passages[-1]),
        (None, None),
        (2**40, texts[3]),
    ]


def id_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def assert_columns_preserved(
    result_df: DataFrame, overwritten_columns: set[str]
) -> None:
    """Assert that column names are unique and that exactly the given clashing columns were overwritten."""
    row = result_df.first().asDict()
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert {
        name for name in CLASHING_COLUMNS if row.get(name) != "mine"
    } == overwritten_columns


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)
