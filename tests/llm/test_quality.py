"""Test quality metrics against a Python reference and line rules against handwritten cases. The web page is synthetic."""

from collections import Counter

from pyspark.sql import functions as F

from fitloom.llm.quality import QualityRules, evaluate_quality, first_failed_line_rule
from tests.llm import corpora
from tests.llm.corpora import (
    make_edge_case_corpus,
    create_documents_df,
    assert_rows_equal,
    split,
)

SAMPLE_TEXT = 'The river rose all night, and by dawn the low town stood in water.\n\n"No one was hurt," the mayor said.'


def reference_quality_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_base_metrics_match_reference_on_edge_cases(spark):
    rows = [
        *make_edge_case_corpus(),
        *enumerate(
            ["a\n \na\n \na \n#*$%&|<>😀\r\n", "a " * 8, "a " * 9, "a b " * 40_000]
        ),
    ]
    quality_df = evaluate_quality(create_documents_df(spark, rows))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert_rows_equal(
        quality_df.select("doc_id", *columns),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )
    assert quality_df.filter("kept AND base_failed OR kept IS NULL").isEmpty()


def test_reports_first_failed_line_rule(spark):
    expected_rules = {
        "Home | News | Sport | Weather.": "navigation",
        "Read more »": "navigation",
        "© 2020 Acme. All Rights Reserved.": "boilerplate",
        "Ten best toasters": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big### today.": "punctuation",
        'She said: "It costs $5!"\r': None,
        "雨が降った。": None,
        " \t": None,
        "The court read the privacy policy "
        + "and then read it again, " * 9
        + "slowly.": None,
        "The first sentence of this long line has an end. The second one trails off without any": None,
    }
    assert_rows_equal(
        create_documents_df(spark, list(enumerate(expected_rules))).select(
            "text", first_failed_line_rule(F.col("text"))
        ),
        list(expected_rules.items()),
    )


def test_filters_lines_then_rejects_documents_exceeding_max_lost_share(spark):
    navigation_text = "\n".join(f"Shop {i} | Cart {i} | Help {i}" for i in range(9))
    docs = create_documents_df(
        spark,
        [
            (1, f"Home | News | Sport\n{SAMPLE_TEXT}\nTerms of use."),
            (2, f"{navigation_text}\n{SAMPLE_TEXT}"),
        ],
    )
    columns = (
        "doc_id",
        "clean_text",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "base_failed",
        "kept",
    )
    assert_rows_equal(
        evaluate_quality(docs).select(*columns),
        [(1, SAMPLE_TEXT, 1, 1, False, True), (2, SAMPLE_TEXT, 9, 0, False, False)],
    )
    lenient_rules = QualityRules(max_lost_share=0.9, boilerplate=(), navigation=())
    assert evaluate_quality(docs, lenient_rules).filter("kept").count() == 2


def test_plan_has_no_python_udf_or_shuffle_and_results_match_labels(spark, medium):
    quality_df = evaluate_quality(spark.read.parquet(f"{medium}/documents.parquet"))
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    labelled_df = quality_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{medium}/labels.parquet"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates.get(0, 0) < 0.1


def test_handles_empty_input_and_clashing_columns(spark):
    assert evaluate_quality(create_documents_df(spark, [])).count() == 0
    docs = corpora.with_clashing_columns(create_documents_df(spark, [(1, "a")]))
    corpora.assert_columns_preserved(evaluate_quality(docs), {"n_words", "kept"})
