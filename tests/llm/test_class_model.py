"""Test the class-based language model against reference counts and on text from a synthetic grammar."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fitloom.llm import class_model, word_graph
from fitloom.llm.class_model import END_TOKEN, fit_and_score
from fitloom.llm.exchange import (
    count_class_bigrams,
    run_exchange_clustering,
    log_likelihood,
)
from fitloom.llm.texts import Texts
from fitloom.llm.word_graph import END_CLASS, RARE_CLASS
from tests.llm import corpora
from tests.llm.corpora import (
    make_edge_case_corpus,
    create_documents_df,
    lower,
    assert_rows_equal,
    split,
)


def hash_word(word):
    return (
        END_TOKEN
        if word is None
        else int(Texts.of(pa.array([word])).words().hashes().view(np.int64)[0])
    )


def tokens(text):
    return [*split(lower(text)), None]


def get_word_classes(model, words):
    class_by_token = {
        row.token: row.word_class for row in model.lexicon.vocabulary.collect()
    }
    return {word: class_by_token[hash_word(word)] for word in words}


def test_exchange_clustering_converges_to_local_optimum():
    bigrams = np.random.default_rng(0).poisson(2, (14, 14)).astype(float) ** 2
    classes = run_exchange_clustering(bigrams, 5, 1, 50)
    final_log_likelihood = log_likelihood(count_class_bigrams(bigrams, classes, 5))
    for word, target_class in (
        (word, target_class) for word in range(1, 14) for target_class in range(1, 5)
    ):
        reassigned = np.where(np.arange(14) == word, target_class, classes)
        assert (
            log_likelihood(count_class_bigrams(bigrams, reassigned, 5))
            <= final_log_likelihood + 1e-9
        )


def test_scores_match_reference_counts(spark, scattered, monkeypatch):
    monkeypatch.setattr(class_model, "FOLDED_RECORDS", 1_000)
    rows, num_classes = make_edge_case_corpus(), 6
    model, scores_df = fit_and_score(
        create_documents_df(spark, rows),
        F.col("doc_id") % 3 != 0,
        num_classes,
        frequent=12,
    )
    train_docs = [
        tokens(text) for doc_id, text in rows if doc_id is not None and doc_id % 3
    ]
    word_counts = Counter(word for words in train_docs for word in words)
    classes = get_word_classes(model, word_counts)
    class_totals = Counter({RARE_CLASS: 1})
    for word, count in word_counts.items():
        class_totals[classes[word]] += count + 1
    bigrams = Counter(
        bigram
        for words in train_docs
        for bigram in pairwise([END_CLASS, *map(classes.get, words)])
    )
    bigrams = np.array(
        [[bigrams[a, b] for b in range(num_classes)] for a in range(num_classes)]
    )
    smoothing_weights = (bigrams > 0).sum(axis=1)[:, None] + 1
    transitions = (
        bigrams
        + smoothing_weights * (bigrams.sum(axis=0) + 1) / (bigrams.sum() + num_classes)
    ) / (bigrams.sum(axis=1)[:, None] + smoothing_weights)
    assert np.allclose(model.transitions.sum(axis=1), 1)

    def compute_expected_scores(text):
        words = tokens(text)
        class_sequence = [classes.get(word, RARE_CLASS) for word in words]
        base_score = sum(
            math.log10((word_counts[word] + 1) / (total_tokens + len(word_counts) + 1))
            for word in words
        )
        score = sum(
            math.log10((word_counts[word] + 1) / class_totals[word_class])
            for word, word_class in zip(words, class_sequence)
        )
        score += sum(
            math.log10(transitions[bigram])
            for bigram in pairwise([END_CLASS, *class_sequence])
        )
        return (
            len(words),
            sum(word in word_counts for word in words),
            total_tokens,
            round(base_score, 4),
            round(score, 4),
        )

    total_tokens = word_counts.total()
    rounded_df = scores_df.select(
        *scores_df.columns[:4], F.round("base_score", 4), F.round("score", 4)
    )
    assert_rows_equal(
        rounded_df, [(doc_id, *compute_expected_scores(text)) for doc_id, text in rows]
    )


def test_recovers_synthetic_grammar_for_frequent_and_infrequent_words(spark):
    rng = random.Random(6)
    categories = [
        [f"{prefix}{i}" for i in range(40)] for prefix in ("the", "noun", "verb")
    ]

    def sample_words():
        return [
            rng.choices(category, [1 / (1 + rank) for rank in range(40)])[0]
            for _ in range(30)
            for category in categories
        ]

    model, _ = fit_and_score(
        create_documents_df(spark, [(n, " ".join(sample_words())) for n in range(200)]),
        classes=5,
        frequent=30,
    )
    classes = get_word_classes(
        model, [word for category in categories for word in category]
    )
    assert sorted(
        tuple({classes[word] for word in category}) for category in categories
    ) == [(2,), (3,), (4,)]
    held_out_words = sample_words()
    held_out_df = create_documents_df(
        spark, [(0, " ".join(held_out_words)), (1, " ".join(held_out_words[::-1]))]
    )
    forward_row, reversed_row = sorted(model.score(held_out_df).collect())
    assert forward_row.score > forward_row.base_score > reversed_row.score
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert forward_row.perplexity == pytest.approx(10 ** (-forward_row.score / 91))


def make_three_class_corpus():
    """Cycle through three word categories. The last five words of each are never adjacent to the first two, which are frequent."""
    rng = random.Random(3)
    categories = [
        [f"{prefix}{i}" for i in range(15)] for prefix in ("the", "noun", "verb")
    ]
    common_word_docs = [
        [rng.choice(category[:2] * 16 + category[2:10]) for category in categories * 30]
        for _ in range(60)
    ]
    rare_word_docs = [
        [
            rng.choice(category[10:] if i % 2 else category[2:10])
            for i, category in enumerate(categories * 9)
        ]
        for _ in range(12)
    ]
    return categories, list(enumerate(map(" ".join, common_word_docs + rare_word_docs)))


def test_classifies_words_without_frequent_neighbours(spark):
    categories, rows = make_three_class_corpus()
    model, _ = fit_and_score(create_documents_df(spark, rows), classes=5, frequent=6)
    classes = get_word_classes(
        model, [word for category in categories for word in category]
    )
    assert sorted(
        tuple({classes[word] for word in category}) for category in categories
    ) == [(2,), (3,), (4,)]


def test_classes_are_independent_of_block_size_and_partitioning(
    spark, scattered, monkeypatch
):
    docs = create_documents_df(spark, make_three_class_corpus()[1])
    expected = class_model.cluster_words(docs, classes=5, frequent=6).collect()
    monkeypatch.setattr(word_graph, "BLOCK_RECORDS", 100)
    assert sorted(
        class_model.cluster_words(docs.repartition(20), classes=5, frequent=6).collect()
    ) == sorted(expected)


def test_handles_no_training_rows_empty_input_and_clashing_columns(spark):
    assert fit_and_score(create_documents_df(spark, []))[1].count() == 0
    _, scores_df = fit_and_score(
        corpora.with_clashing_columns(create_documents_df(spark, [(1, "a b")])),
        F.lit(False),
    )
    assert_rows_equal(
        scores_df.select("n_tokens", "n_known", "train_tokens", "base_score"),
        [(3, 0, 0, 0.0)],
    )
    corpora.assert_columns_preserved(scores_df, {"score"})
