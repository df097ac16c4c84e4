"""Test the ordinal severity model on held-out rows. The insults are made-up words."""

import random
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.llm import toxicity
from fitloom.llm.queries import fit_standard_severity_model
from fitloom.llm.toxicity import fit_severity_model
from fitloom.runtime import create_small_dataframe
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, make_random_text, assert_rows_equal

INSULTS = ["", "blorg", "snarfle", "grixxon"]


def create_grades_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    rows = [
        (
            n,
            f"{make_random_text(rng, 20)}{INSULTS[n % 4]}{rng.choice(['', 's', 'y'])}! {make_random_text(rng, 9)}",
        )
        for n in range(600)
    ]
    labels = [(n, n % 4) for n in range(600)] + [
        (3, 0),
        (5, None),
        (None, 1),
        (9_999, 2),
    ]
    docs = create_documents_df(spark, [*rows, rows[0], (None, "x"), (4, None)])
    return fit_severity_model(docs, create_grades_df(spark, labels), max_examples=500)


def test_predicts_grades_for_unseen_inflections_and_long_texts(spark, model):
    rng = random.Random(8)
    rows = [
        (n, make_random_text(rng, 20_000 if n < 4 else 30) + INSULTS[n % 4].upper())
        for n in range(40)
    ]
    predictions = model.score(
        create_documents_df(
            spark, [*rows, (43, "grixxonian"), (44, None), (48, ""), (48, "")]
        )
    ).collect()
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    for row in predictions:
        assert row.toxic == (row.doc_id % 4 > 0) and (
            row.grade == row.doc_id % 4 or row.doc_id == 43
        )
        assert min(row.probabilities) >= 0 and sum(row.probabilities) == pytest.approx(
            1
        )
        assert row.severity == pytest.approx(np.dot(row.probabilities, range(4)))


def test_recall_and_false_positive_rate_on_held_out_labels(spark, large):
    docs, labels = (
        spark.read.parquet(f"{large}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_standard_severity_model(docs, labels.where("doc_id % 4 > 0"))
    predictions = model.score(
        docs.join(labels.select("doc_id", F.col("toxic").alias("truth")), "doc_id")
    ).toPandas()
    # Some texts are labelled toxic but contain no word specific to toxic texts, so no model can detect them.
    words = predictions.text.str.lower().str.findall(r"\w+").map(set).explode()
    word_stats = (
        predictions.truth[words.index].groupby(words.values).agg(["mean", "size"])
    )
    has_toxic_word = (
        words.isin(
            word_stats.index[(word_stats["mean"] == 1) & (word_stats["size"] > 5)]
        )
        .groupby(level=0)
        .any()
    )
    is_held_out = predictions.doc_id % 4 == 0
    assert len(model.thresholds) == 3
    assert (
        predictions.toxic[is_held_out & has_toxic_word].mean() > 0.95
        and predictions.toxic[is_held_out & (predictions.truth == 0)].mean() < 0.005
    )


def test_binary_labels_yield_one_threshold_and_low_severity_for_empty_text(spark):
    docs = create_documents_df(
        spark,
        [(n, "blorg" if n % 4 == 0 else "fine") for n in range(200)] + [(200, "")],
    )
    model = fit_severity_model(
        docs, create_grades_df(spark, [(n, int(n % 4 == 0)) for n in range(201)])
    )
    assert (
        len(model.thresholds) == 1
        and model.score(docs.where("doc_id = 200")).first().severity < 0.1
    )


def test_predicts_base_rate_without_informative_features(spark):
    docs = create_documents_df(spark, [(n, "same words") for n in range(4)])
    scored_df = fit_severity_model(
        docs, create_grades_df(spark, [(n, int(n == 0)) for n in range(4)])
    ).score(docs)
    assert [row.severity for row in scored_df.collect()] == pytest.approx([0.25] * 4)


@pytest.mark.parametrize(
    "labels, toxic", [([], False), ([(1, 0)], False), ([(1, 2)], True)]
)
def test_empty_or_single_class_labels_yield_constant_prediction(spark, labels, toxic):
    docs = create_documents_df(spark, [(1, "a"), (None, None)])
    assert_rows_equal(
        fit_severity_model(docs, create_grades_df(spark, labels))
        .score(docs)
        .select("toxic"),
        [(toxic,)] * 2,
    )


def test_handles_empty_input_and_clashing_columns(spark, model):
    assert model.score(create_documents_df(spark, [])).count() == 0
    docs = corpora.with_clashing_columns(
        create_documents_df(spark, [(1, "a"), (2, "blorg")])
    )
    corpora.assert_columns_preserved(model.score(docs), {"grade"})
    assert_rows_equal(model.drop_toxic(docs), [tuple(docs.where("doc_id = 1").first())])


def test_feature_selection_keeps_all_informative_features(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "_fit_cumulative_logits", lambda examples, features, *_: features
    )
    monkeypatch.setattr(toxicity, "COUNTING_BYTES", 999)
    insults = " ".join(map("".join, islice(product(ascii_lowercase, repeat=3), 9_000)))
    docs = create_documents_df(
        spark, [(n, insults if n % 2 else "fine") for n in range(20)]
    )
    assert (
        len(
            fit_severity_model(
                docs, create_grades_df(spark, [(n, n % 2) for n in range(20)])
            )
        )
        == 9_000
    )


def test_scores_are_independent_of_slice_size(spark, model, monkeypatch):
    rng = random.Random(9)
    docs = create_documents_df(
        spark,
        [
            (
                n,
                f"{make_random_text(rng, n)}{INSULTS[n % 4]},{make_random_text(rng, 5) * (n % 3)}",
            )
            for n in range(30)
        ],
    )
    expected = list(map(tuple, model.score(docs).collect()))
    monkeypatch.setattr(toxicity, "SLICE_BYTES", 3)
    assert_rows_equal(model.score(docs), expected)


def test_fit_matches_gradient_descent_on_cumulative_logits(spark):
    # Three-letter insults produce no stem features. Labels are noisy, so the grades are not perfectly separable.
    rng = np.random.default_rng(3)
    features = rng.random((900, 2)) < 0.4
    targets = (features @ [2.0, 3.5] + rng.logistic(size=900))[:, None] > [1.5, 4.0]
    docs = create_documents_df(
        spark,
        [
            (n, " ".join(np.array(["ugh", "grr"])[word_mask]))
            for n, word_mask in enumerate(features)
        ],
    )
    fitted_model = fit_severity_model(
        docs,
        create_grades_df(spark, enumerate(targets.sum(axis=1).tolist())),
        penalty=0,
    )
    weights, thresholds = np.zeros((2, 2))
    for _ in range(3_000):
        exceedance_probs = 1 / (1 + np.exp(thresholds - (features @ weights)[:, None]))
        weights -= features.T @ (exceedance_probs - targets).sum(axis=1) / 450
        thresholds += (exceedance_probs - targets).sum(axis=0) / 450
    severities = fitted_model.score(docs).toPandas().sort_values("doc_id").severity
    assert list(severities) == pytest.approx(exceedance_probs.sum(axis=1), abs=2e-3)
