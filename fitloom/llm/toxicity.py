"""Toxicity grading with cumulative-link ordinal regression on sparse text features (McCullagh 1980).

    P(grade > k | text) = sigmoid(weights . features - thresholds[k])

All thresholds share the same weights. Features are binary indicators for terms and their byte prefixes, so an
insult has the same weight regardless of document length, and unseen inflections are matched by their stem.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.errors import InputError, TooLargeError
from fitloom.functions.arrays import to_lists
from fitloom.functions.randomness import SEED
from fitloom.llm.columns import utf8_bytes
from fitloom.llm.texts import (
    SLICE_BYTES,
    Texts,
    lookup_sorted,
    offsets_to_run_ids,
    run_start_mask,
)
from fitloom.operators.joins import lookup_join
from fitloom.runtime import materialise, task_count

STEM_BYTES = range(4, 9)
COUNTING_BYTES = 4 << 20
TASK_EXAMPLES = 10_000
MOST_GRADES = 32
# Selected features are sent to every task. Exceeding this limit raises an error instead of truncating them.
MOST_FEATURES = 2_000_000
MARKER_SHARE = 0.95
# The first threshold is the intercept. Indicators for later ones are scaled by this, which divides their penalty.
THRESHOLD_SCALE = 10

_BETWEEN_TERMS = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


def _iter_text_chunks(texts: Texts, size: int) -> Iterator[Texts]:
    """Yield chunks of about `size` bytes without splitting terms. Each has every text, clipped to its byte range."""
    start = 0
    while delimiter := _BETWEEN_TERMS.search(texts.data, start + size):
        yield Texts(
            texts.data[start : delimiter.start()],
            np.clip(texts.offsets, start, delimiter.start()) - start,
        )
        start = delimiter.start()
    yield Texts(texts.data[start:], np.maximum(texts.offsets - start, 0))


def _hash_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every feature occurrence."""
    terms = texts.terms()
    text_ids, lengths = offsets_to_run_ids(terms.offsets), terms.ends - terms.starts
    parts = [(text_ids, terms.hashes())]
    parts += [
        (text_ids[lengths >= size], ~terms.hashes(size)[lengths >= size])
        for size in STEM_BYTES
    ]
    text_ids, hashes = map(np.concatenate, zip(*parts))
    return text_ids, hashes.view(np.int64)


def _match_features(
    texts: Texts, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs of all matches. `features` must be sorted."""
    matches = []
    for text_ids, hashes in map(
        _hash_features, _iter_text_chunks(texts, 2 * SLICE_BYTES)
    ):
        feature_ids = lookup_sorted(features, np.arange(len(features)), hashes, -1)
        matches.append(
            np.unique((text_ids * len(features) + feature_ids)[feature_ids >= 0])
        )
    return np.divmod(np.unique(np.concatenate(matches)), len(features) or 1)


def _deduplicate_pairs(
    text_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (text index, hash) pairs, placing equal hashes next to each other."""
    order = np.argsort(hashes + text_ids)
    unique_indices = order[run_start_mask(hashes[order], text_ids[order])]
    return text_ids[unique_indices], hashes[unique_indices]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for texts in Texts.of(batch["text"]).slices(COUNTING_BYTES):
            parts = [
                _deduplicate_pairs(*_hash_features(chunk))
                for chunk in _iter_text_chunks(texts, 2 * COUNTING_BYTES)
            ]
            text_ids, hashes = (
                _deduplicate_pairs(*map(np.concatenate, zip(*parts)))
                if parts[1:]
                else parts[0]
            )
            starts = np.flatnonzero(run_start_mask(hashes))
            counts = [
                np.diff(starts, append=len(hashes)),
                np.add.reduceat(toxic[text_ids], starts, dtype=np.int64),
            ]
            yield pa.record_batch(
                [hashes[starts], *counts], ["feature", "texts", "toxic"]
            )
            toxic = toxic[len(texts) :]


def _select_toxic_features(sample: DataFrame, size: int, toxic: int) -> pa.Table:
    """Select features associated with toxicity using a log-likelihood ratio test.

    `share` is the fraction of the texts containing a feature that are toxic.
    """
    labelled = sample.select("text", (F.col("grade") > 0).alias("toxic"))
    counts = labelled.mapInArrow(
        _count_features, "feature long, texts long, toxic long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / total)).otherwise(0.0)
            for n in (positives, total - positives)
        )

    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")
    split_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        toxic - toxic_freq, size - doc_freq
    )
    scored = counts.withColumn(
        "evidence", split_log_likelihood - log_likelihood(F.lit(toxic), F.lit(size))
    )
    # Larger samples have more features that correlate by chance, so the threshold grows with the sample size.
    significant = scored.filter(
        (F.col("evidence") >= math.log(size)) & (toxic_freq * size > doc_freq * toxic)
    )
    selected = (
        significant.select("feature", (toxic_freq / doc_freq).alias("share"))
        .limit(MOST_FEATURES + 1)
        .toArrow()
    )
    if len(selected) > MOST_FEATURES:
        raise TooLargeError(
            f"More than {MOST_FEATURES:,} features tell toxicity; fit on fewer examples."
        )
    return selected.sort_by("feature")


def _feature_indices(features: np.ndarray) -> Column:
    @F.arrow_udf("array<long>")
    def extract_feature_ids(column: pa.Array) -> pa.Array:
        parts = []
        for texts in Texts.of(column).slices():
            text_ids, feature_ids = _match_features(texts, features)
            offsets = text_ids.searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(offsets, feature_ids))
        return pa.concat_arrays(parts)

    return extract_feature_ids("text")


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model: sorted feature hashes, their weights, and ascending thresholds from grade 0 up."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def _exceedances(self) -> Column:
        """Return an array column with P(grade > k) for each threshold k."""

        @F.arrow_udf("array<double>")
        def exceedances(column: pa.Array) -> pa.Array:
            margins = []
            for texts in Texts.of(column).slices():
                text_ids, feature_ids = _match_features(texts, self.features)
                margins.append(
                    np.bincount(text_ids, self.weights[feature_ids], len(texts))
                )
            return to_lists(
                np.exp(
                    -np.logaddexp(0, self.thresholds - np.concatenate(margins)[:, None])
                )
            )

        # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it a second time.
        return exceedances.asNondeterministic()(utf8_bytes())

    def score(self, docs: DataFrame, cutoff: float = 0.5) -> DataFrame:
        """Add per-grade `probabilities`, `severity` (the expected grade), `grade` (the median) and a `toxic` flag.

        A text is toxic if P(grade > 0) exceeds `cutoff`. A text with no terms is scored from the thresholds alone.
        """
        exceedances = F.col("probabilities")
        prob_at_least = F.array_prepend(exceedances, 1.0)
        prob_above = F.array_append(exceedances, 0.0)
        return docs.withColumn("probabilities", self._exceedances()).withColumns(
            {
                "probabilities": F.zip_with(
                    prob_at_least, prob_above, lambda upper, lower: upper - lower
                ),
                "severity": F.aggregate(
                    exceedances, F.lit(0.0), lambda acc, prob: acc + prob
                ),
                "grade": F.size(F.filter(exceedances, lambda prob: prob > 0.5)),
                "toxic": exceedances[0] > cutoff,
            }
        )

    def drop_toxic(self, docs: DataFrame, cutoff: float = 0.5) -> DataFrame:
        """Filter out the rows that `score` would flag as toxic, leaving the rest unchanged."""
        return docs.filter(self._exceedances()[0] <= cutoff)


def _fit_cumulative_logits(
    examples: DataFrame, features: np.ndarray, num_thresholds: int, penalty: float
) -> SeverityModel:
    """Expand each example into one binary `grade > k` row per threshold and fit a single logistic regression."""
    k = F.col("cut")
    indicator = F.array_repeat(
        (k + len(features)).cast("long"), F.when(k > 0, THRESHOLD_SCALE).otherwise(0)
    )
    tokens = F.concat("numbers", indicator)
    expanded = examples.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.lit(num_thresholds - 1)))
    ).select(
        tokens.cast("array<string>").alias("tokens"),
        (F.col("grade") > k).cast("double").alias("label"),
        "count",
    )
    vocabulary = [str(index) for index in range(len(features) + num_thresholds)]
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "tokens", "features"
    ).transform(expanded)
    regression = LogisticRegression(
        weightCol="count", regParam=penalty, elasticNetParam=0.9, standardization=False
    )
    model = regression.fit(vectors)
    weights, shifts = np.split(model.coefficients.toArray(), [len(features)])
    thresholds = -model.intercept - THRESHOLD_SCALE * shifts
    return SeverityModel(
        features[weights != 0], weights[weights != 0], np.maximum.accumulate(thresholds)
    )


def fit_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    refine_at: Sequence[int] = (),
    max_examples: int = 50_000,
    penalty: float = 0.2,
    seed: int = SEED,
) -> SeverityModel:
    """Fit a severity model on `docs` joined to `grades` on `doc_id`. A `grade` of 0 is harmless; higher is worse.

    For binary labels, `refine_at` derives ordinal grades: a toxic text gains one grade for each value in
    `refine_at` that its marker count reaches. Markers are features that occur almost exclusively in toxic texts.

    Training uses the `max_examples` labelled ids with the smallest hash and every feature associated with toxicity
    in that sample. `penalty` is the regularisation strength, in log-likelihood per unit of weight. Null ids and
    grades are dropped, and duplicate ids keep their highest grade. If the examples are all toxic or all non-toxic,
    the model predicts that class for every text.
    """
    labels = (
        grades.select("doc_id", F.col("grade").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .max("grade")
    )
    sampled_labels = (
        labels.toDF("doc_id", "grade")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_examples)
    )
    sample = lookup_join(
        docs.select("doc_id", utf8_bytes().alias("text")),
        materialise(sampled_labels),
        ["doc_id"],
    )
    sample = materialise(
        sample.repartition(task_count(docs, max_examples, TASK_EXAMPLES), "doc_id")
    )
    grade = F.col("grade")
    size, num_toxic, min_grade, max_grade = sample.agg(
        F.count("*"), F.count_if(grade > 0), F.min(grade), F.max(grade)
    ).first()
    if size and not 0 <= min_grade <= max_grade < MOST_GRADES:
        raise InputError(f"Grades must lie from 0 to {MOST_GRADES - 1}.")
    if num_toxic in (0, size):
        return SeverityModel(
            np.zeros(0, np.int64),
            np.zeros(0),
            np.array([-np.inf if num_toxic else np.inf]),
        )

    selected = _select_toxic_features(sample, size, num_toxic)
    features = selected["feature"].to_numpy()
    num_markers = F.size(
        F.array_intersect(
            "numbers",
            F.lit(np.flatnonzero(selected["share"].to_numpy() >= MARKER_SHARE)),
        )
    )
    refined_grade = sum(
        (((grade > 0) & (num_markers >= count)).cast("int") for count in refine_at),
        grade,
    )
    examples = (
        sample.select("grade", _feature_indices(features).alias("numbers"))
        .groupBy("grade", "numbers")
        .count()
    )
    examples = materialise(examples.withColumn("grade", refined_grade)).coalesce(
        math.ceil(size / TASK_EXAMPLES)
    )
    num_thresholds = max_grade + len(refine_at)
    return _fit_cumulative_logits(
        examples, features, num_thresholds, penalty / (size * num_thresholds)
    )
