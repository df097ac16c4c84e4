"""Text scoring with a class-based bigram model (Brown et al. 1992).

    P(word | previous) = P(class(word) | class(previous)) * P(word | class(word))

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Tokens are identified
by 64-bit hashes. The vocabulary is unbounded and is kept as a distributed table.

Word classes come from exchange clustering on counts over all training text. The most frequent words are
clustered first, using an in-memory bigram matrix. The result initialises a distributed exchange over the full
vocabulary, which reassigns each word based on the classes of all its neighbours until few words would move.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.roles import quoted_col
from fitloom.llm.columns import utf8_bytes
from fitloom.llm.exchange import run_exchange_clustering, transitions
from fitloom.llm.shards import (
    SHARD_BYTES,
    RecordLayout,
    Packed,
    Records,
    Shard,
    ShardedCorpus,
    concat_records,
    group_round_robin,
    estimate_shard_count,
)
from fitloom.llm.texts import Texts, lookup_sorted, offsets_to_run_ids, run_start_mask
from fitloom.llm.word_graph import RARE_CLASS, HubVocabulary, run_distributed_exchange
from fitloom.operators.sums import sum_over_partitions
from fitloom.runtime import materialise

FOLDED_RECORDS = 2_000_000
END_TOKEN = 0

COUNTS = RecordLayout({"token": "i8", "count": "i8"})
QUESTIONS = RecordLayout({"token": "i8"})
ANSWERS = RecordLayout({"count": "i8", "word_class": "u1"})


def _tokenise(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the offsets of each text."""
    tokens, sizes = [], [[0]]
    for chunk in texts.slices():
        words = chunk.lowered().words()
        tokens.append(
            np.insert(words.hashes().view(np.int64), words.offsets[1:], END_TOKEN)
        )
        sizes.append(np.diff(words.offsets) + 1)
    return np.concatenate(tokens), np.cumsum(np.concatenate(sizes))


def _iter_token_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        _tokenise(texts)[0]
        for batch in batches
        for texts in Texts.of(batch["text"]).slices(SHARD_BYTES)
    )


def _count_bigrams(symbols: np.ndarray, count: int) -> np.ndarray:
    """Count adjacent symbol pairs. The last symbol is an end token, so wrapping it around to precede the first is valid."""
    return np.bincount(
        np.roll(symbols, 1).astype(np.int64) * count + symbols, minlength=count * count
    )


def _sum_token_counts(records: Records) -> Records:
    """Sum the counts into one record per token."""
    tokens, inverse = np.unique(records["token"], return_inverse=True)
    return {
        "token": tokens,
        "count": np.bincount(inverse, records["count"]).astype(np.int64),
    }


def _most_frequent_words(texts: DataFrame, groups: int, limit: int) -> np.ndarray:
    def count_locally(batches):
        for tokens in _iter_token_arrays(batches):
            distinct, counts = np.unique(
                tokens[tokens != END_TOKEN], return_counts=True
            )
            yield from COUNTS.pack(
                {"group": distinct % groups, "token": distinct, "count": counts}
            ).to_batches()

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(COUNTS.unpack(batch))
            if sum(len(records["token"]) for records in pending[1:]) > FOLDED_RECORDS:
                pending = [_sum_token_counts(concat_records(pending))]
        yield pa.record_batch(_sum_token_counts(concat_records(pending)))

    partial_counts = Packed(
        texts.mapInArrow(count_locally, COUNTS.schema), COUNTS, groups
    )
    word_counts = partial_counts.grouped().applyInArrow(
        merge_counts, "token long, count long"
    )
    return (
        word_counts.orderBy(F.desc("count"), "token")
        .limit(limit)
        .toArrow()["token"]
        .to_numpy()
    )


def cluster_words(
    docs: DataFrame,
    classes: int = 64,
    frequent: int = 1_024,
    min_count: int = 3,
    sweeps: int = 20,
) -> DataFrame:
    """Return every distinct `token` in the documents with its `count` and `word_class`.

    Up to `sweeps` sweeps over the top `frequent` words initialise the exchange over all words. Words seen fewer
    than `min_count` times have too few neighbours to cluster reliably, so they share a class with unknown words.
    """
    if not RARE_CLASS + 1 < classes <= 256:
        raise InputError("A model has 3 to 256 classes.")
    texts = docs.select(utf8_bytes().alias("text"))
    groups = estimate_shard_count(docs)
    top_tokens = np.append(END_TOKEN, _most_frequent_words(texts, groups, frequent))
    order = np.argsort(top_tokens)
    size = len(top_tokens) + 1
    top_tokens, token_ids = (
        top_tokens[order],
        np.delete(np.arange(size), RARE_CLASS)[order],
    )

    def count_word_bigrams(batches):
        sequences = (
            lookup_sorted(top_tokens, token_ids, tokens, RARE_CLASS)
            for tokens in _iter_token_arrays(batches)
        )
        return sum(
            (_count_bigrams(symbols, size) for symbols in sequences),
            np.zeros(size * size),
        )

    bigrams = sum_over_partitions(texts, count_word_bigrams, size * size).reshape(
        size, size
    )
    class_of = run_exchange_clustering(bigrams, classes, RARE_CLASS + 1, sweeps)
    return run_distributed_exchange(
        texts,
        _iter_token_arrays,
        HubVocabulary(top_tokens, token_ids),
        bigrams,
        class_of,
        classes,
        min_count,
    )


def _lookup_tokens(questions: pa.Table, entries: pa.Table) -> pa.Table:
    """Look up the count and class of the tokens requested by each shard, preserving request order."""
    requests = QUESTIONS.unpack(questions)
    tokens = np.asarray(entries["token"], np.int64)
    order = np.argsort(tokens)
    entry_idx = lookup_sorted(tokens[order], order, requests["token"], len(order))
    counts = np.append(entries["count"], 0)
    classes = np.append(entries["word_class"], RARE_CLASS)
    responses = {
        "group": requests["origin"],
        "count": counts[entry_idx],
        "word_class": classes[entry_idx],
    }
    return ANSWERS.pack(
        responses, questions["group"][0].as_py() if len(questions) else 0
    )


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary from `cluster_words`, with the total and distinct token counts of each class."""

    vocabulary: DataFrame
    occurrences: np.ndarray
    distinct: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, classes: int) -> "Lexicon":
        """Build a lexicon by aggregating the vocabulary per class."""
        totals = np.zeros((2, classes), np.int64)
        for word_class, *sums in (
            vocabulary.groupBy("word_class").agg(F.sum("count"), F.count("*")).collect()
        ):
            totals[:, word_class] = sums
        return cls(vocabulary, *totals)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add the token counts, `base_score`, `emission` and the sequence of `classes` of each text.

        Each shard deduplicates its tokens before the lookup, so frequent words do not cause skew.
        """
        corpus = ShardedCorpus(docs)
        groups = max(corpus.count, int(self.distinct.sum()) // FOLDED_RECORDS + 1)
        # Add-one smoothing, with the unknown token counted as an extra member of the rare class.
        class_totals = (
            self.occurrences
            + self.distinct
            + (np.arange(len(self.distinct)) == RARE_CLASS)
        )

        def build_requests(shard: Shard) -> Records:
            tokens = np.sort(_tokenise(shard.texts)[0])
            tokens = tokens[run_start_mask(tokens)]
            return {"group": tokens % groups, "token": tokens}

        def encode_shard(shard: Shard, responses: Records) -> list:
            tokens, offsets = _tokenise(shard.texts)
            distinct, inverse = np.unique(tokens, return_inverse=True)
            response_idx = np.empty(len(distinct), np.int64)
            response_idx[np.argsort(distinct % groups, kind="stable")] = np.argsort(
                responses["origin"], kind="stable"
            )
            counts = responses["count"][response_idx]
            classes = responses["word_class"][response_idx]
            per_token = [
                counts > 0,
                *(
                    np.log10((counts + 1) / total)
                    for total in (class_totals.sum(), class_totals[classes])
                ),
            ]
            buffers = [
                None,
                pa.py_buffer(offsets.astype(np.int32)),
                pa.py_buffer(classes[inverse]),
            ]
            sums = (
                np.add.reduceat(values[inverse], offsets[:-1]) for values in per_token
            )
            return [
                np.diff(offsets),
                *sums,
                pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers),
            ]

        requests = group_round_robin(
            corpus.scan(build_requests, QUESTIONS).rows, "group", groups
        )
        entries = self.vocabulary.withColumn(
            "group", F.pmod("token", F.lit(groups)).cast("int")
        )
        responses = requests.cogroup(
            group_round_robin(entries, "group", groups)
        ).applyInArrow(_lookup_tokens, ANSWERS.schema)
        schema = "n_tokens long, n_known long, base_score double, emission double, classes binary"
        return corpus.annotate(
            Packed(responses, ANSWERS, corpus.count), encode_shard, schema
        )


def _encode_docs(docs: DataFrame, lexicon: Lexicon, training: Column) -> DataFrame:
    """Apply `Lexicon.encode`, dropping the text and nesting the other input columns in a `row` struct."""
    row = F.struct(
        *(quoted_col(name) for name in docs.columns if name != "text")
    ).alias("row")
    return lexicon.encode(
        docs.select("doc_id", "text", row, training.alias("training"))
    ).drop("doc_id", "text")


@dataclass(frozen=True)
class ClassBigramModel:
    """A lexicon and a matrix of class transition probabilities."""

    lexicon: Lexicon
    transitions: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with its score columns.

        Adds `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, the log10 probabilities `base_score`
        (add-one unigram model) and `score`, and the `perplexity` derived from `score`. An empty text is one end token.
        """
        return self.score_encoded(_encode_docs(docs, self.lexicon, F.lit(False)))

    def score_encoded(self, encoded_df: DataFrame) -> DataFrame:
        """Compute the same columns as `score` for documents that are already encoded."""
        log_probs = np.log10(self.transitions)

        @F.arrow_udf("double")
        def score_transitions(column: pa.Array) -> pa.Array:
            chunks = Texts.of(column).slices()
            sums = [
                np.bincount(
                    offsets_to_run_ids(chunk.offsets),
                    log_probs[np.roll(chunk.data, 1), chunk.data],
                )
                for chunk in chunks
            ]
            return pa.array(np.concatenate(sums))

        score = F.col("score")
        score_cols = {name: F.col(name) for name in ("n_tokens", "n_known")}
        score_cols["train_tokens"] = F.lit(int(self.lexicon.occurrences.sum())).cast(
            "long"
        )
        score_cols |= {
            "base_score": F.col("base_score"),
            "score": score,
            "perplexity": 10 ** (-score / F.col("n_tokens")),
        }
        input_cols = {
            name: F.col("row")[name]
            for name in encoded_df.schema["row"].dataType.names
            if name.lower() not in score_cols
        }
        scored_df = encoded_df.withColumn(
            "score", F.col("emission") + score_transitions("classes")
        )
        return scored_df.select(
            *(column.alias(name) for name, column in (input_cols | score_cols).items())
        )


def fit_and_score(
    docs: DataFrame,
    training: Column | None = None,
    classes: int = 64,
    **clustering: int,
) -> tuple[ClassBigramModel, DataFrame]:
    """Fit a model on the rows matching `training` (all by default) and return it with the scores of all rows.

    Duplicate rows count once per occurrence. Without training rows every token is unknown. `clustering` is passed
    to `cluster_words`. The texts are encoded once and reused for both transition counting and scoring.
    """
    training = F.lit(True) if training is None else training
    lexicon = Lexicon.of(
        cluster_words(docs.filter(training), classes, **clustering), classes
    )
    encoded_df = materialise(_encode_docs(docs, lexicon, training))

    def count_class_pairs(batches):
        chunks = (
            chunk for batch in batches for chunk in Texts.of(batch["classes"]).slices()
        )
        return sum(
            (_count_bigrams(chunk.data, classes) for chunk in chunks),
            np.zeros(classes * classes),
        )

    pair_counts = sum_over_partitions(
        encoded_df.filter("training").select("classes"),
        count_class_pairs,
        classes * classes,
    )
    model = ClassBigramModel(
        lexicon, transitions(pair_counts.reshape(classes, classes))
    )
    return model, model.score_encoded(encoded_df)
