"""Distributed exchange clustering of an unbounded vocabulary (based on Uszkoreit and Brants 2008).

Words are partitioned into blocks that hold each word's neighbour counts. Blocks are not reshuffled between sweeps:
a sweep shuffles only one byte per word for each block that needs its class. The most frequent words (hubs) would
skew the blocks, so their pairs are stored under the other word and aggregated by class into a model-sized table.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.llm.exchange import (
    count_class_bigrams,
    log_likelihood,
    class_priors,
    run_exchange_sweep,
    transitions,
)
from fitloom.llm.shards import (
    MOST_TASKS,
    RecordLayout,
    Packed,
    Records,
    concat_records,
    select,
)
from fitloom.llm.texts import (
    Texts,
    lookup_sorted,
    offsets_to_run_ids,
    run_start_mask,
    mix64,
)
from fitloom.operators.sums import sum_over_partitions
from fitloom.runtime import (
    cached,
    cores,
    materialise,
    create_small_dataframe,
    task_count,
)

BLOCK_RECORDS = 2_000_000
WORDS_AT_ONCE = 2_048
# Stop when at most this fraction of words would change class, or after this many sweeps without a likelihood gain.
SETTLED_SHARE, PATIENCE = 0.01, 3
# Reserved classes: the end-of-text marker, which also precedes each text, and words too rare to cluster.
END_CLASS, RARE_CLASS = 0, 1

# `side` is 0 if the neighbour precedes the word and 1 if it follows.
PAIRS = RecordLayout({"token": "i8", "neighbour": "i8", "side": "u1", "count": "i8"})
CLASSES = RecordLayout({"word_class": "u1"})
# A slot is an index into a block's class lookup array: the hub classes, followed by the classes it receives.
WORDS = RecordLayout({"token": "i8", "total": "i8", "degree": "i8", "own_slot": "u4"})
NEIGHBOURS = RecordLayout({"sided_slot": "u4", "count": "i8"})
LETTERS = RecordLayout({"reader": "i4", "word": "u4"})
BLOCK = ", ".join(
    [
        "group int",
        *(
            f"{name} binary"
            for part in (WORDS, NEIGHBOURS, LETTERS)
            for name in part.fields
        ),
    ]
)
VOCABULARY = "token long, count long, word_class int"


@dataclass(frozen=True)
class HubVocabulary:
    """Mapping from sorted hub tokens to their rows in the bigram matrix. All other words map to row RARE_CLASS."""

    tokens: np.ndarray
    rows: np.ndarray

    def row_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the bigram matrix row of each token."""
        return lookup_sorted(self.tokens, self.rows, tokens, RARE_CLASS)


def _sum_pair_counts(batches: list[Records]) -> Records:
    """Sum counts by (token, neighbour, side) and return the records sorted by that key."""
    records = concat_records(batches)
    tokens, word_ids = np.unique(records["token"], return_inverse=True)
    neighbours, neighbour_ids = np.unique(records["neighbour"], return_inverse=True)
    codes, pair_ids = np.unique(
        word_ids << 32 | neighbour_ids << 1 | records["side"], return_inverse=True
    )
    return _decode_pairs(
        tokens,
        neighbours,
        codes,
        np.bincount(pair_ids, records["count"]).astype(np.int64),
    )


def _decode_pairs(
    tokens: np.ndarray, neighbours: np.ndarray, codes: np.ndarray, counts: np.ndarray
) -> Records:
    neighbour = neighbours[(codes & 0xFFFFFFFF) >> 1]
    side = (codes & 1).astype(np.uint8)
    return {
        "token": tokens[codes >> 32],
        "neighbour": neighbour,
        "side": side,
        "count": counts,
    }


def _count_pairs(tokens: np.ndarray, hubs: HubVocabulary) -> Records:
    """Count the neighbours of non-hub words. The last token is an end marker, so it also precedes the first."""
    unique_tokens, word_ids = np.unique(tokens, return_inverse=True)
    is_non_hub = (hubs.row_of(unique_tokens) == RARE_CLASS)[word_ids]
    codes = [
        word_ids[is_non_hub] << 32 | np.roll(word_ids, shift)[is_non_hub] << 1 | side
        for side, shift in enumerate((1, -1))
    ]
    return _decode_pairs(
        unique_tokens,
        unique_tokens,
        *np.unique(np.concatenate(codes), return_counts=True),
    )


def _encode_block(
    group: int, pairs: Records, hubs: HubVocabulary, groups: int
) -> pa.RecordBatch:
    """Encode a group's aggregated pairs as a single row of compressed binary columns.

    Each non-hub pair is stored under both words, so a block can derive which blocks need its classes and the order
    in which its neighbours' classes arrive: by group, then by token. A block also sends its own classes to itself.
    """
    run_starts = np.flatnonzero(run_start_mask(pairs["token"]))
    tokens = pairs["token"][run_starts]
    offsets = np.append(run_starts, len(pairs["token"]))
    unique_tokens, inverse = np.unique(
        np.concatenate([tokens, pairs["neighbour"]]), return_inverse=True
    )
    slots = hubs.row_of(unique_tokens)
    owner_groups = unique_tokens % groups
    is_non_hub = slots == RARE_CLASS
    receive_order = np.flatnonzero(is_non_hub)[
        np.argsort(owner_groups[is_non_hub], kind="stable")
    ]
    slots[receive_order] = len(hubs.tokens) + 1 + np.arange(len(receive_order))
    routes = np.sort(
        (
            owner_groups[inverse] << 32
            | np.append(np.arange(len(tokens)), offsets_to_run_ids(offsets))
        )[is_non_hub[inverse]]
    )
    routes = routes[run_start_mask(routes)]
    own_slots, neighbour_slots = np.split(slots[inverse], [len(tokens)])
    # Halve the totals because each occurrence of a word has two neighbours.
    values = {
        "token": tokens,
        "total": np.add.reduceat(pairs["count"], run_starts) // 2,
        "degree": np.diff(offsets),
    }
    values |= {
        "own_slot": own_slots,
        "sided_slot": neighbour_slots << 1 | pairs["side"],
        "count": pairs["count"],
    }
    values |= {"reader": routes >> 32, "word": routes & 0xFFFFFFFF}
    dtypes = {**WORDS.fields, **NEIGHBOURS.fields, **LETTERS.fields}
    buffers = {
        name: values[name].astype(dtype).tobytes() for name, dtype in dtypes.items()
    }
    columns = {
        name: pa.array([pa.compress(buffer, "zstd", asbytes=True)])
        for name, buffer in buffers.items()
    }
    return pa.record_batch({"group": pa.array([group], pa.int32())} | columns)


def _blocks(
    texts_df: DataFrame, tokenise: Callable, hubs: HubVocabulary, groups: int
) -> DataFrame:
    max_pending_records = BLOCK_RECORDS

    def count_partition_pairs(batches):
        for tokens in tokenise(batches):
            pairs = _count_pairs(tokens, hubs)
            yield from PAIRS.pack(
                pairs | {"group": pairs["token"] % groups}
            ).to_batches()

    def build_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(PAIRS.unpack(batch))
            if (
                sum(len(records["token"]) for records in pending[1:])
                > max_pending_records
            ):
                pending = [_sum_pair_counts(pending)]
        yield _encode_block(key[0].as_py(), _sum_pair_counts(pending), hubs, groups)

    pair_counts = Packed(
        texts_df.mapInArrow(count_partition_pairs, PAIRS.schema), PAIRS, groups
    )
    return materialise(pair_counts.grouped().applyInArrow(build_block, BLOCK))


def _decode_block(block: pa.Table, part: RecordLayout) -> Records:
    buffers = {
        name: pa.input_stream(block[name][0].as_buffer(), "zstd").read()
        for name in part.fields
    }
    return {
        name: np.frombuffer(buffers[name], dtype) for name, dtype in part.fields.items()
    }


def _slot_classes(
    block: pa.Table, messages: pa.Table | None, hub_classes: np.ndarray
) -> np.ndarray:
    """Return the class of each slot. Before any messages arrive, all non-hub words are in RARE_CLASS."""
    if messages is None:
        max_slot = max(
            _decode_block(block, WORDS)["own_slot"].max(),
            _decode_block(block, NEIGHBOURS)["sided_slot"].max() >> 1,
        )
        return np.append(
            hub_classes, np.full(int(max_slot) + 1 - len(hub_classes), RARE_CLASS)
        )
    return np.append(
        hub_classes, CLASSES.unpack(messages.sort_by("origin"))["word_class"]
    )


@dataclass(frozen=True)
class _ExchangeSweep:
    """One exchange iteration that reassigns the non-hub words by first-order gain."""

    number: int
    hub_classes: np.ndarray
    affinity: np.ndarray
    min_count: int

    def best_classes(
        self,
        words: Records,
        current_classes: np.ndarray,
        contexts: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return the highest-gain class for each word, given the classes of its neighbours."""
        context_affinity = np.vstack([self.affinity, self.affinity.T])[:, RARE_CLASS:]
        best = current_classes.copy()
        offsets = np.append(0, np.cumsum(words["degree"]))
        num_contexts = len(context_affinity)
        for start in range(0, len(current_classes), WORDS_AT_ONCE):
            batch = select(words, slice(start, start + WORDS_AT_ONCE))
            size = len(batch["token"])
            eligible = np.flatnonzero(batch["total"] >= self.min_count)
            span = slice(offsets[start], offsets[start + size])
            flat_indices = (
                np.repeat(np.arange(size) * num_contexts, batch["degree"])
                + contexts[span]
            )
            gains = (
                np.bincount(flat_indices, counts[span], size * num_contexts).reshape(
                    size, num_contexts
                )[eligible]
                @ context_affinity
            )
            # Round so that tie-breaking does not depend on floating-point error, which varies with block shape.
            best[start + eligible] = RARE_CLASS + gains.round(6).argmax(axis=1)
        return best

    def apply(self, block: pa.Table, messages: pa.Table | None) -> pa.Table:
        """Return the block's outgoing messages. The first row's `tally` holds pre-update pair counts and word counts."""
        words, neighbours, routes = (
            _decode_block(block, part) for part in (WORDS, NEIGHBOURS, LETTERS)
        )
        num_hubs = len(self.hub_classes)
        classes = len(self.affinity)
        slot_classes = _slot_classes(block, messages, self.hub_classes)
        current_classes = slot_classes[words["own_slot"]]
        slots = neighbours["sided_slot"]
        counts = neighbours["count"].astype(float)
        best = self.best_classes(
            words,
            current_classes,
            np.add.outer(slot_classes, [0, classes]).ravel()[slots],
            counts,
        )

        rows = np.append(np.arange(num_hubs), num_hubs + slot_classes[num_hubs:])
        num_rows = num_hubs + classes
        flat_indices = (np.add.outer(rows, [0, num_rows]).ravel() * classes)[
            slots
        ] + np.repeat(current_classes, words["degree"])
        word_counts = [
            np.count_nonzero(best != current_classes),
            np.count_nonzero(words["total"] >= self.min_count),
        ]
        stats = np.append(
            np.bincount(flat_indices, counts, 2 * num_rows * classes), word_counts
        )

        # Neighbours updated together can oscillate, so later sweeps each freeze a different quarter of the words.
        is_frozen = (
            mix64(words["token"].view(np.uint64) + np.uint64(self.number)) % 4 == 0
        ) & (self.number > 0)
        outgoing = {
            "group": routes["reader"],
            "word_class": np.where(is_frozen, current_classes, best)[routes["word"]],
        }
        outgoing = CLASSES.pack(outgoing, block["group"][0].as_py())
        return outgoing.append_column(
            "tally",
            pa.array(
                [zlib.compress(stats.tobytes(), 1), *[None] * (len(outgoing) - 1)]
            ),
        )

    def run(self, blocks: DataFrame, messages: Packed | None) -> DataFrame:
        """Run `apply` on every block, cogrouped with its incoming messages if there are any."""
        grouped = blocks.groupBy("group")
        schema = f"{CLASSES.schema}, tally binary"
        if messages is None:
            return grouped.applyInArrow(lambda block: self.apply(block, None), schema)
        return grouped.cogroup(messages.grouped()).applyInArrow(
            lambda block, incoming: self.apply(block, incoming), schema
        )


def _aggregate_sweep(
    sweep_df: DataFrame, hub_bigrams: np.ndarray, classes: int
) -> tuple[np.ndarray, float, float]:
    """Return bigram counts over hubs and non-hub classes, and how many non-hub words would move and are eligible to."""
    num_hubs = len(hub_bigrams)
    size = 2 * (num_hubs + classes) * classes + 2

    def sum_stats(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        blobs = (blob for batch in batches for blob in batch["tally"].to_pylist())
        return sum(
            (np.frombuffer(zlib.decompress(blob)) for blob in blobs), np.zeros(size)
        )

    totals = sum_over_partitions(
        sweep_df.select("tally").dropna().coalesce(cores(sweep_df)), sum_stats, size
    )
    left_counts, right_counts = totals[:-2].reshape(2, num_hubs + classes, classes)
    bigrams = np.hstack(
        [np.vstack([hub_bigrams, right_counts[:num_hubs].T]), left_counts]
    )
    bigrams[RARE_CLASS] = bigrams[:, RARE_CLASS] = 0
    return bigrams, *totals[-2:]


def run_distributed_exchange(
    texts_df: DataFrame,
    tokenise: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    hubs: HubVocabulary,
    hub_bigrams: np.ndarray,
    hub_classes: np.ndarray,
    classes: int,
    min_count: int,
) -> DataFrame:
    """Cluster the vocabulary, starting from `hub_classes`, and return each `token`, `count` and `word_class`."""
    groups = task_count(texts_df, 2 * int(hub_bigrams[RARE_CLASS].sum()), BLOCK_RECORDS)
    class_bigrams = count_class_bigrams(hub_bigrams, hub_classes, classes)
    messages = None
    likelihoods = []
    movable_hubs = range(RARE_CLASS + 1, len(hub_classes))

    def extract_vocabulary(block, incoming):
        words = _decode_block(block, WORDS)
        word_classes = _slot_classes(block, incoming, hub_classes)[
            words["own_slot"]
        ].astype(np.int32)
        return pa.table(
            {
                "token": words["token"],
                "count": words["total"],
                "word_class": word_classes,
            }
        )

    with cached(
        _blocks(texts_df, tokenise, hubs, groups).repartitionById(
            min(groups, MOST_TASKS), "group"
        )
    ) as blocks:
        # Materialise the cache first; until then the planner does not know its partitioning.
        blocks.count()
        for iteration in count():
            sweep = _ExchangeSweep(
                iteration,
                hub_classes,
                np.log(transitions(class_bigrams) / class_priors(class_bigrams)),
                min_count,
            )
            sweep_df = materialise(sweep.run(blocks, messages))
            messages = Packed(sweep_df.drop("tally"), CLASSES, groups)
            bigrams, num_moves, num_eligible = _aggregate_sweep(
                sweep_df, hub_bigrams, classes
            )
            old_classes = np.append(hub_classes, np.arange(classes))
            new_classes = run_exchange_sweep(
                bigrams, old_classes, classes, movable_hubs
            )
            hub_classes, class_bigrams = new_classes[
                : len(hub_classes)
            ], count_class_bigrams(bigrams, new_classes, classes)
            likelihoods.append(log_likelihood(class_bigrams))
            converged = num_moves + np.count_nonzero(
                new_classes != old_classes
            ) <= SETTLED_SHARE * (num_eligible + len(movable_hubs))
            if converged or iteration - np.argmax(likelihoods) >= PATIENCE:
                break
        non_hubs_df = (
            blocks.groupBy("group")
            .cogroup(messages.grouped())
            .applyInArrow(extract_vocabulary, VOCABULARY)
        )
        columns = (
            hubs.tokens,
            hub_bigrams.sum(axis=0).astype(np.int64)[hubs.rows],
            hub_classes[hubs.rows],
        )
        hubs_df = create_small_dataframe(
            texts_df.sparkSession,
            zip(*(column.tolist() for column in columns)),
            VOCABULARY,
        )
        return materialise(non_hubs_df.unionByName(hubs_df.filter("count > 0")))
