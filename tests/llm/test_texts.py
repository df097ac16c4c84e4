"""Test the executor-side helpers against pure Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.shards import RecordLayout
from fitloom.llm.texts import Texts, lookup_sorted, merge_spans
from tests.llm.corpora import lower, split

texts = st.lists(st.text("aZ9 \t\n\r\0_-é語\u00a0", max_size=90), max_size=6)


def to_word_lists(words) -> list[list[str]]:
    flat_words = [
        words.texts.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@settings(deadline=None)
@given(texts)
def test_words_and_terms_match_regex_tokenization(strings):
    batch = Texts.of(pa.array(["skipped", *strings], pa.string()).slice(1))
    assert to_word_lists(batch.words()) == [split(text) for text in strings]
    assert to_word_lists(batch.terms()) == [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)) for text in strings
    ]
    assert [
        words for chunk in batch.slices(40) for words in to_word_lists(chunk.words())
    ] == to_word_lists(batch.words())


def test_hashes_distinguish_words_of_any_length():
    words = [
        "x" * length + suffix for length in range(140) for suffix in ("a", "b", "\0")
    ]
    hashes = (
        Texts.of(pa.array([" ".join(words), "\n".join(reversed(words))]))
        .words()
        .hashes()
    )
    assert len(set(hashes)) == len(words) and (hashes == hashes[::-1]).all()


def test_merges_adjacent_spans_only_within_same_text():
    starts, ends = merge_spans(
        np.array([10, 0, 2, 1, 7]), np.array([12, 2, 5, 3, 10]), np.array([0, 10, 20])
    )
    assert list(zip(starts, ends)) == [(0, 5), (7, 10), (10, 12)]


def test_lookup_sorted_returns_default_for_missing_keys():
    assert lookup_sorted(
        np.array([-5, 3]), np.array([1, 2]), np.array([3, 35, -5, 4]), -1
    ).tolist() == [2, -1, 1, -1]


def test_record_pack_unpack_round_trip():
    layout = RecordLayout({"value": "i8", "name": "S3"})
    records = {
        "group": np.array([2, 0, 2]),
        "value": np.array([7, -8, 9]),
        "name": np.array([b"a", b"bb", b"ccc"]),
    }
    packed = layout.pack(records, origin=5)
    assert packed["group"].to_pylist() == [0, 2]
    unpacked = {
        name: values.tolist() for name, values in layout.unpack(packed.slice(1)).items()
    }
    assert unpacked == {"value": [7, 9], "name": [b"a", b"ccc"], "origin": [5, 5]}
