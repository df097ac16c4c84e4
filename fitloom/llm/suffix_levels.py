"""An incremental index of suffix arrays whose sizes are distinct powers of two (Bentley and Saxe 1980)."""

from dataclasses import dataclass

import numpy as np

from fitloom.llm.texts import run_start_mask


def _extract_prefixes(
    text: np.ndarray, starts: np.ndarray, prefix_length: int
) -> np.ndarray:
    return np.ndarray(
        len(text) - prefix_length + 1, f"S{prefix_length}", text, strides=(1,)
    )[starts]


def _argsort_prefixes(prefixes: np.ndarray) -> np.ndarray:
    """Argsort prefixes, presorting by their first eight bytes as integers to speed up the slower string sort."""
    presort_order = np.argsort(prefixes.astype("S8").view(">u8").astype(np.uint64))
    return presort_order[np.argsort(prefixes.take(presort_order), kind="stable")]


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes of a text sorted by their distinct `prefixes`, each with the first document that contains it."""

    text: np.ndarray
    starts: np.ndarray
    docs: np.ndarray
    prefixes: np.ndarray
    batches: int = 1

    def scan(self, sorted_prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up sorted prefixes in one forward pass, returning the indices of those found and their document ids."""
        positions = self.prefixes.searchsorted(sorted_prefixes)
        num_in_bounds = positions.searchsorted(len(self.prefixes))
        matches = np.flatnonzero(
            self.prefixes.take(positions[:num_in_bounds])
            == sorted_prefixes[:num_in_bounds]
        )
        return matches, self.docs[positions[matches]]

    def merge(self, newer: "SuffixArray") -> "SuffixArray":
        """Merge two suffix arrays into one over both texts. A stable sort of two sorted runs takes linear time."""
        prefixes = np.concatenate([self.prefixes, newer.prefixes])
        order = np.argsort(prefixes, kind="stable")
        prefixes.sort(kind="stable")
        starts = np.concatenate([self.starts, newer.starts + len(self.text)])[order]
        doc_ids = np.concatenate([self.docs, newer.docs])[order]
        text = np.concatenate([self.text, newer.text])
        return SuffixArray(
            text, starts, doc_ids, prefixes, self.batches + newer.batches
        )


class LeveledSuffixIndex:
    """Finds the first document containing each `depth`-byte substring. Batches must be added in document order.

    After n batches there are at most log2(n) + 1 levels, and each suffix has been merged at most that many times.
    """

    def __init__(self, depth: int):
        self.depth = depth
        self.levels: list[SuffixArray] = []

    def add(
        self, text: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Index suffixes given in document order and return, for each, the first document that contains its prefix."""
        prefixes = _extract_prefixes(text, starts, self.depth)
        order = _argsort_prefixes(prefixes)
        is_run_start = run_start_mask(prefixes.take(order))
        first_idx = np.minimum.reduceat(order, np.flatnonzero(is_run_start))
        sorted_prefixes = prefixes.take(first_idx)
        first_docs = doc_ids[first_idx]
        is_new = np.ones(len(first_idx), bool)
        for level in self.levels:
            matches, level_docs = level.scan(sorted_prefixes)
            first_docs[matches], is_new[matches] = level_docs, False

        level = SuffixArray(
            text,
            starts[first_idx[is_new]],
            first_docs[is_new],
            sorted_prefixes.compress(is_new),
        )
        while self.levels and self.levels[-1].batches == level.batches:
            level = self.levels.pop().merge(level)
        self.levels.append(level)

        first_doc_per_suffix = np.empty_like(doc_ids)
        first_doc_per_suffix[order] = first_docs[np.cumsum(is_run_start) - 1]
        return first_doc_per_suffix
