"""Exchange clustering on an in-memory matrix of bigram counts (Martin, Liermann and Ney 1998)."""

import numpy as np


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    one_hot = np.eye(n_classes)[classes]
    return one_hot.T @ bigrams @ one_hot


def log_likelihood(pair_counts: np.ndarray) -> float:
    """Return the class-dependent part of a class bigram model's log-likelihood."""
    return (
        _n_log_n(pair_counts).sum()
        - _n_log_n(pair_counts.sum(axis=0)).sum()
        - _n_log_n(pair_counts.sum(axis=1)).sum()
    )


def class_priors(pair_counts: np.ndarray) -> np.ndarray:
    """Return P(class) with add-one smoothing."""
    return (pair_counts.sum(axis=0) + 1) / (pair_counts.sum() + len(pair_counts))


def transitions(pair_counts: np.ndarray) -> np.ndarray:
    """Return P(class | previous class), interpolated with the class priors using Witten-Bell smoothing."""
    prior_weight = np.count_nonzero(pair_counts, axis=1, keepdims=True) + 1
    return (pair_counts + prior_weight * class_priors(pair_counts)) / (
        pair_counts.sum(axis=1, keepdims=True) + prior_weight
    )


def _log_likelihood_gains(
    pair_counts: np.ndarray, left: np.ndarray, right: np.ndarray, self_count: float
) -> np.ndarray:
    """Return the log-likelihood gain of adding a word to each class, given its left and right neighbour counts."""
    base = _n_log_n(pair_counts)
    diagonal = np.diag(pair_counts)
    row_gains = _n_log_n(pair_counts + right) - base
    col_gains = _n_log_n(pair_counts + left[:, None]) - base
    gains = (
        row_gains.sum(axis=1)
        + col_gains.sum(axis=0)
        - np.diag(row_gains)
        - np.diag(col_gains)
    )
    gains += _n_log_n(diagonal + left + right + self_count) - _n_log_n(diagonal)
    for marginals, delta in (
        (pair_counts.sum(axis=1) + left, right.sum()),
        (pair_counts.sum(axis=0) + right, left.sum()),
    ):
        gains -= _n_log_n(marginals + delta + self_count) - _n_log_n(marginals)
    return gains


def run_exchange_sweep(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int, words: range
) -> np.ndarray:
    """Return the classes after moving each of `words` to its best class. Words before the range keep singleton classes."""
    classes, pair_counts, n_fixed = (
        classes.copy(),
        count_class_bigrams(bigrams, classes, n_classes),
        words.start,
    )
    off_diagonal = bigrams - np.diag(np.diag(bigrams))

    def update_counts(
        word: int, left: np.ndarray, right: np.ndarray, sign: int
    ) -> None:
        pair_counts[classes[word]] += sign * right
        pair_counts[:, classes[word]] += sign * left
        pair_counts[classes[word], classes[word]] += sign * bigrams[word, word]

    for word in words:
        left, right = np.bincount(
            classes, off_diagonal[:, word], n_classes
        ), np.bincount(classes, off_diagonal[word], n_classes)
        update_counts(word, left, right, -1)
        classes[word] = (
            n_fixed
            + _log_likelihood_gains(pair_counts, left, right, bigrams[word, word])[
                n_fixed:
            ].argmax()
        )
        update_counts(word, left, right, 1)
    return classes


def run_exchange_clustering(
    bigrams: np.ndarray, n_classes: int, n_fixed: int, sweeps: int
) -> np.ndarray:
    """Assign each word to one of `n_classes` classes, running up to `sweeps` sweeps or until no word moves.

    The first `n_fixed` words keep singleton classes. The rest are initialised round-robin over the other classes.
    """
    classes = np.concatenate(
        [
            np.arange(n_fixed),
            n_fixed + np.arange(len(bigrams) - n_fixed) % (n_classes - n_fixed),
        ]
    )
    for _ in range(sweeps):
        previous = classes
        classes = run_exchange_sweep(
            bigrams, classes, n_classes, range(n_fixed, len(bigrams))
        )
        if (classes == previous).all():
            break
    return classes
