"""Brute-force NumPy and pandas reference implementations of the tabular jobs, sharing no code with the library."""

import hashlib
import math

import numpy as np
import pandas as pd

from tests.support.frames import table

POSITIVE_LABELS = {"y", "yes", "approved", "approve", "1", "true", "loanapproved"}
NEGATIVE_LABELS = {"n", "no", "rejected", "reject", "0", "false", "loandenied"}


def seeded_hash(*keys) -> str:
    return hashlib.md5(":".join(map(str, (42, *keys))).encode()).hexdigest()


def build_design_matrix(
    df: pd.DataFrame, train_mask: np.ndarray, scale: bool
) -> pd.DataFrame:
    """Return imputed numeric columns followed by one-hot encoded categoricals, fitted on the training rows."""
    numeric = df.select_dtypes("number").replace([np.inf, -np.inf], np.nan)
    numeric = numeric.fillna(numeric[train_mask].median())
    if scale:
        numeric = (numeric - numeric[train_mask].mean()) / numeric[train_mask].std(
            ddof=0
        ).replace(0, 1)
    columns = dict(numeric.add_prefix("num__").items())
    for name, categorical in df.select_dtypes(exclude="number").items():
        categorical = categorical.map(
            lambda value: str(value).lower() if isinstance(value, bool) else value
        )
        categorical = categorical.fillna(categorical[train_mask].mode()[0])
        columns |= {
            f"cat__{name}_{value}": categorical == value
            for value in sorted(set(categorical[train_mask]))
        }
    return pd.DataFrame(columns).astype(float)


def predict_least_squares(
    x_train: np.ndarray,
    y_train: np.ndarray,
    x_test: np.ndarray,
    standardise: bool = False,
) -> np.ndarray:
    """Return predictions from a minimum-norm least-squares fit with an unpenalised intercept."""
    x_train, y_train, x_test = (
        np.asarray(values, float) for values in (x_train, y_train, x_test)
    )
    non_constant = x_train.std(axis=0) > 1e-9
    x_train, x_test = x_train[:, non_constant], x_test[:, non_constant]
    mean = x_train.mean(axis=0)
    scale = x_train.std(axis=0) if standardise else 1
    coefficients = np.linalg.pinv((x_train - mean) / scale, rcond=1e-10) @ (
        y_train - y_train.mean()
    )
    return y_train.mean() + (x_test - mean) / scale @ coefficients


def load_students(folder: str) -> tuple[pd.DataFrame, pd.Series, np.ndarray]:
    """Return features, exam scores and the training mask for deduplicated students with a finite score."""
    df = table(folder, "student_records").drop_duplicates().set_index("student_id")
    df = df[np.isfinite(df.exam_score)].sort_index(key=lambda ids: ids.map(seeded_hash))
    return (
        df.drop(columns="exam_score"),
        df.exam_score,
        np.arange(len(df)) >= math.ceil(len(df) / 5),
    )


def load_loans(folder: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return features and labels for deduplicated, labelled loans, ordered by the seeded hash of the loan ID."""
    df = table(folder, "loan_applications").drop_duplicates().set_index("loan_id")
    df = df.sort_index(key=lambda ids: ids.map(seeded_hash))
    statuses = df.pop("loan_status").str.strip().str.lower()
    has_label = statuses.isin(POSITIVE_LABELS | NEGATIVE_LABELS)
    return df[has_label], statuses[has_label].isin(POSITIVE_LABELS).astype(int)


def logistic_probabilities(
    features: pd.DataFrame, labels: pd.Series, train_mask: np.ndarray, c: float
) -> pd.Series:
    """Fit class-balanced, L2-penalised logistic regression with Newton's method and return each row's probability."""
    matrix = np.column_stack([np.ones(len(features)), features])
    x_train = matrix[train_mask]
    y_train = labels.to_numpy()[train_mask]
    weights = c * len(y_train) / (2 * np.bincount(y_train)[y_train])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    beta = np.zeros(matrix.shape[1])
    for _ in range(60):
        probabilities = 0.5 + np.tanh(x_train @ beta / 2) / 2
        hessian = (
            x_train.T * weights * probabilities * (1 - probabilities)
        ) @ x_train + penalty
        beta -= np.linalg.solve(
            hessian, x_train.T @ (weights * (probabilities - y_train)) + penalty @ beta
        )
    return pd.Series(0.5 + np.tanh(matrix @ beta / 2) / 2, features.index)


def f1(labels, predictions) -> float:
    labels = np.asarray(labels, bool)
    predictions = np.asarray(predictions, bool)
    return 2 * (labels & predictions).sum() / max(labels.sum() + predictions.sum(), 1)


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum((axis[:, None] - axis) ** 2 for axis in np.asarray(points, float).T)
    )


def silhouettes(distances: np.ndarray, labels: np.ndarray) -> np.ndarray:
    membership = np.asarray(labels)[:, None] == np.unique(labels)
    sums = distances @ membership
    sizes = membership.sum(axis=0)
    cluster_size = membership @ sizes
    intra_dist = sums[membership] / np.maximum(cluster_size - 1, 1)
    inter_dist = np.where(membership, np.inf, sums / sizes).min(axis=1)
    return np.where(
        cluster_size > 1,
        (inter_dist - intra_dist)
        / np.maximum(np.maximum(intra_dist, inter_dist), 1e-300),
        0,
    )


def reference_dbscan(
    distances: np.ndarray, eps: float, min_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run textbook DBSCAN, visiting points in row order, and return cluster labels and the core point mask."""
    adjacency = distances <= eps
    is_core = adjacency.sum(axis=1) >= min_samples
    labels = np.full(len(distances), -1)
    for start in np.flatnonzero(is_core):
        frontier = [start] if labels[start] < 0 else []
        cluster = labels.max() + 1
        while len(frontier):
            reached = adjacency[frontier].any(axis=0) & (labels < 0)
            labels[reached], frontier = cluster, np.flatnonzero(reached & is_core)
    return labels, is_core


def load_valid_ratings(folder: str) -> pd.DataFrame:
    df = table(folder, "movie_ratings").dropna(subset=["user_id", "movie_id"])
    return df[np.isfinite(df.rating)].astype({"user_id": int, "movie_id": int})


def _top_k_per_user(
    scores: pd.DataFrame, k: int, decimals: int, column_names: list[str]
) -> pd.DataFrame:
    top_indices = np.argsort(
        -scores.round(decimals).fillna(-np.inf).to_numpy(), axis=1, kind="stable"
    )[:, :k]
    row_indices = np.repeat(np.arange(len(scores)), top_indices.shape[1])
    ranks = np.tile(np.arange(top_indices.shape[1]) + 1, len(scores))
    values = [
        scores.index[row_indices],
        ranks,
        scores.columns[top_indices.ravel()],
        scores.to_numpy()[row_indices, top_indices.ravel()],
    ]
    return pd.DataFrame(dict(zip(["user_id", "rank", *column_names], values))).dropna()


def compute_recommendations(
    ratings: pd.DataFrame, k: int = 10, rank: int = 20
) -> dict[str, pd.DataFrame]:
    """Compute user neighbours and top-k user-based, item-based and SVD recommendations from the dense rating matrix."""
    pivoted = ratings.pivot_table(
        index="user_id", columns="movie_id", values="rating", fill_value=0.0
    )
    matrix = pivoted.to_numpy()
    seen = pivoted.to_numpy() > 0

    def cosine_similarities(vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300
        )
        return np.where(
            (unit @ unit.T > 0) & ~np.eye(len(vectors), dtype=bool),
            unit @ unit.T,
            np.nan,
        )

    def recommend_top_k(
        scores: np.ndarray, eligible: np.ndarray | bool, decimals: int
    ) -> pd.DataFrame:
        candidates = pd.DataFrame(
            np.where(eligible & ~seen, scores, np.nan), pivoted.index, pivoted.columns
        )
        return _top_k_per_user(candidates, k, decimals, ["movie_id", "score"])

    neighbours = _top_k_per_user(
        pd.DataFrame(cosine_similarities(matrix), pivoted.index, pivoted.index),
        25,
        9,
        ["neighbour_id", "similarity"],
    )
    weights = np.zeros((len(pivoted), len(pivoted)))
    weights[
        *(
            pivoted.index.get_indexer(neighbours[id_col])
            for id_col in ("user_id", "neighbour_id")
        )
    ] = neighbours.similarity
    support = weights @ seen
    item_scores = (matrix * seen) @ np.nan_to_num(cosine_similarities(matrix.T))
    u, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)
    num_factors = max(2, min(rank, min(matrix.shape) - 1))
    return {
        "neighbours": neighbours,
        "user_based": recommend_top_k(
            weights @ (matrix * seen) / np.maximum(support, 1e-300), support > 0, 9
        ),
        "item_based": recommend_top_k(item_scores, item_scores > 0, 6),
        "svd": recommend_top_k(
            u[:, :num_factors] * singular_values[:num_factors] @ vt[:num_factors],
            True,
            6,
        ),
    }


def precision_per_user(ratings: pd.DataFrame) -> pd.DataFrame:
    hashes = list(map(seeded_hash, ratings.user_id, ratings.movie_id))
    shuffled = ratings.assign(ticket=hashes).sort_values(["ticket", "rating"])
    holdout = shuffled[
        shuffled.groupby("user_id").rating.transform("size") >= 5
    ].drop_duplicates("user_id")
    recommendations = compute_recommendations(ratings.drop(holdout.index))
    result = holdout.loc[holdout.rating >= 4, ["user_id", "movie_id"]]
    relevant_pairs = pd.MultiIndex.from_frame(result)
    for name in ("user_based", "item_based", "svd"):
        result[f"{name}_precision_at_k"] = (
            relevant_pairs.isin(
                list(zip(recommendations[name].user_id, recommendations[name].movie_id))
            )
            / 10
        )
    return result.rename(columns={"movie_id": "held_out_movie_id"})
