"""A common interface to MLlib estimators, so that the same hyperparameter search can tune any of them.

A learner is a function that takes a `TrainingSet` and keyword hyperparameters and returns a fitted model.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.randomness import SEED
from fitloom.functions.scores import apply_threshold, array_argmax
from fitloom.operators.encoding import nominal
from fitloom.operators.labels import balanced_weights, label_to_index, index_to_label
from fitloom.operators.least_squares import fit_subsets, linear_predictions

# The maximum tree depth that MLlib supports.
UNLIMITED_DEPTH = 30
BINARY_CLASSES = (0, 1)

# Regression targets are much more granular than class labels, so they need more split candidates.
REGRESSION_BINS = 64
# Boosted trees have few nodes, so they can afford even more bins.
BOOSTING_BINS = 256
# Above this depth, cache node IDs per row to avoid sending and traversing the trees on every pass.
SHALLOW_DEPTH = 10


@dataclass(frozen=True)
class TrainingSet:
    """Rows of `features` and `label`, with the feature count and the row count per class in class order.

    Learners that do their own sampling also need a `ticket` column holding a hash of the row key.
    """

    rows: DataFrame
    width: int
    class_sizes: Mapping

    @property
    def classes(self) -> tuple:
        """The class labels, in the same order as the predicted probabilities."""
        return tuple(self.class_sizes)

    def class_weights(self, class_weight: str) -> list[float]:
        """Return the sample weight for each class.

        `balanced` gives all classes the same total weight. `positive` keeps class 0 at weight 1 and
        scales class 1 to the same total.
        """
        sizes = self.class_sizes
        weights = {
            "none": {},
            "balanced": balanced_weights(
                {label: size for label, size in sizes.items() if size}
            ),
            "positive": {1: max(sizes.get(0, 0), 1) / max(sizes.get(1, 0), 1)},
        }[class_weight]
        return [weights.get(label, 1.0) for label in sizes]

    def indexed(self, class_weight: str = "none") -> DataFrame:
        """Return the rows with an indexed `label` and a `weight` from `class_weights`, for MLlib classifiers."""
        index = label_to_index(F.col("label"), self.classes)
        return self.rows.select(
            *self.rows.drop("label").columns,
            index.cast("double").alias(
                "label", metadata=nominal(max(len(self.classes), 2))
            ),
            F.get(F.lit(self.class_weights(class_weight)), index).alias("weight"),
        )


class FittedModel(Protocol):
    """The interface of a model returned by a learner."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add `prediction` and any model-specific output columns to a DataFrame with `features`."""

    def importances(self) -> np.ndarray:
        """Return the importance of each feature."""


def with_predictions(scored_df: DataFrame, classes: Sequence) -> DataFrame:
    """Derive `prediction` from `probabilities`. For 0/1 labels, also add the `probability` of class 1."""
    probabilities = F.col("probabilities")
    if classes == BINARY_CLASSES:
        return scored_df.withColumns(
            {
                "probability": probabilities[1],
                "prediction": index_to_label(
                    apply_threshold(probabilities[1]), classes
                ),
            }
        )
    return scored_df.withColumn(
        "prediction", index_to_label(array_argmax(probabilities), classes)
    )


@dataclass(frozen=True)
class Regressor:
    """A fitted regression model."""

    model: Model

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column."""
        return self.model.transform(df)

    def importances(self) -> np.ndarray:
        """Return the impurity-based feature importances."""
        return self.model.featureImportances.toArray()


@dataclass(frozen=True)
class LinearModel:
    """A linear model whose `weights` hold the intercept followed by one coefficient per feature."""

    weights: np.ndarray

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column."""
        return df.withColumn(
            "prediction", linear_predictions(F.col("features"), self.weights[None])[0]
        )

    def importances(self) -> np.ndarray:
        """Return the absolute coefficients."""
        return np.abs(self.weights[1:])


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier and the label for each class index."""

    model: Model
    classes: Sequence

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probabilities` and `prediction`. For 0/1 labels, also add the `probability` of class 1."""
        scored_df = self.model.transform(df).select(
            *df.columns, vector_to_array("probability").alias("probabilities")
        )
        return with_predictions(scored_df, self.classes)

    def importances(self) -> np.ndarray:
        """Return impurity-based importances for tree models, or mean absolute coefficients otherwise."""
        if hasattr(self.model, "featureImportances"):
            return self.model.featureImportances.toArray()
        return np.abs(self.model.coefficientMatrix.toArray()).mean(axis=0)


def logistic(
    training: TrainingSet, c: float = 1.0, class_weight: str = "none"
) -> Classifier:
    """Minimise |w|^2 / 2 + c * sum(weight * log loss) on unscaled features, with an unpenalised intercept."""
    estimator = LogisticRegression(
        regParam=1 / (c * sum(training.class_sizes.values())),
        standardization=False,
        weightCol="weight",
        maxIter=3000,
        tol=1e-8,
    )
    return Classifier(estimator.fit(training.indexed(class_weight)), training.classes)


def fit_softmax(
    training: TrainingSet, penalty: float = 1e-3, iterations: int = 100
) -> Classifier:
    """Fit multinomial logistic regression with an L2 penalty on standardised features."""
    estimator = LogisticRegression(
        family="multinomial", regParam=penalty, maxIter=iterations, tol=1e-4
    )
    return Classifier(estimator.fit(training.indexed()), training.classes)


def _with_lazy_trees(estimator_type: type, model_type: type) -> type:
    """Subclass a forest estimator so that its model creates Python tree wrappers lazily.

    By default PySpark wraps every tree when the model is created, which for hundreds of small trees takes
    longer than training them. `_create_model` is private; PySpark versions without it return an equivalent
    standard model.
    """

    class LazyModel(model_type):
        @property
        def trees(self) -> list:
            return super().trees

    class LazyEstimator(estimator_type):
        def _create_model(self, java_model) -> LazyModel:
            return LazyModel(java_model)

    return LazyEstimator


_ForestClassifier = _with_lazy_trees(
    RandomForestClassifier, RandomForestClassificationModel
)
_ForestRegressor = _with_lazy_trees(RandomForestRegressor, RandomForestRegressionModel)


def _forest_params(
    trees: int,
    max_depth: int,
    min_leaf: int = 1,
    split_features: str | float = "sqrt",
    seed: int = SEED,
) -> dict:
    return {
        "numTrees": trees,
        "maxDepth": max_depth,
        "minInstancesPerNode": min_leaf,
        "featureSubsetStrategy": str(split_features),
        "cacheNodeIds": max_depth > SHALLOW_DEPTH,
        "seed": seed,
    }


def _boosting_params(
    trees: int,
    max_depth: int,
    rate: float,
    row_share: float = 1.0,
    column_share: float = 1.0,
) -> dict:
    return {
        "maxIter": trees,
        "maxDepth": max_depth,
        "stepSize": rate,
        "subsamplingRate": float(row_share),
        "featureSubsetStrategy": str(float(column_share)),
        "seed": SEED,
    }


def fit_forest_classifier(
    training: TrainingSet, class_weight: str = "none", **shape
) -> Classifier:
    """Fit a random forest classifier configured by `trees`, `max_depth`, `min_leaf` and `split_features`."""
    estimator = _ForestClassifier(weightCol="weight", **_forest_params(**shape))
    return Classifier(estimator.fit(training.indexed(class_weight)), training.classes)


def fit_linear_regressor(
    training: TrainingSet, standardise: bool = True
) -> LinearModel:
    """Fit exact least squares with an intercept. See `least_squares.fit_subsets`."""
    return LinearModel(
        fit_subsets(
            training.rows, training.width, [range(training.width)], standardise
        )[0]
    )


def fit_forest_regressor(training: TrainingSet, **shape) -> Regressor:
    """Fit a random forest regressor with the same tree parameters as `fit_forest_classifier`."""
    return Regressor(
        _ForestRegressor(maxBins=REGRESSION_BINS, **_forest_params(**shape)).fit(
            training.rows
        )
    )


def fit_boosted_regressor(training: TrainingSet, rate: float, **shape) -> Regressor:
    """Fit squared-error gradient boosting configured by `trees`, `max_depth`, `row_share` and `column_share`."""
    # MLlib fits its trees to twice the residual, so halve the step size to match the conventional learning rate.
    return Regressor(
        GBTRegressor(
            maxBins=BOOSTING_BINS, **_boosting_params(rate=rate / 2, **shape)
        ).fit(training.rows)
    )
