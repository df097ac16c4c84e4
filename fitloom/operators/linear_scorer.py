"""A linear model and its preprocessing, persisted as a single JSON document."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.encoding import Encoder, fit_encoder
from fitloom.operators.least_squares import fit_subsets
from fitloom.runtime import create_small_dataframe
from fitloom.sources.csv_files import translate_missing_path_error


@dataclass(frozen=True)
class LinearScorer:
    """A feature encoder with the intercept and coefficients fitted on its output."""

    encoder: Encoder
    weights: Sequence[float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "LinearScorer":
        """Fit minimum-norm least squares on standardised numeric and one-hot encoded features."""
        encoder = fit_encoder(train_df, scale=True)
        num_features = len(encoder.names)
        return cls(
            encoder,
            fit_subsets(encoder.encode(train_df), num_features, [range(num_features)])[
                0
            ].tolist(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearScorer":
        """Load a model written by `save`."""
        with translate_missing_path_error(path):
            payload = json.loads(spark.read.text(path).first().value)
        return cls(Encoder.from_dict(payload["encoder"]), payload["weights"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new path. An existing model is never overwritten, as a streaming query may depend on it."""
        create_small_dataframe(
            spark, [(json.dumps(asdict(self)),)], "value string"
        ).write.text(path)

    def prediction(self) -> Column:
        """Return the prediction as a native column expression over `inputs`, for batch or streaming use."""
        weights = iter(self.weights)
        total = F.lit(next(weights))
        for numeric_feature in self.encoder.numbers:
            total += numeric_feature.scaled() * next(weights)
        for categorical_feature in self.encoder.categories:
            values = list(categorical_feature.values)
            coefficient_map = F.map_from_arrays(
                F.lit(values), F.lit(list(islice(weights, len(values))))
            )
            total += F.coalesce(
                F.try_element_at(coefficient_map, categorical_feature.filled()),
                F.lit(0.0),
            )
        return total
