"""Feature encoding: impute missing values, standardise numeric inputs and one-hot encode categorical ones.

Encoders are fitted on the `inputs` struct of a table of examples (see `cleaning.to_examples`).
MLlib's Imputer and StandardScaler are not used because they compute an approximate median and the
sample standard deviation; this module uses the exact median and the population standard deviation.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fitloom.functions.parsing import finite_or_null
from fitloom.functions.roles import quote_identifier
from fitloom.operators.cleaning import numeric_columns
from fitloom.operators.medians import (
    exact_medians,
    count_rows_per_scope,
    unpivot_with_scopes,
)
from fitloom.runtime import collect_bounded, run_concurrently

# Every category becomes a model coefficient, so cardinality is capped to bound the model size.
MAX_CATEGORIES = 200_000


def _input_field(column: str) -> Column:
    return F.col("inputs").getField(column)


@dataclass(frozen=True)
class NumericEncoding:
    """Imputation and scaling parameters for one numeric input."""

    column: str
    median: float
    mean: float = 0.0
    scale: float = 1.0

    def filled(self) -> Column:
        """Return the input with null and non-finite values replaced by the median."""
        return F.expr(self._filled_sql())

    def scaled(self) -> Column:
        """Return the imputed input, standardised if the encoder was fitted with scaling."""
        return F.expr(f"({self._filled_sql()} - {self.mean!r}D) / {self.scale!r}D")

    def _filled_sql(self) -> str:
        # A SQL string takes one JVM call instead of dozens; a model search builds this per column and fold.
        value = f"double(inputs.{quote_identifier(self.column)})"
        return f"if(abs({value}) < double('inf'), {value}, {self.median!r}D)"


@dataclass(frozen=True)
class CategoricalEncoding:
    """The imputation value and sorted training categories of one categorical input."""

    column: str
    mode: str
    values: Sequence[str]

    def filled(self) -> Column:
        """Return the input as a string, with nulls replaced by the mode."""
        return F.coalesce(_input_field(self.column).cast("string"), F.lit(self.mode))


@dataclass(frozen=True)
class Encoder:
    """A fitted feature encoder. Numeric features come first, then one indicator per training category."""

    numbers: Sequence[NumericEncoding]
    categories: Sequence[CategoricalEncoding] = ()

    @classmethod
    def plain(cls, examples: DataFrame) -> "Encoder":
        """Create a passthrough encoder for inputs that are all finite numbers and need no fitting."""
        return cls(
            [
                NumericEncoding(name, median=0.0)
                for name in examples.schema["inputs"].dataType.names
            ]
        )

    @classmethod
    def from_dict(cls, data: dict) -> "Encoder":
        """Deserialise an encoder from the output of `dataclasses.asdict`."""
        return cls(
            [NumericEncoding(**fields) for fields in data["numbers"]],
            [CategoricalEncoding(**fields) for fields in data["categories"]],
        )

    @property
    def names(self) -> list[str]:
        """The name of each feature."""
        indicators = [
            f"cat__{encoding.column}_{value}"
            for encoding in self.categories
            for value in encoding.values
        ]
        return [f"num__{encoding.column}" for encoding in self.numbers] + indicators

    @property
    def origins(self) -> list[str]:
        """The source column of each feature."""
        indicators = [
            encoding.column for encoding in self.categories for _ in encoding.values
        ]
        return [encoding.column for encoding in self.numbers] + indicators

    def encode(self, examples: DataFrame) -> DataFrame:
        """Add a `features` MLlib vector column. A category not seen in training encodes as all zeros."""
        numeric_cols = {
            f"_number{i}": encoding.scaled() for i, encoding in enumerate(self.numbers)
        }
        string_cols = {
            f"_text{i}": encoding.filled() for i, encoding in enumerate(self.categories)
        }
        index_cols = [f"{name}_code" for name in string_cols]
        one_hot_cols = [f"{name}_flags" for name in string_cols]
        df = examples.withColumns({**numeric_cols, **string_cols})
        if string_cols:
            labels = [list(encoding.values) for encoding in self.categories]
            df = StringIndexerModel.from_arrays_of_labels(
                labels, list(string_cols), index_cols, "keep"
            ).transform(df)
            # PySpark pads all label lists to the longest, so clamp the index of unseen values to each list's
            # length. Replacing the metadata stops MLlib from naming indicators after values, which may be empty.
            clamped_indices = [
                F.least(index_col, F.lit(float(len(values)))).alias(
                    index_col, metadata=nominal(len(values) + 1)
                )
                for index_col, values in zip(index_cols, labels)
            ]
            df = df.select(*examples.columns, *numeric_cols, *clamped_indices)
            df = (
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
                .fit(df)
                .transform(df)
            )
        df = VectorAssembler(
            inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
        ).transform(df)
        return df.select(*examples.columns, "features")

    def point(self) -> Column:
        """Return only the numeric features, as the array that the clustering operators expect."""
        return F.array(*(encoding.scaled() for encoding in self.numbers))

    def entries(self) -> Column:
        """Return an array of (feature, value) structs for all numeric features and the non-zero indicators."""
        pairs = [
            (F.lit(f"num__{encoding.column}"), encoding.scaled())
            for encoding in self.numbers
        ] + [
            (
                F.concat(F.lit(f"cat__{encoding.column}_"), encoding.filled()),
                F.when(encoding.filled().isin(*encoding.values), 1.0),
            )
            for encoding in self.categories
        ]
        entries = F.array(
            *(
                F.struct(name.alias("feature"), value.alias("value"))
                for name, value in pairs
            )
        )
        typed_entries = entries.cast("array<struct<feature:string,value:double>>")
        return F.filter(typed_entries, lambda entry: entry["value"].isNotNull())


def nominal(values: int) -> dict:
    """Build column metadata that declares the number of categories, which saves MLlib a pass over the data."""
    return {"ml_attr": {"type": "nominal", "num_vals": values}}


def _compute_moments(
    examples: DataFrame, columns: Sequence[str], scopes: Sequence[Column]
) -> dict[int, list[Row]]:
    def aggregate_scope(scope_idx: int) -> Column:
        in_scope = F.col("scopes")[scope_idx]
        value = F.when(in_scope, F.col("value"))
        return F.struct(
            F.try_divide(F.count(value), F.count_if(in_scope)).alias("present"),
            F.avg(value).alias("mean"),
            F.var_pop(value).alias("variance"),
            (F.min(value) == F.max(value)).alias("constant"),
        )

    unpivoted = unpivot_with_scopes(
        examples, [finite_or_null(_input_field(name)) for name in columns], scopes
    )
    return dict(
        unpivoted.groupBy("column")
        .agg(F.array(*map(aggregate_scope, range(len(scopes)))))
        .collect()
    )


def _build_scaled_encoding(column: str, median: float, moments: Row) -> NumericEncoding:
    """Derive the post-imputation mean and standard deviation from the moments of the non-missing values."""
    if moments.constant:
        return NumericEncoding(column, median, mean=median)
    shift = median - moments.mean
    missing_fraction = 1 - moments.present
    stddev = math.sqrt(
        moments.present * (moments.variance + missing_fraction * shift * shift)
    )
    return NumericEncoding(
        column, median, moments.mean + missing_fraction * shift, stddev or 1.0
    )


def _fit_numeric_encodings(
    examples: DataFrame, columns: Sequence[str], scopes: Sequence[Column], scale: bool
) -> list[list[NumericEncoding]]:
    if not columns:
        return [[] for _ in scopes]
    medians, moments = run_concurrently(
        examples.sparkSession,
        lambda: exact_medians(
            examples, [_input_field(name) for name in columns], scopes
        ),
        lambda: _compute_moments(examples, columns, scopes) if scale else None,
    )
    return [
        [
            (
                _build_scaled_encoding(name, median, moments[col_idx][scope_idx])
                if scale
                else NumericEncoding(name, median)
            )
            for col_idx, (name, median) in enumerate(zip(columns, medians[scope_idx]))
            if median is not None
        ]
        for scope_idx in range(len(scopes))
    ]


def _fit_categorical_encodings(
    examples: DataFrame, columns: Sequence[str], scopes: Sequence[Column]
) -> list[list[CategoricalEncoding]]:
    encodings_by_scope = [[] for _ in scopes]
    if not columns:
        return encodings_by_scope
    unpivoted = unpivot_with_scopes(
        examples, [_input_field(name).cast("string") for name in columns], scopes
    )
    counts_df = (
        unpivoted.dropna(subset="value")
        .groupBy("column", "value")
        .agg(count_rows_per_scope(len(scopes)))
    )
    counts = sorted(
        collect_bounded(
            counts_df, MAX_CATEGORIES, "categories; is an id among the features?"
        )
    )
    for scope_idx, encodings in enumerate(encodings_by_scope):
        for col_idx, name in enumerate(columns):
            value_counts = {
                value: scope_counts[scope_idx]
                for column, value, scope_counts in counts
                if column == col_idx and scope_counts[scope_idx]
            }
            if value_counts:
                encodings.append(
                    CategoricalEncoding(
                        name,
                        max(value_counts, key=value_counts.get),
                        list(value_counts),
                    )
                )
    return encodings_by_scope


def fit_encoders(
    examples: DataFrame, scopes: Sequence[Column], scale: bool = False
) -> list[Encoder]:
    """Fit one encoder per scope (a predicate selecting its training rows), sharing passes over the data.

    Ties for the mode go to the smallest category. An input with no training values is dropped.
    """
    input_schema = examples.schema["inputs"].dataType
    numeric_cols = numeric_columns(input_schema)
    numeric_encodings, categorical_encodings = run_concurrently(
        examples.sparkSession,
        lambda: _fit_numeric_encodings(examples, numeric_cols, scopes, scale),
        lambda: _fit_categorical_encodings(
            examples,
            [name for name in input_schema.names if name not in numeric_cols],
            scopes,
        ),
    )
    return [
        Encoder(*encodings)
        for encodings in zip(numeric_encodings, categorical_encodings)
    ]


def fit_encoder(examples: DataFrame, scale: bool = False) -> Encoder:
    """Fit an encoder on all the given examples."""
    return fit_encoders(examples, [F.lit(True)], scale)[0]
