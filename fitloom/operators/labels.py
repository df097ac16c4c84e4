"""Class counts, label indexing, class weights and binary label parsing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.functions.parsing import parse_decimal
from fitloom.operators.joins import lookup_join
from fitloom.runtime import collect_bounded, materialise, create_small_dataframe

MAX_CLASSES = 100_000

# Recognised string values for positive and negative labels.
POSITIVE_TOKENS = ("y", "yes", "approved", "approve", "1", "true", "loanapproved")
NEGATIVE_TOKENS = ("n", "no", "rejected", "reject", "0", "false", "loandenied")


def class_sizes(df: DataFrame, label_col: str) -> dict:
    """Return the row count of each class, sorted by label."""
    counts_df = df.filter(F.col(label_col).isNotNull()).groupBy(label_col).count()
    return dict(
        sorted(collect_bounded(counts_df, MAX_CLASSES, f"classes in {label_col}"))
    )


def minority_class(sizes: Mapping) -> object:
    """Return the class with the fewest rows, breaking ties by the smallest label."""
    return min(sizes, key=lambda label: (sizes[label], label), default=None)


def balanced_weights(sizes: Mapping) -> dict:
    """Return per-class row weights that give every class the same total and average 1 over all rows."""
    total = sum(sizes.values())
    return {label: total / (len(sizes) * size) for label, size in sizes.items()}


def class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Return each class's row count, balanced weight, one-vs-rest weight and minority class flag."""
    sizes = class_sizes(df, label_col)
    total = sum(sizes.values())
    weights = balanced_weights(sizes)
    minority_label = minority_class(sizes)
    rows = [
        (label, size, weights[label], (total - size) / size, label == minority_label)
        for label, size in sizes.items()
    ]
    stats_ddl = "row_count long, balanced_weight double, positive_weight double, is_rarest boolean"
    return create_small_dataframe(
        df.sparkSession,
        rows,
        StructType([df.schema[label_col], *StructType.fromDDL(stats_ddl)]),
    )


def label_to_index(label: Column, classes: Sequence) -> Column:
    """Return the label's zero-based index in `classes`, or -1 if it is not found."""
    return (F.array_position(F.lit(list(classes)), label) - 1).cast("int")


def index_to_label(index: Column, classes: Sequence) -> Column:
    """Return the label at `index` in `classes`. This is the inverse of `label_to_index`."""
    return F.get(F.lit(list(classes)), index.cast("int"))


def parse_binary_label(text: Column) -> Column:
    """Parse a yes/no token as 1 or 0, ignoring case and surrounding whitespace. Other values give null."""

    def matches_any(tokens: Sequence[str]) -> Column:
        return text.cast("string").rlike(
            rf"\A(?U:\s)*+(?i:{'|'.join(tokens)})(?U:\s)*+\z"
        )

    return F.when(matches_any(NEGATIVE_TOKENS), 0).when(matches_any(POSITIVE_TOKENS), 1)


def infer_binary_mappings(values_df: DataFrame, source_col: str) -> DataFrame:
    """Infer a mapping from each source's distinct `raw_value` strings to a 0/1 `label`.

    `rule` is the first match of: `rejected` if any value is empty; `numeric` if all are the numbers
    0 or 1; with two or more recognised tokens, `tokens` if all values are recognised and `rejected`
    if not; `order` for exactly two values, with the smaller mapped to 0; otherwise `rejected`.
    """
    raw_value = F.col("raw_value")
    distinct_df = materialise(values_df.select(source_col, raw_value).distinct())
    distinct_count = F.count("*")
    recognised_count = F.count(parse_binary_label(raw_value))
    rules_df = distinct_df.groupBy(source_col).agg(
        F.when(F.bool_or(raw_value == ""), "rejected")
        .when(
            F.count_if(parse_decimal(raw_value).isin(0, 1)) == distinct_count, "numeric"
        )
        .when(
            recognised_count >= 2,
            F.when(recognised_count == distinct_count, "tokens").otherwise("rejected"),
        )
        .when(distinct_count == 2, "order")
        .otherwise("rejected")
        .alias("rule"),
        F.min(raw_value).alias("smallest"),
    )
    rule = F.col("rule")
    label = (
        F.when(rule == "numeric", parse_decimal(raw_value).cast("int"))
        .when(rule == "tokens", parse_binary_label(raw_value))
        .when(rule == "order", (raw_value != F.col("smallest")).cast("int"))
    )
    return lookup_join(distinct_df, rules_df, [source_col]).select(
        source_col, raw_value, rule, label.alias("label")
    )
