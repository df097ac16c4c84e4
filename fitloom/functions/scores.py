"""Column expressions that convert scores to predictions, ratios and stable sort keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLD = 0.5


def apply_threshold(probability: Column, threshold: float = THRESHOLD) -> Column:
    """Return 1 if the probability is at or above the threshold, otherwise 0."""
    return (probability >= threshold).cast("int")


def array_argmax(scores: Column) -> Column:
    """Return the 0-based index of the first maximum in an array."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_sort_key(score: Column, decimals: int) -> Column:
    """Return a sort key that compares scores to `decimals` places, so floating-point noise does not affect order."""
    return F.rint(score * 10.0**decimals)
