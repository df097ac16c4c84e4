"""Strict string parsers that return null for invalid input instead of raising."""

import math
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that CSV tools commonly write for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_BOOLEAN = r"\A(?i:true|false)\z"
_DATE_PARTS = ("yyyy", "MM", "dd")
_ISO_TIME = (
    r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})? *+\z"
)

# Bit flags for the column types that a value is compatible with.
_FITS_INTEGER = 1
_FITS_DECIMAL = 2
_FITS_BOOLEAN = 4


def finite_or_null(number: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = number.cast("double")
    return F.when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column) -> Column:
    """Parse a finite number with optional sign, fraction and exponent, ignoring leading and trailing spaces."""
    text = text.cast("string")
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_integer_id(text: Column) -> Column:
    """Parse a number as a long, truncating toward zero; null on overflow. Large ids keep full precision."""
    magnitude = F.abs(parse_decimal(text))
    truncated = F.trim(text).try_cast("decimal(38,18)").try_cast("long")
    return (
        F.when(text.rlike(_INTEGER), text.try_cast("long"))
        .when(magnitude < 1, F.lit(0).cast("long"))
        .when(magnitude < 1e19, truncated)
    )


def _to_iso_format(text: Column, pattern: str) -> Column:
    """Reformat a date (yyyy, MM and dd in any order) and optional time as ISO; null if it does not match `pattern`."""
    parts = re.split("(yyyy|MM|dd)", pattern)
    date_regex = "".join(
        f"([0-9]{{{len(part)}}})" if i % 2 else rf"\Q{part}\E"
        for i, part in enumerate(parts)
    )
    datetime_regex = rf"\A *+{date_regex}((?: [0-9:]++)?) *+\z"
    iso_template = "-".join(f"${parts[1::2].index(part) + 1}" for part in _DATE_PARTS)
    return F.when(
        text.rlike(datetime_regex),
        F.regexp_replace(text, datetime_regex, f"{iso_template}$4"),
    )


def parse_timestamp_ntz(text: Column, pattern: str | None = None) -> Column:
    """Parse a date with optional ` HH:mm:ss` as TIMESTAMP_NTZ. The date pattern defaults to `yyyy-MM-dd`.

    Patterns with fields other than yyyy, MM and dd use Spark's datetime parser and must also cover any time part.
    """
    text = text.cast("string")
    if pattern and sorted(re.findall("[A-Za-z]+", pattern)) != sorted(_DATE_PARTS):
        return F.try_to_timestamp(F.trim(text), F.lit(pattern)).cast("timestamp_ntz")
    if pattern:
        text = _to_iso_format(text, pattern)
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def lowered(text: Column) -> Column:
    """Convert to lowercase. ASCII text bypasses Spark's `lower`, which takes seconds to initialise in each JVM."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(
        is_ascii, F.translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(F.lower(text))


def token(text: Column) -> Column:
    """Convert to lowercase and trim surrounding whitespace, including tabs and line breaks."""
    return lowered(
        F.regexp_replace(text.cast("string"), r"(?U)\A\s++|(?<!\s)\s++\z", "")
    )


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def infer_column_type(text: Column) -> Column:
    """Aggregate a column to the first of integer, decimal, boolean and text that matches all non-null values."""
    type_flags = F.bit_and(
        F.when(text.rlike(_INTEGER), _FITS_INTEGER | _FITS_DECIMAL)
        .when(text.rlike(_DECIMAL), _FITS_DECIMAL)
        .when(text.rlike(_BOOLEAN), _FITS_BOOLEAN)
        .when(text.isNotNull(), 0)
    )
    return (
        F.when(type_flags == _FITS_INTEGER | _FITS_DECIMAL, "integer")
        .when(type_flags == _FITS_BOOLEAN, "boolean")
        .when(type_flags == 0, "text")
        .otherwise("decimal")
    )
