"""Column expressions for text processing."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SPANS_SCHEMA = "array<struct<start: int, end: int>>"
REPLACEMENT_CHARACTER = "�"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once even if `body` uses it for each element of an array."""
    return F.transform(F.array(value), body)[0]


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def utf8_bytes(name: str = "text") -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return text_or_empty(name).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    # Splitting on a single literal character avoids the regex engine.
    return F.array_remove(F.split(text, " "), "")


def word_count(text: Column) -> Column:
    """Count the `words` in a text."""
    return F.size(words(text)).cast("long")


def total(values: Column, func: Callable[[Column], Column]) -> Column:
    """Sum the results of applying `func` to each element of an array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + func(x))


def _slices_between_spans(data: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data)))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )


def remove_spans_from_bytes(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint byte spans and return the remaining bytes. A span may split a multi-byte character."""
    return F.array_join(
        let(text.cast("binary"), lambda data: _slices_between_spans(data, spans)), ""
    ).cast("binary")


def remove_spans_from_text(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint byte spans from a text, along with any partial UTF-8 characters they leave."""

    def trim_partial_chars(segment: Column) -> Column:
        repaired = F.btrim(F.make_valid_utf8(segment), F.lit(REPLACEMENT_CHARACTER))
        return F.when(F.is_valid_utf8(segment), segment).otherwise(repaired)

    segments = let(text.cast("binary"), lambda data: _slices_between_spans(data, spans))
    return F.when(
        F.size(spans) > 0, F.array_join(F.transform(segments, trim_partial_chars), "")
    ).otherwise(text)
