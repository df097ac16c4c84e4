"""Line-first quality rules: drop the bad lines, then the documents that lose too much by it.

Everything is a built-in expression over one row, so the corpus is scanned once and never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.columns import WHITESPACE_CHARS, let, text_or_empty, total, words

SYMBOLS = "#*$%&|<>"
SENTENCE_TERMINATORS = ".!?…。！？؟।"
CLOSING_PUNCTUATION = "\"')]»”’"
MENU_SEPARATORS = "|»›·•"
# Whole lines that are links or buttons.
NAVIGATION_LINES = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "sign in",
    "sign up",
    "next",
    "previous",
    "back to top",
    "read more",
    "share",
    "contact us",
    "skip to content",
)
# Phrases of consent banners, legal footers and placeholders.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """The limits for lines and documents."""

    # A line without a closing mark passes only if it is this long and ends a sentence somewhere.
    prose_chars: int = 80
    # Symbols and exclamation marks may be this share of a line's characters.
    max_mark_share: float = 0.12
    # A line with two or more menu separators is a menu if its items average fewer characters than this.
    menu_item_chars: int = 30
    # A longer line only mentions a boilerplate phrase.
    boilerplate_chars: int = 200
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation: tuple[str, ...] = NAVIGATION_LINES
    max_lost_share: float = 0.5
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def _count_chars(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(f"[\\Q{characters}\\E]"))


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{WHITESPACE_CHARS}]")


def first_failed_line_rule(
    line: Column, rules: QualityRules = QualityRules()
) -> Column:
    """`navigation`, `boilerplate` or `punctuation` for the first rule that a line fails; null if none or blank."""

    def judge(bare: Column) -> Column:
        length = F.length(bare)
        menu = let(
            _count_chars(bare, MENU_SEPARATORS),
            lambda n: (n > 1) & (length < (n + 1) * rules.menu_item_chars),
        )
        label = F.lower(
            F.btrim(bare, F.lit(SENTENCE_TERMINATORS + MENU_SEPARATORS + " "))
        )
        link = (length < rules.menu_item_chars) & label.isin(*rules.navigation)
        phrases = F.lit(list(rules.boilerplate)).cast("array<string>")
        notice = (length <= rules.boilerplate_chars) & let(
            F.lower(bare), lambda low: F.exists(phrases, low.contains)
        )
        closed = F.substring(bare, -4, 4).rlike(
            f"[{SENTENCE_TERMINATORS}:][\\Q{CLOSING_PUNCTUATION}\\E]*$"
        )
        prose = (length >= rules.prose_chars) & bare.rlike(f"[{SENTENCE_TERMINATORS}] ")
        noisy = _count_chars(bare, SYMBOLS + "!") > F.greatest(
            length * rules.max_mark_share, F.lit(2)
        )
        return (
            F.when(length == 0, F.lit(None).cast("string"))
            .when(menu | link, "navigation")
            .when(notice, "boilerplate")
            .when(noisy | ~(closed | prose), "punctuation")
        )

    return let(F.btrim(line, F.lit(" \t\v\f\r")), judge)


def count_repeated_words(tokens: Column, window: int) -> Column:
    """How many words lie in `window` consecutive ones that the array holds twice or more."""
    firsts = F.sequence(F.lit(0), F.size(tokens) - window)
    hashes = F.transform(
        firsts,
        lambda first: F.xxhash64(*(tokens[first + step] for step in range(window))),
    )

    def entry(first: Column) -> Column:
        phrase = F.concat_ws(" ", *(tokens[first + step] for step in range(window)))
        return F.struct(phrase.alias("phrase"), first.alias("first"))

    def with_twins(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            return item["phrase"].isin(
                F.get(ordered, place - 1)["phrase"], F.get(ordered, place + 1)["phrase"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["first"])

    def covered(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, place: F.least(
                F.get(starts, place + 1) - start, F.lit(window)
            ),
        )
        return total(gaps, lambda gap: gap)

    # Distinct hashes prove distinct windows, so only the texts with a repeat pay for sorting their phrases.
    may_repeat = (F.size(tokens) > window) & (
        F.size(F.array_distinct(hashes)) <= F.size(tokens) - window
    )
    exact = let(let(F.sort_array(F.transform(firsts, entry)), with_twins), covered)
    return F.when(may_repeat, exact).otherwise(0)


def _word_metrics(tokens: Column, rules: QualityRules) -> Column:
    return F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
        count_repeated_words(tokens, rules.repeat_window).alias("n_repeat_words"),
    )


def _line_metrics(judged: Column) -> Column:
    def failing(fault: str) -> Column:
        return (
            F.size(F.filter(judged, lambda line: line["fault"] == fault))
            .cast("long")
            .alias(f"n_{fault}_lines")
        )

    worded = F.filter(judged["line"], _has_word)
    lost = F.filter(judged, lambda line: line["fault"].isNotNull())["line"]
    return F.struct(
        let(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
        .cast("long")
        .alias("n_dup_lines"),
        *map(failing, ("navigation", "boilerplate", "punctuation")),
        (
            total(lost, F.length)
            / F.greatest(total(judged["line"], F.length), F.lit(1))
        ).alias("lost_share"),
        F.array_join(
            F.filter(judged, lambda line: line["fault"].isNull())["line"], "\n"
        ).alias("clean_text"),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the measures of each text, its `clean_text` without the lines that fail, and the verdict `kept`.

    Of the input text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines with a word that equal an
    earlier one) and `n_repeat_words`. It is `base_failed` with too few words or too many repeated ones,
    as null and empty texts are. Of the lines: how many fail each rule of `line_fault`, and their
    `lost_share` of the characters. A document is kept unless it is base_failed or loses too much.
    """
    text = text_or_empty()

    def judged(line: Column) -> Column:
        return F.struct(
            line.alias("line"), first_failed_line_rule(line, rules).alias("fault")
        )

    # Each group of measures is first held under the name of one of them, so no other column is touched.
    by_word = F.col("n_words")
    by_line = F.col("n_dup_lines")
    grouped = docs.withColumns(
        {
            "n_words": let(words(text), lambda tokens: _word_metrics(tokens, rules)),
            "n_symbols": _count_chars(text, SYMBOLS).cast("long"),
            "n_dup_lines": let(F.transform(F.split(text, "\n"), judged), _line_metrics),
        }
    )
    measured = grouped.withColumns(
        {name: by_word[name] for name in grouped.schema["n_words"].dataType.names}
        | {name: by_line[name] for name in grouped.schema["n_dup_lines"].dataType.names}
    )
    n_words = F.col("n_words")
    failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return measured.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("lost_share") <= rules.max_lost_share),
        }
    )
