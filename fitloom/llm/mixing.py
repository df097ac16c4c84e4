"""Mix sources to target weights using Pareto order sampling (Rosén 1997).

Each document is first copied once for every time its whole source fits into the source's target. The remainder is
sampled: each document gets an inclusion probability proportional to a measure, and a rank equal to its random odds
divided by its inclusion odds. The lowest-ranked documents are selected, up to the word count closest to the target.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.randomness import SEED
from fitloom.functions.roles import quoted_col
from fitloom.llm.columns import text_or_empty, word_count
from fitloom.runtime import collect_bounded, materialise, create_small_dataframe

MAX_SOURCES = 100_000
RANK_BITS = 60
# Bits of the threshold rank resolved per radix selection pass, using a per-source histogram.
DIGIT_BITS = 8
SCALING_STEPS = 4

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


def allocate_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_copies: float,
) -> dict[Source, float]:
    """Allocate `total` by weight, capping each source at `max_copies` times its size and redistributing the excess."""
    if any(not 0 <= weights.get(source, 0) < math.inf for source in sizes):
        raise InputError("Weights must be finite and not negative.")
    targets = dict.fromkeys(sizes, 0.0)
    active_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = math.fsum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        share = weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(total * share, max_copies * sizes[source]))
        total = total - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def _join_source_plans(doc_stats: DataFrame, plans: Mapping[Source, dict]) -> DataFrame:
    schema = "source_size long, target double, whole long, rest double, scale double, threshold long"
    names = [column.split()[0] for column in schema.split(", ")]
    rows = [(source, *(plan[name] for name in names)) for source, plan in plans.items()]
    plan_lookup = F.broadcast(
        create_small_dataframe(
            doc_stats.sparkSession, rows, f"planned string, {schema}"
        )
    )
    return doc_stats.join(plan_lookup, F.col("source").eqNullSafe(F.col("planned")))


def _inclusion_probability() -> Column:
    return F.least(F.col("scale") * F.col("measure"), F.lit(1.0))


def _pareto_rank() -> Column:
    """Return the Pareto rank q as the fixed-point integer q / (1 + q), which is 0 at inclusion probability 1."""
    draw = F.col("draw")
    inclusion = _inclusion_probability()
    numerator = draw * (1 - inclusion)
    normalised_rank = numerator / (numerator + (1 - draw) * inclusion)
    return F.least(F.floor(normalised_rank * 2**RANK_BITS), F.lit(2**RANK_BITS - 1))


def _fit_scales(doc_stats: DataFrame, plans: dict[Source, dict]) -> None:
    """Fit each plan's `scale` in place so the expected word count matches `rest`, with probabilities capped at 1."""
    is_capped = _inclusion_probability() >= 1
    sums = F.sum(F.when(is_capped, F.col("size"))), F.sum(
        F.when(~is_capped, F.col("size") * F.col("measure"))
    )
    for _ in range(SCALING_STEPS):
        for source, capped_words, uncapped_mass in (
            _join_source_plans(doc_stats, plans).groupBy("source").agg(*sums).collect()
        ):
            if uncapped_mass:
                # Round so that ranks do not depend on the order in which partitions are summed.
                plans[source]["scale"] = float(
                    f"{max(plans[source]['rest'] - (capped_words or 0), 0) / uncapped_mass:.6g}"
                )


def _fit_thresholds(doc_stats: DataFrame, plans: dict[Source, dict]) -> None:
    """Fit each plan's rank `threshold` in place by radix selection, so the sampled word count is closest to `rest`."""
    pending = {source: dict(plan) for source, plan in plans.items() if plan["rest"] > 0}
    digit_window = Window.partitionBy("source").orderBy("digit")
    range_width = 2**RANK_BITS
    while pending:
        bin_width = max(range_width >> DIGIT_BITS, 1)
        offset = _pareto_rank() - F.col("threshold")
        in_range = _join_source_plans(doc_stats, pending).filter(
            (F.col("measure") > 0) & offset.between(0, range_width - 1)
        )
        histogram = in_range.groupBy(
            "source",
            "rest",
            F.shiftright(offset, bin_width.bit_length() - 1).alias("digit"),
        )
        histogram = histogram.agg(
            F.sum("size").alias("words"),
            (F.min(offset) == F.max(offset)).alias("single"),
        )
        histogram = histogram.withColumn(
            "missing",
            F.col("rest") - F.sum("words").over(digit_window) + F.col("words"),
        )
        last_bin = F.max_by(F.struct("digit", "words", "missing", "single"), "digit")
        boundary_bins = dict(
            histogram.filter("missing > 0").groupBy("source").agg(last_bin).collect()
        )
        for source in pending.keys() - boundary_bins.keys():
            del pending[source]
        for source, (
            digit,
            bin_words,
            words_needed,
            is_single_rank,
        ) in boundary_bins.items():
            bin_start = pending[source]["threshold"] + digit * bin_width
            if is_single_rank or words_needed >= bin_words:
                plans[source]["threshold"] = bin_start + bin_width * (
                    2 * words_needed >= bin_words
                )
                del pending[source]
            else:
                pending[source] |= {"threshold": bin_start, "rest": words_needed}
        range_width = bin_width


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 2,
    measure: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add the columns `size` (words), `source_size`, `target` (per source), `inclusion`, `copies` and `taken` (words).

    The mix targets `share` times the total word count. `weights` maps `source` values, including null, to
    weights; missing sources get 0. It can also be a function that takes the sources, sorted by code point with
    null last, and returns their weights. More than MAX_SOURCES sources raises an error.

    `inclusion` is the probability of one extra copy beyond the guaranteed ones. It is proportional to `measure`,
    such as a quality score, which defaults to the word count. A document whose measure is not a finite positive
    number gets only the guaranteed copies, and one without words gets none.

    Random draws hash the id and text, so reruns are deterministic. Rows with the same id and text, or with tied
    ranks, are selected together. Each row is compared with its source's threshold, so documents are not shuffled.
    """
    if share < 0 or max_copies < 1:
        raise InputError(
            "The share must not be negative, and a document may be taken at least once."
        )
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "text"), 12
    )
    rows = docs.select(
        F.struct(*map(quoted_col, docs.columns)).alias("row"),
        F.col("source").cast("string").alias("source"),
        word_count(text_or_empty()).alias("size"),
        (F.lit(None) if measure is None else measure).cast("double").alias("measure"),
        ((random_bits + 0.5) / 2**52).alias("draw"),
    )
    raw_measure = F.col("size" if measure is None else "measure").cast("double")
    is_eligible = (F.col("size") > 0) & (raw_measure > 0) & (raw_measure < math.inf)
    rows = rows.withColumn("measure", F.when(is_eligible, raw_measure).otherwise(0.0))
    doc_stats = materialise(rows.drop("row"))

    sizes = dict(
        collect_bounded(doc_stats.groupBy("source").sum("size"), MAX_SOURCES, "sources")
    )
    sizes = {
        source: sizes[source]
        for source in sorted(sizes, key=lambda source: (source is None, source))
    }
    if callable(weights):
        weights = dict(zip(sizes, weights(list(sizes)), strict=True))
    plans = {}
    for source, target in allocate_source_targets(
        sizes, weights, share * sum(sizes.values()), max_copies
    ).items():
        full_copies, remainder = divmod(target, sizes[source] or 1)
        plans[source] = {
            "source_size": sizes[source],
            "target": target,
            "whole": int(full_copies),
            "rest": remainder,
        }
        plans[source] |= {"scale": 0.0, "threshold": 0}
    _fit_scales(doc_stats, plans)
    _fit_thresholds(doc_stats, plans)

    is_sampled = (F.col("measure") > 0) & (_pareto_rank() < F.col("threshold"))
    copies = F.when(
        F.col("size") > 0, F.col("whole") + is_sampled.cast("long")
    ).otherwise(0)
    new_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    new_columns |= {
        "inclusion": _inclusion_probability(),
        "copies": copies,
        "taken": copies * F.col("size"),
    }
    columns = {
        name: F.col("row")[name]
        for name in docs.columns
        if name.lower() not in new_columns
    } | new_columns
    return _join_source_plans(rows, plans).select(
        *(column.alias(name) for name, column in columns.items())
    )


def expand_copies(plan: DataFrame) -> DataFrame:
    """Explode the output of `plan_mix` into one row per copy, numbered from 1 in the `copy` column."""
    return plan.withColumn(
        "copy", F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies")))
    )
