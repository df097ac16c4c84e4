"""Assemble records from CSV files with multiline quoted fields, using multiple tasks per file.

Spark reads such a file in a single task, because a task cannot tell whether its byte range starts inside quotes.
However, each line is a transition of the quote state (inside or outside), and these transitions compose. Each range
is scanned once for both start states; a second scan over the range summaries resolves the true one (Ge et al., 2019).
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fitloom.operators.joins import lookup_join
from fitloom.runtime import materialise, task_count

# A quote is special only at the start of a field; elsewhere it is a literal character.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_QUOTED}"|(?!"))[^,\r]*+'
_LEFT_OPEN = rf"\A(?:{_FIELD}[,\r])*+{_QUOTED}\z"
_ANY_FIELD = rf'(?:{_QUOTED}"?+)?+[^,\r]*+'
_RECORD = rf"{_ANY_FIELD}(?:,{_ANY_FIELD})*+"

# Byte ranges are split into chunks (`lot`) to bound the lines each task sorts, regardless of session config or input.
LOT_LINES, TASK_LINES = 20_000, 400_000

_RANGE = ["file", "start", "lot"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` with its `file`, its byte range's `start` offset and a `place` ID increasing within the range."""
    metadata_cols = F.col("_metadata.file_path").alias("file"), F.col(
        "_metadata.file_block_start"
    ).alias("start")
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(
        *metadata_cols,
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )


def leaves_quote_open(line: Column) -> Column:
    """Check whether a line that starts outside quotes ends inside a quoted field."""
    return line.contains('"') & line.rlike(_LEFT_OPEN)


def _compose_quote_transitions(transitions: DataFrame, order: WindowSpec) -> DataFrame:
    """Replace each row's quote-state transition with the composition of all transitions up to and including it.

    `from_outside` and `from_inside` indicate whether the row ends inside quotes for each start state. A transition
    preserves, toggles or resets the state, so the result is the last reset value, flipped once per toggle since then.
    """
    running_window = order.rowsBetween(Window.unboundedPreceding, 0)
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    parity_df = transitions.withColumn(
        "odd", F.count_if(from_outside & ~from_inside).over(running_window) % 2 == 1
    )
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != F.col("odd")),
        ignorenulls=True,
    ).over(running_window)
    start_states = {"from_outside": False, "from_inside": True}
    return parity_df.withColumns(
        {
            name: F.coalesce(last_reset, F.lit(state)) != F.col("odd")
            for name, state in start_states.items()
        }
    )


def _select_by_quote_state(state_col: str, name: str) -> Column:
    return F.when(F.col(state_col), F.col(f"{name}_inside")).otherwise(
        F.col(f"{name}_outside")
    )


def _scan_quote_states(lines: DataFrame) -> DataFrame:
    """Add the quote state before and after each line and a running record count, for both range start states."""
    line = F.col("line")
    order = Window.partitionBy(*_RANGE).orderBy("place")
    stays_open = ~line.contains('"') | leaves_quote_open(F.concat(F.lit('"'), line))
    scanned_df = _compose_quote_transitions(
        lines.withColumns(
            {"from_outside": leaves_quote_open(line), "from_inside": stays_open}
        ),
        order,
    )
    columns = {}
    for state in ("outside", "inside"):
        columns[f"before_{state}"] = F.lag(f"from_{state}", 1, state == "inside").over(
            order
        )
        ends_record = ~F.col(f"from_{state}") & ~line.isin("", "\r")
        columns[f"ended_{state}"] = F.count_if(ends_record).over(
            order.rowsBetween(Window.unboundedPreceding, 0)
        )
    return scanned_df.withColumns(columns).drop("odd")


def _resolve_range_start_states(scanned_df: DataFrame) -> DataFrame:
    """Return, per range, whether it `starts_inside` quotes and how many of its file's records end `earlier`."""
    summary_cols = [
        f"{name}_{state}"
        for name in ("from", "ended")
        for state in ("outside", "inside")
    ]
    order = Window.partitionBy("file").orderBy("start", "lot")
    ranges = _compose_quote_transitions(
        scanned_df.groupBy(*_RANGE).agg(
            *(F.max_by(name, "place").alias(name) for name in summary_cols)
        ),
        order,
    )
    resolved_df = ranges.withColumn(
        "starts_inside", F.lag("from_outside", 1, False).over(order)
    )
    record_offset = F.sum(_select_by_quote_state("starts_inside", "ended")).over(
        order.rowsBetween(Window.unboundedPreceding, -1)
    )
    return resolved_df.select(
        *_RANGE, "starts_inside", F.coalesce(record_offset, F.lit(0)).alias("earlier")
    )


def assemble_csv_records(lines: DataFrame) -> DataFrame:
    """Assemble the output of `read_lines` into non-empty `record` rows, flagging each file's first with `is_first`.

    Records exclude their line terminator. An unclosed quote consumes the rest of its file as a single record.
    """
    chunked_df = lines.withColumn("lot", F.expr(f"place div {LOT_LINES}"))
    num_tasks = task_count(
        lines, math.ceil(lines.count() / LOT_LINES), TASK_LINES // LOT_LINES
    )
    scanned_df = materialise(
        _scan_quote_states(chunked_df.repartition(num_tasks, *_RANGE))
    )
    resolved_df = lookup_join(
        scanned_df, materialise(_resolve_range_start_states(scanned_df)), _RANGE
    )
    open_before, open_after, ended_count = (
        _select_by_quote_state("starts_inside", name)
        for name in ("before", "from", "ended")
    )
    numbered_df = resolved_df.withColumn(
        "number", F.col("earlier") + ended_count - (~open_after).cast("int")
    )

    joined_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("start", "place", "line")))["line"], "\n"
    )
    multiline_df = materialise(
        numbered_df.filter(open_before | open_after)
        .groupBy("file", "number")
        .agg(joined_text.alias("joined"))
    )
    # Replace the first line of each multiline record with the full record.
    first_lines = lookup_join(
        numbered_df.filter(~open_before), multiline_df, ["file", "number"], "left"
    )
    text_df = first_lines.select(
        "number",
        F.when(open_after, F.col("joined")).otherwise(F.col("line")).alias("text"),
    )
    # An unquoted carriage return also terminates a record, whether or not a line feed follows.
    split_records = F.array_remove(F.regexp_extract_all("text", F.lit(_RECORD), 0), "")
    records = F.when(F.col("text").contains("\r"), split_records).otherwise(
        F.array_remove(F.array("text"), "")
    )
    exploded_df = text_df.select(
        "number", F.posexplode(records).alias("part", "record")
    )
    return exploded_df.select(
        "record", ((F.col("number") == 0) & (F.col("part") == 0)).alias("is_first")
    )
