"""Parse many small text files stored as rows of `file_path` and `file_bytes`, each with its own header.

Spark's CSV source applies one schema to all files, so these are parsed with regular expressions
in the JVM instead. Column roles are resolved once per file, before it is exploded into records.
A large CSV file may span several rows, each with a copy of the header and its own `file_part`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.parsing import (
    parse_decimal,
    infer_column_type,
    null_if_missing,
    parse_integer_id,
)
from fitloom.functions.roles import ROLE_CANDIDATES, normalise_headers, find_role_index
from fitloom.operators.cleaning import with_columns_no_pushdown
from fitloom.runtime import cores
from fitloom.sources.csv_files import translate_missing_path_error

RECORDS_PER_CHUNK = 2000

# All quantifiers are possessive, to avoid backtracking and stack overflows on very long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_VALID_QUOTING_PATTERN = rf"\A(?:{_FIELD_PATTERN}[,\r\n])*+{_FIELD_PATTERN}\z"
_LINE_PATTERN = r"[^\r\n]++"


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as rows of file_path and file_bytes."""
    with translate_missing_path_error(path):
        return (
            spark.read.format("binaryFile")
            .load(path)
            .select("path", "content")
            .toDF("file_path", "file_bytes")
        )


def _file_key_columns(files: DataFrame) -> list[str]:
    return [name for name in ("file_path", "file_part") if name in files.columns]


def _decode_utf8() -> Column:
    """Decode `file_bytes` as UTF-8 and strip the byte-order mark. Invalid UTF-8 yields null."""
    return F.ltrim(
        F.try_validate_utf8(F.col("file_bytes").cast("string")),
        F.lit("\N{BYTE ORDER MARK}"),
    )


def _null_if_malformed_quotes(text: Column) -> Column:
    return F.when(~text.contains('"') | text.rlike(_VALID_QUOTING_PATTERN), text)


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, r'\A"((?:[^"]++|"")*+)', 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "")
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def _split_csv_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(
        record.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(record, ","))


def _with_header(files: DataFrame) -> DataFrame:
    header_df = files.withColumn("header", F.regexp_extract("text", _RECORD_PATTERN, 0))
    header_df = header_df.withColumn(
        "header", F.when(F.col("header") != "", _split_csv_fields(F.col("header")))
    )
    return header_df.withColumn("names", normalise_headers(F.col("header")))


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Return each file's `text` (null if unreadable), `header` (null if empty) and normalised column `names`."""
    header_df = _with_header(
        files.select(*_file_key_columns(files), _decode_utf8().alias("text"))
    )
    return header_df.withColumn("text", _null_if_malformed_quotes(F.col("text")))


def with_role_positions(
    files: DataFrame, roles: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a column per role holding its header index, and a `bound` flag that is true if all roles were found."""
    positions_df = files.withColumns(
        {
            role: find_role_index(F.col("names"), candidates)
            for role, candidates in roles.items()
        }
    )
    return positions_df.withColumn("bound", F.forall(F.array(*roles), F.isnotnull))


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files from `parse_csv_files` that yield no records, with the rejection `reason`."""
    text = F.col("text")
    reason = F.when(text.isNull(), "unreadable").when(F.isnull("header"), "empty")
    if "bound" in files.columns:
        reason = reason.when(~F.col("bound"), "lacks a role")
    reason = reason.when(
        text.rlike(rf"\A[\r\n]*+{_RECORD_PATTERN}[\r\n]*+\z"), "header only"
    )
    # Drop nulls with explode, because Spark would push a filter down and parse each file again to evaluate it.
    return files.select(
        "file_path", F.explode(F.array_compact(F.array(reason))).alias("reason")
    )


def _split_into_chunks(files: DataFrame, records: Column) -> DataFrame:
    """Replace `text` with chunks of records and repartition them, so that a large file does not cause a straggler."""
    chunk_size = RECORDS_PER_CHUNK
    all_records = F.col("found")
    records_df = files.withColumn("found", records).drop("text")
    chunks = F.transform(
        F.sequence(F.lit(0), F.size(all_records), F.lit(chunk_size)),
        lambda start: F.slice(all_records, start + 1, chunk_size),
    )
    chunks_df = records_df.select(
        "*",
        F.posexplode(F.when(all_records.isNotNull(), chunks)).alias("piece", "records"),
    ).drop("found")
    return chunks_df.repartition(
        max(cores(files), files.rdd.getNumPartitions()),
        *_file_key_columns(files),
        "piece",
    )


def _parse_records(files: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return one row per non-blank record, with its zero-based index in the file (`place`) and its `fields`.

    Files with a `separator` pattern are split on it with no quote handling; all others are parsed as CSV.
    """
    if "separator" not in files.columns:
        files = files.withColumn("separator", F.lit(None).cast("string"))
    separator = F.col("separator")
    record = F.col("record")
    all_records = F.regexp_extract_all(
        "text", F.when(separator.isNull(), _RECORD_PATTERN).otherwise(_LINE_PATTERN), 0
    )
    chunks_df = _split_into_chunks(
        files.select(*_file_key_columns(files), "text", separator, *passthrough_cols),
        all_records,
    )
    records = chunks_df.select("*", F.posexplode("records").alias("offset", "record"))
    record_index = (F.col("piece") * RECORDS_PER_CHUNK + F.col("offset")).alias("place")
    fields = F.when(separator.isNull(), _split_csv_fields(record)).otherwise(
        F.split(record, separator)
    )
    return with_columns_no_pushdown(records, fields=fields).select(
        "file_path", *passthrough_cols, record_index, "fields"
    )


def _get_field(position: Column | str) -> Column:
    return F.coalesce(F.get("fields", position), F.lit(""))


def extract_role_records(files: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Extract data records from `with_role_positions` output: `fields` sized to the header, and a string per role."""
    masked_df = files.withColumns(
        {"width": F.size("header"), "text": F.when(F.col("bound"), F.col("text"))}
    )
    records = _parse_records(masked_df, [*roles, "width"]).filter("place > 0")
    padded_fields = F.slice(
        F.concat("fields", F.array_repeat(F.lit(""), F.col("width"))), 1, F.col("width")
    )
    return records.select(
        "file_path",
        padded_fields.alias("fields"),
        *(_get_field(role).alias(role) for role in roles),
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Compute row_count, missing_count and kind per column for each file from `parse_csv_files` that has records."""
    records = _parse_records(files, ["header"]).filter("place > 0")
    # With a plain posexplode, Spark would infer a filter on the header and parse each file again to evaluate it.
    cells = records.select(
        "file_path",
        "fields",
        F.posexplode_outer("header").alias("position", "column_name"),
    )
    values = cells.withColumn("value", null_if_missing(_get_field("position")))
    return values.groupBy("file_path", "position", "column_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("value")).alias("missing_count"),
        infer_column_type(F.col("value")).alias("kind"),
    )


def cast_ratings(
    records: DataFrame,
    user: Column,
    movie: Column,
    rating: Column,
    *passthrough_cols: str,
) -> DataFrame:
    """Parse user_id, movie_id and rating from string columns, dropping records where any of them fails to parse."""
    typed_cols = {
        "user_id": parse_integer_id(user),
        "movie_id": parse_integer_id(movie),
        "rating": parse_decimal(rating),
    }
    return (
        with_columns_no_pushdown(records, **typed_cols)
        .select(*passthrough_cols, *typed_cols)
        .dropna()
    )


def ingest_ratings(files: DataFrame) -> DataFrame:
    """Parse ratings from headerless TSV files and from CSV files with a recognised, unrecognised or missing header.

    Without a recognised header, the first three fields are used. Header rows fail numeric parsing and
    are dropped, so there is no need to skip the first row and headerless files lose no records.
    """
    roles = ROLE_CANDIDATES["ratings"]
    header_df = with_role_positions(
        _with_header(files.select("file_path", _decode_utf8().alias("text"))), roles
    )
    layout_df = header_df.select(
        "file_path",
        "text",
        F.when(F.size("header") < len(roles), "\t").alias("separator"),
        *(
            F.when(F.col("bound"), F.col(role)).otherwise(i).alias(role)
            for i, role in enumerate(roles)
        ),
    )
    return cast_ratings(
        _parse_records(layout_df, list(roles)), *map(_get_field, roles), "file_path"
    )


def ingest_titles(files: DataFrame) -> DataFrame:
    """Parse titles and their record_no from headerless pipe-delimited Latin-1 files and CSV files with a header."""
    roles = ROLE_CANDIDATES["titles"]
    latin1_text = F.decode("file_bytes", "ISO-8859-1")
    flagged_df = files.withColumn("piped", latin1_text.rlike(r"\A[\r\n]*+[^\r\n|]*+\|"))
    is_pipe_delimited = F.col("piped")
    decoded_df = flagged_df.select(
        "file_path",
        is_pipe_delimited,
        F.when(is_pipe_delimited, latin1_text).otherwise(_decode_utf8()).alias("text"),
    )
    layout_df = with_role_positions(_with_header(decoded_df), roles).withColumns(
        {
            "separator": F.when(is_pipe_delimited, r"\|"),
            "text": F.when(is_pipe_delimited, F.col("text")).when(
                F.col("bound"), _null_if_malformed_quotes(F.col("text"))
            ),
            **{
                role: F.when(is_pipe_delimited, i).otherwise(F.col(role))
                for i, role in enumerate(roles)
            },
        }
    )
    titles = _parse_records(layout_df, [*roles, "piped"]).select(
        "file_path",
        (F.col("place") + is_pipe_delimited.cast("long")).alias("record_no"),
        parse_integer_id(_get_field("movie")).alias("movie_id"),
        _get_field("title").alias("title"),
    )
    return titles.filter(
        (F.col("record_no") > 0)
        & F.col("movie_id").isNotNull()
        & (F.col("title") != "")
    )
