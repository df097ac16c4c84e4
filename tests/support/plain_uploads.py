"""Reference implementations of the upload jobs that process one file at a time with Python's csv module."""

import csv
import io
import math
import re
from collections.abc import Iterator
from datetime import datetime
from decimal import Decimal

import pandas as pd

from fitloom.functions.parsing import MISSING_TOKENS
from fitloom.functions.roles import ROLE_CANDIDATES
from tests.support.frames import table
from tests.support.plain_tables import NEGATIVE_LABELS, POSITIVE_LABELS

csv.field_size_limit(1 << 30)
DECIMAL_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def _iter_files(folder: str, *prefixes: str) -> Iterator[tuple[str, bytes]]:
    files = table(folder, "dataset_files")
    return (
        (path, content)
        for path, content in zip(files.file_path, files.file_bytes)
        if path.startswith(prefixes)
    )


def _parse_csv_records(content: bytes, strict: bool = True) -> list[list[str]]:
    """Return all records, padded or truncated to the header width, or an empty list if the file cannot be parsed."""
    try:
        records = [
            row
            for row in csv.reader(
                io.StringIO(content.decode("utf-8-sig"), newline=""), strict=strict
            )
            if row
        ]
    except (UnicodeDecodeError, csv.Error):
        return []
    return [(row + [""] * len(records[0]))[: len(records[0])] for row in records]


def _find_role_positions(header: list[str], subject: str) -> list[int | None]:
    positions = {
        "".join(filter(str.isalnum, name)).lower(): i for i, name in enumerate(header)
    }
    return [
        next((positions[name] for name in candidates if name in positions), None)
        for candidates in ROLE_CANDIDATES[subject].values()
    ]


def _is_number(text: str) -> bool:
    return bool(re.fullmatch(DECIMAL_PATTERN, text)) and math.isfinite(float(text))


def _is_id(text: str) -> bool:
    return _is_number(text) and -(2**63) <= int(Decimal(text)) < 2**63


def csv_schema_inference(folder: str) -> pd.DataFrame:
    patterns = {
        "integer": r" *[+-]?\d+ *",
        "decimal": DECIMAL_PATTERN,
        "boolean": "(?i)true|false",
        "text": "(?s).*",
    }
    rows = []
    for path, content in _iter_files(
        folder, "exam/", "shoppers/", "cover/", "loans/", "weekly/"
    ):
        for position, (name, *values) in enumerate(zip(*_parse_csv_records(content))):
            non_missing = [value for value in values if value not in MISSING_TOKENS]
            kind = next(
                kind
                for kind, pattern in patterns.items()
                if all(re.fullmatch(pattern, v) for v in non_missing)
            )
            if values:
                rows.append(
                    (
                        path,
                        position,
                        name,
                        len(values),
                        len(values) - len(non_missing),
                        kind if non_missing else "decimal",
                    )
                )
    return pd.DataFrame(
        rows,
        columns=[
            "file_path",
            "position",
            "column_name",
            "row_count",
            "missing_count",
            "kind",
        ],
    )


def column_role_binding(folder: str) -> pd.DataFrame:
    rows = []
    for path, content in _iter_files(
        folder, "exam/", "shoppers/", "cover/", "loans/", "weekly/"
    ):
        subject = path.split("/")[0]
        for header in _parse_csv_records(content, strict=False)[:1]:
            for role, position in zip(
                ROLE_CANDIDATES[subject], _find_role_positions(header, subject)
            ):
                rows.append(
                    (
                        path,
                        role,
                        None if position is None else header[position],
                        position,
                    )
                )
    return pd.DataFrame(rows, columns=["file_path", "role", "column_name", "position"])


def ratings_file_ingest(folder: str) -> pd.DataFrame:
    rows = []
    for path, content in _iter_files(folder, "ratings/"):
        records, positions = _parse_csv_records(content), [0, 1, 2]
        if records and len(records[0]) < 3:
            records = [
                line.split("\t") + ["", ""]
                for line in content.decode("utf-8-sig").splitlines()
            ]
        elif records and None not in _find_role_positions(records[0], "ratings"):
            records, positions = records[1:], _find_role_positions(
                records[0], "ratings"
            )
        for user_id, movie_id, rating in (
            [record[i] for i in positions] for record in records
        ):
            if _is_id(user_id) and _is_id(movie_id) and _is_number(rating):
                rows.append(
                    (path, int(Decimal(user_id)), int(Decimal(movie_id)), float(rating))
                )
    return pd.DataFrame(rows, columns=["file_path", "user_id", "movie_id", "rating"])


def _extract_role_records(
    content: bytes, subject: str, distinct: bool = False
) -> list[list[str]]:
    header, *records = _parse_csv_records(content) or [[]]
    positions = _find_role_positions(header, subject)
    records = set(map(tuple, records)) if distinct else records
    return (
        []
        if None in positions
        else [[record[i] for i in positions] for record in records]
    )


def titles_file_ingest(folder: str) -> pd.DataFrame:
    rows = []
    for path, content in _iter_files(folder, "titles/"):
        lines = [line.decode("latin-1") for line in content.splitlines() if line]
        is_pipe_delimited = lines and "|" in lines[0]
        records = (
            [(line + "|").split("|")[:2] for line in lines]
            if is_pipe_delimited
            else _extract_role_records(content, "titles")
        )
        for record_no, (movie_id, title) in enumerate(records, start=1):
            if title and _is_id(movie_id):
                rows.append((path, record_no, int(Decimal(movie_id)), title))
    return pd.DataFrame(rows, columns=["file_path", "record_no", "movie_id", "title"])


def sales_file_ingest(folder: str) -> pd.DataFrame:
    rows = []
    for path, content in _iter_files(folder, "weekly/"):
        for date, amount in _extract_role_records(content, "weekly", distinct=True):
            well_formed = re.fullmatch(
                r" *\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)? *", date
            ) and _is_number(amount)
            if well_formed and pd.notna(
                pd.to_datetime(date.strip(), format="ISO8601", errors="coerce")
            ):
                rows.append((path, datetime.fromisoformat(date.strip()), float(amount)))
    by_timestamp = pd.DataFrame(rows, columns=["path", "ts", "amount"]).groupby(
        "ts", as_index=False
    )
    return by_timestamp.agg(
        sales=("amount", "sum"),
        record_count=("amount", "size"),
        file_count=("path", "nunique"),
    )


def binary_target_mapping(folder: str) -> pd.DataFrame:
    rows = []
    for path, content in _iter_files(folder, "loans/"):
        values = sorted({value for (value,) in _extract_role_records(content, "loans")})
        tokens = [value.strip().lower() for value in values]
        known_count, rule, labels = (
            sum(token in POSITIVE_LABELS | NEGATIVE_LABELS for token in tokens),
            "rejected",
            [None] * len(values),
        )
        if all(_is_number(value) and float(value) in (0, 1) for value in values):
            rule, labels = "numeric", [int(float(value)) for value in values]
        elif known_count == len(values) >= 2:
            rule, labels = "tokens", [int(token in POSITIVE_LABELS) for token in tokens]
        elif known_count < len(values) == 2 and "" not in values:
            rule, labels = "order", [0, 1]
        rows += [(path, value, rule, label) for value, label in zip(values, labels)]
    return pd.DataFrame(rows, columns=["file_path", "raw_value", "rule", "label"])
