"""Resolve column roles, such as target or date, by matching normalised header names."""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.errors import InputError

# Normalised candidate headers for each dataset and role, in priority order.
ROLE_CANDIDATES = {
    "exam": {
        "target": ("examscore", "finalscore", "score", "finalgrade", "mathscore"),
        "predictor": ("hoursstudied", "studyhours", "studytimeweekly", "studytime"),
    },
    "shoppers": {
        "income": ("annualincomek", "annualincome", "income", "yearlyincome"),
        "spending": ("spendingscore1100", "spendingscore", "score"),
        "age": ("age",),
    },
    "cover": {
        "target": ("covertype", "target", "class", "label"),
    },
    "loans": {
        "target": (
            "loanstatus",
            "loanapproved",
            "loanapprovalstatus",
            "status",
            "target",
            "class",
            "y",
        ),
    },
    "ratings": {
        "user": ("userid", "user", "uid"),
        "movie": ("movieid", "itemid", "movie", "iid"),
        "rating": ("rating", "score", "stars"),
    },
    "titles": {
        "movie": ("movieid", "itemid", "id"),
        "title": ("title", "movietitle", "name"),
    },
    "weekly": {
        "date": ("date", "datetime", "timestamp", "ds"),
        "measure": ("weeklysales", "sales", "revenue", "target", "y"),
    },
}

# Normalised headers of row identifier columns, which have no predictive value.
ID_COLUMN_CANDIDATES = (
    "studentid",
    "shopperid",
    "customerid",
    "plotid",
    "loanid",
    "rowid",
    "id",
    "no",
)


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quote_identifier(name))


def normalise_header(name: str) -> str:
    """Strip non-alphanumeric characters from a header and convert it to lowercase."""
    return re.sub(r"[\W_]+", "", name).lower()


def find_role_column(columns: Sequence[str], candidates: Sequence[str]) -> str | None:
    """Return the column matching the highest-priority candidate, or None. Ties resolve to the last column."""
    matches = [
        name for name in reversed(columns) if normalise_header(name) in candidates
    ]
    return min(
        matches, key=lambda name: candidates.index(normalise_header(name)), default=None
    )


def require_role_column(
    columns: Sequence[str], dataset: str, role: str, also: Sequence[str] = ()
) -> str:
    """Return the column for a required role, or raise `InputError`. `also` adds fallback candidates."""
    candidates = (*ROLE_CANDIDATES[dataset][role], *also)
    role_column = find_role_column(columns, candidates)
    if role_column is None:
        raise InputError(
            f"No {role} column; expected a header like {', '.join(candidates)}."
        )
    return role_column


def normalise_headers(headers: Column) -> Column:
    """Array-column version of `normalise_header`. Only A-Z are lowercased, since all candidates are ASCII."""

    def normalise(name: Column) -> Column:
        return F.translate(
            F.regexp_replace(name, r"[^\p{L}\p{N}]+", ""),
            ascii_uppercase,
            ascii_lowercase,
        )

    return F.transform(headers, normalise)


def find_role_index(headers: Column, candidates: Sequence[str]) -> Column:
    """Return the 0-based index of the best match in an array of normalised headers, or null. See `find_role_column`."""

    def rank_match(name: Column, position: Column) -> Column:
        priority = F.array_position(F.lit(list(reversed(candidates))), name)
        return F.when(priority > 0, F.struct(priority, position.alias("position")))

    return F.array_max(F.transform(headers, rank_match))["position"]
