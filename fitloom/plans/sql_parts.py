"""DuckDB SQL fragments shared by the `sql` modules."""


def number(column: str) -> str:
    """Return SQL that parses a string column as a finite double, or null if the value is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"try_cast(trim({column}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def seeded_hash(key: str) -> str:
    """Return SQL for a seeded MD5 hash of a key, used for deterministic pseudo-random ordering."""
    return f"md5('42:' || {key})"


def safe_stddev(column: str) -> str:
    """Return a SQL aggregate for the population standard deviation, replacing 0 or null with 1."""
    return f"coalesce(nullif(stddev_pop({column}), 0), 1)"
