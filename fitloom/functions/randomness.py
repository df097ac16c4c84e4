"""Deterministic pseudo-random values derived from a seed and a row key.

Values do not depend on row order or partitioning, so task retries produce the same results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def shuffle_key(seed: int, *keys: Column | str) -> Column:
    """Return the MD5 hex digest of `seed:key:...`. Sorting by it puts rows in a reproducible random order."""
    key_cols = [
        (F.col(key) if isinstance(key, str) else key).cast("string") for key in keys
    ]
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *key_cols))


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) derived from the first 52 bits of `shuffle_key`."""
    return F.conv(F.substring(shuffle_key(seed, *keys), 1, 13), 16, 10).cast(
        "long"
    ) / float(2**52)
