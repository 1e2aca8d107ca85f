"""Compact hashes of wide values, so that shuffles which only compare them can skip the full payload."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*values: Column | str) -> list[Column]:
    """Return a 128-bit hash of ``values`` as two long columns; 64 bits would collide across billions of rows.

    ``xxhash64`` skips nulls, so a null flag for each value is hashed as well.
    """
    null_flags = [F.isnull(value) for value in values]
    return [
        F.xxhash64(F.lit(salt), *null_flags, *values).alias(f"fingerprint_{salt}")
        for salt in (0, 1)
    ]
