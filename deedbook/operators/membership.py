"""Bloom filtering to prune a large table to the rows that may match a set of keys, before any shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words (16 MB including their indices), regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 3


def bloom_filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` is in ``keys_df``, plus some false positives, using a broadcast Bloom filter.

    The false positive rate is about 1 in 2,000 with a million keys, and 1 in 16 with ten million.
    """
    return _join_bloom_filter(df, keys_df, key, "left_semi")


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that pass ``bloom_filter_by_keys`` and those that do not."""
    return bloom_filter_by_keys(df, keys_df, key), _join_bloom_filter(
        df, keys_df, key, "left_anti"
    )


def _join_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    bloom_filter = keys_df.groupBy(_word_index(key).alias("filter_word")).agg(
        F.bit_or(_bit_mask(key)).alias("filter_bits")
    )
    all_bits_set = F.col("filter_bits").bitwiseAND(_bit_mask(key)) == _bit_mask(key)
    return df.join(
        F.broadcast(bloom_filter),
        (_word_index(key) == F.col("filter_word")) & all_bits_set,
        how,
    )


def _word_index(key: str) -> Column:
    return F.pmod(F.xxhash64(key), _BLOOM_FILTER_WORDS)


def _bit_mask(key: str) -> Column:
    bit_positions = (
        f"int(shiftright(xxhash64({key}), {32 + 6 * i}) & 63)"
        for i in range(_BITS_PER_KEY)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
