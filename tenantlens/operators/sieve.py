"""A Bloom filter built from DataFrame operations, used to prune rows before a shuffle join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

# Caps the filter's row count regardless of the number of keys, so it can always be broadcast.
MAX_WORDS = 2**21
_BITS_PER_KEY = 4


def with_bloom_filter_flag(
    rows: DataFrame, wanted: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is false only if ``key`` is definitely not in ``wanted``.

    ``rows`` is not shuffled, and ``key`` must have the same type in both DataFrames. The false
    positive rate is about 1% at ten million keys in ``wanted`` and rises with more keys.
    """
    key_hash = xxhash64(key)
    word_index = key_hash.bitwiseAND(MAX_WORDS - 1).alias("_word")
    bloom_df = wanted.groupBy(word_index).agg(
        bit_or(_bit_mask(key_hash)).alias("_bits")
    )
    might_contain = (
        col("_bits").bitwiseAND(_bit_mask(key_hash)).eqNullSafe(_bit_mask(key_hash))
    )
    probed_df = rows.select("*", word_index).join(broadcast(bloom_df), "_word", "left")
    return probed_df.withColumn(flag_col, might_contain).drop("_word", "_bits")


def possibly_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` is in ``wanted``, plus any Bloom filter false positives."""
    return (
        with_bloom_filter_flag(rows, wanted, key, "_wanted")
        .filter("_wanted")
        .drop("_wanted")
    )


def _bit_mask(key_hash: Column) -> Column:
    one = lit(1).cast("long")
    positions = (
        shiftright(key_hash, 32 + 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
