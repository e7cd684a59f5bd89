"""A fixed-size Bloom filter that avoids shuffling full texts that cannot match in a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum filter size in 64-bit words, regardless of the number of keys. Beyond a few million keys
# the filter saturates and returns more false positives, which affects only performance.
BLOOM_FILTER_WORDS = 1 << 19


def flag_possible_matches(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Add a `possible` column that is false only if the row's key is definitely not in `keys_df`."""
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 18), lit(BLOOM_FILTER_WORDS)).alias("_word")
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = keys_df.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    joined = df.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.withColumn("possible", might_contain).drop("_word", "_bits")
