"""Look up a small set of keys in a large table without shuffling that table.

A bounded-size Bloom filter is built from the keys and broadcast. It has no false negatives, and
only rows that pass it reach the exact join. More keys raise the false positive rate, which affects
performance but not results.

Key matching is null-safe. Keys must have the same types in both DataFrames. `lookup_df` is read
more than once, so materialize it if it is expensive to compute.
"""

from collections.abc import Sequence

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

from crosswake.operators.frames import join_null_safe

# Number of 64-bit words in the Bloom filter. Each key sets three bits in one word.
WORDS = 2**19


def candidates(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose keys occur in `lookup_df`, plus possible false positives."""
    return _apply_bloom_filter(rows, lookup_df, keys, "semi")


def filter_non_candidates(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows rejected by the Bloom filter, the exact complement of `candidates`."""
    return _apply_bloom_filter(rows, lookup_df, keys, "anti")


def filter_matching_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows whose keys occur in `lookup_df`."""
    lookup_keys = lookup_df.select(*keys).distinct()
    return join_null_safe(candidates(rows, lookup_df, keys), lookup_keys, keys, "semi")


def _apply_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*keys)

    def bit_mask(offset: int) -> Column:
        bit_position = shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_position)

    word_index = pmod(key_hash, WORDS)
    mask = bit_mask(40).bitwiseOR(bit_mask(46)).bitwiseOR(bit_mask(52))
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)
