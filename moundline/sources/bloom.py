"""Bloom filtering to reduce shuffle volume in selective joins."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def _bloom_mask(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key_columns: Sequence[str], max_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against ``keys_df``.

    Uses a blocked Bloom filter on ``key_columns``, so matches may include false positives.
    The filter is a table of at most ``max_words`` 64-bit words; each key sets bits in one of them.
    """
    num_words = min(math.ceil(keys_df.count() / KEYS_PER_WORD) + 1, max_words)

    def compute_index_and_mask(source_df: DataFrame) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*(source_df[name] for name in key_columns))
        return F.shiftrightunsigned(
            key_hash, 6 * _BITS_PER_KEY
        ) % num_words, _bloom_mask(key_hash)

    word_index, mask = compute_index_and_mask(keys_df)
    bloom_df = keys_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    word_index, mask = compute_index_and_mask(df)
    might_contain = (bloom_df["word"] == word_index) & (
        bloom_df["bits"].bitwiseAND(mask) == mask
    )
    return tuple(
        df.join(F.broadcast(bloom_df), might_contain, how)
        for how in ("left_semi", "left_anti")
    )
