"""Bloom filter pre-filtering to avoid shuffling most of a corpus in a selective join."""

from pyspark.sql import DataFrame

from moundline.sources.bloom import split_by_keys

# Caps the broadcast size. Beyond a few tens of millions of keys, the false positive rate grows.
MAX_WORDS = 1 << 22


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys`` and definite non-matches."""
    return split_by_keys(df, keys, [key], MAX_WORDS)
