"""Tests for the Bloom filter that prunes rows before a shuffle."""

import pytest

from moundline.llm import bloom
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "max_words, most_passed", [(bloom.MAX_WORDS, 1300), (2, 20_000)]
)
def test_no_false_negatives_and_few_false_positives_until_saturated(
    spark, monkeypatch, max_words, most_passed
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    df = spark.range(20_000).selectExpr("id", "'extra' AS word")
    keys_df = spark.range(0, 20_000, 20)
    candidates, rejected = (
        collect_sorted_rows(split_df, "id")
        for split_df in bloom.split_by_bloom_filter(df, keys_df, "id")
    )
    assert (
        set(collect_sorted_rows(keys_df)) <= set(candidates)
        and len(candidates) <= most_passed
    )
    assert sorted(candidates + rejected) == collect_sorted_rows(df, "id")
