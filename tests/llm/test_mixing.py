"""Tests for source mixing by Poisson resampling."""

import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from moundline.llm.frames import COPIES_PER_TASK, repeat_rows
from moundline.llm.mixing import mix_sources, compute_sampling_rates, with_poisson_cdf
from moundline.sources.schemas import create_small_dataframe
from tests.llm.support import make_documents, with_conflicting_columns
from tests.support import collect_sorted_rows


def poisson_pmf(rate, count):
    return math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["web"] * 8000 + ["books"] * 1000 + [None] * 500 + ["spam"] * 500
    return make_documents(
        spark, [(n, "nine bytes"[:9], source) for n, source in enumerate(sources)]
    )


def test_cdf_matches_poisson_distribution_across_rates(spark):
    rates_df = create_small_dataframe(
        spark, [(0.001,), (1.0,), (37.5,), (5000.0,)], {"rate": "double"}
    )
    for rate, min_count, cdf in with_poisson_cdf(rates_df).collect():
        expected = list(
            accumulate(
                poisson_pmf(rate, count) for count in range(min_count + len(cdf))
            )
        )
        assert cdf == pytest.approx(expected[min_count:], abs=1e-9)


def test_sources_reach_target_shares_with_poisson_copy_counts(corpus):
    mixed_rows = mix_sources(
        corpus, {"web": 4, "books": 3, None: 1, "absent": 9}, epochs=0.8
    ).collect()
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts == pytest.approx(
        {"web": 4000, "books": 3000, None: 1000}, rel=0.08
    )
    copies_per_doc = Counter(row.doc_id for row in mixed_rows if row.source == "books")
    frequencies = Counter(copies_per_doc.values())
    for count in range(1, 7):
        assert frequencies[count] == pytest.approx(1000 * poisson_pmf(3, count), abs=40)
    assert len({(row.doc_id, row.copy) for row in mixed_rows}) == len(mixed_rows)
    assert sum(row.source == "web" for row in mixed_rows[:800]) == pytest.approx(
        400, abs=60
    )


def test_temperature_flattens_source_distribution(spark):
    rows = [(1, "x" * 899, "large"), (2, "x" * 98, "small"), (3, None, "small")]
    rates = collect_sorted_rows(
        compute_sampling_rates(make_documents(spark, rows)),
        "size",
        "target_share",
        "rate",
    )
    assert rates == [
        pytest.approx((100, 0.25, 2.5)),
        pytest.approx((900, 0.75, 750 / 900)),
    ]


def test_row_order_depends_on_seed_but_not_on_partitioning(corpus):
    baseline_rows = mix_sources(corpus).collect()
    assert mix_sources(corpus.repartition(5)).collect() == baseline_rows
    assert mix_sources(corpus, seed=1).collect() != baseline_rows


def test_repeat_rows_spreads_copies_across_partitions(spark):
    max_copies = 30 * COPIES_PER_TASK + 1
    df = create_small_dataframe(
        spark, [(0,), (2,), (max_copies,)], {"copies": "bigint"}
    )
    repeated_df = repeat_rows(df, max_copies)
    stats_df = repeated_df.groupBy("copies").agg(
        F.count("*"), F.count_distinct("copy"), F.max("copy")
    )
    assert collect_sorted_rows(stats_df) == [
        (2, 2, 2, 1),
        (max_copies, max_copies, max_copies, max_copies - 1),
    ]
    assert (
        max(n for _, n in repeated_df.groupBy(F.spark_partition_id()).count().collect())
        < max_copies / 3
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "twice", "a"),
        (1, "twice", "a"),
        (None, None, None),
        (2, "long " * 200_000, "b"),
    ]
    df = with_conflicting_columns(make_documents(spark, rows))
    mixed_df = mix_sources(df, temperature=1.0, epochs=8.0)
    assert set(mixed_df.columns) == {*df.columns, "shuffle_key"}
    counts = Counter(collect_sorted_rows(mixed_df, "doc_id", "copy"))
    assert {(doc_id, count) for (doc_id, _), count in counts.items()} == {
        (1, 2),
        (2, 1),
        (None, 1),
    }


def test_handles_empty_input_and_invalid_weights(spark, corpus):
    assert mix_sources(make_documents(spark, [])).collect() == []
    assert mix_sources(corpus, {"absent": 1}).collect() == []
    with pytest.raises(ValueError, match="negative"):
        mix_sources(corpus, {"web": -1})
