"""Tests that rounded results match exact rational arithmetic."""

import random
import statistics
from decimal import Decimal
from fractions import Fraction

from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moundline.functions.aggregates import mean, weighted_mean
from moundline.functions.rounding import round_half_even
from moundline.functions.scores import BATTER_SCORES
from moundline.operators.relational import round_columns
from moundline.operators.totals import Totals, mean_of, std_of
from moundline.sources.schemas import create_small_dataframe
from tests.support import collect_sorted_rows

TOTALS = Totals(("key",), ("x",), ("x",))
KEYED_COLUMNS = {"key": "int", "x": "double"}


def exact_statistics(values):
    stddev = float(round(statistics.stdev(values), 3)) if len(values) > 1 else None
    return float(round(statistics.mean(map(Fraction, values)), 3)), stddev


def random_groups(seed, places):
    rng = random.Random(seed)
    return [
        [Decimal(rng.randint(-40, 40)).scaleb(-places) + centre for _ in range(size)]
        for centre in (0, 95, 2400)
        for size in (1, 2, 3, 4, 8, 16, 17, 80)
        for _ in range(20)
    ]


def make_keyed_dataframe(spark, groups):
    return create_small_dataframe(
        spark,
        [(key, float(x)) for key, values in enumerate(groups) for x in values],
        KEYED_COLUMNS,
    )


def collect_mean_and_std(totals_df):
    return [
        row[1:]
        for row in collect_sorted_rows(totals_df, "key", mean_of("x"), std_of("x"))
    ]


def test_four_decimal_values_round_half_to_even(spark):
    rounded_df = spark.range(-20_000, 20_001).select(
        "id", round_half_even("id / 10000")
    )
    assert all(
        actual == float(round(Fraction(row_id, 10_000), 3))
        for row_id, actual in collect_sorted_rows(rounded_df)
    )


def test_round_columns_avoids_negative_zero_and_skips_strings(spark):
    schema = {"name": "string", "x": "double"}
    df = create_small_dataframe(
        spark, [("a", -0.0001), ("b", 2.675), ("c", 2.665), ("d", None)], schema
    )
    assert [str(x) for _, x in collect_sorted_rows(round_columns(df, 2))] == [
        "0.0",
        "2.68",
        "2.66",
        "None",
    ]


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(seed=st.integers(), places=st.integers(0, 4))
def test_mean_and_stddev_match_exact_arithmetic(spark, seed, places):
    groups = random_groups(seed, places)
    df = make_keyed_dataframe(spark, groups).repartition(5)
    expected = list(map(exact_statistics, groups))
    assert collect_mean_and_std(TOTALS.tally(df)) == expected
    direct_means = collect_sorted_rows(df.groupBy("key").agg(mean("x")))
    assert [actual for _, actual in direct_means] == [
        expected_mean for expected_mean, _ in expected
    ]


def test_totals_support_merging_and_retraction(spark):
    first, second, retracted = (random_groups(seed, 2) for seed in (1, 2, 3))
    initial_df = TOTALS.tally(
        make_keyed_dataframe(spark, first).union(make_keyed_dataframe(spark, retracted))
    )
    merged_df = TOTALS.combine(
        initial_df.union(TOTALS.tally(make_keyed_dataframe(spark, second)))
    )
    final_df = TOTALS.combine(
        merged_df.union(
            TOTALS.negate(TOTALS.tally(make_keyed_dataframe(spark, retracted)))
        )
    )
    assert collect_mean_and_std(final_df) == [
        exact_statistics(a + b) for a, b in zip(first, second)
    ]


def test_stddev_rounds_half_to_even(spark):
    groups = [
        [Decimal("1.3")] * 15 + [Decimal("1.3") + Decimal(step) / 100]
        for step in (1, 3, 5)
    ]
    stddevs = [
        std
        for _, std in collect_mean_and_std(
            TOTALS.tally(make_keyed_dataframe(spark, groups))
        )
    ]
    assert stddevs == [0.002, 0.008, 0.012]


def test_totals_do_not_accumulate_floating_point_error(spark):
    constant_df = spark.range(3_000_000).select(
        F.lit(0).alias("key"), F.lit(2345.1).alias("x")
    )
    assert collect_mean_and_std(TOTALS.tally(constant_df)) == [(2345.1, 0.0)]


def test_score_with_repeating_decimal_matches_exact_arithmetic(spark):
    input_df = spark.range(-3000, 3000).selectExpr(
        "id",
        "0.121D AS power_contact_rate",
        "0.3D AS fly_ball_rate",
        "id / 1000 AS avg_launch_angle",
    )
    for row_id, actual in collect_sorted_rows(
        input_df, "id", round_half_even(BATTER_SCORES["power_score"])
    ):
        assert actual == float(round(Fraction("0.1505") + Fraction(row_id, 150_000), 3))


def test_weighted_mean_propagates_nulls_unless_skipped(spark):
    schema = {**KEYED_COLUMNS, "w": "double"}
    rows = [
        (1, 1.0, 75.0),
        (1, 2.0, 25.0),
        (2, 1.0, 75.0),
        (2, None, 25.0),
        (3, 1.0, 0.0),
    ]
    aggregates = weighted_mean("x", "w"), weighted_mean("x", "w", skip_nulls=True)
    means_df = (
        create_small_dataframe(spark, rows, schema).groupBy("key").agg(*aggregates)
    )
    assert collect_sorted_rows(means_df) == [
        (1, 1.25, 1.25),
        (2, None, 1.0),
        (3, None, None),
    ]
