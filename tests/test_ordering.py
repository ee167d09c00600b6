"""Tests that skew-handling plans return the same results as plain window functions."""

import pytest
from pyspark.sql import functions as F

from moundline.operators.ordering import (
    SKEW_THRESHOLD_ROWS,
    Groups,
    with_global_row_number,
)
from tests.support import assert_same_rows, collect_sorted_rows

OPERATIONS = {
    "row number": lambda groups, df: groups.with_row_number(
        df, [F.desc("step")], "number"
    ),
    "previous": lambda groups, df: groups.with_previous(
        df, ["step"], {"before": "value"}
    ),
    "aggregates": lambda groups, df: groups.with_aggregates(
        df, {"top": F.max("step")}, ["value"]
    ),
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_skew_plan_matches_window_plan_with_duplicates_and_nulls(spark, name):
    df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 37, 5)) AS key",
        "id % 400 AS step",
        "nullif(id % 400 % 7, 3) AS value",
    )
    windowed_df, joined_df = (
        OPERATIONS[name](Groups(("key",), skewed), df) for skewed in (False, True)
    )
    assert windowed_df.columns == joined_df.columns
    assert_same_rows(joined_df, windowed_df)


def test_detects_skewed_groups(spark):
    df = spark.range(6 * SKEW_THRESHOLD_ROWS).selectExpr(
        "id div 5 AS calm", "id * sign(id % 3) AS hot"
    )
    assert not Groups.of(df, ["calm"]).crowded
    assert Groups.of(df, ["hot"]).crowded


@pytest.fixture
def mostly_copies(spark):
    return spark.range(9000, numPartitions=1).selectExpr("if(id % 3 = 0, id, 7) AS key")


@pytest.mark.parametrize("crowded", [False, True])
def test_global_row_numbers_are_consecutive_in_sort_order(
    mostly_copies, settings, crowded
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_global_row_number(mostly_copies, ["key"], crowded=crowded)
    positions, keys = zip(*collect_sorted_rows(numbered_df, "position", "key"))
    assert positions == tuple(range(1, 9001))
    assert list(keys) == sorted(keys)


def test_duplicate_keys_from_one_partition_spread_across_range_partitions(
    spark, mostly_copies
):
    numbered_df = with_global_row_number(mostly_copies, ["key"], crowded=True)
    assert (
        max(spark.read.parquet(file).count() for file in numbered_df.inputFiles())
        < 2000
    )


def test_global_row_number_handles_empty_input(spark):
    assert with_global_row_number(spark.range(0), ["id"]).count() == 0
