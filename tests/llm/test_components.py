"""Tests for connected components and tiled pairwise comparison within groups."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from moundline.llm.components import connected_components
from moundline.llm.frames import (
    RANKS_PER_TASK,
    aggregate_for_skew_join,
    with_running_totals,
)
from moundline.llm.tiles import Comparison, compare_all_pairs, find_spanning_edges
from moundline.sources.schemas import create_small_dataframe
from moundline.sources.scratch import ScratchTables
from tests.llm.support import executed_plan, find_connected_components
from tests.support import collect_sorted_rows


def expected_components(edges):
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    return sorted((node, root) for node, root in roots.items() if node != root)


def test_connected_components_handles_shuffled_chain_star_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(-50, 150), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 600)),
        (700, 700),
        (999, 500),
    ]
    with ScratchTables(spark) as scratch:
        edges_df = create_small_dataframe(
            spark, edges, {"id": "bigint", "root": "bigint"}
        )
        assert collect_sorted_rows(
            connected_components(edges_df, scratch)
        ) == expected_components(edges)


def make_numbered_items(spark, values):
    items_df = create_small_dataframe(
        spark, enumerate(values), {"id": "bigint", "item": "bigint"}
    )
    return (
        items_df.select(F.lit(0).alias("group"), "id", F.lit(1).alias("weight")),
        items_df,
    )


def test_each_pair_in_large_group_is_compared_in_exactly_one_small_tile(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    def count_comparisons(tile):
        size = len(tile.items)
        assert size < 80
        counts = (
            size - 1
            if tile.sides is None
            else (tile.sides[:, None] != tile.sides).sum(1)
        )
        return np.arange(size), counts

    counts_df = compare_all_pairs(
        *make_numbered_items(spark, range(200)), Comparison(list, count_comparisons, 20)
    )
    assert collect_sorted_rows(counts_df.groupBy("id").sum("tally")) == [
        (n, 199) for n in range(200)
    ]


@pytest.mark.parametrize("crowd", [0, 600])
def test_spanning_edges_preserve_components_without_comparing_all_duplicate_pairs(
    spark, crowd
):
    values = [
        *random.Random(2).sample(range(300), 60 if crowd else 150),
        *[150] * crowd,
    ]
    items_compared = spark.sparkContext.accumulator(0)

    def compare(tile):
        items_compared.add(len(tile.items))
        return (
            tile.roots(
                lambda i, candidates: abs(tile.items[candidates] - tile.items[i]) <= 2
            ),
            0,
        )

    pairs = combinations(range(len(values)), 2)
    close_pairs = [(a, b) for a, b in pairs if abs(values[a] - values[b]) <= 2]
    with ScratchTables(spark) as scratch:
        edges_df = find_spanning_edges(
            *make_numbered_items(spark, values),
            Comparison(np.array, compare, 30),
            scratch,
        )
        assert collect_sorted_rows(
            connected_components(edges_df, scratch)
        ) == expected_components(close_pairs)
    if crowd:
        # Comparing all pairs of the group's 22 blocks would put each item in 22 tiles.
        assert items_compared.value < 7 * len(values)


def test_running_totals_carry_across_task_boundaries(spark):
    ranks = [-RANKS_PER_TASK - 1, -1, 0, 5, RANKS_PER_TASK, 9 * RANKS_PER_TASK]
    df = create_small_dataframe(
        spark, zip(ranks, range(1, 7)), {"rank": "bigint", "value": "bigint"}
    )
    totals_df = with_running_totals(df, F.col("rank"), {"total": "value"})
    assert collect_sorted_rows(totals_df, "rank", "total") == list(
        zip(ranks, [1, 3, 6, 10, 15, 21])
    )


def test_skew_join_splits_hot_key_when_joining_aggregates_back(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) AS key"
    )
    joined_df = df.join(
        aggregate_for_skew_join(df, "key", F.count("*").alias("size")), "key"
    )
    assert set(joined_df.toArrow()["size"].to_pylist()) == {1, 80_001}
    assert "skew=true" in executed_plan(joined_df)
