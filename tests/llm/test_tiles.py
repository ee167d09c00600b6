"""Tests for the joins that co-locate the members of a tile."""

import pytest
from pyspark.sql import functions as F

from moundline.llm import tiles
from moundline.sources.scratch import materialize


@pytest.mark.parametrize(
    "compare", [tiles.compare_all_pairs, tiles._compare_within_blocks]
)
def test_tables_with_underestimated_size_are_not_broadcast(spark, capsys, compare):
    items = materialize(spark.range(100).selectExpr("id", "repeat('a', 10000) AS item"))
    group_col = F.explode(F.expr("sequence(1L, 1000L)")).alias("group")
    members = items.select(group_col, "id", F.lit(1).alias("weight"))
    compare(members, items, tiles.Comparison(list, list, capacity=10)).explain()
    assert "Broadcast" not in capsys.readouterr().out
