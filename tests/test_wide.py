"""Tests that enriching large tables in compressed batches matches the window implementation."""

import math
from itertools import product

import pytest

from moundline.operators import pitches as operators
from moundline.operators.wide import with_lag_columns
from tests.support import assert_same_rows, pitches, collect_sorted_rows


@pytest.mark.parametrize("kept", ["true", "game_pk = 1", "game_pk = 9"])
def test_batched_enrichment_matches_window_with_duplicates_versions_and_nulls(
    spark, monkeypatch, settings, capsys, kept
):
    column_values = {
        "game_pk": [1, 2, None],
        "at_bat_number": [1, None],
        "pitch_number": [2, 1, None],
        "pitch_type": ["SL", "FF", None],
        "description": ["ball", None],
        "release_speed": [90.0, 90.0, math.nan],
    }
    df = pitches(
        spark,
        *(dict(zip(column_values, row)) for row in product(*column_values.values())),
    )
    df = df.filter(kept).coalesce(1)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    windowed_df = operators.enrich(df)
    monkeypatch.setattr(operators, "MAX_WINDOWED_PITCHES", -1)
    batched_df = operators.enrich(df)
    batched_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Window" not in plan
    assert batched_df.dtypes == windowed_df.dtypes
    assert_same_rows(batched_df, windowed_df)


def test_lag_carries_across_batch_boundaries_within_group(spark):
    df = spark.range(25_000).selectExpr("id div 15000 AS key", "id")
    lagged_df = with_lag_columns(df, ["key"], [df["id"]], {"before": "id"}, tasks=1)
    expected = [
        (row_id, row_id - 1 if row_id % 15_000 else None) for row_id in range(25_000)
    ]
    assert collect_sorted_rows(lagged_df, "id", "before") == expected
