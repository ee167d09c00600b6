"""Tests that operators that hash or sort every pitch scale partition counts with input size."""

import re

import pytest
from pyspark.sql import functions as F

from moundline.models import injury, next_pitch
from moundline.operators import matchups, quality, sequences, workload
from moundline.operators.pitches import enrich
from tests.support import pitches, players


@pytest.fixture
def assert_small_tasks(spark, capsys):
    template_df = pitches(spark, {})
    defaults = {
        name: F.lit(value).cast(dtype)
        for (name, dtype), value in zip(template_df.dtypes, template_df.first())
    }
    overrides = {
        "game_pk": "id div 300",
        "at_bat_number": "int(id % 75)",
        "pitcher": "id div 99",
    }
    columns = defaults | {
        name: F.expr(expression) for name, expression in overrides.items()
    }

    def check_partition_sizes(operator):
        for row_count in (4_000_000, 12_000_000):
            operator(spark.range(row_count).withColumns(columns).drop("id")).explain()
            partition_counts = re.findall(
                r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
            )
            assert partition_counts and all(
                row_count / int(count) < 300_000 for count in partition_counts
            )

    return check_partition_sizes


def test_validation_scales_partitions(spark, assert_small_tasks):
    players_df = players(spark, (20, "bat", "sam"))
    assert_small_tasks(lambda df: quality.find_invalid_pitches(df, players_df))


def test_enrichment_scales_partitions(assert_small_tasks):
    assert_small_tasks(enrich)


def test_next_pitch_contexts_scale_partitions(assert_small_tasks):
    assert_small_tasks(next_pitch.pitch_contexts)


def test_velocity_fatigue_scales_partitions(assert_small_tasks):
    assert_small_tasks(workload.velocity_fatigue)


def test_pitch_transitions_scale_partitions(assert_small_tasks):
    assert_small_tasks(sequences.pitch_transitions)


def test_head_to_head_scales_partitions(assert_small_tasks):
    assert_small_tasks(matchups.head_to_head)


def test_pitcher_days_with_injury_stints_scale_partitions(spark, assert_small_tasks):
    date_columns = [f"DATE'2024-06-01' AS {name}" for name in ("first_day", "last_day")]
    stints_df = spark.range(1).selectExpr("id AS player_id", *date_columns)
    assert_small_tasks(lambda df: injury.pitcher_days(df, stints_df))


def test_pitcher_days_without_injury_stints_scale_partitions(assert_small_tasks):
    assert_small_tasks(injury.pitcher_days)


def test_count_transitions_scale_partitions(assert_small_tasks):
    assert_small_tasks(sequences._aggregate_count_transitions)
