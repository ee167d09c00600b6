"""Tests for matchups, including unknown players, name variants and duplicate requests."""

import math

import pytest
from pyspark.sql import functions as F

from moundline.operators import batters, matchups, pitchers
from moundline.sources.schemas import create_small_dataframe
from tests.support import (
    SLIDER,
    appearances,
    pitches,
    make_requests,
    collect_sorted_rows,
)


@pytest.fixture
def history(spark):
    return appearances(
        spark,
        {"description": "swinging_strike", "plate_x": 2.0},
        {
            "events": "single",
            "woba_value": 0.9,
            "launch_speed": 100.0,
            "launch_angle": 30.0,
        },
        {"player_name": "Arm, P.", "release_speed": 70.0, **SLIDER},
        {"pitcher": 11, "player_name": "Bend, Kit", **SLIDER},
    )


@pytest.fixture
def profiles(history):
    pitcher_profiles = pitchers.profile_by_pitch_type(pitchers.tally(history))
    return pitcher_profiles, batters.profile_by_pitch_type(batters.tally(history))


def test_name_variants_do_not_duplicate_matchups(history):
    summary = pitchers.overall_summary(pitchers.tally(history))
    lookups = matchups.build_feature_lookups(
        summary, batters.compute_ratings(batters.tally(history))
    )
    pairs = matchups.matchup_interactions(matchups.count_matchups(history), lookups)
    actual = collect_sorted_rows(
        pairs, "pitcher", "meetings", "avg_velocity", "velocity_vs_contact"
    )
    assert actual == [(10, 3, 95.0, 23.75), (11, 1, 95.0, 23.75)]


def test_power_suppression_requires_measured_contact(history):
    columns = "pitcher", "power_allowed", "power_score", "suppression_vs_power"
    actual = collect_sorted_rows(matchups.power_suppression(history), *columns)
    assert actual == [(10, 1.0, 1.0, 0.0), (11, None, 1.0, None)]


def test_pitcher_and_batter_profiles_are_joined_independently(spark, profiles):
    fastball = {"pitch_type": "FF"}
    requests_df = make_requests(
        spark, fastball, {**fastball, "pitcher": None}, {**fastball, "batter": 9}, {}
    )
    matchups_df = matchups.pitch_type_matchups(requests_df, *profiles)
    actual = collect_sorted_rows(
        matchups_df, "request_id", "total_pitches", "batter_woba"
    )
    assert actual == [(1, 2, 0.45), (2, None, 0.45), (3, 2, None), (4, None, None)]


def test_candidates_rank_by_expected_woba_with_nulls_last(spark, profiles):
    other_pitchers = {"pitcher": 11}, {"pitcher": 6}, {"pitcher": 5}, {"pitcher": None}
    requests_df = make_requests(spark, {}, {}, {"batter": 9}, *other_pitchers)
    assert collect_sorted_rows(
        matchups.best_pitcher_choice(requests_df, *profiles)
    ) == [
        (1, 5, 1, None, 3),
        (1, 6, 1, None, 4),
        (1, 10, 2, 0.3, 2),
        (1, 11, 1, 0.0, 1),
    ]


def test_head_to_head_deduplicates_pitches(spark):
    home_run = {"at_bat_number": 9, "events": "home_run", "woba_value": 2.0}
    double_play = {
        "game_pk": 2,
        "events": "strikeout_double_play",
        "woba_value": math.nan,
    }
    df = pitches(
        spark, home_run, home_run, double_play, {}, {"events": None, "woba_value": 0.9}
    )
    columns = (
        "pitch_count",
        "games",
        "results",
        "hits",
        "home_runs",
        "strikeouts",
        "walks",
        "woba",
    )
    assert collect_sorted_rows(matchups.head_to_head(df), *columns) == [
        (4, 2, 3, 1, 1, 2, 0, 1.0)
    ]


@pytest.mark.parametrize("pattern, found", [(".", 300), ("^7$", 1)])
def test_broad_search_returns_cross_join_in_balanced_partitions(
    spark, settings, pattern, found
):
    settings({"spark.sql.shuffle.partitions": "40"})

    def make_summary(num_rows, key_col, name_col, *metric_cols):
        df = spark.range(num_rows).selectExpr(
            f"id AS {key_col}", f"string(id) AS {name_col}"
        )
        return df.withColumns(dict.fromkeys(metric_cols, F.lit(1)))

    pitcher_cols = (
        "total_pitches",
        "overall_woba_against",
        *matchups.PITCHER_MATCHUP_FEATURES,
    )
    batter_cols = (
        "total_pitches_seen",
        "overall_woba",
        "power_score",
        *matchups.BATTER_MATCHUP_FEATURES,
    )
    schema = {"search_id": "bigint", "pitcher_name": "string", "batter_name": "string"}
    pairs = matchups.matchup_lookup(
        create_small_dataframe(spark, [(1, pattern, ".")], schema),
        make_summary(300, "pitcher", "player_name", *pitcher_cols),
        make_summary(3000, "batter", "formatted_name", *batter_cols),
    )
    rows = pairs.select(
        "pitcher", "batter", F.spark_partition_id().alias("task")
    ).toArrow()
    assert rows.num_rows == rows.group_by(["pitcher", "batter"]).aggregate([]).num_rows
    sizes = rows["task"].value_counts().field("counts").to_pylist()
    assert (
        sum(sizes) == found * 3000 and len(sizes) > 15 and max(sizes) < sum(sizes) / 6
    )
