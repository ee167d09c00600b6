"""Tests for pitcher and batter profiles, using hand-calculated values and edge cases."""

from datetime import date

import pytest

from moundline.operators import batters, pitchers, splits
from moundline.operators.pitches import with_pitch_flags
from moundline.queries.inputs import Inputs
from tests.support import (
    SLIDER,
    NULL_PITCH_TYPE,
    appearances,
    pitches,
    players,
    collect_sorted_rows,
)

WALK = {"description": "ball", "events": "walk", "woba_value": 0.7}
HOME_RUN = {
    "description": "hit_into_play",
    "events": "home_run",
    "launch_speed": 100.0,
    "launch_angle": 28.0,
    "woba_value": 2.0,
}


@pytest.fixture
def game(spark):
    return appearances(
        spark,
        {"events": None, "release_speed": 96.0},
        {"description": "swinging_strike", "plate_x": 0.83},
        {**HOME_RUN, "release_speed": 97.0},
        {**WALK, "release_speed": 93.0, "plate_x": 1.5},
        {**SLIDER, "release_speed": 85.0},
        {**SLIDER, "events": "field_out", "launch_speed": 80.0, "launch_angle": 10.0},
        {
            **WALK,
            **NULL_PITCH_TYPE,
            "release_speed": None,
            "plate_x": None,
            "plate_z": None,
        },
    )


def assert_column_values(df, **expected):
    assert dict(zip(expected, zip(*collect_sorted_rows(df, *expected)))) == expected


def test_pitcher_profile_matches_hand_calculated_values(game):
    profile_df = pitchers.profile_by_pitch_type(pitchers.tally(game))
    assert len(profile_df.columns) == 32
    assert_column_values(
        profile_df,
        pitch_type=("FF", "SL"),
        total_pitches=(3, 1),
        pitch_type_percentage=(75.0, 25.0),
        release_speed_mean=(95.0, 85.0),
        release_speed_std=(2.0, None),
        in_zone_mean=(0.667, 1.0),
        is_barrel_mean=(1.0, None),
        csw_rate=(0.333, 1.0),
        command_score=(0.4, 1.0),
        stuff_score=(0.518, 0.255),
    )


def test_pitcher_summary_excludes_null_pitch_types_from_counts_but_not_averages(game):
    summary_df = pitchers.overall_summary(pitchers.tally(game))
    assert len(summary_df.columns) == 20
    assert_column_values(
        summary_df,
        total_pitches=(4,),
        repertoire_size=(2,),
        overall_whiff_rate=(0.2,),
        overall_zone_rate=(0.75,),
        overall_woba_against=(0.68,),
        usage_weighted_csw=(0.5,),
        usage_weighted_command=(0.55,),
        usage_weighted_stuff=(0.452,),
    )


def test_batter_summary_matches_hand_calculated_values(spark, game):
    players_df = players(spark, (20, "de la cruz", "JO"))
    summary_df = batters.overall_summary(
        batters.aggregate_totals_with_splits(game), players_df
    )
    assert len(summary_df.columns) == 100
    assert_column_values(
        summary_df,
        formatted_name=("De la cruz, Jo",),
        zone_swing_rate=(0.667,),
        chase_rate=(0.0,),
        contact_quality_score=(1.0,),
        discipline_score=(0.867,),
        power_score=(0.987,),
        weighted_contact_rate=(0.75,),
        weighted_avg_exit_velocity=(None,),
        woba_0_2=(0.68,),
        woba_3_1=(None,),
        pitches_faced_R=(4,),
        pitches_faced_L=(None,),
    )


def test_score_formulas_can_be_overridden(game):
    formulas = pitchers.PITCH_SCORES | {"stuff_score": "release_speed_mean / 100"}
    profile_df = pitchers.profile_by_pitch_type(pitchers.tally(game), formulas=formulas)
    assert_column_values(profile_df, pitch_type=("FF", "SL"), stuff_score=(0.95, 0.85))


def test_usage_and_weighted_scores_are_computed_across_name_variants(spark):
    name_variant = {"player_name": "Arm, P.", "release_speed": 75.0}
    totals_df = pitchers.tally(
        appearances(spark, {}, {}, {}, name_variant, {"player_name": None})
    )
    assert_column_values(
        pitchers.profile_by_pitch_type(totals_df), pitch_type_percentage=(25.0, 75.0)
    )
    summary_df = pitchers.overall_summary(totals_df)
    assert_column_values(
        summary_df, avg_velocity=(75.0, 95.0), usage_weighted_stuff=(0.27, 0.27)
    )
    assert_column_values(
        pitchers.select_primary_summary(summary_df), player_name=("Arm, Pat",)
    )


def test_player_with_only_null_pitch_types_has_summary_but_no_profile(spark):
    df = appearances(spark, {**NULL_PITCH_TYPE, "plate_x": 2.0, "stand": None})
    assert pitchers.profile_by_pitch_type(pitchers.tally(df)).isEmpty()
    assert_column_values(
        pitchers.overall_summary(pitchers.tally(df)),
        total_pitches=(0,),
        pct_vs_lefties=(0.0,),
        usage_weighted_csw=(None,),
    )
    assert_column_values(
        batters.overall_summary(
            batters.aggregate_totals_with_splits(df), players(spark)
        ),
        zone_swing_rate=(None,),
        discipline_score=(None,),
        batter_side=(None,),
        formatted_name=(None,),
    )


def test_batting_side_is_first_non_null_in_pitch_order(spark):
    df = appearances(
        spark, {"stand": None}, {"stand": "R", "game_pk": 2}, {"stand": "L"}
    )
    assert collect_sorted_rows(batters.get_batting_sides(df.repartition(3))) == [
        (20, "L")
    ]


def test_velocity_change_requires_consecutive_seasons(spark):
    speeds = {2020: 90.1, 2021: 91.4, 2023: 95.0}
    overrides = [
        {"game_date": date(year, 6, 1), "release_speed": speed}
        for year, speed in speeds.items()
    ]
    seasons_df = pitchers.build_season_profiles(appearances(spark, *overrides))
    assert_column_values(
        seasons_df, season=(2020, 2021, 2023), velocity_change=(None, 1.3, None)
    )


def test_illegal_count_appears_in_stats_but_not_features(spark):
    stats_df = splits.batter_count_stats(
        appearances(spark, {"balls": 4}, {"balls": None})
    )
    assert collect_sorted_rows(stats_df, "balls", "strikes") == [(4, 2)]
    assert splits.batter_count_features(stats_df).isEmpty()


def test_handedness_splits_distinguish_null_pitch_type_from_never_faced(spark):
    df = appearances(
        spark,
        NULL_PITCH_TYPE,
        {"batter": 21, "pitcher": 11, "p_throws": "S", "stand": "l"},
    )
    assert collect_sorted_rows(
        splits.batter_vs_hand(df), "pitches_faced_L", "pitches_faced_R"
    ) == [(None, 0)]
    pitcher_splits_df = splits.pitcher_vs_side(df)
    assert collect_sorted_rows(
        pitcher_splits_df, "total_pitches_L", "total_pitches_R"
    ) == [(None, 0)]


def test_appearance_is_counted_in_every_matching_situation(spark):
    df = appearances(spark, {}, {"on_2b": 5, "inning": 9}, {"on_1b": 5, "inning": None})
    actual = collect_sorted_rows(
        splits.batter_situational_splits(df), "situation", "appearances"
    )
    assert actual == [("all", 3), ("bases_empty", 1), ("high_leverage", 1), ("risp", 1)]


def test_count_tendencies_cover_all_pitches_in_legal_counts(spark):
    df = pitches(
        spark,
        {"events": None},
        {"batter": None},
        SLIDER,
        {"strikes": 3},
        NULL_PITCH_TYPE,
    )
    tendencies_df = splits.pitcher_count_tendencies(with_pitch_flags(df))
    assert collect_sorted_rows(tendencies_df, "pitch_type", "usage_share") == [
        ("FF", 0.667),
        ("SL", 0.333),
    ]


def test_profiles_are_independent_of_partitioning(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.001"))
    repartitioned_df = inputs.appearances.repartition(7)
    summary_df = pitchers.overall_summary(pitchers.tally(repartitioned_df))
    assert collect_sorted_rows(summary_df) == collect_sorted_rows(
        inputs.pitcher_summary
    )
    assert collect_sorted_rows(
        batters.compute_ratings(batters.tally(repartitioned_df))
    ) == collect_sorted_rows(inputs.batter_ratings)
