"""Test catalog queries on a synthetic league small enough to compute expected results by hand."""

from datetime import date

import pytest

from moundline.queries.catalog import all_queries
from moundline.sources.schemas import create_small_dataframe
from moundline.sources.tables import write_tables
from tests.support import SLIDER, pitches, players, collect_sorted_rows

CHASE = {"description": "swinging_strike", "plate_x": 2.0}
BARREL = {
    "description": "hit_into_play",
    "events": "home_run",
    "launch_speed": 100.0,
    "launch_angle": 30.0,
    "woba_value": 2.0,
}
GROUNDER = dict(
    BARREL, events="single", launch_speed=80.0, launch_angle=0.0, woba_value=0.9
)
LEFTY = dict(
    SLIDER, pitcher=11, player_name="Bend, Kit", p_throws="L", release_speed=80.0
)
PREVIOUS_SEASON = {"game_date": date(2023, 5, 1)}

# Pat Arm throws 500 fastballs at 95, 100 of them in 2023. Kit Bend throws 100 sliders at 80 and 100
# fastballs at 90, half of the latter under a name variant. Batters 1 to 3 are qualified.
AT_BATS = (
    (100, {"batter": 1, **BARREL, **PREVIOUS_SEASON}),
    (100, {"batter": 1, **LEFTY, **CHASE}),
    (200, {"batter": 2, **GROUNDER}),
    (150, {"batter": 3}),
    (50, {"batter": 3, **CHASE}),
    (
        50,
        {
            "batter": 4,
            "pitcher": 11,
            "player_name": "Bend, Kit",
            "release_speed": 90.0,
            **CHASE,
        },
    ),
    (
        50,
        {
            "batter": 5,
            "pitcher": 11,
            "player_name": "Bend, K.",
            "release_speed": 90.0,
            **BARREL,
        },
    ),
)


def make_league_query_runner(spark, data_dir, pitch_overrides):
    search_schema = {
        "search_id": "bigint",
        "pitcher_name": "string",
        "batter_name": "string",
    }
    player_rows = (
        (1, "one", "al"),
        (2, "twin", "bo"),
        (3, "twin", "bo"),
        (9, "retired", "cy"),
    )
    tables = {
        "pitches": pitches(spark, *pitch_overrides),
        "players": players(spark, *player_rows),
        "name_searches": create_small_dataframe(
            spark, [(1, "^Arm", "Twin"), (2, "arm", ".")], search_schema
        ),
    }
    write_tables(tables, str(data_dir))
    return lambda name, *columns: collect_sorted_rows(
        all_queries()[name](spark, str(data_dir)), *columns
    )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    pitch_overrides = [overrides for count, overrides in AT_BATS for _ in range(count)]
    return make_league_query_runner(
        spark, tmp_path_factory.mktemp("league"), pitch_overrides
    )


def test_pitcher_scores_are_weighted_across_name_variants(run):
    # Bend's usage-weighted stuff score: 0.5 * (0.7 + 0.24) + 0.25 * (0.7 + 0.27) + 0.25 * 0.27.
    columns = "pitcher", "total_pitches", "usage_weighted_csw", "usage_weighted_stuff"
    assert run("pitcher_weighted_scores", *columns) == [
        (10, 500, 0.4, 0.355),
        (11, 200, 0.75, 0.78),
    ]


def test_league_pitch_mix_counts_profile_rows_not_pitchers(run):
    assert run("league_pitch_mix") == [
        ("Fastball", 50.0, pytest.approx(1.4 / 3), 3, 600),
        ("Slider", 50.0, 1.0, 1, 100),
    ]


def test_pitch_mix_by_season_counts_distinct_pitchers(run):
    assert run("pitch_mix_by_season") == [
        (2023, "FF", 100, 1, 100.0, 95.0, 0.0),
        (2024, "FF", 500, 2, 83.333, 94.0, 0.5),
        (2024, "SL", 100, 1, 16.667, 80.0, 1.0),
    ]


def test_batter_stats_and_shares_by_pitch_type(run):
    columns = (
        "batter",
        "pitch_type",
        "pitches_seen",
        "zone_swing_rate",
        "is_fly_ball_mean",
    )
    expected = [(1, "FF", 100, 1.0, 1.0), (1, "SL", 100, None, None)]
    assert run("batter_pitch_type_stats", *columns)[:2] == expected
    shares = run("pitch_seen_share", "batter", "pitch_type_seen_pct")
    assert shares[:3] == [(1, 50.0), (1, 50.0), (2, 100.0)]


def test_weighted_exit_velocity_is_null_when_a_pitch_type_has_no_contact(run):
    columns = "batter", "weighted_whiff_rate", "weighted_avg_exit_velocity"
    assert run("batter_weighted_metrics", *columns)[:2] == [
        (1, 0.5, None),
        (2, 0.0, 80.0),
    ]


def test_medians_exclude_unqualified_batters(run):
    # Including batter 5, who scores 1 on two metrics, would raise both of those medians to 1.
    columns = "batter", "chase_rate", "median_chase_rate", "median_zone_swing_rate"
    rates = enumerate((0.5, 0.0, 0.25), 1)
    assert run("discipline_view", *columns) == [
        (batter, rate, 0.25, 1.0) for batter, rate in rates
    ]
    columns = "batter", "median_contact", "median_power", "quadrant"
    labels = enumerate(("both", "neither", None), 1)
    assert run("power_contact_quadrants", *columns) == [
        (batter, 0.58, 0.5, label) for batter, label in labels
    ]


def test_contact_quality_view_includes_batters_with_fifty_pitches(run):
    columns = "batter", "pitches_seen", "avg_exit_velocity", "barrel_rate"
    assert run("contact_quality_view", *columns)[-2:] == [
        (4, 50, None, None),
        (5, 50, 100.0, 1.0),
    ]


def test_platoon_advantage_is_negative_when_worse_against_left_handers(run):
    assert run("platoon_advantage")[:2] == [(1, 0.0, 2.0, -2.0), (2, None, 0.9, None)]


def test_every_batter_has_a_row_for_each_key_count(run):
    rows = run("count_woba_long", "batter", "count_state", "woba")
    assert len(rows) == 20
    assert rows[:4] == [
        (1, "0-0", None),
        (1, "0-2", 1.0),
        (1, "2-0", None),
        (1, "3-1", None),
    ]


def test_batter_preview_keeps_batters_with_null_names(run):
    columns = "batter", "formatted_name", "overall_woba", "discipline_score"
    assert run("batter_preview", *columns) == [
        (1, "One, Al", 1.0, 0.7),
        (2, "Twin, Bo", 0.9, 1.0),
        (3, "Twin, Bo", 0.0, 0.45),
        (4, None, 0.0, None),
        (5, None, 2.0, 1.0),
    ]


def test_table_summary_counts_distinct_names_not_player_ids(run):
    assert run("table_summary", "table_name", "row_count", "player_count") == [
        ("batter_by_pitch", 6, 2),
        ("batter_overall", 5, 2),
        ("batter_vs_handedness", 5, None),
        ("pitch_level", 700, 3),
        ("pitcher_by_pitch", 4, 3),
        ("pitcher_overall", 3, 3),
    ]


def test_matchup_lookup_returns_all_name_matches_and_is_case_sensitive(run):
    matches = run(
        "matchup_lookup",
        "search_id",
        "pitcher",
        "avg_velocity",
        "batter",
        "overall_woba",
    )
    assert matches == [(1, 10, 95.0, 2, 0.9), (1, 10, 95.0, 3, 0.0)]


def test_exit_velocity_is_rounded_twice_and_features_use_only_prior_seasons(
    spark, tmp_path
):
    # The mean of 90.2504 rounds to 90.25, then half-even to 90.2; rounding once would give 90.3.
    speeds = [90.25] * 4 + [90.252]
    prior_season_pitches = (
        {**BARREL, **PREVIOUS_SEASON, "launch_speed": speed} for speed in speeds
    )
    run = make_league_query_runner(
        spark, tmp_path, [*prior_season_pitches, BARREL, BARREL | SLIDER, CHASE]
    )
    assert run("batter_pitch_type_rates", "pitch_type", "contact_rate")[0] == (
        "FF",
        0.857,
    )
    columns = (
        "season",
        "pitch_type",
        "total_pitches",
        "launch_speed_mean",
        "avg_exit_velocity",
    )
    assert run("contact_features", *columns, "stuff_score", "is_hard_contact")[4:] == [
        (2023, "FF", None, None, None, None, False),
        (2024, "FF", 5, 90.25, 90.2, 0.285, True),
        (2024, "SL", None, None, None, None, True),
    ]
