"""Tests for pitch flags with boundary and missing values."""

import math

import pytest

from moundline.functions.flags import Thresholds
from moundline.operators.pitches import plate_appearances, with_pitch_flags
from tests.support import appearances, pitches, collect_sorted_rows


def make_batted_ball(speed, angle):
    return {"launch_speed": speed, "launch_angle": angle}


def make_game_situation(inning, lead, runner=1):
    return {"inning": inning, "post_away_score": lead, "on_1b": runner}


def make_out_of_zone_pitch(description):
    return {"description": description, "plate_x": 2.0}


CASES = {
    "in_zone": [
        ({"plate_x": 0.83}, True),
        ({"plate_x": -0.83}, True),
        ({"plate_x": 0.831}, False),
        ({"plate_z": 1.5}, True),
        ({"plate_z": 3.5}, True),
        ({"plate_z": 3.51}, False),
        ({"plate_x": None}, None),
        ({"sz_top": math.nan}, None),
        ({"plate_x": 2.0, "plate_z": None}, False),
    ],
    "is_strike": [
        (make_out_of_zone_pitch("foul"), True),
        (make_out_of_zone_pitch("foul_tip"), False),
        (make_out_of_zone_pitch(None), False),
    ],
    "is_whiff": [
        (make_out_of_zone_pitch("swinging_strike"), True),
        (make_out_of_zone_pitch("swinging_strike_blocked"), False),
    ],
    "is_contact": [
        (make_out_of_zone_pitch("foul_tip"), True),
        (make_out_of_zone_pitch("hit_into_play_score"), False),
    ],
    "swung_at": [
        (make_out_of_zone_pitch("foul_tip"), True),
        (make_out_of_zone_pitch("hit_into_play_no_out"), False),
    ],
    "is_chase": [
        (make_out_of_zone_pitch("hit_into_play_no_out"), True),
        (make_out_of_zone_pitch("foul_tip"), False),
        ({"description": "foul"}, False),
        ({"description": "foul", "plate_x": None}, None),
        ({"description": "ball", "plate_x": None}, False),
    ],
    "is_barrel": [
        (make_batted_ball(98.0, 26.0), True),
        (make_batted_ball(98.0, 30.0), True),
        (make_batted_ball(97.9, 28.0), False),
        (make_batted_ball(None, 28.0), None),
        (make_batted_ball(None, 40.0), False),
    ],
    "is_hard_contact": [
        (make_batted_ball(95.0, 0.0), True),
        (make_batted_ball(94.9, 0.0), False),
        (make_batted_ball(math.nan, 0.0), None),
    ],
    "is_power_contact": [
        (make_batted_ball(95.0, 15.0), True),
        (make_batted_ball(95.0, 35.0), True),
        (make_batted_ball(95.0, 36.0), False),
    ],
    "is_soft_contact": [
        (make_batted_ball(0.0, 0.0), False),
        (make_batted_ball(80.0, 0.0), True),
        (make_batted_ball(80.1, 0.0), False),
    ],
    "is_ground_ball": [
        (make_batted_ball(90.0, 10.0), True),
        (make_batted_ball(90.0, -90.0), True),
        (make_batted_ball(90.0, -91.0), False),
    ],
    "is_line_drive": [
        (make_batted_ball(90.0, 10.0), True),
        (make_batted_ball(90.0, 25.0), True),
        (make_batted_ball(90.0, 26.0), False),
    ],
    "is_fly_ball": [
        (make_batted_ball(90.0, 25.0), False),
        (make_batted_ball(90.0, 51.0), True),
    ],
    "is_popup": [
        (make_batted_ball(90.0, 50.0), False),
        (make_batted_ball(90.0, 51.0), True),
    ],
    "count_state": [({"balls": 4}, "4-2"), ({"strikes": None}, None)],
    "is_even_count": [
        ({"balls": 2}, True),
        ({"balls": 3}, False),
        ({"balls": None}, None),
    ],
    "runners_on": [({}, 0), ({"on_1b": 5, "on_2b": 6, "on_3b": 7}, 3)],
    "risp": [({"on_1b": 5}, False), ({"on_2b": 6}, True), ({"on_3b": 7}, True)],
    "high_leverage": [
        (make_game_situation(7, 3), True),
        (make_game_situation(6, 3), False),
        (make_game_situation(7, 4), False),
        (make_game_situation(7, 0, runner=None), False),
        (make_game_situation(None, 0), None),
    ],
    "is_competitive_ab": [({"events": "walk"}, False), ({"events": "single"}, True)],
}


@pytest.mark.parametrize("flag", CASES)
def test_flag_boundary_values(spark, flag):
    overrides, expected = zip(*CASES[flag])
    actual = collect_sorted_rows(appearances(spark, *overrides), "at_bat_number", flag)
    assert tuple(value for _, value in actual) == expected


def test_unknown_as_false_applies_to_in_zone_before_deriving_is_chase(spark):
    null_location_df = pitches(spark, {"plate_x": None, "description": "foul"})
    flagged_df = with_pitch_flags(null_location_df, Thresholds(unknown_as_false=True))
    assert collect_sorted_rows(flagged_df, "in_zone", "is_chase", "is_barrel") == [
        (False, True, False)
    ]


def test_thresholds_are_configurable(spark):
    flagged_df = with_pitch_flags(
        pitches(spark, {"plate_x": 0.9}), Thresholds(plate_half_width=1.0)
    )
    assert collect_sorted_rows(flagged_df, "in_zone") == [(True,)]


def test_plate_appearances_require_allowed_event_and_both_player_ids(spark):
    overrides = (
        {},
        {"events": "field_out"},
        {"events": None},
        {"pitcher": None},
        {"batter": None},
    )
    flagged_df = with_pitch_flags(pitches(spark, *overrides))
    assert collect_sorted_rows(plate_appearances(flagged_df), "at_bat_number") == [(1,)]
    assert collect_sorted_rows(
        plate_appearances(flagged_df, ["field_out"]), "at_bat_number"
    ) == [(2,)]
    assert collect_sorted_rows(
        plate_appearances(flagged_df, None), "at_bat_number"
    ) == [(1,), (2,), (3,)]
