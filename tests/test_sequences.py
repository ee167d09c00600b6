"""Tests for pitch transitions, sequences, outcome probabilities by count, fatigue and workload."""

import random
from datetime import date

import numpy as np
import pytest

from moundline.functions.flags import LEGAL_COUNTS
from moundline.operators import sequences, workload
from tests.support import SLIDER, NULL_PITCH_TYPE, pitches, collect_sorted_rows


def make_at_bat(at_bat_number, *pitch_types, ended=True, **overrides):
    return [
        {
            "at_bat_number": at_bat_number,
            "pitch_number": pitch_number,
            "pitch_type": pitch_type,
            "events": (
                "field_out" if ended and pitch_number == len(pitch_types) else None
            ),
            **overrides,
        }
        for pitch_number, pitch_type in enumerate(pitch_types, 1)
    ]


def test_transitions_do_not_span_gaps_null_pitch_types_or_pitching_changes(spark):
    at_bat_with_gap = make_at_bat(2, "FF", "CH", "CU")[::2]
    at_bat_with_reliever = [
        make_at_bat(3, "FF")[0],
        make_at_bat(3, "FF", "KN", pitcher=11)[1],
    ]
    df = pitches(
        spark,
        *make_at_bat(1, "FF", "SL", "SL") * 2,
        *at_bat_with_gap,
        *at_bat_with_reliever,
        *make_at_bat(4, "FF", None, "CU")
    )
    assert collect_sorted_rows(sequences.pitch_transitions(df)) == [
        (10, "FF", "SL", 1, 1.0, 0.0),
        (10, "SL", "SL", 1, 1.0, 0.0),
    ]


def test_only_complete_at_bats_count_as_sequences(spark):
    complete = [
        *make_at_bat(1, "FF", "SL") * 2,
        *make_at_bat(2, "FF", "SL"),
        *make_at_bat(3, "SL", "FF"),
    ]
    incomplete = [
        *make_at_bat(5, "FF", "SL")[1:],
        *make_at_bat(6, "FF", None),
        *make_at_bat(7, "FF", ended=False),
    ]
    df = pitches(spark, *complete, *make_at_bat(4, "CH"), *incomplete)
    assert collect_sorted_rows(sequences.find_frequent_sequences(df, 0.5)) == [
        ("FF>SL", 2, 4)
    ]
    all_sequences = [("CH", 1, 4), ("FF>SL", 2, 4), ("SL>FF", 1, 4)]
    assert collect_sorted_rows(sequences.find_frequent_sequences(df)) == all_sequences


def absorption_probabilities_by_matrix_power(pitcher_rows, league_rows):
    states = [*LEGAL_COUNTS, "strikeout", "walk", "neither"]
    transition_matrix = np.zeros((15, 15))
    transition_matrix[12:, 12:] = np.eye(3)
    for state_index, (balls, strikes) in enumerate(LEGAL_COUNTS):
        descriptions_by_source = [
            [d for _, b, s, d in rows if (b, s) == (balls, strikes)]
            for rows in (pitcher_rows, league_rows)
        ]
        descriptions = (
            descriptions_by_source[0] or descriptions_by_source[1] or ["other"]
        )
        for description in descriptions:
            if description in ("ball", "blocked_ball"):
                next_state = (balls + 1, strikes) if balls < 3 else "walk"
            elif description in ("called_strike", "foul_tip", "foul_bunt"):
                next_state = (balls, strikes + 1) if strikes < 2 else "strikeout"
            else:
                next_state = (
                    (balls, min(strikes + 1, 2)) if description == "foul" else "neither"
                )
            transition_matrix[state_index, states.index(next_state)] += 1 / len(
                descriptions
            )
    return np.linalg.matrix_power(transition_matrix, 4096)[:12, 12:14]


def test_outcome_probabilities_match_full_markov_chain(spark):
    rng = random.Random(5)
    descriptions = [
        "ball",
        "blocked_ball",
        "called_strike",
        "foul_tip",
        "foul_bunt",
        "foul",
        "pitchout",
    ]
    counts = [count for count in LEGAL_COUNTS if count != (3, 0)]
    valid_rows = [
        (pitcher_id, *rng.choice(counts), rng.choice(descriptions))
        for pitcher_id in [1] * 200 + [2] * 9
    ]
    valid_rows.append((3, 1, 2, "foul"))
    invalid_rows = [(4, 4, 0, "ball"), (4, 0, 0, None), (None, 0, 0, "ball")]
    columns = "pitcher", "balls", "strikes", "description"
    df = pitches(spark, *(dict(zip(columns, row)) for row in valid_rows + invalid_rows))

    actual = np.array(
        collect_sorted_rows(sequences.count_outcome_chances(df.union(df)))
    )
    assert len(actual) == 36
    for pitcher, rows in zip((1, 2, 3), np.split(actual, 3)):
        pitcher_rows = [row for row in valid_rows if row[0] == pitcher]
        assert rows[:, 3].sum() == len(pitcher_rows)
        assert rows[:, 4:] == pytest.approx(
            absorption_probabilities_by_matrix_power(pitcher_rows, valid_rows),
            abs=1e-12,
        )


def test_fatigue_uses_first_stage_baseline_per_pitch_type(spark):
    first_stage = {"release_speed": 96.0}, NULL_PITCH_TYPE, {"release_speed": 95.0}
    second_stage = (
        {"release_speed": 94.0},
        {**SLIDER, "release_speed": 80.0},
        {"release_speed": None},
    )
    df = pitches(spark, *first_stage, *second_stage, {"release_speed": 92.25})
    assert collect_sorted_rows(
        workload.velocity_fatigue(df.union(df), stage_size=3)
    ) == [
        (10, 1, 2, 1, 0.0),
        (10, 2, 1, 1, -1.5),
        (10, 3, 1, 1, -3.25),
    ]


def test_rolling_workload_uses_calendar_days(spark):
    df = pitches(
        spark, *({"game_date": date(2024, 5, day)} for day in (1, 1, 7, 8, 29))
    )
    actual = [
        row[2:] for row in collect_sorted_rows(workload.daily_workload(df.union(df)))
    ]
    assert actual == [(2, None, 2, 2), (1, 6, 3, 3), (1, 1, 2, 4), (1, 21, 1, 3)]
