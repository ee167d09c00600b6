"""Tests for validation rules, the overlap audit and reconciliation of totals."""

import math
from datetime import date

from pyspark.sql import functions as F

from moundline.operators import batters, pitchers, quality
from moundline.plans.validation import INVALID_PITCHES_TABLE, validate_pitches
from moundline.sources.tables import load_table
from tests.support import SLIDER, appearances, pitches, players, collect_sorted_rows


def test_validation_counts_violations_per_rule_and_stores_invalid_rows(spark, tmp_path):
    duplicate_row = {"at_bat_number": 9, "balls": 4}
    df = pitches(
        spark,
        {},
        {"batter": None, "pitch_name": None},
        {"batter": 99, "sz_top": 0.0},
        {"sz_bot": math.nan},
        {"pitch_number": 3},
        *[duplicate_row] * 3,
        {"at_bat_number": 10, "game_date": date(2023, 6, 1)},
    )
    counts = collect_sorted_rows(
        validate_pitches(df, players(spark, (20, "a", "b")), str(tmp_path))
    )
    assert counts[:9] == [
        (2023, rule, 1, 0) for rule in sorted(quality.VALIDATION_RULES)
    ]
    expected = dict.fromkeys(quality.VALIDATION_RULES, 1) | {
        "bad_count": 3,
        "repeated_row": 2,
    }
    assert counts[9:] == [(2024, rule, 8, expected[rule]) for rule in sorted(expected)]
    invalid_df = load_table(spark, str(tmp_path), INVALID_PITCHES_TABLE)
    assert collect_sorted_rows(invalid_df, "at_bat_number", "rules") == [
        (2, ["missing_player", "missing_pitch_type"]),
        (3, ["unknown_batter", "bad_zone"]),
        (4, ["missing_location", "nan_value"]),
        (5, ["sequence_gap"]),
        (9, ["bad_count", "repeated_row"]),
    ]


def test_audit_compares_values_across_types_on_overlapping_dates_only(spark):
    unchanged_row = {"at_bat_number": 1, "pfx_x": math.nan}
    old_df = pitches(
        spark, unchanged_row, {}, {}, unchanged_row, {"game_date": date(2024, 4, 1)}
    )
    new_df = pitches(
        spark,
        {},
        {**SLIDER, "balls": None},
        {"at_bat_number": 7},
        {"game_date": date(2024, 6, 1)},
    )
    drifted_df = new_df.drop("spin_axis").withColumns(
        {
            "game_date": F.expr("to_timestamp_ntz(game_date)"),
            "strikes": F.expr("double(strikes)"),
        }
    )
    assert collect_sorted_rows(quality.audit_overlap(old_df, drifted_df)) == [
        (1, 1, 1, 2, "same", None),
        (1, 2, 1, 1, "changed", "balls,pitch_name,pitch_type"),
        (1, 3, 1, 1, "only_old", None),
        (1, 7, 1, 0, "only_new", None),
    ]
    assert quality.audit_overlap(old_df, new_df.limit(0)).isEmpty()
    assert quality.audit_overlap(
        old_df, new_df.filter("month(game_date) = 6")
    ).isEmpty()


def test_reconciliation_reports_mismatch_for_null_pitch_name(spark):
    df = appearances(spark, {}, {"pitch_name": None})
    pitcher_totals_df = pitchers.tally(df)
    batter_totals_df = batters.tally(df)
    reconciliation_df = quality.reconcile_profile_totals(
        pitchers.overall_summary(pitcher_totals_df),
        pitchers.profile_by_pitch_type(pitcher_totals_df),
        batters.compute_ratings(batter_totals_df),
        batters.profile_by_pitch_type(batter_totals_df),
    )
    assert collect_sorted_rows(reconciliation_df) == [
        ("batter", 20, 2, 1, 1, False),
        ("pitcher", 10, 2, 1, 1, False),
    ]
