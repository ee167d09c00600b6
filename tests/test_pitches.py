"""Tests for unioning downloads and ordering pitches."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from moundline.operators.pitches import (
    union_downloads,
    get_latest_versions,
    enrich,
    with_pitch_position,
)
from moundline.sources.schemas import KEY_COLUMNS, SchemaError, create_small_dataframe
from tests.support import (
    SLIDER,
    assert_same_rows,
    make_message,
    make_messages,
    pitches,
    collect_sorted_rows,
)


@pytest.fixture
def drifted(spark):
    old_schema = {
        **KEY_COLUMNS,
        "game_date": "date",
        "launch_angle": "double",
        "spin_axis": "double",
    }
    new_schema = {
        "bat.speed": "double",
        "launch_angle": "bigint",
        "game_date": "timestamp_ntz",
    }
    new_schema |= dict.fromkeys(KEY_COLUMNS, "bigint")
    return {
        "old": create_small_dataframe(
            spark, [(1, 1, 1, date(2024, 5, 1), math.nan, 90.0)] * 2, old_schema
        ),
        "new": create_small_dataframe(
            spark, [(70.5, 12, datetime(2025, 4, 1), 2, 1, 1)], new_schema
        ),
    }


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
def test_union_by_name_preserves_data_under_schema_drift(drifted, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    combined_df = union_downloads(drifted)
    assert dict(combined_df.dtypes)["pitch_number"] == "bigint"
    assert collect_sorted_rows(combined_df) == [
        (1, 1, 1, date(2024, 5, 1), None, 90.0, None),
        (1, 1, 1, date(2024, 5, 1), None, 90.0, None),
        (2, 1, 1, date(2025, 4, 1), 12.0, None, 70.5),
    ]


def test_union_is_independent_of_download_order(drifted):
    forward_df = union_downloads(drifted)
    reversed_df = union_downloads(dict(reversed(drifted.items())))
    assert forward_df.dtypes == reversed_df.dtypes
    assert_same_rows(forward_df, reversed_df)


def test_missing_key_column_error_includes_download_name(drifted):
    with pytest.raises(SchemaError, match="broken: column pitch_number is missing"):
        union_downloads({**drifted, "broken": drifted["old"].drop("pitch_number")})


def test_enrich_rejects_string_typed_measurement(spark):
    with pytest.raises(SchemaError, match="plate_x is string"):
        enrich(pitches(spark, {}).withColumn("plate_x", F.lit("wide")))


def test_previous_pitch_spans_gaps_and_includes_duplicates_within_at_bat(spark):
    third_pitch = {
        "at_bat_number": 1,
        "pitch_number": 3,
        "description": "ball",
        **SLIDER,
    }
    null_at_bat = {"at_bat_number": None}
    df = pitches(
        spark,
        third_pitch,
        {"at_bat_number": 2},
        {"at_bat_number": 1},
        third_pitch,
        *[null_at_bat] * 2,
    )
    columns = (
        "at_bat_number",
        "pitch_number",
        "prev_pitch_type",
        "prev_pitch_result",
        "prev_strike",
    )
    assert collect_sorted_rows(enrich(df), *columns) == [
        (1, 1, None, None, None),
        (1, 3, "FF", "called_strike", True),
        (1, 3, "SL", "ball", False),
        (2, 1, None, None, None),
        (None, 1, None, None, None),
        (None, 1, None, None, None),
    ]


def test_enrich_sequences_all_rows_of_heavily_duplicated_pitch(spark):
    second_pitch_df = pitches(spark, {"pitch_number": 2, **SLIDER})
    duplicates_df = second_pitch_df.withColumn(
        "copy", F.explode(F.expr("sequence(1, 90000)"))
    ).drop("copy")
    counts_df = (
        enrich(duplicates_df.union(pitches(spark, {})))
        .groupBy("prev_pitch_type")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [("FF", 1), ("SL", 89_999), (None, 1)]


def test_pitch_order_is_numeric_and_ignores_game_date(spark):
    early_date = {"game_pk": 10, "at_bat_number": 1, "game_date": date(2020, 1, 1)}
    df = pitches(
        spark, early_date, {"game_pk": 9}, early_date, {"game_pk": 9}
    ).repartition(3)
    actual = collect_sorted_rows(
        with_pitch_position(df), "position", "game_pk", "at_bat_number"
    )
    assert actual == [(1, 9, 2), (2, 9, 4), (3, 10, 1), (4, 10, 1)]


def test_latest_version_breaks_ties_by_highest_message_id(spark):
    feed_df = make_messages(
        spark,
        make_message(9, 0),
        make_message(2, 5),
        make_message(3, 5),
        make_message(3, 5),
    )
    assert collect_sorted_rows(get_latest_versions(feed_df), "message_id") == [(3,)]


def test_previous_pitch_is_deterministic_with_multiple_versions(spark):
    versions = (
        {"pitch_type": "SL"},
        {"pitch_type": "CH"},
        {"pitch_type": "CH", "pfx_x": 1.0},
    )
    rows = [
        {"at_bat_number": 1, **overrides}
        for overrides in (*versions, {"pitch_number": 2})
    ]
    columns = "pitch_number", "pitch_type", "pfx_x", "prev_pitch_type"
    results = [
        collect_sorted_rows(enrich(pitches(spark, *ordered_rows)), *columns)
        for ordered_rows in (rows, rows[::-1])
    ]
    assert (
        results[0]
        == results[1]
        == collect_sorted_rows(enrich(pitches(spark, *rows).repartition(3)), *columns)
    )
    assert results[0][-1] == (2, "FF", None, "SL")
