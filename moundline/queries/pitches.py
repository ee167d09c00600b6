"""Pitch-level queries for the full enriched table and individual feature groups."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from moundline.functions import flags
from moundline.operators.pitches import (
    PREVIOUS_PITCH_COLUMNS,
    enrich,
    with_pitch_position,
    with_previous_pitch,
)
from moundline.queries.inputs import Inputs
from moundline.sources import processed
from moundline.sources.schemas import PITCH_KEY
from moundline.sources.scratch import make_scratch_folder


def _select_with_pitch_key(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.select(*PITCH_KEY, *columns)


def pitch_level_enhanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pitch-level table with its 17 derived features."""
    enriched = enrich(Inputs(spark, data_dir).pitches)
    table = processed.write_pitch_level(enriched, make_scratch_folder(spark))
    return table.drop(processed.PARTITION_COLUMN)


def plate_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the at-bat-ending pitches used to build profiles, with pitch and batting flags."""
    return Inputs(spark, data_dir).appearances


def pitch_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers across the archive, ordered by game, at-bat and pitch."""
    output_columns = ("game_date", "pitcher", "batter", "pitch_type", "description")
    return with_pitch_position(
        _select_with_pitch_key(Inputs(spark, data_dir).pitches, output_columns)
    )


def previous_pitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous pitch's type and result for each pitch."""
    results = _select_with_pitch_key(
        Inputs(spark, data_dir).flagged, PREVIOUS_PITCH_COLUMNS.values()
    )
    return _select_with_pitch_key(with_previous_pitch(results), PREVIOUS_PITCH_COLUMNS)


def zone_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pitches in the strike zone."""
    return _select_with_pitch_key(Inputs(spark, data_dir).flagged, flags.zone_flag())


def result_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strike, whiff, contact and called-strike flags for each pitch."""
    return _select_with_pitch_key(Inputs(spark, data_dir).flagged, flags.result_flags())


def chase_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pitches outside the zone that drew a swing."""
    return _select_with_pitch_key(Inputs(spark, data_dir).flagged, flags.chase_flag())


def barrel_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pitches that were barrelled."""
    return _select_with_pitch_key(Inputs(spark, data_dir).flagged, flags.barrel_flag())


def count_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitch's ball-strike count and whether it favoured the pitcher or batter."""
    return _select_with_pitch_key(
        Inputs(spark, data_dir).flagged, flags.count_context()
    )


def base_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baserunner state for each pitch."""
    return _select_with_pitch_key(Inputs(spark, data_dir).flagged, flags.base_state())


def leverage_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pitches thrown in high-leverage situations."""
    return _select_with_pitch_key(
        Inputs(spark, data_dir).flagged, flags.leverage_flag()
    )


def competitive_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag plate appearances that did not end in a walk."""
    return _select_with_pitch_key(
        Inputs(spark, data_dir).appearances, flags.competitive_flag()
    )


def contact_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contact quality flags for each plate appearance."""
    return _select_with_pitch_key(
        Inputs(spark, data_dir).appearances, flags.contact_flags()
    )


def batted_ball_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batted-ball trajectory flags for each plate appearance."""
    return _select_with_pitch_key(
        Inputs(spark, data_dir).appearances, flags.batted_ball_flags()
    )


def swing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return swing, whiff and contact flags for the last pitch of each plate appearance."""
    return _select_with_pitch_key(
        Inputs(spark, data_dir).appearances, flags.swing_flags()
    )
