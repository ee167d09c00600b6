"""The data-quality job that runs before profiles are built."""

from pyspark.sql import DataFrame

from moundline.operators.quality import find_invalid_pitches, count_violations
from moundline.sources.schemas import CORE_COLUMNS, check_columns
from moundline.sources.tables import write_table

INVALID_PITCHES_TABLE = "offending_pitches"


def validate_pitches(pitches: DataFrame, players: DataFrame, folder: str) -> DataFrame:
    """Write invalid pitches with the rules they violate and return violation counts per season."""
    check_columns(pitches, CORE_COLUMNS, "pitches")
    check_columns(players, {"key_mlbam": "bigint"}, "players")
    invalid_df = write_table(
        find_invalid_pitches(pitches, players), folder, INVALID_PITCHES_TABLE
    )
    return count_violations(pitches, invalid_df)
