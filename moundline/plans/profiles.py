"""Jobs that build the six processed tables from pitches and summarize the output."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundline.operators import batters, pitchers, quality
from moundline.operators.pitches import (
    union_downloads,
    enrich,
    plate_appearances,
    with_game_day,
    with_pitch_flags,
)
from moundline.operators.relational import union_all
from moundline.session import run_concurrently
from moundline.sources import processed, raw
from moundline.sources.schemas import (
    CORE_COLUMNS,
    PITCH_COLUMNS,
    PLAYER_COLUMNS,
    check_columns,
    create_empty_dataframe,
)
from moundline.sources.scratch import ScratchTables
from moundline.sources.tables import load_table, write_tables

log = logging.getLogger(__name__)

# SQL expression for the number of pitches that one row of each table represents.
_PITCHES_PER_ROW = {
    processed.PITCH_LEVEL: "1",
    processed.PITCHER_BY_PITCH: "total_pitches",
    processed.PITCHER_OVERALL: "total_pitches",
    processed.BATTER_BY_PITCH: "pitches_seen",
    processed.BATTER_VS_HAND: "coalesce(pitches_faced_L, 0) + coalesce(pitches_faced_R, 0)",
    processed.BATTER_OVERALL: "total_pitches_seen",
}


def validate_and_union(
    spark: SparkSession, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate that each raw dataset has the columns required for profiles, then union them.

    The union includes an empty DataFrame with the declared schema so optional columns always exist.
    """
    downloads = {
        name: check_columns(with_game_day(df), CORE_COLUMNS, name)
        for name, df in datasets.items()
    }
    return union_downloads(
        {"": create_empty_dataframe(spark, PITCH_COLUMNS), **downloads}
    )


def read_pitches(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read, validate and union raw datasets. Raise ``ValueError`` if there are none."""
    datasets = raw.read_datasets(spark, paths)
    if not datasets:
        raise ValueError("there are no raw datasets to read")
    return validate_and_union(spark, datasets)


def write_pitcher_tables(appearances: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write both pitcher tables from a single pass over the plate appearances."""
    with ScratchTables(appearances.sparkSession) as scratch:
        totals = scratch.store(pitchers.tally(appearances))
        tables = {
            processed.PITCHER_BY_PITCH: pitchers.profile_by_pitch_type(totals),
            processed.PITCHER_OVERALL: pitchers.overall_summary(totals),
        }
        return write_tables(tables, folder)


def write_batter_tables(
    appearances: DataFrame, players: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write the three batter tables from a single pass over the plate appearances."""
    check_columns(players, PLAYER_COLUMNS, "players")
    with ScratchTables(appearances.sparkSession) as scratch:
        totals = scratch.store(batters.aggregate_totals_with_splits(appearances))
        tables = {
            processed.BATTER_BY_PITCH: batters.profile_by_pitch_type(totals, players),
            processed.BATTER_VS_HAND: batters.compute_platoon_splits(totals),
            processed.BATTER_OVERALL: batters.overall_summary(totals, players),
        }
        return write_tables(tables, folder)


def write_profile_tables(
    appearances: DataFrame, players: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write all five profile tables."""
    pitcher_tables, batter_tables = run_concurrently(
        appearances.sparkSession,
        lambda: write_pitcher_tables(appearances, folder),
        lambda: write_batter_tables(appearances, players, folder),
    )
    return pitcher_tables | batter_tables


def write_all_tables(
    pitches: DataFrame, players: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write all six processed tables.

    Profiles do not use previous-pitch features, so they do not wait for the sort those require.
    """
    appearances = plate_appearances(with_pitch_flags(pitches))
    pitch_level, profiles = run_concurrently(
        pitches.sparkSession,
        lambda: processed.write_pitch_level(enrich(pitches), folder),
        lambda: write_profile_tables(appearances, players, folder),
    )
    return {processed.PITCH_LEVEL: pitch_level} | profiles


def pitcher_profiles_job(
    spark: SparkSession, raw_paths: Iterable[str], folder: str
) -> dict[str, DataFrame]:
    """Read raw downloads and write the pitch-level table and both pitcher tables."""
    pitches = read_pitches(spark, raw_paths)
    appearances = plate_appearances(with_pitch_flags(pitches))
    pitch_level, profiles = run_concurrently(
        spark,
        lambda: processed.write_pitch_level(enrich(pitches), folder),
        lambda: write_pitcher_tables(appearances, folder),
    )
    return _log_tables({processed.PITCH_LEVEL: pitch_level} | profiles)


def batter_profiles_job(players: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Read the pitch-level table and write the three batter tables to the same folder."""
    pitch_level = load_table(players.sparkSession, folder, processed.PITCH_LEVEL)
    return _log_tables(
        write_batter_tables(plate_appearances(pitch_level), players, folder)
    )


def batter_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the batter summary without splits, adding pitch-type row counts and pitches faced."""
    summary = tables[processed.BATTER_OVERALL].drop(*batters.SPLIT_COLUMNS)
    pitch_types = tables[processed.BATTER_BY_PITCH].groupBy("batter")
    pitches_faced = f"{_PITCHES_PER_ROW[processed.BATTER_VS_HAND]} AS pitches_faced"
    return (
        summary.join(
            pitch_types.agg(F.count("*").alias("pitch_type_rows")), "batter", "left"
        )
        .join(
            tables[processed.BATTER_VS_HAND].selectExpr("batter", pitches_faced),
            "batter",
            "left",
        )
        .fillna(0, ["pitch_type_rows", "pitches_faced"])
    )


def _log_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for stats in pitch_totals(tables).collect():
        log.info(
            "%s: %d rows, %d columns",
            stats.table_name,
            stats.row_count,
            stats.column_count,
        )
    return tables


def _summarize_table(name: str, table: DataFrame, metric: Column) -> DataFrame:
    return table.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(len(processed.content_columns(table))).alias("column_count"),
        metric,
    )


def pitch_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, column count and total pitch count of each processed table."""
    return union_all(
        _summarize_table(
            name,
            table,
            F.expr(f"coalesce(sum({_PITCHES_PER_ROW[name]}), 0) AS pitch_total"),
        )
        for name, table in tables.items()
    )


def reconcile_stored_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each player's pitch count between the stored summaries and profiles."""
    tables = processed.load_tables(spark, folder, processed.PROFILE_TABLES)
    return quality.reconcile_profile_totals(
        tables[processed.PITCHER_OVERALL],
        tables[processed.PITCHER_BY_PITCH],
        tables[processed.BATTER_OVERALL],
        tables[processed.BATTER_BY_PITCH],
    )


def _player_count(table: DataFrame) -> Column:
    for name_col in ("formatted_name", "player_name"):
        if name_col in table.columns:
            return F.count_distinct(name_col)
    return F.lit(None).cast("bigint")


def table_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, columns and distinct player names in each table.

    The player count is null for tables without a name column.
    """
    return union_all(
        _summarize_table(name, table, _player_count(table).alias("player_count"))
        for name, table in tables.items()
    )
