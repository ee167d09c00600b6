"""Access to the processed layer: the pitch-level table and the five player profile tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from moundline.functions.dates import season
from moundline.session import map_concurrently
from moundline.sources.schemas import PITCH_KEY
from moundline.sources.tables import load_table, write_partitioned

PITCH_LEVEL = "pitch_level_enhanced"
PITCHER_BY_PITCH = "pitcher_profile_by_pitch_type"
PITCHER_OVERALL = "pitcher_overall_summary"
BATTER_BY_PITCH = "batter_by_pitch_type_profiles"
BATTER_VS_HAND = "batter_vs_pitcher_handedness"
BATTER_OVERALL = "batter_overall_summary"

PITCHER_TABLES = (PITCHER_BY_PITCH, PITCHER_OVERALL)
BATTER_TABLES = (BATTER_BY_PITCH, BATTER_VS_HAND, BATTER_OVERALL)
PROFILE_TABLES = (*PITCHER_TABLES, *BATTER_TABLES)
ALL_TABLES = (PITCH_LEVEL, *PROFILE_TABLES)

# Temporary view name for each table.
VIEW_NAMES = {
    PITCH_LEVEL: "pitch_level",
    PITCHER_BY_PITCH: "pitcher_by_pitch",
    PITCHER_OVERALL: "pitcher_overall",
    BATTER_BY_PITCH: "batter_by_pitch",
    BATTER_VS_HAND: "batter_vs_handedness",
    BATTER_OVERALL: "batter_overall",
}

# Stored only in the pitch-level table's partition paths; filter on it for partition pruning.
PARTITION_COLUMN = "season"


def write_pitch_level(enriched_df: DataFrame, folder: str) -> DataFrame:
    """Write and reload the pitch-level table, partitioned by season, with files sorted by key."""
    with_season_df = enriched_df.withColumn(PARTITION_COLUMN, season())
    sorted_df = with_season_df.sortWithinPartitions(PARTITION_COLUMN, *PITCH_KEY)
    return write_partitioned(sorted_df, folder, PITCH_LEVEL, PARTITION_COLUMN)


def content_columns(df: DataFrame) -> list[str]:
    """Return the column names, excluding the partition column."""
    return [name for name in df.columns if name != PARTITION_COLUMN]


def load_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = ALL_TABLES
) -> dict[str, DataFrame]:
    """Load tables by name. If one is missing, raise an error that identifies it."""
    names = list(names)
    tables = map_concurrently(
        spark, lambda name: load_table(spark, folder, name), names
    )
    return dict(zip(names, tables))


def register_views(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Register all six tables as temporary views and return them keyed by view name."""
    views = {VIEW_NAMES[name]: df for name, df in load_tables(spark, folder).items()}
    for view_name, df in views.items():
        df.createOrReplaceTempView(view_name)
    return views
