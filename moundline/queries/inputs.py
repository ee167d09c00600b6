"""Input tables and the profiles derived from them."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from moundline.operators import batters, pitchers
from moundline.operators.names import with_batter_names
from moundline.operators.pitches import plate_appearances, with_pitch_flags
from moundline.sources.scratch import make_scratch_folder
from moundline.sources.tables import table_path, write_table


@dataclass
class Inputs:
    """Lazy DataFrames over one input folder. Spark prunes the columns a query does not need."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def pitches(self) -> DataFrame:
        """The raw pitches table."""
        return self.table("pitches")

    @cached_property
    def players(self) -> DataFrame:
        """The player register."""
        return self.table("players")

    @cached_property
    def flagged(self) -> DataFrame:
        """All pitches with row-level features added."""
        return with_pitch_flags(self.pitches)

    @cached_property
    def appearances(self) -> DataFrame:
        """The plate appearances used to build profiles."""
        return plate_appearances(self.flagged)

    @cached_property
    def pitcher_totals(self) -> DataFrame:
        """Unrounded totals per pitcher and pitch type."""
        return pitchers.tally(self.appearances)

    @cached_property
    def pitcher_profile(self) -> DataFrame:
        """Profiles with one row per pitcher and pitch type."""
        return pitchers.profile_by_pitch_type(self.pitcher_totals)

    @cached_property
    def pitcher_summary(self) -> DataFrame:
        """The overall summary, with one row per pitcher and name variant."""
        return pitchers.overall_summary(self.pitcher_totals)

    @cached_property
    def batter_totals(self) -> DataFrame:
        """Unrounded totals per batter and pitch type."""
        return batters.tally(self.appearances)

    @cached_property
    def batter_profile(self) -> DataFrame:
        """Profiles per batter and pitch type, built without reading the player register."""
        return batters.profile_by_pitch_type(self.batter_totals)

    @cached_property
    def named_batter_profile(self) -> DataFrame:
        """Profiles per batter and pitch type, including the batter's name."""
        return batters.profile_by_pitch_type(self.batter_totals, self.players)

    @cached_property
    def batter_ratings(self) -> DataFrame:
        """Each batter's overall metrics and scores, built without reading the player register."""
        return batters.compute_ratings(self.batter_totals)

    @cached_property
    def named_batter_ratings(self) -> DataFrame:
        """Each batter's overall metrics, scores and name."""
        return with_batter_names(self.batter_ratings, self.players)

    @cached_property
    def batter_summary(self) -> DataFrame:
        """Each batter's ratings, name, batting side and splits."""
        return batters.overall_summary(
            batters.aggregate_totals_with_splits(self.appearances), self.players
        )


def write_and_reload(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new scratch folder and return the reloaded DataFrame."""
    return write_table(df, make_scratch_folder(df.sparkSession), name)
