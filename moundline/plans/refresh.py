"""Incrementally update batter pitch-type profiles without rereading earlier downloads."""

from pyspark.sql import DataFrame, SparkSession

from moundline.operators import batters
from moundline.operators.names import with_batter_names
from moundline.operators.pitches import (
    plate_appearances,
    with_game_day,
    with_pitch_flags,
)
from moundline.sources.bucketed import BucketedTable
from moundline.sources.scratch import materialize


class BatterProfileStore:
    """Stores profile rows along with the unrounded totals they are derived from."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BucketedTable(spark, folder, "batter")

    def has_download(self, name: str) -> bool:
        """Return whether the named download has already been merged."""
        return self._table.has_applied(name)

    def add_download(self, name: str, pitches: DataFrame, players: DataFrame) -> None:
        """Merge a download idempotently and recompute all profile rows for its batters."""

        def recompute_profiles(totals: DataFrame) -> DataFrame:
            return with_batter_names(
                batters.with_profile(batters.TOTALS.combine(totals)), players
            )

        if not self.has_download(name):
            new_totals = batters.tally(
                plate_appearances(with_pitch_flags(with_game_day(pitches)))
            )
            self._table.merge(materialize(new_totals), recompute_profiles, name)

    def read(self) -> DataFrame:
        """Return the profiles, equivalent to a full rebuild from all merged downloads."""
        return batters.select_profile(self._table.read())
