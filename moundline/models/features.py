"""Feature tables for model training.

To prevent leakage, a row from season S only uses profiles built from seasons before S, so no
feature depends on the row's own outcome or on later data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundline.functions import flags
from moundline.functions.aggregates import alias_columns
from moundline.functions.dates import season
from moundline.functions.scores import BATTER_SCORES, INTERACTIONS, interaction_features
from moundline.operators import batters, pitchers
from moundline.operators.matchups import Lookups
from moundline.operators.pitches import (
    deduplicate_pitches,
    plate_appearances,
    list_seasons,
    with_pitch_flags,
)
from moundline.sources.schemas import PITCH_KEY

ROW_KEYS = (*PITCH_KEY, "season", "pitcher", "batter")

PITCHER_FEATURES = (
    "total_pitches",
    "avg_velocity",
    "overall_whiff_rate",
    "overall_zone_rate",
    "overall_woba_against",
    "usage_weighted_stuff",
    "usage_weighted_command",
)
BATTER_FEATURES = (
    "total_pitches_seen",
    "overall_woba",
    "weighted_contact_rate",
    "chase_rate",
    *BATTER_SCORES,
)
SITUATION_FEATURES = ("same_hand", "inning", "runners_on", "risp")
AT_BAT_FEATURES = (
    *PITCHER_FEATURES,
    *BATTER_FEATURES,
    *INTERACTIONS,
    *SITUATION_FEATURES,
)
OUTCOMES = tuple(flags.OUTCOME_EVENTS)
OUTCOME_LABELS = tuple(f"is_{outcome}" for outcome in OUTCOMES)

HARD_CONTACT = "is_hard_contact"
PITCH_MEASURES = (
    "release_speed",
    "release_spin_rate",
    "pfx_x",
    "pfx_z",
    "plate_x",
    "plate_z",
)
PITCHER_CONTACT_FEATURES = ("total_pitches", "launch_speed_mean", "stuff_score")
BATTER_CONTACT_FEATURES = ("pitches_seen", "avg_exit_velocity", "hard_contact_rate")
CONTACT_FEATURES = (
    "pitch_type",
    "balls",
    "strikes",
    *PITCH_MEASURES,
    *PITCHER_CONTACT_FEATURES,
    *BATTER_CONTACT_FEATURES,
)

# Strikeout features from the pitch-type profiles, aliased to avoid column name collisions.
PITCHER_TYPE_FEATURES = {
    "pitch_usage": "pitch_type_percentage",
    "pitch_sample": "total_pitches",
    "pitch_velocity": "release_speed_mean",
    "pitch_csw_rate": "csw_rate",
    "pitch_stuff": "stuff_score",
    "pitch_woba": "woba_value_mean",
}
BATTER_TYPE_FEATURES = {
    "faced_sample": "pitches_seen",
    "faced_whiff_rate": "whiff_rate",
    "faced_contact_rate": "made_contact_mean",
    "faced_chase_rate": "chase_rate",
    "faced_woba": "woba_value_mean",
}
PITCH_TYPE_FEATURES = ("pitch_type", *PITCHER_TYPE_FEATURES, *BATTER_TYPE_FEATURES)


def season_totals(pitches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aggregate pitcher and batter totals by season."""
    appearances = plate_appearances(with_pitch_flags(pitches)).withColumn(
        "season", season()
    )
    return pitchers.tally(appearances, ["season"]), batters.tally(
        appearances, ["season"]
    )


class History:
    """Player profiles from ``season_totals``, as of the start of each given season or all-time."""

    def __init__(
        self,
        pitching: DataFrame,
        batting: DataFrame,
        seasons: Sequence[int] | None = None,
    ):
        if seasons is None:
            self._by = []
            self._pitcher_totals = pitchers.TOTALS.combine(pitching)
            self._batter_totals = batters.TOTALS.combine(batting)
        else:
            self._by = ["season"]
            self._pitcher_totals = pitchers.TOTALS.before_each_season(pitching, seasons)
            self._batter_totals = batters.TOTALS.before_each_season(batting, seasons)

    @classmethod
    def of(cls, pitches: DataFrame, per_season: bool = True) -> "History":
        """Build player profiles from the given pitches."""
        return cls(
            *season_totals(pitches), list_seasons(pitches) if per_season else None
        )

    def overall(self) -> Lookups:
        """Return lookup tables of the player summary statistics used as at-bat features."""
        by = self._by
        summary = pitchers.select_primary_summary(
            pitchers.overall_summary(self._pitcher_totals, by), by
        )
        pitching = summary.select(*by, "pitcher", *PITCHER_FEATURES)
        batting = batters.compute_ratings(self._batter_totals, by).select(
            *by, "batter", *BATTER_FEATURES
        )
        return Lookups(pitching, batting, by).materialized()

    def by_pitch_type(
        self, pitcher_exprs: Sequence[str], batter_exprs: Sequence[str]
    ) -> Lookups:
        """Select columns or expressions from both profiles, keyed by player and pitch type."""
        by = self._by
        join_keys = [*self._by, "pitch_type"]
        pitcher_profiles = pitchers.profile_by_pitch_type(self._pitcher_totals, by)
        batter_profiles = batters.profile_by_pitch_type(self._batter_totals, by=by)
        pitching = pitchers.primary_pitches(pitcher_profiles, by).selectExpr(
            "pitcher", *join_keys, *pitcher_exprs
        )
        batting = batters.select_primary_pitches(batter_profiles, by).selectExpr(
            "batter", *join_keys, *batter_exprs
        )
        return Lookups(pitching, batting, join_keys).materialized()

    def strikeout_tendencies(self) -> Lookups:
        """Return lookup tables of the profile statistics used as pitch-type features."""
        return self.by_pitch_type(
            [f"{column} AS {name}" for name, column in PITCHER_TYPE_FEATURES.items()],
            [f"{column} AS {name}" for name, column in BATTER_TYPE_FEATURES.items()],
        )


def primary_handedness(pitches: DataFrame) -> Lookups:
    """Flag pitchers who mostly throw left, and batters who mostly bat left against each hand."""

    def is_mostly_left(side_col: str, condition: str = "true") -> Column:
        return F.expr(f"avg(int({side_col} = 'L')) FILTER (WHERE {condition}) > 0.5")

    pitching = pitches.groupBy("pitcher").agg(
        is_mostly_left("p_throws").alias("throws_left")
    )
    batting = pitches.groupBy("batter").agg(
        is_mostly_left("stand", "p_throws = 'L'").alias("left_vs_left"),
        is_mostly_left("stand", "p_throws = 'R'").alias("left_vs_right"),
    )
    return Lookups(pitching, batting)


def filter_completed_at_bats(pitches: DataFrame) -> DataFrame:
    """Keep pitches with a non-null event, pitcher and batter. Duplicates are not removed."""
    return pitches.filter(
        "events IS NOT NULL AND pitcher IS NOT NULL AND batter IS NOT NULL"
    )


def at_bat_features(
    pitches: DataFrame, also: Sequence[str] = (), history: History | None = None
) -> DataFrame:
    """Build one row per event with both players' profiles, interactions, situation and outcome.

    ``also`` lists extra pitch columns to pass through; they are not features. Profiles come
    from ``history``, which is built from ``pitches`` by default.
    """
    history = history or History.of(pitches)
    at_bats = deduplicate_pitches(
        filter_completed_at_bats(pitches),
        season(),
        "pitcher",
        "batter",
        "inning",
        *also,
        F.expr("stand = p_throws AS same_hand"),
        *alias_columns(flags.base_state() | flags.outcome_flags()),
    )
    joined = history.overall().attach(at_bats).withColumns(interaction_features())
    return joined.selectExpr(*ROW_KEYS, *AT_BAT_FEATURES, *OUTCOME_LABELS, *also)


def contact_features(
    pitches: DataFrame, also: Sequence[str] = (), history: History | None = None
) -> DataFrame:
    """Build one row per measured ball in play with pitch data, player profiles and labels."""
    in_play = pitches.filter(F.col("description").startswith("hit_into_play")).dropna(
        subset=["pitcher", "batter", "pitch_type", "launch_speed"]
    )
    batted_balls = deduplicate_pitches(
        in_play,
        season(),
        "pitcher",
        "batter",
        "pitch_type",
        "balls",
        "strikes",
        *PITCH_MEASURES,
        "launch_speed",
        *also,
    )
    history = history or History.of(pitches)
    profiles = history.by_pitch_type(PITCHER_CONTACT_FEATURES, BATTER_CONTACT_FEATURES)
    labelled = profiles.attach(batted_balls).withColumn(
        HARD_CONTACT, flags.contact_flags()[HARD_CONTACT]
    )
    return labelled.selectExpr(
        *ROW_KEYS, *CONTACT_FEATURES, "launch_speed", HARD_CONTACT, *also
    )
