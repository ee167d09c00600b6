"""Pitcher-versus-batter matchup analysis.

A single player can account for a large share of all pairs and requests, which skews the joins.
Profiles are therefore materialized before they are joined: Spark then broadcasts them if they
are small, and otherwise splits the skewed partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundline.functions.aggregates import mean, rounded_means, weighted_mean
from moundline.functions.flags import OUTCOME_EVENTS, base_state, is_one_of
from moundline.functions.rounding import round_half_even
from moundline.functions.scores import BATTER_SCORES, INTERACTIONS, interaction_features
from moundline.operators import batters, pitchers
from moundline.operators.names import run_searches
from moundline.operators.ordering import Groups
from moundline.operators.pitches import deduplicate_pitches, group_by_outing
from moundline.sources.scratch import materialize_all

PITCHER_MATCHUP_FEATURES = (
    "avg_velocity",
    "usage_weighted_stuff",
    "usage_weighted_command",
)
BATTER_MATCHUP_FEATURES = ("weighted_contact_rate", "discipline_score", "chase_rate")
MATCHUP_FEATURES = (*PITCHER_MATCHUP_FEATURES, *BATTER_MATCHUP_FEATURES, *INTERACTIONS)

# A broad search returns the cross product of its matches, which is far larger than either side,
# so the join is split into blocks of about this many pitchers by this many batters.
PLAYERS_PER_BLOCK = 100
_BLOCK_JOIN_KEYS = ["search_id", "pitcher_block", "batter_block"]


@dataclass(frozen=True)
class Lookups:
    """Pitcher and batter lookup tables, each unique on the player id and ``keys``."""

    pitching: DataFrame
    batting: DataFrame
    keys: Sequence[str] = ()

    def materialized(self) -> "Lookups":
        """Materialize both tables so that Spark has size statistics for join planning."""
        return Lookups(*materialize_all(self.pitching, self.batting), self.keys)

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join both lookup tables, leaving null columns for unmatched players."""
        with_pitcher = df.join(self.pitching, ["pitcher", *self.keys], "left")
        joined = with_pitcher.join(self.batting, ["batter", *self.keys], "left")
        return joined.selectExpr(*dict.fromkeys([*df.columns, *joined.columns]))


def build_feature_lookups(
    pitcher_summary: DataFrame, batter_summary: DataFrame
) -> Lookups:
    """Build lookup tables of the player features used to compute interactions."""
    pitching = pitchers.select_primary_summary(pitcher_summary).select(
        "pitcher", *PITCHER_MATCHUP_FEATURES
    )
    return Lookups(pitching, batter_summary.select("batter", *BATTER_MATCHUP_FEATURES))


def count_matchups(appearances: DataFrame) -> DataFrame:
    """Count plate appearances for each pitcher-batter pair."""
    return appearances.groupBy("pitcher", "batter").agg(F.count("*").alias("meetings"))


def matchup_interactions(pairs: DataFrame, feature_lookups: Lookups) -> DataFrame:
    """Add both players' features and the three interaction features to each pair."""
    return (
        feature_lookups.materialized().attach(pairs).withColumns(interaction_features())
    )


def build_request_features(requests: DataFrame, feature_lookups: Lookups) -> DataFrame:
    """Build player, interaction and base-state features for batch or streaming requests."""
    base_state_cols = base_state()
    enriched = feature_lookups.attach(requests).withColumns(
        interaction_features() | base_state_cols
    )
    return enriched.select(
        "request_id", "pitcher", "batter", *MATCHUP_FEATURES, *base_state_cols
    )


def _compute_power_scores(
    appearances: DataFrame, player_col: str, output_col: str
) -> DataFrame:
    contact_stats = appearances.groupBy(player_col).agg(
        *rounded_means(
            power_contact_rate="is_power_contact",
            fly_ball_rate="is_fly_ball",
            avg_launch_angle="launch_angle",
        )
    )
    return contact_stats.select(
        player_col, round_half_even(BATTER_SCORES["power_score"]).alias(output_col)
    )


def power_suppression(appearances: DataFrame) -> DataFrame:
    """Compare pitcher power suppression with batter power for every observed matchup.

    ``power_allowed`` is the batters' power score applied to the contact a pitcher gave up, and
    ``power_suppression`` is one minus that. ``suppression_vs_power``, its product with the
    batter's ``power_score``, is highest when a power hitter faces a pitcher who limits power.
    """
    power_lookups = Lookups(
        _compute_power_scores(appearances, "pitcher", "power_allowed"),
        _compute_power_scores(appearances, "batter", "power_score"),
    )
    metric_cols = ("meetings", "power_allowed", "power_suppression", "power_score")
    return (
        power_lookups.materialized()
        .attach(count_matchups(appearances))
        .withColumn("power_suppression", round_half_even("1 - power_allowed"))
        .select("pitcher", "batter", *metric_cols)
        .withColumn("suppression_vs_power", F.expr("power_suppression * power_score"))
    )


def _replicate_for_block_join(
    matches: DataFrame, block_counts: DataFrame, role: str, other_role: str
) -> DataFrame:
    """Hash each match to a block on its own side and replicate it for each block on the other."""
    block_id = F.pmod(F.xxhash64(role), F.col(f"{role}_blocks"))
    other_block_id = F.explode(F.sequence(F.lit(0), F.col(f"{other_role}_blocks") - 1))
    num_partitions = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        matches.join(block_counts, "search_id")
        .select(
            *matches.columns,
            block_id.alias(f"{role}_block"),
            other_block_id.alias(f"{other_role}_block"),
        )
        .repartition(num_partitions, *_BLOCK_JOIN_KEYS)
    )


def matchup_lookup(
    searches: DataFrame, pitcher_summary: DataFrame, batter_summary: DataFrame
) -> DataFrame:
    """Return every pitcher-batter pair matching each saved search (case-sensitive)."""
    pitching = pitcher_summary.select(
        *pitchers.PITCHER_KEYS,
        "total_pitches",
        *PITCHER_MATCHUP_FEATURES,
        "overall_woba_against",
    )
    batting = batter_summary.select(
        "batter",
        "formatted_name",
        "total_pitches_seen",
        "overall_woba",
        "weighted_contact_rate",
        "chase_rate",
        "discipline_score",
        "power_score",
    )
    matched_pitchers, matched_batters = materialize_all(
        run_searches(
            pitching, "player_name", searches, "pitcher_name", ignore_case=False
        ),
        run_searches(
            batting, "formatted_name", searches, "batter_name", ignore_case=False
        ),
    )
    num_blocks = F.ceil(F.count("*") / PLAYERS_PER_BLOCK)
    block_counts = (
        matched_pitchers.groupBy("search_id")
        .agg(num_blocks.alias("pitcher_blocks"))
        .join(
            matched_batters.groupBy("search_id").agg(num_blocks.alias("batter_blocks")),
            "search_id",
        )
    )
    return (
        _replicate_for_block_join(matched_pitchers, block_counts, "pitcher", "batter")
        .join(
            _replicate_for_block_join(
                matched_batters, block_counts, "batter", "pitcher"
            ).hint("merge"),
            _BLOCK_JOIN_KEYS,
        )
        .drop("pitcher_block", "batter_block")
    )


def pitch_type_matchups(
    requests: DataFrame, pitcher_profile: DataFrame, batter_profile: DataFrame
) -> DataFrame:
    """Look up the pitcher's and batter's statistics for each request's pitch type."""
    pitcher_stats = pitchers.primary_pitches(pitcher_profile).selectExpr(
        "pitcher",
        "pitch_type",
        "total_pitches",
        "pitch_type_percentage",
        "release_speed_mean",
        "stuff_score",
        "command_score",
        "woba_value_mean AS pitcher_woba",
    )
    batter_stats = batters.select_primary_pitches(batter_profile).selectExpr(
        "batter",
        "pitch_type",
        "pitches_seen",
        "whiff_rate",
        "chase_rate",
        "avg_exit_velocity",
        "woba_value_mean AS batter_woba",
    )
    request_keys = requests.select("request_id", "pitcher", "batter", "pitch_type")
    return (
        Lookups(pitcher_stats, batter_stats, ["pitch_type"])
        .materialized()
        .attach(request_keys)
    )


def best_pitcher_choice(
    requests: DataFrame, pitcher_profile: DataFrame, batter_profile: DataFrame
) -> DataFrame:
    """Rank each decision's candidates by the upcoming batters' wOBA against their pitch mix."""
    pitch_type_cols = ["pitch_type", "pitch_name"]
    pitch_usage, batter_woba = materialize_all(
        pitcher_profile.select("pitcher", *pitch_type_cols, "pitch_type_percentage"),
        batter_profile.select("batter", *pitch_type_cols, "woba_value_mean"),
    )
    expected_woba = weighted_mean(
        "woba_value_mean", "pitch_type_percentage", skip_nulls=True
    )
    candidates = (
        requests.filter("pitcher IS NOT NULL AND batter IS NOT NULL")
        .select("decision_id", "pitcher", "batter")
        .distinct()
        .join(pitch_usage, "pitcher", "left")
        .join(batter_woba, ["batter", *pitch_type_cols], "left")
        .groupBy("decision_id", "pitcher")
        .agg(
            F.count_distinct("batter").alias("batters"),
            expected_woba.alias("expected_woba"),
        )
    )
    order_by = [F.asc_nulls_last("expected_woba"), "pitcher"]
    ranked = Groups.of(requests, ["decision_id"]).with_row_number(
        candidates, order_by, "rank"
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def head_to_head(pitches: DataFrame) -> DataFrame:
    """Aggregate head-to-head statistics for each pitcher-batter pair across all event types."""
    valid_pitches = pitches.filter("pitcher IS NOT NULL AND batter IS NOT NULL")
    columns = ("game_date", "pitcher", "batter", "events", "woba_value")
    return (
        deduplicate_pitches(valid_pitches, *columns, within=group_by_outing(pitches))
        .groupBy("pitcher", "batter")
        .agg(
            F.count("*").alias("pitch_count"),
            F.count_distinct("game_pk").alias("games"),
            F.count("events").alias("results"),
            F.count_if(is_one_of("events", OUTCOME_EVENTS["hit"])).alias("hits"),
            F.count_if(F.col("events") == "home_run").alias("home_runs"),
            F.count_if(is_one_of("events", OUTCOME_EVENTS["strikeout"])).alias(
                "strikeouts"
            ),
            F.count_if(is_one_of("events", OUTCOME_EVENTS["walk"])).alias("walks"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            mean("nvl2(events, woba_value, NULL)").alias("woba"),
        )
    )
