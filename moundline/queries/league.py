"""League-wide comparisons, trends, samples and estimates."""

from pyspark.sql import DataFrame, SparkSession

from moundline.operators import (
    analyses,
    batters,
    league,
    names,
    quality,
    ratings,
    sequences,
    splits,
)
from moundline.queries.inputs import Inputs
from moundline.sources.scratch import materialize


def top_pitchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 pitcher names by profiled pitch count."""
    return analyses.top_pitchers(Inputs(spark, data_dir).pitcher_profile)


def velocity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap data of velocity per pitch type for the top 20 pitcher names by volume."""
    return analyses.velocity_matrix(Inputs(spark, data_dir).pitcher_profile)


def stuff_command_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pitcher's stuff and command scores with the league medians."""
    return analyses.stuff_command_quadrants(Inputs(spark, data_dir).pitcher_summary)


def arsenal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the first pitcher's arsenal by name and scale its metrics to 0-100."""
    arsenals = materialize(
        analyses.select_arsenals(Inputs(spark, data_dir).pitcher_profile)
    )
    return analyses.arsenal_profile(arsenals)


def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale metrics to 0-100 within each pitcher's arsenal."""
    return analyses.scaled_arsenals(Inputs(spark, data_dir).pitcher_profile)


def player_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pitchers matching each saved name pattern."""
    data = Inputs(spark, data_dir)
    return names.search_pitchers(data.pitcher_profile, data.table("name_searches"))


def league_pitch_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage and effectiveness for each pitch label."""
    return analyses.league_pitch_mix(Inputs(spark, data_dir).pitcher_profile)


def contact_quality_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exit velocity and barrel rate per batter and frequently faced pitch type."""
    return analyses.contact_quality_view(Inputs(spark, data_dir).named_batter_profile)


def discipline_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chase rate and in-zone swing rate for qualified batters."""
    return analyses.discipline_view(Inputs(spark, data_dir).batter_summary)


def power_contact_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare qualified batters' power and contact quality with the group medians."""
    return analyses.power_contact_quadrants(Inputs(spark, data_dir).batter_summary)


def batter_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key metrics for the first ten batters."""
    return analyses.batter_preview(Inputs(spark, data_dir).named_batter_ratings)


def platoon_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's wOBA against left-handers minus wOBA against right-handers."""
    return analyses.platoon_advantage(
        splits.batter_vs_hand(Inputs(spark, data_dir).appearances)
    )


def platoon_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute league wOBA by batting side and pitcher handedness."""
    appearances = Inputs(spark, data_dir).appearances
    return analyses.platoon_matrix(
        splits.batter_vs_hand(appearances), batters.get_batting_sides(appearances)
    )


def count_woba_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wOBA in four key counts to one row per batter and count."""
    return analyses.count_woba_long(Inputs(spark, data_dir).batter_summary)


def count_woba_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for batter wOBA in four key counts."""
    stats_by_count = splits.batter_count_stats(Inputs(spark, data_dir).appearances)
    return analyses.count_woba_distribution(
        splits.batter_count_features(stats_by_count)
    )


def pressure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wOBA versus the share of high-leverage situations, with a trend line per role."""
    data = Inputs(spark, data_dir)
    return analyses.pressure_trend(data.pitcher_summary, data.batter_ratings)


def sample_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 50 pitchers and 50 batters."""
    data = Inputs(spark, data_dir)
    return analyses.sample_players(data.pitcher_summary, data.named_batter_ratings)


def velocity_contact_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair sampled pitchers' velocity with sampled batters' contact rate."""
    data = Inputs(spark, data_dir)
    return analyses.velocity_contact_pairs(
        data.pitcher_summary, data.named_batter_ratings
    )


def profile_total_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each player's overall pitch count with the sum over their pitch types."""
    data = Inputs(spark, data_dir)
    return quality.reconcile_profile_totals(
        data.pitcher_summary,
        data.pitcher_profile,
        data.batter_ratings,
        data.batter_profile,
    )


def pitch_mix_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage, velocity and effectiveness by pitch type and season."""
    return league.pitch_mix_by_season(Inputs(spark, data_dir).flagged)


def park_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batting park factors by home team and season."""
    return league.park_factors(Inputs(spark, data_dir).pitches)


def opponent_adjusted_woba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's wOBA adjusted for opponent strength."""
    return ratings.opponent_adjusted_woba(Inputs(spark, data_dir).pitches)


def approx_pitch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of pitch velocity, spin rate and exit velocity."""
    return league.pitch_quantiles(Inputs(spark, data_dir).pitches)


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of pitchers, batters and matchups per period."""
    return league.estimate_distinct_players(Inputs(spark, data_dir).pitches)


def approx_frequent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent pitch sequences spanning a full at-bat."""
    return sequences.find_frequent_sequences(Inputs(spark, data_dir).pitches)
