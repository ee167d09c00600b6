"""Queries for batter profiles, splits and names."""

from pyspark.sql import DataFrame, SparkSession

from moundline.functions.scores import BATTER_SCORES
from moundline.operators import analyses, batters, names, splits
from moundline.operators.batters import PROFILE_KEYS
from moundline.operators.relational import round_columns
from moundline.queries.inputs import Inputs, write_and_reload
from moundline.sources import processed


def batter_by_pitch_type_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batter's profile by pitch type."""
    return write_and_reload(
        Inputs(spark, data_dir).named_batter_profile, processed.BATTER_BY_PITCH
    )


def batter_vs_pitcher_handedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batter's stats pivoted by pitcher handedness."""
    return write_and_reload(
        batter_hand_pivot(spark, data_dir), processed.BATTER_VS_HAND
    )


def batter_overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 100-column batter summary."""
    return write_and_reload(
        Inputs(spark, data_dir).batter_summary, processed.BATTER_OVERALL
    )


def batter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batter summary as a lazy DataFrame without writing it."""
    return Inputs(spark, data_dir).batter_summary


def batter_overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's outcome, contact, discipline and situational stats, and batting side."""
    return batters.compute_overall_stats(Inputs(spark, data_dir).appearances)


def batter_hand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stats with one row per batter and pitcher handedness."""
    return splits.batter_hand_stats(Inputs(spark, data_dir).appearances)


def batter_hand_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's stats pivoted by pitcher handedness."""
    return splits.batter_vs_hand(Inputs(spark, data_dir).appearances)


def batter_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stats with one row per batter and ball-strike count."""
    return splits.batter_count_stats(Inputs(spark, data_dir).appearances)


def batter_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's wOBA, swing rate and whiff rate pivoted by ball-strike count."""
    return splits.batter_count_features(batter_count_stats(spark, data_dir))


def batter_situational_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batter splits for bases empty, runners in scoring position and pressure situations."""
    return splits.batter_situational_splits(Inputs(spark, data_dir).appearances)


def batter_pitch_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return means and standard deviations per batter and pitch type."""
    profile = Inputs(spark, data_dir).batter_profile
    return profile.select(*PROFILE_KEYS, "pitches_seen", *batters.PROFILE_STATISTICS)


def pitch_seen_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitch type's percentage of a batter's profiled pitches."""
    profile = Inputs(spark, data_dir).batter_profile
    return profile.select(*PROFILE_KEYS, "pitches_seen", "pitch_type_seen_pct")


def batter_pitch_type_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main rate metrics per batter and pitch type."""
    return Inputs(spark, data_dir).batter_profile.select(
        *PROFILE_KEYS, *batters.PROFILE_RATES
    )


def round_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main rate metrics rounded to two decimal places for display."""
    return round_columns(batter_pitch_type_rates(spark, data_dir), places=2)


def batter_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's rates, weighted by how often each pitch type was seen."""
    return batters.compute_weighted_metrics(Inputs(spark, data_dir).batter_profile)


def weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's weighted rates, excluding pitch types where the rate is null."""
    return batters.compute_weighted_metrics(
        Inputs(spark, data_dir).batter_profile, skip_nulls=True
    )


def batter_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's contact quality, discipline and power scores."""
    return Inputs(spark, data_dir).batter_ratings.select("batter", *BATTER_SCORES)


def zone_swing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's swing rate on pitches in the strike zone."""
    return Inputs(spark, data_dir).batter_ratings.select("batter", "zone_swing_rate")


def batter_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's first recorded batting side."""
    return batters.get_batting_sides(Inputs(spark, data_dir).appearances)


def qualified_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings for batters who meet the minimum sample size."""
    return analyses.filter_qualified(
        Inputs(spark, data_dir).batter_ratings, analyses.MIN_PITCHES_OVERALL
    )


def distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct profiled batters and pitchers, with one row per pitcher name variant."""
    return names.distinct_players(Inputs(spark, data_dir).appearances)


def player_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player register rows for all profiled batters."""
    inputs = Inputs(spark, data_dir)
    return names.registered_batters(inputs.appearances, inputs.players)


def player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full player register with names formatted as 'Last, First'."""
    return names.format_player_names(Inputs(spark, data_dir).players)


def batter_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profiled batters in the player register, with names formatted as 'Last, First'."""
    return names.format_player_names(player_lookup(spark, data_dir))


def attach_batter_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profiled batter's total pitches seen and, if in the register, their name."""
    ratings = Inputs(spark, data_dir).named_batter_ratings
    return ratings.select("batter", "total_pitches_seen", "formatted_name")
