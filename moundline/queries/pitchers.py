"""Pitcher profiles, splits, sequences and workload."""

from pyspark.sql import DataFrame, SparkSession

from moundline.functions.scores import PITCH_SCORES
from moundline.operators import neighbours, pitchers, sequences, splits, workload
from moundline.operators.pitchers import PITCHER_KEYS, PROFILE_KEYS
from moundline.operators.pitches import plate_appearances
from moundline.queries.inputs import Inputs, write_and_reload
from moundline.sources import processed


def pitcher_profile_by_pitch_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write usage and performance metrics by pitcher and pitch type."""
    return write_and_reload(
        Inputs(spark, data_dir).pitcher_profile, processed.PITCHER_BY_PITCH
    )


def pitcher_overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each pitcher's overall rates, arsenal size and usage-weighted scores."""
    return write_and_reload(
        Inputs(spark, data_dir).pitcher_summary, processed.PITCHER_OVERALL
    )


def pitcher_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pitcher summary as a lazy DataFrame, without writing it."""
    return Inputs(spark, data_dir).pitcher_summary


def pitcher_profile_all_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pitch-type profile from all pitches, not only those that ended an at-bat."""
    all_pitches = plate_appearances(Inputs(spark, data_dir).flagged, events=None)
    return pitchers.profile_by_pitch_type(pitchers.tally(all_pitches))


def pitcher_season_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pitcher by season, including changes in velocity and stuff score."""
    return pitchers.build_season_profiles(Inputs(spark, data_dir).appearances)


def pitcher_pitch_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return means and standard deviations by pitcher and pitch type."""
    profile = Inputs(spark, data_dir).pitcher_profile
    return profile.select(*PROFILE_KEYS, "total_pitches", *pitchers.PROFILE_STATISTICS)


def pitch_usage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitch type's percentage of the pitcher's profiled pitches."""
    profile = Inputs(spark, data_dir).pitcher_profile
    return profile.select(*PROFILE_KEYS, "total_pitches", "pitch_type_percentage")


def pitch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSW rate, command score and stuff score by pitcher and pitch type."""
    return Inputs(spark, data_dir).pitcher_profile.select(*PROFILE_KEYS, *PITCH_SCORES)


def pitcher_overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitcher's pitch count, arsenal size and overall rates."""
    return Inputs(spark, data_dir).pitcher_summary.drop(*pitchers.USAGE_WEIGHTED_SCORES)


def pitcher_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's usage-weighted pitch scores."""
    return pitchers.compute_weighted_scores(Inputs(spark, data_dir).pitcher_profile)


def share_vs_lefties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each pitcher's plate appearances against left-handed batters."""
    return Inputs(spark, data_dir).pitcher_summary.select(
        *PITCHER_KEYS, "pct_vs_lefties"
    )


def pitcher_platoon_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's splits against left- and right-handed batters."""
    return splits.pitcher_vs_side(Inputs(spark, data_dir).appearances)


def pitcher_count_tendencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's pitch mix and results by ball-strike count."""
    return splits.pitcher_count_tendencies(Inputs(spark, data_dir).flagged)


def pitch_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's transitions between consecutive pitch types."""
    return sequences.pitch_transitions(Inputs(spark, data_dir).pitches)


def count_outcome_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's probability of an eventual strikeout or walk from each count."""
    return sequences.count_outcome_chances(Inputs(spark, data_dir).pitches)


def velocity_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each pitcher's velocity decline over the course of an outing."""
    return workload.velocity_fatigue(Inputs(spark, data_dir).pitches)


def pitcher_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's daily pitch count, rest days and rolling workload."""
    return workload.daily_workload(Inputs(spark, data_dir).pitches)


def similar_pitchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pitcher's five nearest neighbours."""
    return neighbours.find_similar_pitchers(Inputs(spark, data_dir).pitcher_summary)
