"""Pitcher-batter matchup queries."""

from pyspark.sql import DataFrame, SparkSession

from moundline.operators import matchups
from moundline.queries.inputs import Inputs


def matchup_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the pitcher and batter profiles for each saved search."""
    data = Inputs(spark, data_dir)
    searches = data.table("name_searches")
    return matchups.matchup_lookup(
        searches, data.pitcher_summary, data.named_batter_ratings
    )


def matchup_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity, stuff and command interaction features for each observed matchup."""
    data = Inputs(spark, data_dir)
    feature_lookups = matchups.build_feature_lookups(
        data.pitcher_summary, data.batter_ratings
    )
    return matchups.matchup_interactions(
        matchups.count_matchups(data.appearances), feature_lookups
    )


def power_suppression_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interaction of power suppression and batter power for each observed matchup."""
    return matchups.power_suppression(Inputs(spark, data_dir).appearances)


def pitch_type_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pitcher and batter stats for the pitch type in each request."""
    data = Inputs(spark, data_dir)
    requests = data.table("matchup_requests")
    return matchups.pitch_type_matchups(
        requests, data.pitcher_profile, data.batter_profile
    )


def best_pitcher_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate pitchers for each decision, best first."""
    data = Inputs(spark, data_dir)
    requests = data.table("matchup_requests")
    return matchups.best_pitcher_choice(
        requests, data.pitcher_profile, data.batter_profile
    )


def head_to_head_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full head-to-head record for each observed matchup."""
    return matchups.head_to_head(Inputs(spark, data_dir).pitches)
