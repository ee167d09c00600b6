"""Streaming jobs that process all available data in the input folder and then stop."""

from pyspark.sql import DataFrame, SparkSession

from moundline.queries.inputs import Inputs
from moundline.sources.schemas import FEED_COLUMNS, PITCH_KEY, REQUEST_COLUMNS
from moundline.sources.scratch import make_scratch_folder
from moundline.streaming import feed, requests
from moundline.streaming.runner import read_stream


def _run_feed_stream(kind: type[feed.FeedJob], data: Inputs) -> DataFrame:
    job = kind(data.spark, make_scratch_folder(data.spark))
    job.start(
        read_stream(data.spark, data.path("pitch_feed"), FEED_COLUMNS)
    ).awaitTermination()
    return job.read()


def _run_request_stream(job: requests.RequestJob, data: Inputs) -> DataFrame:
    request_stream = read_stream(
        data.spark, data.path("matchup_requests"), REQUEST_COLUMNS
    )
    job.start(request_stream).awaitTermination()
    return job.read()


def stream_ingest_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each feed message exactly once."""
    return _run_feed_stream(feed.MessageLog, Inputs(spark, data_dir))


def stream_pitch_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update pitch features as late and corrected messages arrive."""
    pitches = _run_feed_stream(feed.LivePitches, Inputs(spark, data_dir))
    base_columns = (
        *PITCH_KEY,
        "message_id",
        "pitcher",
        "batter",
        "pitch_type",
        "description",
    )
    return pitches.select(
        *base_columns, *(name for name in pitches.columns if name not in FEED_COLUMNS)
    )


def stream_pitcher_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update pitch-type profiles incrementally, retracting records superseded by corrections."""
    return _run_feed_stream(feed.LivePitcherProfiles, Inputs(spark, data_dir))


def stream_hourly_pitch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each pitcher's pitch count, velocity and whiffs in hourly windows."""
    return _run_feed_stream(feed.HourlyPitchRates, Inputs(spark, data_dir))


def stream_matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming requests with stored profiles and interaction features."""
    data = Inputs(spark, data_dir)
    job = requests.MatchupFeatures(spark, make_scratch_folder(spark))
    job.prepare(data.pitcher_summary, data.batter_ratings)
    return _run_request_stream(job, data)


def stream_outcome_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming requests with saved hit, strikeout and walk models."""
    data = Inputs(spark, data_dir)
    job = requests.OutcomeScoring(spark, make_scratch_folder(spark))
    job.prepare(data.pitches)
    return _run_request_stream(job, data)
