"""Tests that streaming output is independent of arrival order, batch boundaries and restarts."""

import math
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from moundline.operators import batters, pitchers
from moundline.operators.pitches import enrich, plate_appearances, with_pitch_flags
from moundline.sources import changes
from moundline.sources.schemas import (
    FEED_COLUMNS,
    REQUEST_COLUMNS,
    create_small_dataframe,
)
from moundline.streaming import feed
from moundline.streaming.requests import MatchupFeatures
from moundline.streaming.runner import read_stream
from tests.support import (
    NOON,
    SLIDER,
    Crash,
    appearances,
    assert_same_rows,
    crash_on_call,
    make_message,
    make_messages,
    make_requests,
    collect_sorted_rows,
)

LAST_PITCH = make_message(1, 2, pitch_number=3, pitch_type="CU", pitch_name="Curveball")
FIRST_PITCH = make_message(2, 0, events=None, release_speed=math.nan)
EARLY_CORRECTION = make_message(3, 70, at_bat_number=2, release_speed=99.0)
LATE_PITCH = make_message(
    4, 1, pitch_number=2, events=None, description="swinging_strike", **SLIDER
)
LATE_ORIGINAL = make_message(5, 5, at_bat_number=2, release_speed=91.0)
NEW_PITCHER = make_message(6, 80, pitch_number=3, pitcher=11)
OLD_GAME = make_message(
    7, 3000, game_pk=2, game_date=date(2021, 7, 1), release_speed=93.0
)

MESSAGE_BATCHES = [
    [LAST_PITCH, FIRST_PITCH, FIRST_PITCH, EARLY_CORRECTION],
    [LATE_PITCH, LATE_ORIGINAL, NEW_PITCHER],
    [OLD_GAME, LAST_PITCH],
]
LATEST_MESSAGES = [FIRST_PITCH, LATE_PITCH, NEW_PITCHER, EARLY_CORRECTION, OLD_GAME]


def expected_table(spark, job_class):
    latest_df = make_messages(spark, *LATEST_MESSAGES)
    if job_class is feed.MessageLog:
        return make_messages(spark, *LATEST_MESSAGES, LAST_PITCH, LATE_ORIGINAL)
    if job_class is feed.LivePitches:
        return enrich(latest_df)
    if job_class is feed.LivePitcherProfiles:
        totals_df = pitchers.tally(plate_appearances(with_pitch_flags(latest_df)))
        return pitchers.profile_by_pitch_type(totals_df)
    one_pm = NOON + timedelta(hours=1)
    hourly_rows = [
        (10, NOON, 4, 1, 281 / 3, 95),
        (10, one_pm, 1, 0, 99, 99),
        (11, one_pm, 1, 0, 95, 95),
    ]
    dtypes = "bigint", "timestamp", "bigint", "bigint", "double", "double"
    return create_small_dataframe(spark, hourly_rows, dict(zip("abcdef", dtypes)))


def append_batch(df, folder):
    df.coalesce(1).write.parquet(str(folder), mode="append")


def process_available_files(job, source, columns=FEED_COLUMNS):
    job.start(
        read_stream(job.spark, str(source), columns, files_per_batch=1)
    ).awaitTermination()


FEED_JOB_CLASSES = [
    feed.MessageLog,
    feed.LivePitches,
    feed.LivePitcherProfiles,
    feed.HourlyPitchRates,
]


@pytest.mark.parametrize("kind", FEED_JOB_CLASSES)
def test_feed_job_recovers_from_uncommitted_batch(spark, tmp_path, settings, kind):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})

    class FailingJob(kind):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if batch_id == 1:
                raise Crash

    source = tmp_path / "feed"
    job_folder = str(tmp_path / "job")
    assert kind(spark, job_folder).read().isEmpty()
    for batch in MESSAGE_BATCHES:
        append_batch(make_messages(spark, *batch), source)
    with pytest.raises(StreamingQueryException, match="Crash"):
        process_available_files(FailingJob(spark, job_folder), source)
    process_available_files(kind(spark, job_folder), source)
    assert_same_rows(kind(spark, job_folder).read(), expected_table(spark, kind))


@pytest.mark.parametrize("kind", FEED_JOB_CLASSES)
def test_output_is_independent_of_arrival_order(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path))
    job.apply(make_messages(spark, *MESSAGE_BATCHES[2], *MESSAGE_BATCHES[1]), 0)
    job.apply(make_messages(spark, *MESSAGE_BATCHES[0]), 1)
    assert_same_rows(job.read(), expected_table(spark, kind))


def test_profiles_recover_from_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    job = feed.LivePitcherProfiles(spark, str(tmp_path))
    job.apply(make_messages(spark, *MESSAGE_BATCHES[0]), 0)
    remaining_df = make_messages(spark, *MESSAGE_BATCHES[1], *MESSAGE_BATCHES[2])
    crash_on_call(
        monkeypatch,
        changes,
        "write_table",
        lambda _, path, __: path.endswith("pitches"),
    )
    with pytest.raises(Crash):
        job.apply(remaining_df, 1)
    job.apply(remaining_df, 1)
    assert_same_rows(job.read(), expected_table(spark, feed.LivePitcherProfiles))


def test_requests_are_processed_exactly_once_across_restarts(spark, tmp_path):
    history_df = appearances(spark, {"description": "swinging_strike"}, {})
    source = tmp_path / "requests"
    job_folder = str(tmp_path / "job")
    job = MatchupFeatures(spark, job_folder)
    summary_df = pitchers.overall_summary(pitchers.tally(history_df))
    job.prepare(summary_df, batters.compute_ratings(batters.tally(history_df)))
    assert job.read().isEmpty()

    late_request = {
        "request_id": 3,
        "requested_at": NOON - timedelta(days=400),
        "batter": 99,
    }
    for batch in ([{"on_2b": 5}, {"pitcher": None}], [late_request]):
        append_batch(make_requests(spark, *batch), source)
        process_available_files(
            MatchupFeatures(spark, job_folder), source, REQUEST_COLUMNS
        )
    columns = (
        "request_id",
        "avg_velocity",
        "weighted_contact_rate",
        "velocity_vs_contact",
        "risp",
    )
    assert collect_sorted_rows(job.read(), *columns) == [
        (1, 95.0, 0.5, 47.5, True),
        (2, None, 0.5, None, False),
        (3, 95.0, None, None, False),
    ]
