"""Tests for keyed merges, archive upserts and incremental refreshes, including crash recovery."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from moundline.operators import batters
from moundline.plans.archive import PitchArchive
from moundline.plans.refresh import BatterProfileStore
from moundline.sources import bucketed, files
from moundline.sources.bucketed import SMALL_BUCKET_ROWS, BucketedTable
from moundline.sources.tables import MissingTableError
from tests.support import (
    SLIDER,
    Crash,
    appearances,
    crash_on_call,
    data_files,
    make_message,
    make_messages,
    pitches,
    players,
    collect_sorted_rows,
)


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def make_unit_counts(spark, num_rows):
    return spark.range(num_rows).selectExpr("id", "1L AS n")


def crash_before_commit(monkeypatch):
    crash_on_call(
        monkeypatch, files, "write_json", lambda _, path, __: "state-" in path
    )


@pytest.fixture
def table(spark, tmp_path):
    return BucketedTable(spark, str(tmp_path), "id", min_buckets=4)


def test_merge_rewrites_only_affected_buckets_and_is_idempotent(spark, table, tmp_path):
    table.merge(make_unit_counts(spark, 40), add_up, "all")
    files_before = data_files(tmp_path)
    snapshot = table.read()
    table.merge(
        make_unit_counts(spark, 1).selectExpr("int(id) AS id", "n"), add_up, "a/b"
    )
    assert len(data_files(tmp_path) - files_before) == 1
    assert set(collect_sorted_rows(snapshot, "n")) == {(1,)}

    for update_id in ("all", "a/b", "c", "all", "c"):
        table.merge(make_unit_counts(spark, 1), add_up, update_id)
    table.merge(make_unit_counts(spark, 0), add_up, "nothing")
    assert collect_sorted_rows(table.read()) == [
        (0, 3),
        *((key, 1) for key in range(1, 40)),
    ]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, table, monkeypatch
):
    crash_before_commit(monkeypatch)
    with pytest.raises(Crash):
        table.merge(make_unit_counts(spark, 40), add_up, "first")
    with pytest.raises(MissingTableError):
        table.read()

    table.merge(make_unit_counts(spark, 1), add_up, "second")
    crash_before_commit(monkeypatch)
    with pytest.raises(Crash):
        table.merge(make_unit_counts(spark, 40), add_up, "first")
    assert collect_sorted_rows(table.read()) == [(0, 1)]

    table.merge(make_unit_counts(spark, 40), add_up, "first")
    assert collect_sorted_rows(table.read()) == [
        (0, 2),
        *((key, 1) for key in range(1, 40)),
    ]


@pytest.mark.parametrize("bytes_written", [0, 20])
def test_truncated_commit_is_ignored(spark, table, tmp_path, bytes_written):
    table.merge(make_unit_counts(spark, 1), add_up, "first")
    table.merge(make_unit_counts(spark, 1), add_up, "second")
    # Truncate the commit file to simulate a crash mid-write.
    commit_path = tmp_path / "state-0.json"
    commit_path.write_bytes(commit_path.read_bytes()[:bytes_written])
    assert collect_sorted_rows(table.read()) == [(0, 1)]
    table.merge(make_unit_counts(spark, 1), add_up, "second")
    assert collect_sorted_rows(table.read()) == [(0, 2)]


def test_growing_table_is_rebucketed_on_retry_after_crash(spark, table, monkeypatch):
    monkeypatch.setattr(bucketed, "TARGET_BUCKET_ROWS", 10)
    table.merge(make_unit_counts(spark, 40), add_up)
    updates_df = make_unit_counts(spark, 160).filter("id >= 39")
    crash_before_commit(monkeypatch)
    with pytest.raises(Crash):
        table.merge(updates_df, add_up)
    assert (table.read().count(), len(table.read().inputFiles())) == (40, 4)

    table.merge(updates_df, add_up)
    assert len(table.read().inputFiles()) == 16
    table.merge(make_unit_counts(spark, 1), add_up)
    assert collect_sorted_rows(table.read()) == [
        (key, 1 + (key in (0, 39))) for key in range(160)
    ]


def test_merge_aggregates_all_rows_of_skewed_key(spark, table):
    skewed_df = spark.range(3 * SMALL_BUCKET_ROWS).selectExpr("0L AS id", "1L AS n")
    table.merge(skewed_df.union(make_unit_counts(spark, 3)), add_up)
    assert collect_sorted_rows(table.read()) == [
        (0, 3 * SMALL_BUCKET_ROWS + 1),
        (1, 1),
        (2, 1),
    ]


@pytest.mark.parametrize("order", [[0, 1], [1, 0, 1, 0]])
def test_archive_state_is_independent_of_batch_order(spark, tmp_path, order):
    correction = {"game_date": date(2023, 9, 9), "release_speed": None}
    batches = [
        [
            make_message(1, 0, release_speed=80.0),
            make_message(2, 0, at_bat_number=3, release_speed=81.0),
        ],
        [
            make_message(3, 9, **correction),
            make_message(4, 0, at_bat_number=3, release_speed=82.0),
        ],
    ]
    archive = PitchArchive(spark, str(tmp_path))
    unchanged_pitch = {"at_bat_number": 2, "pfx_x": math.nan}
    archive.add_download(pitches(spark, {}, unchanged_pitch, unchanged_pitch))
    for batch_index in order:
        archive.merge_messages(make_messages(spark, *batches[batch_index]))

    columns = "at_bat_number", "release_speed", F.isnan("pfx_x"), "message_id", "origin"
    assert collect_sorted_rows(archive.read(), *columns) == [
        (1, None, False, 3, "updated"),
        (2, 95.0, True, None, "archive"),
        (3, 82.0, False, 4, "inserted"),
    ]


def test_later_download_overrides_earlier_download_but_not_message(spark, tmp_path):
    archive = PitchArchive(spark, str(tmp_path))
    archive.merge_messages(make_messages(spark, make_message(1, 0, pitch_type="CH")))
    archive.add_download(pitches(spark, {}, {}))
    archive.add_download(pitches(spark, SLIDER, SLIDER).drop("spin_axis"))
    assert collect_sorted_rows(archive.read(), "pitch_type", "origin") == [
        ("CH", "updated"),
        ("SL", "archive"),
    ]


def test_incremental_refresh_matches_full_rebuild_after_crash(
    spark, tmp_path, monkeypatch
):
    old = {"launch_speed": 90.1}, {"launch_speed": 101.3}, {"batter": 21}
    new = (
        {"launch_speed": 77.7},
        SLIDER,
        {"batter": 22, "pitch_type": None},
        {"batter": 23},
    )
    players_df = players(spark, (20, "bat", "sam"))
    store = BatterProfileStore(spark, str(tmp_path))
    store.add_download("old", pitches(spark, *old), players_df)

    crash_before_commit(monkeypatch)
    with pytest.raises(Crash):
        store.add_download("new", pitches(spark, *new), players_df)
    assert not store.has_download("new")
    for name, rows in (("new", new), ("new", new), ("old", old)):
        store.add_download(name, pitches(spark, *rows), players_df)

    expected_df = batters.profile_by_pitch_type(
        batters.tally(appearances(spark, *old, *new)), players_df
    )
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(expected_df)
