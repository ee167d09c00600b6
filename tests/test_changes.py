"""Tests for change tables, which store each batch as a separate dataset, and the jobs using them."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from moundline.cli import main
from moundline.plans.archive import PitchArchive
from moundline.sources import changes
from moundline.sources.changes import ChangeTable
from moundline.sources.tables import MissingTableError
from moundline.streaming import feed
from tests.support import (
    SLIDER,
    data_files,
    make_message,
    make_messages,
    pitches,
    collect_sorted_rows,
)


def make_range_rows(spark, id_range, value):
    return spark.range(*id_range).withColumn("value", F.lit(value))


@pytest.fixture
def table(spark, tmp_path):
    return ChangeTable(spark, str(tmp_path / "table"), ("id",))


def test_latest_batch_replaces_all_rows_per_key_and_replay_is_ignored(spark, table):
    table.append(
        make_range_rows(spark, (0, 3), "a").union(make_range_rows(spark, (0, 3), "b")),
        0,
    )
    snapshot = table.read()
    for batch_id, id_range, value in (
        (9, (1, 4), "c"),
        (10, (2, 3), "d"),
        (10, (0, 9), "replayed"),
    ):
        table.append(make_range_rows(spark, id_range, value), batch_id)
    assert collect_sorted_rows(table.read()) == [
        (0, "a"),
        (0, "b"),
        (1, "c"),
        (2, "d"),
        (3, "c"),
    ]
    assert snapshot.count() == 6


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = make_range_rows(
        spark, (0, 9), F.when(F.col("id") == 8, F.raise_error("stop")).otherwise("x")
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, 0)
    with pytest.raises(MissingTableError):
        table.read()
    table.append(make_range_rows(spark, (0, 1), "a"), 0)
    with pytest.raises(PySparkException):
        table.append(failing_df, 1)
    assert (table.last_batch(), collect_sorted_rows(table.read())) == (0, [(0, "a")])


def test_compaction_preserves_rows_and_returns_superseded_paths(spark, table, tmp_path):
    table.append(make_range_rows(spark, (0, 2), "a"), 0)
    table.append(make_range_rows(spark, (1, 3), "b"), 1)
    # Simulate the directory left behind by an interrupted compaction.
    (tmp_path / "table" / "base-1.parquet").mkdir()
    rows_before = collect_sorted_rows(table.read())
    superseded = [path.rpartition("/")[2] for path in table.compact()]
    assert superseded == ["base-0.parquet", "changes-1.parquet"]
    assert (
        collect_sorted_rows(table.read())
        == rows_before
        == [(0, "a"), (1, "b"), (2, "b")]
    )
    assert all("base-1" in path for path in table.read().inputFiles())


@pytest.mark.parametrize("limit", [1, 1000])
def test_lookup_uses_predicate_pushdown_only_within_key_limit(
    spark, table, monkeypatch, capsys, limit
):
    monkeypatch.setattr(changes, "MAX_PUSHED_KEYS", limit)
    table.append(make_range_rows(spark, (0, 100), "a"), 0)
    table.append(make_range_rows(spark, (8, 20), "b"), 1)
    matched_df = table.matching(make_range_rows(spark, (7, 9), "asked"))
    assert collect_sorted_rows(matched_df) == [(7, "a"), (8, "b")]
    matched_df.explain("formatted")
    assert ("In(id" in capsys.readouterr().out) == (limit > 1)


def make_games(spark, num_games):
    template_df = make_messages(spark, make_message(1, 0)).drop("game_pk", "pitcher")
    games_df = template_df.withColumn(
        "game_pk", F.explode(F.expr(f"sequence(1L, {num_games}L)"))
    )
    return games_df.withColumn("pitcher", F.col("game_pk"))


@pytest.mark.parametrize(
    "kind", [PitchArchive, feed.LivePitches, feed.LivePitcherProfiles]
)
def test_rows_written_by_sparse_updates_do_not_grow_with_table_size(
    spark, tmp_path, kind
):
    corrections = [
        make_message(2, 5, game_pk=key, pitcher=key, **SLIDER)
        for key in range(1, 200, 10)
    ]

    def count_rows_written(num_games):
        output_dir = tmp_path / str(num_games)
        job = kind(spark, str(output_dir))
        apply_batch = (
            (lambda df, _: job.merge_messages(df))
            if kind is PitchArchive
            else job.apply
        )
        apply_batch(make_games(spark, num_games), 0)
        files_before = data_files(output_dir)
        apply_batch(make_messages(spark, *corrections), 1)
        assert files_before <= data_files(output_dir)
        assert collect_sorted_rows(job.read().groupBy("pitch_type").count()) == [
            ("FF", num_games - 20),
            ("SL", 20),
        ]
        return sum(
            pq.read_metadata(path).num_rows
            for path in data_files(output_dir) - files_before
        )

    assert count_rows_written(200) == count_rows_written(2000) <= 3 * len(corrections)


def test_compact_command_prints_superseded_paths_and_preserves_rows(
    spark, tmp_path, capsys
):
    archive = PitchArchive(spark, str(tmp_path))
    archive.add_download(pitches(spark, {}, {}))
    archive.merge_messages(
        make_messages(spark, make_message(1, 0, game_date=date(2021, 5, 5)))
    )
    rows_before = collect_sorted_rows(archive.read())
    main(["compact", "archive", str(tmp_path)])
    assert (
        "changes-1.parquet" in capsys.readouterr().out
        and collect_sorted_rows(archive.read()) == rows_before
    )


@pytest.mark.parametrize("words", [1, 1000])
def test_prefiltering_base_for_large_batches_loses_no_rows(
    spark, table, monkeypatch, words
):
    limits = {"MAX_UNSCREENED_BYTES": 0, "MAX_PUSHED_KEYS": 1, "FILTER_WORDS": words}
    for name, value in limits.items():
        monkeypatch.setattr(changes, name, value)
    table.append(make_range_rows(spark, (0, 200), "a"), 0)
    table.append(make_range_rows(spark, (180, 220), "b"), 1)
    assert collect_sorted_rows(table.read()) == [
        (key, "a" if key < 180 else "b") for key in range(220)
    ]
    int_keys_df = make_range_rows(spark, (179, 181), "asked").withColumn(
        "id", F.col("id").cast("int")
    )
    assert collect_sorted_rows(table.matching(int_keys_df)) == [(179, "a"), (180, "b")]


def test_first_download_is_shuffled_once(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(changes, "write_table", lambda df, *_: df.explain())
    PitchArchive(spark, str(tmp_path)).add_download(pitches(spark, {}, {}))
    assert capsys.readouterr().out.count("Exchange") == 1
