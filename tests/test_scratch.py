"""Tests for scratch storage and concurrent Spark actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from moundline.operators.ratings import opponent_adjusted_woba
from moundline.session import map_concurrently, run_concurrently
from moundline.sources import files
from moundline.sources.scratch import (
    CHECKPOINT_SETTING,
    ScratchTables,
    materialize,
    get_shared_folder,
)
from tests.support import Crash, pitches


def session_without_a_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_configured_checkpoint_folder(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in paths)


def test_temporary_folder_fallback_requires_local_mode():
    assert get_shared_folder(session_without_a_shared_folder("local[2]")).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(session_without_a_shared_folder("yarn"))


def test_concurrent_actions_preserve_result_order_and_finish_before_raising(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), range(12)) == list(
        range(12)
    )

    def fail():
        raise Crash

    results = []
    with pytest.raises(Crash):
        run_concurrently(spark, fail, lambda: results.append(spark.range(5).count()))
    assert results == [5]


def scratch_folders(spark):
    return set(Path(spark.conf.get(CHECKPOINT_SETTING)).glob("moundline-*"))


def test_scratch_tables_are_deleted_on_release_or_exception(spark):
    initial_folders = scratch_folders(spark)
    with pytest.raises(Crash), ScratchTables(spark) as scratch:
        first_df = scratch.store(spark.range(1))
        second_df = scratch.store(spark.range(2))
        scratch.release(first_df)
        assert (
            len(scratch_folders(spark) - initial_folders) == 1
            and second_df.count() == 2
        )
        raise Crash
    assert scratch_folders(spark) == initial_folders


def test_only_temporary_folders_can_be_removed(spark, tmp_path):
    with pytest.raises(ValueError, match="not a temporary folder"):
        files.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_ratings_solver_cleans_up_intermediate_tables(spark):
    outcomes = [
        {"pitcher": n % 3, "batter": n % 4, "woba_value": n / 10} for n in range(11)
    ]
    initial_folders = scratch_folders(spark)
    assert opponent_adjusted_woba(pitches(spark, *outcomes), penalty=1.0).count() == 7
    assert len(scratch_folders(spark) - initial_folders) == 1
