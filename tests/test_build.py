"""Tests for the restartable build, its output tables, the report and their CLI commands."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from moundline.cli import main
from moundline.operators.pitches import enrich
from moundline.plans import profiles, report
from moundline.plans.build import BuildConfig
from moundline.plans.ingest import DateRange
from moundline.queries import jobs
from moundline.sources import processed
from moundline.sources.schemas import SchemaError
from moundline.sources.tables import (
    MissingTableError,
    load_table,
    table_path,
    write_tables,
)
from tests.support import (
    SLIDER,
    Crash,
    crash_on_call,
    data_files,
    pitches,
    players,
    collect_sorted_rows,
)

CLEAN_RUN = [
    ("batter_by_pitch_type_profiles", 2, 41, 3),
    ("batter_overall_summary", 1, 100, 3),
    ("batter_vs_pitcher_handedness", 1, 29, 3),
    ("pitch_level_enhanced", 4, 59, 4),
    ("pitcher_overall_summary", 1, 20, 3),
    ("pitcher_profile_by_pitch_type", 2, 32, 3),
]


def new_build(spark, root):
    off_season = {"game_date": date(2024, 1, 1)}
    pitches(spark, {}, SLIDER, {"events": None}, off_season).write.parquet(
        f"{root}/archive"
    )
    pitches(spark, {"game_pk": 2, "game_date": date(2025, 4, 1)}).write.parquet(
        f"{root}/recent"
    )
    players(spark, (20, "bat", "sam")).write.parquet(f"{root}/players")
    paths = (f"{root}/{name}" for name in ("archive", "players", "raw", "processed"))
    return BuildConfig(spark, *paths, downloads=[f"{root}/recent"])


def table_files(build):
    table_paths = {
        name: table_path(build.processed_folder, name) for name in processed.ALL_TABLES
    }
    return {
        name: data_files(path)
        for name, path in {"raw": build.raw_folder, **table_paths}.items()
    }


def run_and_get_rewritten_tables(build):
    files_before = table_files(build)
    assert collect_sorted_rows(build.run()) == CLEAN_RUN
    return {
        name
        for name, files in table_files(build).items()
        if files != files_before[name]
    }


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    build = new_build(spark, tmp_path_factory.mktemp("build"))
    assert collect_sorted_rows(build.run()) == CLEAN_RUN
    return build


def test_rerunning_completed_build_rewrites_no_tables(finished):
    assert run_and_get_rewritten_tables(finished) == set()


def test_restart_reruns_only_interrupted_corrupt_or_stale_stages(
    spark, tmp_path, monkeypatch
):
    build = new_build(spark, tmp_path)
    crash_on_call(monkeypatch, profiles.batters, "overall_summary")
    with pytest.raises(Crash):
        build.run()
    assert run_and_get_rewritten_tables(build) == set(processed.BATTER_TABLES)

    table_files(build)[processed.PITCHER_OVERALL].pop().write_bytes(b"")
    assert run_and_get_rewritten_tables(build) == set(processed.PITCHER_TABLES)

    players(spark, (20, "renamed", "sam")).write.parquet(
        build.players, mode="overwrite"
    )
    assert run_and_get_rewritten_tables(build) == set(processed.BATTER_TABLES)


def test_changing_event_filter_rebuilds_only_profile_tables(finished):
    strikeout_build = replace(finished, events=["strikeout"])
    assert run_and_get_rewritten_tables(strikeout_build) == set(
        processed.PROFILE_TABLES
    )
    assert run_and_get_rewritten_tables(finished) == set(processed.PROFILE_TABLES)


def test_rebuild_reflects_only_current_source_and_date_windows(spark, tmp_path):
    def run_and_count_pitches(build):
        row_counts = dict(collect_sorted_rows(build.run(), "table_name", "row_count"))
        return row_counts[processed.PITCH_LEVEL], build.rows_left_out()

    build = replace(new_build(spark, tmp_path), downloads=[])
    assert run_and_count_pitches(build) == (3, 1)
    initial_files = data_files(build.raw_folder)
    date_bounds = [("2024-01-01", "2024-06-30"), ("2024-03-01", "2024-12-31")]
    overlapping_windows = [DateRange.parse(*bounds) for bounds in date_bounds]
    assert run_and_count_pitches(replace(build, windows=overlapping_windows)) == (4, 0)
    assert initial_files < data_files(build.raw_folder)

    pitches(spark, {"game_date": date(2019, 5, 1)}).write.parquet(
        build.archive, mode="overwrite"
    )
    assert run_and_count_pitches(build) == (0, 1)


def test_rebuild_for_selected_date_windows(spark, tmp_path):
    days = (
        "2020-08-01",
        "2022-05-01",
        "2024-03-15",
        "2024-05-01",
        "2025-04-01",
        "2025-08-01",
    )
    *archived, first_recent, second_recent = (
        {"game_date": date.fromisoformat(day)} for day in days
    )
    tables = {
        "pitches": pitches(spark, *archived),
        "pitches_recent": pitches(spark, first_recent, second_recent),
    }
    write_tables({**tables, "players": players(spark)}, str(tmp_path))
    actual = collect_sorted_rows(jobs.rebuild_chosen_windows(spark, str(tmp_path)))
    assert len(actual) == 6 and (processed.PITCH_LEVEL, 3, 4, 4, 2) in actual
    assert (processed.BATTER_OVERALL, 1, 1, 4, 2) in actual


def test_build_raises_schema_error_naming_missing_download_column(spark, tmp_path):
    pitches(spark, {}).drop("sz_top").write.parquet(f"{tmp_path}/thin")
    with pytest.raises(SchemaError, match="thin: column sz_top is missing"):
        replace(new_build(spark, tmp_path), downloads=[f"{tmp_path}/thin"]).run()


def test_stored_tables_can_be_queried_as_views(spark, finished):
    processed.register_views(spark, finished.processed_folder)
    assert collect_sorted_rows(
        spark.sql("SELECT formatted_name FROM batter_overall")
    ) == [("Bat, Sam",)]
    assert collect_sorted_rows(
        spark.sql("SELECT game_pk FROM pitch_level WHERE season = 2025")
    ) == [(2,)]


def test_missing_or_uncommitted_table_raises_error_with_table_name(
    spark, finished, tmp_path
):
    with pytest.raises(MissingTableError, match=processed.PITCHER_BY_PITCH):
        report.run_analysis_report(spark, str(tmp_path), str(tmp_path))
    uncommitted_dir = str(tmp_path / "copy")
    shutil.copytree(
        finished.processed_folder,
        uncommitted_dir,
        ignore=shutil.ignore_patterns("_SUCCESS"),
    )
    with pytest.raises(MissingTableError, match=processed.BATTER_OVERALL):
        load_table(spark, uncommitted_dir, processed.BATTER_OVERALL)


def test_pitch_level_write_overwrites_all_partitions_even_with_empty_input(
    spark, tmp_path, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for df in (pitches(spark, {}), pitches(spark)):
        processed.write_pitch_level(enrich(df), str(tmp_path))
    stored_df = load_table(spark, str(tmp_path), processed.PITCH_LEVEL)
    assert (stored_df.count(), len(processed.content_columns(stored_df))) == (0, 59)


def test_report_continues_after_failure_and_removes_stale_output(
    spark, finished, tmp_path
):
    def run_report(**transforms):
        input_tables = [processed.PITCHER_BY_PITCH]
        analyses = {
            name: report.Analysis(transform, input_tables)
            for name, transform in transforms.items()
        }
        status_df = report.run_analysis_report(
            spark, finished.processed_folder, str(tmp_path), analyses
        )
        return collect_sorted_rows(status_df)

    identity = lambda df: df
    empty = lambda df: df.limit(0)
    failing = lambda df: df.select("absent")
    first_run = run_report(a=identity, b=empty, c=failing, d=identity)
    assert first_run == [
        ("a", "saved", 2),
        ("b", "empty", 0),
        ("c", "failed", 0),
        ("d", "saved", 2),
    ]
    assert sorted(path.stem for path in tmp_path.iterdir()) == ["a", "d"]
    assert run_report(a=empty, d=failing) == [("a", "empty", 0), ("d", "failed", 0)]
    assert data_files(tmp_path) == set()
    with pytest.raises(MissingTableError):
        load_table(spark, str(tmp_path), "a")


def test_stages_can_run_as_separate_commands(spark, finished, tmp_path):
    processed_dir, pitcher_output, batter_output = (
        str(tmp_path / name) for name in ("processed", "first", "second")
    )
    main(["pitchers", finished.raw_folder, processed_dir, "--output", pitcher_output])
    main(["batters", finished.players, processed_dir, "--output", batter_output])
    assert (
        collect_sorted_rows(spark.read.parquet(pitcher_output, batter_output))
        == CLEAN_RUN
    )
    assert Path(table_path(processed_dir, processed.BATTER_OVERALL)).is_dir()


def test_matchup_command_prints_both_players(finished, capsys):
    main(["matchup", finished.processed_folder, "^Arm", "Sam$"])
    stdout = capsys.readouterr().out
    assert "Arm, Pat" in stdout and "Bat, Sam" in stdout
