"""Ingest, build, report and maintenance jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundline.operators import quality
from moundline.operators.pitches import union_downloads, enrich
from moundline.plans import ingest, profiles, report, validation
from moundline.plans.archive import PitchArchive
from moundline.plans.build import BuildConfig
from moundline.plans.refresh import BatterProfileStore
from moundline.queries.inputs import Inputs
from moundline.session import run_concurrently
from moundline.sources import processed, raw
from moundline.sources.scratch import materialize, make_scratch_folder
from moundline.sources.tables import write_table

DOWNLOADS = ("pitches", "pitches_recent")
# The default season windows, excluding 2020 and adding 2024 exhibition games and 2025 to date.
CHOSEN_WINDOWS = (
    *ingest.SEASON_WINDOWS[1:4],
    ingest.DateRange.parse("2024-03-01", "2024-10-30"),
    ingest.DateRange.parse("2025-03-01", "2025-07-30"),
)


def ingest_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest season window as a raw dataset and return its rows."""
    window = ingest.SEASON_WINDOWS[-1]
    pitches = Inputs(spark, data_dir).pitches
    return ingest.ingest_date_range(pitches, window, make_scratch_folder(spark))


def backfill_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a raw dataset for each season window and return a summary."""
    return ingest.backfill_seasons(
        Inputs(spark, data_dir).pitches, make_scratch_folder(spark)
    )


def ingest_requested_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each date range in ``pull_ranges`` and return its status."""
    data = Inputs(spark, data_dir)
    requests = data.table("pull_ranges")
    return ingest.ingest_requested_ranges(
        data.pitches, requests, make_scratch_folder(spark)
    )


def scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive by year alongside the latest download, then summarize the datasets."""
    data = Inputs(spark, data_dir)
    folder = make_scratch_folder(spark)

    def write_recent_pitches() -> None:
        recent_pitches = data.table("pitches_recent")
        if not recent_pitches.isEmpty():
            write_table(recent_pitches, folder, "raw_recent")

    run_concurrently(
        spark,
        write_recent_pitches,
        lambda: ingest.write_calendar_years(data.pitches, folder),
    )
    return quality.summarize_datasets(spark, raw.read_folder(spark, folder))


def union_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both downloads, aligning their schemas."""
    return union_downloads(
        raw.read_datasets(spark, map(Inputs(spark, data_dir).path, DOWNLOADS))
    )


def parse_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV lines into typed pitch records, quarantining invalid lines."""
    lines = Inputs(spark, data_dir).table("download_lines")
    folder = make_scratch_folder(spark)
    return ingest.parse_downloads(
        lines, f"{folder}/raw", f"{folder}/quarantine", "downloads"
    )


def validate_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, invalid values and duplicates per season."""
    data = Inputs(spark, data_dir)
    return validation.validate_pitches(
        data.pitches, data.players, make_scratch_folder(spark)
    )


def pull_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest download with the archive on overlapping dates."""
    return quality.audit_overlap(*map(Inputs(spark, data_dir).table, DOWNLOADS))


def pitcher_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pitch-level and pitcher tables from both downloads, and return the summary."""
    paths = map(Inputs(spark, data_dir).path, DOWNLOADS)
    tables = profiles.pitcher_profiles_job(spark, paths, make_scratch_folder(spark))
    return tables[processed.PITCHER_OVERALL]


def batter_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pitch-level table from both downloads, and build the batter tables from it."""
    data = Inputs(spark, data_dir)
    folder = make_scratch_folder(spark)
    pitches = profiles.read_pitches(spark, map(data.path, DOWNLOADS))
    processed.write_pitch_level(enrich(pitches), folder)
    return profiles.batter_overview(profiles.batter_profiles_job(data.players, folder))


def build_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full restartable build and summarize its six tables."""
    data = Inputs(spark, data_dir)
    folder = make_scratch_folder(spark)
    return BuildConfig(
        spark,
        archive=data.path("pitches"),
        downloads=[data.path("pitches_recent")],
        players=data.path("players"),
        raw_folder=f"{folder}/raw",
        processed_folder=f"{folder}/processed",
    ).run()


def rebuild_chosen_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build with default windows, rebuild in place with custom ones, and compare row counts."""
    data = Inputs(spark, data_dir)
    folder = make_scratch_folder(spark)
    sources = [data.path(name) for name in DOWNLOADS]
    default_config = BuildConfig(
        spark, sources, data.path("players"), f"{folder}/raw", f"{folder}/processed"
    )
    counts_before = materialize(
        default_config.run().selectExpr("table_name", "row_count AS rows_before")
    )
    custom_config = replace(default_config, windows=CHOSEN_WINDOWS)
    excluded_count = F.lit(custom_config.rows_left_out()).cast("bigint")
    counts_after = (
        custom_config.run()
        .drop("column_count")
        .withColumn("rows_left_out", excluded_count)
    )
    return counts_before.join(counts_after, "table_name")


def write_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six tables directly from the archive and return the pitch total for each."""
    data = Inputs(spark, data_dir)
    tables = profiles.write_all_tables(
        data.pitches, data.players, make_scratch_folder(spark)
    )
    return profiles.pitch_totals(tables)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six tables, register them as views, and count their rows, columns and players."""
    data = Inputs(spark, data_dir)
    folder = make_scratch_folder(spark)
    profiles.write_all_tables(data.pitches, data.players, folder)
    return profiles.table_summary(processed.register_views(spark, folder))


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile tables, reload them by name, and reconcile them with each other."""
    data = Inputs(spark, data_dir)
    folder = make_scratch_folder(spark)
    profiles.write_profile_tables(data.appearances, data.players, folder)
    return profiles.reconcile_stored_profiles(spark, folder)


def analysis_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile tables, then run every analysis on them and save the results."""
    data = Inputs(spark, data_dir)
    folder = make_scratch_folder(spark)
    profiles.write_profile_tables(data.appearances, data.players, f"{folder}/processed")
    return report.run_analysis_report(spark, f"{folder}/processed", f"{folder}/report")


def upsert_pitch_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive, upsert the feed into it, and return the latest record for each pitch."""
    data = Inputs(spark, data_dir)
    archive = PitchArchive(spark, make_scratch_folder(spark))
    archive.add_download(data.pitches)
    archive.merge_messages(data.table("pitch_feed"))
    return archive.read()


def incremental_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build batter profiles from the archive, then incrementally apply the latest download."""
    data = Inputs(spark, data_dir)
    store = BatterProfileStore(spark, make_scratch_folder(spark))
    for name in DOWNLOADS:
        store.add_download(name, data.table(name), data.players)
    return store.read()
