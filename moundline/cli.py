"""Command-line interface. Each subcommand is a function whose signature defines its arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from moundline.models.features import at_bat_features
from moundline.operators import analyses, matchups, quality
from moundline.operators.pitches import PROFILED_EVENTS, with_game_day
from moundline.plans import evaluation, ingest, profiles, report, validation
from moundline.plans.archive import PitchArchive
from moundline.plans.build import BuildConfig
from moundline.plans.modelling import ModelStore
from moundline.plans.refresh import BatterProfileStore
from moundline.plans.retraining import ModelRegistry
from moundline.queries.catalog import all_queries
from moundline.session import get_session
from moundline.sources import processed, raw
from moundline.sources.schemas import (
    FEED_COLUMNS,
    REQUEST_COLUMNS,
    create_small_dataframe,
)
from moundline.sources.tables import load_table
from moundline.streaming import feed
from moundline.streaming.requests import OutcomeScoring
from moundline.streaming.runner import read_stream

FEED_JOBS = {
    "messages": feed.MessageLog,
    "pitches": feed.LivePitches,
    "profiles": feed.LivePitcherProfiles,
    "hourly": feed.HourlyPitchRates,
}

_SEASONS = tuple(window.label for window in ingest.SEASON_WINDOWS)
_CHOICES = {
    "feed_job": FEED_JOBS,
    "table": {"archive": PitchArchive, **FEED_JOBS},
    "query_name": all_queries(),
}
_COMMANDS: dict[str, Callable[..., DataFrame]] = {}


def _command(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    _COMMANDS[function.__name__.strip("_").replace("_", "-")] = function
    return function


def _pitches(spark: SparkSession, path: str) -> DataFrame:
    return with_game_day(raw.read_dataset(spark, path))


def _parse_date_ranges(labels: Sequence[str]) -> list[ingest.DateRange]:
    return [ingest.DateRange.from_label(label) for label in labels]


@_command
def _ingest(
    spark: SparkSession, source: str, start: str, end: str, raw_folder: str
) -> DataFrame:
    """Ingest the pitches in a date range as a raw dataset."""
    date_range = ingest.DateRange.parse(start, end)
    ingested_df = ingest.ingest_date_range(
        _pitches(spark, source), date_range, raw_folder
    )
    return ingested_df.selectExpr("count(*) AS rows_saved")


@_command
def _backfill(
    spark: SparkSession, source: str, raw_folder: str, windows: Sequence[str] = _SEASONS
) -> DataFrame:
    """Backfill one raw dataset per season window, e.g. 2025-03-01_2025-10-30."""
    pitches_df = _pitches(spark, source)
    date_ranges = _parse_date_ranges(windows)
    ingest.report_excluded_pitches(pitches_df, date_ranges)
    return ingest.backfill_seasons(pitches_df, raw_folder, date_ranges)


@_command
def _ingest_ranges(
    spark: SparkSession, source: str, ranges: str, raw_folder: str
) -> DataFrame:
    """Ingest every date range listed in a request table."""
    ranges_df = raw.read_dataset(spark, ranges)
    return ingest.ingest_requested_ranges(
        _pitches(spark, source), ranges_df, raw_folder
    )


@_command
def _parse(
    spark: SparkSession, lines: str, raw_folder: str, quarantine_folder: str
) -> DataFrame:
    """Parse a table of CSV lines into a raw dataset, quarantining invalid lines."""
    lines_df = raw.read_dataset(spark, lines)
    dataset_name = raw.dataset_name(lines)
    parsed_df = ingest.parse_downloads(
        lines_df, raw_folder, quarantine_folder, dataset_name
    )
    return parsed_df.groupBy("status").count()


@_command
def _scan(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Summarize every dataset in the raw folder."""
    return quality.summarize_datasets(spark, raw.read_folder(spark, raw_folder))


@_command
def _validate(spark: SparkSession, source: str, players: str, folder: str) -> DataFrame:
    """Count and save the pitches that violate a data-quality rule."""
    players_df = raw.read_dataset(spark, players)
    return validation.validate_pitches(_pitches(spark, source), players_df, folder)


@_command
def _audit(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Compare two downloads on their overlapping dates."""
    return quality.audit_overlap(_pitches(spark, old), _pitches(spark, new))


@_command
def _pitchers(spark: SparkSession, raw_folder: str, processed_folder: str) -> DataFrame:
    """Build the pitch-level table and both pitcher tables from the raw folder."""
    paths = raw.discover_datasets(spark, raw_folder)
    return profiles.pitch_totals(
        profiles.pitcher_profiles_job(spark, paths, processed_folder)
    )


@_command
def _batters(spark: SparkSession, players: str, processed_folder: str) -> DataFrame:
    """Build the three batter tables from the stored pitch-level table."""
    players_df = raw.read_dataset(spark, players)
    return profiles.pitch_totals(
        profiles.batter_profiles_job(players_df, processed_folder)
    )


@_command
def _build(
    spark: SparkSession,
    source: str,
    players: str,
    raw_folder: str,
    processed_folder: str,
    downloads: Sequence[str] = (),
    events: Sequence[str] = PROFILED_EVENTS,
    windows: Sequence[str] = _SEASONS,
) -> DataFrame:
    """Populate the raw folder and build all six tables, skipping stages that are up to date."""
    paths = source, players, raw_folder, processed_folder, downloads
    return BuildConfig(
        spark, *paths, events=events, windows=_parse_date_ranges(windows)
    ).run()


@_command
def _summary(spark: SparkSession, processed_folder: str) -> DataFrame:
    """Count the rows, columns and players in the six processed tables."""
    return profiles.table_summary(processed.register_views(spark, processed_folder))


@_command
def _report(
    spark: SparkSession, processed_folder: str, report_folder: str
) -> DataFrame:
    """Run every analysis on the stored profiles and save the results."""
    return report.run_analysis_report(spark, processed_folder, report_folder)


@_command
def _arsenal(spark: SparkSession, processed_folder: str, pitcher: str) -> DataFrame:
    """Show the scaled arsenal of each pitcher whose name matches a pattern."""
    profile_df = load_table(spark, processed_folder, processed.PITCHER_BY_PITCH)
    return analyses.arsenal_profile(profile_df, pitcher)


@_command
def _matchup(
    spark: SparkSession, processed_folder: str, pitcher: str, batter: str
) -> DataFrame:
    """Look up a pitcher and a batter by name pattern and show their profiles side by side."""
    schema = {"search_id": "bigint", "pitcher_name": "string", "batter_name": "string"}
    search_df = create_small_dataframe(spark, [(1, pitcher, batter)], schema)
    table_names = (processed.PITCHER_OVERALL, processed.BATTER_OVERALL)
    summary_dfs = processed.load_tables(spark, processed_folder, table_names).values()
    return matchups.matchup_lookup(search_df, *summary_dfs).drop("search_id")


@_command
def _upsert(
    spark: SparkSession,
    folder: str,
    downloads: Sequence[str] = (),
    messages: Sequence[str] = (),
) -> DataFrame:
    """Upsert downloads and batches of feed messages into the corrected pitch archive."""
    archive = PitchArchive(spark, folder)
    for path in downloads:
        archive.add_download(_pitches(spark, path))
    for path in messages:
        archive.merge_messages(raw.read_dataset(spark, path))
    return archive.read().groupBy("origin").count()


@_command
def _compact(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Compact a live table's batches and list the superseded datasets that can be deleted."""
    superseded = _CHOICES["table"][table](spark, folder).compact()
    return create_small_dataframe(spark, zip(superseded), {"superseded": "string"})


@_command
def _refresh(
    spark: SparkSession, download: str, players: str, folder: str
) -> DataFrame:
    """Merge a download into the batter profiles, unless one with that name is already loaded."""
    store = BatterProfileStore(spark, folder)
    players_df = raw.read_dataset(spark, players)
    store.add_download(
        raw.dataset_name(download), _pitches(spark, download), players_df
    )
    return store.read()


@_command
def _evaluate(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Train the outcome and contact models and save scores, metrics and feature importances."""
    pitches_df = _pitches(spark, source)
    evaluation.regression_report(pitches_df, folder)
    return evaluation.classification_report(pitches_df, folder)


@_command
def _train(spark: SparkSession, source: str, model_folder: str) -> DataFrame:
    """Train the at-bat and contact models and save them with their feature tables and reports."""
    return ModelStore(spark, model_folder).train(_pitches(spark, source))


@_command
def _predict(
    spark: SparkSession, model_folder: str, download: str, folder: str
) -> DataFrame:
    """Score a download with the saved models and write the predictions under its dataset name."""
    download_df = raw.read_dataset(spark, download)
    dataset_name = raw.dataset_name(download)
    return ModelStore(spark, model_folder).score_download(
        download_df, dataset_name, folder
    )


@_command
def _what_if(spark: SparkSession, model_folder: str, requests: str) -> DataFrame:
    """Rank the candidate pitches for each request's pitcher using the saved contact models."""
    return ModelStore(spark, model_folder).what_if(raw.read_dataset(spark, requests))


@_command
def _retrain(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Train the strikeout model for each season that has no model version yet."""
    return ModelRegistry(spark, folder).retrain(
        at_bat_features(_pitches(spark, source))
    )


@_command
def _follow(
    spark: SparkSession,
    feed_job: str,
    feed_folder: str,
    folder: str,
    interval: str | None = None,
) -> DataFrame:
    """Stream the feed into a table; without --interval, process the available data and stop."""
    job = FEED_JOBS[feed_job](spark, folder)
    job.start(
        read_stream(spark, feed_folder, FEED_COLUMNS), interval
    ).awaitTermination()
    return job.read()


@_command
def _score(
    spark: SparkSession,
    request_folder: str,
    folder: str,
    train: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score a stream of matchup requests; --train first fits the models on the given pitches."""
    job = OutcomeScoring(spark, folder)
    if train:
        job.prepare(_pitches(spark, train))
    job.start(
        read_stream(spark, request_folder, REQUEST_COLUMNS), interval
    ).awaitTermination()
    return job.read()


@_command
def _query(spark: SparkSession, query_name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a folder of input tables."""
    return all_queries()[query_name](spark, data_dir)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    if choices := _CHOICES.get(name):
        parser.add_argument(
            name, choices=choices, metavar=name, help="one of those listed below"
        )
        summaries = (
            (key, choice.__doc__.splitlines()[0]) for key, choice in choices.items()
        )
        parser.epilog = "\n".join(f"  {key:32}{summary}" for key, summary in summaries)
        parser.formatter_class = argparse.RawDescriptionHelpFormatter
    elif default is parameter.empty:
        parser.add_argument(name)
    else:
        nargs = "+" if isinstance(default, tuple) else None
        parser.add_argument(f"--{name}", default=default, nargs=nargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="moundline", description="Baseball analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print otherwise"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result or write it to Parquet."""
    options = vars(_build_parser().parse_args(argv))
    command, master, output, num_rows = map(
        options.pop, ("command", "master", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = _COMMANDS[command](get_session(master), **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(num_rows, truncate=False)
