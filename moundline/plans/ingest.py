"""Ingestion jobs that load a landed pitch table or CSV lines into the raw folder."""

import logging
import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from moundline.functions.dates import season, parse_iso_date
from moundline.operators.pitches import with_game_day
from moundline.session import run_concurrently, with_settings
from moundline.sources import files, raw
from moundline.sources.csv_lines import STATUS_OK, REJECTED_STATUSES, parse_lines
from moundline.sources.schemas import (
    CORE_COLUMNS,
    KEY_COLUMNS,
    check_columns,
    create_small_dataframe,
)
from moundline.sources.scratch import materialize
from moundline.sources.tables import write_empty_result, write_table

log = logging.getLogger(__name__)

# Each date range is stored in the raw folder as the partition `dates=<start>_<end>`.
RANGE_COLUMN = "dates"
RANGES_PER_PASS = 64
# Each task keeps up to this many partition writers open before falling back to a sort-based write.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# Parquet row group size, which limits how much each open writer buffers.
ROW_GROUP_BYTES = 16 << 20


@dataclass(frozen=True, order=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> "DateRange":
        """Parse a range from two YYYY-MM-DD strings."""
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @classmethod
    def from_label(cls, label: str) -> "DateRange":
        """Parse a range from a YYYY-MM-DD_YYYY-MM-DD label."""
        start, separator, end = label.partition("_")
        if not separator:
            raise ValueError(f"{label} is not a range like 2024-04-01_2024-10-30")
        return cls.parse(start, end)

    @property
    def label(self) -> str:
        """The range's partition value, formatted as ``<start>_<end>``."""
        return f"{self.start}_{self.end}"

    def path(self, raw_folder: str) -> str:
        """Return the path of the range's dataset."""
        return f"{raw_folder}/{RANGE_COLUMN}={self.label}"

    def covers_pitch(self) -> Column:
        """Return a predicate matching rows whose ``game_date`` is in the range."""
        return F.expr(
            f"game_date >= DATE'{self.start}' AND game_date <= DATE'{self.end}'"
        )


# Date ranges to ingest for the 2020 to 2024 seasons.
SEASON_WINDOWS = (
    DateRange.parse("2020-07-23", "2020-10-27"),
    DateRange.parse("2021-04-01", "2021-11-02"),
    DateRange.parse("2022-04-07", "2022-11-05"),
    DateRange.parse("2023-03-30", "2023-11-01"),
    DateRange.parse("2024-04-01", "2024-10-30"),
)


def in_date_ranges(ranges: Iterable[DateRange]) -> Column:
    """Return a predicate matching rows whose ``game_date`` is in any of the ranges."""
    return reduce(
        operator.or_, (date_range.covers_pitch() for date_range in ranges), F.lit(False)
    )


def report_excluded_pitches(pitches: DataFrame, windows: Iterable[DateRange]) -> int:
    """Count the pitches outside all date windows and log a warning if there are any."""
    count = (
        with_game_day(pitches).filter(~in_date_ranges(windows).eqNullSafe(True)).count()
    )
    if count:
        log.warning("%d rows of the source lie in no window and are left out", count)
    return count


class IngestError(RuntimeError):
    """Raised when some ranges failed to write, after all other ranges have been written."""

    def __init__(
        self, failed: Mapping[DateRange, Exception], saved: Mapping[DateRange, int]
    ):
        super().__init__(
            f"could not store {', '.join(date_range.label for date_range in failed)}"
        )
        self.failed = failed
        self.saved = saved


def _write_datasets(df: DataFrame, raw_folder: str, by: str) -> None:
    """Write ``df`` partitioned on ``by``, overwriting only the partitions it contains."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
    writer.parquet(raw_folder, mode="overwrite", partitionBy=by, compression="zstd")


def _write_range_batch(
    pitches: DataFrame, ranges: Sequence[DateRange], raw_folder: str
) -> dict[DateRange, int]:
    conditions = {date_range.label: date_range.covers_pitch() for date_range in ranges}
    labels = F.array(*(F.when(cond, label) for label, cond in conditions.items()))
    counts = Observation()
    labelled = (
        with_settings(pitches.filter(in_date_ranges(ranges)), _CONCURRENT_WRITER_CONF)
        .observe(
            counts,
            *(F.count_if(cond).alias(label) for label, cond in conditions.items()),
        )
        .withColumn(RANGE_COLUMN, F.explode(labels))
        .filter(F.isnotnull(RANGE_COLUMN))
    )
    _write_datasets(labelled, raw_folder, RANGE_COLUMN)
    saved = {
        date_range: count
        for date_range in ranges
        if (count := counts.get[date_range.label])
    }
    for date_range in set(ranges).difference(saved):
        write_empty_result(pitches.sparkSession, date_range.path(raw_folder))
    return saved


def store_ranges(
    pitches: DataFrame, ranges: Iterable[DateRange], raw_folder: str
) -> dict[DateRange, int]:
    """Write one dataset per date range and return the row count of each non-empty range.

    Ranges are batched to share one scan of the source. Spark stages the files and moves each
    dataset into place on commit, so none is ever partially written. Reruns overwrite the
    requested datasets, empty ranges end up with no dataset, and other datasets are unaffected.
    If a batch fails, its ranges are retried individually. Once the rest are written,
    ``IngestError`` is raised for any that still fail.
    """
    pitches = check_columns(
        with_game_day(pitches), {**KEY_COLUMNS, "game_date": "date"}, "source"
    )
    files.make_folder(pitches.sparkSession, raw_folder)
    requested = sorted(set(ranges))
    batches = [
        requested[i : i + RANGES_PER_PASS]
        for i in range(0, len(requested), RANGES_PER_PASS)
    ]
    saved, failed = {}, {}
    while batches:
        batch = batches.pop()
        try:
            saved |= _write_range_batch(pitches, batch, raw_folder)
        except (Py4JJavaError, PySparkException) as error:
            if len(batch) > 1:
                batches += [[date_range] for date_range in batch]
            else:
                log.exception("could not store %s", batch[0].label)
                failed[batch[0]] = error
    for date_range in requested:
        if date_range not in failed:
            log.info("saved %d rows for %s", saved.get(date_range, 0), date_range.label)
    if failed:
        raise IngestError(failed, saved)
    return saved


def _write_and_reload(
    pitches: DataFrame, ranges: Iterable[DateRange], raw_folder: str
) -> DataFrame:
    """Write the ranges and read them back, including the range partition column."""
    paths = [
        date_range.path(raw_folder)
        for date_range in store_ranges(pitches, ranges, raw_folder)
    ]
    empty_df = with_game_day(pitches).withColumn(RANGE_COLUMN, F.lit("")).limit(0)
    reader = pitches.sparkSession.read.schema(empty_df.schema).option(
        "basePath", raw_folder
    )
    return reader.parquet(*paths) if paths else empty_df


def _range_label(start: str, end: str) -> Column:
    return F.concat(F.col(start).cast("string"), F.lit("_"), F.col(end).cast("string"))


def ingest_date_range(
    pitches: DataFrame, days: DateRange, raw_folder: str
) -> DataFrame:
    """Write the pitches in a date range and return the reloaded dataset."""
    return _write_and_reload(pitches, [days], raw_folder).drop(RANGE_COLUMN)


def backfill_seasons(
    pitches: DataFrame, raw_folder: str, windows: Sequence[DateRange] = SEASON_WINDOWS
) -> DataFrame:
    """Write one dataset per season window and return summary statistics of the reloaded data."""
    range_stats = (
        _write_and_reload(pitches, windows, raw_folder)
        .groupBy(RANGE_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("game_pk").alias("games"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )
    bounds = [(window.start, window.end) for window in sorted(set(windows))]
    return (
        create_small_dataframe(
            pitches.sparkSession, bounds, {"start_dt": "date", "end_dt": "date"}
        )
        .join(
            range_stats,
            _range_label("start_dt", "end_dt") == F.col(RANGE_COLUMN),
            "left",
        )
        .drop(RANGE_COLUMN)
        .fillna(0, ["row_count", "games"])
    )


def ingest_requested_ranges(
    pitches: DataFrame, requests: DataFrame, raw_folder: str
) -> DataFrame:
    """Write every valid requested range and mark each request as saved, empty or invalid."""
    start = parse_iso_date("start_dt")
    end = parse_iso_date("end_dt")
    is_valid = F.coalesce(start <= end, F.lit(False))
    # Collects only one row per output dataset.
    bounds = requests.filter(is_valid).select(start, end).distinct().collect()
    counts = _write_and_reload(pitches, (DateRange(*row) for row in bounds), raw_folder)
    counts = counts.groupBy(RANGE_COLUMN).agg(F.count("*").alias("row_count"))
    status = (
        F.when(~is_valid, "invalid")
        .when(F.isnull("row_count"), "empty")
        .otherwise("saved")
    )
    return (
        requests.join(
            counts, _range_label("start_dt", "end_dt") == F.col(RANGE_COLUMN), "left"
        )
        .select("range_id", "start_dt", "end_dt", status.alias("status"), "row_count")
        .fillna(0, "row_count")
    )


def write_calendar_years(pitches: DataFrame, raw_folder: str) -> None:
    """Write a full archive in a single pass as one dataset per year, e.g. ``raw_2021``."""
    labelled = pitches.withColumn(raw.NAME_COLUMN, F.concat(F.lit("raw_"), season()))
    _write_datasets(
        with_settings(labelled, _CONCURRENT_WRITER_CONF), raw_folder, raw.NAME_COLUMN
    )


def parse_downloads(
    lines: DataFrame, raw_folder: str, quarantine_folder: str, name: str
) -> DataFrame:
    """Write valid CSV lines to the raw dataset ``name`` and quarantine rejects under that name.

    Returns the status and typed values of every line.
    """
    required = {"line_id": "bigint", "file_name": "string", "line": "string"}
    is_rejected = F.col("status").isin(*REJECTED_STATUSES)
    parsed = parse_lines(
        check_columns(lines, required, "download lines").select(*required)
    )
    parsed = materialize(parsed.withColumn("line", F.when(is_rejected, F.col("line"))))
    valid_df = parsed.filter(F.col("status") == STATUS_OK).select(*CORE_COLUMNS)
    rejected_df = parsed.filter(is_rejected).select(*required, "status")
    run_concurrently(
        lines.sparkSession,
        lambda: write_table(valid_df, raw_folder, name),
        lambda: write_table(rejected_df, quarantine_folder, name),
    )
    return parsed.drop("file_name", "line")
