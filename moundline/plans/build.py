"""Restartable pipeline that loads the raw folder and builds all six processed tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moundline.functions.flags import DEFAULT_THRESHOLDS, Thresholds
from moundline.operators.pitches import (
    PROFILED_EVENTS,
    enrich,
    plate_appearances,
    with_game_day,
)
from moundline.operators.relational import union_all
from moundline.plans import profiles
from moundline.plans.ingest import (
    SEASON_WINDOWS,
    DateRange,
    in_date_ranges,
    report_excluded_pitches,
    store_ranges,
)
from moundline.session import run_concurrently
from moundline.sources import files, processed, raw
from moundline.sources.tables import load_table, table_path, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildConfig:
    """Input paths, output paths and settings for a build.

    The season ``windows`` are extracted from ``archive`` (one or more datasets), and each of
    ``downloads`` is ingested in full. Nothing else in the raw folder is read or modified, and days
    in overlapping windows are counted once.

    Each completed stage writes a manifest with its settings and its input and output
    fingerprints, and is skipped while they still match. A restart therefore reruns only the stages
    that were interrupted, are missing an output or are stale.
    """

    spark: SparkSession
    archive: str | Sequence[str]
    players: str
    raw_folder: str
    processed_folder: str
    downloads: Sequence[str] = ()
    events: Sequence[str] | None = PROFILED_EVENTS
    limits: Thresholds = DEFAULT_THRESHOLDS
    windows: Sequence[DateRange] = SEASON_WINDOWS

    def run(self) -> DataFrame:
        """Bring every table up to date and return a summary of the stored tables."""
        copy_tasks = [
            partial(self._add, *item)
            for item in raw.index_paths_by_name(self.downloads).items()
        ]
        run_concurrently(self.spark, self._backfill, *copy_tasks)
        self._build_pitch_level()
        run_concurrently(self.spark, self._build_pitchers, self._build_batters)
        return profiles.pitch_totals(
            processed.load_tables(self.spark, self.processed_folder)
        )

    def rows_left_out(self) -> int:
        """Count the archive rows that fall outside every season window."""
        return report_excluded_pitches(self._archived(), self.windows)

    def _sources(self) -> list[str]:
        return [self.archive] if isinstance(self.archive, str) else list(self.archive)

    def _archived(self) -> DataFrame:
        sources = raw.read_datasets(self.spark, self._sources())
        return union_all(map(with_game_day, sources.values()))

    def _backfill(self) -> None:
        def run_stage() -> None:
            write_ranges = partial(
                store_ranges, self._archived(), self.windows, self.raw_folder
            )
            run_concurrently(self.spark, write_ranges, self.rows_left_out)

        outputs = [window.path(self.raw_folder) for window in self.windows]
        self._stage("backfill", run_stage, self._sources(), outputs)

    def _add(self, name: str, path: str) -> None:
        def run_stage() -> None:
            write_table(raw.read_dataset(self.spark, path), self.raw_folder, name)

        self._stage(
            f"download-{name}", run_stage, [path], [table_path(self.raw_folder, name)]
        )

    def _build_pitch_level(self) -> None:
        windows = sorted(set(self.windows))
        raw_paths = [window.path(self.raw_folder) for window in windows]
        raw_paths += [
            table_path(self.raw_folder, name)
            for name in raw.index_paths_by_name(self.downloads)
        ]
        inputs = [
            path for path in raw_paths if files.contains_parquet(self.spark, path)
        ]

        def run_stage() -> None:
            dfs = raw.read_datasets(self.spark, inputs)
            for i, name in enumerate(map(raw.dataset_name, raw_paths[: len(windows)])):
                if name in dfs:
                    dfs[name] = dfs[name].filter(~in_date_ranges(windows[:i]))
            pitches = profiles.validate_and_union(self.spark, dfs)
            processed.write_pitch_level(
                enrich(pitches, self.limits), self.processed_folder
            )

        outputs = self._paths(processed.PITCH_LEVEL)
        self._stage("pitch-level", run_stage, inputs, outputs, self.limits)

    def _build_pitchers(self) -> None:
        def run_stage() -> None:
            profiles.write_pitcher_tables(self._appearances(), self.processed_folder)

        inputs = self._paths(processed.PITCH_LEVEL)
        self._stage(
            "pitchers",
            run_stage,
            inputs,
            self._paths(*processed.PITCHER_TABLES),
            self.events,
        )

    def _build_batters(self) -> None:
        def run_stage() -> None:
            players = raw.read_dataset(self.spark, self.players)
            profiles.write_batter_tables(
                self._appearances(), players, self.processed_folder
            )

        inputs = [*self._paths(processed.PITCH_LEVEL), self.players]
        self._stage(
            "batters",
            run_stage,
            inputs,
            self._paths(*processed.BATTER_TABLES),
            self.events,
        )

    def _appearances(self) -> DataFrame:
        pitches = load_table(self.spark, self.processed_folder, processed.PITCH_LEVEL)
        return plate_appearances(pitches, self.events, self.limits)

    def _paths(self, *names: str) -> list[str]:
        return [table_path(self.processed_folder, name) for name in names]

    def _stage(
        self,
        name: str,
        run_stage: Callable[[], None],
        inputs: Sequence[str],
        outputs: Sequence[str],
        settings: object = None,
    ) -> None:
        def get_fingerprints(paths: Sequence[str]) -> dict[str, list[int]]:
            return {path: files.fingerprint(self.spark, path) for path in paths}

        manifest_path = f"{self.processed_folder}/_stages/{name}.json"
        input_state = {"settings": repr(settings), "read": get_fingerprints(inputs)}
        if files.read_json(self.spark, manifest_path) == {
            **input_state,
            "wrote": get_fingerprints(outputs),
        }:
            log.info("stage %s is up to date", name)
            return
        run_stage()
        files.write_json(
            self.spark,
            manifest_path,
            {**input_state, "wrote": get_fingerprints(outputs)},
        )
        log.info("stage %s finished", name)
