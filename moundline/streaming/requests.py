"""Streaming jobs that serve matchup requests from precomputed profiles and models.

Requests are processed independently, so the queries are stateless and never drop late data.
Spark's file sink tracks the files of each batch, so each response is written exactly once.
"""

from abc import ABC, abstractmethod

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moundline.functions.flags import base_state
from moundline.functions.scores import interaction_features
from moundline.models.features import History, at_bat_features, primary_handedness
from moundline.models.outcomes import OUTCOME_MODEL
from moundline.models.training import model_path
from moundline.operators.matchups import (
    Lookups,
    build_request_features,
    build_feature_lookups,
)
from moundline.session import run_concurrently
from moundline.sources import files
from moundline.sources.schemas import REQUEST_COLUMNS, create_empty_dataframe
from moundline.sources.scratch import materialize
from moundline.sources.tables import load_table, write_tables
from moundline.streaming import runner


class RequestJob(ABC):
    """Base class for jobs that append one response per request to a table in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._answers = f"{folder}/answers"

    @abstractmethod
    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one row per request for a batch or streaming DataFrame."""

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if there is one."""
        writer = (
            self.answer(requests)
            .writeStream.format("parquet")
            .option("path", self._answers)
        )
        return runner.start(writer, self.folder, interval)

    def read(self) -> DataFrame:
        """Return all responses written so far."""
        if files.exists(self.spark, self._answers) and files.list_names(
            self.spark, self._answers
        ):
            return self.spark.read.parquet(self._answers)
        return self.answer(create_empty_dataframe(self.spark, REQUEST_COLUMNS))

    def _store(self, name: str, lookups: Lookups) -> None:
        tables = {
            f"pitcher_{name}": lookups.pitching,
            f"batter_{name}": lookups.batting,
        }
        write_tables(tables, self.folder)

    def _load(self, name: str) -> Lookups:
        roles = ("pitcher", "batter")
        return Lookups(
            *(load_table(self.spark, self.folder, f"{role}_{name}") for role in roles)
        )


class MatchupFeatures(RequestJob):
    """Build pitcher, batter, interaction and base-state features for each request."""

    def prepare(self, pitcher_summary: DataFrame, batter_summary: DataFrame) -> None:
        """Write the feature lookup tables that the stream joins against."""
        self._store("traits", build_feature_lookups(pitcher_summary, batter_summary))

    def answer(self, requests: DataFrame) -> DataFrame:
        return build_request_features(requests, self._load("traits"))


class OutcomeScoring(RequestJob):
    """Predict hit, strikeout and walk probabilities per request, including for unknown players."""

    def prepare(self, pitches: DataFrame) -> None:
        """Train on all seasons and save the models along with profiles built from all pitches."""
        fitted, *_ = run_concurrently(
            self.spark,
            lambda: OUTCOME_MODEL.fit(
                materialize(at_bat_features(pitches)), self.folder
            ),
            lambda: self._store(
                "profiles", History.of(pitches, per_season=False).overall()
            ),
            lambda: self._store("hands", primary_handedness(pitches)),
        )
        files.write_json(
            self.spark, f"{self.folder}/prepared.json", {"trained": bool(fitted)}
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        metadata = files.read_json(self.spark, f"{self.folder}/prepared.json")
        if metadata is None:
            raise FileNotFoundError(
                f"the models and profiles in {self.folder} are not prepared"
            )
        enriched_df = self._load("hands").attach(
            self._load("profiles").attach(requests)
        )
        same_hand = F.expr("throws_left = if(throws_left, left_vs_left, left_vs_right)")
        features_df = enriched_df.withColumns(
            interaction_features() | base_state() | {"same_hand": same_hand}
        )
        if metadata["trained"]:
            scored_df = OUTCOME_MODEL.score(
                PipelineModel.load(model_path(self.folder)), features_df
            )
        else:
            scored_df = OUTCOME_MODEL.unscored(features_df)
        return scored_df.selectExpr(
            "request_id",
            "pitcher",
            "batter",
            "total_pitches IS NOT NULL AS known_pitcher",
            "total_pitches_seen IS NOT NULL AS known_batter",
            *OUTCOME_MODEL.labels,
        )
