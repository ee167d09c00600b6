"""Train one strikeout model per season and evaluate each on the season after its training data."""

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from moundline.models.outcomes import STRIKEOUT_MODEL
from moundline.models.training import model_path
from moundline.session import map_concurrently
from moundline.sources import files
from moundline.sources.schemas import create_small_dataframe
from moundline.sources.scratch import materialize

log = logging.getLogger(__name__)

_REPORT_COLUMNS = {
    "season": "int",
    "version": "int",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "test_positives": "bigint",
    "baseline_brier": "double",
    "brier": "double",
    "is_current": "boolean",
}


class ModelRegistry:
    """Stores model versions in ``folder``, each with a model card of training seasons and metrics.

    The card is written last, so a version without one is incomplete. ``current.json`` identifies
    the latest version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def current(self) -> PipelineModel:
        """Load the latest model, for use with ``STRIKEOUT_MODEL.score``."""
        card = files.read_json(self._spark, f"{self._folder}/current.json")
        if card is None:
            raise FileNotFoundError(f"no model has been trained in {self._folder}")
        return PipelineModel.load(model_path(self._path(card["season"])))

    def retrain(self, features: DataFrame) -> DataFrame:
        """Train any missing or stale versions and return a report of all versions."""
        df = materialize(features, partition_by=["season"])
        counts = df.groupBy("season").agg(
            F.count("*").alias("rows"), F.count_if("is_strikeout").alias("strikeouts")
        )
        seasons = sorted(counts.collect())
        cards = map_concurrently(
            self._spark,
            lambda version: self._ensure_version(
                df, seasons[:version], seasons[version]
            ),
            range(1, len(seasons)),
        )
        if cards:
            files.write_json(self._spark, f"{self._folder}/current.json", cards[-1])
        flagged_cards = [card | {"is_current": card is cards[-1]} for card in cards]
        report_rows = [
            [card[name] for name in _REPORT_COLUMNS] for card in flagged_cards
        ]
        return create_small_dataframe(self._spark, report_rows, _REPORT_COLUMNS)

    def _path(self, season: int) -> str:
        return f"{self._folder}/for_{season}"

    def _ensure_version(
        self, df: DataFrame, train_seasons: Sequence[Row], test_season: Row
    ) -> dict:
        """Return the version's model card, training and evaluating the model as needed.

        If only the test season's counts have changed, the model is re-evaluated but not retrained.
        """
        train_metadata = {
            "version": len(train_seasons),
            "first_season": train_seasons[0].season,
            "last_season": train_seasons[-1].season,
            "train_rows": sum(counts.rows for counts in train_seasons),
            "train_positives": sum(counts.strikeouts for counts in train_seasons),
        }
        test_metadata = {
            "season": test_season.season,
            "test_rows": test_season.rows,
            "test_positives": test_season.strikeouts,
        }
        path = self._path(test_season.season)
        card = files.read_json(self._spark, f"{path}/card.json") or {}
        if (train_metadata | test_metadata).items() <= card.items():
            return card
        if train_metadata.items() <= card.items():
            fitted = PipelineModel.load(model_path(path))
        else:
            log.info("training the model for season %d", test_season.season)
            fitted = STRIKEOUT_MODEL.fit(
                df.filter(f"season < {test_season.season}"), path
            )

        label = F.col("is_strikeout").cast("double")
        base_rate = train_metadata["train_positives"] / train_metadata["train_rows"]
        scores = STRIKEOUT_MODEL.score(
            fitted, df.filter(f"season = {test_season.season}")
        ).agg(
            F.avg((label - base_rate) ** 2).alias("baseline_brier"),
            F.avg((label - F.col("p_strikeout")) ** 2).alias("brier"),
        )
        card = train_metadata | test_metadata | scores.first().asDict()
        files.write_json(self._spark, f"{path}/card.json", card)
        return card
