"""Persist feature tables, profiles and models so later sessions can score without retraining."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundline.models import explain, metrics
from moundline.models.contact import CONTACT_MODEL, rank_pitch_choices
from moundline.models.features import (
    History,
    at_bat_features,
    contact_features,
    season_totals,
)
from moundline.models.outcomes import BOOSTED_OUTCOME_MODEL, OUTCOME_MODEL
from moundline.models.training import TreeModel, hold_out_latest_season, model_path
from moundline.operators.pitches import list_seasons, with_game_day
from moundline.operators.relational import union_all
from moundline.session import map_concurrently
from moundline.sources import files
from moundline.sources.schemas import CORE_COLUMNS, PITCH_KEY, check_columns
from moundline.sources.tables import (
    load_table,
    write_partitioned,
    write_table,
    write_tables,
)

FEATURE_TABLES = {
    "at_bat_features": at_bat_features,
    "contact_features": contact_features,
}
PROFILE_TABLES = ("pitcher_season_totals", "batter_season_totals")
EXIT_VELOCITY = "exit_velocity"


class ModelSpec(NamedTuple):
    """An ensemble type and the feature table used to train it for each target."""

    features: str
    kind: str
    trees: TreeModel

    def targets(self) -> dict[str, str]:
        """Map each output column to its target name."""
        return {
            output: (
                output.removeprefix("p_") if output.startswith("p_") else EXIT_VELOCITY
            )
            for output in self.trees.labels
        }

    def predictions(self, fitted: PipelineModel | None, df: DataFrame) -> DataFrame:
        """Return the ``actual`` label and ``prediction``, one row per pitch key and target."""
        stack_args = [
            f"'{target}', double({self.trees.labels[output]}), {output}"
            for output, target in self.targets().items()
        ]
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (target, actual, prediction)"
        key_exprs = [f"bigint({key}) AS {key}" for key in PITCH_KEY]
        scored = self.trees.score(fitted, df).selectExpr(
            *key_exprs, "season", stack_expr
        )
        return scored.select(*PITCH_KEY, "target", "season", "actual", "prediction")


MODELS = {
    "at_bat_random_forest": ModelSpec(
        "at_bat_features", "random_forest", OUTCOME_MODEL
    ),
    "at_bat_boosting": ModelSpec(
        "at_bat_features", "gradient_boosting", BOOSTED_OUTCOME_MODEL
    ),
    "contact_boosting": ModelSpec(
        "contact_features", "gradient_boosting", CONTACT_MODEL
    ),
}
SCORING_MODELS = ("at_bat_boosting", "contact_boosting")


class MissingModelError(FileNotFoundError):
    """Raised when a model was never saved or its retraining did not complete."""


class ModelStore:
    """Stores all artifacts needed for scoring in ``folder``.

    Profiles are stored as per-season totals so they can be derived as of any season.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._manifest = f"{folder}/models.json"

    def train(
        self, pitches: DataFrame, models: Sequence[str] = tuple(MODELS)
    ) -> DataFrame:
        """Overwrite the tables, models and reports, and return metrics for the latest season.

        Models are trained on the earlier seasons. No model is produced for a feature table that
        has no training rows.
        """
        files.write_json(self._spark, self._manifest, {})
        totals = write_tables(
            dict(zip(PROFILE_TABLES, season_totals(pitches))), self._folder
        )
        history = History(*totals.values(), list_seasons(pitches))

        def write_features(name: str) -> DataFrame:
            features = FEATURE_TABLES[name](pitches, history=history)
            # Repartitioning by season would leave only one file, and one scoring task, per season.
            return write_partitioned(features, self._folder, name, "season")

        tables = dict(
            zip(
                FEATURE_TABLES,
                map_concurrently(self._spark, write_features, FEATURE_TABLES),
            )
        )
        results = map_concurrently(
            self._spark, lambda name: self._train(name, tables), models
        )
        trained_flags, model_metrics, importance = zip(*results)
        reports = {
            "metrics": union_all(model_metrics),
            "feature_importance": union_all(importance),
        }
        saved_reports = write_tables(reports, self._folder)
        files.write_json(self._spark, self._manifest, dict(zip(models, trained_flags)))
        return saved_reports["metrics"]

    def score_download(
        self, download: DataFrame, name: str, output_folder: str
    ) -> DataFrame:
        """Score a download and overwrite the table ``name`` with the predictions."""
        download = check_columns(with_game_day(download), CORE_COLUMNS, name)
        fitted = {model_name: self._load(model_name) for model_name in SCORING_MODELS}
        history = History(*self._totals(), list_seasons(download))

        def score(model_name: str) -> DataFrame:
            features = FEATURE_TABLES[MODELS[model_name].features](
                download, history=history
            )
            return MODELS[model_name].predictions(fitted[model_name], features)

        scored = union_all(map_concurrently(self._spark, score, SCORING_MODELS))
        return write_table(scored, output_folder, name)

    def what_if(self, requests: DataFrame) -> DataFrame:
        """Predict contact quality for every pitch that each request's pitcher could throw."""
        fitted = self._load("contact_boosting")
        return rank_pitch_choices(fitted, History(*self._totals()), requests)

    def _train(
        self, name: str, tables: dict[str, DataFrame]
    ) -> tuple[bool, DataFrame, DataFrame]:
        spec = MODELS[name]
        train_df, test_df = hold_out_latest_season(tables[spec.features])
        fitted = spec.trees.fit(train_df, f"{self._folder}/{name}")
        scored = write_table(
            spec.predictions(fitted, test_df), f"{self._folder}/{name}", "scores"
        )
        importance = explain.feature_importance(self._spark, spec.trees, fitted)
        target_importance = importance.replace(spec.targets(), subset="target")
        kind = F.lit(spec.kind).alias("model")
        return (
            fitted is not None,
            _evaluate_against_baseline(spec, train_df, scored),
            target_importance.select(kind, "*"),
        )

    def _totals(self) -> list[DataFrame]:
        return [load_table(self._spark, self._folder, name) for name in PROFILE_TABLES]

    def _load(self, name: str) -> PipelineModel | None:
        is_trained = (files.read_json(self._spark, self._manifest) or {}).get(name)
        path = model_path(f"{self._folder}/{name}")
        if is_trained is None or is_trained and not files.exists(self._spark, path):
            raise MissingModelError(f"model {name} is missing or unfinished at {path}")
        return PipelineModel.load(path) if is_trained else None


def _evaluate_against_baseline(
    spec: ModelSpec, train_df: DataFrame, scored: DataFrame
) -> DataFrame:
    """Compute per-target metrics for the model and a baseline that predicts the training mean."""
    labels = {
        target: spec.trees.labels[output] for output, target in spec.targets().items()
    }
    mean_exprs = (F.avg(F.col(label).cast("double")) for label in labels.values())
    train_rows, *train_means = train_df.agg(F.count("*"), *mean_exprs).first()
    baseline = F.map_from_arrays(F.lit(list(labels)), F.lit(train_means))[
        F.col("target")
    ]
    error_metrics = scored.groupBy("target").agg(
        F.lit(spec.kind).alias("model"),
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.count("*").alias("scored_rows"),
        F.avg("actual").alias("observed_mean"),
        F.avg("prediction").alias("predicted_mean"),
        F.sqrt(F.avg((F.col("actual") - baseline) ** 2)).alias("baseline_rmse"),
        F.sqrt(F.avg((F.col("actual") - F.col("prediction")) ** 2)).alias("rmse"),
    )
    probabilities = scored.filter(F.col("target") != EXIT_VELOCITY).selectExpr(
        "target", "actual = 1 AS label", "prediction AS probability"
    )
    roc_auc = metrics.classification_metrics(probabilities, ["target"]).select(
        "target", "roc_auc"
    )
    return error_metrics.join(roc_auc, "target", "left")
