"""Jobs that train models, score held-out data and report evaluation metrics."""

from collections import Counter, defaultdict
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundline.models import explain, metrics
from moundline.models.contact import EXIT_VELOCITY_MODEL
from moundline.models.features import at_bat_features, contact_features
from moundline.models.outcomes import (
    BOOSTED_OUTCOME_MODEL,
    OUTCOME_MODEL,
    STRIKEOUT_MODEL,
)
from moundline.models.training import split_latest_season
from moundline.operators.relational import union_all
from moundline.session import map_concurrently
from moundline.sources.schemas import PITCH_KEY, create_small_dataframe
from moundline.sources.scratch import materialize
from moundline.sources.tables import write_table

CANDIDATE_MODELS = {
    "random_forest": OUTCOME_MODEL,
    "gradient_boosting": BOOSTED_OUTCOME_MODEL,
}

_FOLD_COLUMNS = {
    "season": "int",
    "fold": "int",
    "season_rows": "bigint",
    "season_positives": "bigint",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "test_positives": "bigint",
    "roc_auc": "double",
}


def classification_report(pitches: DataFrame, folder: str) -> DataFrame:
    """Evaluate both ensemble models on each outcome, in the test period and the hold-out month.

    Also writes the random forests' ``feature_importance`` table to avoid refitting them.
    """
    split = split_latest_season(at_bat_features(pitches, also=["game_date"]))

    def fit_and_score(name: str) -> DataFrame:
        model = CANDIDATE_MODELS[name]
        fitted = model.fit(split.training)
        if model is OUTCOME_MODEL:
            _write_feature_importance(pitches.sparkSession, fitted, folder)
        scored = metrics.with_split(model.score(fitted, split.latest), split.latest)
        return metrics.unpivot_targets(
            scored, *PITCH_KEY, f"'{name}' AS model", "split"
        )

    scored = union_all(
        map_concurrently(pitches.sparkSession, fit_and_score, CANDIDATE_MODELS)
    )
    scored = write_table(scored, folder, "scored_at_bats")
    report = metrics.classification_metrics(scored, ["model", "target", "split"])
    return write_table(report, folder, "classification_metrics")


def regression_report(pitches: DataFrame, folder: str) -> DataFrame:
    """Evaluate the exit-velocity model against a baseline that predicts the training mean."""
    split = split_latest_season(contact_features(pitches, also=["game_date"]))
    ((prediction, label),) = EXIT_VELOCITY_MODEL.labels.items()
    scored = metrics.with_split(EXIT_VELOCITY_MODEL.fit_and_score(split), split.latest)
    scored = write_table(
        scored.select(*PITCH_KEY, "split", label, prediction), folder, "scored_balls"
    )
    baseline = split.training.agg(F.avg(label)).first()[0]
    report = metrics.regression_metrics(scored, ["split"], label, prediction, baseline)
    return write_table(report, folder, "regression_metrics")


def importance_report(features: DataFrame, folder: str) -> DataFrame:
    """Rank the features of the hit, strikeout and walk models by importance."""
    fitted = OUTCOME_MODEL.fit(split_latest_season(features).training)
    return _write_feature_importance(features.sparkSession, fitted, folder)


def _write_feature_importance(
    spark: SparkSession, fitted: PipelineModel | None, folder: str
) -> DataFrame:
    importances = explain.feature_importance(spark, OUTCOME_MODEL, fitted)
    return write_table(importances, folder, "feature_importance")


def _held_out_auc(season_df: DataFrame, fold: int) -> float:
    is_held_out = F.col("fold") == fold
    fitted = STRIKEOUT_MODEL.fit(season_df.filter(~is_held_out))
    scored = STRIKEOUT_MODEL.score(fitted, season_df.filter(is_held_out))
    labelled = scored.selectExpr(
        "fold", "is_strikeout AS label", "p_strikeout AS probability"
    )
    return metrics.classification_metrics(labelled, ["fold"]).first().roc_auc


def cross_validate_by_season(features: DataFrame) -> DataFrame:
    """Cross-validate the strikeout model within each season and return the ROC-AUC per fold.

    The ROC-AUC is null when the fold or its training set contains only one class.
    """
    spark = features.sparkSession
    df = materialize(
        features.withColumn("fold", metrics.fold()), partition_by=["season", "fold"]
    )
    counts = df.groupBy("season", "fold").agg(F.count("*"), F.count_if("is_strikeout"))
    sizes = defaultdict(Counter)
    positives = defaultdict(Counter)
    for season, fold, size, strikeouts in counts.collect():
        sizes[season][fold], positives[season][fold] = size, strikeouts

    def evaluate_fold(fold_key: tuple[int, int]) -> tuple:
        season, fold = fold_key
        season_rows = sizes[season].total()
        season_positives = positives[season].total()
        test_rows = sizes[season][fold]
        test_positives = positives[season][fold]
        train_rows = season_rows - test_rows
        train_positives = season_positives - test_positives
        has_both_classes = (
            0 < test_positives < test_rows and 0 < train_positives < train_rows
        )
        auc = (
            _held_out_auc(df.filter(F.col("season") == season), fold)
            if has_both_classes
            else None
        )
        return (
            *fold_key,
            season_rows,
            season_positives,
            train_rows,
            test_rows,
            test_positives,
            auc,
        )

    fold_keys = product(sorted(sizes), range(1, metrics.FOLDS + 1))
    return create_small_dataframe(
        spark, map_concurrently(spark, evaluate_fold, fold_keys), _FOLD_COLUMNS
    )
