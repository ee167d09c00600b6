"""Exit velocity and hard-contact models for balls in play."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundline.models.features import (
    BATTER_CONTACT_FEATURES,
    CONTACT_FEATURES,
    HARD_CONTACT,
    PITCH_MEASURES,
    PITCHER_CONTACT_FEATURES,
    History,
    contact_features,
    season_totals,
)
from moundline.models.training import TreeModel, gradient_boosting, split_latest_season
from moundline.operators.pitches import list_seasons
from moundline.sources.schemas import PITCH_KEY
from moundline.sources.scratch import ScratchTables, materialize_all

_EXIT_VELOCITY_TARGET = {"predicted_launch_speed": "launch_speed"}
_HARD_CONTACT_TARGET = {"p_hard_contact": HARD_CONTACT}

EXIT_VELOCITY_MODEL = TreeModel(
    CONTACT_FEATURES, _EXIT_VELOCITY_TARGET, gradient_boosting
)
HARD_CONTACT_MODEL = TreeModel(
    CONTACT_FEATURES, _HARD_CONTACT_TARGET, gradient_boosting
)
CONTACT_MODEL = TreeModel(
    CONTACT_FEATURES, _EXIT_VELOCITY_TARGET | _HARD_CONTACT_TARGET, gradient_boosting
)


def contact_predictions(
    model: TreeModel, features: DataFrame, model_dir: str
) -> DataFrame:
    """Train on prior seasons and return the saved model's latest-season predictions with labels."""
    scored = model.fit_and_score(split_latest_season(features), model_dir)
    return scored.select(
        *PITCH_KEY, "pitch_type", *model.labels.values(), *model.labels
    )


def pitch_choice_what_if(
    pitches: DataFrame, requests: DataFrame, model_dir: str
) -> DataFrame:
    """Train and save the contact model on all pitches, then rank pitch types for each request."""
    totals = materialize_all(*season_totals(pitches))
    features = contact_features(
        pitches, history=History(*totals, list_seasons(pitches))
    )
    with ScratchTables(pitches.sparkSession) as scratch:
        fitted_model = CONTACT_MODEL.fit(scratch.store(features), model_dir)
    return rank_pitch_choices(fitted_model, History(*totals), requests)


def rank_pitch_choices(
    fitted_model: PipelineModel | None, history: History, requests: DataFrame
) -> DataFrame:
    """For each request, rank the pitcher's arsenal by predicted exit velocity, lowest first.

    Each pitch is assumed to have the pitcher's average speed, spin, movement and location.
    """
    pitcher_exprs = [
        *PITCHER_CONTACT_FEATURES,
        *(f"{name}_mean AS {name}" for name in PITCH_MEASURES),
    ]
    profiles = history.by_pitch_type(pitcher_exprs, BATTER_CONTACT_FEATURES)
    candidates = (
        requests.withColumnRenamed("pitch_type", "requested_type")
        .join(profiles.pitching, "pitcher")
        .join(profiles.batting, ["batter", "pitch_type"], "left")
    )
    rank_window = Window.partitionBy("request_id").orderBy(
        "predicted_launch_speed", "pitch_type"
    )
    return CONTACT_MODEL.score(fitted_model, candidates).select(
        "request_id",
        "pitch_type",
        F.expr("pitch_type <=> requested_type AS is_requested"),
        *CONTACT_MODEL.labels,
        F.row_number().over(rank_window).alias("rank"),
    )
