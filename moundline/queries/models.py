"""Feature tables, predictions and model evaluation."""

from pyspark.sql import DataFrame, SparkSession

from moundline.models import (
    contact,
    explain,
    features,
    injury,
    metrics,
    next_pitch,
    outcomes,
)
from moundline.models.training import split_latest_season
from moundline.plans import evaluation
from moundline.plans.modelling import SCORING_MODELS, ModelStore
from moundline.plans.retraining import ModelRegistry
from moundline.queries.inputs import Inputs, write_and_reload
from moundline.sources.scratch import make_scratch_folder


def _load_at_bat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.at_bat_features(Inputs(spark, data_dir).pitches)


def _load_contact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.contact_features(Inputs(spark, data_dir).pitches)


def at_bat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the at-bat feature table: both players' prior profiles, game state and outcome."""
    return write_and_reload(_load_at_bat_features(spark, data_dir), "at_bat_features")


def contact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pitch features and both players' prior profiles for each measured ball in play."""
    return write_and_reload(_load_contact_features(spark, data_dir), "contact_features")


def validation_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each at-bat to a train, test or holdout split and a cross-validation fold."""
    return metrics.validation_splits(Inputs(spark, data_dir).pitches)


def at_bat_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hit, strikeout and walk probabilities for the latest season."""
    return outcomes.predict_outcome_probabilities(
        _load_at_bat_features(spark, data_dir), make_scratch_folder(spark)
    )


def multi_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict joint probabilities of all outcomes for the latest season."""
    return outcomes.predict_joint_outcome_probabilities(
        _load_at_bat_features(spark, data_dir), make_scratch_folder(spark)
    )


def blended_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend strikeout probabilities predicted from overall and pitch-type profiles."""
    return outcomes.predict_blended_strikeout_probabilities(
        Inputs(spark, data_dir).pitches
    )


def hierarchical_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict strikeout probabilities in two stages, via the at-bat's final pitch type."""
    return outcomes.predict_two_stage_strikeout_probabilities(
        Inputs(spark, data_dir).pitches
    )


def exit_velocity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict exit velocity for each ball in play in the latest season."""
    features_df = _load_contact_features(spark, data_dir)
    return contact.contact_predictions(
        contact.EXIT_VELOCITY_MODEL, features_df, make_scratch_folder(spark)
    )


def hard_contact_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hard-contact probability for each ball in play in the latest season."""
    features_df = _load_contact_features(spark, data_dir)
    return contact.contact_predictions(
        contact.HARD_CONTACT_MODEL, features_df, make_scratch_folder(spark)
    )


def pitch_choice_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict contact quality for every pitch type in each requested pitcher's arsenal."""
    data = Inputs(spark, data_dir)
    requests = data.table("matchup_requests")
    return contact.pitch_choice_what_if(
        data.pitches, requests, make_scratch_folder(spark)
    )


def next_pitch_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of each pitch in the latest season."""
    return next_pitch.next_pitch_predictions(
        Inputs(spark, data_dir).pitches, make_scratch_folder(spark)
    )


def injury_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pitcher's risk of a long absence after each day of the latest season."""
    return injury.injury_risk(
        Inputs(spark, data_dir).pitches, make_scratch_folder(spark)
    )


def injured_list_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pitcher's injured-list risk after each day of the latest season."""
    data = Inputs(spark, data_dir)
    return injury.injury_risk(
        data.pitches, make_scratch_folder(spark), data.table("injury_stints")
    )


def model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the at-bat and contact models, saving features, models and reports to one folder."""
    return ModelStore(spark, make_scratch_folder(spark)).train(
        Inputs(spark, data_dir).pitches
    )


def score_new_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the gradient-boosted models on the archive, save them and score the latest download."""
    data = Inputs(spark, data_dir)
    folder = make_scratch_folder(spark)
    model_store = ModelStore(spark, f"{folder}/models")
    model_store.train(data.pitches, SCORING_MODELS)
    return model_store.score_download(
        data.table("pitches_recent"), "pitches_recent", f"{folder}/scores"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest and gradient boosting classifiers on hits, strikeouts and walks."""
    return evaluation.classification_report(
        Inputs(spark, data_dir).pitches, make_scratch_folder(spark)
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exit-velocity model's error metrics with a constant baseline."""
    return evaluation.regression_report(
        Inputs(spark, data_dir).pitches, make_scratch_folder(spark)
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed hit, strikeout and walk rates."""
    return metrics.calibration_table(at_bat_outcome_model(spark, data_dir))


def season_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strikeout model's five-fold cross-validation ROC-AUC within each season."""
    return evaluation.cross_validate_by_season(_load_at_bat_features(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature importances for the hit, strikeout and walk models."""
    return evaluation.importance_report(
        _load_at_bat_features(spark, data_dir), make_scratch_folder(spark)
    )


def prediction_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature Shapley values for each predicted probability in the latest season."""
    model = outcomes.OUTCOME_MODEL
    train_df, test_df = split_latest_season(_load_at_bat_features(spark, data_dir))
    return explain.explain_predictions(model, model.fit(train_df), test_df)


def model_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and save a strikeout model for each season, and evaluate it on that season."""
    return ModelRegistry(spark, make_scratch_folder(spark)).retrain(
        _load_at_bat_features(spark, data_dir)
    )
