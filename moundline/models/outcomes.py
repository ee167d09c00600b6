"""At-bat outcome models, each trained on earlier seasons and used to score the latest season."""

import math
from dataclasses import replace
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundline.models.features import (
    AT_BAT_FEATURES,
    OUTCOME_LABELS,
    OUTCOMES,
    PITCH_TYPE_FEATURES,
    History,
    at_bat_features,
)
from moundline.models.training import (
    FEATURES_COLUMN,
    TreeModel,
    fit_pipeline,
    gradient_boosting,
    save_and_reload,
    split_latest_season,
    build_vectorizer_stages,
)
from moundline.operators.matchups import Lookups
from moundline.session import map_concurrently, run_concurrently
from moundline.sources.schemas import PITCH_KEY

OUTCOME_MODEL = TreeModel(
    AT_BAT_FEATURES, {f"p_{name}": f"is_{name}" for name in OUTCOMES}
)
BOOSTED_OUTCOME_MODEL = replace(
    OUTCOME_MODEL, learner=replace(gradient_boosting, depth=2, step=0.2)
)
STRIKEOUT_MODEL = TreeModel(AT_BAT_FEATURES, {"p_strikeout": "is_strikeout"})
BLEND_BASE_MODELS = (
    TreeModel(AT_BAT_FEATURES, {"p_overall": "is_strikeout"}),
    TreeModel(PITCH_TYPE_FEATURES, {"p_by_pitch_type": "is_strikeout"}),
)
STRIKEOUT_GIVEN_TYPE_MODEL = TreeModel(
    (*AT_BAT_FEATURES, *PITCH_TYPE_FEATURES), {"p_strikeout_given_type": "is_strikeout"}
)

OUTCOME_CLASSES = (*OUTCOMES, "other")
RIDGE_PENALTY = 0.01
# Weight, in at-bats, of the league-wide prior used to smooth each pitcher's pitch mix.
LEAGUE_PRIOR_AT_BATS = 5
# Each at-bat is scored once per pitch type, so a whole input file is too large for one task.
AT_BATS_PER_TASK = 20_000


def predict_outcome_probabilities(features: DataFrame, model_dir: str) -> DataFrame:
    """Predict hit, strikeout and walk probabilities, saving one random forest per outcome."""
    scored = OUTCOME_MODEL.fit_and_score(split_latest_season(features), model_dir)
    return scored.select(*PITCH_KEY, *OUTCOME_LABELS, *OUTCOME_MODEL.labels)


def _class_index() -> Column:
    cases = " ".join(
        f"WHEN {label} THEN {index}D" for index, label in enumerate(OUTCOME_LABELS)
    )
    # Declare every class so that those absent from the training data still get a probability.
    metadata = {"ml_attr": {"type": "nominal", "vals": list(OUTCOME_CLASSES)}}
    return F.expr(f"CASE {cases} ELSE {len(OUTCOMES)}D END").alias(
        "label", metadata=metadata
    )


def _standardized_feature_exprs(train_df: DataFrame) -> list[str]:
    """Build a z-score SQL expression for each feature, imputing 0 for missing values.

    Z-scores are clipped to [-2, 2] because profiles based on few at-bats can have extreme values.
    """
    values = F.array(*(F.col(name).cast("double") for name in AT_BAT_FEATURES))
    moments = (
        train_df.select(F.posexplode(values))
        .groupBy("pos")
        .agg(F.avg("col"), F.when(F.min("col") < F.max("col"), F.stddev_pop("col")))
    )
    return [
        (
            f"greatest(-2D, least(2D, coalesce((double({name}) - ({mean:e})) / {stddev:e}, 0D)))"
            if stddev
            else "0D"
        )
        for name, (_, mean, stddev) in zip(AT_BAT_FEATURES, sorted(moments.collect()))
    ]


def predict_joint_outcome_probabilities(
    features: DataFrame, model_dir: str
) -> DataFrame:
    """Predict four outcome probabilities that sum to 1 using multinomial logistic regression."""
    train_df, holdout_df = split_latest_season(features)
    if row_count := train_df.count():
        regression = LogisticRegression(
            featuresCol=FEATURES_COLUMN,
            family="multinomial",
            regParam=RIDGE_PENALTY,
            tol=1e-4,
        )
        labelled = train_df.select("*", _class_index())
        feature_stages = build_vectorizer_stages(_standardized_feature_exprs(train_df))
        fitted_model = fit_pipeline(
            labelled, row_count, PITCH_KEY, feature_stages, [regression]
        )
        saved_model = save_and_reload(fitted_model, model_dir)
        scored = saved_model.transform(holdout_df).withColumn(
            "chances", vector_to_array("probability")
        )
    else:
        scored = holdout_df.withColumn(
            "chances", F.lit(None).cast("array<double>")
        ).limit(0)
    return scored.select(
        *PITCH_KEY,
        F.lit(list(OUTCOME_CLASSES))[_class_index().cast("int")].alias("outcome"),
        *(
            F.col("chances")[index].alias(f"p_{name}")
            for index, name in enumerate(OUTCOME_CLASSES)
        ),
    )


def _with_final_pitch(pitches: DataFrame) -> tuple[DataFrame, Lookups]:
    """Return at-bat features with the final pitch type, and player tendencies by pitch type."""
    history = History.of(pitches)
    build_features = partial(at_bat_features, pitches, ["pitch_type"], history)
    return tuple(
        run_concurrently(
            pitches.sparkSession, build_features, history.strikeout_tendencies
        )
    )


def predict_blended_strikeout_probabilities(pitches: DataFrame) -> DataFrame:
    """Average the strikeout predictions of the overall-profile and final-pitch-type models."""
    features, tendencies = _with_final_pitch(pitches)
    train_df, scored = split_latest_season(tendencies.attach(features))
    fitted_models = map_concurrently(
        pitches.sparkSession, lambda model: model.fit(train_df), BLEND_BASE_MODELS
    )
    for model, fitted_model in zip(BLEND_BASE_MODELS, fitted_models):
        scored = model.score(fitted_model, scored)
    blend_expr = "(p_overall + p_by_pitch_type) / 2 AS p_blend"
    return scored.selectExpr(
        *PITCH_KEY, "is_strikeout", "p_overall", "p_by_pitch_type", blend_expr
    )


def predict_two_stage_strikeout_probabilities(pitches: DataFrame) -> DataFrame:
    """Predict the probability of each final pitch type, and of a strikeout given that type.

    The first stage is a Dirichlet-multinomial model: the pitcher's earlier at-bat-ending pitches
    with the training seasons' mix as the prior. The second stage is a random forest.
    """
    features, tendencies = _with_final_pitch(pitches)
    train_df, holdout_df = split_latest_season(
        features.filter("pitch_type IS NOT NULL")
    )
    fitted_model = STRIKEOUT_GIVEN_TYPE_MODEL.fit(tendencies.attach(train_df))

    league_mix = train_df.groupBy("pitch_type").agg(
        F.count("*").alias("league_at_bats")
    )
    num_partitions = max(math.ceil(holdout_df.count() / AT_BATS_PER_TASK), 1)
    candidates = (
        holdout_df.repartition(num_partitions, *PITCH_KEY)
        .withColumnRenamed("pitch_type", "actual_type")
        .withColumn(
            "league",
            league_mix.agg(F.collect_list(F.struct(*league_mix.columns))).scalar(),
        )
        .select("*", F.inline("league"))
        .drop("league")
    )
    at_bat_window = Window.partitionBy(*PITCH_KEY)
    prior = (
        LEAGUE_PRIOR_AT_BATS
        * F.col("league_at_bats")
        / F.sum("league_at_bats").over(at_bat_window)
    )
    return (
        STRIKEOUT_GIVEN_TYPE_MODEL.score(fitted_model, tendencies.attach(candidates))
        .withColumn("weight", F.coalesce("pitch_sample", F.lit(0)) + prior)
        .withColumn("p_type", F.col("weight") / F.sum("weight").over(at_bat_window))
        .withColumn(
            "p_strikeout",
            F.sum(F.expr("p_type * p_strikeout_given_type")).over(at_bat_window),
        )
        .selectExpr(
            *PITCH_KEY,
            "pitch_type AS candidate_type",
            "pitch_type = actual_type AS is_actual_type",
            "is_strikeout",
            "p_type",
            "p_strikeout_given_type",
            "least(p_strikeout, 1D) AS p_strikeout",
        )
    )
