"""Tests for holdout accuracy and data leakage, using a synthetic league with known effects."""

import math
import shutil
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from moundline.cli import main
from moundline.models import contact, injury, metrics, next_pitch, outcomes
from moundline.models.features import AT_BAT_FEATURES, at_bat_features, contact_features
from moundline.models.training import TreeModel
from moundline.plans import evaluation
from moundline.plans.modelling import SCORING_MODELS, MissingModelError, ModelStore
from moundline.plans.retraining import ModelRegistry
from moundline.sources.schemas import PITCH_KEY, REQUEST_COLUMNS, create_small_dataframe
from moundline.sources.scratch import materialize
from moundline.sources.tables import load_table
from moundline.streaming.requests import OutcomeScoring
from moundline.streaming.runner import read_stream
from tests.support import (
    SLIDER,
    assert_same_rows,
    data_files,
    pitches,
    make_requests,
    roc_auc,
    collect_sorted_rows,
)

AT_BATS_PER_SEASON = 3000
EDGE_CASE_AT_BATS = (
    {"pitcher": 777, "batter": 888, "inning": None, "stand": None},
    {
        "pitch_type": "EP",
        "description": "hit_into_play",
        "launch_speed": 60.0,
        "plate_x": math.nan,
    },
)
SCORED_AT_BATS = AT_BATS_PER_SEASON + len(EDGE_CASE_AT_BATS)


def make_synthetic_at_bat(rng, season, index):
    """Yield the two pitches of a synthetic at-bat.

    Higher velocity and sliders raise the strikeout probability. Batters with odd IDs walk more
    and hit harder. The first pitch type is random, and the second is usually the other type.
    """
    pitcher, batter = map(int, rng.integers(0, 12, 2))
    first_is_slider = rng.random() < (0.3 if pitcher % 2 else 0.7)
    second_is_slider = first_is_slider != (rng.random() < 0.9)
    p_strikeout = 0.05 + 0.03 * pitcher + 0.2 * second_is_slider
    p_walk = 0.03 + 0.17 * (batter % 2)
    p_hit = (1 - p_strikeout - p_walk) * (0.1 + 0.06 * batter)
    probs = [p_strikeout, p_walk, p_hit, 1 - p_strikeout - p_walk - p_hit]
    event = str(rng.choice(["strikeout", "walk", "single", "field_out"], p=probs))
    plate_x = round(rng.normal(0, 0.6), 2)
    base_row = {
        "game_pk": season * 1000 + index // 50,
        "at_bat_number": index,
        "game_date": date(season, 4 + index // 500, 1),
        "pitcher": pitcher,
        "batter": batter,
        "release_speed": 88.0 + pitcher,
        "inning": int(rng.integers(1, 10)),
    }
    result = {
        "events": event,
        "woba_value": {"walk": 0.7, "single": 0.9}.get(event, 0.0),
    }
    if event in ("single", "field_out"):
        speed = round(rng.normal(90 + 10 * (batter % 2) - 8 * abs(plate_x), 4), 1)
        result |= {
            "description": "hit_into_play",
            "launch_speed": speed,
            "launch_angle": 20.0,
        }
    else:
        result["description"] = "ball" if event == "walk" else "swinging_strike"
    yield base_row | {"events": None} | (SLIDER if first_is_slider else {})
    yield base_row | result | {"pitch_number": 2, "plate_x": plate_x} | (
        SLIDER if second_is_slider else {}
    )


@pytest.fixture(scope="module")
def league(spark):
    rng = np.random.default_rng(6)
    rows = [
        pitch
        for season in (2021, 2022, 2023, 2024)
        for index in range(AT_BATS_PER_SEASON)
        for pitch in make_synthetic_at_bat(rng, season, index)
    ]
    return materialize(pitches(spark, *rows, *rows[-200:], *EDGE_CASE_AT_BATS))


@pytest.fixture(scope="module")
def features(league):
    return materialize(at_bat_features(league))


@pytest.fixture(scope="module")
def scored(features, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("outcomes") / "model")
    return materialize(outcomes.predict_outcome_probabilities(features, path))


@pytest.fixture
def model_folder(tmp_path):
    return str(tmp_path / "model")


def collect_complete_rows(df) -> pd.DataFrame:
    rows = df.toArrow().to_pandas()
    assert len(rows) and not rows.isna().any().any()
    return rows


def test_features_use_only_prior_seasons(spark):
    speeds = {2020: 90.0, 2022: 94.0, 2023: 70.0}
    df = pitches(
        spark,
        *(
            {"game_date": date(year, 6, 1), "release_speed": s}
            for year, s in speeds.items()
        ),
    )
    actual = collect_sorted_rows(
        at_bat_features(df.union(df)), "season", "total_pitches", "avg_velocity"
    )
    assert actual == [(2020, None, None), (2022, 2, 90.0), (2023, 4, 92.0)]


def test_outcome_forests_meet_auc_and_calibration_thresholds_on_holdout(scored):
    rows = collect_complete_rows(scored)
    assert len(rows) == SCORED_AT_BATS
    for outcome in ("hit", "strikeout", "walk"):
        label = rows[f"is_{outcome}"]
        probability = rows[f"p_{outcome}"]
        assert roc_auc(label, probability) > 0.6
        assert probability.between(0, 1).all()
        assert probability.mean() == pytest.approx(label.mean(), abs=0.03)


def test_holdout_labels_and_partitioning_do_not_affect_probabilities(
    league, scored, model_folder
):
    is_holdout = F.year("game_date") == 2024
    relabeled_df = league.repartition(5).withColumns(
        {
            "events": F.when(is_holdout & F.isnotnull("events"), "walk").otherwise(
                F.col("events")
            ),
            "woba_value": F.when(is_holdout, 2.0).otherwise(F.col("woba_value")),
        }
    )
    rescored_df = outcomes.predict_outcome_probabilities(
        at_bat_features(relabeled_df), model_folder
    )
    columns = *PITCH_KEY, *outcomes.OUTCOME_MODEL.labels
    assert collect_sorted_rows(rescored_df, *columns) == collect_sorted_rows(
        scored, *columns
    )


def test_holdout_launch_speeds_do_not_leak_into_contact_predictions(league, tmp_path):
    is_holdout = F.year("game_date") == 2024
    perturbed_df = league.withColumn(
        "launch_speed", F.col("launch_speed") - 20 * is_holdout.cast("int")
    )
    model = contact.CONTACT_MODEL
    before, after = (
        contact.contact_predictions(model, contact_features(df), f"{tmp_path}/{i}")
        for i, df in enumerate([league, perturbed_df.repartition(3)])
    )
    columns = *PITCH_KEY, *model.labels
    assert_same_rows(after.select(*columns), before.select(*columns))


def test_pitch_type_does_not_leak_into_its_own_prediction(league, tmp_path):
    is_last_pitch = F.expr("year(game_date) = 2024 AND pitch_number = 2")
    relabeled_df = league.withColumn(
        "pitch_type", F.when(is_last_pitch, "KN").otherwise(league.pitch_type)
    )
    before, after = (
        next_pitch.next_pitch_predictions(df, f"{tmp_path}/{i}").drop("pitch_type")
        for i, df in enumerate([league, relabeled_df])
    )
    assert_same_rows(after, before)


def test_predictions_are_empty_without_prior_seasons(features, league, tmp_path):
    first_season_features = features.where("season = 2021")
    assert outcomes.predict_outcome_probabilities(
        first_season_features, f"{tmp_path}/a"
    ).isEmpty()
    assert outcomes.predict_joint_outcome_probabilities(
        first_season_features, f"{tmp_path}/b"
    ).isEmpty()
    first_season_pitches = league.where("year(game_date) = 2021")
    assert next_pitch.next_pitch_predictions(
        first_season_pitches, f"{tmp_path}/c"
    ).isEmpty()


def test_joint_probabilities_sum_to_one_and_outperform_class_priors(
    features, model_folder
):
    rows = collect_complete_rows(
        outcomes.predict_joint_outcome_probabilities(features, model_folder)
    )
    probs = rows[[f"p_{name}" for name in outcomes.OUTCOME_CLASSES]].to_numpy()
    assert probs.sum(axis=1) == pytest.approx(1)
    label_indices = rows.outcome.map(outcomes.OUTCOME_CLASSES.index)
    priors = rows.outcome.map(rows.outcome.value_counts(normalize=True))
    assert np.log(probs[rows.index, label_indices]).mean() > np.log(priors).mean()


def test_joint_model_handles_classes_missing_from_training(features, model_folder):
    filtered_df = features.where("season = 2024 OR is_hit")
    rows = collect_complete_rows(
        outcomes.predict_joint_outcome_probabilities(filtered_df, model_folder)
    )
    assert rows.p_hit.to_numpy() == pytest.approx(1)


def test_blend_averages_two_predictive_models(league):
    rows = collect_complete_rows(
        outcomes.predict_blended_strikeout_probabilities(league)
    )
    assert rows.p_blend.equals((rows.p_overall + rows.p_by_pitch_type) / 2)
    overall_auc, by_type_auc = (
        roc_auc(rows.is_strikeout, p) for p in (rows.p_overall, rows.p_by_pitch_type)
    )
    assert 0.6 < overall_auc < by_type_auc


def test_two_stage_model_marginalizes_over_pitch_types(league):
    rows = collect_complete_rows(
        outcomes.predict_two_stage_strikeout_probabilities(league)
    )
    assert set(rows.candidate_type) == {"FF", "SL"} and len(rows) == 2 * SCORED_AT_BATS
    at_bats = rows.assign(part=rows.p_type * rows.p_strikeout_given_type).groupby(
        list(PITCH_KEY)
    )
    assert at_bats.p_type.sum().to_numpy() == pytest.approx(1)
    assert at_bats.part.sum().to_numpy() == pytest.approx(
        at_bats.p_strikeout.first().to_numpy()
    )
    top_candidates = rows.loc[at_bats.p_type.idxmax()]
    assert top_candidates.is_actual_type.mean() > 0.6
    assert roc_auc(top_candidates.is_strikeout, top_candidates.p_strikeout) > 0.6


def test_candidate_types_are_scored_in_bounded_partitions(league, monkeypatch):
    monkeypatch.setattr(outcomes, "AT_BATS_PER_TASK", 500)
    scored_df = outcomes.predict_two_stage_strikeout_probabilities(league)
    sizes = collect_sorted_rows(
        scored_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert len(sizes) == math.ceil(SCORED_AT_BATS / 500) and max(sizes) <= (2 * 500,)


def test_contact_models_outperform_constant_baseline(league, model_folder):
    features_df = contact_features(league)
    rows = collect_complete_rows(
        contact.contact_predictions(contact.CONTACT_MODEL, features_df, model_folder)
    )
    assert "EP" in set(rows.pitch_type)
    error = rows.predicted_launch_speed - rows.launch_speed
    assert math.sqrt((error**2).mean()) < 0.8 * rows.launch_speed.std()
    assert rows.p_hard_contact.between(0, 1).all()
    assert roc_auc(rows.is_hard_contact, rows.p_hard_contact) > 0.8


def test_what_if_ranks_full_arsenal_for_known_pitchers(spark, league, model_folder):
    power_matchup = {"pitcher": 3, "batter": 1}
    requests = [
        {**power_matchup, "pitch_type": "SL"},
        power_matchup,
        {"batter": 2},
        {"batter": None},
    ]
    requests_df = make_requests(spark, *requests, {"pitcher": 555}, {"pitcher": None})
    rows = collect_complete_rows(
        contact.pitch_choice_what_if(league, requests_df, model_folder)
    )
    speeds = (
        rows.sort_values("rank").groupby("request_id").predicted_launch_speed.agg(list)
    )
    assert speeds.map(len).to_dict() == {1: 2, 2: 2, 3: 3, 4: 3}
    assert all(ranked == sorted(ranked) for ranked in speeds)
    assert speeds[1] == speeds[2] and speeds[1][0] > speeds[3][0]
    assert rows[rows.is_requested][["request_id", "pitch_type"]].values.tolist() == [
        [1, "SL"]
    ]


def test_next_pitch_model_outperforms_baseline(league, model_folder):
    rows = collect_complete_rows(
        next_pitch.next_pitch_predictions(league, model_folder)
    )
    assert len(rows) == 2 * AT_BATS_PER_SEASON + len(EDGE_CASE_AT_BATS)
    assert set(rows.predicted_type) == {"FF", "SL"}
    assert rows.probability.between(0.5, 1).all()
    baseline_accuracy = (rows.baseline_type == rows.pitch_type).mean()
    assert (rows.predicted_type == rows.pitch_type).mean() > baseline_accuracy + 0.15


def test_next_pitch_predictions_span_multiple_partitions(
    league, model_folder, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    predictions_df = next_pitch.next_pitch_predictions(league, model_folder)
    sizes = collect_complete_rows(
        predictions_df.groupBy(F.spark_partition_id()).count()
    )["count"]
    assert sizes.max() < 0.6 * sizes.sum()


def test_velocity_drop_increases_injury_risk(spark, model_folder):
    rng, outings = np.random.default_rng(7), []
    for pitcher in range(60):
        for season in (2022, 2023, 2024):
            day = date(season, 4, 1).toordinal()
            while day < date(season, 10, 1).toordinal():
                is_injured = rng.random() < 0.15
                speed = round(rng.normal(92 if is_injured else 95, 1), 1)
                outings.append(
                    {
                        "pitcher": pitcher,
                        "game_date": date.fromordinal(day),
                        "release_speed": speed,
                    }
                )
                day += 30 if is_injured else 4
    rows = (
        injury.injury_risk(pitches(spark, *outings), model_folder).toArrow().to_pandas()
    )
    assert rows.injury_risk.between(0, 1).all() and rows.pitcher.nunique() == 60
    assert rows[rows.game_date > date(2024, 9, 15)].sidelined.isna().all()
    labeled_rows = rows.dropna(subset="sidelined")
    assert roc_auc(labeled_rows.sidelined, labeled_rows.injury_risk) > 0.8


def make_outings(spark, *days, **overrides):
    return pitches(
        spark, *({"game_date": date(2024, *day), **overrides} for day in days)
    )


def test_missing_postseason_does_not_label_pitcher_as_sidelined(spark):
    regular_season_df = make_outings(
        spark, (7, 1), (7, 5), (9, 1), (9, 5), (9, 20), (9, 28), game_type="R"
    )
    postseason_df = make_outings(spark, (10, 28), pitcher=11, game_pk=2, game_type="P")
    days_df = injury.pitcher_days(regular_season_df.union(postseason_df)).where(
        "pitcher = 10"
    )
    labels = [
        label for _, label in collect_sorted_rows(days_df, "game_date", "sidelined")
    ]
    assert labels == [None, True, None, False, None, None]


def test_injury_label_requires_valid_stint_starting_within_three_weeks(spark):
    stints = [
        *[(10, date(2024, 6, 22), None)] * 2,
        (10, date(2024, 8, 3), date(2024, 8, 1)),
        (10, None, None),
        (None, date(2024, 9, 1), None),
    ]
    schema = {"player_id": "bigint", "first_day": "date", "last_day": "date"}
    outings_df = make_outings(spark, (5, 31), (6, 1), (6, 22), (8, 1), (8, 20))
    days_df = injury.pitcher_days(
        outings_df, create_small_dataframe(spark, stints, schema)
    )
    labels = [
        label for _, label in collect_sorted_rows(days_df, "game_date", "sidelined")
    ]
    assert labels == [False, True, False, False, None]


@pytest.fixture(scope="module")
def kept(league, tmp_path_factory):
    root = tmp_path_factory.mktemp("kept")
    league.write.parquet(f"{root}/source")
    main(["train", f"{root}/source", f"{root}/models", "--output", f"{root}/report"])
    return root


def test_training_job_reports_metrics_for_saved_models(spark, kept):
    report = load_table(spark, f"{kept}/models", "metrics").toArrow().to_pandas()
    report = report.set_index(["target", "model"])
    assert len(report) == 8 and (report.rmse < report.baseline_rmse).all()
    assert report.roc_auc.count() == 7 and report.roc_auc.min() > 0.6
    walks = collect_complete_rows(
        load_table(spark, f"{kept}/models/at_bat_boosting", "scores")
    )
    walks = walks[walks.target == "walk"]
    assert report.loc["walk", "gradient_boosting"].drop(
        "baseline_rmse"
    ).tolist() == pytest.approx(
        [
            3 * AT_BATS_PER_SEASON,
            SCORED_AT_BATS,
            walks.actual.mean(),
            walks.prediction.mean(),
            np.sqrt(((walks.actual - walks.prediction) ** 2).mean()),
            roc_auc(walks.actual, walks.prediction),
        ],
        rel=1e-4,
    )
    importance = load_table(spark, f"{kept}/models", "feature_importance")
    assert set(collect_sorted_rows(importance, "target", "model")) == set(report.index)


def test_saved_models_reproduce_scores_without_refitting(
    spark, league, kept, tmp_path, monkeypatch
):
    monkeypatch.delattr(TreeModel, "fit")
    league.where("game_date = '2024-06-01'").write.parquet(f"{tmp_path}/june")
    main(["predict", f"{kept}/models", f"{tmp_path}/june", f"{tmp_path}/scores"])
    actual = collect_sorted_rows(load_table(spark, f"{tmp_path}/scores", "june"))
    saved_scores = [
        load_table(spark, f"{kept}/models/{name}", "scores") for name in SCORING_MODELS
    ]
    assert len({row[3] for row in actual}) == 5
    assert set(actual) < set(
        collect_sorted_rows(saved_scores[0].union(saved_scores[1]))
    )

    make_requests(spark, {"pitcher": 1, "batter": 2}).write.parquet(f"{tmp_path}/asked")
    main(
        [
            "what-if",
            f"{kept}/models",
            f"{tmp_path}/asked",
            "--output",
            f"{tmp_path}/answer",
        ]
    )
    assert sorted(
        collect_complete_rows(spark.read.parquet(f"{tmp_path}/answer")).pitch_type
    ) == ["FF", "SL"]


def test_holdout_season_is_scored_across_multiple_tasks(
    spark, league, model_folder, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ModelStore(spark, model_folder).train(league, ["contact_boosting"])
    scores = load_table(spark, f"{model_folder}/contact_boosting", "scores")
    sizes = collect_complete_rows(scores.groupBy(F.input_file_name()).count())["count"]
    assert sizes.max() < 0.6 * sizes.sum()


def test_retraining_on_single_season_invalidates_stale_models(
    spark, league, kept, tmp_path
):
    folder = tmp_path / "models"
    latest_season_df = league.where("year(game_date) = 2024")
    store = ModelStore(spark, str(folder))
    with pytest.raises(MissingModelError, match="at_bat_boosting"):
        store.score_download(latest_season_df, "latest", str(tmp_path))
    shutil.copytree(kept / "models", folder)
    assert store.train(latest_season_df).isEmpty()
    assert store.score_download(latest_season_df, "latest", str(tmp_path)).isEmpty()


def test_classification_report_matches_saved_scores(spark, league, tmp_path):
    report = evaluation.classification_report(league, str(tmp_path))
    saved_scores = collect_complete_rows(
        load_table(spark, str(tmp_path), "scored_at_bats")
    )
    groups = saved_scores.groupby(["model", "target", "split"])
    actual = collect_sorted_rows(report, "model", "target", "split", "n", "roc_auc")
    assert len(actual) == 12
    for *key, count, auc in actual:
        group = groups.get_group(tuple(key))
        assert (
            count
            == len(group)
            == (500 if key[2] == "holdout" else SCORED_AT_BATS - 500)
        )
        assert auc == pytest.approx(roc_auc(group.label, group.probability), abs=1e-3)
        assert auc > 0.55


def test_regression_report_rmse_is_below_baseline(spark, league, tmp_path):
    report = collect_complete_rows(evaluation.regression_report(league, str(tmp_path)))
    assert set(report.split) == {"test", "holdout"}
    assert (
        (report.mae <= report.rmse) & (report.rmse < 0.8 * report.baseline_rmse)
    ).all()
    assert report.n.sum() == load_table(spark, str(tmp_path), "scored_balls").count()


def test_feature_importance_is_normalized_and_low_for_noise(features, tmp_path):
    rows = collect_complete_rows(evaluation.importance_report(features, str(tmp_path)))
    assert len(rows) == 3 * len(AT_BAT_FEATURES)
    for _, target_rows in rows.sort_values("rank").groupby("target"):
        assert target_rows.importance.sum() == pytest.approx(1)
        assert target_rows.importance.is_monotonic_decreasing
        assert target_rows.set_index("feature").importance["inning"] < 0.1


def test_cross_validation_reports_all_folds_even_for_single_game_season(features):
    df = features.where("season = 2023 OR game_pk = 2022000")
    report = evaluation.cross_validate_by_season(df).toArrow().to_pandas()
    one_game, full_season = (report[report.season == season] for season in (2022, 2023))
    assert (
        sorted(one_game.test_rows) == [0, 0, 0, 0, 50] and one_game.roc_auc.isna().all()
    )
    assert sorted(full_season.fold) == list(range(1, metrics.FOLDS + 1))
    assert set(full_season.train_rows + full_season.test_rows) == {
        full_season.test_rows.sum(),
        AT_BATS_PER_SEASON,
    }
    assert full_season.roc_auc.mean() > 0.58


def test_retraining_adds_only_missing_version(spark, features, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    through_mid_2023 = features.where(
        "season < 2023 OR season = 2023 AND at_bat_number < 1500"
    )
    initial_versions = collect_sorted_rows(registry.retrain(through_mid_2023))
    files_before = data_files(tmp_path)

    report = registry.retrain(features)
    versions = collect_complete_rows(report)
    assert files_before < data_files(tmp_path)
    assert collect_sorted_rows(report)[0] == initial_versions[0]
    assert list(versions.test_rows) == [
        AT_BATS_PER_SEASON,
        AT_BATS_PER_SEASON,
        SCORED_AT_BATS,
    ]
    assert list(versions.is_current) == [False, False, True]
    assert versions.brier.iloc[-1] < versions.baseline_brier.iloc[-1]

    files_before = data_files(tmp_path)
    assert_same_rows(registry.retrain(features), report)
    assert data_files(tmp_path) == files_before
    collect_complete_rows(
        outcomes.STRIKEOUT_MODEL.score(registry.current(), features).select(
            "p_strikeout"
        )
    )


def test_streaming_scores_are_consistent_across_batches(spark, league, tmp_path):
    job = OutcomeScoring(spark, f"{tmp_path}/job")
    with pytest.raises(FileNotFoundError, match="not prepared"):
        job.read()
    job.prepare(league)
    high_velocity = {"pitcher": 11, "batter": 2}
    low_velocity = {"pitcher": 0, "batter": 2}
    unknown_players = {"request_id": 4, "pitcher": None, "batter": 999}
    for batch in (
        [high_velocity, low_velocity],
        [{"request_id": 3, **high_velocity}, unknown_players],
    ):
        make_requests(spark, *batch).write.parquet(
            f"{tmp_path}/requests", mode="append"
        )
        job.start(
            read_stream(spark, f"{tmp_path}/requests", REQUEST_COLUMNS)
        ).awaitTermination()

    rows = (
        collect_complete_rows(job.read().drop("pitcher"))
        .set_index("request_id")
        .sort_index()
    )
    assert (
        list(rows.known_pitcher) == list(rows.known_batter) == [True, True, True, False]
    )
    assert rows.p_strikeout[1] == rows.p_strikeout[3] > rows.p_strikeout[2] + 0.1
