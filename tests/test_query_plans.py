"""Tests that physical plans use scans, shuffles and joins that scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from moundline.models import next_pitch
from moundline.operators import batters, pitchers
from moundline.operators.matchups import Lookups, best_pitcher_choice
from moundline.operators.pitches import enrich
from moundline.queries.catalog import all_queries
from moundline.queries.inputs import Inputs
from moundline.sources.scratch import materialize
from tests.support import SLIDER, appearances, pitches


@pytest.fixture
def data(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_plan_nodes(plan, node_pattern):
    return len(re.findall(rf"^\(\d+\) {node_pattern}\b", plan, re.MULTILINE))


def test_enrichment_shuffles_once(data, plan_of):
    plan = plan_of(enrich(data.pitches))
    assert (count_plan_nodes(plan, "Exchange"), count_plan_nodes(plan, "Window")) == (
        1,
        1,
    )


@pytest.mark.parametrize("table", ["pitcher_summary", "batter_ratings"])
def test_summary_uses_single_scan_with_pushdown_and_partial_aggregation(
    data, plan_of, table
):
    plan = plan_of(getattr(data, table))
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        2,
    )
    assert re.search(r"PushedFilters: .*In\(events", plan)
    assert plan.index(") HashAggregate") < plan.index(") Exchange")
    assert (
        "des:string" not in plan and "Join" not in plan and "SortAggregate" not in plan
    )


def test_batter_summary_scans_pitches_once_without_sorting_them(data, plan_of):
    plan = plan_of(data.batter_summary)
    assert plan.count("pitches.parquet]") == 1
    pre_shuffle_plan = plan[plan.index("(1) Scan") : plan.index(") Exchange")]
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan
    assert (
        count_plan_nodes(
            plan_of(data.batter_summary.drop("formatted_name")), "Exchange"
        )
        == 2
    )


def test_batter_summary_prunes_unselected_columns(data, plan_of):
    plan = plan_of(data.batter_summary.select("batter", "overall_woba"))
    assert plan.count("pitches.parquet]") == 1
    assert "launch_speed" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "matchup_lookup",
        "player_search",
        "velocity_matrix",
        "platoon_matrix",
        "stuff_command_quadrants",
        "count_outcome_chances",
        "best_pitcher_choice",
        "validation_splits",
    ],
)
def test_queries_avoid_cartesian_joins_and_python_udfs(data, plan_of, name):
    plan = plan_of(all_queries()[name](data.spark, data.data_dir))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan)


@pytest.fixture
def nothing_is_broadcast(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_profile_lookups_use_skew_joins_when_not_broadcast(spark, plan_of):
    profiles_df = spark.range(1000).groupBy("id").count()
    lookups = Lookups(
        profiles_df.toDF("pitcher", "stuff"), profiles_df.toDF("batter", "power")
    )
    at_bats_df = spark.range(200_000, numPartitions=16).selectExpr(
        "id",
        "if(id % 3 > 0, 0, id % 1000) AS pitcher",
        "if(id % 5 > 1, 0, id % 997) AS batter",
    )
    joined_df = lookups.materialized().attach(at_bats_df)
    assert joined_df.toArrow().drop_null().num_rows == 200_000
    assert count_plan_nodes(plan_of(joined_df), r"SortMergeJoin\(skew=true") == 2


def make_skewed_rows(spark, *columns):
    """Return a synthetic DataFrame in which one pitcher accounts for two thirds of the rows."""
    return spark.range(120_000, numPartitions=16).selectExpr(
        "if(id % 3 > 0, 10, id % 1000) AS pitcher", *columns
    )


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_candidate_ranking_uses_skew_joins_for_hot_key(spark, plan_of):
    history_df = appearances(spark, {}, SLIDER)
    pitcher_profiles_df = pitchers.profile_by_pitch_type(pitchers.tally(history_df))
    batter_profiles_df = batters.profile_by_pitch_type(batters.tally(history_df))
    candidates_df = make_skewed_rows(
        spark, "xxhash64(id) AS decision_id", "20L AS batter"
    )
    ranked_df = best_pitcher_choice(
        candidates_df, pitcher_profiles_df, batter_profiles_df
    )
    assert ranked_df.toArrow().num_rows == 120_000
    assert count_plan_nodes(plan_of(ranked_df), r"SortMergeJoin\(skew=true") == 2


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_next_pitch_prediction_handles_pitcher_skew_in_every_join(
    spark, plan_of, tmp_path
):
    contexts_df = next_pitch.pitch_contexts(pitches(spark, {}, SLIDER))
    model = next_pitch.fit(contexts_df, str(tmp_path))
    defaults = {
        name: F.lit(value) for name, value in contexts_df.first().asDict().items()
    }
    skewed_df = make_skewed_rows(spark, "xxhash64(id) AS game_pk")
    skewed_df = skewed_df.withColumns(
        {name: defaults[name] for name in defaults.keys() - skewed_df.columns}
    )
    predictions_df = next_pitch.predict(model, materialize(skewed_df))
    assert predictions_df.toArrow().num_rows == 120_000
    plan = plan_of(predictions_df)
    assert count_plan_nodes(plan, r"SortMergeJoin\(skew=true") == 1 + len(
        next_pitch.LIFT_CONTEXTS
    )
