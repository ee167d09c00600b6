"""Tests for league analyses with ties, constant columns and missing values."""

from collections import Counter

import pytest

from moundline.operators import analyses, pitchers
from tests.support import SLIDER, appearances, make_dataframe, collect_sorted_rows

PITCHER_SUMMARY = {
    "pitcher": "bigint",
    "player_name": "string",
    "total_pitches": "bigint",
    "repertoire_size": "bigint",
    **dict.fromkeys(
        [*pitchers.SUMMARY_MEANS, *pitchers.USAGE_WEIGHTED_SCORES], "double"
    ),
}
BATTER_SUMMARY = {
    "batter": "bigint",
    "formatted_name": "string",
    "batter_side": "string",
    "total_pitches_seen": "bigint",
    **dict.fromkeys(
        ["high_leverage_rate", "overall_woba", "weighted_contact_rate"], "double"
    ),
    **dict.fromkeys(["woba_0_0", "woba_2_0", "woba_0_2", "woba_3_1"], "double"),
    **dict.fromkeys(["woba_value_L", "woba_value_R"], "double"),
}


def make_summary(spark, schema, **columns):
    id_column = next(iter(schema))
    rows = enumerate(zip(*columns.values()))
    return make_dataframe(
        spark, schema, ({id_column: i, **dict(zip(columns, row))} for i, row in rows)
    )


@pytest.fixture
def profile(spark):
    appearances_df = appearances(
        spark,
        {"pitcher": 1, "player_name": "Twin", "release_speed": 90.0},
        {"pitcher": 2, "player_name": "Twin", "release_speed": 100.0},
        {"pitcher": 3, "player_name": "Zed", **SLIDER},
        {
            "pitcher": 4,
            "player_name": "abe",
            "pitch_type": "KN",
            "pitch_name": "Knuckleball",
        },
    )
    return pitchers.profile_by_pitch_type(pitchers.tally(appearances_df))


def test_top_pitchers_groups_by_name_and_breaks_ties_by_code_point(profile):
    assert collect_sorted_rows(analyses.top_pitchers(profile, 2)) == [
        (1, "Twin", 2),
        (2, "Zed", 1),
    ]


def test_velocity_matrix_is_dense_and_limited_to_top_pitchers(profile):
    assert collect_sorted_rows(analyses.velocity_matrix(profile, 2)) == [
        ("Twin", "Fastball", 95.0),
        ("Twin", "Slider", 0.0),
        ("Zed", "Fastball", 0.0),
        ("Zed", "Slider", 95.0),
    ]


def test_arsenal_search_scales_across_matches_and_league_view_per_pitcher(profile):
    matches_df = analyses.arsenal_profile(profile, "twin")
    assert collect_sorted_rows(matches_df, "stuff_score_norm", "csw_rate_norm") == [
        (0.0, None),
        (100.0, None),
    ]
    assert set(
        collect_sorted_rows(analyses.scaled_arsenals(profile), "stuff_score_norm")
    ) == {(None,)}
    assert analyses.arsenal_profile(profile, "[").isEmpty()


def test_median_score_counts_as_high_and_null_score_has_no_quadrant(spark):
    summary_df = make_summary(
        spark,
        PITCHER_SUMMARY,
        usage_weighted_command=[0.1, 0.2, 0.3, 0.4, 0.5, None],
        usage_weighted_stuff=[0.1, 0.9, 0.8, 0.2, 0.3, 0.7],
    )
    actual = collect_sorted_rows(
        analyses.stuff_command_quadrants(summary_df),
        "pitcher",
        "median_stuff",
        "quadrant",
    )
    labels = ["neither", "stuff_only", "elite", "command_only", "command_only", None]
    assert actual == [(i, 0.5, label) for i, label in enumerate(labels)]


def test_minimum_sample_size_is_inclusive(spark):
    summary_df = make_summary(spark, BATTER_SUMMARY, total_pitches_seen=[199, 200])
    assert collect_sorted_rows(
        analyses.filter_qualified(summary_df, 200), "batter"
    ) == [(1,)]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    values = [0.049, 0.2, 0.2, 0.25, 0.3, 0.3, 0.45, None]
    distribution_df = analyses.count_woba_distribution(
        make_summary(spark, BATTER_SUMMARY, woba_0_0=values)
    )
    assert collect_sorted_rows(distribution_df) == [
        ("0-0", 7, 0.2, 0.25, 0.3, 0.2, 0.45, 1),
        *(
            (state, 0, None, None, None, None, None, 0)
            for state in ("0-2", "2-0", "3-1")
        ),
    ]


def test_platoon_matrix_always_has_four_cells(spark):
    summary_df = make_summary(
        spark,
        BATTER_SUMMARY,
        batter_side=["L", "L", "S"],
        woba_value_R=[0.25, 0.75, 2.0],
    )
    assert collect_sorted_rows(
        analyses.platoon_matrix(summary_df.drop("batter_side"), summary_df)
    ) == [
        ("L", "L", 0, None),
        ("L", "R", 2, 0.5),
        ("R", "L", 0, None),
        ("R", "R", 0, None),
    ]


def test_pressure_trend_imputes_nulls_only_for_fitting_and_requires_varying_leverage(
    spark,
):
    rates = {
        "pct_high_leverage": [None, 0.1, 0.2],
        "overall_woba_against": [0.3, 0.5, 0.7],
    }
    pitchers_df = make_summary(spark, PITCHER_SUMMARY, **rates)
    batters_df = make_summary(
        spark,
        BATTER_SUMMARY,
        high_leverage_rate=[0.1] * 3,
        overall_woba=[0.1, 0.2, 0.4],
    )
    actual = collect_sorted_rows(
        analyses.pressure_trend(pitchers_df, batters_df), "role", "slope", "fitted_woba"
    )
    assert actual[:3] == [("batter", None, None)] * 3
    assert actual[3:] == [
        pytest.approx(("pitcher", 2.0, fitted)) for fitted in (0.5, 0.7, None)
    ]


def test_sampling_is_uniform_and_depends_only_on_seed(spark):
    population_df = spark.range(4000)
    sample = collect_sorted_rows(
        analyses.sample_rows(population_df, ["id"], 1000, seed=1)
    )
    assert [position for position, _ in sample] == list(range(1, 1001))
    assert sample == collect_sorted_rows(
        analyses.sample_rows(population_df.repartition(7), ["id"], 1000, seed=1)
    )
    assert sample != collect_sorted_rows(
        analyses.sample_rows(population_df, ["id"], 1000, seed=2)
    )
    assert all(
        200 < count < 300
        for count in Counter(key // 1000 for _, key in sample).values()
    )


def test_players_are_sampled_without_replacement_and_pairs_truncate_to_smaller_sample(
    spark,
):
    pitchers_df = make_summary(spark, PITCHER_SUMMARY, total_pitches=range(100, 160))
    batters_df = make_summary(spark, BATTER_SUMMARY, total_pitches_seen=range(100, 107))
    sample = collect_sorted_rows(
        analyses.sample_players(pitchers_df, batters_df),
        "role",
        "player_id",
        "total_pitches",
    )
    assert Counter(role for role, _, _ in set(sample)) == {"pitcher": 50, "batter": 7}
    assert all(
        total_pitches == 100 + player_id for _, player_id, total_pitches in sample
    )

    pairs_df = analyses.velocity_contact_pairs(pitchers_df, batters_df)
    positions, pitcher_ids, batter_ids = zip(
        *collect_sorted_rows(pairs_df, "position", "pitcher", "batter")
    )
    assert positions == tuple(range(1, 8))
    assert len(set(pitcher_ids)) == len(set(batter_ids)) == 7
