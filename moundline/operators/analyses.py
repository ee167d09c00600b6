"""League-wide analyses of the profile tables. Each returns the data for one chart.

Medians and quartiles are exact. Spark computes them from a count per distinct value. Profile
metrics have three decimals, so this needs only a few thousand entries for any number of players.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundline.functions.flags import HANDS
from moundline.functions.rounding import round_half_even, to_thousandths
from moundline.functions.scores import BATTER_SCORES
from moundline.operators import batters, pitchers
from moundline.operators.names import find_by_name
from moundline.operators.ordering import rank_top_n
from moundline.operators.relational import (
    union_all,
    fill_missing_keys,
    with_global_aggregates,
)
from moundline.session import map_concurrently

TOP_PITCHERS = 20
PREVIEW_SIZE = 10
SAMPLE_SIZE = 50
MIN_PITCHES_PER_TYPE = 50
MIN_PITCHES_OVERALL = 200
WHISKER_IQR_MULTIPLIER = 1.5
KEY_COUNTS = ("0-0", "2-0", "0-2", "3-1")
ARSENAL_MEASURES = ("csw_rate", "stuff_score", "command_score", "pitch_type_percentage")


def filter_qualified(profile: DataFrame, min_pitches: int) -> DataFrame:
    """Filter a batter profile or summary to rows with at least ``min_pitches`` pitches seen."""
    count_col = (
        "pitches_seen" if "pitches_seen" in profile.columns else "total_pitches_seen"
    )
    return profile.filter(F.col(count_col) >= min_pitches)


def top_pitchers(pitcher_profile: DataFrame, top_n: int = TOP_PITCHERS) -> DataFrame:
    """Return the top pitchers by profiled pitch count, combining those who share a name."""
    totals = pitcher_profile.groupBy("player_name").agg(
        F.sum("total_pitches").alias("total_pitches")
    )
    return _rank_by_pitch_count(totals, top_n)


def _rank_by_pitch_count(totals: DataFrame, top_n: int) -> DataFrame:
    return rank_top_n(totals, [F.desc("total_pitches"), "player_name"], top_n, "rank")


def velocity_matrix(pitcher_profile: DataFrame, top_n: int = TOP_PITCHERS) -> DataFrame:
    """Return mean velocity for every top pitcher and pitch name, with 0 for pitches not thrown."""
    pitch_stats = pitcher_profile.groupBy("player_name", "pitch_name").agg(
        F.sum("total_pitches").alias("total_pitches"),
        F.avg("release_speed_mean").alias("speed"),
    )
    pitcher_stats = pitch_stats.groupBy("player_name").agg(
        F.sum("total_pitches").alias("total_pitches"),
        F.map_from_entries(F.collect_list(F.struct("pitch_name", "speed"))).alias(
            "speeds"
        ),
    )
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pitch_names = F.array_distinct(
        F.flatten(F.collect_list(F.map_keys("speeds")).over(global_window))
    )
    return (
        _rank_by_pitch_count(pitcher_stats, top_n)
        .withColumn("labels", pitch_names)
        .withColumn("pitch_name", F.explode("labels"))
        .selectExpr(
            "player_name",
            "pitch_name",
            "coalesce(speeds[pitch_name], 0D) AS avg_velocity",
        )
    )


def league_pitch_mix(pitcher_profile: DataFrame) -> DataFrame:
    """Aggregate usage and effectiveness by pitch name, weighting profile rows equally."""
    return pitcher_profile.groupBy("pitch_name").agg(
        F.avg("pitch_type_percentage").alias("avg_usage_pct"),
        F.avg("csw_rate").alias("avg_csw_rate"),
        F.count("*").alias("num_pitchers"),
        F.sum("total_pitches").alias("total_pitches"),
    )


def _min_max_aggregates(measures: Sequence[str]) -> dict[str, Column]:
    min_aggs = {f"_low_{name}": F.min(name) for name in measures}
    return min_aggs | {f"_high_{name}": F.max(name) for name in measures}


def minmax_normalize(
    df: DataFrame, measures: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``<measure>_norm``, min-max scaled to 0-100 globally or within small groups.

    The result is null if the measure is null or all of its values are equal.
    """
    bounds = _min_max_aggregates(measures)
    if within:
        window = Window.partitionBy(*within)
        with_bounds = df.withColumns(
            {name: agg.over(window) for name, agg in bounds.items()}
        )
    else:
        with_bounds = with_global_aggregates(df, **bounds)
    scaled_cols = {
        f"{name}_norm": F.expr(
            f"100 * try_divide({name} - _low_{name}, _high_{name} - _low_{name})"
        )
        for name in measures
    }
    return with_bounds.withColumns(scaled_cols).drop(*bounds)


def select_arsenals(pitcher_profile: DataFrame) -> DataFrame:
    """Select the arsenal columns (scores and usage) from the pitch-type profile."""
    return pitcher_profile.select(*pitchers.PROFILE_KEYS, *ARSENAL_MEASURES)


def scaled_arsenals(pitcher_profile: DataFrame) -> DataFrame:
    """Min-max scale the arsenal measures separately for each pitcher."""
    return minmax_normalize(
        select_arsenals(pitcher_profile), ARSENAL_MEASURES, within=["pitcher"]
    )


def arsenal_profile(
    pitcher_profile: DataFrame, pattern: str | None = None
) -> DataFrame:
    """Return the arsenals of pitchers whose name matches ``pattern``, scaled across all matches.

    ``pattern`` defaults to the name of the pitcher with the smallest id.
    """
    arsenals = select_arsenals(pitcher_profile)
    if pattern is None:
        first_row = (
            arsenals.orderBy(*pitchers.PITCHER_KEYS).select("player_name").first()
        )
        pattern = first_row.player_name if first_row else None
    return minmax_normalize(find_by_name(arsenals, pattern), ARSENAL_MEASURES)


def _with_quadrants(df: DataFrame, both_high_label: str, **axes: str) -> DataFrame:
    """Add the medians of two scores and a quadrant label showing which medians a row reaches."""
    (x, x_score), (y, y_score) = axes.items()
    high_x, high_y = (
        F.col(score) >= F.col(f"median_{axis}") for axis, score in axes.items()
    )
    quadrant = (
        F.when(high_x & high_y, both_high_label)
        .when(high_x & ~high_y, f"{x}_only")
        .when(~high_x & high_y, f"{y}_only")
        .when(~high_x & ~high_y, "neither")
    )
    medians = {f"median_{x}": F.median(x_score), f"median_{y}": F.median(y_score)}
    return with_global_aggregates(df, **medians).withColumn("quadrant", quadrant)


def stuff_command_quadrants(pitcher_summary: DataFrame) -> DataFrame:
    """Classify pitchers by stuff and command relative to the league medians."""
    axes = {"command": "usage_weighted_command", "stuff": "usage_weighted_stuff"}
    extra_cols = (
        "total_pitches",
        "overall_whiff_rate",
        "overall_woba_against",
        "repertoire_size",
    )
    df = pitcher_summary.select(*pitchers.PITCHER_KEYS, *axes.values(), *extra_cols)
    return _with_quadrants(df, "elite", **axes)


def power_contact_quadrants(
    batter_summary: DataFrame, min_pitches: int = MIN_PITCHES_OVERALL
) -> DataFrame:
    """Classify qualified batters by power and contact quality relative to their medians."""
    axes = {"contact": "contact_quality_score", "power": "power_score"}
    extra_cols = ("overall_woba", "avg_exit_velocity", "barrel_rate")
    qualified = filter_qualified(batter_summary, min_pitches).select(
        "batter", "formatted_name", "batter_side", *axes.values(), *extra_cols
    )
    return _with_quadrants(qualified, "both", **axes)


def discipline_view(
    batter_summary: DataFrame, min_pitches: int = MIN_PITCHES_OVERALL
) -> DataFrame:
    """Return chase rate and in-zone swing rate for qualified batters, with both medians."""
    axes = ("chase_rate", "zone_swing_rate")
    extra_cols = ("overall_woba", "overall_whiff_rate", "discipline_score")
    qualified = filter_qualified(batter_summary, min_pitches).select(
        "batter", "formatted_name", "batter_side", *axes, *extra_cols
    )
    return with_global_aggregates(
        qualified, **{f"median_{axis}": F.median(axis) for axis in axes}
    )


def contact_quality_view(
    batter_profile: DataFrame, min_pitches: int = MIN_PITCHES_PER_TYPE
) -> DataFrame:
    """Return exit velocity and barrel rate for each qualified batter and pitch-type pair."""
    metric_cols = (
        "pitches_seen",
        "avg_exit_velocity",
        "barrel_rate",
        "whiff_rate",
        "chase_rate",
    )
    return filter_qualified(batter_profile, min_pitches).select(
        *batters.PROFILE_KEYS, "formatted_name", *metric_cols
    )


def batter_preview(batter_summary: DataFrame, size: int = PREVIEW_SIZE) -> DataFrame:
    """Return key metrics for the batters with the smallest ids, to spot-check a build."""
    metric_cols = (
        "overall_woba",
        "avg_exit_velocity",
        "barrel_rate",
        "chase_rate",
        *BATTER_SCORES,
    )
    return (
        batter_summary.select("batter", "formatted_name", *metric_cols)
        .orderBy("batter")
        .limit(size)
    )


def platoon_advantage(versus_hand: DataFrame) -> DataFrame:
    """Compute each batter's wOBA against left-handers minus wOBA against right-handers."""
    return versus_hand.select(
        "batter",
        F.col("woba_value_L").alias("woba_vs_left"),
        F.col("woba_value_R").alias("woba_vs_right"),
        round_half_even("woba_value_L - woba_value_R").alias("platoon_advantage"),
    )


def platoon_matrix(versus_hand: DataFrame, sides: DataFrame) -> DataFrame:
    """Compute mean batter wOBA for the four combinations of batting side and pitcher hand."""
    woba_cols = [F.col(f"woba_value_{hand}").alias(hand) for hand in HANDS]
    platoon_stats = (
        versus_hand.join(sides.select("batter", "batter_side"), "batter")
        .select("batter_side", *woba_cols)
        .unpivot("batter_side", list(HANDS), "pitcher_hand", "woba")
        .groupBy("batter_side", "pitcher_hand")
        .agg(F.count("woba").alias("batters"), F.avg("woba").alias("woba"))
    )
    return fill_missing_keys(
        platoon_stats, batter_side=HANDS, pitcher_hand=HANDS
    ).fillna(0, "batters")


def sample_rows(
    df: DataFrame, key_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer, numbered by ``position``.

    The sample depends only on the seed and the keys, not on row order or partitioning.
    """
    return rank_top_n(
        df, [F.xxhash64(F.lit(seed), *key_cols), *key_cols], size, "position"
    )


def sample_players(
    pitcher_summary: DataFrame,
    batter_summary: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return the union of reproducible random samples of pitchers and batters."""
    pitcher_sample = sample_rows(
        pitcher_summary, pitchers.PITCHER_KEYS, size, seed
    ).select(F.lit("pitcher"), "position", "pitcher", "player_name", "total_pitches")
    batter_sample = sample_rows(batter_summary, ["batter"], size, seed).select(
        F.lit("batter"), "position", "batter", "formatted_name", "total_pitches_seen"
    )
    columns = ("role", "position", "player_id", "name", "total_pitches")
    return pitcher_sample.union(batter_sample).toDF(*columns)


def velocity_contact_pairs(
    pitcher_summary: DataFrame,
    batter_summary: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Pair sampled pitchers and batters one to one, to plot velocity against contact rate."""
    velocity = pitcher_summary.select(*pitchers.PITCHER_KEYS, "avg_velocity")
    contact = batter_summary.select("batter", "formatted_name", "weighted_contact_rate")
    pitcher_sample = sample_rows(velocity, pitchers.PITCHER_KEYS, size, seed)
    return pitcher_sample.join(sample_rows(contact, ["batter"], size, seed), "position")


def count_woba_long(
    by_count: DataFrame, keep: Sequence[str] = ("batter", "formatted_name")
) -> DataFrame:
    """Unpivot the wOBA columns for ``KEY_COUNTS`` into one row per batter and count."""
    woba_cols = [
        F.col(f"woba_{state.replace('-', '_')}").alias(state) for state in KEY_COUNTS
    ]
    wide_df = by_count.select(*keep, *woba_cols)
    return wide_df.unpivot(list(keep), list(KEY_COUNTS), "count_state", "woba")


def count_woba_distribution(by_count: DataFrame) -> DataFrame:
    """Compute box-plot statistics of batter wOBA for each count in ``KEY_COUNTS``.

    Uses a histogram of integer thousandths so that quartiles and outlier fences are exact.
    """
    histogram = (
        count_woba_long(by_count, keep=[])
        .filter("woba IS NOT NULL")
        .groupBy("count_state", F.expr(to_thousandths("woba")).alias("value"))
        .agg(F.count("*").alias("batters"))
    )
    quartiles = F.percentile("value", [0.25, 0.5, 0.75], F.col("batters"))
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = F.col("value").between(q1 - fence_offset, q3 + fence_offset)
    box_stats = (
        histogram.withColumn(
            "quartiles", quartiles.over(Window.partitionBy("count_state"))
        )
        .groupBy("count_state")
        .agg(
            F.sum("batters").alias("batters"),
            F.max(q1 / 1000).alias("q1"),
            F.max(median / 1000).alias("median"),
            F.max(q3 / 1000).alias("q3"),
            F.min(F.when(is_inlier, F.col("value") / 1000)).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value") / 1000)).alias("whisker_high"),
            F.sum(F.when(~is_inlier, F.col("batters"))).alias("outliers"),
        )
    )
    return fill_missing_keys(box_stats, count_state=KEY_COUNTS).fillna(
        0, ["batters", "outliers"]
    )


def _with_trend(points: DataFrame) -> DataFrame:
    x, y = (F.coalesce(name, F.lit(0.0)) for name in ("leverage_rate", "woba"))
    has_variance = F.min(x) < F.max(x)
    with_coefficients = with_global_aggregates(
        points,
        slope=F.when(has_variance, F.regr_slope(y, x)),
        intercept=F.when(has_variance, F.regr_intercept(y, x)),
    )
    return with_coefficients.withColumn(
        "fitted_woba", F.expr("intercept + slope * leverage_rate")
    )


def pressure_trend(pitcher_summary: DataFrame, batter_summary: DataFrame) -> DataFrame:
    """Fit a least-squares regression of wOBA on high-leverage rate for each role.

    Nulls are treated as 0 in the fit but remain null in the output.
    """
    pitcher_points = pitcher_summary.selectExpr(
        "'pitcher'",
        "pitcher",
        "player_name",
        "pct_high_leverage",
        "overall_woba_against",
    )
    batter_points = batter_summary.selectExpr(
        "'batter'", "batter", "string(NULL)", "high_leverage_rate", "overall_woba"
    )
    columns = ("role", "player_id", "player_name", "leverage_rate", "woba")
    role_dfs = [pitcher_points.toDF(*columns), batter_points.toDF(*columns)]
    return union_all(
        map_concurrently(pitcher_points.sparkSession, _with_trend, role_dfs)
    )
