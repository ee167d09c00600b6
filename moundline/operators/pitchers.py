"""Pitcher profiles. The pitch-type profile and the summary both derive from ``tally`` output."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundline.functions.aggregates import alias_columns, share_of_total, weighted_mean
from moundline.functions.dates import season
from moundline.functions.rounding import round_half_even
from moundline.functions.scores import PITCH_SCORES, scores
from moundline.operators.ordering import first_per_key
from moundline.operators.pitches import IS_LABELLED
from moundline.operators.totals import (
    ROW_COUNT_COLUMN,
    Totals,
    pooled_count,
    pooled_mean,
    statistics,
)

PITCHER_KEYS = ("pitcher", "player_name")
PROFILE_KEYS = (*PITCHER_KEYS, "pitch_type", "pitch_name")

PROFILE_STATISTICS = (
    "release_speed_mean",
    "release_speed_std",
    "release_spin_rate_mean",
    "release_spin_rate_std",
    "pfx_x_mean",
    "pfx_z_mean",
    "plate_x_mean",
    "plate_x_std",
    "plate_z_mean",
    "plate_z_std",
    "in_zone_mean",
    "is_whiff_mean",
    "is_called_strike_mean",
    "is_chase_mean",
    "launch_speed_mean",
    "launch_angle_mean",
    "estimated_woba_using_speedangle_mean",
    "woba_value_mean",
    "is_barrel_mean",
    "is_ahead_count_mean",
    "is_behind_count_mean",
    "risp_mean",
    "high_leverage_mean",
)

# Maps each summary column to the measure it averages. All `pct_` columns are fractions.
SUMMARY_MEANS = {
    "overall_whiff_rate": "is_whiff",
    "overall_strike_rate": "is_strike",
    "overall_zone_rate": "in_zone",
    "overall_woba_against": "woba_value",
    "avg_launch_speed_against": "launch_speed",
    "overall_xwoba_against": "estimated_woba_using_speedangle",
    "barrel_rate_against": "is_barrel",
    "avg_velocity": "release_speed",
    "pct_ahead_in_count": "is_ahead_count",
    "pct_behind_in_count": "is_behind_count",
    "pct_risp": "risp",
    "pct_high_leverage": "high_leverage",
    "pct_vs_lefties": "vs_lefty",
}

USAGE_WEIGHTED_SCORES = {
    "usage_weighted_csw": "csw_rate",
    "usage_weighted_stuff": "stuff_score",
    "usage_weighted_command": "command_score",
}

TOTALS = Totals.covering(PROFILE_KEYS, PROFILE_STATISTICS, also=SUMMARY_MEANS.values())


def tally(appearances: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate totals by pitcher and pitch type, dropping rows with a null ``player_name``.

    Pitches with no type are kept because they contribute to the summary.
    """
    named_appearances = appearances.filter("player_name IS NOT NULL")
    return TOTALS.tally(
        named_appearances.withColumn("vs_lefty", F.expr("stand <=> 'L'")), by
    )


def with_profile(
    totals: DataFrame,
    by: Sequence[str] = (),
    formulas: Mapping[str, str] = PITCH_SCORES,
) -> DataFrame:
    """Add the profile columns to ``totals``. Usage is per pitcher id, across name variants."""
    count_cols = {
        "total_pitches": F.expr(f"CASE WHEN {IS_LABELLED} THEN {ROW_COUNT_COLUMN} END")
    }
    usage = share_of_total("total_pitches", [*by, "pitcher"], scale=100, places=2)
    return totals.withColumns(count_cols | statistics(PROFILE_STATISTICS)).withColumns(
        {"pitch_type_percentage": usage} | scores(formulas)
    )


def select_profile(profiled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the pitch-type profile rows and columns from the output of ``with_profile``."""
    metric_cols = (
        "total_pitches",
        *PROFILE_STATISTICS,
        "pitch_type_percentage",
        *PITCH_SCORES,
    )
    return profiled.filter(IS_LABELLED).selectExpr(*by, *PROFILE_KEYS, *metric_cols)


def profile_by_pitch_type(
    totals: DataFrame,
    by: Sequence[str] = (),
    formulas: Mapping[str, str] = PITCH_SCORES,
) -> DataFrame:
    """Compute speed, movement, location, results, usage and scores per pitcher and pitch type."""
    return select_profile(with_profile(totals, by, formulas), by)


def _usage_weighted_aggregates(
    partition_by: Sequence[str], skip_nulls: bool
) -> dict[str, Column]:
    return {
        name: weighted_mean(
            score, "pitch_type_percentage", within=partition_by, skip_nulls=skip_nulls
        )
        for name, score in USAGE_WEIGHTED_SCORES.items()
    }


def compute_weighted_scores(profile: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Aggregate a pitch-type profile to total pitches and usage-weighted scores per pitcher id."""
    return profile.groupBy("pitcher").agg(
        F.sum("total_pitches").alias("total_pitches"),
        *alias_columns(_usage_weighted_aggregates((), skip_nulls)),
    )


def overall_summary(
    totals: DataFrame,
    by: Sequence[str] = (),
    formulas: Mapping[str, str] = PITCH_SCORES,
    skip_nulls: bool = False,
) -> DataFrame:
    """Compute overall rates, repertoire size and weighted scores per pitcher and name variant.

    The weighted scores are computed per pitcher id, so all of its name variants share them.
    """
    return (
        with_profile(totals, by, formulas)
        .withColumns(_usage_weighted_aggregates([*by, "pitcher"], skip_nulls))
        .groupBy(*by, *PITCHER_KEYS)
        .agg(
            pooled_count("pitch_type").alias("total_pitches"),
            F.count_distinct("pitch_name").alias("repertoire_size"),
            *(
                pooled_mean(measure).alias(name)
                for name, measure in SUMMARY_MEANS.items()
            ),
            *(F.max(name).alias(name) for name in USAGE_WEIGHTED_SCORES),
        )
    )


def select_primary_summary(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the summary by pitcher id, keeping the name variant with the most pitches."""
    return first_per_key(
        summary, [*by, "pitcher"], [F.desc("total_pitches"), "player_name"]
    )


def primary_pitches(profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the profile row with the most pitches for each pitcher id and ``pitch_type``."""
    order_by = [F.desc("total_pitches"), "player_name", "pitch_name"]
    return first_per_key(profile, [*by, "pitcher", "pitch_type"], order_by)


def build_season_profiles(appearances: DataFrame) -> DataFrame:
    """Build per-season summaries with year-over-year changes in velocity and stuff."""
    by = ["season"]
    summary = overall_summary(tally(appearances.withColumn("season", season()), by), by)
    change_cols = {
        "velocity_change": "avg_velocity",
        "stuff_change": "usage_weighted_stuff",
    }
    prev_season_window = (
        Window.partitionBy("pitcher").orderBy("season").rangeBetween(-1, -1)
    )
    most_pitches_first = F.struct(
        -F.col("total_pitches"), "player_name", *change_cols.values()
    )
    return (
        summary.withColumn("_then", F.min(most_pitches_first).over(prev_season_window))
        .withColumns(
            {
                name: round_half_even(f"{metric} - _then.{metric}")
                for name, metric in change_cols.items()
            }
        )
        .drop("_then")
    )
