"""Batter profiles. Pitch-type and overall metrics are derived from the same aggregated totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundline.functions.aggregates import alias_columns, share_of_total, weighted_mean
from moundline.functions.flags import HANDS, LEGAL_COUNTS
from moundline.functions.rounding import round_half_even
from moundline.functions.scores import BATTER_SCORES, scores
from moundline.operators.names import with_batter_names
from moundline.operators.ordering import first_per_key
from moundline.operators.pitches import IS_LABELLED
from moundline.operators.splits import BATTER_COUNT_MEASURES, BATTER_HAND_MEASURES
from moundline.operators.totals import (
    ROW_COUNT_COLUMN,
    Totals,
    mean_of,
    pooled_count,
    pooled_mean,
    pooled_std,
    statistics,
)

PROFILE_KEYS = ("batter", "pitch_type", "pitch_name")

_SWING_STATISTICS = (
    "swung_at_mean",
    "swung_and_missed_mean",
    "made_contact_mean",
    "is_whiff_mean",
    "is_contact_mean",
    "is_chase_mean",
)
_RESULT_STATISTICS = (
    "launch_speed_mean",
    "launch_speed_std",
    "launch_angle_mean",
    "launch_angle_std",
    "is_barrel_mean",
    "is_hard_contact_mean",
    "is_power_contact_mean",
    "is_soft_contact_mean",
    "is_ground_ball_mean",
    "is_line_drive_mean",
    "is_fly_ball_mean",
    "is_popup_mean",
    "estimated_ba_using_speedangle_mean",
    "estimated_woba_using_speedangle_mean",
    "woba_value_mean",
    "is_ahead_count_mean",
    "is_behind_count_mean",
    "risp_mean",
    "high_leverage_mean",
    "release_speed_mean",
)
PROFILE_STATISTICS = (*_SWING_STATISTICS, "zone_swing_rate", *_RESULT_STATISTICS)

# Main profile rates as (SQL expression over the rounded means, decimal places).
PROFILE_RATES = {
    "contact_rate": ("1 - is_whiff_mean", 3),
    "swing_rate": ("swung_at_mean", 3),
    "whiff_rate": ("is_whiff_mean", 3),
    "chase_rate": ("is_chase_mean", 3),
    "barrel_rate": ("is_barrel_mean", 3),
    "hard_contact_rate": ("is_hard_contact_mean", 3),
    "avg_exit_velocity": ("launch_speed_mean", 1),
    "avg_launch_angle": ("launch_angle_mean", 1),
}

# Overall metrics as (aggregate, measure). "Ahead" and "behind" are from the pitcher's perspective.
OVERALL_STATISTICS = {
    "overall_woba": (pooled_mean, "woba_value"),
    "overall_xwoba": (pooled_mean, "estimated_woba_using_speedangle"),
    "overall_xba": (pooled_mean, "estimated_ba_using_speedangle"),
    "avg_exit_velocity": (pooled_mean, "launch_speed"),
    "exit_velocity_std": (pooled_std, "launch_speed"),
    "avg_launch_angle": (pooled_mean, "launch_angle"),
    "launch_angle_std": (pooled_std, "launch_angle"),
    "barrel_rate": (pooled_mean, "is_barrel"),
    "hard_contact_rate": (pooled_mean, "is_hard_contact"),
    "power_contact_rate": (pooled_mean, "is_power_contact"),
    "soft_contact_rate": (pooled_mean, "is_soft_contact"),
    "swing_rate": (pooled_mean, "swung_at"),
    "overall_whiff_rate": (pooled_mean, "is_whiff"),
    "chase_rate": (pooled_mean, "is_chase"),
    "zone_swing_rate": (pooled_mean, "zone_swing"),
    "ground_ball_rate": (pooled_mean, "is_ground_ball"),
    "line_drive_rate": (pooled_mean, "is_line_drive"),
    "fly_ball_rate": (pooled_mean, "is_fly_ball"),
    "popup_rate": (pooled_mean, "is_popup"),
    "risp_rate": (pooled_mean, "risp"),
    "high_leverage_rate": (pooled_mean, "high_leverage"),
    "ahead_count_rate": (pooled_mean, "is_ahead_count"),
    "behind_count_rate": (pooled_mean, "is_behind_count"),
    "avg_velocity_seen": (pooled_mean, "release_speed"),
    "pct_vs_lefties": (pooled_mean, "vs_lefty"),
}

WEIGHTED_RATES = {
    f"weighted_{rate}": rate
    for rate in ("whiff_rate", "contact_rate", "avg_exit_velocity", "barrel_rate")
}

_DERIVED_MEASURES = {
    "zone_swing": "CASE WHEN in_zone THEN swung_at END",
    "vs_lefty": "p_throws <=> 'L'",
}

TOTALS = Totals.covering(
    PROFILE_KEYS, (*_SWING_STATISTICS, *_RESULT_STATISTICS), also=_DERIVED_MEASURES
)

_SPLIT_KEYS = ("p_throws", "stand", "balls", "strikes")
# Split columns as (measure to average, filter condition). A measure of None means a pitch count.
_COUNT_SPLITS = {
    f"{name}_{balls}_{strikes}": (measure, f"balls = {balls} AND strikes = {strikes}")
    for name, measure in BATTER_COUNT_MEASURES.items()
    for balls, strikes in LEGAL_COUNTS
}
_HAND_SPLITS = {
    f"{measure or 'pitches_faced'}_{hand}": (measure, f"p_throws = '{hand}'")
    for measure in (None, *BATTER_HAND_MEASURES)
    for hand in HANDS
}
SPLIT_COLUMNS = (*_COUNT_SPLITS, *_HAND_SPLITS)

# Pack the pitch key, whose counters are 32-bit, into one number. Spark can compute its minimum
# with a hash aggregate, whereas a minimum over three columns would require a sort aggregate.
_PITCH_ORDER_EXPR = (
    f"(CAST(game_pk AS DECIMAL(19)) * {2**32} + bigint(at_bat_number)) * {2**31}"
    " + bigint(pitch_number)"
)


def _with_derived_measures(appearances: DataFrame) -> DataFrame:
    return appearances.withColumns(
        {name: F.expr(sql) for name, sql in _DERIVED_MEASURES.items()}
    )


def tally(appearances: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate totals by batter and pitch type, keeping null types for the overall metrics."""
    return TOTALS.tally(_with_derived_measures(appearances), by)


def with_profile(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the pitch-type profile columns to the aggregated totals."""
    metrics = {
        "pitches_seen": F.expr(f"CASE WHEN {IS_LABELLED} THEN {ROW_COUNT_COLUMN} END"),
        "zone_swing_rate": mean_of("zone_swing"),
        **statistics((*_SWING_STATISTICS, *_RESULT_STATISTICS)),
    }
    rates = {
        "pitch_type_seen_pct": share_of_total(
            "pitches_seen", [*by, "batter"], scale=100, places=2
        ),
        **{name: round_half_even(*formula) for name, formula in PROFILE_RATES.items()},
    }
    return totals.withColumns(metrics).withColumns(rates)


def select_profile(profiled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the pitch-type profile rows and columns from the output of ``with_profile``."""
    name_cols = ["formatted_name"] if "formatted_name" in profiled.columns else []
    output_cols = (
        "pitches_seen",
        *PROFILE_STATISTICS,
        *name_cols,
        "pitch_type_seen_pct",
        *PROFILE_RATES,
    )
    return profiled.filter(IS_LABELLED).selectExpr(*by, *PROFILE_KEYS, *output_cols)


def profile_by_pitch_type(
    totals: DataFrame, players: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute swing, contact quality, batted-ball and expected metrics by batter and pitch type.

    Batter names are included if the ``players`` lookup table is provided.
    """
    profiled = with_profile(totals, by)
    return select_profile(
        profiled if players is None else with_batter_names(profiled, players), by
    )


def select_primary_pitches(profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the profile by batter and pitch type, keeping the most frequent pitch name."""
    order_by = [F.desc("pitches_seen"), "pitch_name"]
    return first_per_key(profile, [*by, "batter", "pitch_type"], order_by)


def _exposure_weighted_aggregates(skip_nulls: bool) -> dict[str, Column]:
    return {
        name: weighted_mean(rate, "pitch_type_seen_pct", skip_nulls=skip_nulls)
        for name, rate in WEIGHTED_RATES.items()
    }


def compute_weighted_metrics(profile: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Aggregate a pitch-type profile into pitch counts and exposure-weighted rates per batter."""
    return profile.groupBy("batter").agg(
        F.sum("pitches_seen").alias("pitches_seen"),
        *alias_columns(_exposure_weighted_aggregates(skip_nulls)),
    )


def _overall_aggregates(
    condition: str | None = None, skip_nulls: bool = False
) -> list[Column]:
    return [
        pooled_count("pitch_type").alias("total_pitches_seen"),
        *(
            agg_fn(measure, condition).alias(name)
            for name, (agg_fn, measure) in OVERALL_STATISTICS.items()
        ),
        *alias_columns(_exposure_weighted_aggregates(skip_nulls)),
    ]


def compute_ratings(
    totals: DataFrame,
    by: Sequence[str] = (),
    formulas: Mapping[str, str] = BATTER_SCORES,
    skip_nulls: bool = False,
) -> DataFrame:
    """Compute overall metrics, exposure-weighted rates and the three scores for each batter."""
    grouped = with_profile(totals, by).groupBy(*by, "batter")
    return grouped.agg(*_overall_aggregates(skip_nulls=skip_nulls)).withColumns(
        scores(formulas)
    )


def _first_batting_side() -> Column:
    return F.expr(
        "min_by(stand, nvl2(stand, struct(first_pitch, stand), NULL)) AS batter_side"
    )


def get_batting_sides(appearances: DataFrame) -> DataFrame:
    """Return each batter's first batting side in pitch order; switch hitters get only that side."""
    grouped = appearances.filter("stand IS NOT NULL").groupBy("batter", "stand")
    first_pitches = grouped.agg(F.expr(f"min({_PITCH_ORDER_EXPR}) AS first_pitch"))
    return first_pitches.groupBy("batter").agg(_first_batting_side())


def aggregate_totals_with_splits(appearances: DataFrame) -> DataFrame:
    """Aggregate the totals for all three batter tables in one pass over the plate appearances.

    Returns the ``tally`` rows plus ``is_split`` rows per batter, pitcher hand, side and count.
    """
    helper_cols = {
        "pitch_rank": F.expr(_PITCH_ORDER_EXPR),
        "is_typed": F.isnotnull("pitch_type"),
    }
    return (
        _with_derived_measures(appearances)
        .withColumns(helper_cols)
        .groupingSets(
            [PROFILE_KEYS, ("batter", *_SPLIT_KEYS)], *PROFILE_KEYS, *_SPLIT_KEYS
        )
        .agg(
            *TOTALS.aggregates(),
            F.count_if("is_typed").alias("typed"),
            F.min("pitch_rank").alias("first_pitch"),
            (F.grouping("pitch_type") == 1).alias("is_split"),
        )
    )


def _split_aggregates(splits: Mapping[str, tuple[str | None, str]]) -> list[Column]:
    def build_aggregate(measure: str | None, condition: str) -> Column:
        return (
            pooled_mean(measure, condition)
            if measure
            else F.expr(f"sum(if({condition}, typed, NULL))")
        )

    return [build_aggregate(*split).alias(name) for name, split in splits.items()]


def compute_platoon_splits(totals: DataFrame) -> DataFrame:
    """Compute each batter's splits by pitcher hand from ``aggregate_totals_with_splits`` output."""
    hand_totals = totals.filter(F.col("p_throws").isin(*HANDS))
    return hand_totals.groupBy("batter").agg(*_split_aggregates(_HAND_SPLITS))


def _summarize_totals(totals: DataFrame) -> DataFrame:
    split_aggs = _split_aggregates(_COUNT_SPLITS | _HAND_SPLITS)
    grouped = with_profile(totals).groupBy("batter")
    return grouped.agg(
        *_overall_aggregates("NOT is_split"), _first_batting_side(), *split_aggs
    )


def compute_overall_stats(appearances: DataFrame) -> DataFrame:
    """Compute each batter's outcome, contact, discipline and situational metrics, and side."""
    summary = _summarize_totals(aggregate_totals_with_splits(appearances))
    return summary.selectExpr(
        "batter", "total_pitches_seen", *OVERALL_STATISTICS, "batter_side"
    )


def overall_summary(totals: DataFrame, players: DataFrame) -> DataFrame:
    """Build the 100-column batter summary: ratings, name, batting side and splits.

    ``totals`` is the output of ``aggregate_totals_with_splits``.
    """
    scored = _summarize_totals(totals).withColumns(scores(BATTER_SCORES))
    return with_batter_names(scored, players).selectExpr(
        "batter",
        "total_pitches_seen",
        *OVERALL_STATISTICS,
        "batter_side",
        "formatted_name",
        *SPLIT_COLUMNS,
        *WEIGHTED_RATES,
        *BATTER_SCORES,
    )
