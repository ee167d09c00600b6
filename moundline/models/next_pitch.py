"""Next-pitch type prediction.

The model multiplies a pitcher's pitch mix by two lifts: a league-wide lift for the count and
handedness matchup, and a per-pitcher lift for the previous pitch type. A lift is the ratio of
observed pitches to those expected from the pitch mixes alone. Training only aggregates counts and
the model is a set of tables, so neither is limited by the number of pitchers.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundline.functions.dates import season
from moundline.models.training import hold_out_latest_season
from moundline.operators.ordering import Groups
from moundline.operators.pitches import deduplicate_pitches
from moundline.sources.schemas import AT_BAT_KEY, PITCH_KEY
from moundline.sources.scratch import materialize
from moundline.sources.tables import write_tables

# Prior weight, in pitches, for smoothing each pitcher's mix toward the league mix.
MIX_PRIOR_PITCHES = 5
# Pseudocount added to the observed and expected counts to shrink each lift toward 1.
LIFT_PRIOR_PITCHES = 20

LIFT_CONTEXTS = {
    "situation_lift": ["situation"],
    "habit_lift": ["pitcher", "previous_type"],
}


def pitch_contexts(pitches: DataFrame) -> DataFrame:
    """Return pitches with a known pitcher and type, along with their pre-pitch context."""
    situation = F.expr("string(struct(balls, strikes, stand = p_throws)) AS situation")
    at_bats = Groups.of(pitches, AT_BAT_KEY)
    deduplicated = deduplicate_pitches(
        pitches, season(), "pitcher", "pitch_type", situation, within=at_bats
    )
    return (
        at_bats.with_previous(
            deduplicated, ["pitch_number"], {"previous_type": "pitch_type"}
        )
        .filter("pitcher IS NOT NULL AND pitch_type IS NOT NULL")
        .fillna("", "previous_type")
    )


def _collect_pitch_type_map(value_col: str) -> Column:
    return F.expr(
        f"map_from_entries(sort_array(collect_list(struct(pitch_type, {value_col}))))"
    )


def _aggregate_pitch_mix(usage: DataFrame, by: Sequence[str], prefix: str) -> DataFrame:
    return usage.groupBy(*by).agg(
        _collect_pitch_type_map("thrown").alias(f"{prefix}_mix"),
        F.sum("thrown").alias(f"{prefix}_total"),
        F.expr("min_by(pitch_type, struct(-thrown, pitch_type))").alias(
            f"{prefix}_favourite"
        ),
    )


def _sum_pitch_counts(counts: DataFrame, *by: str) -> DataFrame:
    return counts.groupBy(*dict.fromkeys(by)).agg(F.sum("thrown").alias("thrown"))


def _compute_lifts(
    counts: DataFrame, shares: DataFrame, context_cols: Sequence[str], output_col: str
) -> DataFrame:
    expected = (
        _sum_pitch_counts(counts, "pitcher", *context_cols)
        .join(shares, "pitcher")
        .selectExpr(
            *context_cols, "pitch_type", "0 AS thrown", "thrown * share AS expected"
        )
    )
    observed = counts.selectExpr(
        *context_cols, "pitch_type", "thrown", "0D AS expected"
    )
    lift = (F.sum("thrown") + LIFT_PRIOR_PITCHES) / (
        F.sum("expected") + LIFT_PRIOR_PITCHES
    )
    lifts = (
        observed.union(expected)
        .groupBy(*context_cols, "pitch_type")
        .agg(lift.alias("lift"))
    )
    return lifts.groupBy(*context_cols).agg(
        _collect_pitch_type_map("lift").alias(output_col)
    )


def fit(contexts: DataFrame, model_dir: str) -> dict[str, DataFrame]:
    """Aggregate the model tables, write them to ``model_dir`` and return the reloaded tables."""
    grouped = contexts.groupBy("pitcher", "situation", "previous_type", "pitch_type")
    counts = materialize(grouped.agg(F.count("*").alias("thrown")))
    usage = _sum_pitch_counts(counts, "pitcher", "pitch_type")
    share = F.col("thrown") / F.sum("thrown").over(Window.partitionBy("pitcher"))
    shares = usage.select("pitcher", "pitch_type", share.alias("share"))
    tables = {
        "league": _aggregate_pitch_mix(
            _sum_pitch_counts(counts, "pitch_type"), [], "league"
        ),
        "own": _aggregate_pitch_mix(usage, ["pitcher"], "own"),
        **{
            name: _compute_lifts(counts, shares, keys, name)
            for name, keys in LIFT_CONTEXTS.items()
        },
    }
    return write_tables(tables, model_dir)


def predict(model: Mapping[str, DataFrame], contexts: DataFrame) -> DataFrame:
    """Predict each pitch's type and probability, with the pitcher's most-used type as baseline."""
    joined = (
        contexts.withColumn("league", model["league"].select(F.struct("*")).scalar())
        .select("*", "league.*")
        .filter("league_total > 0")
        .join(model["own"], "pitcher", "left")
    )
    for name, join_keys in LIFT_CONTEXTS.items():
        joined = joined.join(model[name], join_keys, "left")
    mix_expr = (
        f"(coalesce(own_mix[kind], 0) + {MIX_PRIOR_PITCHES} * thrown / league_total)"
    )
    weight_expr = " * ".join(
        [mix_expr, *(f"coalesce({name}[kind], 1D)" for name in LIFT_CONTEXTS)]
    )
    weights = F.expr(
        f"map_values(transform_values(league_mix, (kind, thrown) -> {weight_expr}))"
    )
    argmax_expr = "int(array_position(weights, array_max(weights)))"
    return joined.withColumn("weights", weights).selectExpr(
        *PITCH_KEY,
        "pitcher",
        "pitch_type",
        "coalesce(own_favourite, league_favourite) AS baseline_type",
        f"element_at(map_keys(league_mix), {argmax_expr}) AS predicted_type",
        "array_max(weights) / aggregate(weights, 0D, (a, b) -> a + b) AS probability",
    )


def next_pitch_predictions(pitches: DataFrame, model_dir: str) -> DataFrame:
    """Train on prior seasons and use the saved model to predict each pitch in the latest season."""
    # Partitioning the write by season would add a full shuffle, with tasks sorting millions of rows.
    train_df, test_df = hold_out_latest_season(materialize(pitch_contexts(pitches)))
    return predict(fit(train_df, model_dir), test_df)
