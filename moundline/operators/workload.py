"""Pitcher workload and velocity fatigue metrics."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moundline.functions.rounding import round_half_even, to_thousandths
from moundline.operators.pitches import deduplicate_pitches, group_by_outing

PITCHES_PER_STAGE = 25
ACUTE_DAYS = 7
CHRONIC_DAYS = 28


def career_window() -> WindowSpec:
    """Return a per-pitcher window ordered by date. One row per day bounds the partition size."""
    return Window.partitionBy("pitcher").orderBy(F.unix_date("game_date"))


def with_trailing_load(daily_counts: DataFrame) -> DataFrame:
    """Add rest days and rolling pitch counts. Expects one row per pitcher and day."""
    rolling_counts = {
        f"pitches_{days}d": F.sum("pitch_count").over(
            career_window().rangeBetween(1 - days, 0)
        )
        for days in (ACUTE_DAYS, CHRONIC_DAYS)
    }
    rest_days = F.datediff("game_date", F.lag("game_date").over(career_window()))
    return daily_counts.withColumns({"days_since_last": rest_days, **rolling_counts})


def daily_workload(pitches: DataFrame) -> DataFrame:
    """Compute each pitcher's daily pitch count, rest days, and rolling 7- and 28-day counts."""
    valid_pitches = pitches.filter("pitcher IS NOT NULL")
    deduped = deduplicate_pitches(
        valid_pitches, "pitcher", "game_date", within=group_by_outing(valid_pitches)
    )
    daily_counts = deduped.groupBy("pitcher", "game_date").agg(
        F.count("*").alias("pitch_count")
    )
    return with_trailing_load(daily_counts)


def velocity_fatigue(
    pitches: DataFrame, stage_size: int = PITCHES_PER_STAGE
) -> DataFrame:
    """Compute the mean velocity change in each stage of a pitcher's outings.

    The baseline for a pitch is the same pitch type in the first stage of the same outing, so that
    a change in pitch mix is not mistaken for fatigue.
    """
    valid_pitches = pitches.filter("pitcher IS NOT NULL")
    outings = group_by_outing(valid_pitches)
    deduped = deduplicate_pitches(
        valid_pitches, "pitcher", "pitch_type", "release_speed", within=outings
    )
    stage_totals = (
        outings.with_row_number(deduped, ["at_bat_number", "pitch_number"], "number")
        .filter("pitch_type IS NOT NULL AND release_speed IS NOT NULL")
        .withColumn("stage", F.expr(f"int((number - 1) div {stage_size} + 1)"))
        .groupBy(*outings.keys, "pitch_type", "stage")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"sum({to_thousandths('release_speed')}) AS speed"),
        )
    )
    baseline_aggs = {
        f"fresh_{name}": F.max(F.when(F.col("stage") == 1, F.col(name)))
        for name in ("n", "speed")
    }
    velocity_change = (
        "sum((speed * fresh_n - fresh_speed * n) / fresh_n) / sum(n) / 1000"
    )
    return (
        outings.with_aggregates(stage_totals, baseline_aggs, split_by=["pitch_type"])
        .filter("fresh_n IS NOT NULL")
        .groupBy("pitcher", "stage")
        .agg(
            F.sum("n").alias("pitch_count"),
            F.count_distinct("game_pk").alias("outings"),
            round_half_even(velocity_change).alias("velocity_change"),
        )
    )
