"""Players' results split by handedness, count and situation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundline.functions.aggregates import mean, rounded_means, share_of_total
from moundline.functions.flags import HANDS, LEGAL_COUNTS, is_legal_count
from moundline.operators.relational import pivot_metrics

# Measures averaged in the batter and pitcher handedness splits.
BATTER_HAND_MEASURES = (
    "woba_value",
    "estimated_woba_using_speedangle",
    "launch_speed",
    "launch_angle",
    "is_barrel",
    "is_hard_contact",
    "is_power_contact",
    "swung_at",
    "is_whiff",
    "is_chase",
    "is_ground_ball",
    "is_line_drive",
    "is_fly_ball",
)
PITCHER_SIDE_MEASURES = (
    "woba_value",
    "estimated_woba_using_speedangle",
    "launch_speed",
    "is_barrel",
    "is_whiff",
    "is_chase",
)

# Maps each per-count batter metric to its source column.
BATTER_COUNT_MEASURES = {
    "woba": "woba_value",
    "swing_rate": "swung_at",
    "whiff_rate": "is_whiff",
}

SITUATIONS = {
    "all": "true",
    "bases_empty": "runners_on = 0",
    "risp": "risp",
    "high_leverage": "high_leverage",
}


def batter_hand_stats(appearances: DataFrame) -> DataFrame:
    """Aggregate plate appearances by batter and pitcher handedness."""
    return (
        appearances.filter("p_throws IS NOT NULL")
        .groupBy("batter", "p_throws")
        .agg(
            F.count("pitch_type").alias("pitches_faced"),
            *(mean(measure).alias(measure) for measure in BATTER_HAND_MEASURES),
        )
    )


def batter_vs_hand(appearances: DataFrame) -> DataFrame:
    """Pivot each batter's stats by pitcher handedness, with nulls for a hand never faced."""
    metrics = ("pitches_faced", *BATTER_HAND_MEASURES)
    return pivot_metrics(
        batter_hand_stats(appearances), "batter", "p_throws", HANDS, metrics
    )


def pitcher_vs_side(appearances: DataFrame) -> DataFrame:
    """Pivot each pitcher's stats by batter side, with nulls for a side never faced."""
    stats = appearances.groupBy("pitcher", "stand").agg(
        F.count("pitch_type").alias("total_pitches"),
        *(mean(measure).alias(measure) for measure in PITCHER_SIDE_MEASURES),
    )
    return pivot_metrics(
        stats, "pitcher", "stand", HANDS, ("total_pitches", *PITCHER_SIDE_MEASURES)
    )


def batter_count_stats(appearances: DataFrame) -> DataFrame:
    """Aggregate each batter's results by the at-bat's final count, including illegal counts."""
    return (
        appearances.filter("balls IS NOT NULL AND strikes IS NOT NULL")
        .groupBy("batter", "balls", "strikes")
        .agg(
            F.count("pitch_type").alias("pitches_seen"),
            *rounded_means(
                woba="woba_value",
                avg_exit_velocity="launch_speed",
                swing_rate="swung_at",
                whiff_rate="is_whiff",
                chase_rate="is_chase",
                zone_rate_seen="in_zone",
            ),
        )
    )


def batter_count_features(count_stats: DataFrame) -> DataFrame:
    """Pivot wOBA, swing rate and whiff rate by legal count, into columns like ``woba_3_1``."""
    labelled = count_stats.withColumn(
        "label", F.expr("concat(bigint(balls), '_', bigint(strikes))")
    )
    labels = [f"{balls}_{strikes}" for balls, strikes in LEGAL_COUNTS]
    return pivot_metrics(
        labelled, "batter", "label", labels, list(BATTER_COUNT_MEASURES)
    )


def pitcher_count_tendencies(flagged_pitches: DataFrame) -> DataFrame:
    """Compute each pitcher's pitch-type usage and results per legal count, over all pitches."""
    group_keys = ("pitcher", "balls", "strikes")
    metrics = {
        "zone_rate": "in_zone",
        "whiff_rate": "is_whiff",
        "avg_velocity": "release_speed",
    }
    return (
        flagged_pitches.filter("pitcher IS NOT NULL AND pitch_type IS NOT NULL")
        .filter(is_legal_count())
        .groupBy(*group_keys, "pitch_type")
        .agg(F.count("*").alias("total_pitches"), *rounded_means(**metrics))
        .withColumn("usage_share", share_of_total("total_pitches", group_keys))
        .select(*group_keys, "pitch_type", "total_pitches", "usage_share", *metrics)
    )


def batter_situational_splits(appearances: DataFrame) -> DataFrame:
    """Aggregate each batter's results by situation. A plate appearance can match several."""
    situations = F.array(
        *(F.when(F.expr(condition), name) for name, condition in SITUATIONS.items())
    )
    return (
        appearances.withColumn("situation", F.explode(situations))
        .filter("situation IS NOT NULL")
        .groupBy("batter", "situation")
        .agg(
            F.count("*").alias("appearances"),
            *rounded_means(
                woba="woba_value",
                avg_exit_velocity="launch_speed",
                whiff_rate="is_whiff",
                chase_rate="is_chase",
            ),
        )
    )
