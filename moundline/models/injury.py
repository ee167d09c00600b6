"""Injury risk model based on workload and velocity loss.

With injured list data, the model predicts whether a stint starts soon after an appearance. Tracking
data does not record injuries, so without the list it uses a proxy label: a regularly used pitcher
who is then absent for weeks during the regular season. The proxy cannot distinguish injuries from
demotions or releases. In both cases the output is a screening aid, not a diagnosis.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundline.functions.dates import season
from moundline.functions.rounding import round_half_even, to_thousandths
from moundline.models.training import SeasonSplit, TreeModel, split_latest_season
from moundline.operators.pitches import deduplicate_pitches, group_by_outing
from moundline.operators.workload import (
    ACUTE_DAYS,
    CHRONIC_DAYS,
    career_window,
    with_trailing_load,
)

ABSENCE_DAYS = 21
SPEED_BASELINE_DAYS = 365

_PITCHER_DAY_KEY = ("pitcher", "game_date")
RISK_FEATURES = (
    "pitch_count",
    "days_since_last",
    "pitches_7d",
    "pitches_28d",
    "load_ratio",
    "velocity_change",
)
RISK_MODEL = TreeModel(
    RISK_FEATURES, {"p_sidelined": "sidelined"}, key=_PITCHER_DAY_KEY
)


def _daily_speed(pitches: DataFrame) -> DataFrame:
    """Compute pitcher-day pitch counts and velocity change from trailing-year pitch-type means."""
    valid_pitches = pitches.filter("pitcher IS NOT NULL")
    pitch_type_totals = (
        deduplicate_pitches(
            valid_pitches,
            *_PITCHER_DAY_KEY,
            "pitch_type",
            "release_speed",
            within=group_by_outing(valid_pitches),
        )
        .groupBy(*_PITCHER_DAY_KEY, "pitch_type")
        .agg(
            F.count("*").alias("thrown"),
            F.count("release_speed").alias("timed"),
            F.expr(f"sum({to_thousandths('release_speed')}) AS speed"),
        )
    )
    baseline_window = (
        Window.partitionBy("pitcher", "pitch_type")
        .orderBy(F.unix_date("game_date"))
        .rangeBetween(-SPEED_BASELINE_DAYS, -1)
    )
    baseline_speed = F.try_divide(
        F.sum("speed").over(baseline_window), F.sum("timed").over(baseline_window)
    )
    change_expr = (
        "try_divide(sum(speed - timed * usual), 1e3 * sum(nvl2(usual, timed, NULL)))"
    )
    return (
        pitch_type_totals.withColumn(
            "usual", F.when(F.isnotnull("pitch_type"), baseline_speed)
        )
        .groupBy(*_PITCHER_DAY_KEY)
        .agg(
            F.sum("thrown").alias("pitch_count"),
            round_half_even(change_expr).alias("velocity_change"),
        )
    )


def _with_absence_labels(features: DataFrame, pitches: DataFrame) -> DataFrame:
    # Most teams miss the playoffs, so absences are only meaningful in the regular season.
    last_day = F.expr(
        "coalesce(max(game_date) FILTER (WHERE game_type = 'R'), max(game_date))"
    )
    season_ends = pitches.groupBy(season()).agg(last_day.alias("last_day"))
    season_end_map = season_ends.agg(
        F.map_from_entries(F.collect_list(F.struct("*")))
    ).scalar()
    is_observable = (F.col("days_since_last") <= ABSENCE_DAYS) & (
        F.datediff(season_end_map[F.col("season")], "game_date") >= ABSENCE_DAYS
    )
    days_to_next = F.datediff(F.lead("game_date").over(career_window()), "game_date")
    flagged = features.withColumn(
        "absent", F.coalesce(days_to_next > ABSENCE_DAYS, F.lit(True))
    )
    return flagged.withColumn("sidelined", F.when(is_observable, F.col("absent")))


def _with_injury_stint_labels(features: DataFrame, stints: DataFrame) -> DataFrame:
    valid_stints = stints.filter("first_day <= coalesce(last_day, first_day)")
    # collect_set is bounded: it holds at most one entry per calendar day for each player.
    start_dates = valid_stints.groupBy(F.col("player_id").alias("pitcher")).agg(
        F.collect_set("first_day").alias("starts")
    )
    has_upcoming_stint = F.exists(
        "starts", lambda day: F.datediff(day, "game_date").between(1, ABSENCE_DAYS)
    )
    is_observable = (
        F.datediff(valid_stints.agg(F.max("first_day")).scalar(), "game_date")
        >= ABSENCE_DAYS
    )
    label = F.when(is_observable, has_upcoming_stint.eqNullSafe(True))
    return features.join(start_dates, "pitcher", "left").withColumn("sidelined", label)


def pitcher_days(pitches: DataFrame, stints: DataFrame | None = None) -> DataFrame:
    """Build risk features and the ``sidelined`` label for each pitcher and game date.

    The label is null when the outcome is unobservable. With ``stints``, this applies to the final
    weeks of the injured list data. Otherwise it applies to the final weeks of the regular season,
    the playoffs, and days when the pitcher was not already in regular use.
    """
    load_ratio = f"(pitches_7d / {ACUTE_DAYS}) / (pitches_28d / {CHRONIC_DAYS})"
    features = with_trailing_load(_daily_speed(pitches)).withColumns(
        {"season": season(), "load_ratio": F.expr(load_ratio)}
    )
    labelled = (
        _with_absence_labels(features, pitches)
        if stints is None
        else _with_injury_stint_labels(features, stints)
    )
    return labelled.select(*_PITCHER_DAY_KEY, "season", *RISK_FEATURES, "sidelined")


def injury_risk(
    pitches: DataFrame, model_dir: str, stints: DataFrame | None = None
) -> DataFrame:
    """Predict the probability of being sidelined after each pitcher-day in the latest season."""
    train_df, test_df = split_latest_season(pitcher_days(pitches, stints))
    split = SeasonSplit(train_df.filter("sidelined IS NOT NULL"), test_df)
    scored = RISK_MODEL.fit_and_score(split, model_dir)
    return scored.drop("season").withColumnRenamed("p_sidelined", "injury_risk")
