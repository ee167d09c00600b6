"""League-wide metrics per season, computed directly from pitch-level data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundline.functions.aggregates import rounded_means, share_of_total
from moundline.functions.dates import season
from moundline.operators.pitches import deduplicate_pitches, nan_to_null

QUANTILE_METRICS = ("release_speed", "release_spin_rate", "launch_speed")
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def select_woba_results(pitches: DataFrame, *columns: str) -> DataFrame:
    """Return completed plate appearances that have a wOBA value, deduplicated."""
    woba_results = pitches.filter(
        "events IS NOT NULL AND woba_value IS NOT NULL AND NOT isnan(woba_value)"
    )
    return deduplicate_pitches(woba_results, "woba_value", *columns)


def pitch_mix_by_season(flagged_pitches: DataFrame) -> DataFrame:
    """Aggregate usage, velocity and effectiveness by season and pitch type."""
    metrics = {
        "avg_velocity": "release_speed",
        "csw_rate": "is_called_strike OR is_whiff",
    }
    return (
        flagged_pitches.filter("pitch_type IS NOT NULL")
        .groupBy(season(), "pitch_type")
        .agg(
            F.count("*").alias("total_pitches"),
            F.count_distinct("pitcher").alias("num_pitchers"),
            *rounded_means(**metrics),
        )
        .withColumn("usage_pct", share_of_total("total_pitches", ["season"], scale=100))
        .select(
            "season",
            "pitch_type",
            "total_pitches",
            "num_pitchers",
            "usage_pct",
            *metrics,
        )
    )


def park_factors(pitches: DataFrame) -> DataFrame:
    """Compute wOBA in each team's home games as a percentage of its road-game wOBA, per season."""
    exploded_teams = F.posexplode(F.array("home_team", "away_team")).alias(
        "away", "team"
    )
    home_woba, road_woba = (
        F.when(F.col("away") == away, F.col("woba_value")) for away in (0, 1)
    )
    return (
        select_woba_results(pitches, "game_date", "home_team", "away_team")
        .select(season(), "woba_value", exploded_teams)
        .groupBy("season", "team")
        .agg(
            F.count(home_woba).alias("home_results"),
            F.count(road_woba).alias("road_results"),
            F.avg(home_woba).alias("home_woba"),
            F.avg(road_woba).alias("road_woba"),
        )
        .filter("team IS NOT NULL AND home_results > 0")
        .withColumn("park_factor", F.expr("try_divide(100 * home_woba, road_woba)"))
    )


def pitch_quantiles(pitches: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate percentiles of release speed, spin and exit velocity by season and pitch type.

    Only fixed-size sketches are shuffled, and each estimate is a value present in the data.
    """
    summary_aggs = [
        F.struct(
            F.count(metric).alias("n"),
            F.percentile_approx(
                metric, list(QUANTILES.values()), int(1 / rank_error)
            ).alias("at"),
        ).alias(metric)
        for metric in QUANTILE_METRICS
    ]
    quantile_exprs = [
        f"summary.at[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    typed_pitches = pitches.filter("pitch_type IS NOT NULL")
    return (
        nan_to_null(typed_pitches.select(season(), "pitch_type", *QUANTILE_METRICS))
        .groupBy("season", "pitch_type")
        .agg(*summary_aggs)
        .unpivot(["season", "pitch_type"], list(QUANTILE_METRICS), "metric", "summary")
        .filter("summary.n > 0")
        .selectExpr("season", "pitch_type", "metric", "summary.n", *quantile_exprs)
    )


def estimate_distinct_players(pitches: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct pitcher, batter and matchup counts per month, per season and overall.

    HyperLogLog sketches are built once per month and merged for the longer periods. With
    ``2 ** precision`` registers, the standard error is 0.8 percent by default.
    """
    has_both_players = F.isnotnull("pitcher") & F.isnotnull("batter")
    sketch_inputs = {
        "pitchers": F.col("pitcher").cast("bigint"),
        "batters": F.col("batter").cast("bigint"),
        "matchups": F.when(has_both_players, F.xxhash64("pitcher", "batter")),
    }
    monthly_sketches = pitches.groupBy(
        F.trunc("game_date", "month").alias("month")
    ).agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(value, precision).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    periods = F.expr(
        "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )
