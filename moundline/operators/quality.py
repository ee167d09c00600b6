"""Data quality checks for raw pitches, overlapping downloads and output tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundline.functions.aggregates import alias_columns
from moundline.functions.dates import season
from moundline.functions.flags import is_legal_count
from moundline.operators.ordering import Groups
from moundline.operators.pitches import nan_to_null, with_game_day
from moundline.operators.relational import union_all
from moundline.sources.schemas import (
    AT_BAT_KEY,
    PITCH_KEY,
    check_columns,
    create_empty_dataframe,
    quoted,
)

VALIDATION_RULES = (
    "missing_player",
    "unknown_batter",
    "missing_pitch_type",
    "missing_location",
    "nan_value",
    "bad_count",
    "bad_zone",
    "repeated_row",
    "sequence_gap",
)

_LOCATION_COLUMNS = ("plate_x", "plate_z", "sz_bot", "sz_top")


def _row_level_rules(pitches: DataFrame) -> dict[str, Column]:
    double_cols = [quoted(name) for name, dtype in pitches.dtypes if dtype == "double"]
    missing_location = " OR ".join(
        f"{name} IS NULL OR isnan({name})" for name in _LOCATION_COLUMNS
    )
    return {
        "missing_player": F.expr("pitcher IS NULL OR batter IS NULL"),
        "missing_pitch_type": F.expr("pitch_type IS NULL OR pitch_name IS NULL"),
        "missing_location": F.expr(missing_location),
        "nan_value": F.expr(
            " OR ".join(f"isnan({name})" for name in double_cols) or "false"
        ),
        "bad_count": ~is_legal_count(),
        "bad_zone": F.expr("(nanvl(sz_top, NULL) <= nanvl(sz_bot, NULL)) IS TRUE"),
    }


def find_invalid_pitches(pitches: DataFrame, players: DataFrame) -> DataFrame:
    """Return each invalid pitch's key, season, number of ``copies`` and violated ``rules``."""
    at_bats = Groups.of(pitches, AT_BAT_KEY)
    checked = pitches.select(
        *PITCH_KEY, season(), "batter", *alias_columns(_row_level_rules(pitches))
    )
    deduplicated = (
        at_bats.gather(checked)
        .groupBy(checked.columns)
        .agg(F.count("*").alias("copies"))
    )
    lagged = at_bats.with_previous(
        deduplicated, ["pitch_number"], {"previous": "pitch_number"}
    )
    cross_row_rules = {
        "unknown_batter": F.expr("batter IS NOT NULL AND key_mlbam IS NULL"),
        "repeated_row": F.expr("copies > 1"),
        "sequence_gap": F.expr(
            "pitch_number > 1 AND NOT previous <=> pitch_number - 1"
        ),
    }
    violated_rules = F.array_compact(
        F.array(*(F.when(F.col(rule), rule) for rule in VALIDATION_RULES))
    )
    return (
        lagged.join(players.select("key_mlbam"), F.expr("batter = key_mlbam"), "left")
        .withColumns(cross_row_rules)
        .filter(" OR ".join(VALIDATION_RULES))
        .select(*PITCH_KEY, "season", "copies", violated_rules.alias("rules"))
    )


def count_violations(pitches: DataFrame, invalid_pitches: DataFrame) -> DataFrame:
    """Count total rows and violations for each season and rule."""
    violations = (
        invalid_pitches.select("season", "copies", F.explode("rules").alias("rule"))
        .groupBy("season", "rule")
        .agg(F.expr("sum(copies - int(rule = 'repeated_row')) AS violations"))
    )
    return (
        pitches.groupBy(season())
        .agg(F.count("*").alias("row_count"))
        .withColumn("rule", F.explode(F.lit(list(VALIDATION_RULES))))
        .join(violations, ["season", "rule"], "left")
        .fillna(0, "violations")
    )


def summarize_datasets(
    spark: SparkSession, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the row count, column count and date range of each non-empty dataset."""
    schema = {"source": "string", "column_count": "int", "game_date": "date"}
    tagged = (
        check_columns(with_game_day(df), {"game_date": "date"}, name)
        .select(F.lit(name), F.lit(len(df.columns)), "game_date")
        .toDF(*schema)
        for name, df in datasets.items()
    )
    return (
        union_all([create_empty_dataframe(spark, schema), *tagged])
        .groupBy("source")
        .agg(
            F.count("*").alias("row_count"),
            F.max("column_count").alias("column_count"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )


def audit_overlap(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two downloads by pitch key over their overlapping date range.

    ``status`` is ``same``, ``changed`` (see ``changed_columns``), ``only_old`` or ``only_new``.
    """
    summaries = summarize_datasets(old.sparkSession, {"old": old, "new": new})
    num_non_empty, start, end = summaries.agg(
        F.count("*"), F.max("first_date"), F.min("last_date")
    ).first()
    in_overlap = (
        F.col("game_date").between(start, end) if num_non_empty == 2 else F.lit(False)
    )
    common_cols = set(old.columns).intersection(new.columns).difference(PITCH_KEY)
    compare_cols = {name: quoted(name) for name in sorted(common_cols)}

    def count_versions(download: DataFrame, side: str) -> DataFrame:
        overlap_df = nan_to_null(with_game_day(download).filter(in_overlap))
        version_counts = overlap_df.groupBy(*PITCH_KEY, *compare_cols.values()).agg(
            F.count("*").alias("_copies")
        )
        content = F.struct(*compare_cols.values()).alias(side)
        return version_counts.select(
            *PITCH_KEY, content, F.col("_copies").alias(f"{side}_copies")
        )

    diff_exprs = (
        F.when(F.expr(f"NOT old.{c} <=> new.{c}"), name)
        for name, c in compare_cols.items()
    )
    status = (
        F.when(F.isnull("new"), "only_old")
        .when(F.isnull("old"), "only_new")
        .when(F.size("differing") == 0, "same")
        .otherwise("changed")
    )
    return (
        count_versions(old, "old")
        .join(count_versions(new, "new"), list(PITCH_KEY), "full")
        .withColumn("differing", F.array_compact(F.array(*diff_exprs)))
        .withColumn("status", status)
        .selectExpr(
            *(f"bigint({key}) AS {key}" for key in PITCH_KEY),
            "coalesce(old_copies, 0) AS old_copies",
            "status",
            "CASE WHEN status = 'changed' THEN array_join(differing, ',') END AS changed_columns",
        )
    )


def reconcile_profile_totals(
    pitcher_summary: DataFrame,
    pitcher_profile: DataFrame,
    batter_summary: DataFrame,
    batter_profile: DataFrame,
) -> DataFrame:
    """Reconcile each player's overall pitch count with the sum over their pitch types.

    The totals differ by the number of pitches that have a ``pitch_type`` but no ``pitch_name``.
    """

    def select_counts(
        df: DataFrame, role: str, overall_expr: str, by_type_expr: str
    ) -> DataFrame:
        counts = (f"{overall_expr} AS overall", f"{by_type_expr} AS by_type")
        return df.selectExpr(f"'{role}' AS role", f"{role} AS player_id", *counts)

    pitch_counts = union_all(
        [
            select_counts(pitcher_summary, "pitcher", "total_pitches", "0"),
            select_counts(pitcher_profile, "pitcher", "0", "total_pitches"),
            select_counts(batter_summary, "batter", "total_pitches_seen", "0"),
            select_counts(batter_profile, "batter", "0", "pitches_seen"),
        ]
    )
    return (
        pitch_counts.groupBy("role", "player_id")
        .agg(
            F.sum("overall").alias("overall_total"),
            F.sum("by_type").alias("by_type_total"),
        )
        .withColumn("difference", F.expr("overall_total - by_type_total"))
        .withColumn("consistent", F.expr("difference = 0"))
    )
