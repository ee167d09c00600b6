"""Transform raw downloads into enriched pitches and the plate appearances used for profiles."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundline.functions import flags
from moundline.functions.dates import normalize_date, season
from moundline.functions.flags import DEFAULT_THRESHOLDS, Thresholds
from moundline.operators.ordering import Groups, first_per_key, with_global_row_number
from moundline.operators.relational import union_all
from moundline.operators.wide import with_lag_columns
from moundline.sources.schemas import (
    AT_BAT_KEY,
    CORE_COLUMNS,
    KEY_COLUMNS,
    PITCH_COLUMNS,
    PITCH_KEY,
    check_columns,
    quoted,
)

# The events that profiles are built from. Routine outs are excluded, so a profile's wOBA is
# higher than conventional wOBA.
PROFILED_EVENTS = (
    "single",
    "double",
    "triple",
    "home_run",
    "walk",
    "strikeout",
    "force_out",
    "fielders_choice_out",
    "grounded_into_double_play",
)

# Pitch-type profiles only include pitches that have both a type code and a name.
IS_LABELLED = "pitch_type IS NOT NULL AND pitch_name IS NOT NULL"

PREVIOUS_PITCH_COLUMNS = {
    "prev_pitch_type": "pitch_type",
    "prev_pitch_result": "description",
    "prev_strike": "is_strike",
}

# Above this row count, enrichment shuffles pitches in compressed batches.
MAX_WINDOWED_PITCHES = 1_000_000


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns; Spark sorts NaN above every number."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    )


def with_game_day(download: DataFrame) -> DataFrame:
    """Normalize ``game_date`` to a date, regardless of its source type."""
    stored_type = dict(download.dtypes).get("game_date", "date")
    if stored_type == "date":
        return download
    return download.withColumn("game_date", normalize_date("game_date", stored_type))


def union_downloads(downloads: Mapping[str, DataFrame]) -> DataFrame:
    """Union named downloads, handling schema drift and keeping every row.

    Columns are matched by name, missing columns are null, numeric types are widened and NaN
    becomes null. Known columns come first and the rest follow alphabetically, so the order of
    the inputs does not matter.
    """
    if not downloads:
        raise ValueError("there are no downloads to combine")
    combined = union_all(
        with_game_day(check_columns(df, KEY_COLUMNS, name))
        for name, df in downloads.items()
    )
    present_cols = set(combined.columns)
    column_order = [name for name in PITCH_COLUMNS if name in present_cols]
    column_order += sorted(present_cols.difference(PITCH_COLUMNS))
    return nan_to_null(combined.selectExpr(*map(quoted, column_order)))


def list_seasons(pitches: DataFrame) -> list[int]:
    """Return the distinct seasons in ``pitches``, in ascending order."""
    return sorted(pitches.agg(F.collect_set(season())).first()[0])


def deduplicate_pitches(
    pitches: DataFrame, *columns: Column | str, within: Groups | None = None
) -> DataFrame:
    """Select the pitch key and ``columns``, dropping duplicates from overlapping downloads.

    Duplicates are identical, so only these columns need shuffling. Pass the next step's grouping
    as ``within`` so that it reuses this shuffle.
    """
    df = nan_to_null(pitches.select(*PITCH_KEY, *columns))
    return (within.gather(df) if within else df).distinct()


def group_by_outing(pitches: DataFrame) -> Groups:
    """Group pitches by outing, meaning one pitcher in one game."""
    return Groups.of(pitches, ["game_pk", "pitcher"])


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest feed message for each pitch."""
    return first_per_key(messages, PITCH_KEY, [F.desc("sent_at"), F.desc("message_id")])


def with_pitch_position(pitches: DataFrame) -> DataFrame:
    """Prepend ``position``, a global row number ordered by game, at-bat and pitch."""
    order_by = [F.asc_nulls_last(key) for key in PITCH_KEY]
    numbered = with_global_row_number(
        pitches, order_by, crowded=Groups.of(pitches, PITCH_KEY).crowded
    )
    return numbered.selectExpr("position", *map(quoted, pitches.columns))


def with_pitch_flags(
    pitches: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the zone, result, count, base-state and leverage features without a shuffle."""
    return (
        nan_to_null(check_columns(pitches, CORE_COLUMNS, "pitches"))
        .withColumns(flags.zone_flag(limits) | flags.result_flags())
        .withColumns(
            flags.chase_flag()
            | flags.barrel_flag(limits)
            | flags.count_context(limits)
            | flags.base_state()
        )
        .withColumns(flags.leverage_flag(limits))
    )


def _version_order(flagged: DataFrame) -> list[Column]:
    return [
        F.col("pitch_type"),
        F.col("description"),
        F.xxhash64(*map(quoted, flagged.columns)),
    ]


def with_previous_pitch(flagged: DataFrame, at_bats: Groups | None = None) -> DataFrame:
    """Add the pitch type and result of the at-bat's previous row, which may be a duplicate.

    Conflicting versions of a pitch are ordered by content, so the output is deterministic.
    Pass ``at_bats`` if each at-bat's rows are already in the same partition.
    """
    order_by = [F.asc_nulls_last("pitch_number"), *_version_order(flagged)]
    if at_bats is None:
        at_bats = Groups.of(flagged, AT_BAT_KEY)
        flagged = at_bats.gather(flagged)
    return at_bats.with_previous(flagged, order_by, PREVIOUS_PITCH_COLUMNS)


def enrich(pitches: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Build the pitch-level table by adding all 17 derived columns to every pitch.

    The shuffle partitions by game, since rows from the same game compress well together.
    """
    games = Groups.of(check_columns(pitches, CORE_COLUMNS, "pitches"), ["game_pk"])
    if games.size > MAX_WINDOWED_PITCHES and not games.crowded:
        flagged = with_pitch_flags(pitches, limits)
        order_by = [
            F.isnull("pitch_number"),
            F.col("pitch_number"),
            *_version_order(flagged),
        ]
        return with_lag_columns(
            flagged, AT_BAT_KEY, order_by, PREVIOUS_PITCH_COLUMNS, games.tasks(pitches)
        )
    flagged = with_pitch_flags(games.gather(pitches), limits)
    return with_previous_pitch(
        flagged, None if games.crowded else replace(games, keys=AT_BAT_KEY)
    )


def plate_appearances(
    flagged: DataFrame,
    events: Sequence[str] | None = PROFILED_EVENTS,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Filter to pitches with both player ids that ended in one of ``events``; add batting flags.

    ``flagged`` is the stored pitch-level table or the output of ``with_pitch_flags``. With
    ``events=None`` every pitch with a non-null pitcher and batter is kept.
    """
    filtered = flagged.filter("pitcher IS NOT NULL AND batter IS NOT NULL")
    if events is not None:
        filtered = filtered.filter(F.col("events").isin(*events))
    return filtered.withColumns(
        flags.competitive_flag()
        | flags.contact_flags(limits)
        | flags.batted_ball_flags(limits)
        | flags.swing_flags()
    )
