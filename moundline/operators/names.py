"""Player lookups: by id in the player register, and by name pattern in the profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundline.functions.text import format_last_first, matches_regex
from moundline.operators.relational import union_all
from moundline.sources.scratch import materialize

# Patterns are inlined as literals so that each is compiled once per task rather than per row.
# Longer lists take several passes, which keeps the generated code small.
PATTERNS_PER_PASS = 200


def registered_batters(appearances: DataFrame, players: DataFrame) -> DataFrame:
    """Filter the player register to players who batted."""
    batter_ids = appearances.select("batter").distinct()
    return players.join(batter_ids, F.col("key_mlbam") == F.col("batter"), "left_semi")


def format_player_names(players: DataFrame) -> DataFrame:
    """Return register rows keyed by ``batter``, with the name formatted as 'Last, First'."""
    formatted_name = format_last_first("name_last", "name_first").alias(
        "formatted_name"
    )
    return players.select(
        F.col("key_mlbam").alias("batter"), "name_last", "name_first", formatted_name
    )


def with_batter_names(df: DataFrame, players: DataFrame) -> DataFrame:
    """Add ``formatted_name``, which is null for a batter who is not in the register."""
    return df.join(
        format_player_names(players).select("batter", "formatted_name"),
        "batter",
        "left",
    )


def distinct_players(appearances: DataFrame) -> DataFrame:
    """Return the profiled players: one row per batter id, and one per pitcher id and name."""
    unpivot_expr = """inline(array(
        named_struct('role', 'pitcher', 'player_id', pitcher, 'player_name', player_name),
        named_struct('role', 'batter', 'player_id', batter, 'player_name', NULL)))"""
    return appearances.selectExpr(unpivot_expr).distinct()


def find_by_name(
    profile: DataFrame,
    pattern: str | None,
    name_col: str = "player_name",
    ignore_case: bool = True,
) -> DataFrame:
    """Return the rows whose ``name_col`` contains a match for the regular expression."""
    return profile.filter(matches_regex(name_col, pattern, ignore_case=ignore_case))


def run_searches(
    profile: DataFrame,
    name_col: str,
    searches: DataFrame,
    pattern_col: str,
    *,
    ignore_case: bool
) -> DataFrame:
    """Join each ``search_id`` to profile rows whose ``name_col`` matches its ``pattern_col``."""
    searches = searches.select("search_id", F.col(pattern_col).alias("_pattern"))
    patterns = sorted(searches.agg(F.collect_set("_pattern")).first()[0]) or [None]
    if len(patterns) > PATTERNS_PER_PASS:
        profile = materialize(profile)
    match_exprs = [
        F.when(
            matches_regex(name_col, pattern, ignore_case=ignore_case),
            F.lit(pattern).cast("string"),
        )
        for pattern in patterns
    ]
    matches = union_all(
        profile.withColumn(
            "_pattern",
            F.explode(F.array(*match_exprs[start : start + PATTERNS_PER_PASS])),
        )
        for start in range(0, len(match_exprs), PATTERNS_PER_PASS)
    )
    return searches.join(matches, "_pattern").drop("_pattern")


def search_pitchers(profile: DataFrame, searches: DataFrame) -> DataFrame:
    """Return pitchers matching each saved search, ignoring case, with row and pitch counts."""
    pitchers = profile.groupBy("pitcher", "player_name").agg(
        F.count("*").alias("profile_rows"),
        F.sum("total_pitches").alias("total_pitches"),
    )
    return run_searches(
        pitchers, "player_name", searches, "pitcher_name", ignore_case=True
    )
