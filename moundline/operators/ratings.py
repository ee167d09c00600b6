"""Opponent-adjusted wOBA: a ridge regression with one effect per pitcher and per batter.

There is one coefficient per player, too many for a solver that holds them on one machine. The
normal equations are solved by conjugate gradients with the solver state in a DataFrame: each
iteration joins it to the matchups and collects only three scalars to the driver. The update
follows Chronopoulos and Gear (1989), which computes those scalars in a single pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundline.operators.league import select_woba_results
from moundline.sources.scratch import ScratchTables, materialize

RIDGE_PENALTY = 200.0
TOLERANCE = 1e-4
MAX_ITERATIONS = 500

_PLAYER_KEYS = ["role", "player_id"]
_NEGLIGIBLE_RATING = 1e-6


def _aggregate_matchups(pitches: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Sum the results of each pitcher-batter pair, returning one row for each side of the pair."""
    valid_pitches = pitches.filter("pitcher IS NOT NULL AND batter IS NOT NULL")
    matchups = scratch.store(
        select_woba_results(valid_pitches, "pitcher", "batter")
        .groupBy("pitcher", "batter")
        .agg(F.count("*").alias("meetings"), F.sum("woba_value").alias("value"))
    )
    stack_expr = """stack(2, 'pitcher', pitcher, 'batter', batter, 'batter', batter, 'pitcher', pitcher)
               AS (role, player_id, opponent_role, opponent_id)"""
    return matchups.selectExpr(stack_expr, "meetings", "value")


def _initialize_ratings(matchups: DataFrame, penalty: float) -> DataFrame:
    """Build the initial solver state, with every player rated at the league mean."""
    league_mean = matchups.agg(F.expr("sum(value) / sum(meetings)")).first()[0] or 0.0
    return (
        matchups.groupBy(_PLAYER_KEYS)
        .agg(F.sum("meetings").alias("appearances"), F.sum("value").alias("total"))
        .withColumns(
            {
                "weight": F.col("appearances") + penalty,
                "rating": F.lit(league_mean),
                "residual": F.col("total") - league_mean * F.col("appearances"),
                "direction": F.lit(0.0),
                "shift": F.lit(0.0),
            }
        )
    )


def _with_matrix_vector_product(players: DataFrame, matchups: DataFrame) -> DataFrame:
    """Add the preconditioned residual (``nudge``) and its matrix-vector product (``response``)."""
    preconditioned = players.withColumn("nudge", F.expr("residual / weight"))
    opponents = preconditioned.selectExpr(
        "role AS opponent_role", "player_id AS opponent_id", "nudge"
    )
    off_diagonal = (
        matchups.join(opponents, ["opponent_role", "opponent_id"])
        .groupBy(_PLAYER_KEYS)
        .agg(F.expr("sum(meetings * nudge) AS pull"))
    )
    product = F.expr("weight * nudge + pull")
    return (
        preconditioned.join(off_diagonal, _PLAYER_KEYS)
        .withColumn("response", product)
        .drop("pull")
    )


def _apply_solver_step(
    players: DataFrame, step_size: float, momentum: float
) -> DataFrame:
    with_direction = players.withColumns(
        {
            "direction": F.col("nudge") + momentum * F.col("direction"),
            "shift": F.col("response") + momentum * F.col("shift"),
        }
    )
    return with_direction.withColumns(
        {
            "rating": F.col("rating") + step_size * F.col("direction"),
            "residual": F.col("residual") - step_size * F.col("shift"),
        }
    )


def _solve_ratings(
    matchups: DataFrame, penalty: float, tolerance: float, scratch: ScratchTables
) -> DataFrame:
    prev_norm_sq = step_size = None
    players = checkpoint = scratch.store(_initialize_ratings(matchups, penalty))
    for _ in range(MAX_ITERATIONS):
        players = scratch.store(_with_matrix_vector_product(players, matchups))
        scratch.release(checkpoint)
        checkpoint = players
        # The matrix is diagonally dominant by `penalty`, so each rating's error is bounded by the
        # largest absolute residual divided by `penalty`.
        norm_sq, curvature, relative_error = players.agg(
            F.expr("sum(residual * nudge)"),
            F.expr("sum(response * nudge)"),
            F.expr(
                f"max(abs(residual)) / greatest(min(abs(rating)), {_NEGLIGIBLE_RATING})"
            )
            / penalty,
        ).first()
        if relative_error is None or relative_error <= tolerance:
            return players
        momentum = norm_sq / prev_norm_sq if prev_norm_sq else 0.0
        step_size = norm_sq / (
            curvature - (momentum * norm_sq / step_size if momentum else 0.0)
        )
        players = _apply_solver_step(players, step_size, momentum)
        prev_norm_sq = norm_sq
    raise ArithmeticError(f"the ratings did not settle within {MAX_ITERATIONS} steps")


def opponent_adjusted_woba(
    pitches: DataFrame, penalty: float = RIDGE_PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Estimate each player's wOBA against average opponents, shrunk toward the league mean.

    ``penalty`` acts like that many extra league-average results per player. Every rating is
    guaranteed to be within the relative ``tolerance`` of the exact solution.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive, or the ratings are not unique")
    with ScratchTables(pitches.sparkSession) as scratch:
        ratings = _solve_ratings(
            _aggregate_matchups(pitches, scratch), penalty, tolerance, scratch
        ).selectExpr(
            *_PLAYER_KEYS,
            "appearances",
            "total / appearances AS raw_woba",
            "rating AS adjusted_woba",
        )
        return materialize(ratings)
