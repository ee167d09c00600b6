"""Pitch-level flags for location, result, count, game situation and contact quality.

Flag builders return named columns for ``DataFrame.withColumns``. String predicates are false for
null input. Numeric predicates are null when they cannot be determined, so a rate such as the
barrel rate is per measured batted ball rather than per plate appearance.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The values of `description` that set each flag. The lists differ on purpose: a foul tip is
# contact and a swing, but neither a strike nor a chase.
RESULT_DESCRIPTIONS = {
    "is_strike": ("called_strike", "swinging_strike", "foul"),
    "is_whiff": ("swinging_strike",),
    "is_contact": ("hit_into_play", "hit_into_play_no_out", "foul", "foul_tip"),
    "is_called_strike": ("called_strike",),
}
CHASE_DESCRIPTIONS = (
    "swinging_strike",
    "foul",
    "hit_into_play",
    "hit_into_play_no_out",
)
SWING_DESCRIPTIONS = {
    "swung_at": ("swinging_strike", "foul_tip", "foul", "hit_into_play"),
    "swung_and_missed": ("swinging_strike",),
    "made_contact": ("foul_tip", "foul", "hit_into_play"),
}

# The values of `events` that make a plate appearance a hit, a strikeout or a walk.
OUTCOME_EVENTS = {
    "hit": ("single", "double", "triple", "home_run"),
    "strikeout": ("strikeout", "strikeout_double_play"),
    "walk": ("walk",),
}

MAX_BALLS = 3
MAX_STRIKES = 2
LEGAL_COUNTS = tuple(
    (balls, strikes)
    for balls in range(MAX_BALLS + 1)
    for strikes in range(MAX_STRIKES + 1)
)
HANDS = ("L", "R")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the numeric flags, in feet, miles per hour and degrees.

    Ranges are inclusive. ``unknown_as_false`` coalesces null flags to false.
    """

    plate_half_width: float = 0.83
    barrel_speed: float = 98
    barrel_angles: tuple[float, float] = (26, 30)
    hard_speed: float = 95
    power_angles: tuple[float, float] = (15, 35)
    soft_speed: float = 80
    ground_ball_angles: tuple[float, float] = (-90, 10)
    line_drive_angles: tuple[float, float] = (10, 25)
    fly_ball_above: float = 25
    popup_above: float = 50
    late_inning: int = 7
    close_score: int = 3
    unknown_as_false: bool = False


DEFAULT_THRESHOLDS = Thresholds()


def _build_flags(thresholds: Thresholds, **conditions: str) -> dict[str, Column]:
    template = "coalesce({}, false)" if thresholds.unknown_as_false else "{}"
    return {
        name: F.expr(template.format(condition))
        for name, condition in conditions.items()
    }


def _launch_angle_between(bounds: tuple[float, float]) -> str:
    return f"launch_angle BETWEEN {bounds[0]} AND {bounds[1]}"


def is_one_of(col_name: str, values: Sequence[str]) -> Column:
    """Check whether a string column is in ``values``; false if it is null."""
    return F.expr(f"({col_name} IN ({', '.join(map(repr, values))})) IS TRUE")


def is_legal_count() -> Column:
    """Check whether the ball-strike count is a valid pre-pitch count; false if it is null."""
    return F.expr(
        f"(balls BETWEEN 0 AND {MAX_BALLS} AND strikes BETWEEN 0 AND {MAX_STRIKES}) IS TRUE"
    )


def zone_flag(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, Column]:
    """Flag pitches that crossed the plate within the batter's strike zone."""
    over_plate = f"abs(plate_x) <= {thresholds.plate_half_width}"
    return _build_flags(
        thresholds, in_zone=f"{over_plate} AND plate_z BETWEEN sz_bot AND sz_top"
    )


def result_flags() -> dict[str, Column]:
    """Flag strikes, whiffs, contact and called strikes."""
    return {
        name: is_one_of("description", values)
        for name, values in RESULT_DESCRIPTIONS.items()
    }


def chase_flag() -> dict[str, Column]:
    """Flag swings at pitches outside the strike zone. Requires ``in_zone``."""
    return {
        "is_chase": ~F.col("in_zone") & is_one_of("description", CHASE_DESCRIPTIONS)
    }


def barrel_flag(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, Column]:
    """Flag batted balls that meet the barrel thresholds for exit velocity and launch angle."""
    is_fast = f"launch_speed >= {thresholds.barrel_speed}"
    return _build_flags(
        thresholds,
        is_barrel=f"{is_fast} AND {_launch_angle_between(thresholds.barrel_angles)}",
    )


def count_context(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, Column]:
    """Return the count as a string, and flags for whether the pitcher is ahead, behind or even."""
    return {
        "count_state": F.expr(
            "concat(string(bigint(balls)), '-', string(bigint(strikes)))"
        ),
        **_build_flags(
            thresholds,
            is_ahead_count="strikes > balls",
            is_behind_count="balls > strikes",
            is_even_count="balls = strikes",
        ),
    }


def base_state() -> dict[str, Column]:
    """Return the number of runners and whether any is in scoring position (second or third)."""
    return {
        "runners_on": F.expr(
            "nvl2(on_1b, 1, 0) + nvl2(on_2b, 1, 0) + nvl2(on_3b, 1, 0)"
        ),
        "risp": F.expr("on_2b IS NOT NULL OR on_3b IS NOT NULL"),
    }


def leverage_flag(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, Column]:
    """Flag late-inning pitches with a runner on base and a close post-pitch score.

    Requires ``runners_on``.
    """
    is_close = (
        f"abs(bigint(post_home_score) - post_away_score) <= {thresholds.close_score}"
    )
    is_late = f"inning >= {thresholds.late_inning}"
    return _build_flags(
        thresholds, high_leverage=f"{is_late} AND runners_on > 0 AND {is_close}"
    )


def competitive_flag() -> dict[str, Column]:
    """Flag plate appearances that did not end in a walk."""
    return {"is_competitive_ab": ~is_one_of("events", OUTCOME_EVENTS["walk"])}


def contact_flags(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, Column]:
    """Flag hard contact, power contact (hard contact in the air) and soft contact."""
    is_hard_hit = f"launch_speed >= {thresholds.hard_speed}"
    return _build_flags(
        thresholds,
        is_hard_contact=is_hard_hit,
        is_power_contact=f"{is_hard_hit} AND {_launch_angle_between(thresholds.power_angles)}",
        is_soft_contact=f"launch_speed > 0 AND launch_speed <= {thresholds.soft_speed}",
    )


def batted_ball_flags(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, Column]:
    """Classify batted balls by launch angle. The ranges overlap: every popup is also a fly ball."""
    return _build_flags(
        thresholds,
        is_ground_ball=_launch_angle_between(thresholds.ground_ball_angles),
        is_line_drive=_launch_angle_between(thresholds.line_drive_angles),
        is_fly_ball=f"launch_angle > {thresholds.fly_ball_above}",
        is_popup=f"launch_angle > {thresholds.popup_above}",
    )


def swing_flags() -> dict[str, Column]:
    """Flag whether the batter swung, missed or made contact."""
    return {
        name: is_one_of("description", values)
        for name, values in SWING_DESCRIPTIONS.items()
    }


def outcome_flags() -> dict[str, Column]:
    """Return the ``is_hit``, ``is_strikeout`` and ``is_walk`` flags."""
    return {
        f"is_{name}": is_one_of("events", events)
        for name, events in OUTCOME_EVENTS.items()
    }
