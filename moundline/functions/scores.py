"""Composite scores and matchup interactions, defined as formulas over profile columns.

Scores are computed from the rounded values in a profile, so they can be reproduced from the
table alone.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from moundline.functions.rounding import round_half_even

# Formulas for the per-pitch-type scores. CSW is called strikes plus whiffs.
PITCH_SCORES = {
    "csw_rate": "is_called_strike_mean + is_whiff_mean",
    "command_score": "0.6 * in_zone_mean + 0.4 * is_called_strike_mean",
    "stuff_score": "0.7 * is_whiff_mean + 0.3 * release_speed_mean / 100",
}

# Formulas for the per-batter scores, which are not clamped to any range.
BATTER_SCORES = {
    "contact_quality_score": (
        "0.4 * hard_contact_rate + 0.4 * barrel_rate + 0.2 * avg_exit_velocity / 100"
    ),
    "discipline_score": "0.6 * (1 - chase_rate) + 0.4 * zone_swing_rate",
    "power_score": "0.5 * power_contact_rate + 0.3 * fly_ball_rate + 0.2 * avg_launch_angle / 30",
}

# Each interaction multiplies a pitcher strength by the corresponding batter weakness.
INTERACTIONS = {
    "velocity_vs_contact": "avg_velocity * (1 - weighted_contact_rate)",
    "stuff_vs_discipline": "usage_weighted_stuff * (1 - discipline_score)",
    "command_vs_chase": "usage_weighted_command * chase_rate",
}


def scores(formulas: Mapping[str, str]) -> dict[str, Column]:
    """Return a rounded column for each formula; a score is null if any of its inputs is null."""
    return {name: round_half_even(formula) for name, formula in formulas.items()}


def interaction_features() -> dict[str, Column]:
    """Return the unrounded pitcher-batter interaction features."""
    return {name: F.expr(formula) for name, formula in INTERACTIONS.items()}
