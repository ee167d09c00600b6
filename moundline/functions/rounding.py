"""Half-even rounding on doubles that matches decimal arithmetic.

A double cannot represent 0.4125 exactly, so naive rounding breaks the tie according to the
floating-point error. Spark's decimals avoid this but are many times slower to aggregate. This
module first rounds to the target precision plus eight guard digits, which removes the error and
puts true ties exactly on .5, where ``rint`` rounds to the nearest even integer.

Values are given as column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACES = 3
_GUARD_DIGITS = 8


def _scale_sql(value: str, places: int) -> str:
    return f"(rint(CAST(({value}) AS DOUBLE) * 1e{places + _GUARD_DIGITS}) / 1e{_GUARD_DIGITS})"


def to_thousandths(value: str) -> str:
    """Return a SQL expression that converts a number or flag to thousandths.

    Measurements have at most three decimal places, so the scaled values are whole numbers whose
    sums are exact and order-independent. As doubles, they cannot overflow on very large groups.
    """
    return _scale_sql(value, 3)


def round_half_even(value: str, places: int = PLACES) -> Column:
    """Round ``value`` to ``places`` decimals, with ties to even. Never returns negative zero."""
    return F.expr(f"rint({_scale_sql(value, places)}) / 1e{places} + 0D")
