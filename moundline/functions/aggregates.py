"""Rounded aggregates shared by all profiles. Values are column names or SQL expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column

from moundline.functions.rounding import PLACES, round_half_even, to_thousandths


def _over_clause(within: Sequence[str]) -> str:
    return f" OVER (PARTITION BY {', '.join(within)})" if within else ""


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def mean(value: str) -> Column:
    """Return the rounded mean of a numeric value, or the rate of a flag, ignoring nulls."""
    return round_half_even(f"avg({to_thousandths(value)}) / 1000")


def rounded_means(**values: str) -> list[Column]:
    """Return a rounded mean for each ``alias=expression`` keyword argument."""
    return [mean(value).alias(name) for name, value in values.items()]


def weighted_mean(
    value: str, weight: str, *, within: Sequence[str] = (), skip_nulls: bool = False
) -> Column:
    """Return the rounded weighted mean over rows with a non-null weight.

    Any null value makes the result null, since the remaining rows represent only part of the
    group; set ``skip_nulls`` to average them anyway. If ``within`` is given, this is a window
    function partitioned by those columns; otherwise it is an aggregate.
    """
    over = _over_clause(within)
    product = f"({value}) * ({weight})"
    ratio = (
        f"try_divide(sum({product}){over}, sum(nvl2({value}, {weight}, NULL)){over})"
    )
    is_complete = (
        "true" if skip_nulls else f"count({product}){over} = count({weight}){over}"
    )
    return round_half_even(f"CASE WHEN {is_complete} THEN {ratio} END")


def share_of_total(
    count: str, within: Sequence[str], *, scale: int = 1, places: int = PLACES
) -> Column:
    """Return each row's rounded share of its group total; ``scale=100`` gives a percentage."""
    return round_half_even(
        f"try_divide({scale} * {count}, sum({count}){_over_clause(within)})", places
    )
