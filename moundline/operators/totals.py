"""Mergeable partial aggregates (totals) used for every pitch-type profile and player summary.

Pitches are reduced to counts, sums and squared deviations before the only large shuffle. Totals
can be merged and retracted without rereading pitches, so one representation serves full builds,
refreshes, live corrections and profiles "as of" a season. Rounding is deferred until the final
statistics are computed.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundline.functions.rounding import round_half_even, to_thousandths

ROW_COUNT_COLUMN = "row_count"


def _sum_expr(value: str, among: str | None) -> str:
    return f"sum({value})" if among is None else f"sum(if({among}, {value}, NULL))"


def _pooled_squared_deviations(name: str, among: str | None = None) -> str:
    """Build SQL that adds the within-group and between-group sums of squared deviations."""
    total, count, within = (
        _sum_expr(f"{prefix}_{name}", among) for prefix in ("sum", "n", "m2")
    )
    weighted_squares = _sum_expr(
        f"try_divide(sum_{name} * sum_{name}, n_{name})", among
    )
    return f"{within} + ({weighted_squares} - try_divide({total} * {total}, {count}))"


def _mean(total: str, count: str) -> Column:
    return round_half_even(f"try_divide({total}, 1e3 * {count})")


def _std(squared_deviations: str, count: str) -> Column:
    variance = f"greatest({squared_deviations}, 0) / ({count} - 1)"
    return round_half_even(f"CASE WHEN {count} > 1 THEN sqrt({variance}) / 1e3 END")


def mean_of(name: str) -> Column:
    """Compute a measure's rounded mean from one row of totals."""
    return _mean(f"sum_{name}", f"n_{name}")


def std_of(name: str) -> Column:
    """Compute a measure's rounded sample standard deviation from one row of totals."""
    return _std(f"m2_{name}", f"n_{name}")


def pooled_mean(name: str, among: str | None = None) -> Column:
    """Compute a measure's rounded mean over a group of totals, optionally filtered by ``among``."""
    return _mean(_sum_expr(f"sum_{name}", among), _sum_expr(f"n_{name}", among))


def pooled_std(name: str, among: str | None = None) -> Column:
    """Compute a measure's rounded sample standard deviation, pooled as in ``pooled_mean``."""
    return _std(_pooled_squared_deviations(name, among), _sum_expr(f"n_{name}", among))


def pooled_count(key: str) -> Column:
    """Count the source rows with a non-null ``key`` across a group of totals."""
    return F.expr(f"sum(nvl2({key}, {ROW_COUNT_COLUMN}, 0))")


def statistics(names: Sequence[str]) -> dict[str, Column]:
    """Derive columns named ``<measure>_mean`` or ``<measure>_std`` from one row of totals."""
    stat_funcs = {"mean": mean_of, "std": std_of}
    parsed_names = (name.rsplit("_", 1) for name in names)
    return {
        f"{measure}_{stat}": stat_funcs[stat](measure) for measure, stat in parsed_names
    }


@dataclass(frozen=True)
class Totals:
    """Aggregation spec: counts and sums of ``measures``, and squared deviations of ``spreads``.

    The methods' ``by`` argument lists additional grouping columns, such as the season.
    """

    keys: tuple[str, ...]
    measures: tuple[str, ...]
    spreads: tuple[str, ...]

    @classmethod
    def covering(
        cls, keys: Sequence[str], names: Sequence[str], also: Iterable[str]
    ) -> "Totals":
        """Build the spec for the named ``statistics`` and the means of the measures in ``also``."""
        parsed_names = [name.rsplit("_", 1) for name in names]
        measures = dict.fromkeys([*(measure for measure, _ in parsed_names), *also])
        std_measures = (measure for measure, stat in parsed_names if stat == "std")
        return cls(tuple(keys), tuple(measures), tuple(std_measures))

    @property
    def _additive(self) -> list[str]:
        return [
            ROW_COUNT_COLUMN,
            *(f"{prefix}_{name}" for name in self.measures for prefix in ("n", "sum")),
        ]

    def aggregates(self) -> list[Column]:
        """Return the aggregate expressions that compute totals from source rows."""
        exprs = [f"count(*) AS {ROW_COUNT_COLUMN}"]
        for name in self.measures:
            exprs += [
                f"count({name}) AS n_{name}",
                f"sum({to_thousandths(name)}) AS sum_{name}",
            ]
        for name in self.spreads:
            exprs.append(
                f"var_pop({to_thousandths(name)}) * count({name}) AS m2_{name}"
            )
        return list(map(F.expr, exprs))

    def tally(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Aggregate source rows into one row of totals per group."""
        return df.groupBy(*by, *self.keys).agg(*self.aggregates())

    def combine(self, totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Merge rows of totals that belong to the same group."""
        exprs = [f"sum({name}) AS {name}" for name in self._additive]
        exprs += [
            f"{_pooled_squared_deviations(name)} AS m2_{name}" for name in self.spreads
        ]
        return totals.groupBy(*by, *self.keys).agg(*map(F.expr, exprs))

    def negate(self, totals: DataFrame) -> DataFrame:
        """Negate totals so that combining them retracts their source rows."""
        columns = [*self._additive, *(f"m2_{name}" for name in self.spreads)]
        return totals.withColumns({name: F.expr(f"-{name}") for name in columns})

    def before_each_season(
        self, season_totals: DataFrame, seasons: Sequence[int]
    ) -> DataFrame:
        """For each of ``seasons``, combine the totals of all strictly earlier seasons."""
        later_seasons = F.filter(
            F.lit(list(seasons)).cast("array<int>"), lambda s: s > F.col("season")
        )
        return self.combine(
            season_totals.withColumn("season", F.explode(later_seasons)), by=["season"]
        )
