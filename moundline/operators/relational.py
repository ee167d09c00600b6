"""General-purpose relational helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundline.functions.aggregates import alias_columns
from moundline.functions.rounding import round_half_even
from moundline.sources.schemas import quoted
from moundline.sources.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def round_columns(df: DataFrame, places: int) -> DataFrame:
    """Round every floating-point column to ``places`` decimals using half-even rounding."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: round_half_even(quoted(name), places) for name in float_columns}
    )


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add whole-table aggregates to every row.

    Uses a scalar subquery because an unpartitioned window would move the whole table into one
    task. ``df`` is materialized so that it is computed once for both passes.
    """
    df = materialize(df)
    subquery = df.agg(F.struct(*alias_columns(aggregates))).scalar()
    return df.withColumn("_overall", subquery).select(*df.columns, "_overall.*")


def fill_missing_keys(df: DataFrame, **key_values: Sequence) -> DataFrame:
    """Return a row for each combination of the key values, with nulls where ``df`` has no match."""
    grid = df.sparkSession.range(1, numPartitions=1)
    for name, values in key_values.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid.drop("id").join(df, list(key_values), "left")


def pivot_metrics(
    df: DataFrame,
    key: str,
    pivot_column: str,
    pivot_values: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Pivot one row per key and pivot value into one per key, with columns ``<metric>_<value>``.

    The output schema does not depend on the data. Rows outside ``pivot_values`` are ignored.
    """
    agg_exprs = (
        F.max(F.when(F.col(pivot_column) == value, F.col(metric))).alias(
            f"{metric}_{value}"
        )
        for metric in metrics
        for value in pivot_values
    )
    return (
        df.filter(F.col(pivot_column).isin(*pivot_values)).groupBy(key).agg(*agg_exprs)
    )
