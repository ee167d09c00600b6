"""Skew-aware row numbering and window operations that avoid sending a large group to one task."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundline.functions.aggregates import alias_columns
from moundline.sources.scratch import materialize

Ordering = Sequence[Column | str]

# A group is treated as skewed if it exceeds both this and the average shuffle partition size.
SKEW_THRESHOLD_ROWS = 50_000
# Target number of rows per task when repartitioning large tables.
ROWS_PER_TASK = 250_000
# Group sizes are estimated by sampling one row in this many. The estimate only affects the plan.
_SAMPLE_STRIDE = 500


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Ordering) -> DataFrame:
    """Return the first row for each key.

    Spark also applies the limit before the shuffle, which reduces skew from hot keys.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def rank_top_n(df: DataFrame, order_by: Ordering, n: int, output_col: str) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(output_col), "*"
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_tie_breaker(df: DataFrame) -> DataFrame:
    """Add a ``_tie`` id that is unique even for duplicate rows and stable across task retries."""
    sorted_by_hash = df.withColumn("_tie", F.xxhash64("*")).sortWithinPartitions("_tie")
    return sorted_by_hash.withColumn("_tie", F.monotonically_increasing_id())


def with_global_row_number(
    df: DataFrame,
    order_by: Ordering,
    output_col: str = "position",
    *,
    crowded: bool = False,
) -> DataFrame:
    """Number all rows from 1 in the given order; tied rows get consecutive numbers.

    The table is range-partitioned, and rows are numbered within each partition and offset by the
    sizes of the preceding partitions. Partitions are materialized before they are counted, since
    recomputing them could change their boundaries. Set ``crowded`` when the sort key is skewed,
    so that tied rows are also split across partitions.
    """
    if crowded:
        # Fix the partition count, or AQE would coalesce the highly compressible duplicates again.
        with_tie_breaker = _with_tie_breaker(df)
        partitioned = with_tie_breaker.repartitionByRange(
            _get_shuffle_partitions(df), *order_by, "_tie"
        ).drop("_tie")
    else:
        partitioned = df.repartitionByRange(*order_by)
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed = materialize(
        partitioned.sortWithinPartitions(*order_by).withColumns(id_cols)
    )
    # One row per sort partition, which bounds both this window and the broadcast.
    partition_stats = indexed.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - F.col("last")
    return (
        indexed.join(
            F.broadcast(partition_stats.select("_range", offset.alias("_shift"))),
            "_range",
        )
        .withColumn(output_col, F.col("_serial") + F.col("_shift"))
        .drop("_range", "_serial", "_shift")
    )


@dataclass(frozen=True)
class Groups:
    """Window functions over groups that are usually small, such as at-bats, but may be skewed.

    Without skew, operations use a window and cost one shuffle. If any group is skewed
    (``crowded``), the same results are computed with global row numbers and joins, which spread
    that group over many tasks. ``size`` is the estimated total row count.
    """

    keys: tuple[str, ...]
    crowded: bool
    size: int = 0

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Groups":
        """Estimate the row count and detect skew by sampling only the key columns.

        The result also applies to any DataFrame filtered or aggregated from ``df``.
        """
        sample_counts = (
            df.select(*keys).sample(1 / _SAMPLE_STRIDE, seed=0).groupBy(*keys).count()
        )
        estimated_size = _SAMPLE_STRIDE * F.col("count")
        max_group_size, total_rows = (
            sample_counts.agg(F.max(estimated_size), F.sum(estimated_size))
            .fillna(0)
            .first()
        )
        avg_partition_size = total_rows / _get_shuffle_partitions(df)
        return cls(
            tuple(keys),
            crowded=max_group_size > max(SKEW_THRESHOLD_ROWS, avg_partition_size),
            size=total_rows,
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the group keys so that several per-group steps share one shuffle.

        Skewed data is returned unchanged, so each step can reduce it before shuffling.
        """
        return df if self.crowded else df.repartition(*self.partitioning(df))

    def partitioning(self, df: DataFrame) -> tuple[int | str, ...]:
        """Return ``repartition`` arguments: the keys, preceded by a count for large tables.

        Adaptive query execution (AQE) sizes partitions by compressed bytes and never adds any,
        leaving millions of rows to hash and sort in each. An explicit count keeps them small.
        """
        return (self.tasks(df), *self.keys) if self.size > ROWS_PER_TASK else self.keys

    def tasks(self, df: DataFrame) -> int:
        """Return a task count that targets ``ROWS_PER_TASK``, with at least one task per core."""
        cores = df.sparkSession.sparkContext.defaultParallelism
        return max(cores, math.ceil(self.size / ROWS_PER_TASK))

    def with_row_number(
        self, df: DataFrame, order_by: Ordering, output_col: str
    ) -> DataFrame:
        """Number the rows of each group from 1."""
        if not self.crowded:
            return df.withColumn(
                output_col, F.row_number().over(self._window().orderBy(*order_by))
            )
        numbered = with_global_row_number(
            df, [*self.keys, *order_by], output_col, crowded=True
        )
        with_start = self.with_aggregates(numbered, {"_start": F.min(output_col)})
        return with_start.withColumn(
            output_col, F.col(output_col) - F.col("_start") + 1
        ).drop("_start")

    def with_aggregates(
        self,
        df: DataFrame,
        aggregates: Mapping[str, Column],
        split_by: Sequence[str] = (),
    ) -> DataFrame:
        """Add aggregates to each row, partitioned by the group keys and ``split_by``."""
        if not self.crowded:
            window = self._window(*split_by)
            return df.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )
        group_key = F.struct(*self.keys, *split_by)
        aggregated = materialize(
            df.groupBy(group_key.alias("_group")).agg(*alias_columns(aggregates))
        )
        return df.join(aggregated, group_key == F.col("_group")).drop("_group")

    def with_previous(
        self, df: DataFrame, order_by: Ordering, columns: Mapping[str, str]
    ) -> DataFrame:
        """Add lag columns, given as ``new name: source``, from the previous row in the group.

        They are null in a group's first row, and in rows with a null key, which have no group.
        """
        if not self.crowded:
            window = self._window().orderBy(*order_by)
            keys_not_null = F.expr(
                " AND ".join(f"{key} IS NOT NULL" for key in self.keys)
            )
            return df.withColumns(
                {
                    name: F.when(keys_not_null, F.lag(source).over(window))
                    for name, source in columns.items()
                }
            )
        numbered = with_global_row_number(
            df, [*self.keys, *order_by], "_position", crowded=True
        )
        join_keys = {"_next": "_position", **{f"_own_{key}": key for key in self.keys}}
        previous_rows = numbered.selectExpr(
            "_position + 1 AS _next",
            *(f"{key} AS _own_{key}" for key in self.keys),
            *(f"{source} AS {name}" for name, source in columns.items()),
        )
        join_condition = [
            F.col(right_key) == F.col(left_key)
            for right_key, left_key in join_keys.items()
        ]
        return numbered.join(previous_rows, join_condition, "left").drop(
            "_position", *join_keys
        )

    def _window(self, *split_by: str):
        return Window.partitionBy(*self.keys, *split_by)
