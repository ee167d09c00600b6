"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPIES_PER_TASK = 10_000
RANKS_PER_TASK = 1 << 16


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_name = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, which replace same-named fields.

    Operators pack their input into one struct to avoid name collisions with internal columns.
    """
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in fields), *extra_cols)


def digest(*columns: Column) -> Column:
    """Compute a 128-bit hash, wide enough to make collisions negligible over trillions of rows."""
    parts = [part for column in columns for part in (column, column.isNull())]
    return F.struct(
        *(F.xxhash64(F.lit(half), *parts).alias(half) for half in ("high", "low"))
    )


def text_size(text: Column) -> Column:
    """Return the UTF-8 byte length (0 for null), plus one for the end-of-document marker."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` in preparation for a join that may have a hot key.

    Adaptive query execution cannot split a skewed join that reads directly from an aggregation on
    the join key. Emitting the key as another aggregate forces a separate shuffle for the join.
    """
    grouped = df.groupBy(F.col(key).alias("grouped_by"))
    return grouped.agg(F.max(key).alias(key), *aggregates).drop("grouped_by")


def repeat_rows(df: DataFrame, max_copies: int) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index.

    ``max_copies`` is the largest value of ``copies``. Rows with very high counts are first split
    into chunks and repartitioned across tasks.
    """
    last_index = F.col("copies").cast("long") - 1
    chunk_starts = F.sequence(F.lit(0).cast("long"), last_index, F.lit(COPIES_PER_TASK))
    chunks = df.filter(last_index >= 0).withColumn(
        "first_copy", F.explode(chunk_starts)
    )
    if max_copies > COPIES_PER_TASK:
        is_skewed = F.col("copies") > COPIES_PER_TASK
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.filter(~is_skewed).union(
            chunks.filter(is_skewed).repartition(num_partitions, "first_copy", "copies")
        )
    indices = F.sequence(
        "first_copy", F.least(F.col("first_copy") + COPIES_PER_TASK - 1, last_index)
    )
    return chunks.withColumn("copy", F.explode(indices)).drop("first_copy")


def with_running_totals(
    df: DataFrame, rank: Column, totals: Mapping[str, str]
) -> DataFrame:
    """Add a cumulative sum, ordered by ``rank``, for each ``name: column`` entry in ``totals``.

    ``rank`` must be a unique integer. Each rank range is summed in its own window partition, so
    only one row per range goes through the global window that computes the offsets.
    """
    bucketed = df.withColumn("range", F.floor(rank / RANKS_PER_TASK))
    offset_window = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    range_window = Window.partitionBy("range").orderBy(rank)
    offsets = (
        bucketed.groupBy("range")
        .agg(*(F.sum(column).alias(name) for name, column in totals.items()))
        .select(
            "range", *(F.sum(name).over(offset_window).alias(name) for name in totals)
        )
        .fillna(0)
    )
    sums = {
        name: F.col(name) + F.sum(column).over(range_window)
        for name, column in totals.items()
    }
    return bucketed.join(offsets, "range").withColumns(sums).drop("range")
