"""Read and write named Parquet tables at ``<folder>/<name>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundline.session import map_concurrently
from moundline.sources import files


class MissingTableError(FileNotFoundError):
    """Raised when a table does not exist or its write was not committed."""


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{folder}/{name}{files.PARQUET_SUFFIX}"


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table, overwriting any existing data, and read it back."""
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame, folder: str, name: str, partition_by: str
) -> DataFrame:
    """Write a partitioned table, overwriting all existing partitions, and read it back."""
    spark = df.sparkSession
    path = table_path(folder, name)
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by, compression="zstd")
    if not files.list_names(spark, path):
        # An empty partitioned write creates no data files, so the schema would be lost.
        return write_table(df.limit(0), folder, name)
    return spark.read.schema(df.schema).parquet(path)


def write_empty_result(spark: SparkSession, path: str) -> None:
    """Clear the existing Parquet data at ``path``; do nothing if there is none."""
    if files.contains_parquet(spark, path):
        # Partition the write, since an empty unpartitioned write still creates a data file.
        empty_df = spark.range(0).withColumn("part", F.col("id"))
        writer = empty_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(path, mode="overwrite", partitionBy="part")


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    stored_dfs = map_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )
    return dict(zip(tables, stored_dfs))


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, raising ``MissingTableError`` if it is uncommitted or has no data files."""
    path = table_path(folder, name)
    is_committed = files.is_file(spark, path) or files.exists(
        spark, f"{path}/{files.SUCCESS_MARKER}"
    )
    if not (is_committed and files.contains_parquet(spark, path)):
        raise MissingTableError(f"table {name} is missing or unfinished at {path}")
    return spark.read.parquet(path)
