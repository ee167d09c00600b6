"""Helpers for reading Parquet files as a stream and starting checkpointed queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moundline.sources import files
from moundline.sources.schemas import to_ddl


def read_stream(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from ``path`` with an explicit schema."""
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so convert a single file path to a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    reader = spark.readStream.schema(to_ddl(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start(
    writer: DataStreamWriter, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a streaming query checkpointed under ``folder``.

    With a trigger ``interval`` such as "10 seconds", the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
