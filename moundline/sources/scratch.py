"""Working storage that outlives any executor: folders under ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from moundline.session import map_concurrently
from moundline.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, used for scratch data.

    Falls back to the system temporary directory in local mode only.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder that is deleted on application exit."""
    return files.make_temporary_folder(spark, get_shared_folder(spark), "moundline")


def _store(frame: DataFrame, folder: str, partition_by: Sequence[str]) -> DataFrame:
    path = f"{folder}/rows"
    output_df = frame.hint("rebalance", *partition_by) if partition_by else frame
    output_df.write.parquet(path, partitionBy=list(partition_by))
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics: a downstream join
    broadcasts the table only if it is under the broadcast threshold, and otherwise shuffles both
    sides, which lets adaptive query execution split skewed partitions. Use ``partition_by`` for a
    table read one partition at a time, and ``ScratchTables`` for one that no result depends on.
    """
    return _store(frame, make_scratch_folder(frame.sparkSession), partition_by)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return map_concurrently(frames[0].sparkSession, materialize, frames)


class ScratchTables:
    """Context manager for materialized tables that are deleted on release or on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "ScratchTables":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``frame`` (see ``materialize``) and track the table for cleanup."""
        folder = make_scratch_folder(self._spark)
        table = _store(frame, folder, partition_by)
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``; they must not be read afterwards."""
        for table in tables:
            files.remove_temporary_folder(self._spark, self._folders.pop(table))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block; lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
