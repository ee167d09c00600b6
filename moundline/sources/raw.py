"""Access to the raw layer: one Parquet dataset per download, each with its source schema."""

from collections.abc import Iterable
from pathlib import PurePosixPath

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from moundline.session import map_concurrently
from moundline.sources import files

# Datasets written together are partitioned into `dataset=<name>` subfolders.
NAME_COLUMN = "dataset"


class UnreadableDatasetError(OSError):
    """Raised when a raw dataset is missing or is not valid Parquet."""


def dataset_name(path: str) -> str:
    """Return the last path component without its partition prefix or Parquet extension."""
    name = PurePosixPath(path).name
    return name.removeprefix(f"{NAME_COLUMN}=").removesuffix(files.PARQUET_SUFFIX)


def index_paths_by_name(paths: Iterable[str]) -> dict[str, str]:
    """Index paths by dataset name, rejecting duplicates so that no dataset shadows another."""
    paths_by_name: dict[str, str] = {}
    for path in paths:
        name = dataset_name(path)
        if name in paths_by_name:
            raise ValueError(
                f"two datasets are named {name}: {paths_by_name[name]} and {path}"
            )
        paths_by_name[name] = path
    return paths_by_name


def discover_datasets(spark: SparkSession, raw_folder: str) -> list[str]:
    """Return the paths in ``raw_folder`` that are Parquet files or folders containing them."""
    paths = (f"{raw_folder}/{name}" for name in files.list_names(spark, raw_folder))
    return [path for path in paths if files.find_parquet_file(spark, path)]


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or a flat, nested or partitioned folder, inferring its schema.

    Schema merging reads every footer, so a corrupt file fails here rather than partway through
    a downstream job.
    """
    try:
        sample_file = files.find_parquet_file(spark, path)
        is_partitioned = "=" in str(
            PurePosixPath((sample_file or "").removeprefix(path)).parent
        )
        return spark.read.parquet(
            path,
            mergeSchema=True,
            pathGlobFilter=f"*{files.PARQUET_SUFFIX}" if sample_file else None,
            recursiveFileLookup=not is_partitioned,
        )
    except (Py4JJavaError, PySparkException) as error:
        message = f"cannot read dataset {dataset_name(path)} at {path}"
        raise UnreadableDatasetError(message) from error


def read_datasets(spark: SparkSession, paths: Iterable[str]) -> dict[str, DataFrame]:
    """Read datasets concurrently and return them keyed by name."""
    paths_by_name = index_paths_by_name(paths)
    dfs = map_concurrently(
        spark, lambda path: read_dataset(spark, path), paths_by_name.values()
    )
    return dict(zip(paths_by_name, dfs))


def read_folder(spark: SparkSession, raw_folder: str) -> dict[str, DataFrame]:
    """Discover and read all datasets in the raw folder, keyed by name."""
    return read_datasets(spark, discover_datasets(spark, raw_folder))
