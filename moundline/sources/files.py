"""Helpers for folder listings and small marker files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

PARQUET_SUFFIX = ".parquet"
SUCCESS_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted on application exit."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by ``make_temporary_folder`` without waiting for application exit."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.cancelDeleteOnExit(hadoop_path):
        raise ValueError(f"{path} is not a temporary folder of this application")
    fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding hidden entries."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not _is_hidden(name))


def find_parquet_file(spark: SparkSession, path: str) -> str | None:
    """Return the path of any non-hidden Parquet file at or below ``path``, or ``None``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.isFile(hadoop_path):
        return path if path.endswith(PARQUET_SUFFIX) else None
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not _is_hidden(name) and (
            parquet_path := find_parquet_file(spark, f"{path}/{name}")
        ):
            return parquet_path
    return None


def contains_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is or contains a non-hidden Parquet file."""
    return exists(spark, path) and find_parquet_file(spark, path) is not None


def fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return the size in bytes, file count and modification time, used to detect rewrites."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    summary = fs.getContentSummary(hadoop_path)
    # Object stores have no modification time for folders, so use the success marker's instead.
    mtime_path = (
        hadoop_path
        if fs.isFile(hadoop_path)
        else hadoop_path.suffix(f"/{SUCCESS_MARKER}")
    )
    mtime = (
        fs.getFileStatus(mtime_path).getModificationTime()
        if fs.exists(mtime_path)
        else 0
    )
    return [summary.getLength(), summary.getFileCount(), mtime]


def write_json(spark: SparkSession, path: str, record: Any) -> None:
    """Write a small record as JSON, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON record, returning ``None`` if the file is missing or was truncated by a crash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            return None
        raise
    finally:
        stream.close()
