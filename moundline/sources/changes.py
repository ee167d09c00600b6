"""A keyed merge-on-read Parquet table whose upsert cost scales with the batch size."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundline.sources import files
from moundline.sources.bloom import split_by_keys
from moundline.sources.schemas import conform_to_schema
from moundline.sources.tables import MissingTableError, table_path, write_table

# Maximum number of leading-key values to collect and push down as a filter during a lookup.
MAX_PUSHED_KEYS = 1000
# Above this total size of change batches, a Bloom filter excludes most base rows from the join.
MAX_UNSCREENED_BYTES = 4 << 20
FILTER_WORDS = 1 << 20

_DATASET_NAME_PATTERN = re.compile(r"(base|changes)-(\d+)\.parquet")


class ChangeTable:
    """A table stored in ``folder`` as a base dataset plus one change dataset per later batch.

    A batch replaces all existing rows with a matching ``key``, which must be non-null. Data is
    never rewritten in place; batches are merged with the base on read. Only committed datasets
    are visible, so an interrupted write has no effect. Supports a single writer at a time, and
    ``compact`` may run concurrently with it.
    """

    def __init__(self, spark: SparkSession, folder: str, key: tuple[str, ...]):
        self._spark = spark
        self._folder = folder
        self._key = list(key)

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(self._live(), default=-1)

    def append(self, df: DataFrame, batch: int, *, in_ranges: bool = False) -> None:
        """Upsert a batch, skipping it if the same or a later batch is already committed.

        Set ``in_ranges`` to avoid a shuffle if the first batch is already range-partitioned by key.
        """
        active_paths = self._live()
        if not active_paths:
            self._write_base(df, batch, in_ranges)
        elif batch > max(active_paths):
            columns = dict(
                self._spark.read.parquet(active_paths[min(active_paths)]).dtypes
            )
            write_table(
                conform_to_schema(df, columns).hint("rebalance"),
                self._folder,
                f"changes-{batch}",
            )

    def read(self) -> DataFrame:
        """Return the current snapshot. Base rows are shuffled only if a batch may replace them."""
        return self._resolve(self._live())

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the current rows that match its keys, using the columns of ``df``."""
        return df.unionByName(self.matching(df))

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``df``, using the columns of ``df``.

        The base is sorted by key, so looking up a few keys skips most of its files.
        """
        active_paths = self._live()
        if not active_paths:
            return df.limit(0)
        stored_df = self._resolve(active_paths)
        leading_key = self._key[0]
        values = df.select(leading_key).distinct().limit(MAX_PUSHED_KEYS + 1).collect()
        if len(values) <= MAX_PUSHED_KEYS:
            stored_df = stored_df.filter(
                F.col(leading_key).isin([value for (value,) in values])
            )
        else:
            stored_df, _ = self._screen(stored_df, df)
        keys_df = df.select(self._key).distinct()
        return stored_df.join(keys_df, self._key, "left_semi").select(df.columns)

    def compact(self) -> list[str]:
        """Merge the change batches into a new base and return the paths of obsolete datasets.

        Obsolete datasets are left in place for in-flight readers; the caller must delete them.
        """
        active_paths = self._live()
        if len(active_paths) > 1:
            self._write_base(self._resolve(active_paths), max(active_paths))
        base_batch = min(self._live(), default=-1)
        old_bases = [
            path for batch, path in self._datasets("base").items() if batch < base_batch
        ]
        old_changes = [
            path
            for batch, path in self._datasets("changes").items()
            if batch <= base_batch
        ]
        return old_bases + old_changes

    def _write_base(self, df: DataFrame, batch: int, in_ranges: bool = False) -> None:
        partitioned_df = df if in_ranges else df.repartitionByRange(*self._key)
        write_table(
            partitioned_df.sortWithinPartitions(*self._key),
            self._folder,
            f"base-{batch}",
        )

    def _screen(
        self, stored_df: DataFrame, df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``stored_df`` into possible key matches with ``df`` and definite non-matches."""
        # Cast to the stored key types, since equal numbers of different types hash differently.
        types = dict(stored_df.dtypes)
        keys_df = df.select(
            *(F.col(name).try_cast(types[name]).alias(name) for name in self._key)
        )
        return split_by_keys(stored_df, keys_df, self._key, FILTER_WORDS)

    def _datasets(self, kind: str) -> dict[int, str]:
        if not files.exists(self._spark, self._folder):
            return {}
        matches = map(
            _DATASET_NAME_PATTERN.fullmatch, files.list_names(self._spark, self._folder)
        )
        batches = sorted(
            int(match[2]) for match in matches if match and match[1] == kind
        )
        return {batch: table_path(self._folder, f"{kind}-{batch}") for batch in batches}

    def _live(self) -> dict[int, str]:
        """Map batch IDs to paths for the latest committed base and later committed batches."""

        def is_committed(path: str) -> bool:
            return files.exists(self._spark, f"{path}/{files.SUCCESS_MARKER}")

        for base_batch, base_path in reversed(self._datasets("base").items()):
            if is_committed(base_path):
                changes = {
                    n: path
                    for n, path in self._datasets("changes").items()
                    if n > base_batch
                }
                return {base_batch: base_path} | {
                    n: path for n, path in changes.items() if is_committed(path)
                }
        return {}

    def _resolve(self, active_paths: dict[int, str]) -> DataFrame:
        if not active_paths:
            raise MissingTableError(f"nothing has been stored at {self._folder}")
        base_path, *change_paths = active_paths.values()
        base_df = self._spark.read.parquet(base_path)
        if not change_paths:
            return base_df
        changes_df = self._spark.read.schema(base_df.schema).parquet(*change_paths)
        batch_col = F.regexp_extract(
            "_metadata.file_path", rf"{_DATASET_NAME_PATTERN.pattern}/[^/]+$", 2
        )
        versioned_df = changes_df.withColumn("_batch", batch_col.cast("bigint"))
        latest_batch_df = versioned_df.groupBy(self._key).agg(
            F.max("_batch").alias("_batch")
        )
        current_df = versioned_df.join(
            latest_batch_df, [*self._key, "_batch"], "left_semi"
        ).drop("_batch")
        candidates_df = base_df
        if (
            sum(files.fingerprint(self._spark, path)[0] for path in change_paths)
            > MAX_UNSCREENED_BYTES
        ):
            candidates_df, unmatched_df = self._screen(base_df, changes_df)
            current_df = current_df.unionByName(unmatched_df)
        unchanged_df = candidates_df.join(
            changes_df.select(self._key), self._key, "left_anti"
        )
        return unchanged_df.unionByName(current_df).select(base_df.columns)
