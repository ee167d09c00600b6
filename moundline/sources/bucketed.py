"""Bulk upserts into a Parquet table using dynamic partition overwrite.

Suited to updates that affect many keys. For small, frequent updates, see ``changes``.
"""

from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundline.sources import files
from moundline.sources.schemas import conform_to_schema, to_ddl, create_empty_dataframe
from moundline.sources.tables import MissingTableError

BUCKET = "bucket"
SLOT = "slot"

# The table is rebucketed once buckets average twice this many rows. MAX_BUCKETS caps that growth
# and also bounds the number of per-bucket counts collected to the driver.
TARGET_BUCKET_ROWS = 500_000
MAX_BUCKETS = 65_536
# One task rewrites each bucket, unless a bucket exceeds both this size and twice the expected size.
SMALL_BUCKET_ROWS = 50_000

MergeResolver = Callable[[DataFrame], DataFrame]


@dataclass
class _TableState:
    """Last committed table state, with each bucket's active slot and row count upper bound."""

    columns: dict[str, str]
    slots: list[int]
    sizes: list[int]
    merges: int = 0
    last_update: str | None = None


class BucketedTable:
    """A table in ``folder``, hash-partitioned on one key column.

    Overwriting a partition is not atomic, so each bucket has two slots. A merge writes to the
    inactive slots of the affected buckets, then commits by marking them active. An interrupted
    merge therefore leaves the table unchanged, and readers see only committed merges.

    The number of buckets grows with the table, so a small merge rewrites little data.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, bucket_by: str, min_buckets: int = 8
    ):
        self._spark = spark
        self._folder = folder
        self._bucket_by = bucket_by
        self._min_buckets = min_buckets

    def has_applied(self, update_id: str) -> bool:
        """Return whether the merge with ``update_id`` has been committed."""
        state = self._state()
        return state is not None and (
            update_id == state.last_update
            or files.exists(self._spark, self._marker(update_id))
        )

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays valid through the next merge but not beyond."""
        state = self._required_state()
        return self._scan(state, range(len(state.slots)))

    def merge(
        self, changes: DataFrame, resolve: MergeResolver, update_id: str | None = None
    ) -> None:
        """Upsert ``changes``. The merge is idempotent when ``update_id`` is given.

        ``resolve`` receives the union of the changes and the existing rows in their buckets, with
        the columns of ``changes``. It must return the rows to write: at least one per value of
        the ``bucket_by`` column.
        """
        if update_id is not None and self.has_applied(update_id):
            return
        zeros = [0] * self._min_buckets
        state = self._state() or _TableState(
            dict(changes.dtypes), list(zeros), list(zeros)
        )
        df, affected_sizes = self._rows_to_resolve(state, changes)
        for bucket, size in affected_sizes.items():
            state.sizes[bucket] = size
            state.slots[bucket] ^= 1
        self._write(state, df, resolve, largest=max(affected_sizes.values(), default=0))

        if state.last_update is not None:
            files.write_json(self._spark, self._marker(state.last_update), state.merges)
        state.merges, state.last_update = state.merges + 1, update_id
        files.write_json(self._spark, self._state_file(state.merges), asdict(state))

    def _rows_to_resolve(
        self, state: _TableState, changes: DataFrame
    ) -> tuple[DataFrame, dict[int, int]]:
        """Union ``changes`` with affected buckets (all if rebucketing) and count rows per bucket."""
        incoming_counts = self._rows_per_bucket(state, changes)
        num_buckets = len(state.slots)
        target_buckets = min(
            (sum(state.sizes) + sum(incoming_counts.values())) // TARGET_BUCKET_ROWS,
            MAX_BUCKETS,
        )
        should_rebucket = target_buckets >= 2 * num_buckets
        if not should_rebucket and not any(
            state.sizes[bucket] for bucket in incoming_counts
        ):
            return changes, incoming_counts
        existing_df = self._scan(
            state, range(num_buckets) if should_rebucket else incoming_counts
        )
        combined_df = existing_df.select(changes.columns).unionByName(changes)
        if should_rebucket:
            state.slots, state.sizes = (
                state.slots + [0] * (target_buckets - num_buckets),
                [0] * target_buckets,
            )
        return combined_df, self._rows_per_bucket(state, combined_df)

    def _write(
        self, state: _TableState, df: DataFrame, resolve: MergeResolver, largest: int
    ) -> None:
        """Resolve rows and write them to their buckets' new slots, minimizing files per bucket."""
        num_buckets = len(state.slots)
        expected_size = min(sum(state.sizes) / num_buckets, 2 * TARGET_BUCKET_ROWS)
        is_balanced = largest <= max(2 * expected_size, SMALL_BUCKET_ROWS)
        # Bucketing uses Spark's partitioning hash, so balanced buckets need only one shuffle.
        resolved_df = resolve(
            df.repartition(num_buckets, self._bucket_by) if is_balanced else df
        )
        if not state.merges:
            state.columns = dict(resolved_df.dtypes)
        bucketed_df = conform_to_schema(resolved_df, state.columns).withColumn(
            BUCKET, self._bucket(state)
        )
        slot = F.substring(F.lit("".join(map(str, state.slots))), F.col(BUCKET) + 1, 1)
        (
            (bucketed_df if is_balanced else bucketed_df.hint("rebalance", BUCKET))
            .withColumn(SLOT, slot)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                f"{self._folder}/data", mode="overwrite", partitionBy=[BUCKET, SLOT]
            )
        )

    def _bucket(self, state: _TableState) -> Column:
        key = F.col(self._bucket_by).cast(state.columns[self._bucket_by])
        return F.pmod(F.hash(key), F.lit(len(state.slots)))

    def _rows_per_bucket(self, state: _TableState, df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(self._bucket(state)).count().collect())

    def _scan(self, state: _TableState, buckets: Iterable[int]) -> DataFrame:
        paths = [
            f"{self._folder}/data/{BUCKET}={bucket}/{SLOT}={state.slots[bucket]}"
            for bucket in buckets
            if state.sizes[bucket]
        ]
        if not paths:
            return create_empty_dataframe(self._spark, state.columns)
        return self._spark.read.schema(to_ddl(state.columns)).parquet(*paths)

    def _state_file(self, version: int) -> str:
        """Return one of two alternating state paths, so a crash mid-write leaves one intact."""
        return f"{self._folder}/state-{version % 2}.json"

    def _state(self) -> _TableState | None:
        records = (
            files.read_json(self._spark, self._state_file(index)) for index in (0, 1)
        )
        states = [_TableState(**record) for record in records if record]
        return max(states, key=lambda state: state.merges, default=None)

    def _required_state(self) -> _TableState:
        if state := self._state():
            return state
        raise MissingTableError(f"nothing has been stored at {self._folder}")

    def _marker(self, update_id: str) -> str:
        return f"{self._folder}/applied/{quote(update_id, safe='')}.json"
