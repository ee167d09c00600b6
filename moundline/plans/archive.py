"""The corrected archive: one current row per pitch, kept up to date from feed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundline.operators.ordering import Groups
from moundline.sources.changes import ChangeTable
from moundline.sources.schemas import (
    CORE_COLUMNS,
    FEED_COLUMNS,
    PITCH_COLUMNS,
    PITCH_KEY,
    check_columns,
    conform_to_schema,
)


def _select_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each pitch's latest version and the batch ID of the last download containing it.

    Downloaded rows have no ``sent_at``, so any feed message takes precedence over them. Among
    downloads, the latest takes precedence.
    """
    payload = F.struct(*(name for name in FEED_COLUMNS if name not in PITCH_KEY))
    return (
        versions.groupBy(*PITCH_KEY)
        .agg(
            F.max_by(payload, F.struct("sent_at", "message_id", "download")).alias(
                "newest"
            ),
            F.max("download").alias("download"),
        )
        .select(*PITCH_KEY, "newest.*", "download")
    )


class PitchArchive:
    """A persistent table with one row per pitch key.

    Rows are versioned, so an older message never overwrites a newer one, and merging message
    batches is idempotent and order-independent. A merge writes only the pitches present in its
    input.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = ChangeTable(spark, folder, PITCH_KEY)

    def add_download(self, pitches: DataFrame) -> None:
        """Deduplicate and upsert downloaded pitches, without overwriting versions from the feed."""
        self._merge(check_columns(pitches, CORE_COLUMNS, "download"), downloaded=True)

    def merge_messages(self, messages: DataFrame) -> None:
        """Upsert pitches from feed messages. A correction replaces the entire row."""
        self._merge(check_columns(messages, FEED_COLUMNS, "messages"), downloaded=False)

    def read(self) -> DataFrame:
        """Return the current pitches, each with its latest ``message_id`` and its ``origin``."""
        origin = (
            F.when(F.isnull("message_id"), "archive")
            .when(F.isnotnull("download"), "updated")
            .otherwise("inserted")
        )
        return self._table.read().select(
            *PITCH_COLUMNS, "message_id", origin.alias("origin")
        )

    def compact(self) -> list[str]:
        """Compact the merged batches into the base table and return the obsolete datasets."""
        return self._table.compact()

    def _merge(self, df: DataFrame, downloaded: bool) -> None:
        batch_id = self._table.last_batch() + 1
        download_id = F.lit(batch_id if downloaded else None).cast("int")
        versions = conform_to_schema(df, FEED_COLUMNS).withColumn(
            "download", download_id
        )
        if (
            batch_id == 0
            and not (pitch_groups := Groups.of(versions, PITCH_KEY)).crowded
        ):
            # A single shuffle co-locates each pitch's versions and range-partitions the base table.
            partitioned = versions.repartitionByRange(
                *pitch_groups.partitioning(versions)
            )
            self._table.append(
                _select_latest_versions(partitioned), batch_id, in_ranges=True
            )
        else:
            self._table.append(
                _select_latest_versions(self._table.with_stored(versions)), batch_id
            )
