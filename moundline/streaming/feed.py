"""Streaming jobs that incrementally update tables from the live pitch feed.

Messages can be late, duplicated or out of order, and may correct a pitch from years ago. A
watermark would drop late data, and without one the state store would grow without bound. Each
job therefore keeps its state in its own table and writes only the rows that a batch changes.
All writes are keyed by batch ID, so they are idempotent when Spark replays a batch.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moundline.functions.dates import to_utc_date, truncate_to_utc_hour
from moundline.functions.flags import result_flags
from moundline.operators import pitchers
from moundline.operators.ordering import first_per_key
from moundline.operators.pitches import (
    get_latest_versions,
    enrich,
    nan_to_null,
    plate_appearances,
    with_pitch_flags,
)
from moundline.sources import files
from moundline.sources.changes import ChangeTable
from moundline.sources.schemas import (
    AT_BAT_KEY,
    CORE_COLUMNS,
    FEED_COLUMNS,
    PITCH_KEY,
    to_ddl,
    create_empty_dataframe,
)
from moundline.sources.scratch import ScratchTables
from moundline.streaming import runner


class FeedJob(ABC):
    """Base class for jobs that maintain a table in ``folder`` from the feed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[ChangeTable] = []

    @abstractmethod
    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Reapplying the latest batch is idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the latest processed batch."""

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if there is one."""
        return runner.start(
            feed.writeStream.foreachBatch(self.apply), self.folder, interval
        )

    def compact(self) -> list[str]:
        """Compact the job's change tables and return the paths of obsolete datasets."""
        return [path for table in self._tables for path in table.compact()]

    def _table(self, name: str, key: tuple[str, ...]) -> ChangeTable:
        self._tables.append(ChangeTable(self.spark, f"{self.folder}/{name}", key))
        return self._tables[-1]

    def _no_messages(self) -> DataFrame:
        return create_empty_dataframe(self.spark, FEED_COLUMNS)


class MessageLog(FeedJob):
    """Append each message exactly once to a table partitioned by send date.

    A redelivered message keeps its original ``sent_at``, so deduplication scans only that day.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Mapping[str, str] = FEED_COLUMNS,
    ):
        super().__init__(spark, folder)
        self._columns = columns
        self._path = f"{folder}/messages"

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        self.land(messages, batch_id)

    def land(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate within and across batches, then write the new messages and read them back."""
        incoming_df = messages.select(
            *self._columns, to_utc_date("sent_at").alias("sent_day")
        )
        days = incoming_df.agg(F.collect_set("sent_day")).first()[0]
        partition_paths = [f"{self._path}/sent_day={day}" for day in days]
        existing_df = self._scan(partition_paths).filter(F.col("batch") < batch_id)
        (
            first_per_key(incoming_df, ["message_id"], ["sent_at"])
            .join(existing_df.select("message_id"), "message_id", "left_anti")
            .withColumn("batch", F.lit(batch_id))
            .hint("rebalance", "sent_day")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self._path, mode="overwrite", partitionBy=["sent_day", "batch"])
        )
        return (
            self._scan(partition_paths)
            .filter(F.col("batch") == batch_id)
            .select(*self._columns)
        )

    def read(self) -> DataFrame:
        return self._scan([self._path]).select(*self._columns)

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = {**self._columns, "sent_day": "date", "batch": "bigint"}
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return create_empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(to_ddl(schema))
            .option("basePath", self._path)
            .parquet(*existing_paths)
        )


class LivePitches(FeedJob):
    """Maintain the latest enriched version of every pitch.

    Any at-bat that receives a message is re-enriched, which also updates the previous-pitch
    columns of the pitch following a late or corrected one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._pitches = self._table("pitches", AT_BAT_KEY)

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        self._pitches.append(
            self._enrich_current(self._pitches.with_stored(messages)), batch_id
        )

    def read(self) -> DataFrame:
        if self._pitches.last_batch() < 0:
            return self._enrich_current(self._no_messages())
        return self._pitches.read()

    @staticmethod
    def _enrich_current(versions: DataFrame) -> DataFrame:
        return enrich(get_latest_versions(versions))


class LivePitcherProfiles(FeedJob):
    """Maintain pitcher profiles by pitch type from the latest version of every pitch.

    Each batch adds the totals of the latest versions and retracts those of the versions they
    supersede, so its cost does not grow with a pitcher's history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._pitches = self._table("pitches", PITCH_KEY)
        self._profiles = self._table("profiles", ("pitcher",))

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        messages = messages.select("message_id", "sent_at", *CORE_COLUMNS)
        with ScratchTables(self.spark) as scratch:
            if self._pitches.last_batch() < 0:
                latest_df = get_latest_versions(messages)
                delta_df = self._tally(latest_df)
            else:
                previous_df = scratch.store(self._pitches.matching(messages))
                latest_df = get_latest_versions(previous_df.unionByName(messages))
                retractions_df = pitchers.TOTALS.negate(self._tally(previous_df))
                delta_df = scratch.store(
                    self._tally(latest_df).unionByName(retractions_df)
                )
            # Write profiles first: their delta is computed against the pitches before this batch.
            self._profiles.append(
                self._renew(self._profiles.with_stored(delta_df)), batch_id
            )
            self._pitches.append(latest_df, batch_id)

    def read(self) -> DataFrame:
        if self._profiles.last_batch() < 0:
            return pitchers.profile_by_pitch_type(self._tally(self._no_messages()))
        return pitchers.select_profile(self._profiles.read()).filter(
            "total_pitches > 0"
        )

    @staticmethod
    def _tally(pitches: DataFrame) -> DataFrame:
        return pitchers.tally(plate_appearances(with_pitch_flags(pitches)))

    @staticmethod
    def _renew(totals: DataFrame) -> DataFrame:
        return pitchers.with_profile(pitchers.TOTALS.combine(totals))


class HourlyPitchRates(FeedJob):
    """Aggregate message counts, whiffs and velocity per pitcher and UTC hour of live play.

    Live play covers messages sent on the game date or the following day. Late-arriving messages
    are assigned to the hour in which they were sent.
    """

    _KEYS = ("pitcher", "hour_start")
    _INPUTS = ("message_id", "sent_at", "pitcher", "description", "release_speed")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._log = MessageLog(
            spark, folder, {name: FEED_COLUMNS[name] for name in self._INPUTS}
        )
        self._hours = self._table("hours", ("hour_start", "pitcher"))

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        days_after_game = F.datediff(to_utc_date("sent_at"), "game_date")
        live_play_df = messages.filter(
            F.isnotnull("pitcher") & days_after_game.between(0, 1)
        )
        delta_df = self._tally(self._log.land(live_play_df, batch_id))
        self._hours.append(self._combine(self._hours.with_stored(delta_df)), batch_id)

    def read(self) -> DataFrame:
        has_batches = self._hours.last_batch() >= 0
        hourly_df = (
            self._hours.read() if has_batches else self._tally(self._no_messages())
        )
        avg_velocity = "try_divide(speed_sum, speed_count) AS avg_velocity"
        return hourly_df.selectExpr(
            *self._KEYS, "messages", "whiffs", avg_velocity, "max_velocity"
        )

    @staticmethod
    def _tally(messages: DataFrame) -> DataFrame:
        return (
            nan_to_null(messages)
            .groupBy("pitcher", truncate_to_utc_hour("sent_at").alias("hour_start"))
            .agg(
                F.count("*").alias("messages"),
                F.count_if(result_flags()["is_whiff"]).alias("whiffs"),
                F.count("release_speed").alias("speed_count"),
                F.sum("release_speed").alias("speed_sum"),
                F.max("release_speed").alias("max_velocity"),
            )
        )

    def _combine(self, partial_aggregates: DataFrame) -> DataFrame:
        sum_columns = ("messages", "whiffs", "speed_count", "speed_sum")
        return partial_aggregates.groupBy(*self._KEYS).agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.max("max_velocity").alias("max_velocity"),
        )
