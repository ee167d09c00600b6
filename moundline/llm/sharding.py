"""Build training shards with a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory, and the second
shuffles each bucket with Fisher-Yates. Concatenating the buckets gives a uniformly random
permutation of the corpus, which is split into shards whose row counts differ by at most one.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from moundline.llm.frames import (
    digest,
    repeat_rows,
    with_running_totals,
    text_size,
    unpack_row,
)
from moundline.sources.scratch import ScratchTables, materialize

BUCKET_BYTES = 32 << 20
# A fixed minimum parallelises a small corpus without making the order depend on the cluster size.
MIN_BUCKETS = 64
_ROW_OVERHEAD_BYTES = 64


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    order = list(range(count))
    indices = np.arange(count - 1, 0, -1)
    for i, j in zip(indices.tolist(), rng.integers(0, indices + 1).tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def _assign_buckets(
    records: DataFrame, max_copies: int, num_buckets: int, seed: int
) -> DataFrame:
    """Give each copy of a record its own shuffle key (``ticket``) and derive its ``bucket``."""
    shuffle_key = F.xxhash64(F.lit(seed), "digest", "copy")
    return repeat_rows(records, max_copies).withColumns(
        {
            "ticket": shuffle_key,
            "bucket": F.pmod(shuffle_key, F.lit(num_buckets)).cast("int"),
        }
    )


def _group_by_bucket(df: DataFrame, num_buckets: int) -> GroupedData:
    """Group with one task per bucket, regardless of the session's shuffle partition count."""
    return df.repartitionById(num_buckets, "bucket").groupBy("bucket")


def shuffle_into_shards(
    documents: DataFrame,
    shards: int = 16,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row a ``shard``, a ``bucket`` and a ``slot``, consecutive from 0 in each shard.

    The order depends only on the rows and the arguments, not on partitioning or retries.

    Nulls and empty texts are treated as ordinary values, and a row larger than ``bucket_bytes`` is
    not split. Duplicate rows are retained and shuffled independently, so even a corpus of identical
    rows is distributed evenly. The three output columns overwrite existing columns of the same
    name. With fewer rows than shards, some shards are empty. Empty input returns an empty result.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    values = [F.col("row")[name].cast("string") for name in documents.columns]
    row_size = sum(map(text_size, values), F.lit(_ROW_OVERHEAD_BYTES))
    rows = documents.select(F.struct("*").alias("row")).withColumn(
        "digest", digest(*values)
    )
    with ScratchTables(documents.sparkSession) as scratch:
        digest_stats = scratch.store(
            rows.groupBy("digest").agg(
                F.count("*").alias("copies"), F.sum(row_size).alias("size")
            )
        )
        totals = digest_stats.agg(
            F.sum("copies"), F.max("copies"), F.sum("size")
        ).first()
        total_rows, max_copies, total_size = (total or 1 for total in totals)
        num_buckets = max(MIN_BUCKETS, math.ceil(total_size / bucket_bytes))
        counts = (
            _assign_buckets(digest_stats, max_copies, num_buckets, seed)
            .groupBy("bucket")
            .count()
        )
        bucket_ranges = materialize(
            with_running_totals(counts, F.col("bucket"), {"end": "count"})
        )

    def shuffle_bucket(records: pa.Table, bucket_range: pa.Table) -> pa.Table:
        if bucket_range["count"].to_pylist() != [len(records)]:
            raise RuntimeError(
                "the input changed between the two passes of the shuffle"
            )
        bucket = bucket_range["bucket"][0].as_py()
        end = bucket_range["end"][0].as_py()
        sorted_indices = np.argsort(records["ticket"].to_numpy())
        order = sorted_indices[
            fisher_yates(len(records), np.random.default_rng([seed, bucket]))
        ]
        positions = pa.array(np.arange(end - len(records), end))
        return (
            records.select(["row", "bucket"])
            .take(order)
            .append_column("position", positions)
        )

    if max_copies == 1:
        records = rows.withColumn("copies", F.lit(1))
    else:
        # Duplicate rows can only be distinguished by counting them and then numbering the copies.
        records = rows.groupBy("digest").agg(
            F.first("row").alias("row"), F.count("*").alias("copies")
        )
    bucketed = _assign_buckets(records, max_copies, num_buckets, seed).select(
        "row", "bucket", "ticket"
    )
    sharded = (
        _group_by_bucket(bucketed, num_buckets)
        .cogroup(_group_by_bucket(bucket_ranges, num_buckets))
        .applyInArrow(
            shuffle_bucket, bucketed.withColumnRenamed("ticket", "position").schema
        )
        .withColumn(
            "shard", F.expr(f"CAST(position * {shards} DIV {total_rows} AS INT)")
        )
    )
    shard_start = F.expr(f"(shard * {total_rows}L + {shards - 1}) DIV {shards}")
    return unpack_row(
        sharded.withColumn("slot", F.col("position") - shard_start),
        "slot",
        "shard",
        "bucket",
    )


def write_shards(
    documents: DataFrame,
    path: str,
    shards: int = 16,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` and read it back; ``path`` must not exist yet.

    Each ``shard=S/bucket=B`` partition holds one Parquet file sorted by slot, so a trainer can
    stream a shard by reading its buckets in ascending order.
    """
    shuffled = shuffle_into_shards(documents, shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "bucket", "slot").write.parquet(
        path, partitionBy=["shard", "bucket"], compression="zstd"
    )
    return documents.sparkSession.read.schema(shuffled.schema).parquet(path)
