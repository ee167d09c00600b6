"""Lag columns for large, wide tables.

A window function shuffles such a table row by row, at several times its stored size. This module
instead shuffles the rows for each target partition together, as compressed Parquet batches.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

BATCHES_PER_STEP = 25
ROWS_PER_BATCH = 10_000

Batches = Iterator[pa.RecordBatch]


def with_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    columns: Mapping[str, str],
    tasks: int,
) -> DataFrame:
    """Add lag columns like ``Groups.with_previous``, sorting ``order_by`` ascending, nulls first.

    Rows are hashed into ``tasks`` partitions by the first key, so that key must not be skewed.
    """
    sort_columns = {f"_rank_{i}": column for i, column in enumerate(order_by)}
    sortable_df = df.withColumns(sort_columns)
    arrow_schema = to_arrow_schema(sortable_df.schema)
    input_columns = df.columns
    sort_keys = [(name, "ascending") for name in (*keys, *sort_columns)]

    def encode(batch: pa.RecordBatch) -> bytes:
        sink = pa.BufferOutputStream()
        pq.write_table(
            pa.table(batch),
            sink,
            compression="none",
            write_statistics=False,
            store_schema=False,
        )
        return pa.compress(sink.getvalue(), "zstd", asbytes=True)

    def decode(payload: pa.BinaryScalar) -> pa.Table:
        reader = pa.BufferReader(pa.input_stream(payload.as_buffer(), "zstd").read())
        return pq.ParquetFile(reader).read(use_threads=False)

    def encode_by_partition(batches: Batches) -> Batches:
        while chunk := list(islice(batches, BATCHES_PER_STEP)):
            chunk = pa.concat_batches(chunk)
            records, partition_ids = (
                chunk.select(arrow_schema.names),
                chunk["_task"].to_numpy(),
            )
            indices = np.argsort(partition_ids, kind="stable")
            target_ids, offsets = np.unique(partition_ids[indices], return_index=True)
            payloads = [
                encode(records.take(group)) for group in np.split(indices, offsets[1:])
            ]
            yield pa.record_batch({"task": target_ids, "data": payloads})

    def compute_lags(batches: Batches) -> Batches:
        tables = [decode(payload) for batch in batches for payload in batch["data"]]
        if not tables:
            return
        table = pa.concat_tables(tables).combine_chunks().cast(arrow_schema)
        del tables
        indices = pc.sort_indices(table, sort_keys, null_placement="at_start")
        lag_indices = pa.concat_arrays([pa.nulls(1, indices.type), indices])[:-1]
        key_matches = (
            pc.equal(table[key].take(indices), table[key].take(lag_indices))
            for key in keys
        )
        lag_indices = pc.if_else(reduce(pc.and_, key_matches), lag_indices, None)
        for start in range(0, len(table), ROWS_PER_BATCH):
            batch_slice = slice(start, start + ROWS_PER_BATCH)
            result = table.select(input_columns).take(indices[batch_slice])
            for name, source in columns.items():
                result = result.append_column(
                    name, table[source].take(lag_indices[batch_slice])
                )
            yield from result.to_batches()

    placeholders = {
        name: F.lit(None).cast(df.schema[source].dataType)
        for name, source in columns.items()
    }
    return (
        sortable_df.withColumn("_task", F.pmod(F.hash(keys[0]), F.lit(tasks)))
        .mapInArrow(encode_by_partition, "task int, data binary")
        .repartitionById(tasks, F.col("task"))
        .mapInArrow(compute_lags, df.withColumns(placeholders).schema)
    )
