"""Tests for the two-pass shuffle into shards."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from moundline.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.support import make_documents, with_conflicting_columns
from tests.support import collect_sorted_rows


def assert_balanced_and_contiguous(assignments, num_shards):
    counts = Counter(shard for shard, _ in assignments)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(24_000))
    assert len(permutation_counts) == 24 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )
    assert fisher_yates(0, rng) == [] and fisher_yates(1, rng) == [0]


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    corpus = make_documents(spark, [(n, f"text {n}") for n in range(2003)])
    assignments = collect_sorted_rows(
        shuffle_into_shards(corpus), "shard", "slot", "doc_id"
    )
    assert_balanced_and_contiguous([row[:2] for row in assignments], 16)
    shuffled_ids = [row[2] for row in assignments]
    assert sorted(shuffled_ids) == list(range(2003))
    assert abs(np.corrcoef(shuffled_ids, range(2003))[0, 1]) < 0.08
    assert (
        collect_sorted_rows(
            shuffle_into_shards(corpus.repartition(7)), "shard", "slot", "doc_id"
        )
        == assignments
    )
    assert (
        collect_sorted_rows(
            shuffle_into_shards(corpus, seed=1), "shard", "slot", "doc_id"
        )
        != assignments
    )


def test_duplicate_rows_do_not_skew_buckets(spark):
    corpus = spark.range(30_000).selectExpr(
        "greatest(id, 25000) AS doc_id", "'same' AS text"
    )
    assignments = collect_sorted_rows(
        shuffle_into_shards(corpus, 4, bucket_bytes=16_000), "shard", "slot", "bucket"
    )
    assert_balanced_and_contiguous([row[:2] for row in assignments], 4)
    assert (
        len(assignments) == 30_000
        and max(Counter(row[2] for row in assignments).values()) < 300
    )


def test_shard_files_preserve_edge_case_rows_in_slot_order(spark, tmp_path):
    edge_cases = [
        (None, None, None),
        (1, "", None),
        (1, None, ""),
        (2, "é" * 10**6),
        (3, "x"),
        (3, "x"),
    ]
    corpus = make_documents(
        spark, [*edge_cases, *((n, "text") for n in range(10, 200))]
    )
    path = tmp_path / "shards"
    stored_df = write_shards(corpus, str(path), shards=3)
    assert collect_sorted_rows(stored_df, *corpus.columns) == collect_sorted_rows(
        corpus
    )
    for shard_dir in path.glob("shard=*"):
        files = sorted(
            shard_dir.glob("*/*.parquet"), key=lambda file: int(file.parent.name[7:])
        )
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) and len(slots) in (65, 66)
    with pytest.raises(AnalysisException, match="exists"):
        write_shards(corpus, str(path))


def test_handles_conflicting_and_nested_columns_with_fewer_rows_than_shards(spark):
    corpus = with_conflicting_columns(
        make_documents(spark, [(1, "a"), (1, "a"), (2, "b")])
    )
    corpus = corpus.withColumn("tags", F.create_map("text", "doc_id"))
    sharded_df = shuffle_into_shards(corpus)
    assert sorted(sharded_df.columns) == sorted([*corpus.columns, "shard"])
    rows = sharded_df.collect()
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in rows], 16)
    assert all(
        row.tags == {row.text: row.doc_id} and row["a.b"] == "extra" for row in rows
    )


def test_write_shards_handles_empty_input(spark, tmp_path):
    assert (
        write_shards(make_documents(spark, []), str(tmp_path / "shards")).collect()
        == []
    )
