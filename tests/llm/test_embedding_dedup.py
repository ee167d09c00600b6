"""Tests for embedding near-duplicate detection, checked against brute-force comparison."""

import math

import numpy as np
import pytest

from moundline.llm import embedding_dedup
from moundline.llm.embedding_dedup import (
    SignHash,
    find_near_duplicate_vectors,
    find_candidate_members,
)
from moundline.sources.schemas import create_small_dataframe
from moundline.sources.scratch import ScratchTables
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import collect_sorted_rows


def make_embeddings(spark, rows):
    return create_small_dataframe(
        spark, rows, {"vec_id": "bigint", "embedding": "array<double>"}
    )


@pytest.mark.parametrize("per_pass", [embedding_dedup.MEMBERSHIPS_PER_PASS, 3500])
def test_edges_and_components_match_brute_force_with_skewed_buckets(
    spark, monkeypatch, per_pass
):
    monkeypatch.setattr(embedding_dedup, "MEMBERSHIPS_PER_PASS", per_pass)
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_BLOCK", 16)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 24))
    dense_cluster = centroids[0] + 0.3 * rng.normal(size=(150, 24))
    borderline = np.repeat(centroids, 3, axis=0) + 0.33 * rng.normal(size=(180, 24))
    vectors = np.concatenate(
        [
            dense_cluster,
            borderline,
            np.repeat(dense_cluster[:2], 20, axis=0),
            5 * dense_cluster[2:4],
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, roots[n], roots[n] == n)
        for n in range(len(vectors))
    ]
    result_df = find_near_duplicate_vectors(
        make_embeddings(spark, enumerate(vectors.tolist()))
    )
    assert collect_sorted_rows(result_df) == expected


def test_handles_invalid_vectors_threshold_ties_and_duplicate_or_null_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [3.0, 1.0, 0.0]),
        (20, [3.0, 1.0, 0.0]),
        (21, [3.0, 0.0, 1.0]),
        (22, [3.0, 1.0]),
        (23, [3e300, 1e300]),
        (None, [3.0, 1.0]),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(make_embeddings(spark, rows))
        )
    ) == [
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_vectors(make_embeddings(spark, [])))
        == []
    )


def test_larger_inputs_use_more_hash_bits_at_same_false_negative_rate():
    small, large = (SignHash.sized(count, 0.9, 1e-4, 0) for count in (10**3, 10**9))
    assert small.bits < large.bits
    for sign_hash in (small, large):
        assert (
            1 - (1 - math.acos(0.9) / math.pi) ** sign_hash.bits
        ) ** sign_hash.tables <= 1e-4


@pytest.mark.parametrize(
    "vectors, threshold", [(10**3, 0.9), (10**7, 0.9), (10**3, 0.99)]
)
def test_hash_tables_and_sketches_combined_stay_within_false_negative_rate(
    vectors, threshold
):
    sign_hash = SignHash.sized(vectors, threshold, 0.02, 0)
    trials = 20_000
    miss_rate = 0.02
    shape = (trials, len(sign_hash.planes(2)), sign_hash.bits)
    bit_differs = (
        np.random.default_rng(0).random(shape) < math.acos(threshold) / math.pi
    )
    shares_bucket = (~bit_differs[:, : sign_hash.tables].any(axis=2)).any(axis=1)
    within_radius = (
        bit_differs.reshape(trials, -1)[:, : sign_hash.sketch_bits].sum(axis=1)
        <= sign_hash.radius
    )
    assert 1 - np.mean(shares_bucket & within_radius) < miss_rate + 3 * math.sqrt(
        miss_rate / trials
    )
    assert sign_hash.radius < sign_hash.sketch_bits / 4


def test_assigns_similar_pairs_to_one_bucket_and_unrelated_vectors_to_none(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 256))
    vectors[50:100] = vectors[:50] + 0.2 * rng.normal(size=(50, 256))
    sign_hash = SignHash.sized(len(vectors), 0.9, 1e-4, 0)
    df = make_embeddings(spark, enumerate(vectors.tolist()))
    hashed_df = df.select("vec_id", sign_hash.hashes(df["embedding"])).toDF(
        "id", "hashes"
    )
    with ScratchTables(spark) as scratch:
        members_df = find_candidate_members(
            hashed_df.select("id", "hashes.*"), sign_hash, scratch
        )
        assert collect_sorted_rows(members_df, "id") == [(n,) for n in range(100)]
