"""Tests for MinHash near-duplicate detection, checked against brute-force comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from moundline.llm import minhash
from moundline.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from moundline.sources.schemas import create_small_dataframe
from moundline.sources.scratch import ScratchTables
from tests.llm.support import (
    make_documents,
    find_connected_components,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def brute_force_deduplicate(rows, similarity):
    shingles, width = {}, similarity.shingle_words
    for doc_id, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
        shingles[doc_id] = {tuple(tokens[i : i + width]) for i in starts}
    threshold = Fraction(str(similarity.threshold))
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2)
        if shingles_a
        and len(shingles_a & shingles_b) >= threshold * len(shingles_a | shingles_b)
    ]
    roots = find_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], doc_id == roots[doc_id], 1)
        for doc_id in shingles
    )


def apply_random_edits(tokens, num_edits, seed):
    edited = list(tokens)
    for i, word in zip(
        random.Random(seed).sample(range(len(tokens)), num_edits),
        words(seed, num_edits),
    ):
        edited[i] = word
    return " ".join(edited)


@pytest.mark.parametrize("similarity", [TRIGRAM_SIMILARITY, SimilarityConfig()])
def test_groups_match_brute_force_with_skewed_buckets_and_dense_clusters(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(minhash, "SIGNATURES_PER_BLOCK", 24)
    monkeypatch.setattr(minhash, "SHINGLES_PER_BLOCK", 24 * minhash.MIN_WEIGHT)
    chain_words = words("drift", 400)
    tie_words = words("tie", 22)
    long_doc_words = words("long", 60_000)
    texts = [
        *(apply_random_edits(words("crowd", 150), n % 7, n) for n in range(150)),
        *(apply_random_edits(words(n // 3, 100), n % 3, -n) for n in range(60)),
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 300, 6)),
        *(" ".join(tie_words[:size]) for size in (22, 19, 16)),
        *(
            apply_random_edits(long_doc_words, num_edits, "long edit")
            for num_edits in (0, 500, 6000)
        ),
        *(
            None,
            "",
            " \t\n",
            "One",
            "one",
            "one two",
            "ONE\x0btwo ",
            "É a b",
            "é a b",
            "a\xa0b",
        ),
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    groups_df = find_near_duplicate_groups(make_documents(spark, rows), similarity)
    assert collect_sorted_rows(groups_df) == brute_force_deduplicate(rows, similarity)


@pytest.mark.parametrize("chunk_errors", [1, 2])
def test_hamming_join_finds_worst_case_pairs_within_radius_and_none_beyond(
    spark, chunk_errors
):
    rng = random.Random(3)
    rows = []
    radius = 4 * (chunk_errors + 1) - 1

    def flip_bits(chunk, num_errors):
        return chunk ^ sum(
            1 << 8 * byte_index for byte_index in rng.sample(range(6), num_errors)
        )

    for base_id in range(0, 300, 3):
        chunks = [rng.getrandbits(48) for _ in range(4)]
        error_counts = rng.sample([chunk_errors, *[chunk_errors + 1] * 3], 4)
        distant_chunks = [chunks[0], *(chunk ^ 0x020202020202 for chunk in chunks[1:])]
        rows += [
            (base_id, chunks),
            (base_id + 1, list(map(flip_bits, chunks, error_counts))),
            (base_id + 2, distant_chunks),
        ]
    signatures_df = create_small_dataframe(
        spark, rows, {"id": "bigint", "signature": "array<bigint>"}
    )
    with ScratchTables(spark) as scratch:
        edges_df = minhash.hamming_join(
            signatures_df, radius, chunk_errors, scratch
        ).distinct()
        assert collect_sorted_rows(edges_df) == [
            (base_id + 1, base_id) for base_id in range(0, 300, 3)
        ]


def test_lower_threshold_requires_longer_signatures():
    assert TRIGRAM_SIMILARITY.chunks() < SimilarityConfig(threshold=0.8).chunks()
    assert (
        SimilarityConfig(threshold=0.6, chunk_errors=2).chunks() <= minhash.MAX_CHUNKS
    )
    with pytest.raises(ValueError, match="chunk errors"):
        SimilarityConfig(threshold=0.6).chunks()


def test_handles_duplicate_or_null_ids_and_conflicting_columns(spark):
    text_a = " ".join(words(1, 40))
    text_b = " ".join(words(2, 40))
    rows = [(1, text_a), (1, text_a), (2, text_a + " more"), (3, "short"), (3, text_b)]
    rows += [(None, text_a), (4, None)]
    corpus = with_conflicting_columns(make_documents(spark, rows))
    assert collect_sorted_rows(find_near_duplicate_groups(corpus)) == [
        (1, 36, 1, True, 2),
        (2, 37, 1, False, 1),
        (3, 36, 3, True, 2),
        (4, 0, 4, True, 1),
        (None, 36, None, True, 1),
    ]
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, text_a),
        (3, text_b),
        (4, None),
        (None, text_a),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_groups(make_documents(spark, []))) == []
    )
