"""Near-duplicate detection using b-bit MinHash and a multi-index Hamming join.

1. Convert each text to a set of word shingles, and deduplicate identical sets.
2. Build a signature from 8 bits of each MinHash value (Li and König, 2010). Two sets with
   Jaccard similarity J differ in a fraction of about 1 - J of these symbols.
3. Split signatures into m chunks. If two signatures differ in fewer than m * (e + 1) symbols, some
   chunk differs in at most e (Norouzi et al., 2012). Each chunk is indexed once for every way of
   masking e symbols, so all such pairs share a bucket, where their Hamming distance is computed.
4. Group the matched signatures into candidate clusters, and verify edges on the full shingle sets.

Only the texts of documents in a candidate cluster reach step 4.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundline.llm.bloom import split_by_bloom_filter
from moundline.llm.components import connected_components
from moundline.llm.tiles import NUM_ANCHORS, Comparison, Tile, find_spanning_edges
from moundline.llm.words import (
    Words,
    distinct,
    rolling_hashes,
    map_texts,
    find_occurrences,
    iter_slices,
)
from moundline.sources.scratch import ScratchTables, materialize

SYMBOL_BITS = 8
CHUNK_SYMBOLS = 6
MAX_CHUNKS = 128
SIGNATURES_PER_BLOCK = 2048
SHINGLES_PER_BLOCK = 1 << 18
# Short texts count as this many shingles, which limits the number of texts in a block.
MIN_WEIGHT = 256
_SHINGLES_PER_STEP = 2048
_SKETCH_SCHEMA = "n_shingles long, set_digest binary, signature array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    A pair exactly at ``threshold`` falls outside the join radius with probability at most
    ``miss_rate``; more similar pairs are missed far less often. Thresholds below about 0.75
    require ``chunk_errors`` greater than 1.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-4
    chunk_errors: int = 1
    seed: int = 0

    def radius(self, chunks: int) -> int:
        """Return the largest Hamming distance guaranteed to match with this many chunks."""
        return chunks * (self.chunk_errors + 1) - 1

    def chunks(self) -> int:
        """Return the minimum number of chunks whose radius satisfies ``miss_rate``."""
        p_diff = (1 - self.threshold) * (1 - 2.0**-SYMBOL_BITS)
        for chunks in range(1, MAX_CHUNKS + 1):
            n_symbols = chunks * CHUNK_SYMBOLS
            recall = sum(
                math.comb(n_symbols, errors)
                * p_diff**errors
                * (1 - p_diff) ** (n_symbols - errors)
                for errors in range(self.radius(chunks) + 1)
            )
            if 1 - recall <= self.miss_rate:
                return chunks
        raise ValueError(f"a threshold of {self.threshold} needs more chunk errors")


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes; a short text is one shingle."""
    sets = []
    for batch in iter_slices(texts):
        words = Words.of(pc.ascii_lower(batch))
        for hashes in words.by_text(words.hashes()):
            sets.append(distinct(rolling_hashes(hashes, min(width, len(hashes)))))
    return sets


def _compute_sketches(
    similarity: SimilarityConfig, chunks: int, texts: pa.Array
) -> pa.Array:
    """Compute the size, digest and signature (one integer per chunk) of each text's shingle set."""
    shape = (2, chunks * CHUNK_SYMBOLS, 1)
    factors, offsets = np.random.default_rng(similarity.seed).integers(
        0, 2**32, shape, np.uint32
    )
    factors |= 1
    sets = shingle_sets(texts, similarity.shingle_words)
    minhashes = np.full((len(sets), len(factors)), 2**32 - 1, np.uint32)
    for row_minhashes, shingles in zip(minhashes, sets):
        hashes32 = (shingles >> 32).astype(np.uint32)
        for start in range(0, len(hashes32), _SHINGLES_PER_STEP):
            permuted = factors * hashes32[start : start + _SHINGLES_PER_STEP]
            permuted += offsets
            np.minimum(row_minhashes, permuted.min(axis=1), out=row_minhashes)
    # MinHash values skew small, so mix their bits before truncating.
    symbols = (minhashes * np.uint32(0x9E3779B1)) >> (32 - SYMBOL_BITS)
    place_values = 1 << SYMBOL_BITS * np.arange(CHUNK_SYMBOLS)
    packed = symbols.reshape(-1, CHUNK_SYMBOLS) @ place_values
    return pa.StructArray.from_arrays(
        [
            pa.array(map(len, sets), pa.int64()),
            pa.array(
                (hashlib.sha256(hashes).digest()[:16] for hashes in sets), pa.binary()
            ),
            pa.ListArray.from_arrays(chunks * np.arange(len(sets) + 1), packed),
        ],
        ["n_shingles", "set_digest", "signature"],
    )


def _assign_buckets(signatures: DataFrame, chunk_errors: int) -> DataFrame:
    """Assign each signature to one bucket per chunk and combination of masked symbols."""
    symbol_mask = 2**SYMBOL_BITS - 1
    chunk_bits = SYMBOL_BITS * CHUNK_SYMBOLS
    masks = [
        sum(symbol_mask << SYMBOL_BITS * position for position in positions)
        for positions in combinations(
            range(CHUNK_SYMBOLS), CHUNK_SYMBOLS - chunk_errors
        )
    ]
    keys = [
        F.shiftleft(F.col("place").cast("long") * len(masks) + mask_index, chunk_bits)
        + F.col("chunk").bitwiseAND(mask)
        for mask_index, mask in enumerate(masks)
    ]
    # Repartition first: each signature explodes into many keys, so a file would overload one task.
    n_partitions = int(signatures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = signatures.select("id", "signature").repartition(n_partitions, "id")
    chunks = repartitioned.select(
        "id", F.posexplode("signature").alias("place", "chunk")
    )
    return chunks.select(
        F.explode(F.array(*keys)).alias("group"), "id", F.lit(1).alias("weight")
    )


def hamming_join(
    signatures: DataFrame, radius: int, chunk_errors: int, scratch: ScratchTables
) -> DataFrame:
    """Return spanning edges connecting rows (``id``, ``signature``) within Hamming ``radius``.

    This is exact as long as ``radius`` is under the number of chunks times ``chunk_errors + 1``.
    """

    def unpack_symbols(items: pa.Array) -> np.ndarray:
        return items.flatten().to_numpy().view(np.uint8).reshape(len(items), -1)

    def compare_signatures(tile: Tile) -> tuple[np.ndarray, int]:
        rows = tile.items
        return (
            tile.roots(
                lambda i, others: (rows[others] != rows[i]).sum(axis=1) <= radius
            ),
            0,
        )

    return find_spanning_edges(
        _assign_buckets(signatures, chunk_errors),
        signatures.select("id", F.col("signature").alias("item")),
        Comparison(unpack_symbols, compare_signatures, SIGNATURES_PER_BLOCK),
        scratch,
    )


def _compare_sets(threshold: Fraction, tile: Tile) -> tuple[np.ndarray, int]:
    """Cluster a tile's sets by exact Jaccard similarity, using an inverted index of their deltas.

    A set's delta is its symmetric difference from the majority shingles. Two sets differ in exactly
    the shingles that appear in only one of their deltas. Near duplicates have small deltas, so the
    comparison touches only a small fraction of their shingles.
    """
    shingles, doc_freqs = np.unique(np.concatenate(tile.items), return_counts=True)
    majority_shingles = shingles[2 * doc_freqs > len(tile.items)]
    deltas = [
        np.setxor1d(hashes, majority_shingles, assume_unique=True)
        for hashes in tile.items
    ]
    sizes, delta_sizes = (
        np.array(list(map(len, sets))) for sets in (tile.items, deltas)
    )
    entries = np.concatenate(deltas)
    order = np.argsort(entries)
    index = entries[order]
    set_ids = np.repeat(np.arange(len(sizes)), delta_sizes)[order]

    def meets_threshold(i: int, others: np.ndarray) -> np.ndarray:
        overlap = np.bincount(
            set_ids[find_occurrences(index, deltas[i])], minlength=len(sizes)
        )
        n_different = delta_sizes[i] + delta_sizes[others] - 2 * overlap[others]
        n_shared = (sizes[i] + sizes[others] - n_different) // 2
        return (
            n_shared * threshold.denominator
            >= (n_shared + n_different) * threshold.numerator
        )

    return tile.roots(meets_threshold), 0


def _find_components(
    texts: DataFrame,
    distinct_sets: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Find connected components of verified edges between representatives of distinct sets."""
    radius = similarity.radius(similarity.chunks())
    edges = hamming_join(distinct_sets, radius, similarity.chunk_errors, scratch)
    clusters = connected_components(edges, scratch).withColumnRenamed(
        "component_id", "group"
    )
    roots = clusters.select(F.col("group").alias("id"), "group").distinct()
    # Cap the weight so that a block fits as many of its own texts as anchors, even for long texts.
    capped_size = F.least("n_shingles", F.lit(SHINGLES_PER_BLOCK // NUM_ANCHORS))
    weight = F.greatest(capped_size, F.lit(MIN_WEIGHT)).alias("weight")
    members = scratch.store(
        clusters.union(roots)
        .join(distinct_sets, "id")
        .select("group", "id", "version", weight)
    )
    candidates, _ = split_by_bloom_filter(texts, members, "id")
    member_texts = candidates.join(members, ["id", "version"], "left_semi")
    items = scratch.store(member_texts.groupBy("id").agg(F.first("text").alias("item")))
    jaccard = Comparison(
        partial(shingle_sets, width=similarity.shingle_words),
        partial(_compare_sets, Fraction(similarity.threshold).limit_denominator()),
        SHINGLES_PER_BLOCK,
    )
    return connected_components(
        find_spanning_edges(members, items, jaccard, scratch), scratch
    )


def _build_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig,
    key: str,
    text: str,
    scratch: ScratchTables,
) -> DataFrame:
    texts = documents.select(
        F.col(key).alias("id"), F.col(text).cast("string").alias("text")
    )
    texts = texts.withColumn("version", F.xxhash64("text"))
    sketch = map_texts(
        "text",
        partial(_compute_sketches, similarity, similarity.chunks()),
        _SKETCH_SCHEMA,
    )
    rows = scratch.store(texts.select("id", "version", sketch.alias("sketch")))
    sketches_by_id = scratch.store(
        rows.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count("*").alias("n_rows"),
            F.max(F.struct("sketch.n_shingles", "version", "sketch")).alias("fullest"),
        )
        .select("id", "n_rows", "fullest.version", "fullest.sketch.*")
    )
    distinct_sets = scratch.store(
        sketches_by_id.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min(F.struct("id", "version", "n_shingles", "signature")).alias("first"))
        .select("set_digest", "first.*")
    )
    components = distinct_sets.join(
        _find_components(texts, distinct_sets, similarity, scratch), "id", "left"
    ).select("set_digest", F.coalesce("component_id", "id").alias("component_id"))
    grouped = sketches_by_id.join(components, "set_digest", "left").select(
        "id",
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        "n_rows",
    )
    null_id_rows = rows.filter(F.col("id").isNull()).select(
        "id", "sketch.n_shingles", "id", F.lit(1)
    )
    is_kept = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    return grouped.union(null_id_rows).select(
        "id", "n_shingles", "component_id", is_kept, "n_rows"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. Documents are linked when their
    similarity is at or above the threshold. ``component_id`` is the smallest id in the connected
    component, and that document is marked ``kept``.

    Texts are never truncated. A null or blank text has no shingles and no matches. Rows that share
    an id count as one document of ``n_rows`` rows, represented by the text with the most shingles.
    A row with a null id is never matched: it is kept, with a null component. Other columns are
    ignored, and empty input produces an empty result.
    """
    with ScratchTables(documents.sparkSession) as scratch:
        groups = _build_duplicate_groups(documents, similarity, key, text, scratch)
        return materialize(groups.withColumnRenamed("id", key))


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one unchanged row for each document that ``find_near_duplicate_groups`` keeps."""
    with ScratchTables(documents.sparkSession) as scratch:
        groups = _build_duplicate_groups(documents, similarity, key, text, scratch)
        duplicates = materialize(
            groups.filter("NOT kept OR n_rows > 1").select("id", "kept")
        )
    rows = documents.select(F.col(key).alias("id"), F.struct("*").alias("row"))
    candidates, unique_rows = split_by_bloom_filter(rows, duplicates, "id")
    deduped = unique_rows.union(candidates.join(duplicates, "id", "left_anti"))
    repeated_ids = duplicates.filter("kept")
    if not repeated_ids.isEmpty():
        deduped = deduped.union(
            _deduplicate_by_id(
                candidates.join(repeated_ids, "id", "left_semi"), similarity, text
            )
        )
    return deduped.select("row.*")


def _deduplicate_by_id(
    rows: DataFrame, similarity: SimilarityConfig, text: str
) -> DataFrame:
    """Keep one row per id, choosing a row whose text was used for the similarity comparison."""
    n_shingles = map_texts(
        "text", partial(_compute_sketches, similarity, 1), _SKETCH_SCHEMA
    )["n_shingles"]
    rank = F.struct(
        n_shingles, F.xxhash64("text"), F.xxhash64(F.col("row").cast("string"))
    )
    ranked = rows.withColumn("text", F.col("row")[text].cast("string")).withColumn(
        "rank", rank
    )
    return ranked.groupBy("id").agg(F.max_by("row", "rank").alias("row"))
