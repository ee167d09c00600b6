"""Near-duplicate vector detection with random-hyperplane LSH (SimHash; Charikar, 2002).

Two vectors at an angle a fall on the same side of a random hyperplane with probability 1 - a / pi.
Each hash table buckets the vectors by the signs of a few random projections. A pair is counted
only in the first table where it collides.

Candidates are prefiltered using sketches: the packed sign bits of the first tables, about 32 bytes
regardless of vector dimension. A full vector is shuffled only to the buckets where its sketch first
collides with a similar one, and is verified there with exact cosine similarity.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundline.llm.components import connected_components
from moundline.llm.frames import digest
from moundline.llm.tiles import Comparison, Tile, compare_all_pairs
from moundline.sources.scratch import ScratchTables, materialize

VECTORS_PER_BLOCK = 1024
MEMBERSHIPS_PER_PASS = 1 << 27
MIN_BITS, MAX_BITS = 8, 30
MAX_TABLES = 4096
SKETCH_BITS = 256


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaled exactly to avoid overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    return np.ldexp(values, -exponents)


def _compute_sign_hashes(matrix: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Pack each vector's projection signs into one integer per hash table."""
    return (matrix @ planes > 0) @ (1 << np.arange(planes.shape[-1], dtype=np.int32))


@dataclass(frozen=True)
class SignHash:
    """An LSH family of ``tables`` independent hash functions with ``bits`` hyperplanes each.

    Two sketches of ``sketch_bits`` bits match if their Hamming distance is at most ``radius``.
    """

    tables: int
    bits: int
    sketch_bits: int
    radius: int
    seed: int

    @classmethod
    def sized(
        cls, num_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> "SignHash":
        """Choose enough bits for an average bucket to fit in a block, then derive the table count.

        Uses the smallest radius that keeps the combined false negative rate of the tables and
        sketches within ``miss_rate``.
        """
        target_bits = math.ceil(math.log2(1 + 2 * num_vectors / VECTORS_PER_BLOCK))
        bits = min(max(target_bits, MIN_BITS), MAX_BITS)
        p_flip = math.acos(threshold) / math.pi
        p_table_miss = 1 - (1 - p_flip) ** bits
        tables = (
            math.ceil(math.log(miss_rate) / math.log(p_table_miss))
            if p_table_miss
            else 1
        )
        if tables > MAX_TABLES:
            raise ValueError(f"a threshold of {threshold} would need {tables} tables")
        sketch_bits = bits * math.ceil(SKETCH_BITS / bits)
        radius, p_miss = sketch_bits, p_table_miss**tables
        while radius:
            p_miss += (
                math.comb(sketch_bits, radius)
                * p_flip**radius
                * (1 - p_flip) ** (sketch_bits - radius)
            )
            if p_miss > miss_rate:
                break
            radius -= 1
        return cls(tables, bits, sketch_bits, radius, seed)

    def planes(self, dim: int) -> np.ndarray:
        """Generate one hyperplane matrix per table, with extra tables if the sketch needs them."""
        rng = np.random.default_rng([self.seed, dim])
        tables = max(self.tables, self.sketch_bits // self.bits)
        return rng.standard_normal((tables, dim, self.bits))

    def hashes(self, vector: Column) -> Column:
        """Compute ``sketch`` and ``buckets``; each bucket key encodes dimension, table and hash."""

        @F.arrow_udf("sketch binary, buckets array<long>")
        def hash_vectors(vectors: pa.Array) -> pa.Array:
            dims = pc.list_value_length(vectors).to_numpy().astype(np.int64)
            keys = (dims[:, None] * MAX_TABLES + np.arange(self.tables)) << MAX_BITS
            sign_bits = np.zeros((len(vectors), self.sketch_bits), bool)
            for dim in np.unique(dims):
                rows = np.flatnonzero(dims == dim)
                matrix = _to_scaled_matrix(vectors.take(rows))
                planes = self.planes(dim)
                sign_bits[rows] = (
                    matrix @ np.hstack(planes[: self.sketch_bits // self.bits]) > 0
                )
                for table in range(self.tables):
                    keys[rows, table] += _compute_sign_hashes(matrix, planes[table])
            sketches = pa.array(map(bytes, np.packbits(sign_bits, axis=1)), pa.binary())
            buckets = pa.ListArray.from_arrays(
                self.tables * np.arange(len(keys) + 1), keys.ravel()
            )
            return pa.StructArray.from_arrays(
                [sketches, buckets], ["sketch", "buckets"]
            )

        return hash_vectors(vector)


def _filter_owned_pairs(tile: Tile, mask: np.ndarray) -> np.ndarray:
    """Restrict a pair mask to the pairs assigned to this tile, excluding self-pairs."""
    np.fill_diagonal(mask, False)
    return mask if tile.sides is None else mask & (tile.sides[:, None] != tile.sides)


def _build_sketch_comparison(sign_hash: SignHash) -> Comparison:
    """Build a comparison that counts each member's sketch matches not seen in an earlier table."""
    bit_weights = 1 << np.arange(sign_hash.bits, dtype=np.int32)

    def unpack_sketches(sketches: pa.Array) -> np.ndarray:
        packed = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
            len(sketches), -1
        )
        return np.unpackbits(packed, axis=1, count=sign_hash.sketch_bits)

    def compare(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        signs = 2 * tile.items.astype(np.float32) - 1
        is_match = _filter_owned_pairs(
            tile, signs @ signs.T >= sign_hash.sketch_bits - 2 * sign_hash.radius
        )
        matched_rows = np.flatnonzero(is_match.any(axis=1))
        is_match = is_match[matched_rows][:, matched_rows]
        table = (int(tile.group) >> MAX_BITS) % MAX_TABLES
        bits_by_table = tile.items.reshape(len(signs), -1, sign_hash.bits)
        for hashes in bits_by_table[matched_rows, :table].swapaxes(0, 1) @ bit_weights:
            is_match &= hashes[:, None] != hashes
        match_counts = np.zeros(len(signs), np.int64)
        match_counts[matched_rows] = is_match.sum(axis=1)
        return np.arange(len(signs)), match_counts

    return Comparison(unpack_sketches, compare, VECTORS_PER_BLOCK)


def _build_exact_comparison(sign_hash: SignHash, threshold: float) -> Comparison:
    """Build a cosine comparison that finds each member's root and counts its new neighbours."""
    planes_by_dim = {}

    def compare(tile: Tile) -> tuple[np.ndarray, np.ndarray | int]:
        matrix = _to_scaled_matrix(tile.items.field("vector"))
        gram = matrix @ matrix.T
        sq_norms = gram.diagonal()
        adjacency = _filter_owned_pairs(
            tile, gram / np.sqrt(np.outer(sq_norms, sq_norms)) >= threshold
        )
        if not adjacency.any():
            return np.arange(len(matrix)), 0
        roots = tile.roots(lambda node, candidates: adjacency[node, candidates])
        dim, table = divmod(int(tile.group) >> MAX_BITS, MAX_TABLES)
        if dim not in planes_by_dim:
            planes_by_dim[dim] = sign_hash.planes(dim)
        # Rehashing is cheaper than shuffling a vector's full bucket list to each of its buckets.
        for hashes in _compute_sign_hashes(matrix, planes_by_dim[dim][:table]):
            adjacency &= hashes[:, None] != hashes
        return roots, adjacency @ tile.items.field("copies").to_numpy()

    return Comparison(lambda items: items, compare, VECTORS_PER_BLOCK)


def find_candidate_members(
    points: DataFrame, sign_hash: SignHash, scratch: ScratchTables
) -> DataFrame:
    """Return the bucket memberships that need an exact comparison.

    ``points`` must have ``id``, ``sketch`` and ``buckets`` columns. Each hash table shuffles all
    sketches once, so large inputs are processed in batches of a few tables.
    """
    sketches = points.select("id", F.col("sketch").alias("item"))
    candidate_batches = []
    weight = F.lit(1).alias("weight")
    tables_per_pass = max(1, MEMBERSHIPS_PER_PASS // (points.count() + 1))
    for first_table in range(0, sign_hash.tables, tables_per_pass):
        buckets = F.slice(
            "buckets", first_table + 1, min(tables_per_pass, sign_hash.tables)
        )
        members = points.select(F.explode(buckets).alias("group"), "id", weight)
        results = compare_all_pairs(
            members, sketches, _build_sketch_comparison(sign_hash)
        )
        candidate_batches.append(
            scratch.store(results.filter("tally > 0").select("group", "id").distinct())
        )
    return reduce(DataFrame.union, candidate_batches).select("group", "id", weight)


def _find_similarity_edges(
    points: DataFrame, sign_hash: SignHash, threshold: float, scratch: ScratchTables
) -> DataFrame:
    """Return spanning edges (``id``, ``root``) whose ``tally`` sums to each vector's degree."""
    members = find_candidate_members(points, sign_hash, scratch)
    candidates = points.join(members, "id", "left_semi")
    items = candidates.select("id", F.struct("vector", "copies").alias("item"))
    num_passes = members.count() // MEMBERSHIPS_PER_PASS + 1
    edge_batches = []
    for pass_index in range(num_passes):
        batch = members.filter(
            F.pmod(F.xxhash64("group"), F.lit(num_passes)) == pass_index
        )
        results = compare_all_pairs(
            batch, items, _build_exact_comparison(sign_hash, threshold)
        )
        grouped_edges = results.filter("tally > 0 OR id != root").groupBy("id", "root")
        edge_batches.append(
            scratch.store(grouped_edges.agg(F.sum("tally").alias("tally")))
        )
    return reduce(DataFrame.union, edge_batches)


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return F.when(is_finite & F.exists(vector, lambda value: value != 0), vector)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity.

    Returns one row per vector with its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their cosine similarity is at least ``threshold``. A pair exactly at the
    threshold is missed with probability at most ``miss_rate``, regardless of input size; more
    similar pairs are missed far less often. ``n_links`` counts direct links. ``component_id`` is
    the smallest id in the connected component, and only that vector is marked ``kept``.

    Vectors that are null, empty, all zero, or contain a null or non-finite element have no links.
    Vectors of different dimensions are never linked. Rows are deduplicated by id, keeping the
    smallest valid vector. Rows with a null id are kept, with no links and a null component.
    Other columns are ignored, and empty input produces an empty result.
    """
    rows = embeddings.select(
        F.col(key).alias("id"), _valid_vector_or_null(F.col(vector)).alias("vector")
    )
    with ScratchTables(embeddings.sparkSession) as scratch:
        vectors_by_id = scratch.store(
            rows.filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
            .withColumn("digest", digest(F.col("vector")))
        )
        sign_hash = SignHash.sized(vectors_by_id.count(), threshold, miss_rate, seed)
        points = scratch.store(
            vectors_by_id.filter(F.col("vector").isNotNull())
            .groupBy("digest", "vector")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
            .withColumn("hashes", sign_hash.hashes(F.col("vector")))
            .select("digest", "vector", "id", "copies", "hashes.*")
        )
        edges = _find_similarity_edges(points, sign_hash, threshold, scratch)
        components_by_digest = (
            points.join(
                edges.groupBy("id").agg(F.sum("tally").alias("tally")), "id", "left"
            )
            .join(connected_components(edges, scratch), "id", "left")
            .select(
                "digest",
                (F.coalesce("tally", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component_id", "id").alias("component_id"),
            )
        )
        clustered = vectors_by_id.join(components_by_digest, "digest", "left").select(
            "id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        null_id_rows = rows.filter(F.col("id").isNull()).select("id", F.lit(0), "id")
        is_canonical = F.col("id").eqNullSafe(F.col("component_id"))
        result = clustered.union(null_id_rows).withColumn("kept", is_canonical)
        return materialize(result.withColumnRenamed("id", key))
