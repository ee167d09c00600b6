"""Pairwise comparison within groups of any size, in bounded memory and without materialising pairs.

``members`` has one row (``group``, ``id``, ``weight``) per membership, and ``items`` has one row
(``id``, ``item``) per value to compare. A group whose total weight exceeds ``capacity`` is
hash-partitioned by id into blocks. The unit of work is a *tile*: a block compared with itself or
with one other block. Each tile emits one row per member, whose ``root`` is the first member of its
connected component.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundline.llm.frames import aggregate_for_skew_join
from moundline.sources.scratch import ScratchTables

# About this many members of an oversized group are replicated to all its blocks to connect them.
NUM_ANCHORS = 8

_TILE_KEY = ("group", "low", "high")

SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Tile:
    """The members of one comparison; ``sides`` holds each member's block if there are two blocks."""

    group: int
    items: Sequence
    sides: np.ndarray | None

    def roots(self, is_similar: SimilarityPredicate) -> np.ndarray:
        """Return, for each member, the index of the first member of its connected component.

        ``is_similar(node, candidates)`` returns a mask of the candidates adjacent to ``node``. A
        visited member is never a candidate again, so a group of near-duplicates needs only one call.
        """
        roots = np.arange(len(self.items))
        unvisited, frontier = roots.copy(), []
        while len(unvisited) > (not frontier):
            if not frontier:
                frontier = [unvisited[0]]
                unvisited = unvisited[1:]
            node = frontier.pop()
            candidates = unvisited
            if self.sides is not None:
                candidates = candidates[self.sides[candidates] != self.sides[node]]
            if len(candidates) and len(
                matches := candidates[is_similar(node, candidates)]
            ):
                roots[matches] = roots[node]
                frontier.extend(matches)
                unvisited = unvisited[roots[unvisited] == unvisited]
        return roots


@dataclass(frozen=True)
class Comparison:
    """A comparison strategy: ``decode`` prepares a batch of items and ``compare`` processes a tile.

    ``compare`` returns each member's root, and either a count per member or one count for all.
    """

    decode: Callable[[pa.Array], Sequence]
    compare: Callable[[Tile], tuple[np.ndarray, np.ndarray | int]]
    capacity: int


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Realign sorted batches to tile boundaries and yield each batch with its tile offsets."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        keys = np.stack([batch[name].to_numpy() for name in _TILE_KEY])
        starts = [0, *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1).tolist()]
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
        pending = batch[starts[-1] :]
    if pending is not None:
        yield pending, [0, len(pending)]


def _shuffle_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Force a sort-merge join so that neither side is broadcast.

    Spark estimates each side's size from its files. Memberships are exploded after the scan, and
    similar items compress very well, so a side that looks small may not fit in a single process.
    """
    return left.join(right.hint("merge"), join_key)


def _compare_tiles(
    assignments: DataFrame, items: DataFrame, comparison: Comparison
) -> DataFrame:
    """Add ``root`` and ``tally`` to members already assigned a tile, ``block`` and ``anchor`` flag."""
    passthrough_columns = assignments.columns

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _align_batches_to_tiles(batches):
            decoded = comparison.decode(batch["item"])
            group, low, high, block = (
                batch[name].to_numpy() for name in (*_TILE_KEY, "block")
            )
            roots, counts = np.zeros((2, len(batch)), np.int64)
            for start, stop in pairwise(offsets):
                sides = None if low[start] == high[start] else block[start:stop]
                tile_roots, tile_counts = comparison.compare(
                    Tile(group[start], decoded[start:stop], sides)
                )
                roots[start:stop], counts[start:stop] = tile_roots + start, tile_counts
            result = batch.select(passthrough_columns).append_column(
                "root", batch["id"].take(roots)
            )
            yield result.append_column("tally", pa.array(counts))

    output_template = assignments.withColumns(
        {"root": F.col("id"), "tally": F.lit(0).cast("long")}
    )
    tiles = _shuffle_join(assignments, items, "id").repartition(*_TILE_KEY)
    sorted_tiles = tiles.sortWithinPartitions(*_TILE_KEY, F.desc("anchor"), "id")
    return sorted_tiles.mapInArrow(compare_partition, output_template.schema)


def _block_count(weight: Column, capacity: int) -> Column:
    return F.ceil(F.sum(weight) / capacity)


def compare_all_pairs(
    members: DataFrame,
    items: DataFrame,
    comparison: Comparison,
    settled: Column | None = None,
) -> DataFrame:
    """Compare each pair within a group in exactly one tile, unless both members are ``settled``."""
    flagged = members.withColumn(
        "settled", F.lit(False) if settled is None else settled
    )
    settled = F.col("settled")
    weight = F.col("weight")
    capacity = comparison.capacity
    sizes = aggregate_for_skew_join(
        flagged,
        "group",
        F.count("*").alias("size"),
        _block_count(F.when(settled, 0).otherwise(weight), capacity).alias(
            "open_blocks"
        ),
        _block_count(F.when(settled, weight).otherwise(0), capacity).alias(
            "settled_blocks"
        ),
    )
    open_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")
    block = F.when(
        settled, open_blocks + F.pmod(F.xxhash64("id"), settled_blocks)
    ).otherwise(F.pmod(F.xxhash64("id"), open_blocks))
    num_partners = F.when(settled, open_blocks).otherwise(open_blocks + settled_blocks)
    block_pairs = _shuffle_join(
        flagged, sizes.filter("size > 1 AND open_blocks > 0"), "group"
    ).select(
        "group",
        "id",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), num_partners - 1)).alias("partner"),
    )
    tile_columns = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    assignments = block_pairs.withColumns(
        {**tile_columns, "anchor": F.lit(False)}
    ).drop("partner")
    return _compare_tiles(assignments, items, comparison)


def _compare_within_blocks(
    members: DataFrame, items: DataFrame, comparison: Comparison
) -> DataFrame:
    """Compare within blocks only, with the group's anchors sorted first in every block."""
    num_blocks = _block_count(F.col("weight"), comparison.capacity)
    sizes = aggregate_for_skew_join(
        members, "group", F.count("*").alias("size"), num_blocks.alias("blocks")
    )
    is_oversized = F.col("blocks") > 1
    is_anchor = is_oversized & (
        F.pmod(F.xxhash64("id", "group"), F.col("size")) < NUM_ANCHORS
    )
    own_block = F.array(F.pmod(F.xxhash64("id"), F.col("blocks")))
    blocks = F.when(is_anchor, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        own_block
    )
    assignments = _shuffle_join(members, sizes.filter("size > 1"), "group").select(
        "group",
        "id",
        "weight",
        is_oversized.alias("crowded"),
        is_anchor.alias("anchor"),
        F.explode(blocks).alias("block"),
    )
    tile_columns = {"low": F.col("block"), "high": F.col("block")}
    return _compare_tiles(assignments.withColumns(tile_columns), items, comparison)


def find_spanning_edges(
    members: DataFrame, items: DataFrame, comparison: Comparison, scratch: ScratchTables
) -> DataFrame:
    """Return a few edges (``id``, ``root``) per member that preserve the full graph's components.

    Members are first compared within blocks. In an oversized group, the largest resulting component
    is marked as settled, since more edges among its members cannot change connectivity. Only the
    remaining members are then compared with the whole group, so the cost of a large cluster of
    near-duplicates is linear in its size.
    """
    compared = _compare_within_blocks(members, items, comparison).filter(
        "crowded OR id != root"
    )
    block_results = scratch.store(
        compared.select("group", "id", "weight", "crowded", "root")
    )
    edges = block_results.select("id", "root")
    oversized = block_results.filter("crowded")
    if oversized.isEmpty():
        return edges
    component_sizes = oversized.groupBy("group", "root").count()
    largest = aggregate_for_skew_join(
        component_sizes,
        "group",
        F.max(F.struct("count", "root"))["root"].alias("largest"),
    )
    # Only anchors appear in multiple blocks, and their roots are also anchors.
    member_roots = oversized.groupBy("group", "id", "weight").agg(
        F.collect_set("root").alias("roots")
    )
    with_largest_root = scratch.store(_shuffle_join(member_roots, largest, "group"))
    settled = F.array_contains("roots", F.col("largest"))
    cross_block_results = compare_all_pairs(
        with_largest_root, items, comparison, settled
    )
    return edges.union(cross_block_results.select("id", "root"))
