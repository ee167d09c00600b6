"""Finding benchmark items in documents by greedy string tiling (Wise, 1993).

A seed is the Karp-Rabin fingerprint of ``min_tile`` consecutive tokens. The seeds of each document
are joined with those of the benchmark where the document is read, so the corpus is not shuffled.
Where shared seeds could cover enough of an item, the longest common runs are marked as tiles, again
and again, with no token used twice. Tiles may come in any order, so an item is found even if its
sentences were rearranged or other text was put between them.

Tokens are runs of letters and digits, or single Chinese and Japanese characters, after NFKC
normalisation and lower-casing. Punctuation and spacing therefore hide nothing.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundline.llm.frames import with_running_totals, unique_column_name, text_size
from moundline.llm.words import (
    Words,
    distinct,
    rolling_hashes,
    map_texts,
    find_occurrences,
    sanitize_utf8,
)
from moundline.sources.scratch import ScratchTables

BLOCK_BYTES = 16 << 20
_FILTER_HASH_BITS = 24
_PARTS = 1 << 20

# A common run of tokens: (start in the item, start in the document, length).
Match = tuple[int, int, int]

_TILE_ARROW_TYPE = pa.struct(
    {name: pa.int32() for name in ("item_start", "doc_start", "length")}
)
_OVERLAP_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(_TILE_ARROW_TYPE),
    }
)
_OVERLAPS_SCHEMA = (
    "array<struct<item_id: long, coverage: double,"
    " tiles: array<struct<item_start: int, doc_start: int, length: int>>>>"
)


def _split_tokens(words: pa.Array) -> pa.ListArray:
    normalized = pc.utf8_lower(pc.utf8_normalize(words, "NFKC"))
    space_delimited = pc.replace_substring_regex(
        normalized, r"[^\pL\pM\pN]+|([\p{Han}\p{Hiragana}\p{Katakana}])", r" \1 "
    )
    return pc.ascii_split_whitespace(space_delimited)


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(texts).refined(_split_tokens)


def _find_maximal_matches(
    item: np.ndarray, document: np.ndarray, min_tile: int
) -> Iterator[Match]:
    """Yield maximal common runs, located by their first seed and verified token by token."""
    item_seeds = rolling_hashes(item, min_tile)
    doc_seeds = rolling_hashes(document, min_tile)
    positions_by_seed = defaultdict(list)
    for position, seed in enumerate(item_seeds.tolist()):
        positions_by_seed[seed].append(position)
    for doc_pos in np.flatnonzero(np.isin(doc_seeds, item_seeds)).tolist():
        for item_pos in positions_by_seed[int(doc_seeds[doc_pos])]:
            if not (
                item_pos and doc_pos and item[item_pos - 1] == document[doc_pos - 1]
            ):
                max_len = min(len(item) - item_pos, len(document) - doc_pos)
                equal = (
                    item[item_pos : item_pos + max_len]
                    == document[doc_pos : doc_pos + max_len]
                )
                yield item_pos, doc_pos, max_len if equal.all() else int(equal.argmin())


def greedy_string_tiling(
    item: np.ndarray, document: np.ndarray, min_tile: int
) -> list[Match]:
    """Return the non-overlapping tiles of two token sequences, in the order they were selected.

    Ties in match length are broken by the earliest start in the item, then in the document.
    """
    matches = _find_maximal_matches(item, document, min_tile)
    heap = [(-length, item_pos, doc_pos) for item_pos, doc_pos, length in matches]
    heapq.heapify(heap)
    item_marked = np.zeros(len(item), bool)
    doc_marked = np.zeros(len(document), bool)
    tiles, num_unmarked = [], len(item)
    while heap and min(-heap[0][0], num_unmarked) >= min_tile:
        neg_len, item_pos, doc_pos = heapq.heappop(heap)
        item_span = slice(item_pos, item_pos - neg_len)
        doc_span = slice(doc_pos, doc_pos - neg_len)
        marked = item_marked[item_span] | doc_marked[doc_span]
        if marked.any():
            # Requeue the segments of this match that earlier tiles do not cover.
            boundaries = np.flatnonzero(
                np.diff(~marked, prepend=False, append=False)
            ).tolist()
            for start, stop in zip(boundaries[::2], boundaries[1::2]):
                heapq.heappush(heap, (start - stop, item_pos + start, doc_pos + start))
        else:
            item_marked[item_span] = doc_marked[doc_span] = True
            tiles.append((item_pos, doc_pos, -neg_len))
            num_unmarked += neg_len
    return tiles


@dataclass(frozen=True)
class _SeedIndex:
    """The tokens of a block of benchmark items, and the position of each seed in sorted order."""

    item_ids: list[int | None]
    tokens: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    positions: np.ndarray
    seed_filter: np.ndarray
    min_tile: int

    @classmethod
    def of(cls, items: pa.Table, min_tile: int) -> "_SeedIndex":
        words = _tokenize(items["text"].combine_chunks())
        tokens = words.hashes()
        item_indices = words.owners()
        seeds = rolling_hashes(tokens, min_tile)
        valid_starts = np.flatnonzero(
            item_indices[: len(seeds)] == item_indices[min_tile - 1 :]
        )
        positions = valid_starts[np.argsort(seeds[valid_starts], kind="stable")]
        seeds = seeds[positions]
        filter_bits = np.zeros(1 << _FILTER_HASH_BITS, bool)
        filter_bits[seeds >> (64 - _FILTER_HASH_BITS)] = True
        item_ids = items["item_id"].to_pylist()
        seed_filter = np.packbits(filter_bits)
        return cls(
            item_ids, tokens, words.bounds, seeds, positions, seed_filter, min_tile
        )

    def _shared_seeds(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and values of the benchmark seeds found in ``tokens``."""
        seeds = rolling_hashes(tokens, self.min_tile)
        starts = np.flatnonzero(
            np.unpackbits(self.seed_filter)[seeds >> (64 - _FILTER_HASH_BITS)]
        )
        seed_indices = np.searchsorted(self.seeds, seeds[starts]).clip(
            max=len(self.seeds) - 1
        )
        starts = starts[self.seeds[seed_indices] == seeds[starts]]
        return starts, seeds[starts]

    def _candidates(self, seeds: np.ndarray, threshold: float) -> list[int]:
        """Return the indices of items whose coverage by ``seeds`` meets the threshold.

        Seed coverage is an upper bound on tile coverage, so no qualifying item is missed.
        """
        starts = self.positions[find_occurrences(self.seeds, seeds)]
        covered_positions = distinct(
            (starts[:, None] + np.arange(self.min_tile)).ravel()
        )
        item_indices = np.searchsorted(self.bounds, covered_positions, "right") - 1
        items, counts = np.unique(item_indices, return_counts=True)
        return items[
            counts / (self.bounds[items + 1] - self.bounds[items]) >= threshold
        ].tolist()

    def overlaps(self, texts: pa.Array, threshold: float) -> pa.Array:
        """For each text, return the items whose tile coverage meets the threshold."""
        words = _tokenize(texts)
        tokens = words.hashes()
        seed_starts, seeds = self._shared_seeds(tokens)
        offsets = np.searchsorted(seed_starts, words.bounds).tolist()
        results = [[] for _ in texts]
        for overlaps, document, (start, stop) in zip(
            results, words.by_text(tokens), pairwise(offsets)
        ):
            if start == stop:
                continue
            for item_index in self._candidates(distinct(seeds[start:stop]), threshold):
                item = self.tokens[
                    self.bounds[item_index] : self.bounds[item_index + 1]
                ]
                tiles = greedy_string_tiling(item, document, self.min_tile)
                coverage = sum(length for _, _, length in tiles) / len(item)
                if coverage >= threshold:
                    overlaps.append(
                        (self.item_ids[item_index], coverage, sorted(tiles))
                    )
        return pa.array(results, pa.list_(_OVERLAP_ARROW_TYPE))


def _assign_blocks(benchmark: DataFrame, block_bytes: int) -> DataFrame:
    """Deduplicate the benchmark items and assign each a ``block`` number.

    The last items in a block may push its size over ``block_bytes``.
    """
    items_df = (
        benchmark.select(
            F.col("item_id").cast("long"), sanitize_utf8("text").alias("text")
        )
        .filter(F.col("text").isNotNull())
        .distinct()
        .withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(_PARTS)))
    )
    sizes_df = items_df.groupBy("part").agg(
        F.sum(text_size(F.col("text"))).alias("size")
    )
    block = F.floor((F.col("end") - F.col("size")) / block_bytes).alias("block")
    blocks_df = with_running_totals(sizes_df, F.col("part"), {"end": "size"}).select(
        "part", block
    )
    return items_df.join(blocks_df, "part").drop("part")


def _find_overlaps(text: str, broadcast_index: Broadcast, threshold: float) -> Column:
    def search_batch(texts: pa.Array) -> pa.Array:
        return _SeedIndex(**broadcast_index.value).overlaps(texts, threshold)

    return map_texts(text, search_batch, _OVERLAPS_SCHEMA)


def with_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    min_tile: int = 4,
    block_bytes: int = BLOCK_BYTES,
    text: str = "text",
    name: str = "overlaps",
) -> DataFrame:
    """Add a list of the benchmark items (``item_id``, ``text``) that each document gives away.

    An item is listed, with its ``coverage`` and its ``tiles`` in token positions, if tiles of at
    least ``min_tile`` tokens cover at least ``threshold`` of its tokens. Only ``block_bytes`` of
    the benchmark are broadcast at a time; each further block costs one more pass over the corpus.

    Every row is judged by its whole text alone, so ids may be null or repeated. A null or empty
    text overlaps nothing. Items that are null or shorter than ``min_tile`` are no evidence, and a
    repeated item counts once. The list replaces a column of its name, and all others pass through.
    Either table may be empty.
    """
    spark = documents.sparkSession
    temp_col = unique_column_name(documents, "found")
    result_df = documents.withColumn(temp_col, F.array().cast(_OVERLAPS_SCHEMA))
    # The last materialized pass must outlive this call, because the result reads from it.
    checkpoints = ScratchTables(spark)
    previous_outputs = []
    broadcast_index = None
    with ScratchTables(spark) as scratch:
        items_df = scratch.store(_assign_blocks(benchmark, block_bytes))
        for (block,) in sorted(items_df.select("block").distinct().collect()):
            if broadcast_index is not None:
                result_df = checkpoints.store(result_df)
                checkpoints.release(*previous_outputs)
                previous_outputs = [result_df]
                broadcast_index.destroy()
            block_items = items_df.filter(F.col("block") == block).toArrow()
            broadcast_index = spark.sparkContext.broadcast(
                vars(_SeedIndex.of(block_items, min_tile))
            )
            block_overlaps = _find_overlaps(text, broadcast_index, threshold)
            result_df = result_df.withColumn(
                temp_col, F.concat(temp_col, block_overlaps)
            )
    return result_df.withColumn(name, F.sort_array(temp_col)).drop(temp_col)


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    min_tile: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``contaminated`` flag, maximum ``coverage`` and ``overlaps``.

    ``coverage`` is 0 for an uncontaminated document. See ``with_overlaps`` for the matching rules.
    """
    overlaps_df = with_overlaps(
        documents.select(key, text), benchmark, threshold, min_tile, text=text
    )
    return overlaps_df.select(
        key,
        (F.size("overlaps") > 0).alias("contaminated"),
        F.coalesce(F.array_max("overlaps.coverage"), F.lit(0.0)).alias("coverage"),
        "overlaps",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    min_tile: int = 4,
    text: str = "text",
) -> DataFrame:
    """Drop rows in which ``with_overlaps`` finds a benchmark item, leaving the rest unchanged."""
    name = unique_column_name(documents, "overlaps")
    overlaps_df = with_overlaps(
        documents, benchmark, threshold, min_tile, text=text, name=name
    )
    return overlaps_df.filter(F.size(name) == 0).drop(name)
