"""Executor-side helpers for converting Arrow batches of texts into arrays of word hashes."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into slices of whole texts to bound task memory; nulls become empty strings."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *split_points, len(texts)]):
        yield texts[start:stop].fill_null("")


def sanitize_utf8(name: str) -> Column:
    """Cast a column to a string Python can decode; invalid UTF-8 becomes replacement characters."""
    return F.make_valid_utf8(F.col(name).cast("string"))


def map_texts(
    text: str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to the column named by ``text`` in an Arrow UDF, one slice at a time."""

    @F.arrow_udf(result_type)
    def map_slices_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    return map_slices_udf(sanitize_utf8(text))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across processes."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return pd.util.hash_array(raw, categorize=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_occurrences(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices of all occurrences of ``values`` in a sorted array."""
    starts = np.searchsorted(sorted_array, values)
    return concat_ranges(
        starts, np.searchsorted(sorted_array, values, "right") - starts
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin fingerprint, modulo 2**64, of every window of ``width`` word hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    fingerprints = hashes[:num_windows].copy()
    for offset in range(1, width):
        fingerprints *= _HASH_BASE
        fingerprints += hashes[offset : offset + num_windows]
    return fingerprints


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.

    Values that depend only on the word are computed once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Words":
        """Dictionary-encode lists of words, dropping empty strings."""
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[non_empty],
            lengths_to_offsets(non_empty)[lists.offsets.to_numpy()],
        )

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    def refined(self, split: Callable[[pa.Array], pa.ListArray]) -> "Words":
        """Replace each word with the subtokens produced by ``split``."""
        subtokens = self.of_lists(split(self.vocabulary))
        counts = np.diff(subtokens.bounds)[self.codes]
        codes = subtokens.codes[concat_ranges(subtokens.bounds[self.codes], counts)]
        return type(self)(
            subtokens.vocabulary, codes, lengths_to_offsets(counts)[self.bounds]
        )

    def hashes(self) -> np.ndarray:
        """Return a flat array of word hashes in text order."""
        return hash_strings(self.vocabulary)[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split a flat array of per-word values into one array per text."""
        return [values[start:stop] for start, stop in pairwise(self.bounds.tolist())]
