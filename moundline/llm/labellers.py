"""Heuristic labelling functions for text quality, and hashed features for the learned scorer.

The heuristics overlap intentionally, so most kinds of low-quality text trigger several of them.
They assume space-delimited words but are otherwise language-agnostic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moundline.llm.words import Words, distinct, rolling_hashes, hash_strings

FEATURE_BITS = 12
FEATURES = 1 << FEATURE_BITS
_STEPS = 10
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

# A word's shape is the bitmask of the patterns it matches.
WORD_SHAPE_PATTERNS = {
    "symbolic": r"^[^\pL\pN]+$",
    "letterless": r"^\PL+$",
    "noisy": r"[!?#$%&*|<>=~^@_+\\]{2}",
    "shouted": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "plain": r"""^["'(\[«„“‘¿¡]?[\pL\pM\pN]+([-'’.][\pL\pM\pN]+)*["')\]»”’]?[.,;:!?]?["')»“”]?$""",
    "connective": r"^\p{Ll}{1,3}[.,]?$",
    "capitalised": r"^\p{Lu}",
    "closing": r"[.!?]$",
}


@dataclass(frozen=True)
class LabellingFunction:
    """A threshold rule that votes on text quality using a single statistic.

    Votes 1 at or beyond ``good`` and -1 at or beyond ``bad``. Abstains with 0 between the two
    thresholds and on texts with fewer than ``min_words`` words.
    """

    statistic: str
    good: float
    bad: float
    min_words: int

    def vote(self, values: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        penalty = (values - self.good) / (self.bad - self.good)
        return np.select(
            [word_counts < self.min_words, penalty <= 0, penalty >= 1], [0, 1, -1], 0
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("symbolic", good=0.1, bad=0.25, min_words=5),
    LabellingFunction("letterless", good=0.2, bad=0.4, min_words=25),
    LabellingFunction("noisy", good=0.05, bad=0.25, min_words=3),
    LabellingFunction("shouted", good=0.2, bad=0.5, min_words=3),
    LabellingFunction("plain", good=0.8, bad=0.55, min_words=3),
    LabellingFunction("connective", good=0.1, bad=0.05, min_words=25),
    LabellingFunction("commonest", good=0.2, bad=0.3, min_words=25),
    LabellingFunction("stutter", good=0.1, bad=0.3, min_words=10),
    LabellingFunction("repetition", good=0.25, bad=0.5, min_words=10),
    LabellingFunction("variety", good=0.82, bad=0.72, min_words=10),
)


class TextProfiles:
    """Word shape frequencies and statistics for a batch of texts; all statistics are in [0, 1]."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words.of(texts)
        self.lengths = np.diff(words.bounds)
        self.owners = words.owners()
        self.hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
        pattern_matches = [
            pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
                zero_copy_only=False
            )
            for pattern in WORD_SHAPE_PATTERNS.values()
        ]
        shapes = np.packbits(pattern_matches, axis=0, bitorder="little")[0][words.codes]
        num_shapes = 1 << len(WORD_SHAPE_PATTERNS)
        counts = np.bincount(
            self.owners * num_shapes + shapes, minlength=len(texts) * num_shapes
        )
        self.shape_shares = (
            counts.reshape(-1, num_shapes) / np.maximum(self.lengths, 1)[:, None]
        )
        self.statistics = {
            name: self.shape_shares[:, np.arange(num_shapes) & (1 << bit) > 0].sum(
                axis=1
            )
            for bit, name in enumerate(WORD_SHAPE_PATTERNS)
        }
        repetition_stats = np.reshape(
            [
                _compute_repetition_stats(hashes)
                for hashes in words.by_text(self.hashes)
            ],
            (-1, 4),
        )
        self.statistics.update(
            zip(("commonest", "stutter", "repetition", "variety"), repetition_stats.T)
        )

    def votes(self) -> np.ndarray:
        """Return the label matrix, with one row per text and one column per labelling function."""
        votes = [
            lf.vote(self.statistics[lf.statistic], self.lengths)
            for lf in LABELLING_FUNCTIONS
        ]
        return np.stack(votes, axis=1).astype(np.int8)

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features in COO format: text indices, hashed columns and values.

        The features are word frequencies, word shape frequencies and a thermometer encoding of
        each statistic in steps of 0.1. Entries with the same row and column are additive.
        """
        shape_rows, shapes = np.nonzero(self.shape_shares)
        stat_values = [
            np.where(self.lengths >= lf.min_words, self.statistics[lf.statistic], -1)
            for lf in LABELLING_FUNCTIONS
        ]
        meets_threshold = (
            np.stack(stat_values, axis=1)[:, :, None] >= np.arange(_STEPS) / _STEPS
        )
        step_rows, steps = np.nonzero(
            meets_threshold.reshape(-1, len(LABELLING_FUNCTIONS) * _STEPS)
        )
        rows = np.concatenate([self.owners, shape_rows, step_rows])
        shape_and_step_ids = np.concatenate([2 * shapes, 2 * steps + 1]).astype(
            np.uint64
        )
        feature_ids = np.concatenate([self.hashes, shape_and_step_ids])
        frequencies = (
            1 / self.lengths[self.owners],
            self.shape_shares[shape_rows, shapes],
        )
        columns = (feature_ids * _HASH_MULTIPLIER >> (64 - FEATURE_BITS)).astype(
            np.int64
        )
        return rows, columns, np.concatenate([*frequencies, np.ones(len(steps))])


def _compute_repetition_stats(
    word_hashes: np.ndarray,
) -> tuple[float, float, float, float]:
    """Compute four repetition metrics for a text.

    Returns the relative frequency of the most common word, the fraction of words that repeat the
    previous word, the fraction of duplicate trigrams, and the Heaps' law vocabulary exponent.
    """
    count = len(word_hashes)
    if count < 3:
        return 0.0, 0.0, 0.0, 1.0
    sorted_hashes = np.sort(word_hashes)
    run_bounds = np.concatenate(
        [[-1], np.flatnonzero(sorted_hashes[1:] != sorted_hashes[:-1]), [count - 1]]
    )
    return (
        (run_bounds[1:] - run_bounds[:-1]).max() / count,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / count,
        1 - len(distinct(rolling_hashes(word_hashes, 3))) / (count - 2),
        np.log(len(run_bounds) - 1) / np.log(count),
    )
