"""Exact corpus token statistics, computed from a histogram of document lengths.

The corpus is tokenised once. The histogram has one row per distinct length, so its row count is at
most the square root of twice the token count. All other statistics derive from its suffix sums.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundline.llm.frames import with_running_totals
from moundline.llm.words import iter_slices, sanitize_utf8
from moundline.sources.scratch import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenisation pattern for byte-level BPE. Trailing whitespace is matched without backtracking.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
)
_LONG_WHITESPACE_CHARS = 50_000
_LONG_WHITESPACE = re.compile(
    rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{_LONG_WHITESPACE_CHARS},}}"
)


def _split_on_long_whitespace(text: str) -> list[str]:
    """Split after whitespace pre-tokens that are too long for the lookahead in ``SPLIT_PATTERN``."""
    matches = (
        _LONG_WHITESPACE.finditer(text) if len(text) > _LONG_WHITESPACE_CHARS else ()
    )
    split_points = [match.end() - 1 for match in matches if match.end() < len(text)]
    return [text[start:stop] for start, stop in pairwise([0, *split_points, len(text)])]


def _load_tiktoken_counter(path: str) -> Callable[[str], int]:
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    encoding = tiktoken.Encoding(
        path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: sum(
        len(encoding.encode_ordinary(part)) for part in _split_on_long_whitespace(text)
    )


def _load_huggingface_counter(path: str) -> Callable[[str], int]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(path: str) -> Callable[[str], int]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda text: len(processor.encode(text))


_COUNTER_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_huggingface_counter,
    ".model": _load_sentencepiece_counter,
}


def token_count(text: str, vocabulary: str | None = None) -> Column:
    """Count the tokens in each full text; special tokens are neither added nor recognised.

    ``vocabulary`` is the path, on the executors, of a tiktoken rank file, a Hugging Face ``.json``
    file or a SentencePiece ``.model``. It defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    load_counter = _COUNTER_LOADERS.get(os.path.splitext(path)[1])
    if load_counter is None:
        raise ValueError(
            f"{path} is not one of the vocabulary formats {', '.join(_COUNTER_LOADERS)}"
        )

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = load_counter(path)
        for batch in batches:
            for texts in iter_slices(batch):
                yield pa.array(map(count_tokens, texts.to_pylist()), pa.int64())

    return count_tokens_udf(sanitize_utf8(text))


def length_histogram(
    documents: DataFrame, vocabulary: str | None = None, text: str = "text"
) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with its ``documents`` and ``tokens`` counts.

    ``documents_at_least`` and ``tokens_at_least`` sum those counts over this and all greater lengths.
    ``truncated_tokens`` is the corpus size with every document truncated to this length, and
    ``cumulative_share`` is the fraction of documents of at most this length.

    Null and empty texts have length 0, long texts are encoded in full, and duplicate rows are each
    counted. Other columns are ignored, and empty input returns an empty histogram.
    """
    length = F.col("n_tokens")
    counts = materialize(
        documents.select(token_count(text, vocabulary).alias("n_tokens"))
        .groupBy("n_tokens")
        .agg(F.count("*").alias("documents"), F.sum(length).alias("tokens"))
    )
    total_documents, total_tokens = counts.agg(
        F.sum("documents"), F.sum("tokens")
    ).first()
    suffix_sum_columns = {
        "documents_at_least": "documents",
        "tokens_at_least": "tokens",
    }
    excess_tokens = F.col("tokens_at_least") - length * F.col("documents_at_least")
    cumulative_documents = (
        F.lit(total_documents) - F.col("documents_at_least") + F.col("documents")
    )
    return with_running_totals(counts, -length, suffix_sum_columns).withColumns(
        {
            "truncated_tokens": F.lit(total_tokens) - excess_tokens,
            "cumulative_share": cumulative_documents / F.lit(total_documents),
        }
    )


def _suffix_sum(column: str, longer_than: int = -1) -> Column:
    """Build a histogram aggregate that returns the sum over all lengths above ``longer_than``."""
    return F.coalesce(
        F.max(F.when(F.col("n_tokens") > longer_than, F.col(column))), F.lit(0)
    )


def corpus_totals(histogram: DataFrame) -> DataFrame:
    """Return one row with the total ``documents`` and ``tokens`` in the corpus."""
    return histogram.agg(
        _suffix_sum("documents_at_least").alias("documents"),
        _suffix_sum("tokens_at_least").alias("tokens"),
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers each ``share`` of documents, or null if none does."""
    quantiles = (
        F.struct(
            F.lit(float(share)).alias("share"),
            F.min(F.when(F.col("cumulative_share") >= share, F.col("n_tokens"))).alias(
                "n_tokens"
            ),
        )
        for share in shares
    )
    return histogram.agg(F.array(*quantiles).alias("answers")).select(
        F.inline("answers")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``documents_cut``, ``tokens_cut`` and ``tokens_kept`` for each ``context_limit``."""

    def build_truncation_stats(limit: int) -> Column:
        documents_cut = _suffix_sum("documents_at_least", limit)
        tokens_cut = _suffix_sum("tokens_at_least", limit) - limit * documents_cut
        return F.struct(
            F.lit(limit).cast("long").alias("context_limit"),
            documents_cut.alias("documents_cut"),
            tokens_cut.alias("tokens_cut"),
            (_suffix_sum("tokens_at_least") - tokens_cut).alias("tokens_kept"),
        )

    return histogram.agg(
        F.array(*map(build_truncation_stats, limits)).alias("answers")
    ).select(F.inline("answers"))
