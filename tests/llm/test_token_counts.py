"""Tests for the token length histogram against direct tokenization of each text."""

import math
import os
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from moundline.llm.token_counts import (
    corpus_totals,
    length_histogram,
    length_quantiles,
    token_count,
    truncated_totals,
)
from tests.llm.support import make_documents, generate_prose, with_conflicting_columns
from tests.support import collect_sorted_rows

VOCABULARIES = Path(os.environ["TOKENIZER_DIR"])
TEXTS = [
    *(generate_prose(n, 1 + n % 40) for n in range(120)),
    *(
        None,
        "",
        "",
        "it's <|endoftext|>  done \n\n",
        "日本語 🙂",
        generate_prose("long", 30_000),
    ),
]


def byte_level_lengths(texts):
    tokenizer = Tokenizer.from_file(str(VOCABULARIES / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_histogram_totals_quantiles_and_truncation_match_reference(spark):
    lengths = sorted(byte_level_lengths(TEXTS))
    corpus = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in TEXTS])
    )
    histogram = length_histogram(corpus)
    assert collect_sorted_rows(histogram) == [
        (
            length,
            lengths.count(length),
            lengths.count(length) * length,
            sum(n >= length for n in lengths),
            sum(n for n in lengths if n >= length),
            sum(min(n, length) for n in lengths),
            sum(n <= length for n in lengths) / len(lengths),
        )
        for length in sorted(set(lengths))
    ]
    assert collect_sorted_rows(corpus_totals(histogram)) == [
        (len(lengths), sum(lengths))
    ]
    quantiles = (0.01, 0.5, 0.9, 1.0)
    limits = (0, 7, 64, 2048, 10**9)
    assert collect_sorted_rows(length_quantiles(histogram, quantiles)) == [
        (quantile, lengths[math.ceil(quantile * len(lengths)) - 1])
        for quantile in quantiles
    ]
    assert collect_sorted_rows(truncated_totals(histogram, limits)) == [
        (
            limit,
            sum(n > limit for n in lengths),
            sum(max(n - limit, 0) for n in lengths),
            sum(min(n, limit) for n in lengths),
        )
        for limit in limits
    ]


def test_token_count_handles_long_whitespace_runs_and_each_vocabulary_format(spark):
    def count_tokens(texts, vocab_file):
        count_col = token_count("text", str(VOCABULARIES / vocab_file))
        return [
            n
            for _, n in collect_sorted_rows(
                make_documents(spark, enumerate(texts)).select("doc_id", count_col)
            )
        ]

    whitespace_texts = [
        "a" + " " * 1_100_000 + "b",
        "a" + "\n" * 60_001 + " b" + "\n" * 60_001,
    ]
    assert count_tokens(
        whitespace_texts, "byte_bpe_50k.tiktoken"
    ) == byte_level_lengths(whitespace_texts)
    assert count_tokens(TEXTS, "byte_bpe_50k.json") == byte_level_lengths(TEXTS)
    tokenizer = sentencepiece.SentencePieceProcessor(
        str(VOCABULARIES / "piece_bpe_32k.model")
    )
    assert count_tokens(TEXTS, "piece_bpe_32k.model") == [
        len(tokenizer.encode(t or "")) for t in TEXTS
    ]
    with pytest.raises(ValueError, match="formats"):
        token_count("text", "words.txt")


def test_histogram_and_aggregates_handle_empty_input(spark):
    histogram = length_histogram(make_documents(spark, []))
    assert collect_sorted_rows(histogram) == []
    assert collect_sorted_rows(corpus_totals(histogram)) == [(0, 0)]
    assert collect_sorted_rows(length_quantiles(histogram, [0.5])) == [(0.5, None)]
    assert collect_sorted_rows(truncated_totals(histogram, [8])) == [(8, 0, 0, 0)]
