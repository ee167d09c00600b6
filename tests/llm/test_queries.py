"""Tests for the predefined corpus queries against independent reference results."""

import html
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from moundline.llm import queries, sql
from moundline.llm.__main__ import main
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def column_by_id(folder, table_name, column):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(folder):
    return column_by_id(folder, "documents", "text")


def test_text_duplicates_match_reference_sql(spark, folder):
    assert_matches_sql(
        queries.text_duplicates(spark, folder), folder, sql.TEXT_DUPLICATES_SQL
    )


def test_embedding_duplicates_match_reference_sql(spark, folder):
    duplicates_df = queries.embedding_duplicates(spark, folder)
    assert_matches_sql(duplicates_df, folder, sql.EMBEDDING_DUPLICATES_SQL)


def test_quality_filter_agrees_with_held_out_labels(spark, folder):
    predictions = dict(
        collect_sorted_rows(queries.quality_scores(spark, folder), "doc_id", "kept")
    )
    labels = column_by_id(folder, "labels", "quality")
    confusion_matrix = Counter(
        (label, predictions[doc_id]) for doc_id, label in labels.items()
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, folder, texts
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = list(map(normalize, column_by_id(folder, "benchmark", "text").values()))
    normalized = {doc_id: normalize(text) for doc_id, text in texts.items()}
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalized.items()
    }
    actual = collect_sorted_rows(
        queries.benchmark_contamination(spark, folder), "doc_id", "contaminated"
    )
    assert dict(actual) == expected and any(expected.values())


def test_surrogates_replace_pii_and_leave_other_documents_unchanged(
    spark, folder, texts
):
    pii_pattern = re.compile(
        r"\S+@\S+|\d+\.\d+\.\d+\.\d+|\d{16}|\(\d{3}\) \d{3}-\d{4}|[0-9a-f]{40}"
    )
    anonymized = dict(
        collect_sorted_rows(
            queries.surrogate_documents(spark, folder), "doc_id", "text"
        )
    )
    for doc_id, text in texts.items():
        pii_values = pii_pattern.findall(text)
        assert (anonymized[doc_id] != text) == bool(pii_values)
        assert not any(value in anonymized[doc_id] for value in pii_values)


def test_licenses_are_detected_only_in_documents_with_a_notice(
    spark, folder, texts, tmp_path
):
    main(["document_licenses", folder, str(tmp_path / "licenses")])
    actual = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "licenses")), "doc_id", "licenses"
    )
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("Licens|rights reserved", text)
    }
    assert {doc_id for doc_id, licenses in actual if licenses} == expected_ids != set()


def test_page_texts_match_article_element_content(spark, folder):
    def extract_article_text(page):
        blocks = re.split(
            "</?p>|</?h1>|<br>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in column_by_id(folder, "pages", "html").items()
    }
    assert (
        dict(collect_sorted_rows(queries.page_texts(spark, folder), "page_id", "text"))
        == expected
    )


def test_shard_manifest_covers_every_document(spark, folder, texts):
    manifest = queries.shard_manifest(spark, folder)
    encoded = sorted((doc_id, text.encode()) for doc_id, text in texts.items())
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert collect_sorted_rows(manifest, "doc_id", "size", "text_crc32") == expected
    shard_sizes = Counter(collect_sorted_rows(manifest, "shard")).values()
    assert len(shard_sizes) == 16 and max(shard_sizes) - min(shard_sizes) <= 1
