"""End-to-end tests from raw documents to shards, using a synthetic corpus with known defects."""

from collections import Counter

import pytest

import corpus_pipeline
from moundline.sources.schemas import create_small_dataframe
from moundline.sources.scratch import materialize
from moundline.sources.tables import write_table
from tests.llm.support import make_documents, generate_prose, with_conflicting_columns
from tests.support import collect_sorted_rows

BENCHMARK_TEXT = generate_prose("benchmark item", 30)
CLEAN_DOCS = [
    (n, generate_prose(n, 80), "web" if n % 10 else "books") for n in range(300)
]
EDGE_CASE_DOCS = [
    (None, generate_prose("no id", 80), None),
    (400, generate_prose("long", 50_000), "archive"),
]
LOW_QUALITY_DOCS = [(500, "BUY!! NOW!! " * 30), (501, None), (502, "")]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1],
    (600, CLEAN_DOCS[2][1]),
    (601, CLEAN_DOCS[3][1] + " One more."),
]
CONTAMINATED_DOCS = [
    (
        700,
        f"{generate_prose('before', 40)} {BENCHMARK_TEXT} {generate_prose('after', 40)}",
    )
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_small_dataframe(
        spark, [(1, BENCHMARK_TEXT)], {"item_id": "bigint", "text": "string"}
    )
    write_table(benchmark_df, str(tmp_path), "benchmark")
    return str(tmp_path)


def count_ids(*groups):
    return Counter(row[0] for group in groups for row in group)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = corpus = with_conflicting_columns(
        make_documents(
            spark,
            CLEAN_DOCS
            + EDGE_CASE_DOCS
            + LOW_QUALITY_DOCS
            + DUPLICATE_DOCS
            + CONTAMINATED_DOCS,
        )
    )
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == corpus.columns
        docs_df = materialize(stage(spark, docs_df, folder))
        id_counts[name] = count_ids(docs_df.select("doc_id").collect())
    assert id_counts["quality"] == count_ids(
        CLEAN_DOCS, EDGE_CASE_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS
    )
    assert id_counts["near_dedup"] == count_ids(
        CLEAN_DOCS, EDGE_CASE_DOCS, CONTAMINATED_DOCS
    )
    assert id_counts["decontamination"] == count_ids(CLEAN_DOCS, EDGE_CASE_DOCS)
    assert set(id_counts["mixing"]) < set(id_counts["decontamination"])
    assert sum(id_counts["mixing"][doc_id] for doc_id in range(0, 300, 10)) > 2 * 30
    assert id_counts["sharding"] == id_counts["mixing"]
    assert (
        len(set(collect_sorted_rows(docs_df, "shard", "slot")))
        == id_counts["mixing"].total()
    )


def test_empty_corpus_passes_through_all_stages(spark, folder):
    write_table(make_documents(spark, []), folder, "documents")
    shards_df = corpus_pipeline.run(spark, folder)
    assert shards_df.isEmpty() and {"doc_id", "text", "shard", "slot"} <= set(
        shards_df.columns
    )
