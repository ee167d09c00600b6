"""Greedy string tiling against the textbook algorithm, and benchmark items hidden in documents."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moundline.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    greedy_string_tiling,
    with_overlaps,
)
from moundline.sources.schemas import create_small_dataframe
from tests.llm.support import (
    make_documents,
    executed_plan,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = words("item", 20)


def make_benchmark(spark, rows):
    return create_small_dataframe(spark, rows, {"item_id": "bigint", "text": "string"})


def reference_greedy_tiling(item, document, min_tile):
    item, document, tiles = list(item), list(document), []
    while True:
        longest = (0, 0, 0)
        for item_start in range(len(item)):
            for doc_start in range(len(document)):
                matches = [
                    a == b for a, b in zip(item[item_start:], document[doc_start:])
                ]
                longest = max(
                    longest,
                    (item_start, doc_start, [*matches, False].index(False)),
                    key=lambda m: m[2],
                )
        item_start, doc_start, size = longest
        if size < min_tile:
            return tiles
        item[item_start : item_start + size], document[doc_start : doc_start + size] = [
            "used"
        ] * size, [None] * size
        tiles.append(longest)


@settings(max_examples=400, deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=24)] * 2, st.integers(1, 4))
def test_greedy_tiling_matches_reference_implementation(item, document, min_tile):
    tiles = greedy_string_tiling(
        np.array(item, np.uint64), np.array(document, np.uint64), min_tile
    )
    assert tiles == reference_greedy_tiling(item, document, min_tile)


def test_flags_reordered_and_reformatted_items_but_not_clean_texts(spark):
    texts = {
        1: " ".join(BENCHMARK_ITEM),
        2: " ".join(
            [
                *BENCHMARK_ITEM[12:],
                "but",
                *BENCHMARK_ITEM[6:12],
                "and",
                "so",
                *BENCHMARK_ITEM[:6],
            ]
        ),
        3: generate_prose("long", 100_000) + " " + ",\n".join(BENCHMARK_ITEM).upper(),
        4: " ".join(BENCHMARK_ITEM[:10]),
        5: " ".join(BENCHMARK_ITEM[:9] * 5),
        6: " ".join(reversed(BENCHMARK_ITEM)),
        7: "他说：今天天气很好我们去公园。",
        8: " ".join(BENCHMARK_ITEM[:7]),
        9: " ".join(BENCHMARK_ITEM[7:14]),
        10: "too short",
        11: None,
        12: "",
    }
    items = [(1, " ".join(BENCHMARK_ITEM))] * 2 + [
        (None, "今天天气很好，我们去公园"),
        (3, "too short"),
        (4, None),
    ]
    report_df = contamination_report(
        make_documents(spark, texts.items()), make_benchmark(spark, items)
    )
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    flagged_coverage = {
        doc_id: row.coverage for doc_id, row in rows_by_id.items() if row.contaminated
    }
    assert len(rows_by_id) == len(texts) and flagged_coverage == {
        1: 1.0,
        2: 1.0,
        3: 1.0,
        4: 0.5,
        7: 1.0,
    }
    assert rows_by_id[2].overlaps == [(1, 1.0, [(0, 17, 6), (6, 9, 6), (12, 0, 8)])]
    assert "Exchange" not in executed_plan(report_df)


@pytest.mark.parametrize("block_bytes", [1000, 10**6])
def test_overlaps_are_independent_of_benchmark_block_size(spark, block_bytes):
    items = [(n, generate_prose(f"item {n}", 20)) for n in range(25)]
    corpus = make_documents(
        spark, [(n, f"{items[n][1]} {items[n + 1][1]}") for n in range(24)]
    )
    overlaps_df = with_overlaps(
        corpus, make_benchmark(spark, items), block_bytes=block_bytes
    )
    assert collect_sorted_rows(overlaps_df, "doc_id", "overlaps.item_id") == [
        (n, [n, n + 1]) for n in range(24)
    ]


def test_drop_contaminated_preserves_clean_rows_and_input_columns(spark):
    leaked_text = " ".join(BENCHMARK_ITEM)
    benchmark_df = make_benchmark(spark, [(1, " ".join(BENCHMARK_ITEM))])
    clean_rows = [(1, "clean"), (1, "clean"), (None, None)]
    corpus = with_conflicting_columns(
        make_documents(spark, [*clean_rows, (1, leaked_text), (None, leaked_text)])
    )
    clean_df = drop_contaminated(corpus, benchmark_df)
    assert (
        clean_df.columns == corpus.columns
        and collect_sorted_rows(clean_df, "doc_id", "text") == clean_rows
    )
    assert drop_contaminated(corpus, make_benchmark(spark, [])).count() == 5
    assert drop_contaminated(corpus, make_benchmark(spark, [(1, "")])).count() == 5
    assert drop_contaminated(make_documents(spark, []), benchmark_df).count() == 0
