"""Synthetic text, small corpora and helpers for testing the corpus operators."""

import random

from moundline.sources.schemas import create_small_dataframe

DOCUMENT_COLUMNS = {"doc_id": "bigint", "text": "string", "source": "string"}
# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row id draw copy copies count digest bucket slot position ticket size origin cdf found record"
    " overlaps sequence document edits new kept group version rank Licenses n_replaced a.b"
).split()

_STOP_WORDS = ("the", "of", "and", "to", "in", "a", "is")


def words(seed, count):
    """Generate random pseudo-words. Different seeds share almost no n-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3))
        for _ in range(count)
    ]


def generate_prose(seed, count):
    """Generate natural-looking text from pseudo-words, with stop words, capitals and full stops."""
    rng = random.Random(seed)
    pseudo_words = words(seed, count)
    tokens = [
        rng.choice(_STOP_WORDS) if rng.random() < 0.3 else word for word in pseudo_words
    ]
    return " ".join(
        " ".join(tokens[i : i + 11]).capitalize() + "." for i in range(0, count, 11)
    )


def make_documents(spark, rows):
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    return create_small_dataframe(
        spark, [(*row, "web")[:3] for row in rows], DOCUMENT_COLUMNS
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
