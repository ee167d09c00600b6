"""Replace PII with keyed surrogates that are consistent across a corpus.

Mentions are detected in one pass and deduplicated into entities. Each entity gets a surrogate,
which is regenerated if it collides with a real value in the corpus or another entity's surrogate.
The surrogates are joined back to the mentions, and each text is rewritten once. Texts without PII
skip the shuffle.
"""

from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundline.llm.bloom import split_by_bloom_filter
from moundline.llm.frames import digest, unpack_row
from moundline.llm.pii_entities import MENTIONS_SCHEMA, find_mentions
from moundline.llm.pii_surrogates import format_surrogate, generate_surrogate
from moundline.llm.words import map_texts
from moundline.sources.scratch import ScratchTables, materialize

_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}
)


def _generate_surrogate_column(secret: bytes, attempt: int) -> Column:
    @F.arrow_udf("string")
    def generate(kinds: pa.Array, values: pa.Array) -> pa.Array:
        entities = zip(kinds.to_pylist(), values.to_pylist())
        return pa.array(
            (generate_surrogate(secret, *entity, attempt) for entity in entities),
            pa.string(),
        )

    return generate("kind", "value")


def assign_surrogates(
    entities: DataFrame, secret: bytes, scratch: ScratchTables
) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a unique ``surrogate`` matching no real value.

    When entities collide on a surrogate, the one that sorts first keeps it and the others retry.
    """
    pending = scratch.store(entities.select("kind", "value").distinct())
    reserved = pending.select(F.col("value").alias("surrogate"))
    assignments = []
    for attempt in count():
        candidates = pending.withColumn(
            "surrogate", _generate_surrogate_column(secret, attempt)
        )
        assigned = scratch.store(
            candidates.groupBy("surrogate")
            .agg(F.min(F.struct("kind", "value")).alias("entity"))
            .join(reserved, "surrogate", "left_anti")
            .select("entity.*", "surrogate")
        )
        assignments.append(assigned)
        reserved = reserved.union(assigned.select("surrogate"))
        pending = scratch.store(pending.join(assigned, ["kind", "value"], "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    fragments = []
    spans = []
    input_offset = 0
    output_offset = 0
    for edit in edits:
        unchanged = text[input_offset : edit["start"]]
        surrogate = format_surrogate(
            edit["kind"], edit["surrogate"], text[edit["start"] : edit["end"]]
        )
        fragments += [unchanged, surrogate]
        start = output_offset + len(unchanged)
        input_offset = edit["end"]
        output_offset = start + len(surrogate)
        spans.append((start, output_offset, edit["kind"]))
    return "".join([*fragments, text[input_offset:]]), spans


def _rewrite_text_column(text: Column, edits: Column) -> Column:
    """Return a struct of the rewritten ``text`` and its ``spans``, or null without edits."""

    @F.arrow_udf(f"text string, spans {_SPANS_SCHEMA}")
    def rewrite(texts: pa.Array, batch_edits: pa.Array) -> pa.Array:
        rows = (
            (
                _apply_edits(row_text.as_py(), row_edits.as_py())
                if row_edits.is_valid
                else None
            )
            for row_text, row_edits in zip(texts, batch_edits)
        )
        return pa.array(
            rows, pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_ARROW_TYPE)})
        )

    return rewrite(F.make_valid_utf8(text), edits)


def replace_personal_data(
    documents: DataFrame, secret: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pseudonymize the texts, and add ``n_replaced`` and the ``replaced`` spans of the new text.

    Replaces names; street, email and IP addresses; access tokens; and phone, card, bank account and
    social security numbers. All mentions of an entity get the same surrogate, different entities
    get different ones, and no surrogate equals an entity found in the corpus. Surrogates cannot be
    traced back without ``secret``. Real values are stored in scratch tables only until this call
    returns.

    Texts are never truncated. Texts without PII, including null and empty ones, are unchanged. Ids
    may be null, and duplicate rows are preserved. Existing ``n_replaced`` and ``replaced`` columns
    are overwritten, all others pass through, and empty input produces an empty result.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    # Include the id in the join key to avoid skew when many documents have the same text.
    join_key = digest(F.col(key), F.col(text).cast("string")).alias("document")
    with ScratchTables(documents.sparkSession) as scratch:
        mentions = scratch.store(
            documents.select(
                join_key, F.inline(map_texts(text, find_mentions, MENTIONS_SCHEMA))
            ).distinct()
        )
        edit = F.struct("start", "end", "kind", "surrogate")
        edits = materialize(
            mentions.join(
                assign_surrogates(mentions, secret.encode(), scratch), ["kind", "value"]
            )
            .groupBy("document")
            .agg(F.sort_array(F.collect_list(edit)).alias("edits"))
        )
    rows = documents.select(F.struct("*").alias("row"), join_key)
    candidates, clean_rows = split_by_bloom_filter(rows, edits, "document")
    original_text = F.col("row")[text].cast("string")
    edited = F.col("new")
    spans = F.coalesce(edited["spans"], F.array().cast(_SPANS_SCHEMA))
    rewritten = (
        candidates.join(edits, "document", "left")
        .select("row", _rewrite_text_column(original_text, F.col("edits")).alias("new"))
        .unionByName(clean_rows.select("row"), allowMissingColumns=True)
        .select(
            F.col("row")
            .withField(text, F.coalesce(edited["text"], original_text))
            .alias("row"),
            F.size(spans).cast("long").alias("n_replaced"),
            spans.alias("replaced"),
        )
    )
    return unpack_row(rewritten, "n_replaced", "replaced")
