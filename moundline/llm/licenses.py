"""Licence detection by sentence matching (German, Manabe and Inoue, 2010) in pure Spark SQL.

Text is split into sentences, each normalised sentence is mapped to the IDs of the known licence
sentences it matches, and ordered rules rewrite ID sequences into licences. Everything uses native
column expressions, so the scan needs no Python UDFs or shuffles.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundline.llm.frames import unpack_row
from moundline.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORD_PATTERN,
    NEGATED_GRANT_PATTERN,
    ALL_RIGHTS_RESERVED_RULE,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_GRANT_PATTERN,
    LicenseRule,
)

_COMMENT_MARKS = r"(?m)^[ \t]*+[#*/;%!<>-]++"
_ABBREVIATION = r"\b(?:[A-Zv]|Inc|Ltd|Corp|Co|ver)\."
_SENTENCE_END = rf"[.!?](?<!{_ABBREVIATION})[\"')]?\s++|\n[ \t\r]*+\n"
_OTHER_SENTENCE_ID = "Other"


def _has_license_keyword(text: Column) -> Column:
    return text.rlike(f"(?i){LICENSE_KEYWORD_PATTERN}")


def _normalize_sentence(sentence: Column) -> Column:
    us_spelling = F.replace(F.lower(sentence), F.lit("licenc"), F.lit("licens"))
    symbol_expanded = F.replace(us_spelling, F.lit("©"), F.lit(" copyright c "))
    return F.trim(F.regexp_replace(symbol_expanded, r"[^\p{L}\p{N}]++", " "))


def _classify_sentence(sentence: Column) -> Column:
    """Return a normalised sentence's space-separated IDs; null input means non-licence text."""
    matched_ids = [
        F.when(sentence.rlike(pattern), name)
        for name, pattern in SENTENCE_PATTERNS.items()
    ]
    fallback_id = F.when(
        sentence.rlike(UNKNOWN_GRANT_PATTERN), "UnknownGrant"
    ).otherwise(_OTHER_SENTENCE_ID)
    return (
        F.when(sentence.isNull(), _OTHER_SENTENCE_ID)
        .when(sentence.rlike(NEGATED_GRANT_PATTERN), "Denial")
        .otherwise(
            F.regexp_replace(F.concat_ws(" ", *matched_ids), F.lit("^$"), fallback_id)
        )
    )


def _build_sentence_id_sequence(text: Column) -> Column:
    """Return the space-padded sentence IDs in order, or null if the text has no licence keyword."""
    segments = F.split(F.regexp_replace(text, _COMMENT_MARKS, ""), _SENTENCE_END)
    # Drop list numbers and separator lines so they don't interrupt a licence's sentence sequence.
    sentences = F.filter(segments, lambda segment: segment.rlike(r"\p{L}{2}"))
    normalized = F.transform(
        sentences, lambda s: F.when(_has_license_keyword(s), _normalize_sentence(s))
    )
    sentence_ids = F.array_join(F.transform(normalized, _classify_sentence), " ")
    return F.when(
        _has_license_keyword(text), F.concat(F.lit(" "), sentence_ids, F.lit(" "))
    )


def _apply_rule(sequence: Column, rule: LicenseRule, followed_by: str = " ") -> Column:
    pattern = f"(?<= ){re.escape(rule.sequence)}(?={followed_by})"
    return F.regexp_replace(sequence, pattern, f"<{rule.license}:{rule.category}>")


def scan_licenses(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``licenses``, the most restrictive ``license_category``, and ``license_sentences``.

    ``licenses`` lists SPDX identifiers in order of first appearance, and ``license_sentences``
    lists the matched sentence IDs. A grant that matches no rule yields ``LicenseRef-Unknown``.
    Licences that are only mentioned, or whose grant is negated, are not reported.

    Each row is scanned independently on its full text, so null ids are allowed and duplicate rows
    are preserved. Null or empty text yields empty arrays and the category ``none``. The three
    output columns replace existing columns with the same names; all others pass through. Empty
    input produces an empty result.
    """
    sequence = F.col("sequence")
    rewritten = _apply_rule(
        reduce(_apply_rule, LICENSE_RULES, sequence), ALL_RIGHTS_RESERVED_RULE, " (?!<)"
    )

    def extract_distinct(column: Column, pattern: str) -> Column:
        return F.array_distinct(
            F.regexp_extract_all(F.coalesce(column, F.lit("")), F.lit(pattern))
        )

    matched_categories = F.array_append(
        extract_distinct(F.col("rewritten"), r":(\S+)>"), CATEGORIES[0]
    )
    scanned = (
        documents.select(
            F.struct("*").alias("row"),
            _build_sentence_id_sequence(F.col(text).cast("string")).alias("sequence"),
        )
        .withColumn("rewritten", rewritten)
        .select(
            "row",
            extract_distinct(F.col("rewritten"), r"<(\S+):").alias("licenses"),
            F.element_at(
                F.array_intersect(F.lit(list(CATEGORIES)), matched_categories), -1
            ).alias("license_category"),
            F.array_remove(
                extract_distinct(sequence, r"(\S+)"), _OTHER_SENTENCE_ID
            ).alias("license_sentences"),
        )
    )
    return unpack_row(scanned, "licenses", "license_category", "license_sentences")
