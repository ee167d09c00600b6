"""Strict parsing of downloaded CSV lines.

Spark's CSV parser repairs unclosed quotes, accepts loosely formatted numbers and dates, and does
not report why it rejects a line. Each line is therefore validated against a regex built from the
schema, and only matching lines are passed to the parser.
"""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundline.functions.dates import ISO_DATE
from moundline.sources.schemas import CORE_COLUMNS, PITCH_KEY, to_ddl

STATUS_OK = "ok"
REJECTED_STATUSES = ("malformed", "bad_value", "missing_key")
MANDATORY_FIELDS = (*PITCH_KEY, "game_date")

# Possessive quantifiers keep matching linear, even on long input such as an error page.
_ANY_FIELD_PATTERN = '"(?:[^"]++|"")*+"|(?!")[^,]*+'
_INTEGER_PATTERN = "[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
    "date": ISO_DATE,
}

_CORRUPT_RECORD_COLUMN = "_unparsed"
_CSV_OPTIONS = {
    "escape": '"',
    # The input is already split into lines, so treat embedded line breaks as ordinary text.
    "lineSep": "\x1e",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "enableDateTimeParsingFallback": "false",
}


def _field_pattern(kind: str) -> str:
    return (
        _ANY_FIELD_PATTERN
        if kind == "string"
        else f'{_TYPE_PATTERNS[kind]}|"(?:{_TYPE_PATTERNS[kind]})?"|'
    )


def _line_matches_fields(patterns: Iterable[str]) -> Column:
    return F.col("line").rlike(
        r"\A" + ",".join(f"(?:{pattern})" for pattern in patterns) + r"\z"
    )


def _value_if_ok_sql(name: str, kind: str) -> str:
    value = f"nanvl(_values.{name}, NULL)" if kind == "double" else f"_values.{name}"
    return f"CASE WHEN status = '{STATUS_OK}' THEN {value} END AS {name}"


def parse_lines(
    lines: DataFrame, columns: Mapping[str, str] = CORE_COLUMNS
) -> DataFrame:
    """Parse each ``line`` into a ``status`` and typed pitch columns, which are null unless ``ok``.

    Statuses in order of precedence: ``blank``, ``header``, ``malformed`` (invalid quoting or
    wrong field count), ``bad_value``, ``missing_key`` and ``ok``.
    """
    matches_schema = _line_matches_fields(map(_field_pattern, columns.values()))
    values = F.from_csv(
        "line", to_ddl({**columns, _CORRUPT_RECORD_COLUMN: "string"}), _CSV_OPTIONS
    )
    # The parser rejects out-of-range integers and invalid dates, but a double that overflows
    # is parsed as infinity.
    abs_values = [
        F.abs(f"_values.{name}") for name, kind in columns.items() if kind == "double"
    ]
    has_overflow = F.array_contains(
        F.array(*abs_values, F.lit(0.0)), math.inf
    ).eqNullSafe(True)
    is_parsed = (
        F.isnotnull("_values")
        & F.isnull(f"_values.{_CORRUPT_RECORD_COLUMN}")
        & ~has_overflow
    )
    has_mandatory_fields = F.expr(
        " AND ".join(f"_values.{name} IS NOT NULL" for name in MANDATORY_FIELDS)
    )
    status = (
        F.when(is_parsed & has_mandatory_fields, STATUS_OK)
        .when(is_parsed, "missing_key")
        .when(F.expr("line IS NULL OR line = ''"), "blank")
        .when(F.col("line").startswith(f"{next(iter(columns))},"), "header")
        .when(_line_matches_fields([_ANY_FIELD_PATTERN] * len(columns)), "bad_value")
        .otherwise("malformed")
    )
    return (
        lines.withColumn("_values", F.when(matches_schema, values))
        .withColumn("status", status)
        .selectExpr(
            *lines.columns,
            "status",
            *(_value_if_ok_sql(*column) for column in columns.items()),
        )
    )
