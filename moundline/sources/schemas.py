"""Schema definitions and validation for the input tables."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

AT_BAT_KEY = ("game_pk", "at_bat_number")
PITCH_KEY = (*AT_BAT_KEY, "pitch_number")

KEY_COLUMNS = {"game_pk": "bigint", "at_bat_number": "int", "pitch_number": "int"}

# Source columns for features and profiles, in the column order of a CSV download.
CORE_COLUMNS = {
    **KEY_COLUMNS,
    "game_date": "date",
    "pitcher": "bigint",
    "batter": "bigint",
    "player_name": "string",
    "p_throws": "string",
    "stand": "string",
    "pitch_type": "string",
    "pitch_name": "string",
    "events": "string",
    "description": "string",
    "balls": "int",
    "strikes": "int",
    "release_speed": "double",
    "release_spin_rate": "double",
    "pfx_x": "double",
    "pfx_z": "double",
    "plate_x": "double",
    "plate_z": "double",
    "sz_bot": "double",
    "sz_top": "double",
    "launch_speed": "double",
    "launch_angle": "double",
    "estimated_ba_using_speedangle": "double",
    "estimated_woba_using_speedangle": "double",
    "woba_value": "double",
    "on_1b": "bigint",
    "on_2b": "bigint",
    "on_3b": "bigint",
    "inning": "int",
    "post_home_score": "int",
    "post_away_score": "int",
}

PITCH_COLUMNS = {
    **CORE_COLUMNS,
    "game_type": "string",
    "home_team": "string",
    "away_team": "string",
    "inning_topbot": "string",
    "outs_when_up": "int",
    "release_extension": "double",
    "spin_axis": "double",
    "des": "string",
}

FEED_COLUMNS = {"message_id": "bigint", "sent_at": "timestamp", **PITCH_COLUMNS}

PLAYER_COLUMNS = {"key_mlbam": "bigint", "name_last": "string", "name_first": "string"}

REQUEST_COLUMNS = {
    "request_id": "bigint",
    "decision_id": "bigint",
    "requested_at": "timestamp",
    "pitcher": "bigint",
    "batter": "bigint",
    "pitch_type": "string",
    "balls": "int",
    "strikes": "int",
    "inning": "int",
    "on_1b": "bigint",
    "on_2b": "bigint",
    "on_3b": "bigint",
}

# Compatible Spark types for each declared type, to tolerate schema drift between downloads.
_ACCEPTED_TYPES = {
    "int": NumericType,
    "bigint": NumericType,
    "double": NumericType,
    "string": StringType,
    "date": (DateType, TimestampType, TimestampNTZType),
    "timestamp": (TimestampType, TimestampNTZType),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame, such as job status rows, using Arrow to avoid Python workers."""
    schema = DataType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_dataframe(
    spark: SparkSession, columns: Mapping[str, str]
) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_small_dataframe(spark, [], columns)


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and cast the schema's columns, filling any missing from ``df`` with nulls."""
    exprs = {name: name if name in df.columns else "NULL" for name in columns}
    return df.selectExpr(
        *(f"CAST({exprs[n]} AS {dtype}) AS {n}" for n, dtype in columns.items())
    )


def check_columns(df: DataFrame, required: Mapping[str, str], name: str) -> DataFrame:
    """Validate required columns and types; return ``df`` or raise an error naming the input."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for column, dtype in required.items():
        if column not in actual_types:
            errors.append(f"column {column} is missing")
        elif not isinstance(actual_types[column], (_ACCEPTED_TYPES[dtype], NullType)):
            errors.append(
                f"column {column} is {actual_types[column].simpleString()}, not {dtype}"
            )
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return df
