"""Test helpers for building synthetic pitch data and comparing tables."""

import math
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from moundline.operators.pitches import plate_appearances, with_pitch_flags
from moundline.sources.schemas import (
    FEED_COLUMNS,
    PITCH_COLUMNS,
    PLAYER_COLUMNS,
    REQUEST_COLUMNS,
    create_small_dataframe,
)

NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)

# A called third strike on a fastball down the middle, with a fictional pitcher and batter.
_DEFAULT_PITCH = {
    "game_pk": 1,
    "pitch_number": 1,
    "game_date": date(2024, 5, 1),
    "pitcher": 10,
    "batter": 20,
    "player_name": "Arm, Pat",
    "p_throws": "R",
    "stand": "R",
    "pitch_type": "FF",
    "pitch_name": "Fastball",
    "events": "strikeout",
    "description": "called_strike",
    "balls": 0,
    "strikes": 2,
    "release_speed": 95.0,
    "plate_x": 0.0,
    "plate_z": 2.5,
    "sz_bot": 1.5,
    "sz_top": 3.5,
    "woba_value": 0.0,
    "inning": 1,
    "post_home_score": 0,
    "post_away_score": 0,
}
SLIDER = {"pitch_type": "SL", "pitch_name": "Slider"}
NULL_PITCH_TYPE = {"pitch_type": None, "pitch_name": None}


def make_dataframe(spark, columns, records):
    return create_small_dataframe(
        spark, ([record.get(name) for name in columns] for record in records), columns
    )


def pitches(spark, *overrides, columns=PITCH_COLUMNS):
    """Build a DataFrame with one pitch per dict of overrides, each in its own at-bat by default."""
    rows = (
        {**_DEFAULT_PITCH, "at_bat_number": i, **override}
        for i, override in enumerate(overrides, 1)
    )
    return make_dataframe(spark, columns, rows)


def appearances(spark, *overrides):
    return plate_appearances(with_pitch_flags(pitches(spark, *overrides)))


def make_message(message_id, offset_minutes, **overrides):
    sent_at = NOON + timedelta(minutes=offset_minutes)
    return {
        "message_id": message_id,
        "sent_at": sent_at,
        "at_bat_number": 1,
        **overrides,
    }


def make_messages(spark, *overrides):
    return pitches(spark, *overrides, columns=FEED_COLUMNS)


def players(spark, *rows):
    return create_small_dataframe(spark, rows, PLAYER_COLUMNS)


def make_requests(spark, *overrides):
    defaults = {"decision_id": 1, "requested_at": NOON, "pitcher": 10, "batter": 20}
    rows = (
        {**defaults, "request_id": i, **override}
        for i, override in enumerate(overrides, 1)
    )
    return make_dataframe(spark, REQUEST_COLUMNS, rows)


def _sort_key(row):
    rounded = (float(f"{v:.7g}") if isinstance(v, float) else v for v in row)
    return [(2,) if v is None else (1,) if v != v else (0, v) for v in rounded]


def collect_sorted_rows(table, *columns):
    """Return the rows of a Spark DataFrame or Arrow table as sorted tuples, nulls last."""
    if not isinstance(table, pa.Table):
        table = (table.select(*columns) if columns else table).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _same_value(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(map(_same_value, left, right)), f"{left} != {right}"


def run_sql(data_dir, query):
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, data_dir, query):
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


class Crash(RuntimeError):
    """Raised to simulate an interrupted job."""


def crash_on_call(monkeypatch, target, name, when=lambda *args: True):
    """Patch a function to raise `Crash` instead of running on the first call that matches `when`."""
    original = getattr(target, name)
    crash_pending = [True]

    def fail_once(*args, **kwargs):
        if crash_pending and when(*args):
            crash_pending.clear()
            raise Crash(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, fail_once)


def data_files(directory):
    """Return all Parquet files under a directory. Spark generates new file names on every write."""
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}


def roc_auc(labels, scores):
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores, float)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
