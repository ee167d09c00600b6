"""Tests for CSV parsing. All input lines, including the malformed ones, are synthetic."""

import csv
import random
import re
from datetime import date

from moundline.plans.ingest import parse_downloads
from moundline.sources.csv_lines import parse_lines
from moundline.sources.schemas import CORE_COLUMNS, create_small_dataframe
from moundline.sources.tables import load_table
from tests.support import collect_sorted_rows

KEY = {
    "game_pk": "7",
    "at_bat_number": "1",
    "pitch_number": "2",
    "game_date": "2024-02-29",
}


def make_csv_line(**fields):
    return ",".join({**KEY, **fields}.get(name, "") for name in CORE_COLUMNS)


def download(spark, lines):
    schema = {"line_id": "bigint", "file_name": "string", "line": "string"}
    return create_small_dataframe(
        spark,
        [(line_id, "day.csv", text) for line_id, text in enumerate(lines)],
        schema,
    )


STATUS_CASES = [
    (None, "blank"),
    ("", "blank"),
    ("game_pk,cut short", "header"),
    (" ", "malformed"),
    (make_csv_line() + ",", "malformed"),
    (make_csv_line()[:-1], "malformed"),
    (make_csv_line(player_name='"Arm, Pat'), "malformed"),
    ("<p>try again, later</p>" * 5000, "malformed"),
    (make_csv_line(balls="1.0"), "bad_value"),
    (make_csv_line(balls=" 1"), "bad_value"),
    (make_csv_line(balls="NaN"), "bad_value"),
    (make_csv_line(balls="2147483648"), "bad_value"),
    (make_csv_line(plate_x="Infinity"), "bad_value"),
    (make_csv_line(plate_x="1.5d"), "bad_value"),
    (make_csv_line(plate_x="-1e999"), "bad_value"),
    (
        make_csv_line(plate_x="1e-005", plate_z="1E100", pfx_x="NaN", pfx_z="1e-999"),
        "ok",
    ),
    (make_csv_line(game_date="2023-02-29"), "bad_value"),
    (make_csv_line(game_date="2024-2-29"), "bad_value"),
    (make_csv_line(game_pk="", inning="x"), "bad_value"),
    (make_csv_line(game_pk=""), "missing_key"),
    (make_csv_line(game_date='""'), "missing_key"),
    (make_csv_line(pitcher="2147483648", plate_x="-.5"), "ok"),
    (make_csv_line(player_name='"' + 'a""' * 20_000 + '"'), "ok"),
]


def test_each_line_gets_first_matching_status(spark):
    lines, expected = zip(*STATUS_CASES)
    actual = collect_sorted_rows(
        parse_lines(download(spark, lines)), "line_id", "status", *CORE_COLUMNS
    )
    assert tuple(row[1] for row in actual) == expected
    assert all(set(row[2:]) == {None} for row in actual if row[1] != "ok")


def test_strings_are_unquoted_but_otherwise_unchanged(spark):
    text = make_csv_line(
        player_name='" O""Arm, P\\ "',
        events="NaN",
        stand='""',
        plate_x="NaN",
        balls='"3"',
    )
    parsed_df = parse_lines(download(spark, [text]))
    actual = collect_sorted_rows(
        parsed_df, "player_name", "events", "stand", "plate_x", "balls", "game_date"
    )
    assert actual == [(' O"Arm, P\\ ', "NaN", None, None, 3, date(2024, 2, 29))]


def read_field(text, kind):
    if text == "" or (kind, text) == ("double", "NaN"):
        return None
    if kind == "string":
        return text
    if kind == "date" and len(text) == 10:
        return date.fromisoformat(text)
    if kind == "double" and re.fullmatch(r"[-.0-9]+", text):
        return float(text)
    if "int" in kind and re.fullmatch(r"[-0-9]+", text):
        return int(text)
    raise ValueError(text)


def reference_parse_line(text):
    null_values = [None] * len(CORE_COLUMNS)
    try:
        fields = next(csv.reader([text], strict=True))
    except csv.Error:
        fields = []
    if len(fields) != len(CORE_COLUMNS):
        return "malformed", *null_values
    try:
        values = list(map(read_field, fields, CORE_COLUMNS.values()))
    except ValueError:
        return "bad_value", *null_values
    return ("missing_key", *null_values) if None in values[:4] else ("ok", *values)


def test_fuzzed_lines_match_reference_parser(spark):
    rng = random.Random(4)
    valid_line = make_csv_line(
        player_name='"Ébra, ""Y"""', pitch_name="Slider", plate_x="-0.25", inning="9"
    )
    lines = []
    for _ in range(4000):
        text = valid_line
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'",.-3x \\#'])
                + text[pos + rng.randint(0, 1) :]
            )
        lines.append(text)
    actual = collect_sorted_rows(
        parse_lines(download(spark, lines)), "line_id", "line", "status", *CORE_COLUMNS
    )
    for _, text, *parsed in actual:
        assert tuple(parsed) == reference_parse_line(text), text


def test_valid_lines_are_stored_and_invalid_lines_quarantined(spark, tmp_path):
    lines_df = download(
        spark,
        [
            "game_pk,",
            make_csv_line(),
            make_csv_line(),
            "",
            "7,1",
            make_csv_line(game_pk=""),
        ],
    )
    raw_dir = str(tmp_path / "raw")
    quarantine_dir = str(tmp_path / "quarantine")
    assert parse_downloads(lines_df, raw_dir, quarantine_dir, "day").count() == 6
    assert load_table(spark, raw_dir, "day").dtypes == list(CORE_COLUMNS.items())
    assert load_table(spark, raw_dir, "day").count() == 2
    assert collect_sorted_rows(load_table(spark, quarantine_dir, "day")) == [
        (4, "day.csv", "7,1", "malformed"),
        (5, "day.csv", make_csv_line(game_pk=""), "missing_key"),
    ]
