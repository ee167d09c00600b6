"""Tests for player name formatting and search. All names are fictional."""

import pytest

from moundline.operators import names
from moundline.sources.schemas import create_small_dataframe
from tests.support import appearances, players, collect_sorted_rows

PLAYER_NAMES = ["Ébra, Yun", "Smith JrX", "Smith Jr., Al", None]


@pytest.fixture
def profile(spark):
    return create_small_dataframe(
        spark, enumerate(PLAYER_NAMES), {"pitcher": "int", "player_name": "string"}
    )


def test_capitalizes_only_first_character_of_each_name_part(spark):
    name_parts = [("de la cruz", "JO"), ("ñú", "ÉL"), (" pad", ""), (None, "al")]
    players_df = players(
        spark, *((player_id, *name) for player_id, name in enumerate(name_parts))
    )
    actual = collect_sorted_rows(
        names.format_player_names(players_df), "batter", "formatted_name"
    )
    assert [name for _, name in actual] == ["De la cruz, Jo", "Ñú, Él", " pad, ", None]


def test_lookup_returns_distinct_registered_batters(spark):
    players_df = players(spark, (20, "a", "b"), (99, "retired", "c"))
    batters_df = names.registered_batters(
        appearances(spark, {}, {}, {"batter": 21}), players_df
    )
    assert collect_sorted_rows(batters_df) == [(20, "a", "b")]


@pytest.mark.parametrize(
    ("pattern", "ignore_case", "expected"),
    [
        ("jr.", True, [1, 2]),
        (r"jr\.", True, [2]),
        ("jr.", False, []),
        ("^éBRA", True, [0]),
        ("ebra", True, []),
        (r"^\w+,", False, [0]),
        ("", True, [0, 1, 2]),
        ("(Smith", True, []),
        ("*Smith", True, []),
        (None, True, []),
    ],
)
def test_regex_is_unanchored_and_matches_nothing_if_invalid(
    profile, pattern, ignore_case, expected
):
    matches_df = names.find_by_name(profile, pattern, ignore_case=ignore_case)
    assert [pitcher for pitcher, _ in collect_sorted_rows(matches_df)] == expected


@pytest.mark.parametrize("fillers", [0, 2 * names.PATTERNS_PER_PASS])
def test_searches_return_all_matches_regardless_of_pattern_count(
    spark, profile, fillers
):
    patterns = [
        "Smith",
        "Smith",
        "(",
        None,
        "yun$",
        *(f"nobody{i}" for i in range(fillers)),
    ]
    searches_df = create_small_dataframe(
        spark, enumerate(patterns), {"search_id": "int", "who": "string"}
    )
    matches_df = names.run_searches(
        profile, "player_name", searches_df, "who", ignore_case=True
    )
    assert collect_sorted_rows(matches_df, "search_id", "pitcher") == [
        (0, 1),
        (0, 2),
        (1, 1),
        (1, 2),
        (4, 0),
    ]
