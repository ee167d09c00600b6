"""Tests for sketch accuracy, park factors and opponent-adjusted ratings."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from moundline.operators import league
from moundline.operators.ratings import opponent_adjusted_woba
from tests.support import NULL_PITCH_TYPE, pitches, collect_sorted_rows


def test_quantiles_are_within_rank_error_bound(spark):
    speeds = np.random.default_rng(0).lognormal(4.5, 0.1, 8000).round(1)
    invalid = {"release_speed": math.nan}, {"release_speed": None}, NULL_PITCH_TYPE
    df = pitches(
        spark, *({"release_speed": speed} for speed in speeds), *invalid
    ).repartition(6)
    ((*group, count, p05, p25, p50, p75, p95),) = collect_sorted_rows(
        league.pitch_quantiles(df)
    )
    assert (*group, count) == (2024, "FF", "release_speed", 8000)
    for level, estimate in zip(league.QUANTILES.values(), (p05, p25, p50, p75, p95)):
        assert (
            (speeds < estimate).mean() - 0.01
            <= level
            <= (speeds <= estimate).mean() + 0.01
        )


def test_distinct_estimates_approximate_exact_counts_at_each_rollup_level(spark):
    rng = np.random.default_rng(1)
    days = date(2023, 9, 30), date(2024, 4, 1), date(2024, 5, 31)
    rows = [
        (day, *map(int, rng.integers(0, [150, 4000])))
        for day in days
        for _ in range(5000)
    ]
    rows += [(date(2022, 1, 1), None, 7), *rows[:500]]
    pairs_by_period = defaultdict(list)
    for day, *pair in rows:
        for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
            pairs_by_period[period].append(tuple(pair))

    df = pitches(
        spark, *(dict(zip(("game_date", "pitcher", "batter"), row)) for row in rows)
    )
    actual = collect_sorted_rows(league.estimate_distinct_players(df))
    assert [row[:2] for row in actual] == sorted(
        (name, len(pairs)) for name, pairs in pairs_by_period.items()
    )
    for period, _, *estimates in actual:
        pitchers, batters = (set(ids) - {None} for ids in zip(*pairs_by_period[period]))
        distinct_pairs = {pair for pair in pairs_by_period[period] if None not in pair}
        assert estimates == pytest.approx(
            [len(pitchers), len(batters), len(distinct_pairs)], rel=0.05
        )


def test_park_factor_requires_nonzero_road_woba(spark):
    games = [
        ("A", "B", 1.0),
        ("B", "A", 0.5),
        ("C", "D", 0.0),
        ("D", None, 2.0),
        (None, "E", 1.0),
    ]
    games.append(("A", "B", math.nan))
    df = pitches(
        spark, *(dict(zip(("home_team", "away_team", "woba_value"), g)) for g in games)
    )
    actual = collect_sorted_rows(
        league.park_factors(df.union(df)), "team", "road_results", "park_factor"
    )
    assert actual == [("A", 1, 200.0), ("B", 1, 50.0), ("C", 0, None), ("D", 1, None)]


def exact_ratings(results, penalty):
    roles = [("pitcher", p) for p, _, _ in results], [
        ("batter", b) for _, b, _ in results
    ]
    player_keys = sorted({*roles[0], *roles[1]})
    design = np.array(
        [[player in pair for player in player_keys] for pair in zip(*roles)], float
    )
    values = np.array([value for _, _, value in results])
    normal_matrix = design.T @ design + penalty * np.eye(len(player_keys))
    effects = np.linalg.solve(normal_matrix, design.T @ (values - values.mean()))
    return dict(zip(player_keys, values.mean() + effects))


@pytest.mark.parametrize("penalty", [200, 5])
def test_ratings_match_exact_ridge_solution(spark, penalty):
    rng = np.random.default_rng(2)
    # Cover two disconnected leagues, a skewed pitcher key, and IDs that occur in both roles.
    pairs = [(0, int(b)) for b in rng.integers(0, 6, 900)]
    pairs += [
        tuple(map(int, rng.integers(0, 6, 2) + offset))
        for offset in (0, 10)
        for _ in range(700)
    ]
    results = [(p, b, 0.9 * (rng.random() < 0.15 + 0.02 * (p + b))) for p, b in pairs]
    invalid = {"woba_value": math.nan}, {"events": None}, {"batter": None}
    overrides = (dict(zip(("pitcher", "batter", "woba_value"), row)) for row in results)
    df = pitches(spark, *overrides, *invalid)

    ratings = collect_sorted_rows(
        opponent_adjusted_woba(df.union(df.limit(50)), penalty)
    )
    expected = exact_ratings(results, penalty)
    assert {row[:2]: row[4] for row in ratings} == pytest.approx(expected, rel=1e-4)
    assert sum(row[2] for row in ratings) == 2 * len(results)


def test_ratings_handle_empty_and_constant_input(spark):
    assert opponent_adjusted_woba(pitches(spark)).isEmpty()
    assert collect_sorted_rows(
        opponent_adjusted_woba(pitches(spark, {})), "adjusted_woba"
    ) == [(0.0,), (0.0,)]
