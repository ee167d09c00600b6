"""Tests that grid-based nearest neighbour search matches a brute-force search."""

import numpy as np
import pytest

from moundline.operators.neighbours import find_nearest_neighbours
from moundline.sources.schemas import create_small_dataframe
from tests.support import collect_sorted_rows

POINT_COLUMNS = {"who": "bigint", "x": "double", "y": "double", "z": "double"}
_rng = np.random.default_rng(3)

POINT_CLOUDS = {
    "clump, copies and outliers": np.vstack(
        [
            _rng.normal(0, [1, 50, 0.01], (400, 3)),
            _rng.normal(1, 1e-4, (200, 3)),
            np.full((300, 3), 0.5),
            [[400, 0, 0], [-9, 9000, 7]],
        ]
    ),
    "one constant feature": _rng.normal(0, [1, 0, 1], (60, 3)),
    "all equal": np.ones((9, 3)),
    "fewer than asked for": _rng.normal(size=(3, 3)),
    "alone": np.ones((1, 3)),
}


@pytest.mark.parametrize("name", POINT_CLOUDS)
def test_nearest_neighbours_match_brute_force(spark, name):
    points = POINT_CLOUDS[name]
    rows = [(i, *point) for i, point in enumerate(points.tolist())] + [
        (-1, 0.5, None, 0.5)
    ]
    actual = collect_sorted_rows(
        find_nearest_neighbours(
            create_small_dataframe(spark, rows, POINT_COLUMNS),
            "who",
            ["x", "y", "z"],
            5,
        )
    )

    scaled = points / np.where(points.std(axis=0) > 0, points.std(axis=0), 1)
    distances = np.linalg.norm(scaled[:, None] - scaled[None], axis=2)
    expected = [
        (point_id, rank, neighbour_id, row[neighbour_id])
        for point_id, row in enumerate(distances)
        for rank, neighbour_id in enumerate(
            [i for i in row.argsort(kind="stable") if i != point_id][:5], 1
        )
    ]
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-9
    )
