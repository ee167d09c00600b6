"""Exact k-nearest-neighbour search in low dimensions, without comparing all pairs.

1. Points that are adjacent along a Z-order curve give each location a search radius that is
   guaranteed to contain enough neighbours.
2. Each location searches the grid whose cells are about as wide as its radius, so dense regions
   use fine cells and outliers coarse ones. A search covers at most three cells per dimension.
3. Points at the same location share one search.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundline.operators.matchups import PITCHER_MATCHUP_FEATURES
from moundline.operators.ordering import with_global_row_number
from moundline.operators.pitchers import select_primary_summary
from moundline.sources.scratch import materialize

DEFAULT_NUM_NEIGHBOURS = 5

_Z_ORDER_BITS = 60
_MIN_CELL_WIDTH = 2.0**-30
# Pads each search radius so that floating-point error cannot exclude a point on the boundary.
_FLOAT_SAFETY_FACTOR = 1 + 1e-9


def _standardize(df: DataFrame, axes: Sequence[str]) -> tuple[DataFrame, float]:
    """Scale each axis to ``(x - min) / stddev``; return the points and their extent (>= 1)."""
    axis_stats = df.agg(
        *(F.struct(F.min(a), F.max(a), F.stddev_pop(a)) for a in axes)
    ).first()
    scaled = dict.fromkeys(axes, F.lit(0.0))
    extent = 1.0
    for axis, (low, high, stddev) in zip(axes, axis_stats):
        if low != high:
            scaled[axis] = (F.col(axis) - low) / stddev
            extent = max(extent, (high - low) / stddev)
    return df.withColumns(scaled), extent


def _add_other_prefix(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    return points.withColumnsRenamed({name: f"other_{name}" for name in ("id", *axes)})


def _join_with_distance(
    left: DataFrame, right: DataFrame, on: list[str], axes: Sequence[str]
) -> DataFrame:
    """Join two sets of points and add their Euclidean ``distance``.

    Spark underestimates the size of exploded tables, so the merge hint prevents a broadcast.
    """
    squared_distance = " + ".join(f"pow({axis} - other_{axis}, 2)" for axis in axes)
    return left.join(right.hint("merge"), on).withColumn(
        "distance", F.sqrt(F.expr(squared_distance))
    )


def _top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def _z_order(axes: Sequence[str], extent: float) -> Column:
    """Interleave coordinate bits into a Z-order value; close values tend to be close points."""
    bits_per_axis = _Z_ORDER_BITS // len(axes)
    scale = (2**bits_per_axis - 1) / extent / _FLOAT_SAFETY_FACTOR
    interleaved_bits = " + ".join(
        f"shiftleft(getbit(bigint({axis} * {scale!r}D), place), {index})"
        for index, axis in enumerate(axes)
    )
    merge_expr = f"(z, place) -> shiftleft(z, {len(axes)}) + {interleaved_bits}"
    return F.expr(f"aggregate(sequence({bits_per_axis - 1}, 0), 0L, {merge_expr})")


def _compute_search_radii(
    candidates: DataFrame, axes: Sequence[str], extent: float, num_nearest: int
) -> DataFrame:
    """Compute each location's search ``radius`` and grid cell ``width``.

    The radius covers at least ``num_nearest`` candidates, or all of them if there are fewer.
    """
    z_ordered = with_global_row_number(
        candidates.withColumn("z", _z_order(axes, extent)), ["z"]
    ).drop("z")
    max_offset = 2 * num_nearest
    nearby = z_ordered.withColumn(
        "position",
        F.explode(
            F.expr(f"sequence(position - {max_offset}, position + {max_offset})")
        ),
    )
    pairs = _join_with_distance(
        nearby, _add_other_prefix(z_ordered, axes), ["position"], axes
    )
    return (
        _top_n_per_group(pairs, ["id"], ["distance"], num_nearest)
        .groupBy("id", *axes)
        .agg(F.max("distance").alias("radius"))
        .groupBy(*axes)
        .agg((F.min("radius") * _FLOAT_SAFETY_FACTOR).alias("radius"))
        .withColumn(
            "width",
            F.expr(f"pow(2, ceil(log2(greatest(radius, {_MIN_CELL_WIDTH!r}))))"),
        )
    )


def _join_within_radius(
    search_radii: DataFrame, candidates: DataFrame, axes: Sequence[str]
) -> DataFrame:
    """Pair each location with all candidates in its radius, using an equi-join on grid cells."""
    # Widths are powers of two, so there are a few dozen at most.
    widths = search_radii.agg(F.collect_set("width")).scalar()
    gridded = _add_other_prefix(candidates, axes).withColumn("widths", widths)
    gridded = gridded.withColumn("width", F.explode("widths")).drop("widths")
    for axis in axes:
        cell_range = f"sequence(floor(({axis} - radius) / width), floor(({axis} + radius) / width))"
        search_radii = search_radii.withColumn(
            f"cell_{axis}", F.explode(F.expr(cell_range))
        )
        gridded = gridded.withColumn(
            f"cell_{axis}", F.expr(f"floor(other_{axis} / width)")
        )
    return (
        _join_with_distance(
            search_radii, gridded, ["width", *(f"cell_{axis}" for axis in axes)], axes
        )
        .filter("distance <= radius")
        .select(*axes, "other_id", "distance")
    )


def find_nearest_neighbours(
    df: DataFrame, key: str, features: Sequence[str], k: int
) -> DataFrame:
    """Find each row's ``k`` nearest other rows as ``key``, ``rank``, ``neighbour``, ``distance``.

    Distance is Euclidean, with each feature scaled by its population standard deviation and
    constant features ignored. Ties go to the smaller key. Rows with a missing feature are dropped.
    """
    axes = [f"axis_{index}" for index in range(len(features))]
    non_null_df = materialize(df.select(key, *features).dropna().toDF("id", *axes))
    points, extent = _standardize(non_null_df, axes)
    # A search also returns the query point itself. Of the points at one location, only the first
    # k + 1 can ever be among the k + 1 nearest, since ties go to the smaller key.
    num_nearest = k + 1
    candidates = _top_n_per_group(points, axes, ["id"], num_nearest).drop("rank")
    search_radii = materialize(
        _compute_search_radii(candidates, axes, extent, num_nearest)
    )
    nearest_first = ["distance", "other_id"]
    nearest = _top_n_per_group(
        _join_within_radius(search_radii, candidates, axes),
        axes,
        nearest_first,
        num_nearest,
    )
    neighbours = points.join(materialize(nearest), axes).filter("id <> other_id")
    return _top_n_per_group(neighbours, ["id"], nearest_first, k).selectExpr(
        f"id AS {key}", "rank", "other_id AS neighbour", "distance"
    )


def find_similar_pitchers(
    pitcher_summary: DataFrame, k: int = DEFAULT_NUM_NEIGHBOURS
) -> DataFrame:
    """Find each pitcher's ``k`` nearest neighbours by velocity, stuff and command."""
    neighbours = find_nearest_neighbours(
        select_primary_summary(pitcher_summary), "pitcher", PITCHER_MATCHUP_FEATURES, k
    )
    return neighbours.withColumnRenamed("neighbour", "similar_pitcher")
