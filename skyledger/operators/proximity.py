"""Proximity search that avoids enumerating every pair of points in dense areas.

Space is divided into cubes whose diagonal is the distance threshold, as in grid-based DBSCAN (Gan
and Tao, SIGMOD 2015). All points in a cube are within the threshold, so only neighbouring cubes need
to be checked for a close pair. Bounding boxes resolve most cases. Sparse cubes are compared point
by point, and dense ones are subdivided until their child boxes are resolved or sparse.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import chord_km, to_cartesian
from skyledger.operators.frames import checkpoint, union_all
from skyledger.operators.joins import lookup_join

MAX_DIRECT_COMPARISONS = 1024

_AXES = ("x", "y", "z")
# Two points within the distance threshold are at most this many cubes apart on each axis.
_SEARCH_RADIUS_CUBES = 2
# At this subdivision depth, a box is as small as the rounding error of its coordinates.
_MAX_DEPTH = 40


def cube_id(latitude_col: str, longitude_col: str, distance_km: float) -> Column:
    """Return the ID of a location's cube. Locations in the same cube are within ``distance_km``."""
    return _format_cube_id(
        _box_index(
            to_cartesian(latitude_col, longitude_col), chord_km(distance_km), level=0
        )
    )


def find_linked_cubes(
    locations: DataFrame,
    distance_km: float,
    max_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Find cubes ``a`` and ``b`` with a point in one within ``distance_km`` of a point in the other.

    ``locations`` must have ``latitude`` and ``longitude`` columns. The result is exact but may
    contain duplicates. Two boxes are compared point by point only if that takes at most
    ``max_comparisons``.
    """
    radius = chord_km(distance_km)
    point = to_cartesian("latitude", "longitude").alias("point")
    points = checkpoint(locations.select(point).distinct())

    links = []
    candidates = _candidate_cube_pairs(_assign_boxes(points, radius, level=0))
    for level in range(_MAX_DEPTH + 1):
        indexed_points = _assign_boxes(points, radius, level)
        comparison_limit = max_comparisons if level < _MAX_DEPTH else math.inf
        pairs = checkpoint(
            _classify_box_pairs(
                candidates, _bounding_boxes(indexed_points), radius, comparison_limit
            )
        )
        linked_pairs = pairs.filter(F.col("verdict") == "linked").select("a", "b")
        links += [
            linked_pairs,
            _compare_points(
                pairs.filter(F.col("verdict") == "sparse"), indexed_points, radius
            ),
        ]

        dense_pairs = pairs.filter(F.col("verdict") == "crowded")
        if dense_pairs.isEmpty():
            break
        unresolved_pairs = dense_pairs.join(linked_pairs, ["a", "b"], "left_anti")
        unresolved_boxes = unresolved_pairs.select(
            F.explode(F.array("box_a", "box_b")).alias("box")
        ).distinct()
        points = checkpoint(
            lookup_join(indexed_points, unresolved_boxes, ["box"], "left_semi").select(
                "point"
            )
        )
        candidates = _subdivide_box_pairs(unresolved_pairs, points, radius, level)
    return union_all(links)


def _box_index(point: Column, radius: float, level: int) -> Column:
    side_length = radius / math.sqrt(3) / 2**level
    return F.struct(*(F.floor(point[axis] / side_length).alias(axis) for axis in _AXES))


def _format_cube_id(cube: Column) -> Column:
    return F.concat_ws(",", *(cube[axis] for axis in _AXES))


def _assign_boxes(points: DataFrame, radius: float, level: int) -> DataFrame:
    return points.select(
        _box_index(F.col("point"), radius, level).alias("box"), "point"
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{column}_{suffix}" for column in df.columns))


def _is_within(offsets: list[Column], radius: float) -> Column:
    x, y, z = offsets
    return x * x + y * y + z * z <= radius * radius


def _points_are_close(radius: float) -> Column:
    return _is_within(
        [F.col("point_a")[axis] - F.col("point_b")[axis] for axis in _AXES], radius
    )


def _candidate_cube_pairs(indexed_points: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-empty cubes near enough to contain a close pair of points.

    Cubes are joined on blocks of 4 x 4 x 4. A cube's neighbourhood overlaps eight blocks, so it is
    shuffled eight times rather than once for each of its 124 possible neighbours.
    """
    cubes = indexed_points.select("box").distinct()
    left_df = _suffix_columns(cubes, "a")
    right_df = _suffix_columns(cubes, "b")
    a, b = F.col("box_a"), F.col("box_b")
    is_candidate = a < b
    for axis in _AXES:
        overlapping_blocks = F.array(
            _block_index(a[axis] - _SEARCH_RADIUS_CUBES),
            _block_index(a[axis] + _SEARCH_RADIUS_CUBES),
        )
        left_df = left_df.withColumn(axis, F.explode(overlapping_blocks))
        right_df = right_df.withColumn(axis, _block_index(b[axis]))
        is_candidate &= F.abs(a[axis] - b[axis]) <= _SEARCH_RADIUS_CUBES
    pairs = left_df.join(right_df, list(_AXES)).filter(is_candidate)
    return pairs.select(
        _format_cube_id(a).alias("a"), _format_cube_id(b).alias("b"), a, b
    )


def _block_index(cube_index: Column) -> Column:
    return F.floor(cube_index / (2 * _SEARCH_RADIUS_CUBES))


def _bounding_boxes(indexed_points: DataFrame) -> DataFrame:
    """Compute the point count, a representative point and the coordinate bounds of each box."""
    return indexed_points.groupBy("box").agg(
        F.count("*").cast("double").alias("size"),
        F.min("point").alias("point"),
        F.struct(*(F.min(F.col("point")[axis]).alias(axis) for axis in _AXES)).alias(
            "low"
        ),
        F.struct(*(F.max(F.col("point")[axis]).alias(axis) for axis in _AXES)).alias(
            "high"
        ),
    )


def _classify_box_pairs(
    candidates: DataFrame,
    bounding_boxes: DataFrame,
    radius: float,
    comparison_limit: float,
) -> DataFrame:
    """Drop pairs whose bounding boxes are too far apart and label the rest with a ``verdict``."""
    for suffix in ("b", "a"):
        candidates = candidates.join(
            _suffix_columns(bounding_boxes, suffix), f"box_{suffix}"
        )
    axis_gaps = [
        F.greatest(
            F.col("low_a")[axis] - F.col("high_b")[axis],
            F.col("low_b")[axis] - F.col("high_a")[axis],
            F.lit(0.0),
        )
        for axis in _AXES
    ]
    classification = (
        F.when(_points_are_close(radius), "linked")
        .when(F.col("size_a") * F.col("size_b") <= comparison_limit, "sparse")
        .otherwise("crowded")
    )
    return candidates.filter(_is_within(axis_gaps, radius)).select(
        "a", "b", "box_a", "box_b", classification.alias("verdict")
    )


def _compare_points(
    pairs: DataFrame, indexed_points: DataFrame, radius: float
) -> DataFrame:
    for suffix in ("a", "b"):
        pairs = pairs.join(_suffix_columns(indexed_points, suffix), f"box_{suffix}")
    return pairs.filter(_points_are_close(radius)).select("a", "b")


def _subdivide_box_pairs(
    pairs: DataFrame, points: DataFrame, radius: float, level: int
) -> DataFrame:
    """Expand each pair of boxes into pairs of their non-empty children (at most eight per box)."""
    child_index = _box_index(F.col("point"), radius, level + 1).alias("part")
    child_boxes = (
        _assign_boxes(points, radius, level).select("box", child_index).distinct()
    )
    for suffix in ("a", "b"):
        pairs = pairs.join(_suffix_columns(child_boxes, suffix), f"box_{suffix}")
    return pairs.select(
        "a", "b", F.col("part_a").alias("box_a"), F.col("part_b").alias("box_b")
    )
