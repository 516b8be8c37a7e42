"""Lloyd's k-means over the columns ``x`` and ``y``, with caller-supplied initial centres.

MLlib's k-means does not accept initial centres. Every iteration here lowers the cost, so the
result is never worse than the best initialisation, and it is reproducible across runs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.functions.numbers import constant

Point = tuple[float, float]

# Squared distances below this are treated as rounding error.
_EPSILON = 1e-20


@dataclass(frozen=True)
class _LloydStep:
    """Result of one iteration: the cost of ``centres``, updated centres and convergence status."""

    centres: Sequence[Point]
    cost: float
    next_centres: Sequence[Point]
    settled: bool


def nearest_centre(centres: Sequence[Point]) -> Column:
    """Return a struct of the nearest centre's squared ``distance``, ``index``, ``x`` and ``y``."""
    return _nearest_centre_from_array(
        constant(centres, "array<array<double>>"), max(len(centres), 1)
    )


def quantile_band_centres(points: DataFrame, k: int) -> list[Point]:
    """Return the centroids of ``k`` equal-frequency bands along ``x``; ties share a band."""
    count = points.count()
    if not count:
        return []
    band_size, remainder = divmod(count, k)
    last_ranks = [band_size * band + min(band, remainder) for band in range(1, k + 1)]
    fractions = [(rank - 0.5) / count for rank in last_ranks]
    edges = points.agg(F.percentile_approx("x", fractions)).first()[0]
    band = F.size(
        F.filter(constant(edges, "array<double>"), lambda edge: edge < F.col("x"))
    )
    means = points.groupBy(band.alias("band")).avg("x", "y").collect()
    return sorted((x, y) for _, x, y in means)


def fit_centres(
    points: DataFrame,
    k: int,
    starts: Sequence[Sequence[Point]],
    tolerance: float = 0.005,
) -> list[Point]:
    """Fit k-means and return the ``k`` centres in ascending order.

    All initialisations in ``starts`` share each pass over the data, which yields ``k`` rows per
    initialisation. Fitting stops when the lowest-cost candidate's relative cost reduction falls
    below ``tolerance``. A candidate with too few non-empty clusters adds the farthest point as a
    new centre, so fewer than ``k`` centres are returned only if there are fewer distinct points.
    """
    nearest = _nearest_centre_from_array(F.col("centres"), k)
    while True:
        clusters = _summarise_clusters(points, starts, nearest)
        steps = [
            _lloyd_step(
                centres,
                [row for row in clusters if row.start == start_idx],
                k,
                tolerance,
            )
            for start_idx, centres in enumerate(starts)
        ]
        best_step = min(steps, key=lambda step: step.cost)
        if best_step.settled and all(
            step.settled or len(step.centres) == k for step in steps
        ):
            return sorted(best_step.centres)
        starts = [step.centres if step.settled else step.next_centres for step in steps]


def _nearest_centre_from_array(centres: Column, max_centres: int) -> Column:
    candidates = []
    for index in range(max_centres):
        centre = F.get(centres, index)
        dx = F.col("x") - centre[0]
        dy = F.col("y") - centre[1]
        candidate = F.struct(
            (dx * dx + dy * dy).alias("distance"),
            F.lit(index).alias("index"),
            centre[0].alias("x"),
            centre[1].alias("y"),
        )
        candidates.append(F.when(centre.isNotNull(), candidate))
    return F.array_min(F.array(*candidates))


def _summarise_clusters(
    points: DataFrame, starts: Sequence[Sequence[Point]], nearest: Column
) -> list[Row]:
    exploded_starts = F.posexplode(
        constant(starts, "array<array<array<double>>>")
    ).alias("start", "centres")
    return (
        points.select("x", "y", exploded_starts)
        .withColumn("nearest", nearest)
        .groupBy("start", F.col("nearest.index").alias("centre"))
        .agg(
            F.count("*").alias("size"),
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
            F.sum("nearest.distance").alias("cost"),
            F.max(F.struct("nearest.distance", "x", "y")).alias("farthest"),
        )
        .collect()
    )


def _lloyd_step(
    centres: Sequence[Point], clusters: list[Row], k: int, tolerance: float
) -> _LloydStep:
    cost = sum(cluster.cost for cluster in clusters)
    means = sorted((cluster.x, cluster.y) for cluster in clusters)
    outliers = [
        cluster.farthest for cluster in clusters if cluster.farthest.distance > _EPSILON
    ]
    if len(clusters) < k and outliers:
        farthest = max(outliers)
        return _LloydStep(
            centres, cost, [*means, (farthest.x, farthest.y)], settled=False
        )

    cost_reduction = 0.0
    for cluster in clusters:
        centre_shift = math.dist((cluster.x, cluster.y), centres[cluster.centre])
        cost_reduction += cluster.size * max(centre_shift**2 - _EPSILON, 0)
    return _LloydStep(
        centres,
        cost,
        means,
        len(clusters) == len(centres) and cost_reduction <= tolerance * cost,
    )
