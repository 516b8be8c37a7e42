"""Tests for generic operators against brute-force results, covering distributed paths and skew."""

import itertools
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from skyledger.operators.clustering import quantile_band_centres, fit_centres
from skyledger.operators.components import connected_components, with_component
from skyledger.operators.differences import count_differences
from skyledger.operators.frames import map_concurrently, create_local_frame
from skyledger.operators.gaps import find_gaps, fixed_width_spans, contiguous_spans
from skyledger.operators.joins import lookup_join
from skyledger.operators.numbering import distributed_limit, number_rows
from skyledger.operators.proximity import cube_id, find_linked_cubes
from skyledger.operators.quantiles import exact_quantile, low_cardinality_quantiles
from tests.support import brute_force
from tests.support.compare import bag, get_executed_plan, settings

KM_PER_DEGREE = 6371 * math.pi / 180


def get_partition_sizes(df):
    return list(bag(df.select(F.spark_partition_id())).values())


def test_connected_components_handles_long_chains_hubs_and_random_edges(spark):
    rng = random.Random(1)
    edges = [
        *itertools.pairwise(range(300)),
        *((1000, spoke) for spoke in range(1001, 1300)),
        *((rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)),
        (5000, 5000),
        (1, 0),
    ]
    nodes = {node for edge in edges for node in edge}

    components_df = connected_components(
        create_local_frame(spark, edges, "a long, b long")
    )

    nodes_df = create_local_frame(spark, [(node,) for node in nodes], "node long")
    labelled_nodes = with_component(nodes_df, "node", components_df).collect()
    assert len(labelled_nodes) == len(nodes)
    assert brute_force.group_by_label(labelled_nodes) == brute_force.components(
        nodes, edges
    )


def compute_sites(spark, points, direct_comparisons):
    points_df = create_local_frame(spark, points, "latitude double, longitude double")
    cubes = points_df.select("*", cube_id("latitude", "longitude", 2.0)).collect()
    edges = [((lat, lon), cube) for lat, lon, cube in cubes]
    edges += map(tuple, find_linked_cubes(points_df, 2.0, direct_comparisons).collect())
    return {site & set(points) for site in brute_force.components(points, edges)}


@pytest.mark.parametrize("direct_comparisons", [2, 1024])
def test_nearby_points_are_linked_including_at_pole_and_antimeridian(
    spark, direct_comparisons
):
    rng = random.Random(2)
    centres = [(rng.uniform(89.85, 89.99), rng.uniform(-179, 179)) for _ in range(50)]
    for lat, lon in ((0, 0), (-45, 180), (60, 25)):
        centres += [
            (lat + rng.gauss(0, 0.05), lon + rng.gauss(0, 0.07)) for _ in range(50)
        ]
    points = [
        (lat + rng.gauss(0, 0.001), (lon + rng.gauss(0, 0.002) + 180) % 360 - 180)
        for lat, lon in centres * 3
    ]

    expected = brute_force.group_linked_items(
        points, lambda a, b: brute_force.haversine_km(a, b) <= 2
    )
    assert 20 < len(expected) < len(centres)
    assert compute_sites(spark, points, direct_comparisons) == set(
        map(frozenset, expected)
    )


@pytest.mark.parametrize(("gap_km", "site_count"), [(1.999, 1), (2.001, 2)])
def test_dense_clusters_merge_only_when_nearest_points_are_within_radius(
    spark, gap_km, site_count
):
    rng = random.Random(3)
    south = (40.0, 30.0)
    north = (40.0 + gap_km / KM_PER_DEGREE, 30.0)
    points = [south, north]
    for (lat, lon), direction in ((south, -1), (north, 1)):
        points += [
            (lat + direction * rng.uniform(1e-4, 4e-3), lon + rng.uniform(-3e-3, 3e-3))
            for _ in range(3000)
        ]
    assert len(compute_sites(spark, points, direct_comparisons=1024)) == site_count


def test_numbering_is_contiguous_ordered_and_balanced_under_skew(spark):
    day_col = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") * 31 % 100)
    group_col = F.when(F.col("id") % 10 == 1, "small").otherwise("large")
    skewed_df = spark.range(20_000, numPartitions=40).select(
        group_col.alias("group"), day_col.alias("day")
    )

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(skewed_df, "number", ["day"], within=["group"])
        assert max(get_partition_sizes(numbered_df)) < 20_000 / 4

    assert bag(numbered_df, "group", "day") == bag(skewed_df)
    sorted_rows = sorted(numbered_df.select("group", "number", "day").collect())
    for _, group_rows in itertools.groupby(sorted_rows, lambda row: row.group):
        _, numbers, days = zip(*group_rows, strict=True)
        assert numbers == tuple(range(len(numbers)))
        assert list(days) == sorted(days)


def test_unordered_numbering_preserves_partitioning(spark):
    df = spark.range(900, numPartitions=5).select(
        (F.col("id") % 3).alias("group"), F.spark_partition_id().alias("split")
    )
    numbered_df = number_rows(df, "number", within=["group"])
    assert set(bag(numbered_df, "group", "number")) == set(
        itertools.product(range(3), range(300))
    )
    assert bag(numbered_df.select(F.col("split") == F.spark_partition_id())) == {
        True: 900
    }


def test_distributed_limit_returns_lowest_values(spark):
    shuffled_df = spark.range(1000).select((F.col("id") * 37 % 1000).alias("value"))
    assert sorted(
        bag(distributed_limit(shuffled_df, 10, ["value"])).elements()
    ) == list(range(10))


@pytest.mark.parametrize("wider_than", [1, 5])
def test_finds_gaps_within_and_across_bitmap_words_and_blocks(spark, wider_than):
    rng = random.Random(4)
    values = [
        *range(-130, 200),
        *rng.choices(range(200, 2000), k=700),
        2**40,
        2**40 + 63,
    ]
    df = create_local_frame(spark, [(value,) for value in values], "value long")
    if wider_than == 1:
        spans_df = contiguous_spans(df, "value")
    else:
        spans_df = fixed_width_spans(df, F.col("value"), wider_than)

    gaps_df = find_gaps(spans_df, wider_than, block=320)

    expected = [
        (a, b) for a, b in itertools.pairwise(sorted(set(values))) if b - a > wider_than
    ]
    assert sorted(bag(gaps_df).elements()) == expected


@pytest.mark.parametrize("fraction", [0.01, 0.07, 0.5, 0.95, 1.0])
def test_quantiles_use_nearest_rank(spark, fraction):
    rng = random.Random(5)
    values = sorted([*rng.sample(range(-10_000, 50_000), 70), *[9000] * 30])
    df = create_local_frame(
        spark, [("all", value) for value in values], "kind string, value long"
    )
    expected = values[math.ceil(Fraction(str(fraction)) * len(values)) - 1]

    assert exact_quantile(df, "value", fraction).first().quantile == expected
    assert (
        low_cardinality_quantiles(df, "value", {"q": fraction}, ["kind"]).first().q
        == expected
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 5, 6])
def test_centre_count_is_capped_by_distinct_point_count(spark, distinct_points):
    values = [(0.1, 0.1)] * 50 + [(0.1, 0.1 + step) for step in range(distinct_points)]
    points_df = create_local_frame(spark, values, "x double, y double")
    centres = fit_centres(points_df, 5, [quantile_band_centres(points_df, 5)])
    assert len(set(centres)) == min(distinct_points, 5)


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_lookup_join_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    skewed_df = spark.range(60_000, numPartitions=8).select(
        join_key.alias("key"), F.xxhash64("id")
    )
    lookup_df = spark.range(10_000).groupBy((F.col("id") % 4000).alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        plan = get_executed_plan(lookup_join(skewed_df, lookup_df, ["key"], how))
    assert "skew=true" in plan
    assert "Broadcast" not in plan


def test_iterative_results_survive_input_deletion_and_cache_clearing(spark, tmp_path):
    path = str(tmp_path / "edges")
    spark.range(50).select(
        F.col("id").alias("a"), (F.col("id") + 1).alias("b")
    ).write.parquet(path)
    edges_df = spark.read.parquet(path)
    components_df = connected_components(edges_df)
    numbered_df = number_rows(edges_df, "number", ["a"])

    for file in (tmp_path / "edges").glob("*.parquet"):
        file.unlink()
    spark.catalog.clearCache()

    assert list(bag(components_df, "component").values()) == [51]
    assert set(bag(numbered_df, "a", "number")) == {
        (number, number) for number in range(50)
    }


def test_count_differences_counts_duplicates_and_is_null_safe(spark):
    left_df = create_local_frame(
        spark, [(1, None), (1, None), (1, None), (2, "x")], "a int, b string"
    )
    right_df = create_local_frame(
        spark, [(1, None), (2, "x"), (None, "1")], "a int, b string"
    )
    assert count_differences(left_df, right_df) == (4, 3, 3)
    assert count_differences(left_df, left_df.repartition(3)) == (4, 4, 0)


@pytest.mark.parametrize(
    ("columns", "left", "right"),
    [
        ("a int, b int", (1, None), (None, 1)),
        ("a string, b string", ("xy", ""), ("x", "y")),
        ("place struct<lon: int, lat: int>", ({"lon": 1},), ({"lat": 1},)),
        ("names array<string>", (["x", None],), ([None, "x"],)),
    ],
)
def test_count_differences_detects_values_shifted_within_row(
    spark, columns, left, right
):
    dfs = (create_local_frame(spark, [row] * 2, columns) for row in (left, right))
    assert count_differences(*dfs).mismatched_rows == 4


def test_map_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    try:
        results = map_concurrently(
            spark, lambda n: (n, sc.getLocalProperty("owner")), range(20)
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [(number, "nightly") for number in range(20)]
