"""Station network analytics: station counts, co-located sites and climate zones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.temperature import measured
from skyledger.functions.geo import is_valid_coordinate
from skyledger.functions.numbers import decade_of, from_tenths, to_tenths
from skyledger.functions.weather import extract_country_code
from skyledger.operators.clustering import (
    quantile_band_centres,
    fit_centres,
    nearest_centre,
)
from skyledger.operators.components import connected_components, with_component
from skyledger.operators.frames import checkpoint, union_all
from skyledger.operators.joins import lookup_join
from skyledger.operators.proximity import cube_id, find_linked_cubes

# A sketch keeps 2^14 hashes: it is exact below that, and has a standard error of 0.8 % above.
SKETCH_SIZE_BITS = 14


def stations_per_country(station_years: DataFrame) -> DataFrame:
    """Return the exact number of reporting stations per country."""
    return (
        station_years.filter(F.col("country_code") != "")
        .groupBy("country_code")
        .agg(F.count_distinct("station_id").alias("station_count"))
    )


def approx_station_counts(readings: DataFrame) -> DataFrame:
    """Estimate distinct stations per country and decade, with subtotals labelled 'ALL' and -1.

    Subtotals merge sketches instead of recounting stations for each grouping set. Unlike
    HyperLogLog, Theta sketches give the same estimate regardless of row order or duplicates.
    """
    # Pre-aggregate, since hash aggregation is much faster than adding every reading to a sketch.
    station_decades = (
        measured(readings)
        .groupBy("station_id", decade_of("year").alias("decade"))
        .count()
    )
    sketches = station_decades.groupBy(
        extract_country_code("station_id").alias("country_code"), "decade"
    ).agg(
        F.sum("count").alias("count"),
        F.theta_sketch_agg("station_id", SKETCH_SIZE_BITS).alias("stations"),
    )
    station_estimate = F.theta_sketch_estimate(
        F.theta_union_agg("stations", SKETCH_SIZE_BITS)
    )
    return (
        sketches.cube("country_code", "decade")
        .agg(
            F.sum("count").alias("reading_count"),
            station_estimate.alias("station_estimate"),
        )
        .fillna({"country_code": "ALL", "decade": -1})
    )


def station_sites(stations: DataFrame, distance_km: float = 2.0) -> DataFrame:
    """Group stations into sites, linked transitively by ``wmo_id`` or within ``distance_km``.

    To avoid pairwise comparison, each station is linked to its WMO ids and its spatial grid cubes.
    The edge count therefore grows linearly with the number of stations, even in dense clusters.
    """
    identified = stations.filter(F.col("station_id") != "")
    has_zero_coords = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    geolocated = identified.filter(
        is_valid_coordinate("latitude", "longitude") & ~has_zero_coords
    )

    station_node = _build_node_id("station", "station_id")
    cube_node = _build_node_id("cube", cube_id("latitude", "longitude", distance_km))
    edge_dfs = [
        identified.filter(F.col("wmo_id") != "").select(
            station_node, _build_node_id("number", "wmo_id")
        ),
        geolocated.select(station_node, cube_node),
        find_linked_cubes(geolocated, distance_km).select(
            _build_node_id("cube", "a"), _build_node_id("cube", "b")
        ),
    ]
    components = connected_components(union_all(df.toDF("a", "b") for df in edge_dfs))

    nodes = identified.select("station_id", station_node.alias("node")).distinct()
    members = with_component(nodes, "node", components)
    sites = members.groupBy("component").agg(
        F.min("station_id").alias("site_id"), F.count("*").alias("site_size")
    )
    return lookup_join(members, sites, ["component"]).select(
        "station_id", "site_id", "site_size"
    )


def climate_zones(
    readings: DataFrame, num_zones: int = 5, min_readings: int = 30
) -> DataFrame:
    """Cluster stations with k-means on mean max and min temperature; zone 0 is the coldest."""
    stations = checkpoint(
        measured(readings, "temp_max_c", "temp_min_c")
        .groupBy("station_id")
        .agg(
            from_tenths(F.avg(to_tenths("temp_max_c"))).alias("x"),
            from_tenths(F.avg(to_tenths("temp_min_c"))).alias("y"),
            F.count("*").alias("reading_count"),
        )
        .filter(F.col("reading_count") >= min_readings)
    )
    initial_centres = quantile_band_centres(stations, num_zones)
    # Try two initialisations: quantile bands suit evenly distributed climates, while starting from
    # a single centre finds small, outlying clusters.
    centres = fit_centres(
        stations, num_zones, starts=[initial_centres, initial_centres[:1]]
    )
    return stations.withColumn("centre", nearest_centre(centres)).select(
        "station_id",
        F.col("x").alias("mean_max_c"),
        F.col("y").alias("mean_min_c"),
        F.col("centre.index").alias("zone_id"),
        F.col("centre.x").alias("centre_max_c"),
        F.col("centre.y").alias("centre_min_c"),
    )


def _build_node_id(node_type: str, key: Column | str) -> Column:
    return F.concat(F.lit(f"{node_type}:"), key)
