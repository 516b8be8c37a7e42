"""Extreme weather over time: counts, heat waves, and episodes that span stations and days."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import is_valid_coordinate
from skyledger.functions.weather import EVENT_TYPES, HOT_DAY_C
from skyledger.operators.components import connected_components, with_component
from skyledger.operators.frames import checkpoint, top_n

# Multipliers that pack a spatiotemporal grid cell into one integer id. Ids sort by event type, day,
# latitude and longitude, and neighbouring cells are at fixed offsets from each other.
_LON = 1
_LAT = 1 << 10
_DAY = 1 << 20
_KIND = 1 << 44
# Added to each coordinate to keep the packed fields non-negative.
_DEGREE_BIAS, _DAY_BIAS = 1 << 9, 1 << 23


def extreme_event_counts(events: DataFrame, limit: int | None = None) -> DataFrame:
    """Count extreme events by year and type; ``limit`` truncates the result for display."""
    counts = events.groupBy("year", "event_type").agg(F.count("*").alias("event_count"))
    return top_n(counts, limit, "year", F.desc("event_count"), "event_type")


def heat_waves(
    readings: DataFrame, threshold_c: float = HOT_DAY_C, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive hot days for each station.

    Readings are aggregated by day first, so even a skewed station's window partition has at most
    one row per day.
    """
    hot_days = (
        readings.filter(
            (F.col("station_id") != "") & (F.col("temp_max_c") >= threshold_c)
        )
        .groupBy("station_id", "obs_date")
        .agg(F.max("temp_max_c").alias("temp_max_c"))
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    row_num = F.row_number().over(Window.partitionBy("station_id").orderBy("obs_date"))
    return (
        hot_days.withColumn("run", F.unix_date("obs_date") - row_num)
        .groupBy("station_id", "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").alias("day_count"),
            F.max("temp_max_c").alias("peak_temp_c"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("run")
    )


def extreme_event_episodes(events: DataFrame) -> DataFrame:
    """Group events of the same type into episodes using connected components.

    Events are adjacent if they are at most one day and one 1-degree grid cell apart. Graph nodes
    are non-empty cells rather than events, so each has at most 26 neighbours regardless of how many
    events it contains.
    """
    cell_station_counts = checkpoint(
        events.filter(is_valid_coordinate("latitude", "longitude"))
        .groupBy(_encode_cell_id().alias("cell"), "station_id")
        .count()
    )
    components = connected_components(
        _find_adjacent_cells(cell_station_counts.select("cell").distinct())
    )
    episodes = (
        with_component(cell_station_counts, "cell", components)
        .groupBy("component")
        .agg(
            F.min("cell").alias("first"),
            F.max("cell").alias("last"),
            F.sum("count").alias("event_count"),
            F.count_distinct("station_id").alias("station_count"),
        )
    )
    return episodes.select(
        F.get(
            F.lit(list(EVENT_TYPES)), _extract_cell_field("first", _KIND, 1 << 62)
        ).alias("event_type"),
        _decode_cell_date("first").alias("start_date"),
        (_extract_cell_field("first", _LAT, _DAY) - _DEGREE_BIAS).alias("start_lat"),
        _decode_cell_longitude("first").alias("start_lon"),
        _decode_cell_date("last").alias("end_date"),
        "event_count",
        "station_count",
    )


def _encode_cell_id() -> Column:
    type_index = F.array_position(F.lit(list(EVENT_TYPES)), F.col("event_type")) - 1
    return (
        type_index * _KIND
        + (F.unix_date("obs_date").cast("long") + _DAY_BIAS) * _DAY
        + (F.floor("latitude") + _DEGREE_BIAS) * _LAT
        + (F.floor("longitude") + _DEGREE_BIAS) * _LON
    )


def _extract_cell_field(cell_col: str, multiplier: int, next_multiplier: int) -> Column:
    return F.expr(f"cast({cell_col} % {next_multiplier} div {multiplier} as int)")


def _decode_cell_date(cell_col: str) -> Column:
    return F.date_from_unix_date(_extract_cell_field(cell_col, _DAY, _KIND) - _DAY_BIAS)


def _decode_cell_longitude(cell_col: str) -> Column:
    return _extract_cell_field(cell_col, _LON, _LAT) - _DEGREE_BIAS


def _find_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Return one edge for each pair of adjacent non-empty cells."""
    day_lat_offsets = [
        day * _DAY + lat * _LAT for day, lat in itertools.product((-1, 0, 1), repeat=2)
    ]
    forward_offsets = [
        base + lon * _LON
        for base in day_lat_offsets
        for lon in (-1, 0, 1)
        if base + lon * _LON > 0
    ]
    antimeridian_offsets = [base + 359 * _LON for base in day_lat_offsets]
    offsets = F.when(
        _decode_cell_longitude("cell") == -180,
        F.lit(forward_offsets + antimeridian_offsets),
    ).otherwise(F.lit(forward_offsets))
    return (
        cells.select(F.col("cell").alias("a"), F.explode(offsets).alias("step"))
        .select("a", (F.col("a") + F.col("step")).alias("b"))
        .join(cells.withColumnRenamed("cell", "b"), "b", "left_semi")
    )
