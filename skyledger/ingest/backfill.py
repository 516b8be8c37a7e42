"""Bulk loads of the history and station tables, safe to rerun after an interruption."""

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.weather import is_weather_code
from skyledger.ingest.normalize import (
    normalize_observations,
    normalize_stations,
    scan_years,
    year_range,
)
from skyledger.models.marts import compute_table_stats
from skyledger.schemas import LOADED_STATION, OBSERVATION
from skyledger.sources.tables import Table

log = logging.getLogger(__name__)

FIRST_YEAR = 1763
LAST_YEAR = 2010

# Bit widths of the measures that the history table stores as unsigned integers.
UNSIGNED_BITS = {
    "precipitation": 32,
    "snowfall": 32,
    "snow_depth": 32,
    "percent_daily_sun": 8,
    "average_wind_speed": 32,
    "max_wind_speed": 32,
}


@dataclass(frozen=True)
class LoadResult:
    """Summary of a load. ``stored_rows`` is the table's total row count after the load."""

    status: Literal["loaded", "skipped"]
    stored_rows: int
    rejected_rows: int = 0
    loaded_years: tuple[int, ...] = ()


def out_of_range() -> Column:
    """Return true if a source value is out of range for the history table, else false or null."""
    is_invalid = ~is_weather_code("weather_type")
    for measure, bits in UNSIGNED_BITS.items():
        is_invalid |= ~F.col(measure).between(0, 2**bits - 1)
    return is_invalid


def backfill(
    source: DataFrame,
    history: Table,
    start_year: int = FIRST_YEAR,
    end_year: int = LAST_YEAR,
    *,
    force: bool = False,
) -> LoadResult:
    """Load missing years in the range into ``history``; with ``force``, overwrite the whole range.

    Each year partition is written atomically, so an existing partition is always complete.
    """
    years = set(year_range(start_year, end_year))
    history.recover()
    existing_years = years.intersection(history.partitions())
    target_years = years if force else years - existing_years

    observations = scan_years(source, target_years)
    valid_observations = normalize_observations(
        observations.filter(~out_of_range().eqNullSafe(True))
    )
    history.create(OBSERVATION)
    history.replace_partitions(valid_observations, target_years)

    loaded_years = target_years.intersection(history.partitions())
    result = LoadResult(
        status="loaded" if loaded_years or target_years & existing_years else "skipped",
        stored_rows=history.read().count(),
        # Parquet statistics let this scan skip row groups with no out-of-range values.
        rejected_rows=observations.filter(out_of_range()).count(),
        loaded_years=tuple(sorted(loaded_years)),
    )
    log.info(
        "history %s: %d years written, %d rows stored, %d rejected",
        result.status,
        len(loaded_years),
        result.stored_rows,
        result.rejected_rows,
    )
    return result


def load_stations(
    source: DataFrame, stations: Table, now: datetime, *, force: bool = False
) -> LoadResult:
    """Load the station list if the table is empty; with ``force``, overwrite existing rows."""
    stations.create(LOADED_STATION)
    skip = bool(stations.partitions()) and not force
    if not skip:
        stations.overwrite(normalize_stations(source, now))
    result = LoadResult("skipped" if skip else "loaded", stations.read().count())
    log.info("stations %s: %d rows stored", result.status, result.stored_rows)
    return result


def verify_backfill(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Return history statistics, with status ``fail`` if it is empty or ``warn`` if no stations."""
    status = (
        F.when(F.col("total_rows") == 0, "fail")
        .when(F.col("station_rows") == 0, "warn")
        .otherwise("pass")
    )
    return (
        compute_table_stats(history)
        .withColumnsRenamed({"earliest_date": "first_date", "latest_date": "last_date"})
        .withColumn("station_rows", stations.agg(F.count("*")).scalar())
        .withColumn("status", status)
    )


def rows_per_year(observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the row count, date range and any ``extra_aggs`` for each year."""
    return observations.groupBy(F.year("obs_date").alias("year")).agg(
        F.count("*").alias("row_count"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        *extra_aggs,
    )
