"""The five data marts used by dashboards and saved queries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import timestamp_literal
from skyledger.functions.numbers import from_tenths, round_half_even, to_tenths
from skyledger.functions.weather import (
    DEFAULT_EVENT_THRESHOLDS,
    EventThresholds,
    event_type,
)
from skyledger.models.station_years import STATION_DESCRIPTION
from skyledger.operators.frames import top_n, union_labelled

# Minimum readings for a station-year to be included in country aggregates and station records.
MIN_DAYS_FOR_COUNTRY = 30
MIN_DAYS_FOR_RECORD = 100

STATION_ORDER = ("station_id", *STATION_DESCRIPTION)


def mean_precipitation(column: str = "total_precipitation_mm") -> Column:
    """Return the mean of ``column``, rounded to one decimal, as ``avg_precipitation_mm``."""
    return round_half_even(from_tenths(F.avg(to_tenths(column))), 1).alias(
        "avg_precipitation_mm"
    )


def global_temperature_yearly(station_years: DataFrame, now: datetime) -> DataFrame:
    """Aggregate global climate by year, weighting station-years equally regardless of coverage."""
    return station_years.groupBy("year").agg(
        F.count_distinct("station_id").alias("station_count"),
        round_half_even(F.avg("avg_temp_c"), 2).alias("global_avg_temp_c"),
        round_half_even(F.avg("max_temp_c"), 2).alias("global_avg_max_temp_c"),
        round_half_even(F.avg("min_temp_c"), 2).alias("global_avg_min_temp_c"),
        mean_precipitation(),
        F.sum("observation_days").alias("total_observations"),
        timestamp_literal(now).alias("updated_at"),
    )


def extreme_events(
    readings: DataFrame, thresholds: EventThresholds = DEFAULT_EVENT_THRESHOLDS
) -> DataFrame:
    """Return extreme weather readings, each labelled with the first matching event type."""
    return readings.select(
        "station_id",
        "obs_date",
        "year",
        "country_code",
        "station_name",
        "latitude",
        "longitude",
        "temp_max_c",
        "temp_min_c",
        "precipitation_mm",
        "snowfall_mm",
        "weather_type",
        event_type(thresholds).alias("event_type"),
    ).filter(F.col("event_type").isNotNull())


def precipitation_by_country(
    station_years: DataFrame, min_days: int = MIN_DAYS_FOR_COUNTRY
) -> DataFrame:
    """Aggregate precipitation by country and year over station-years with ``min_days`` or more."""
    total = F.floor(from_tenths(F.sum(to_tenths("total_precipitation_mm"))))
    return (
        station_years.filter(
            (F.col("observation_days") >= min_days) & (F.col("country_code") != "")
        )
        .groupBy("country_code", "year")
        .agg(
            F.count_distinct("station_id").alias("station_count"),
            mean_precipitation(),
            total.alias("country_total_precipitation_mm"),
            round_half_even(F.avg("rainy_days"), 1).alias("avg_rainy_days"),
        )
    )


def station_records(
    station_years: DataFrame,
    min_days: int = MIN_DAYS_FOR_RECORD,
    limit: int | None = 500,
) -> DataFrame:
    """Return all-time temperature statistics for the ``limit`` hottest stations.

    Only station-years with at least ``min_days`` readings are included.
    """
    records = (
        station_years.filter(F.col("observation_days") >= min_days)
        .groupBy(
            "station_id",
            "station_name",
            "country_code",
            "latitude",
            "longitude",
            "elevation",
        )
        .agg(
            F.max("max_temp_c").alias("all_time_max_temp_c"),
            F.min("min_temp_c").alias("all_time_min_temp_c"),
            F.avg("avg_temp_c").alias("avg_annual_temp_c"),
            F.count("*").alias("years_of_data"),
        )
    )
    return top_n(records, limit, F.desc("all_time_max_temp_c"), *STATION_ORDER)


def ingestion_metrics(
    history: DataFrame, landed: DataFrame, now: datetime
) -> DataFrame:
    """Return each raw table's row count, date range and update time (``now`` for ``history``)."""
    landed_stats = compute_table_stats(landed, F.max("ingested_at").alias("updated_at"))
    return table_stats_to_metrics(compute_table_stats(history), landed_stats, now)


def table_stats_to_metrics(
    history_stats: DataFrame, landed_stats: DataFrame, now: datetime
) -> DataFrame:
    """Build one metrics row per raw table. ``landed_stats`` must include ``updated_at``."""
    stats_by_source = {
        "historical": history_stats.withColumn("updated_at", timestamp_literal(now)),
        "streaming": landed_stats,
    }
    return union_labelled(stats_by_source, "source_type").select(
        timestamp_literal(now).alias("metric_time"), "*"
    )


def compute_table_stats(observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row with the row count, date range, distinct year count and ``extra_aggs``."""
    return observations.agg(
        F.count("*").alias("total_rows"),
        F.min("obs_date").alias("earliest_date"),
        F.max("obs_date").alias("latest_date"),
        F.count_distinct(F.year("obs_date")).alias("year_count"),
        *extra_aggs,
    )
