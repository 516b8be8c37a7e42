"""Station-year aggregates: the single large aggregation shared by the climate marts.

A relocated or renamed station has one row per distinct set of attributes. Zeros are treated as real
values, although the loader also stores missing measures as zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import from_tenths, to_tenths
from skyledger.functions.weather import (
    COLD_DAY_C,
    HOT_DAY_C,
    RAINY_DAY_MM,
    extract_country_code,
)

STATION_DESCRIPTION = ("station_name", "latitude", "longitude", "elevation")
STATION_YEAR_KEY = ("station_id", "year", *STATION_DESCRIPTION)

_DAY_COUNTS = (
    "rainy_days",
    "snowy_days",
    "extreme_heat_days",
    "extreme_cold_days",
    "observation_days",
)


def station_yearly(readings: DataFrame, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Aggregate temperature, precipitation, wind, day counts and ``extra_aggs`` per station-year.

    Every metric uses map-side partial aggregation, so a skewed station costs no more than its scan.
    Values are summed as whole tenths, which makes the results independent of row order.
    """
    aggregated = readings.groupBy(*STATION_YEAR_KEY).agg(
        from_tenths(F.avg(to_tenths("temp_avg_c"))).alias("avg_temp_c"),
        F.max("temp_max_c").alias("max_temp_c"),
        F.min("temp_min_c").alias("min_temp_c"),
        from_tenths(F.sum(to_tenths("precipitation_mm"))).alias(
            "total_precipitation_mm"
        ),
        from_tenths(F.avg(to_tenths("avg_wind_ms"))).alias("avg_wind_ms"),
        F.count_if(F.col("precipitation_mm") > RAINY_DAY_MM).alias("rainy_days"),
        F.count_if(F.col("snowfall_mm") > 0).alias("snowy_days"),
        F.count_if(F.col("temp_max_c") >= HOT_DAY_C).alias("extreme_heat_days"),
        F.count_if(F.col("temp_min_c") <= COLD_DAY_C).alias("extreme_cold_days"),
        F.count("*").alias("observation_days"),
        *extra_aggs,
    )
    return _with_country(aggregated)


def combine_station_years(
    partials: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Merge partial station-year aggregates computed from disjoint sets of readings."""

    def weighted_mean(column: str) -> Column:
        weighted_sum = F.sum(to_tenths(F.col(column) * F.col("observation_days")))
        return from_tenths(weighted_sum / F.sum("observation_days")).alias(column)

    aggregated = partials.groupBy(*STATION_YEAR_KEY).agg(
        weighted_mean("avg_temp_c"),
        F.max("max_temp_c").alias("max_temp_c"),
        F.min("min_temp_c").alias("min_temp_c"),
        from_tenths(F.sum(to_tenths("total_precipitation_mm"))).alias(
            "total_precipitation_mm"
        ),
        weighted_mean("avg_wind_ms"),
        *(F.sum(column).alias(column) for column in _DAY_COUNTS),
        *extra_aggs,
    )
    return _with_country(aggregated)


def _with_country(df: DataFrame) -> DataFrame:
    country_code = extract_country_code("station_id").alias("country_code")
    return df.select("station_id", "year", country_code, *df.columns[2:])
