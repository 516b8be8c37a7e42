"""Temperature series, records and rankings. All rankings break ties deterministically."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import from_tenths, round_half_even, to_tenths
from skyledger.models.marts import (
    MIN_DAYS_FOR_RECORD,
    STATION_ORDER,
    mean_precipitation,
)
from skyledger.models.stations import station_regions
from skyledger.operators.frames import top_n
from skyledger.operators.quantiles import low_cardinality_quantiles

_STATION_COLUMNS = (
    "station_id",
    "station_name",
    "country_code",
    "latitude",
    "longitude",
)
_PERCENTILES = {"p05_c": 0.05, "p50_c": 0.5, "p95_c": 0.95}


def measured(readings: DataFrame, *measures: str) -> DataFrame:
    """Filter to readings with a station id and all ``measures``; missing values are stored as 0."""
    condition = F.col("station_id") != ""
    for measure in measures:
        condition &= F.col(measure) != 0
    return readings.filter(condition)


def global_temperature_trend(global_yearly: DataFrame) -> DataFrame:
    """Return the global mean, maximum and minimum temperature by year."""
    return global_yearly.select(
        "year",
        "global_avg_temp_c",
        "global_avg_max_temp_c",
        "global_avg_min_temp_c",
        "station_count",
    ).orderBy("year")


def warmest_years(global_yearly: DataFrame, limit: int = 20) -> DataFrame:
    """Return the years with the highest global mean temperature."""
    warmest = top_n(global_yearly, limit, F.desc("global_avg_temp_c"), "year")
    return warmest.select("year", "global_avg_temp_c", "station_count")


def hottest_stations(records: DataFrame, limit: int = 20) -> DataFrame:
    """Return the stations with the highest all-time maximum temperature."""
    hottest = top_n(records, limit, F.desc("all_time_max_temp_c"), *STATION_ORDER)
    return hottest.select(
        *_STATION_COLUMNS, "all_time_max_temp_c", "avg_annual_temp_c", "years_of_data"
    )


def coldest_stations(records: DataFrame, limit: int = 20) -> DataFrame:
    """Return the stations with the lowest all-time minimum temperature."""
    coldest = top_n(records, limit, "all_time_min_temp_c", *STATION_ORDER)
    return coldest.select(*_STATION_COLUMNS, "all_time_min_temp_c", "avg_annual_temp_c")


def highest_temperatures(history: DataFrame, limit: int = 20) -> DataFrame:
    """Return the hottest daily readings in the raw history, including implausible values."""
    tiebreakers = (
        "station_id",
        "obs_date",
        "name",
        "location.lon",
        "location.lat",
        "elevation",
    )
    return top_n(
        history.filter(F.col("temp_max") > 0), limit, F.desc("temp_max"), *tiebreakers
    ).select(
        "station_id",
        "name",
        "obs_date",
        from_tenths("temp_max").alias("temp_max_c"),
        "location.*",
        "elevation",
    )


def hottest_in_country(
    history: DataFrame, country_code: str = "AS", limit: int = 20
) -> DataFrame:
    """Return a country's hottest stations in the raw history, using only days above freezing."""
    stations = (
        history.filter(
            F.col("station_id").startswith(country_code) & (F.col("temp_max") > 0)
        )
        .groupBy("station_id", "name", "location.lat", "location.lon")
        .agg(
            from_tenths(F.max("temp_max")).alias("max_temp_c"),
            from_tenths(F.avg("temp_avg")).alias("avg_temp_c"),
        )
        .select("station_id", "name", "max_temp_c", "avg_temp_c", "lat", "lon")
    )
    return top_n(
        stations, limit, F.desc("max_temp_c"), "station_id", "name", "lat", "lon"
    )


def decade_comparison(
    station_years: DataFrame, earlier: int = 1950, later: int = 2000, limit: int = 30
) -> DataFrame:
    """Return the countries that warmed most between two decades, each given by its start year."""

    def is_in_decade(decade: int) -> Column:
        return F.col("year").between(decade, decade + 9)

    def decade_mean(decade: int) -> Column:
        return F.avg(F.when(is_in_decade(decade), F.col("avg_temp_c")))

    countries = (
        station_years.filter(
            (is_in_decade(earlier) | is_in_decade(later))
            & (F.col("country_code") != "")
        )
        .groupBy("country_code")
        .agg(
            decade_mean(earlier).alias(f"avg_temp_{earlier}s"),
            decade_mean(later).alias(f"avg_temp_{later}s"),
            round_half_even(decade_mean(later) - decade_mean(earlier), 2).alias(
                "warming_delta_c"
            ),
        )
        .filter(F.col("warming_delta_c").isNotNull())
    )
    return top_n(countries, limit, F.desc("warming_delta_c"), "country_code")


def best_holiday_stations(
    station_years: DataFrame,
    temp_range_c: tuple[float, float] = (15, 25),
    limit: int = 10,
) -> DataFrame:
    """Return the driest stations with a mean temperature within ``temp_range_c``.

    Only years with at least ``MIN_DAYS_FOR_RECORD`` observation days are included.
    """
    stations = (
        station_years.filter(F.col("observation_days") >= MIN_DAYS_FOR_RECORD)
        .groupBy("station_id")
        .agg(
            round_half_even(F.avg("avg_temp_c"), 2).alias("avg_temp_c"),
            mean_precipitation(),
            F.count("*").alias("station_years"),
        )
        .filter(F.col("avg_temp_c").between(*temp_range_c))
    )
    return top_n(stations, limit, "avg_precipitation_mm", "station_id")


def hottest_day_by_region(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each region's record high with the date and station of its first occurrence.

    Readings are aggregated to one row per station before the join with the station table.
    """
    # Pack temperature and date into one number so the large aggregation stays hash-based.
    temp_multiplier = 2**32
    packed_key = to_tenths("temp_max_c") * temp_multiplier - F.unix_date("obs_date")
    peak_tenths = F.rint(F.col("peak") / temp_multiplier).cast("long")
    station_peaks = (
        readings.filter(F.col("temp_max_c") > 0)
        .groupBy("station_id")
        .agg(F.max(packed_key).alias("peak"))
    )
    return (
        station_peaks.join(station_regions(stations), "station_id")
        .groupBy("country", "region")
        .agg(
            F.max("peak").alias("peak"),
            F.min_by("station_id", F.struct(-F.col("peak"), "station_id")).alias(
                "station_id"
            ),
            F.count("*").alias("station_count"),
        )
        .select(
            "country",
            "region",
            from_tenths(peak_tenths).alias("temp_max_c"),
            F.date_from_unix_date(
                (peak_tenths * temp_multiplier - F.col("peak")).cast("int")
            ).alias("obs_date"),
            "station_id",
            "station_count",
        )
    )


def temperature_percentiles(readings: DataFrame) -> DataFrame:
    """Compute the 5th, 50th and 95th percentiles of daily maxima per country and calendar month.

    Plausible maxima have only 1,501 distinct values, so a histogram is both exact and smaller than
    a quantile sketch.
    """
    group_cols = ("country_code", "month")
    maxima = measured(readings, "temp_max_c")
    percentiles = low_cardinality_quantiles(
        maxima, "temp_max_c", _PERCENTILES, group_cols
    )
    return percentiles.withColumnRenamed("row_count", "reading_count")
