"""Precipitation, snow and weather type analytics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import from_tenths, round_half_even, to_tenths
from skyledger.functions.weather import weather_label
from skyledger.models.marts import mean_precipitation
from skyledger.models.stations import with_country_name
from skyledger.operators.frames import top_n

FIRST_CHARTED_YEAR = 1970

# The twenty countries on the precipitation chart, by ISO-style code.
CHARTED_COUNTRIES = tuple(
    "UK FR DE IT ES PL NL BE PT SE NO FI DK AT CH CZ HU RO GR TR".split()
)

# European countries, by the FIPS code used as the station id prefix.
EUROPEAN_COUNTRIES = tuple(
    "AL AN AU BE BO CY DA EI EZ EN FI FR GG GI GK GM GR HR HU IC IM IT JE "
    "LG LH LO LS LU MD MK MN MT NL NO PL PO RO SI SM SP SW SZ TU UK UP VT".split()
)


def country_precipitation_series(
    by_country: DataFrame,
    country_codes: Sequence[str] = CHARTED_COUNTRIES,
    since_year: int = FIRST_CHARTED_YEAR,
    limit: int | None = None,
) -> DataFrame:
    """Return yearly precipitation and rainy days for the given countries.

    ``limit`` truncates the result for display.
    """
    series = by_country.filter(
        F.col("country_code").isin(*country_codes) & (F.col("year") >= since_year)
    ).select("year", "country_code", "avg_precipitation_mm", "avg_rainy_days")
    return top_n(series, limit, "country_code", "year")


def rainiest_stations(station_years: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top stations by mean yearly precipitation; partial years are not annualised."""
    stations = station_years.groupBy("station_id").agg(
        mean_precipitation(), F.count("*").alias("station_years")
    )
    return top_n(stations, limit, F.desc("avg_precipitation_mm"), "station_id")


def wettest_countries(by_country: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top countries by mean yearly precipitation."""
    countries = by_country.groupBy("country_code").agg(
        mean_precipitation("avg_precipitation_mm"), F.count("*").alias("year_count")
    )
    return top_n(countries, limit, F.desc("avg_precipitation_mm"), "country_code")


def precipitation_by_country_name(
    readings: DataFrame,
    countries: DataFrame,
    country_codes: Sequence[str] = EUROPEAN_COUNTRIES,
    after_date: date = date(1970, 1, 1),
) -> DataFrame:
    """Compute mean daily precipitation per year and country name.

    Country codes that share a name are aggregated together.
    """
    totals = (
        readings.filter(
            (F.col("obs_date") > after_date)
            & F.col("country_code").isin(*country_codes)
        )
        .groupBy("year", "country_code")
        .agg(
            F.sum(to_tenths("precipitation_mm")).alias("tenths"),
            F.count("*").alias("readings"),
        )
    )
    return (
        with_country_name(totals, countries)
        .fillna({"country_name": ""})
        .groupBy("year", "country_name")
        .agg(
            from_tenths(F.sum("tenths") / F.sum("readings")).alias(
                "avg_precipitation_mm"
            )
        )
    )


def snow_coverage(history: DataFrame) -> DataFrame:
    """Compute mean snow depth (including zeros) and snow-covered station days per year."""
    return (
        history.filter(F.col("snow_depth") >= 0)
        .groupBy(F.year("obs_date").alias("year"))
        .agg(
            F.avg("snow_depth").alias("avg_snow_depth_mm"),
            F.count_if(F.col("snow_depth") > 0).alias("snowy_station_days"),
            F.count("*").alias("total_days"),
        )
    )


def snow_anomaly(history: DataFrame) -> DataFrame:
    """Compare each year's mean snow depth with the mean across all years.

    The unpartitioned window holds only one row per year.
    """
    depth = F.col("avg_snow_depth_mm")
    baseline = F.avg(depth).over(Window.partitionBy())
    return snow_coverage(history).select(
        "year",
        depth,
        baseline.alias("baseline_mm"),
        (depth - baseline).alias("anomaly_mm"),
    )


def weather_type_distribution(history: DataFrame) -> DataFrame:
    """Compute the count and percentage of each weather type.

    The unpartitioned window holds only one row per weather type code.
    """
    occurrences = F.col("count")
    percentage = occurrences * 100 / F.sum(occurrences).over(Window.partitionBy())
    return (
        history.groupBy("weather_type")
        .count()
        .select(
            "weather_type",
            weather_label("weather_type").alias("weather_label"),
            occurrences.alias("occurrences"),
            round_half_even(percentage, 2).alias("pct"),
        )
        .orderBy(F.desc("occurrences"), "weather_type")
    )
