"""Named climate queries over a warehouse or a folder of source files."""

from datetime import MAXYEAR, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import (
    estimation,
    events,
    network,
    precipitation,
    temperature,
    trends,
)
from skyledger.functions.clock import DEFAULT_NOW
from skyledger.functions.weather import is_in_countries
from skyledger.models.marts import precipitation_by_country, station_records
from skyledger.plans.registry import HISTORY, SOURCE
from skyledger.plans.warehouse import Location, Warehouse


def global_temperature_trend(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the global mean, maximum and minimum temperature by year."""
    yearly = Warehouse(spark, folder, now).read("global_temperature_yearly")
    return temperature.global_temperature_trend(yearly)


def warmest_years(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the 20 years with the highest global mean temperature."""
    yearly = Warehouse(spark, folder, now).read("global_temperature_yearly")
    return temperature.warmest_years(yearly)


def hottest_stations(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the 20 stations with the highest all-time maximum temperature."""
    return temperature.hottest_stations(
        Warehouse(spark, folder, now).read("station_records")
    )


def coldest_stations(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the 20 lowest all-time minima in the records mart (the 500 hottest stations only)."""
    return temperature.coldest_stations(
        Warehouse(spark, folder, now).read("station_records")
    )


def coldest_stations_overall(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the 20 lowest all-time minima across all stations, not just the records mart."""
    station_years = Warehouse(spark, folder, now).read("station_yearly")
    return temperature.coldest_stations(station_records(station_years, limit=None))


def highest_temperatures(spark: SparkSession, folder: Location) -> DataFrame:
    """Return the 20 hottest daily readings in the raw history."""
    return temperature.highest_temperatures(Warehouse(spark, folder).read(HISTORY))


def hottest_in_country(
    spark: SparkSession, folder: Location, country_code: str = "AS"
) -> DataFrame:
    """Return a country's 20 hottest stations in the raw history. Defaults to Australia."""
    return temperature.hottest_in_country(
        Warehouse(spark, folder).read(HISTORY), country_code
    )


def decade_comparison(
    spark: SparkSession,
    folder: Location,
    now: datetime = DEFAULT_NOW,
    earlier: int = 1950,
    later: int = 2000,
) -> DataFrame:
    """Return the 30 countries that warmed most between two decades (default: 1950s and 2000s)."""
    station_years = Warehouse(spark, folder, now).read(
        "station_yearly", _expand_decades(earlier, later)
    )
    return temperature.decade_comparison(station_years, earlier, later)


def warming_map(
    spark: SparkSession,
    folder: Location,
    now: datetime = DEFAULT_NOW,
    earlier: int = 1950,
    later: int = 2010,
) -> DataFrame:
    """Compute warming between two decades on a 5-degree grid, using stations with data in both."""
    readings = Warehouse(spark, folder, now).read(
        "enrich_observations", _expand_decades(earlier, later)
    )
    return trends.warming_map(readings, earlier, later)


def best_holiday_stations(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the 10 driest stations with a mean temperature of 15 to 25 degrees Celsius."""
    return temperature.best_holiday_stations(
        Warehouse(spark, folder, now).read("station_yearly")
    )


def hottest_day_by_region(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return each region's record high with its station and date."""
    read = Warehouse(spark, folder, now).read
    return temperature.hottest_day_by_region(
        read("enrich_observations"), read("stage_stations")
    )


def approx_temperature_percentiles(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Compute the 5th, 50th and 95th percentiles of daily maxima per country and calendar month."""
    return temperature.temperature_percentiles(
        _read_enriched_observations(spark, folder, now)
    )


def country_precipitation_series(
    spark: SparkSession,
    folder: Location,
    now: datetime = DEFAULT_NOW,
    limit: int | None = None,
) -> DataFrame:
    """Return yearly precipitation and rainy days since 1970 for the 20 charted countries."""
    warehouse = Warehouse(spark, folder, now)
    years = _years_since(precipitation.FIRST_CHARTED_YEAR)
    if warehouse.table("precipitation_by_country").exists():
        by_country = warehouse.read("precipitation_by_country", years)
    else:
        is_charted = is_in_countries("station_id", precipitation.CHARTED_COUNTRIES)
        station_years = warehouse.read("station_yearly", years)
        by_country = precipitation_by_country(station_years.filter(is_charted))
    return precipitation.country_precipitation_series(by_country, limit=limit)


def rainiest_stations(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the 20 stations with the highest mean yearly precipitation."""
    return precipitation.rainiest_stations(
        Warehouse(spark, folder, now).read("station_yearly")
    )


def wettest_countries(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the 20 countries with the highest mean yearly precipitation."""
    by_country = Warehouse(spark, folder, now).read("precipitation_by_country")
    return precipitation.wettest_countries(by_country)


def precipitation_by_country_name(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Compute mean daily precipitation in Europe since 1970, by year and country name."""
    read = Warehouse(spark, folder, now).read
    readings = read(
        "enrich_observations", _years_since(precipitation.FIRST_CHARTED_YEAR)
    )
    return precipitation.precipitation_by_country_name(readings, read("countries"))


def snow_coverage(spark: SparkSession, folder: Location) -> DataFrame:
    """Compute mean snow depth and snow-covered station days by year."""
    return precipitation.snow_coverage(Warehouse(spark, folder).read(HISTORY)).orderBy(
        "year"
    )


def snow_anomaly(spark: SparkSession, folder: Location) -> DataFrame:
    """Compare each year's mean snow depth with the long-term mean."""
    return precipitation.snow_anomaly(Warehouse(spark, folder).read(HISTORY)).orderBy(
        "year"
    )


def weather_type_distribution(spark: SparkSession, folder: Location) -> DataFrame:
    """Compute the frequency of each weather type in the raw history."""
    return precipitation.weather_type_distribution(
        Warehouse(spark, folder).read(HISTORY)
    )


def extreme_event_counts(
    spark: SparkSession,
    folder: Location,
    now: datetime = DEFAULT_NOW,
    limit: int | None = None,
) -> DataFrame:
    """Count extreme events by year and type."""
    return events.extreme_event_counts(
        Warehouse(spark, folder, now).read("extreme_events"), limit
    )


def heat_waves(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Find each station's runs of three or more consecutive days reaching 35 degrees Celsius."""
    return events.heat_waves(_read_enriched_observations(spark, folder, now))


def extreme_event_episodes(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Group extreme events adjacent in space and time into episodes, so a cold wave counts once."""
    return events.extreme_event_episodes(
        Warehouse(spark, folder, now).read("extreme_events")
    )


def temperature_anomalies(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Compare each station's monthly mean temperature with its climate normal for that month."""
    return trends.temperature_anomalies(_read_enriched_observations(spark, folder, now))


def station_warming_trends(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Compute the warming per decade for each station with at least five years of data."""
    return trends.station_warming_trends(
        trends.yearly_means(_read_enriched_observations(spark, folder, now))
    )


def adjusted_global_temperature(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Compute the global yearly temperature, adjusted for changes in station coverage."""
    return trends.adjusted_global_temperature(
        trends.yearly_means(_read_enriched_observations(spark, folder, now))
    )


def stations_per_country(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Count reporting stations per country."""
    return network.stations_per_country(
        Warehouse(spark, folder, now).read("station_yearly")
    )


def approx_station_counts(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Estimate the number of reporting stations by country and decade, with subtotals."""
    return network.approx_station_counts(
        _read_enriched_observations(spark, folder, now)
    )


def station_sites(spark: SparkSession, folder: Location) -> DataFrame:
    """Group stations into sites by shared WMO id or a distance of at most 2 km."""
    return network.station_sites(Warehouse(spark, folder).read("stations_source"))


def climate_zones(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Cluster stations into five zones by temperature."""
    return network.climate_zones(_read_enriched_observations(spark, folder, now))


def estimate_missing_temperature(spark: SparkSession, folder: Location) -> DataFrame:
    """Estimate the daily mean by linear regression for source rows with a maximum and a minimum."""
    source = Warehouse(spark, folder).read(SOURCE)
    return estimation.estimate_missing_temperature(source)


def _read_enriched_observations(
    spark: SparkSession, folder: Location, now: datetime
) -> DataFrame:
    return Warehouse(spark, folder, now).read("enrich_observations")


def _expand_decades(*start_years: int) -> set[int]:
    return {start + offset for start in start_years for offset in range(10)}


def _years_since(year: int) -> range:
    return range(year, MAXYEAR + 1)
