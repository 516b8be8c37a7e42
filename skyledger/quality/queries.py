"""Named data quality and profiling queries. Checks write failures to a sandbox, not ``folder``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clock import DEFAULT_NOW
from skyledger.plans.build import build_models
from skyledger.plans.registry import HISTORY, LANDED, SOURCE
from skyledger.plans.warehouse import Location, Warehouse
from skyledger.quality import audits, profiling, screening
from skyledger.quality.checks import ORPHAN_THRESHOLD
from skyledger.quality.suite import run_checks
from skyledger.schemas import STATION_DAY


def quality_report(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Run the 27 daily checks on freshly computed models and return the results."""
    sandbox = Warehouse.sandbox(spark, folder, now)
    # Four models depend on this aggregation, so materialize it once.
    build_models(sandbox, ["station_yearly"])
    return run_checks(sandbox).outcomes


def check_not_null(spark: SparkSession, folder: Location) -> DataFrame:
    """Count the nulls in each column of the source files, before load-time defaults mask them."""
    return audits.nulls(Warehouse.sandbox(spark, folder))


def check_unique(spark: SparkSession, folder: Location) -> DataFrame:
    """Find duplicate station ids and message keys."""
    return audits.repeated_keys(Warehouse.sandbox(spark, folder))


def check_accepted_values(spark: SparkSession, folder: Location) -> DataFrame:
    """Find unknown weather codes in each raw observation table."""
    return audits.unknown_weather_codes(Warehouse.sandbox(spark, folder))


def check_no_future_dates(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Count raw observations dated after the run date, which staging silently drops."""
    return audits.future_dates(Warehouse.sandbox(spark, folder, now))


def check_temperature_range(spark: SparkSession, folder: Location) -> DataFrame:
    """Count raw observations with an out-of-range ``temp_max``, which the models silently drop."""
    return audits.impossible_temperatures(Warehouse.sandbox(spark, folder))


def check_orphan_stations(
    spark: SparkSession,
    folder: Location,
    now: datetime = DEFAULT_NOW,
    threshold: int = ORPHAN_THRESHOLD,
) -> DataFrame:
    """Find observed stations that are missing from the station list."""
    return audits.orphan_stations(Warehouse.sandbox(spark, folder, now), threshold)


def row_counts(spark: SparkSession, folder: Location) -> DataFrame:
    """Count the rows in each raw table."""
    warehouse = Warehouse(spark, folder)
    names = (HISTORY, LANDED, "dead_letters", "stations_source")
    return profiling.row_counts({name: warehouse.read(name) for name in names})


def data_boundaries(spark: SparkSession, folder: Location) -> DataFrame:
    """Return the date range, temperature extremes and station count of the raw history."""
    return profiling.data_boundaries(Warehouse(spark, folder).read(HISTORY))


def stations_without_precipitation(spark: SparkSession, folder: Location) -> DataFrame:
    """Return the top 20 zero-precipitation stations by record count."""
    return profiling.stations_without_precipitation(
        Warehouse(spark, folder).read(HISTORY)
    )


def missing_value_bias(spark: SparkSession, folder: Location) -> DataFrame:
    """Compute the bias in yearly means caused by filling missing measures with zero."""
    return profiling.missing_value_bias(Warehouse(spark, folder).read(SOURCE))


def reconcile_replay(spark: SparkSession, folder: Location) -> DataFrame:
    """Find station-days in both the history and the landing table and flag whether they match."""
    read = Warehouse(spark, folder).read
    return profiling.reconcile_replay(read(HISTORY), read(LANDED))


def station_coverage(spark: SparkSession, folder: Location) -> DataFrame:
    """Compute date coverage and gaps per station and measure, before load-time defaults apply."""
    return profiling.station_coverage(Warehouse(spark, folder).read(SOURCE))


def screen_readings(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the readings quarantined as out of range, inconsistent or spikes."""
    sandbox = Warehouse.sandbox(spark, folder, now)
    screening.screen(sandbox)
    screened_columns = (*profiling.CORE_MEASURES, "snowfall", "snow_depth")
    quarantine = sandbox.read(screening.QUARANTINE)
    return quarantine.select(*STATION_DAY, "source_type", *screened_columns, "reason")
