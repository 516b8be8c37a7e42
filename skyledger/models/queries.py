"""Named queries for the models. Materialized models are built in a sandbox and read back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import DEFAULT_NOW
from skyledger.models.staging import flatten_location
from skyledger.models.stations import with_listing_as_of, with_region
from skyledger.plans.build import build_models
from skyledger.plans.registry import LANDED
from skyledger.plans.warehouse import Location, Warehouse
from skyledger.schemas import MESSAGE_ID, STATION_DAY


def observations_all(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return all historical and landed rows and register the ``observations_all`` temp view."""
    Warehouse(spark, data_dir).read("observations_all").createOrReplaceTempView(
        "observations_all"
    )
    return flatten_location(spark.table("observations_all"))


def stage_observations(
    spark: SparkSession, data_dir: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return historical and landed rows with valid dates in a common schema, tagged by source."""
    return Warehouse(spark, data_dir, now).read("stage_observations")


def stage_stations(
    spark: SparkSession, data_dir: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return stations with trimmed names, excluding those with empty ids."""
    return Warehouse(spark, data_dir, now).read("stage_stations")


def enrich_observations(
    spark: SparkSession, data_dir: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return plausible observations in standard units, with calendar and country columns."""
    return _build_model("enrich_observations", Warehouse.sandbox(spark, data_dir, now))


def station_yearly(
    spark: SparkSession, data_dir: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return temperature, precipitation, wind and day-count aggregates per station-year."""
    return _build_model("station_yearly", Warehouse.sandbox(spark, data_dir, now))


def global_temperature_yearly(
    spark: SparkSession, data_dir: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Build the mart of global temperature and precipitation per year."""
    return _build_model(
        "global_temperature_yearly", Warehouse.sandbox(spark, data_dir, now)
    )


def extreme_events(
    spark: SparkSession, data_dir: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Build the mart of extreme heat, extreme cold, heavy rain, heavy snow and tornado events."""
    return _build_model("extreme_events", Warehouse.sandbox(spark, data_dir, now))


def precipitation_by_country(
    spark: SparkSession, data_dir: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Build the mart of yearly precipitation per country."""
    return _build_model(
        "precipitation_by_country", Warehouse.sandbox(spark, data_dir, now)
    )


def station_records(
    spark: SparkSession, data_dir: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Build the mart of the top 500 stations by all-time maximum temperature."""
    return _build_model("station_records", Warehouse.sandbox(spark, data_dir, now))


def ingestion_metrics(
    spark: SparkSession, data_dir: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Build the mart of row count, date range and update time for both raw observation tables."""
    return _build_model("ingestion_metrics", Warehouse.sandbox(spark, data_dir, now))


def enrich_with_stations(
    spark: SparkSession, data_dir: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Enrich every reading with the country and region from the station dimension."""
    read = Warehouse(spark, data_dir, now).read
    readings = read("enrich_observations").select(
        *STATION_DAY,
        "temp_avg_c",
        "temp_max_c",
        "temp_min_c",
        "precipitation_mm",
        "source_type",
    )
    return with_region(readings, read("stage_stations"))


def readings_with_station_version(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Enrich every landed row with its station's attributes as of the observation date."""
    read = Warehouse(spark, data_dir).read
    return with_listing_as_of(read(LANDED), read("station_snapshots")).select(
        *STATION_DAY,
        *MESSAGE_ID,
        "temp_max",
        "listing.snapshot_date",
        F.col("listing.name").alias("listed_name"),
        F.col("listing.state").alias("listed_state"),
        F.col("listing.elevation").alias("listed_elevation"),
        "listing.wmo_id",
    )


def _build_model(model: str, sandbox: Warehouse) -> DataFrame:
    build_models(sandbox, [model])
    return sandbox.read(model)
