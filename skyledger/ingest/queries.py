"""Named load and publish jobs. They write to a sandbox and treat ``folder`` as read-only."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import DEFAULT_NOW
from skyledger.ingest import backfill, messages, normalize, publisher
from skyledger.ingest.backfill import FIRST_YEAR, LAST_YEAR
from skyledger.models.staging import flatten_location
from skyledger.plans.registry import HISTORY, MESSAGES, SOURCE
from skyledger.plans.warehouse import Location, Warehouse
from skyledger.schemas import MEASURES, MESSAGE_ID, MESSAGE_READING, STATION_DAY

# The years immediately after the historical range, which are ingested as messages.
STREAMED_YEARS = range(2011, 2016)

_READING_COLUMNS = (*STATION_DAY, *MEASURES, "lon", "lat", "elevation", "name")


def scan_year_range(
    spark: SparkSession,
    folder: Location,
    start_year: int = FIRST_YEAR,
    end_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the raw source rows that a backfill of the year range would read."""
    source = Warehouse(spark, folder).read(SOURCE)
    years = normalize.year_range(start_year, end_year)
    return flatten_location(normalize.scan_years(source, years))


def normalize_observations(spark: SparkSession, folder: Location) -> DataFrame:
    """Return all source rows with nulls replaced by defaults."""
    source = Warehouse(spark, folder).read(SOURCE)
    return flatten_location(normalize.normalize_observations(source))


def backfill_historical(
    spark: SparkSession,
    folder: Location,
    start_year: int = FIRST_YEAR,
    end_year: int = LAST_YEAR,
) -> DataFrame:
    """Run an initial backfill from the source files and return the history table."""
    sandbox = Warehouse.sandbox(spark, folder)
    history = sandbox.table(HISTORY)
    backfill.backfill(sandbox.read(SOURCE), history, start_year, end_year)
    return flatten_location(history.scan())


def resume_backfill(spark: SparkSession, folder: Location) -> DataFrame:
    """Backfill the years missing from the history table and return a per-year summary."""
    sandbox = Warehouse.sandbox(spark, folder)
    history = sandbox.ensure_stored(HISTORY)
    result = backfill.backfill(sandbox.read(SOURCE), history)
    was_loaded = F.col("year").isin(*result.loaded_years)
    return backfill.rows_per_year(history.read()).select(
        "year",
        F.when(was_loaded, "loaded").otherwise("skipped").alias("status"),
        F.when(was_loaded, F.col("row_count")).otherwise(0).alias("rows_added"),
        "row_count",
        "first_date",
        "last_date",
    )


def reload_year(spark: SparkSession, folder: Location, year: int = 1985) -> DataFrame:
    """Overwrite one year from the source files and summarize the history table by year."""
    sandbox = Warehouse.sandbox(spark, folder)
    history = sandbox.ensure_stored(HISTORY)
    backfill.backfill(sandbox.read(SOURCE), history, year, year, force=True)
    return backfill.rows_per_year(
        history.read(),
        F.count_distinct("station_id").alias("station_count"),
        F.sum("temp_max").alias("temp_max_sum"),
    ).select(
        "year", "row_count", "station_count", "first_date", "last_date", "temp_max_sum"
    )


def load_stations(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Run an initial load of the station list and return the stations table."""
    sandbox = Warehouse.sandbox(spark, folder)
    stations = sandbox.table("stations")
    backfill.load_stations(sandbox.read("stations_source"), stations, now)
    return stations.read()


def verify_backfill(spark: SparkSession, folder: Location) -> DataFrame:
    """Check that history and stations are populated, and report row counts and date coverage."""
    read = Warehouse(spark, folder).read
    return backfill.verify_backfill(read(HISTORY), read("stations"))


def rows_per_year(spark: SparkSession, folder: Location) -> DataFrame:
    """Return the row count and first and last dates for each year in the history table."""
    return backfill.rows_per_year(Warehouse(spark, folder).read(HISTORY))


def validate_records(spark: SparkSession, folder: Location) -> DataFrame:
    """Count the rows that would be sent or rejected, by year and reason, without publishing."""
    return publisher.dry_run(Warehouse(spark, folder).read(SOURCE)).outcomes


def encode_messages(spark: SparkSession, folder: Location) -> DataFrame:
    """Encode each valid source row as a message key and JSON value."""
    source = normalize.normalize_observations(Warehouse(spark, folder).read(SOURCE))
    return messages.encode_messages(
        publisher.filter_valid_records(publisher.validate_records(source))
    )


def decode_messages(spark: SparkSession, folder: Location) -> DataFrame:
    """Decode the pending readings in the message log without writing to the landing table."""
    pending_messages = Warehouse(spark, folder).read(MESSAGES)
    return messages.decode_valid_readings(pending_messages).select(
        *MESSAGE_ID, *MESSAGE_READING.names
    )


def publish_observations(
    spark: SparkSession,
    folder: Location,
    now: datetime = DEFAULT_NOW,
    years: Collection[int] = STREAMED_YEARS,
) -> DataFrame:
    """Publish source rows for ``years`` (2011 to 2015 by default) and return the message log."""
    sandbox = Warehouse.sandbox(spark, folder)
    publisher.publish(sandbox.read(SOURCE), sandbox.table(MESSAGES), now, years)
    published = messages.parse_messages(sandbox.read(MESSAGES))
    return published.select("msg_key", "msg_value", *MESSAGE_ID, *_READING_COLUMNS)


def replay_history(
    spark: SparkSession,
    folder: Location,
    now: datetime = DEFAULT_NOW,
    years: Collection[int] = (),
) -> DataFrame:
    """Replay the history table in date order and return the message log."""
    sandbox = Warehouse.sandbox(spark, folder)
    publisher.publish(
        sandbox.read_history(years), sandbox.table(MESSAGES), now, in_date_order=True
    )
    published = messages.parse_messages(sandbox.read(MESSAGES))
    return published.select("msg_key", *MESSAGE_ID, *_READING_COLUMNS)
