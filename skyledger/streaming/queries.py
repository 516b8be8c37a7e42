"""Named streaming jobs. Each processes ``folder`` in a sandbox and returns its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from skyledger.functions.clock import DEFAULT_NOW
from skyledger.plans.registry import LANDED
from skyledger.plans.streams import run_stream
from skyledger.plans.warehouse import Location, Warehouse
from skyledger.schemas import MESSAGE_ID, MESSAGE_READING, STATION_DAY
from skyledger.streaming.landing import add_message_field


def stream_ingest(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Ingest the pending messages and return the landed rows."""
    landed_df = _run_stream_and_read(
        "landing", LANDED, Warehouse.sandbox(spark, folder, now)
    )
    return landed_df.select(*MESSAGE_ID, *MESSAGE_READING.names, "ingested_at")


def route_dead_letters(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the pending messages rejected during ingestion, with their errors."""
    rejected_df = _run_stream_and_read(
        "landing", "dead_letters", Warehouse.sandbox(spark, folder, now)
    )
    return rejected_df.select(*MESSAGE_ID, "raw_message", "error_text", "ingested_at")


def evolve_message_schema(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Add ``quality_flag`` to the landing table and return both existing and new rows."""
    sandbox = Warehouse.sandbox(spark, folder, now)
    add_message_field(
        sandbox.ensure_stored(LANDED), "quality_flag", StringType(), default=""
    )
    landed_df = _run_stream_and_read("landing", LANDED, sandbox)
    return landed_df.select(*MESSAGE_ID, *STATION_DAY, "temp_max", "quality_flag")


def stream_deduplicate(spark: SparkSession, folder: Location) -> DataFrame:
    """Return one message per message key."""
    deduped_df = _run_stream_and_read(
        "deduplication", "unique_messages", Warehouse.sandbox(spark, folder)
    )
    return deduped_df.select("msg_key", *MESSAGE_ID, "produced_at", "msg_value")


def stream_throughput(spark: SparkSession, folder: Location) -> DataFrame:
    """Return the number of messages and bytes produced per minute."""
    return _run_stream_and_read(
        "throughput", "message_throughput", Warehouse.sandbox(spark, folder)
    )


def stream_extreme_alerts(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return an alert for each extreme weather message, enriched with the country name."""
    return _run_stream_and_read(
        "alerts", "extreme_alerts", Warehouse.sandbox(spark, folder, now)
    )


def stream_station_yearly(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return streaming aggregates of the landed rows by station and year."""
    return _run_stream_and_read(
        "station_years", "live_station_yearly", Warehouse.sandbox(spark, folder, now)
    )


def stream_late_messages(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the reported messages that did not land within five minutes."""
    return _run_stream_and_read(
        "deadlines", "missed_deadlines", Warehouse.sandbox(spark, folder, now)
    )


def _run_stream_and_read(
    stream_name: str, table_name: str, sandbox: Warehouse
) -> DataFrame:
    run_stream(sandbox, stream_name)
    return sandbox.table(table_name).read()
