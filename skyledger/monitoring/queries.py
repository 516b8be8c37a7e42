"""Named monitoring queries over a warehouse or a folder of source files."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clock import DEFAULT_NOW
from skyledger.monitoring import deliveries, ingestion, objectives
from skyledger.plans.registry import HISTORY, LANDED, MESSAGES
from skyledger.plans.warehouse import Location, Warehouse

_ONE_HOUR_LATER = DEFAULT_NOW + timedelta(hours=1)
_TWO_HOURS_LATER = DEFAULT_NOW + timedelta(hours=2)


def health_check(spark: SparkSession, folder: Location) -> DataFrame:
    """Return the row counts of both raw observation tables and the last ingestion time."""
    read = Warehouse(spark, folder).read
    return ingestion.health_check(read(HISTORY), read(LANDED))


def ingestion_rate(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Compute the rows ingested per second over the last minute."""
    return ingestion.ingestion_rate(Warehouse(spark, folder).read(LANDED), now)


def ingestion_timeline(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Count ingested rows per minute (last ten minutes) and per second (last five minutes)."""
    return ingestion.ingestion_timeline(Warehouse(spark, folder).read(LANDED), now)


def ingestion_stalls(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Find periods longer than five minutes in which no rows were ingested."""
    return ingestion.ingestion_stalls(Warehouse(spark, folder).read(LANDED), now)


def data_freshness(
    spark: SparkSession,
    folder: Location,
    now: datetime = _ONE_HOUR_LATER,
    built_at: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Check each source's staleness against the one-hour freshness SLO.

    ``built_at`` is the build time of the ingestion metrics if ``folder`` does not contain them.
    """
    metrics = Warehouse(spark, folder, built_at).read("ingestion_metrics")
    return ingestion.data_freshness(metrics, now)


def freshness_alert(
    spark: SparkSession,
    folder: Location,
    now: datetime = _TWO_HOURS_LATER,
    built_at: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Report an alert if the stalest source is over two hours old.

    ``built_at`` is the build time of the ingestion metrics if ``folder`` does not contain them.
    """
    return ingestion.freshness_alert(
        _update_times(Warehouse(spark, folder, built_at)), now
    )


def partition_offsets(spark: SparkSession, folder: Location) -> DataFrame:
    """Return the latest ingested offset and the row count for each topic partition."""
    return deliveries.partition_offsets(Warehouse(spark, folder).read(LANDED))


def consumer_lag(
    spark: SparkSession, folder: Location, end_offsets: Mapping[int, int] | None = None
) -> DataFrame:
    """Compute consumer lag against the stored message log, or a topic's ``end_offsets``."""
    warehouse = Warehouse(spark, folder)
    return deliveries.consumer_lag(
        _read_message_log(warehouse, end_offsets), warehouse.read(LANDED)
    )


def lag_timeline(spark: SparkSession, folder: Location) -> DataFrame:
    """Compute per-minute consumer lag from the producer's delivery reports."""
    read = Warehouse(spark, folder).read
    return deliveries.lag_timeline(read("delivery_reports"), read(LANDED))


def message_schema_drift(spark: SparkSession, folder: Location) -> DataFrame:
    """Compare the fields and JSON types that producers send with the declared message schema."""
    return deliveries.schema_drift(Warehouse(spark, folder).read(MESSAGES))


def lost_offset_ranges(spark: SparkSession, folder: Location) -> DataFrame:
    """Find offset ranges that were neither ingested nor dead-lettered."""
    read = Warehouse(spark, folder).read
    return deliveries.lost_offset_ranges(read(LANDED), read("dead_letters"))


def dead_letter_summary(spark: SparkSession, folder: Location) -> DataFrame:
    """Count dead letters per day and error, to show when a producer began sending invalid data."""
    return deliveries.dead_letter_summary(Warehouse(spark, folder).read("dead_letters"))


def latency_p95(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Check the p95 latency of the last day's mart queries against the five-second SLO."""
    return objectives.latency_p95(Warehouse(spark, folder).read("request_log"), now)


def insert_activity(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the count and mean duration of insert log entries in the last five minutes."""
    return objectives.insert_activity(Warehouse(spark, folder).read("request_log"), now)


def message_completeness(spark: SparkSession, folder: Location) -> DataFrame:
    """Check the daily fraction of messages ingested within five minutes against the 99% SLO."""
    read = Warehouse(spark, folder).read
    return objectives.message_completeness(read("delivery_reports"), read(LANDED))


def run_availability(spark: SparkSession, folder: Location) -> DataFrame:
    """Check the trailing seven-day run success rate against the 99% SLO."""
    return objectives.run_availability(Warehouse(spark, folder).read("job_runs"))


def slo_report(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Evaluate the freshness, availability, completeness and latency SLOs."""
    tables = (LANDED, "job_runs", "delivery_reports", "request_log")
    return objectives.slo_report(*map(Warehouse(spark, folder).read, tables), now)


def alert_status(
    spark: SparkSession,
    folder: Location,
    now: datetime = DEFAULT_NOW,
    end_offsets: Mapping[int, int] | None = None,
) -> DataFrame:
    """Evaluate the alert rules for stalled ingestion, consumer lag and stale data."""
    warehouse = Warehouse(spark, folder, now)
    messages = _read_message_log(warehouse, end_offsets)
    landed = warehouse.read(LANDED)
    return objectives.alert_status(messages, landed, _update_times(warehouse), now)


def _read_message_log(
    warehouse: Warehouse, end_offsets: Mapping[int, int] | None
) -> DataFrame:
    if end_offsets is None:
        return warehouse.read(MESSAGES)
    return deliveries.end_offsets_to_messages(warehouse.spark, end_offsets)


def _update_times(warehouse: Warehouse) -> DataFrame:
    if warehouse.table("ingestion_metrics").exists():
        return warehouse.read("ingestion_metrics")
    return ingestion.update_times(warehouse.read(LANDED), warehouse.now)
