"""Streaming aggregations, incrementally upserted into tables.

Spark keeps the aggregates in its state store and emits the changed rows. These are full values
rather than deltas, so merging a batch is idempotent. There is no watermark because data can arrive
arbitrarily late; the state holds one entry per output row.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import floor_time
from skyledger.models.staging import enrich_observations, stage_landed
from skyledger.models.station_years import STATION_YEAR_KEY, station_yearly
from skyledger.sources.merge import upsert
from skyledger.sources.tables import Table
from skyledger.streaming.runs import StreamRunner, cached

_MINUTE = timedelta(minutes=1)


def throughput_per_minute(messages_df: DataFrame) -> DataFrame:
    """Aggregate message count, rate and payload bytes per minute, including malformed messages."""
    return messages_df.groupBy(
        floor_time("produced_at", _MINUTE).alias("window_start")
    ).agg(
        F.count("*").alias("message_count"),
        (F.count("*") / _MINUTE.total_seconds()).alias("messages_per_sec"),
        F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias("payload_bytes"),
    )


def start_throughput(
    messages_df: DataFrame, table: Table, runner: StreamRunner
) -> StreamingQuery:
    """Start a streaming query that upserts :func:`throughput_per_minute` into ``table``."""
    return _start_upsert_stream(
        throughput_per_minute(messages_df), table, ("window_start",), runner
    )


def start_station_years(
    landed_df: DataFrame, table: Table, runner: StreamRunner
) -> StreamingQuery:
    """Start a streaming query that upserts station-year aggregates of landed rows into ``table``."""
    aggregates_df = station_yearly(
        enrich_observations(stage_landed(landed_df, runner.today()))
    )
    return _start_upsert_stream(aggregates_df, table, STATION_YEAR_KEY, runner)


def _start_upsert_stream(
    aggregates_df: DataFrame, table: Table, key: tuple[str, ...], runner: StreamRunner
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            upsert(table, batch_df, key)

    table.create(aggregates_df.schema)
    if runner.is_first(table.spark):
        table.recover()
        table.clear_partitions(table.partitions())
    return runner.start(aggregates_df, upsert_batch, "update")
