"""Ingestion monitoring: throughput, stalls and source freshness."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    floor_time,
    timestamp_literal,
    seconds_between,
    within_last,
)
from skyledger.operators.frames import union_labelled
from skyledger.operators.gaps import find_gaps, fixed_width_spans

FRESHNESS_OBJECTIVE_SEC = 3600
FRESHNESS_ALERT_SEC = 7200
STALL_THRESHOLD = timedelta(minutes=5)

# Maps each timeline grain to (bucket width, lookback period).
TIMELINE_GRAINS = {
    "minute": (timedelta(minutes=1), timedelta(minutes=10)),
    "second": (timedelta(seconds=1), timedelta(minutes=5)),
}

_SPANS_PER_BLOCK = 10_000


def health_check(history: DataFrame, landed: DataFrame) -> DataFrame:
    """Return one row with both raw observation tables' row counts and the last ingestion time."""
    return landed.agg(
        F.count("*").alias("streaming_rows"),
        F.max("ingested_at").alias("last_ingested_at"),
    ).select(history.agg(F.count("*")).scalar().alias("historical_rows"), "*")


def ingestion_rate(landed: DataFrame, now: datetime, seconds: int = 60) -> DataFrame:
    """Return one row with the rate, row count and latest ingestion time in the last ``seconds``."""
    return landed.filter(
        within_last("ingested_at", timedelta(seconds=seconds), now)
    ).agg(
        (F.count("*") / seconds).alias("rows_per_sec"),
        F.count("*").alias(f"rows_last_{seconds}s"),
        F.max("ingested_at").alias("last_insert_at"),
    )


def ingestion_timeline(landed: DataFrame, now: datetime) -> DataFrame:
    """Count recently ingested rows per minute and per second, omitting empty buckets."""
    counts_by_grain = {
        grain: landed.filter(within_last("ingested_at", lookback, now))
        .groupBy(floor_time("ingested_at", bucket_width).alias("bucket_start"))
        .agg(F.count("*").alias("row_count"))
        for grain, (bucket_width, lookback) in TIMELINE_GRAINS.items()
    }
    return union_labelled(counts_by_grain, "grain")


def ingestion_stalls(
    landed: DataFrame, now: datetime, threshold: timedelta = STALL_THRESHOLD
) -> DataFrame:
    """Find periods longer than ``threshold``, up to ``now``, in which no rows were ingested."""
    gap_us = threshold // timedelta(microseconds=1)
    now_ts = timestamp_literal(now)
    timestamps = landed.filter(F.col("ingested_at") <= now_ts).select("ingested_at")
    with_sentinel = timestamps.union(
        landed.sparkSession.range(1, numPartitions=1).select(now_ts)
    )
    spans = fixed_width_spans(with_sentinel, F.unix_micros("ingested_at"), gap_us)

    start = F.timestamp_micros("before")
    end = F.timestamp_micros("after")
    has_row_at_now = (
        timestamps.filter(F.col("ingested_at") == now_ts).agg(F.count("*") > 0).scalar()
    )
    return find_gaps(spans, wider_than=gap_us, block=gap_us * _SPANS_PER_BLOCK).select(
        start.alias("stall_start"),
        end.alias("stall_end"),
        seconds_between(start, end).alias("stall_seconds"),
        ((end == now_ts) & ~has_row_at_now).alias("ongoing"),
    )


def data_freshness(metrics: DataFrame, now: datetime) -> DataFrame:
    """Compute each source's staleness. A source that was never updated violates the SLO."""
    return _with_staleness(
        metrics.select("source_type", "total_rows", "updated_at"), now
    )


def update_times(landed: DataFrame, built_at: datetime) -> DataFrame:
    """Derive each source's ``updated_at`` as the ingestion metrics do, without reading history."""
    times = landed.agg(
        F.array(timestamp_literal(built_at), F.max("ingested_at")).alias("times")
    )
    return times.select(F.explode("times").alias("updated_at"))


def freshness_alert(metrics: DataFrame, now: datetime) -> DataFrame:
    """Return one row with the stalest source's alert status and the freshest one's SLO status."""
    staleness = F.col("staleness_sec")
    stalest = F.when(
        F.bool_and(staleness.isNotNull()), F.greatest(F.max(staleness), F.lit(0))
    )
    return _with_staleness(metrics, now).agg(
        stalest.alias("stalest_seconds"),
        F.when(stalest <= FRESHNESS_ALERT_SEC, "OK").otherwise("ALERT").alias("status"),
        F.min(staleness).alias("freshest_seconds"),
        F.bool_and("violates_slo").alias("violates_slo"),
    )


def _with_staleness(metrics: DataFrame, now: datetime) -> DataFrame:
    staleness = seconds_between(F.col("updated_at"), timestamp_literal(now))
    violates_slo = F.coalesce(staleness > FRESHNESS_OBJECTIVE_SEC, F.lit(True))
    return metrics.withColumns(
        {"staleness_sec": staleness, "violates_slo": violates_slo}
    )
