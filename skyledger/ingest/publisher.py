"""Validate observations from source files or the history table and publish them as messages."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import timestamp_literal
from skyledger.functions.text import strip_white_space
from skyledger.functions.weather import is_weather_code
from skyledger.ingest.messages import encode_messages, message_key
from skyledger.ingest.normalize import in_years, normalize_observations, year_range
from skyledger.models.staging import flatten_location
from skyledger.operators.frames import checkpoint
from skyledger.operators.numbering import (
    distributed_limit,
    number_counted_rows,
    with_stable_partitions,
)
from skyledger.schemas import MESSAGE, MESSAGE_ID
from skyledger.sources.kafka import TOPIC_PARTITIONS, KafkaTopic
from skyledger.sources.tables import Table

log = logging.getLogger(__name__)

SENT = "sent"

# Rows sent to Kafka per topic partition in each job of a replay.
ROWS_PER_ORDERED_TASK = 5_000_000

_DATE_ORDER = ("obs_date", "station_id")


@dataclass(frozen=True)
class PublishResult:
    """Total sent and rejected row counts, with ``outcomes`` broken down by year and reason."""

    sent: int
    rejected: int
    outcomes: DataFrame


def select_for_publishing(
    observations: DataFrame, years: Collection[int] = (), max_rows: int | None = None
) -> DataFrame:
    """Return normalized rows, optionally limited to the earliest ``max_rows``.

    If ``years`` is given, select every year from its minimum to its maximum, inclusive.
    """
    if years:
        observations = observations.filter(in_years(year_range(min(years), max(years))))
    rows = normalize_observations(observations)
    return _take_earliest_rows(rows, max_rows) if max_rows else rows


def validate_records(observations: DataFrame) -> DataFrame:
    """Flatten and clean normalized rows, adding an ``outcome``: 'sent' or the rejection reason."""
    outcome = (
        F.when(F.col("station_id") == "", "empty_id")
        .when(~is_weather_code("weather_type"), "bad_weather_type")
        .otherwise(SENT)
    )
    column_updates = {"name": strip_white_space("name"), "outcome": outcome}
    return flatten_location(observations).withColumns(column_updates)


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter(F.col("outcome") == SENT).drop("outcome")


def dry_run(
    observations: DataFrame, years: Collection[int] = (), max_rows: int | None = None
) -> PublishResult:
    """Count the rows :func:`publish` would send and reject."""
    return _build_publish_result(
        _count_outcomes(
            validate_records(select_for_publishing(observations, years, max_rows))
        )
    )


def publish(
    observations: DataFrame,
    destination: Table | KafkaTopic,
    now: datetime,
    years: Collection[int] = (),
    max_rows: int | None = None,
    *,
    in_date_order: bool = False,
) -> PublishResult:
    """Validate the selected rows and publish the valid ones to a log table or Kafka topic.

    By default, rows are sent in file order without being shuffled or materialized. Replays set
    ``in_date_order`` to guarantee date order within each topic partition. Messages with the same
    key go to the same partition.
    """
    records = validate_records(select_for_publishing(observations, years, max_rows))
    if isinstance(destination, Table):
        return _build_publish_result(
            _append_to_log(records, destination, now, in_date_order)
        )
    readings = filter_valid_records(records).withColumn(
        "topic_partition", _assign_topic_partition(destination.partitions)
    )
    for batch in (
        _split_by_date_range(readings, destination.partitions)
        if in_date_order
        else [readings]
    ):
        destination.send(encode_messages(batch, ["topic_partition"]))
    return _build_publish_result(_count_outcomes(records))


def _assign_topic_partition(partitions: int) -> Column:
    return F.pmod(F.xxhash64(message_key()), partitions)


def _compute_daily_row_ranges(rows: DataFrame) -> DataFrame:
    """Return each day's ``first`` and ``last`` row index in date order, and the ``total`` count."""
    # These unpartitioned windows only process one row per calendar day.
    cumulative_count = F.sum("count").over(Window.orderBy("obs_date"))
    return (
        rows.groupBy("obs_date")
        .count()
        .select(
            "obs_date",
            (cumulative_count - F.col("count")).alias("first"),
            (cumulative_count - 1).alias("last"),
            F.sum("count").over(Window.partitionBy()).alias("total"),
        )
    )


def _take_earliest_rows(rows: DataFrame, count: int) -> DataFrame:
    """Return the earliest ``count`` rows, sorting only the rows on the cutoff date."""
    cutoff = (
        _compute_daily_row_ranges(rows)
        .filter((F.col("first") < count) & (F.col("last") >= count - 1))
        .first()
    )
    if not cutoff:
        return rows
    cutoff_day_rows = rows.filter(F.col("obs_date") == cutoff.obs_date)
    remaining_rows = checkpoint(
        distributed_limit(cutoff_day_rows, count - cutoff.first, _DATE_ORDER)
    )
    return rows.filter(F.col("obs_date") < cutoff.obs_date).unionByName(remaining_rows)


def _split_by_date_range(readings: DataFrame, partitions: int) -> list[DataFrame]:
    """Split readings into ascending date ranges, each sorted by one task per topic partition.

    A high-volume day gets its own batch. It needs no sorting, so all tasks send it in parallel.
    """
    batch_size = partitions * ROWS_PER_ORDERED_TASK
    ranges = _compute_daily_row_ranges(readings).groupBy(
        F.floor(F.col("first") / batch_size), F.floor(F.col("last") / batch_size)
    )
    batches = []
    for *_, start, end in sorted(
        ranges.agg(F.min("obs_date"), F.max("obs_date")).collect()
    ):
        batch = readings.filter(F.col("obs_date").between(start, end))
        if start < end:
            batch = batch.repartitionById(
                partitions, F.col("topic_partition").cast("int")
            )
            batch = batch.sortWithinPartitions(*_DATE_ORDER)
        batches.append(batch)
    return batches


def _append_to_log(
    records: DataFrame, message_log: Table, now: datetime, in_date_order: bool
) -> DataFrame:
    """Append valid records, keeping the log's offsets contiguous, and return the outcome counts.

    A first pass over three columns counts rows per task and topic partition, so each task can
    assign offsets independently. Encoding happens afterwards to avoid shuffling JSON.
    """
    num_tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    records = with_stable_partitions(records)
    routed = records.withColumns(
        {
            "topic_partition": _assign_topic_partition(TOPIC_PARTITIONS),
            "task": F.spark_partition_id(),
        }
    )
    if in_date_order:
        routed = _assign_tasks_by_date(
            routed, checkpoint(_compute_daily_row_ranges(records)), num_tasks
        )
    outcome_counts = _count_outcomes(routed, "task", "topic_partition")
    valid_counts = (
        filter_valid_records(outcome_counts)
        .groupBy("task", "topic_partition")
        .agg(_total())
    )

    readings = filter_valid_records(routed)
    if in_date_order:
        readings = readings.repartitionById(num_tasks, "task")
    sort_columns = _DATE_ORDER if in_date_order else ()
    message_log.create(MESSAGE)
    # Small enough to broadcast: one row per topic partition.
    end_offsets = (
        message_log.read()
        .groupBy("topic_partition")
        .agg((F.max("topic_offset") + 1).alias("end"))
    )
    readings_with_offsets = (
        number_counted_rows(
            readings, valid_counts, "place", "topic_partition", sort_columns
        )
        .join(F.broadcast(end_offsets), "topic_partition", "left")
        .withColumn("topic_offset", F.coalesce("end", F.lit(0)) + F.col("place"))
    )
    messages = encode_messages(readings_with_offsets, MESSAGE_ID).withColumn(
        "produced_at", timestamp_literal(now)
    )
    message_log.append(messages, shuffle=False)
    return outcome_counts


def _assign_tasks_by_date(
    rows: DataFrame, days: DataFrame, num_tasks: int
) -> DataFrame:
    """Reassign ``task`` IDs in date order, salting to spread high-volume days across tasks."""
    salt = F.pmod(F.xxhash64("task", "station_id"), F.col("last") - F.col("first") + 1)
    task_id = F.floor((F.col("first") + salt) / F.col("total") * num_tasks).cast("int")
    # Small enough to broadcast: one row per calendar day.
    return (
        rows.join(F.broadcast(days), "obs_date")
        .withColumn("task", task_id)
        .select(*rows.columns)
    )


def _count_outcomes(records: DataFrame, *extra_group_columns: str) -> DataFrame:
    groups = records.groupBy(
        *extra_group_columns, F.year("obs_date").alias("year"), "outcome"
    )
    return checkpoint(groups.agg(F.count("*").alias("row_count")))


def _total() -> Column:
    return F.sum("row_count").alias("row_count")


def _build_publish_result(outcome_counts: DataFrame) -> PublishResult:
    totals = dict(outcome_counts.groupBy("outcome").agg(_total()).collect())
    sent = totals.pop(SENT, 0)
    rejected = sum(totals.values())
    log.info("%d rows passed validation and %d were rejected", sent, rejected)
    return PublishResult(
        sent, rejected, outcome_counts.groupBy("year", "outcome").agg(_total())
    )
