"""Message delivery monitoring: on-time, late, dead-lettered, pending and lost messages."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from skyledger.functions.clock import utc_day
from skyledger.ingest.messages import (
    field_name,
    is_single_json_object,
    infer_json_types,
)
from skyledger.operators.frames import create_local_frame
from skyledger.operators.gaps import find_gaps, contiguous_spans
from skyledger.schemas import MESSAGE_ID, MESSAGE_READING

LANDING_DEADLINE = timedelta(minutes=5)
LAG_ALERT_MESSAGES = 1_000_000

_OFFSETS_PER_BLOCK = 1 << 22
_MICROS_PER_MINUTE = 60_000_000


def partition_offsets(landed: DataFrame) -> DataFrame:
    """Return the latest ingested offset and the row count for each topic partition."""
    return landed.groupBy("topic_partition").agg(
        F.max("topic_offset").alias("latest_offset"), F.count("*").alias("row_count")
    )


def consumer_lag(
    messages: DataFrame, landed: DataFrame, alert_threshold: int = LAG_ALERT_MESSAGES
) -> DataFrame:
    """Compute the offset lag between the message log and the landing table.

    A partition that has never been consumed reports zero lag.
    """

    def get_next_offsets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("topic_partition").agg(
            (F.max("topic_offset") + 1).alias(output_col)
        )

    lag = F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0))
    return (
        get_next_offsets(messages, "end_offset")
        .join(get_next_offsets(landed, "committed_offset"), "topic_partition", "left")
        .withColumn("partition_lag", lag)
        # The unpartitioned window is small: one row per topic partition.
        .withColumn("total_lag", F.sum("partition_lag").over(Window.partitionBy()))
        .withColumn("alert", F.col("total_lag") > alert_threshold)
    )


def end_offsets_to_messages(
    spark: SparkSession, end_offsets: Mapping[int, int]
) -> DataFrame:
    """Convert broker end offsets to rows that replace the message log when computing lag."""
    last_offsets = [(int(partition), end - 1) for partition, end in end_offsets.items()]
    return create_local_frame(
        spark, last_offsets, "topic_partition long, topic_offset long"
    )


def lag_timeline(
    reports: DataFrame, landed: DataFrame, alert_threshold: int = LAG_ALERT_MESSAGES
) -> DataFrame:
    """Compute consumer lag at the end of each minute in which a message was produced or ingested.

    Totals are running sums of per-partition lag deltas, so idle partitions need no rows.
    """

    def bucket_by_minute(df: DataFrame, time_col: str, output_col: str) -> DataFrame:
        micros = F.unix_micros(time_col)
        minute_end = F.timestamp_micros(micros + F.pmod(-micros, _MICROS_PER_MINUTE))
        offsets = df.select(
            "topic_partition", minute_end.alias("check_time"), "topic_offset"
        )
        return offsets.withColumnRenamed("topic_offset", output_col)

    # Both windows are small: at most one row per calendar minute.
    partition_window = Window.partitionBy("topic_partition").orderBy("check_time")
    topic_window = Window.orderBy("check_time")

    def compute_delta(value: Column) -> Column:
        return value - F.lag(value, default=0).over(partition_window)

    backlog = F.max("sent").over(partition_window) - F.max("landed").over(
        partition_window
    )
    return (
        bucket_by_minute(reports, "produced_at", "sent")
        .unionByName(
            bucket_by_minute(landed, "ingested_at", "landed"), allowMissingColumns=True
        )
        .groupBy("topic_partition", "check_time")
        .agg(F.max("sent").alias("sent"), F.max("landed").alias("landed"))
        .withColumn("lag", F.greatest(backlog, F.lit(0)))
        .withColumn("growth", compute_delta(F.col("lag")))
        .withColumn("fell_behind", compute_delta((F.col("lag") > 0).cast("long")))
        .groupBy("check_time")
        .agg(F.sum("growth").alias("growth"), F.sum("fell_behind").alias("fell_behind"))
        .select(
            "check_time",
            F.sum("growth").over(topic_window).alias("total_lag"),
            F.sum("fell_behind").over(topic_window).alias("lagging_partitions"),
        )
        .withColumn("alert", F.col("total_lag") > alert_threshold)
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Check each observed field and JSON type against the message schema.

    Each row includes the message count and the first and last time the combination was seen.
    """
    schema_types = {
        field_name(field.name): (
            "number" if isinstance(field.dataType, NumericType) else "string"
        )
        for field in MESSAGE_READING
    }
    expected = F.map_from_arrays(
        F.lit(list(schema_types)), F.lit(list(schema_types.values()))
    )
    expected = expected[F.col("field_name")]
    status = (
        F.when(expected.isNull(), "unknown")
        .when(F.col("json_type").isin(expected, "null"), "expected")
        .otherwise("wrong_type")
    )
    return (
        messages.filter(is_single_json_object("msg_value"))
        .select(F.inline(infer_json_types("msg_value")), "produced_at")
        .groupBy("field_name", "json_type")
        .agg(
            status.alias("status"),
            F.count("*").alias("message_count"),
            F.min("produced_at").alias("first_seen_at"),
            F.max("produced_at").alias("last_seen_at"),
        )
    )


def lost_offset_ranges(landed: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Find offset ranges missing from both the landing and dead-letter tables.

    Only gaps between two observed offsets are detected.
    """
    seen_offsets = landed.select(*MESSAGE_ID).union(dead_letters.select(*MESSAGE_ID))
    spans = contiguous_spans(seen_offsets, "topic_offset", within=["topic_partition"])
    gaps = find_gaps(
        spans, wider_than=1, block=_OFFSETS_PER_BLOCK, within=["topic_partition"]
    )
    return gaps.select(
        "topic_partition",
        (F.col("before") + 1).alias("first_offset"),
        (F.col("after") - 1).alias("last_offset"),
        (F.col("after") - F.col("before") - 1).alias("lost_count"),
    )


def dead_letter_summary(dead_letters: DataFrame) -> DataFrame:
    """Count distinct dead letters per UTC day and error, with first and last rejection times."""
    return dead_letters.groupBy(
        utc_day("ingested_at").alias("rejected_on"), "error_text"
    ).agg(
        F.count_distinct(*MESSAGE_ID).alias("message_count"),
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
    )


def delivery_facts(reports: DataFrame, landed: DataFrame) -> DataFrame:
    """Union the timestamps of producer reports and ingested rows, in batch or streaming mode."""
    return reports.select(*MESSAGE_ID, "produced_at").unionByName(
        landed.select(*MESSAGE_ID, "ingested_at"), allowMissingColumns=True
    )


def match_deliveries(facts: DataFrame) -> DataFrame:
    """Return each reported message's ``deadline``, first ingestion time and on-time flag.

    Aggregating the union takes one shuffle and avoids the fan-out that duplicates cause in a join.
    """
    return (
        facts.groupBy(*MESSAGE_ID)
        .agg(
            F.min("produced_at").alias("produced_at"),
            F.min("ingested_at").alias("landed_at"),
        )
        .filter(F.col("produced_at").isNotNull())
        .withColumn("deadline", F.col("produced_at") + F.lit(LANDING_DEADLINE))
        .withColumn(
            "on_time", F.coalesce(F.col("landed_at") <= F.col("deadline"), F.lit(False))
        )
    )
