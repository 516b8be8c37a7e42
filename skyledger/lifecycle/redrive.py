"""Reprocess messages from the dead-letter table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import timestamp_literal
from skyledger.ingest.messages import decode_readings_leniently
from skyledger.operators.frames import checkpoint
from skyledger.operators.joins import lookup_join
from skyledger.schemas import MESSAGE_ID
from skyledger.sources.tables import Table
from skyledger.streaming.landing import get_added_fields
from skyledger.streaming.runs import build_offset_filter

RECOVERED = "recovered"


def redrive(dead_letters: Table, landed: Table, now: datetime) -> DataFrame:
    """Land each recoverable dead letter exactly once and retain only the unrecoverable ones.

    Returns each message's ``outcome``: 'already_landed', 'recovered' or 'dead'. Rows sharing a
    message ID are deduplicated to the lexicographically smallest payload. Messages are landed
    before removal from the dead-letter table, so a retry after a failure finds them already landed.
    """
    dead_letters.recover()
    landed.recover()
    id_cols = list(MESSAGE_ID)
    failed = dead_letters.read()
    messages = checkpoint(
        failed.groupBy(*id_cols).agg(F.min("raw_message").alias("msg_value"))
    )

    candidates = landed.read().filter(build_offset_filter(messages)).select(*id_cols)
    landed_ids = lookup_join(
        candidates, messages.select(*id_cols), id_cols, "left_semi"
    ).distinct()
    decoded = (
        decode_readings_leniently(messages)
        .select("*", *get_added_fields(landed))
        .drop("msg_value")
    )
    outcome = (
        F.when(F.col("known"), "already_landed")
        .when(F.col("obs_date").isNotNull(), RECOVERED)
        .otherwise("dead")
    )
    classified = checkpoint(
        messages.select(*id_cols)
        .join(landed_ids.withColumn("known", F.lit(True)), id_cols, "left")
        .join(decoded, id_cols, "left")
        .withColumn("outcome", outcome)
    )

    resolved = classified.filter(F.col("outcome") != "dead")
    if not resolved.isEmpty():
        recovered = resolved.filter(F.col("outcome") == RECOVERED)
        landed.append(recovered.withColumn("ingested_at", timestamp_literal(now)))
        unresolved = lookup_join(
            failed, resolved.select(*id_cols), id_cols, "left_anti"
        )
        dead_letters.rewrite_partitions(unresolved, dead_letters.partitions())
    return classified.select(*id_cols, "outcome")
