"""Deduplicate the message stream by message key."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.sources.tables import Table
from skyledger.streaming.runs import StreamRunner, make_idempotent_writer


def start_deduplication(
    messages_df: DataFrame,
    unique_table: Table,
    unkeyed_table: Table,
    runner: StreamRunner,
    state_ttl: str | None = None,
) -> list[StreamingQuery]:
    """Append one message per key to ``unique_table`` and null-key messages to ``unkeyed_table``.

    By default, the state holds one entry per key indefinitely. Set ``state_ttl`` (e.g.
    ``"7 days"``) to bound it; a key resent after it expires is emitted again. The TTL is measured
    from processing time rather than ``produced_at``, so late messages are never dropped.
    """
    unique_table.create(messages_df.schema)
    unkeyed_table.create(messages_df.schema)

    # Stateful operators have no map-side combine, so pre-deduplicate hot keys before the shuffle.
    deduped_df = messages_df.filter(F.col("msg_key").isNotNull()).filter(
        _is_first_in_batch("msg_key")
    )
    if state_ttl:
        deduped_df = (
            deduped_df.withColumn("read_at", F.current_timestamp())
            .withWatermark("read_at", state_ttl)
            .dropDuplicatesWithinWatermark(["msg_key"])
        )
    else:
        deduped_df = deduped_df.dropDuplicates(["msg_key"])

    keyed_runner = replace(runner, checkpoint=f"{runner.checkpoint}/keyed")
    unkeyed_runner = replace(runner, checkpoint=f"{runner.checkpoint}/unkeyed")
    # A retried batch or task may select a different row for the same key, so rows are matched by
    # key and written without a shuffle by the task that selected them.
    append_unique = make_idempotent_writer(
        unique_table, keyed_runner, key=["msg_key"], shuffle=False
    )
    return [
        keyed_runner.start(deduped_df.select(*messages_df.columns), append_unique),
        unkeyed_runner.start(
            messages_df.filter(F.isnull("msg_key")),
            make_idempotent_writer(unkeyed_table, unkeyed_runner),
        ),
    ]


def _is_first_in_batch(key_col: str) -> Column:
    """Flag the first row per key within each Arrow batch (a few thousand rows).

    The UDF is stateless, and only the key column leaves the JVM.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_first = np.zeros(len(codes), bool)
        is_first[np.unique(codes, return_index=True)[1]] = True
        return pa.array(is_first)

    return is_first_occurrence.asNondeterministic()(key_col)
