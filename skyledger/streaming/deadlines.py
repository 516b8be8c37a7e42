"""Detect messages that miss their landing deadline.

A stream-stream join would need a watermark and would misclassify data that arrives behind it.
Instead, a report with no matching landed row in its micro-batch is stored in a table until a match
arrives or its deadline passes, which bounds the state to five minutes of traffic. Before a report
is flagged, it is checked against the landing table, because its match may have been consumed
earlier or not yet read. The result is therefore independent of the arrival order and batch
boundaries of the two streams.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import timestamp_literal
from skyledger.monitoring.deliveries import delivery_facts, match_deliveries
from skyledger.schemas import DEADLINE, MESSAGE_ID
from skyledger.sources.tables import Table
from skyledger.streaming.runs import StreamRunner, cached, build_offset_filter


@dataclass(frozen=True)
class DeadlineMonitor:
    """Maintain the ``waiting`` and ``missed`` tables. ``landed_so_far`` reads the landing table."""

    landed_so_far: Callable[[], DataFrame]
    waiting: Table
    missed: Table
    run: StreamRunner

    def start(self, reports_df: DataFrame, landed_df: DataFrame) -> StreamingQuery:
        """Start monitoring the streams of producer reports and landed rows."""
        self.waiting.create(DEADLINE)
        self.missed.create(DEADLINE)
        self.waiting.recover()
        # Deadlines can expire while both streams are idle, so a heartbeat row triggers a batch.
        rate_reader = reports_df.sparkSession.readStream.format("rate-micro-batch")
        heartbeat_df = (
            rate_reader.options(rowsPerBatch=1, numPartitions=1).load().select()
        )
        events_df = delivery_facts(reports_df, landed_df).unionByName(
            heartbeat_df, allowMissingColumns=True
        )
        return self.run.start(events_df, self._settle)

    def _settle(self, batch_df: DataFrame) -> None:
        """Flag overdue messages and keep the rest pending. This operation is idempotent."""
        is_overdue = F.col("deadline") <= timestamp_literal(self.run.clock())
        join_keys = list(MESSAGE_ID)
        facts_df = batch_df.unionByName(self.waiting.read(), allowMissingColumns=True)
        with cached(_find_unmet_deadlines(facts_df)) as unmet_df:
            overdue_df = unmet_df.filter(is_overdue)
            offset_filter = build_offset_filter(overdue_df)
            landed_df = (
                self.landed_so_far()
                .filter(offset_filter)
                .join(overdue_df, join_keys, "left_semi")
            )
            missed_df = _find_unmet_deadlines(delivery_facts(overdue_df, landed_df))
            already_flagged_df = self.missed.read().filter(offset_filter)
            self.missed.append(
                missed_df.join(already_flagged_df, join_keys, "left_anti")
            )
            self.waiting.rewrite_partitions(
                unmet_df.filter(~is_overdue), self.waiting.partitions()
            )


def _find_unmet_deadlines(facts_df: DataFrame) -> DataFrame:
    return match_deliveries(facts_df).filter(~F.col("on_time")).select(*DEADLINE.names)
