"""Start streaming queries and write their micro-batches to tables exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import Clock, run_date, utc_day, wall_clock
from skyledger.operators.frames import union_all
from skyledger.operators.joins import lookup_join
from skyledger.schemas import MESSAGE_ID
from skyledger.sources.folders import Folder
from skyledger.sources.tables import Table

_BATCH_SETTINGS = {
    # Spark disables AQE for stateful streams, but table writes need it to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    # Cached batches are too short-lived to justify the cost of compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
_MAX_FILTER_TERMS = 64


@dataclass(frozen=True)
class StreamRunner:
    """Configure and start a streaming query.

    Progress is stored under ``checkpoint``. ``every`` is the trigger interval (e.g.
    ``"10 seconds"``); if unset, the query processes the available data and stops. ``clock`` is read
    once per batch. ``guard`` is called before each write and can raise to abort the stream.
    """

    checkpoint: str
    every: str | None = None
    clock: Clock = wall_clock
    guard: Callable[[], None] | None = None

    def start(
        self,
        rows: DataFrame,
        writer: Callable[[DataFrame], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch of ``rows`` to ``writer``, which must cache it to reuse it."""

        def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
            if self.guard:
                self.guard()
            with _batch_settings(batch_df.sparkSession):
                writer(batch_df)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            rows.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )

    def counting(self, source: Table) -> Self:
        """Return a runner for aggregations that must count each row of ``source`` exactly once.

        Rewritten files appear as new rows, so each table generation gets its own checkpoint and
        aggregates are recomputed from scratch. A rewrite aborts a running stream.
        """
        generation = source.generation()

        def check_not_rewritten() -> None:
            if source.generation() != generation or source.unfinished_rewrites():
                raise ValueError(
                    f"{source.folder.path} is being rewritten; start the stream again"
                )

        check_not_rewritten()
        checkpoint = (
            f"{self.checkpoint}-{generation}" if generation else self.checkpoint
        )
        return replace(self, checkpoint=checkpoint, guard=check_not_rewritten)

    def is_first(self, spark: SparkSession) -> bool:
        """Return True if no batch has been started under this checkpoint."""
        return not any(Folder(spark, self.checkpoint).names("offsets"))

    def today(self) -> Column:
        """Return the clock's UTC date. With the wall clock, it advances while the stream runs."""
        if self.clock is wall_clock:
            return utc_day(F.current_timestamp())
        return F.lit(run_date(self.clock()))

    def was_interrupted(self, spark: SparkSession) -> bool:
        """Return True if the last run left an uncommitted batch, which Spark will replay."""
        checkpoint_dir = Folder(spark, self.checkpoint)
        last_started, last_committed = (
            max(
                (int(name) for name in checkpoint_dir.names(subdir) if name.isdigit()),
                default=-1,
            )
            for subdir in ("offsets", "commits")
        )
        return last_started > last_committed


class DuplicateFilter:
    """Drop micro-batch rows whose ``key`` already exists in any of ``tables``.

    Messages are redelivered after an interruption, a restore or checkpoint loss. A batch is checked
    against the tables only if it was interrupted or has an offset at or below a topic partition's
    high-water mark. The marks are loaded from the tables at startup and updated with each batch.
    """

    def __init__(
        self,
        tables: Sequence[Table],
        runner: StreamRunner,
        key: Sequence[str] = MESSAGE_ID,
    ) -> None:
        self._tables = tables
        self._key = tuple(key)
        self._interrupted = runner.was_interrupted(tables[0].spark)
        for table in tables:
            table.recover()
        has_data = any(table.partitions() for table in tables)
        bounds = _get_offset_bounds(self._stored(MESSAGE_ID)) if has_data else []
        self._marks = {partition: high for partition, _, high in bounds}

    def __call__(self, cached_batch_df: DataFrame) -> DataFrame:
        bounds = _get_offset_bounds(cached_batch_df)
        may_have_duplicates, self._interrupted = self._interrupted, False
        for partition, low, high in bounds:
            high_water_mark = self._marks.get(partition, low - 1)
            may_have_duplicates |= low <= high_water_mark
            self._marks[partition] = max(high_water_mark, high)
        if not may_have_duplicates:
            return cached_batch_df

        existing_df = self._stored(self._key)
        if self._key == MESSAGE_ID:
            existing_df = existing_df.filter(_build_bounds_filter(bounds))
        duplicates_df = lookup_join(
            existing_df, cached_batch_df.select(*self._key), self._key, "left_semi"
        )
        return cached_batch_df.join(duplicates_df, list(self._key), "left_anti")

    def _stored(self, columns: Sequence[str]) -> DataFrame:
        return union_all(table.read().select(*columns) for table in self._tables)


def make_idempotent_writer(
    table: Table,
    runner: StreamRunner,
    key: Sequence[str] = MESSAGE_ID,
    *,
    shuffle: bool = True,
) -> Callable[[DataFrame], None]:
    """Return a micro-batch writer that stores each message once, even if it is redelivered.

    Unlike Spark's file sink, it keeps no file manifest, so the table can be compacted.
    """
    duplicate_filter = DuplicateFilter([table], runner, key)

    def append_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            table.append(duplicate_filter(batch_df), shuffle=shuffle)

    return append_batch


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def build_offset_filter(messages_df: DataFrame) -> Column:
    """Build an offset range predicate covering all of ``messages_df`` to enable file skipping."""
    return _build_bounds_filter(_get_offset_bounds(messages_df))


def _get_offset_bounds(messages_df: DataFrame) -> list[Row]:
    """Return the ``low`` and ``high`` offsets of each topic partition, sorted by partition."""
    return sorted(
        messages_df.groupBy("topic_partition")
        .agg(F.min("topic_offset").alias("low"), F.max("topic_offset").alias("high"))
        .dropna()
        .collect()
    )


def _build_bounds_filter(bounds: Sequence[Row]) -> Column:
    group_size = len(bounds) // _MAX_FILTER_TERMS + 1
    groups = [
        bounds[start : start + group_size]
        for start in range(0, len(bounds), group_size)
    ]
    predicates = [
        F.col("topic_partition").between(
            group[0].topic_partition, group[-1].topic_partition
        )
        & F.col("topic_offset").between(
            min(b.low for b in group), max(b.high for b in group)
        )
        for group in groups
    ]
    return reduce(or_, predicates, F.lit(False))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _batch_settings(stream_session: SparkSession) -> Iterator[None]:
    original_settings = {
        name: stream_session.conf.get(name) for name in _BATCH_SETTINGS
    }
    for name, value in _BATCH_SETTINGS.items():
        stream_session.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            stream_session.conf.set(name, value)
