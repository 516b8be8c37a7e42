"""Counts corpus events, such as words or byte contexts, and sums their log probabilities.

A model is a table with one row per distinct event, so it grows with the corpus and is never pruned.
A bounded set of frequent events is broadcast for map-side lookup. The remaining events are resolved
with a join, which has no hot keys because those events are rare.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skyledger.llm.arrays import GOLDEN_RATIO, iter_text_blocks
from skyledger.llm.frames import checkpoint_to_parquet

MAX_FREQUENT_EVENTS = 1_000_000

_SCORING_BLOCK_BYTES = 512 * 1024
_MAX_COUNTER_EVENTS = 1_000_000
_SLOT_BITS = 22
_EVENT_COUNTS_SCHEMA = "key long, frequency long, count long"
_PARTIAL_SUMS_SCHEMA = "events long, known long, log10_p double, rare array<long>"

EventExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
"""Maps texts to 64-bit event keys (at least one per text) and per-text offsets into the keys."""


class EventModel(NamedTuple):
    """An event extractor and its table of ``key``, ``frequency``, ``count`` and ``log10_p``."""

    events: EventExtractor
    table: DataFrame


def count_events(docs: DataFrame, extractor: EventExtractor) -> DataFrame:
    """Count each event ``key`` in all texts (``frequency``) and ``training`` texts (``count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = [_EventCounter(training) for training in (True, False)]
        for batch in batches:
            for counter in counters:
                split_texts = batch["text"].filter(
                    pc.equal(batch["training"], counter.training)
                )
                for texts in iter_text_blocks(split_texts) if len(split_texts) else ():
                    counter.add(extractor(texts)[0])
                    if len(counter.keys) >= _MAX_COUNTER_EVENTS:
                        yield counter.flush()
        yield from (counter.flush() for counter in counters)

    partial_counts = docs.select("text", "training").mapInArrow(
        count_partition, _EVENT_COUNTS_SCHEMA
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("frequency", "count"))
    return checkpoint_to_parquet(partial_counts.groupBy("key").agg(*agg_exprs))


def sum_events(
    docs: DataFrame,
    models: Mapping[str, EventModel],
    max_frequent_events: int = MAX_FREQUENT_EVENTS,
) -> DataFrame:
    """Replace ``text`` with one struct per model: ``events``, ``known`` (count > 0), ``log10_p``.

    Each model must contain every event in the texts. At most ``max_frequent_events`` rows per model
    are broadcast; this limit affects performance but not the results.
    """
    passthrough_df = docs.drop("text")
    sc = docs.sparkSession.sparkContext
    extractors = {name: model.events for name, model in models.items()}
    index_broadcasts = {
        name: sc.broadcast(
            tuple(_build_frequent_event_index(model.table, max_frequent_events))
        )
        for name, model in models.items()
    }

    def sum_frequent_events(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = batch.drop_columns("text")
            for name, extractor in extractors.items():
                index, blocks = _FrequentEventIndex(
                    *index_broadcasts[name].value
                ), iter_text_blocks(batch["text"], _SCORING_BLOCK_BYTES)
                sums = [
                    _compute_partial_sums(*extractor(texts), index) for texts in blocks
                ]
                result = result.append_column(name, pa.concat_arrays(sums))
            yield result

    sum_fields = [
        StructField(name, StructType.fromDDL(_PARTIAL_SUMS_SCHEMA)) for name in models
    ]
    partial_sums = docs.mapInArrow(
        sum_frequent_events, StructType([*passthrough_df.schema, *sum_fields])
    )
    partial_sums = result_df = checkpoint_to_parquet(
        partial_sums.withColumn("_row", F.monotonically_increasing_id())
    )
    for name, model in models.items():
        rare_sums = (
            partial_sums.select("_row", F.explode(f"{name}.rare").alias("key"))
            .join(model.table, "key")
            .groupBy("_row")
            .agg(
                F.count_if(F.col("count") > 0).alias("_known"),
                F.sum("log10_p").alias("_log10_p"),
            )
        )
        totals = F.struct(
            F.col(f"{name}.events"),
            (F.col(f"{name}.known") + F.zeroifnull("_known")).alias("known"),
            (F.col(f"{name}.log10_p") + F.zeroifnull("_log10_p")).alias("log10_p"),
        )
        result_df = (
            result_df.join(rare_sums, "_row", "left")
            .withColumn(name, totals)
            .select(*partial_sums.columns)
        )
    return result_df.drop("_row")


class _EventCounter:
    """Per-task counts of distinct event ``keys`` in either training or non-training texts."""

    def __init__(self, training: bool) -> None:
        self.training = training
        self.keys = self._times = np.zeros(0, np.int64)

    def add(self, events: np.ndarray) -> None:
        keys, counts = np.unique(events, return_counts=True)
        keys = np.concatenate([self.keys, keys])
        counts = np.concatenate([self._times, counts])
        # A stable sort merges the two sorted runs in linear time.
        order = keys.argsort(kind="stable")
        keys = keys[order]
        group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        self.keys, self._times = keys[group_starts], np.add.reduceat(
            counts[order], group_starts
        )

    def flush(self) -> pa.RecordBatch:
        keys, counts = self.keys, self._times
        self.keys = self._times = np.zeros(0, np.int64)
        return pa.record_batch(
            {"key": keys, "frequency": counts, "count": counts * self.training}
        )


class _FrequentEventIndex(NamedTuple):
    """Frequent events sorted by key. ``slots`` maps a key's hash to a candidate position."""

    keys: np.ndarray
    log10_p: np.ndarray
    known: np.ndarray
    slots: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's position in the index, and the input positions of missing keys."""
        positions = self.slots.take(_hash_to_slot(keys)).astype(np.int64)
        if not len(self.keys):
            return positions, np.arange(len(keys))
        misses = np.flatnonzero(self.keys.take(positions) != keys)
        positions[misses] = np.searchsorted(self.keys[:-1], keys[misses])
        return positions, misses[self.keys[positions[misses]] != keys[misses]]


def _hash_to_slot(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_RATIO >> 64 - _SLOT_BITS).view(np.int64)


def _build_frequent_event_index(table: DataFrame, limit: int) -> _FrequentEventIndex:
    """Index up to ``limit`` frequent events, using a histogram cutoff to avoid a full sort."""
    frequency_bucket = F.floor(8 * F.log2("frequency"))
    min_bucket, remaining = float("inf"), limit
    for bucket, size in sorted(
        table.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if size > remaining:
            break
        min_bucket, remaining = bucket, remaining - size
    frequent_df = table.filter(frequency_bucket >= min_bucket).select(
        "key", "log10_p", F.col("count") > 0, "frequency"
    )
    keys, log10_p, known, frequency = (
        column.to_numpy() for column in frequent_df.toArrow().sort_by("key")
    )

    # Write in ascending frequency order so the most frequent key keeps the slot on a collision.
    slots = np.zeros(2**_SLOT_BITS, np.int32)
    frequency_order = frequency.argsort()
    slots[_hash_to_slot(keys[frequency_order])] = frequency_order
    return _FrequentEventIndex(keys, log10_p, known, slots)


def _compute_partial_sums(
    keys: np.ndarray, offsets: np.ndarray, index: _FrequentEventIndex
) -> pa.StructArray:
    """Return each text's sums over the events in ``index``, plus the keys of its other events."""
    positions, rare_indices = index.find(keys)

    def sum_per_text(column: np.ndarray, dtype: type) -> np.ndarray:
        values = column.take(positions) if len(column) else np.zeros(len(keys), dtype)
        values[rare_indices] = 0
        return np.add.reduceat(values, offsets[:-1], dtype=dtype)

    rare_keys = pa.ListArray.from_arrays(
        np.searchsorted(rare_indices, offsets), keys[rare_indices]
    )
    sums = sum_per_text(index.known, np.int64), sum_per_text(index.log10_p, float)
    return pa.StructArray.from_arrays(
        [np.diff(offsets), *sums, rare_keys], ["events", "known", "log10_p", "rare"]
    )
