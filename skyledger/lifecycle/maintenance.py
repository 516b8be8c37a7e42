"""Compact tables, apply retention and drop years, modifying only the affected partitions."""

import logging
import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.functions.clock import within_last
from skyledger.lifecycle.storage import partition_files, partition_rows, partition_stats
from skyledger.operators.frames import (
    map_concurrently,
    create_local_frame,
    union_labelled,
)
from skyledger.plans.registry import LANDED
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.tables import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 1024**2
# Duplicate rows compress to almost nothing, so a byte target alone would not bound a writer's work.
TARGET_FILE_ROWS = 30_000_000

# Retention period per table, measured from ingestion time rather than observation date.
RETENTION = {LANDED: timedelta(days=90), "dead_letters": timedelta(days=30)}

# Maximum fraction of its capacity that a table may use.
MAX_USAGE_RATIO = Fraction(4, 5)

_RECLAIM_REPORT_SCHEMA = (
    "year int, rows_before long, rows_cleaned long, rows_after long, bytes_before long,"
    " bytes_cleaned long, bytes_after long, capacity_bytes long, outcome string"
)


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact each partition's small files into sorted files of about ``target_file_bytes``.

    Returns ``files_before``, ``files_after`` and ``bytes_after`` for each ``partition``. Log tables
    are rejected because their streaming readers would reprocess all the rewritten files.
    """
    if table.definition().layout.partition_column == "topic_partition":
        raise ValueError(
            f"{table.folder.path} is a log that streams follow, and is not rewritten"
        )
    stats_before = _filter_and_compact(table, F.lit(True), target_file_bytes)
    stats_after = partition_files(table).toDF("partition", "files_after", "bytes_after")
    file_counts = [(row.partition, row.file_count) for row in stats_before]
    return create_local_frame(
        table.spark, file_counts, "partition int, files_before long"
    ).join(stats_after, "partition")


def expire_rows(
    table: Table,
    retention: timedelta,
    now: datetime,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Delete rows ingested at least ``retention`` ago, and compact in the same pass.

    Returns the remaining row and file statistics for each previously non-empty ``partition``.
    """
    stats_before = _filter_and_compact(
        table, within_last("ingested_at", retention, now), target_file_bytes
    )
    stats_after = partition_rows(table, F.min("ingested_at").alias("oldest_kept_at"))
    row_counts = [(row.partition, row.row_count) for row in stats_before]
    return (
        create_local_frame(table.spark, row_counts, "partition int, rows_before long")
        .join(
            stats_after.withColumnRenamed("row_count", "rows_kept"), "partition", "left"
        )
        .join(partition_files(table), "partition", "left")
        .fillna(0)
    )


def apply_retention(warehouse: Warehouse) -> DataFrame:
    """Expire rows in the landing and dead-letter tables and return a per-partition report."""

    def apply_table_retention(name: str) -> DataFrame:
        table = warehouse.ensure_stored(name)
        report = expire_rows(table, RETENTION[name], warehouse.now)
        is_partitioned = table.definition().layout.is_partitioned
        label = F.col("partition").cast("string") if is_partitioned else F.lit("all")
        return report.select(label.alias("partition_name"), "*").drop("partition")

    reports = map_concurrently(warehouse.spark, apply_table_retention, RETENTION)
    return union_labelled(dict(zip(RETENTION, reports, strict=True)), "table_name")


def drop_year(table: Table, year: int) -> None:
    """Drop one observation year's partition without reading or rewriting the others."""
    if table.definition().layout.partition_column != "year":
        raise ValueError(f"{table.folder.path} is not partitioned by year")
    table.clear_partitions([year])


def reclaim_space(
    landing_table: Table, now: datetime, capacity_bytes: int | None = None
) -> DataFrame:
    """Expire and compact the landing table, then drop its oldest years to meet the size limit.

    The limit is 80% of ``capacity_bytes``, which defaults to the table's size after cleanup.
    Returns each year's ``outcome`` and its initial, post-cleanup and final row and byte counts.
    """
    landing_table.recover()
    stats_before = (
        partition_stats(landing_table)
        .select("year", "row_count", "total_bytes")
        .collect()
    )
    log.info(
        "%s holds (year, rows, bytes) %s",
        landing_table.data_path,
        sorted(map(tuple, stats_before)),
    )
    retention_report = expire_rows(landing_table, RETENTION[LANDED], now).collect()
    cleaned_stats = {
        row.partition: (row.rows_kept, row.total_bytes) for row in retention_report
    }

    total_bytes = sum(year_bytes for _, year_bytes in cleaned_stats.values())
    capacity = total_bytes if capacity_bytes is None else capacity_bytes
    report_rows, years_to_drop = [], []
    for year, rows_before, bytes_before in sorted(stats_before):
        row_count, year_bytes = cleaned_stats[year]
        within_limit = total_bytes <= MAX_USAGE_RATIO * capacity
        if row_count and not within_limit:
            years_to_drop.append(year)
            total_bytes -= year_bytes
        outcome = "expired" if not row_count else "kept" if within_limit else "dropped"
        byte_counts = bytes_before, year_bytes, year_bytes * within_limit, capacity
        report_rows.append(
            (
                year,
                rows_before,
                row_count,
                row_count * within_limit,
                *byte_counts,
                outcome,
            )
        )
    if years_to_drop:
        # Use a rewrite so recovery completes an interrupted drop and reruns cannot pick other years.
        landing_table.rewrite_partitions(landing_table.read().limit(0), years_to_drop)
    return create_local_frame(landing_table.spark, report_rows, _RECLAIM_REPORT_SCHEMA)


def _filter_and_compact(
    table: Table, keep_predicate: Column, target_file_bytes: int
) -> Sequence[Row]:
    """Rewrite partitions that have rows to delete or too many files.

    Returns the statistics of all partitions from before the rewrite.
    """
    table.recover()
    row_counts = partition_rows(table, F.count_if(keep_predicate).alias("kept"))
    stats_before = row_counts.join(partition_files(table), "partition").collect()

    file_counts = {}
    for row in stats_before:
        retained_bytes = row.total_bytes * row.kept / row.row_count
        target_file_count = math.ceil(
            max(retained_bytes / target_file_bytes, row.kept / TARGET_FILE_ROWS)
        )
        if row.kept and (
            row.kept < row.row_count or target_file_count < row.file_count
        ):
            file_counts[row.partition] = target_file_count

    table.clear_partitions([row.partition for row in stats_before if not row.kept])
    if file_counts:
        table.rewrite_partitions(
            table.read(file_counts).filter(keep_predicate), file_counts, file_counts
        )
    log.info("rewrote %d partitions of %s", len(file_counts), table.data_path)
    return stats_before
