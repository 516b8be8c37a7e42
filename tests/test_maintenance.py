"""Tests for retention, compaction, dropping year partitions and storage reports."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.ingest.sql import ROWS_PER_YEAR
from skyledger.lifecycle import queries, sql, storage
from skyledger.lifecycle.maintenance import (
    compact,
    drop_year,
    expire_rows,
    reclaim_space,
)
from skyledger.models.sql import GLOBAL_TEMPERATURE_YEARLY, STATION_YEARLY
from skyledger.plans.registry import HISTORY, LANDED
from skyledger.quality.sql import ROW_COUNTS
from skyledger.schemas import LANDED_OBSERVATION, OBSERVATION
from skyledger.sources.tables import Table
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    bag,
    data_files,
    sql_rows,
)
from tests.support.faults import stopping
from tests.support.rows import NOW, ago, make_df, landed


@pytest.fixture
def fragmented(spark, warehouse):
    """Return a table built from four daily appends to 2020 and 2021; the first also covers 2019."""
    table = warehouse.table(LANDED)
    for age_days, station_id in zip((4, 3, 2, 1), "DBCA", strict=True):
        rows = [
            landed(
                age_days, station_id, date(year, 1, 1), ingested_at=ago(days=age_days)
            )
            for year in range(2019 if age_days == 4 else 2020, 2022)
        ]
        table.append(make_df(spark, rows * 2, LANDED_OBSERVATION))
    return table


def test_compaction_preserves_rows_in_fewer_sorted_files(fragmented):
    original_rows = bag(fragmented.read())
    already_compacted_files = data_files(fragmented, "year=2019")

    report_df = compact(fragmented)

    file_counts = set(bag(report_df, "partition", "files_before", "files_after"))
    assert file_counts == {(2019, 1, 1), (2020, 4, 1), (2021, 4, 1)}
    assert bag(fragmented.read()) == original_rows
    assert data_files(fragmented, "year=2019") == already_compacted_files
    (file,) = data_files(fragmented, "year=2020")
    assert "".join(pq.ParquetFile(file).read()["station_id"].to_pylist()) == "AABBCCDD"


def test_compaction_splits_large_partition_into_balanced_files(
    spark, sample, warehouse
):
    skewed_df = spark.read.parquet(f"{sample}/{LANDED}.parquet").selectExpr(
        "* EXCEPT (station_id, obs_date)",
        "'HOT' AS station_id",
        "DATE '2020-01-01' AS obs_date",
    )
    table = warehouse.table(LANDED)
    table.append(skewed_df.repartition(12), shuffle=False)
    total_bytes = sum(file.stat().st_size for file in data_files(table))

    compact(table, target_file_bytes=total_bytes // 4 + 1)

    row_counts = [pq.read_metadata(file).num_rows for file in data_files(table)]
    assert 1 < len(row_counts) <= 4
    assert max(row_counts) < 0.6 * sum(row_counts)
    assert bag(table.read()) == bag(skewed_df)


@pytest.mark.parametrize(("step", "call"), [("_write", 1), ("_discard", 2)])
@pytest.mark.parametrize("written", [False, True])
def test_interrupted_retention_preserves_unexpired_rows(
    fragmented, step, call, written
):
    unexpired_rows = bag(fragmented.read().filter("topic_offset < 3"))
    with stopping(Table, step, after=written, at_call=call):
        expire_rows(fragmented, timedelta(days=3), NOW)
    expire_rows(fragmented, timedelta(days=3), NOW)

    assert bag(fragmented.read()) == unexpired_rows
    assert sorted(file.parent.name for file in data_files(fragmented)) == [
        "year=2020",
        "year=2021",
    ]


def test_drop_year_is_idempotent_and_ignores_missing_partitions(fragmented):
    expected_files = data_files(fragmented) - data_files(fragmented, "year=2020")
    for year in (2020, 2020, 1999):
        drop_year(fragmented, year)
    assert data_files(fragmented) == expected_files


def test_drop_year_rejects_table_partitioned_by_decade(spark, warehouse):
    warehouse.store(
        "station_yearly", spark.sql("SELECT 'A' AS station_id, 2005 AS year")
    )
    with pytest.raises(ValueError, match="not partitioned by year"):
        drop_year(warehouse.table("station_yearly"), 2000)


def test_retention_report_matches_reference_sql(spark, delivery):
    report_df = queries.retention_cleanup(spark, delivery)
    row_counts_df = report_df.drop("file_count", "total_bytes")
    assert_matches_sql(row_counts_df, delivery, sql.RETENTION_CLEANUP_ROWS)
    for row in report_df.collect():
        assert bool(row.rows_kept) == bool(row.file_count) == bool(row.total_bytes)


def test_reclaim_space_drops_oldest_years_until_within_target(spark, delivery):
    years = sorted(queries.reclaim_disk_space(spark, delivery).collect())
    assert_same_rows(
        [row[:3] for row in years], sql_rows(delivery, sql.RECLAIM_DISK_SPACE_ROWS)
    )
    if unexpired := [row for row in years if row.outcome != "expired"]:
        dropped = [row for row in unexpired if row.outcome == "dropped"]
        size = sum(row.bytes_after for row in unexpired)
        capacity = unexpired[0].capacity_bytes
        assert dropped == unexpired[: len(dropped)]
        assert capacity == sum(row.bytes_cleaned for row in unexpired)
        assert size <= 0.8 * capacity < size + dropped[-1].bytes_cleaned


def test_reclaim_space_recovers_after_interruption(fragmented):
    compact(fragmented)
    capacity = 2 * sum(
        file.stat().st_size for file in data_files(fragmented, "year=2021")
    )
    expected_files = data_files(fragmented, "year=2021")
    with stopping(Table, "_apply"):
        reclaim_space(fragmented, NOW, capacity)
    assert bag(reclaim_space(fragmented, NOW, capacity), "outcome") == {"kept": 1}
    assert data_files(fragmented) == expected_files


def test_storage_reports_accept_table_name(spark, warehouse, fragmented):
    assert queries.partition_stats(spark, warehouse, LANDED).count() == 3
    assert queries.table_compression(spark, warehouse, LANDED).first()[:2] == (
        LANDED,
        18,
    )


def test_partition_stats_count_rows_per_year(spark, delivery):
    stats_df = queries.partition_stats(spark, delivery).select("year", "row_count")
    assert_matches_sql(
        stats_df, delivery, f"SELECT year, row_count FROM ({ROWS_PER_YEAR})"
    )


def test_partition_stats_match_files_on_disk(fragmented):
    for row in storage.partition_stats(fragmented).collect():
        file_sizes = [
            file.stat().st_size for file in data_files(fragmented, f"year={row.year}")
        ]
        assert (row.file_count, row.total_bytes) == (len(file_sizes), sum(file_sizes))
        assert row.bytes_per_row == round(sum(file_sizes) / row.row_count, 1)
        assert row.disk_size == f"{sum(file_sizes) / 1024:.2f} KiB"


def test_table_inventory_covers_all_layers(spark, delivery):
    inventory = queries.table_inventory(spark, delivery).collect()
    reference_sql = f"""
        SELECT 'raw', * FROM ({ROW_COUNTS})
        UNION ALL SELECT 'staging', 'station_yearly', count(*) FROM ({STATION_YEARLY})
        UNION ALL SELECT 'marts', 'global_temperature_yearly', count(*)
                  FROM ({GLOBAL_TEMPERATURE_YEARLY})"""
    assert_same_rows([row[:3] for row in inventory], sql_rows(delivery, reference_sql))
    assert all(row.total_bytes > 0 for row in inventory if row.row_count)


def test_column_sizes_sum_to_table_size(spark, delivery):
    file = Path(delivery, f"{HISTORY}.parquet")
    column_stats = queries.column_compression(spark, delivery).collect()
    (table_stats,) = queries.table_compression(spark, delivery).collect()

    column_types = {row.column_name: row.column_type for row in column_stats}
    assert (len(column_stats), set(column_types)) == (15, set(OBSERVATION.names))
    assert column_types["location"] == "struct<lon:double,lat:double>"
    assert {row.row_count for row in column_stats} == {
        table_stats.total_rows,
        pq.read_metadata(file).num_rows,
    }
    assert table_stats.uncompressed_bytes == sum(
        row.uncompressed_bytes for row in column_stats
    )
    assert table_stats.compressed_bytes == sum(
        row.compressed_bytes for row in column_stats
    )
    assert table_stats.compressed_bytes <= file.stat().st_size


def test_column_sizes_include_all_files_of_stored_table(spark, fragmented, tmp_path):
    table_copy = Table(spark, str(tmp_path / "a folder, 100% odd"))
    table_copy.copy_from(fragmented)
    sizes_df = storage.column_compression(
        spark, table_copy.data_path, LANDED_OBSERVATION
    )
    column_stats = sizes_df.filter("column_name = 'station_id'").first()

    chunks = [
        pq.read_metadata(file).row_group(0).column(0) for file in data_files(table_copy)
    ]
    assert (column_stats.row_count, column_stats.codec_name) == (18, "ZSTD")
    assert column_stats.compressed_bytes == sum(
        chunk.total_compressed_size for chunk in chunks
    )


def test_codec_comparison_flags_one_smallest_per_column_and_removes_temp_files(
    spark, delivery
):
    rows = queries.codec_comparison(spark, delivery).collect()
    row_count = pq.read_metadata(f"{delivery}/{HISTORY}.parquet").num_rows

    assert len(rows) == (15 * len(storage.CODEC_SETTINGS) if row_count else 0)
    min_bytes_by_column = {
        row.column_name: row.compressed_bytes for row in rows if row.is_smallest
    }
    assert sum(row.is_smallest for row in rows) == len(min_bytes_by_column)
    for row in rows:
        assert row.row_count == row_count
        assert row.compressed_bytes >= min_bytes_by_column[row.column_name]
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("codecs-*"))
