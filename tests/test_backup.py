"""Tests for creating and restoring backup snapshots."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StringType

from skyledger.lifecycle import queries
from skyledger.lifecycle.backup import BackupError, BackupStore, reconcile
from skyledger.lifecycle.maintenance import drop_year
from skyledger.lifecycle.sql import INCREMENTAL_BACKUP_ROWS
from skyledger.models.sql import GLOBAL_TEMPERATURE_YEARLY, STATION_YEARLY
from skyledger.plans.registry import HISTORY, LANDED
from skyledger.plans.warehouse import Warehouse
from skyledger.quality.sql import ROW_COUNTS
from skyledger.schemas import DEAD_LETTER, LANDED_OBSERVATION, OBSERVATION
from skyledger.sources.tables import Table
from skyledger.streaming.landing import add_message_field
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    bag,
    data_files,
    settings,
    sql_rows,
)
from tests.support.faults import stopping
from tests.support.rows import make_large_history, make_df, landed, observation


@pytest.fixture
def backups(spark, warehouse, tmp_path):
    """Return a store with a 'monday' snapshot of a regular, a schema-evolved and an empty table."""
    warehouse.store(HISTORY, make_df(spark, [observation()] * 2, OBSERVATION))
    warehouse.store(LANDED, make_df(spark, [landed()], LANDED_OBSERVATION))
    add_message_field(warehouse.table(LANDED), "quality_flag", StringType(), "")
    warehouse.table("dead_letters").create(DEAD_LETTER)
    backups = BackupStore(spark, str(tmp_path / "backups"))
    backups.create("monday", warehouse)
    return backups


def test_backup_and_restore_preserves_all_rows(spark, delivery):
    expected_sql = f"""
        SELECT table_name, row_count AS rows_backed_up, row_count AS rows_restored,
               0 AS mismatched_rows
        FROM ({ROW_COUNTS}
              UNION ALL SELECT 'station_yearly', count(*) FROM ({STATION_YEARLY})
              UNION ALL SELECT 'global_temperature_yearly', count(*)
                        FROM ({GLOBAL_TEMPERATURE_YEARLY}))"""
    assert_matches_sql(
        queries.backup_and_restore(spark, delivery), delivery, expected_sql
    )


def test_restored_tables_keep_their_definitions(spark, warehouse, backups, tmp_path):
    restored = Warehouse(spark, str(tmp_path / "restored"))
    assert backups.restore("monday", restored) == {
        HISTORY: 2,
        LANDED: 1,
        "dead_letters": 0,
    }
    for name in warehouse.stored_tables():
        assert restored.table(name).definition() == warehouse.table(name).definition()


def test_restoring_one_table_leaves_other_tables_unchanged(spark, warehouse, backups):
    warehouse.store(
        HISTORY, make_df(spark, [observation(obs_date=date(1901, 1, 1))], OBSERVATION)
    )
    warehouse.table(LANDED).append(make_df(spark, [landed(1)], LANDED_OBSERVATION))

    backups.restore("monday", warehouse, [HISTORY])

    diff_df = reconcile(backups.open("monday"), warehouse, [HISTORY, LANDED])
    assert set(bag(diff_df, "table_name", "mismatched_rows")) == {
        (HISTORY, 0),
        (LANDED, 1),
    }


def test_interrupted_snapshot_is_not_listed_until_retried(warehouse, backups):
    with stopping(Table, "copy_from", after=True):
        backups.create("tuesday", warehouse, [HISTORY])
    assert set(bag(backups.snapshots(), "snapshot")) == {"monday"}
    with pytest.raises(BackupError, match="no complete snapshot"):
        backups.restore("tuesday", warehouse)

    backups.create("tuesday", warehouse, [HISTORY])
    snapshots = bag(backups.snapshots(), "snapshot", "table_count", "row_count")
    assert set(snapshots) == {("monday", 3, 3), ("tuesday", 1, 2)}


def test_backup_rejects_table_with_pending_rewrite(warehouse, backups):
    history = warehouse.table(HISTORY)
    with stopping(Table, "_apply"):
        history.rewrite_partitions(history.read(), history.partitions())
    with pytest.raises(BackupError, match="middle of a rewrite"):
        backups.create("tuesday", warehouse, [HISTORY])


def test_restoring_corrupt_snapshot_fails_without_overwriting_data(warehouse, backups):
    for file in data_files(backups.open("monday").table(HISTORY)):
        file.unlink()
    with pytest.raises(BackupError, match="has 0 rows in the snapshot"):
        backups.restore("monday", warehouse)
    assert warehouse.read(HISTORY).count() == 2


def test_backup_fails_on_row_count_mismatch(warehouse, backups, monkeypatch):
    copy_from = Table.copy_from
    monkeypatch.setattr(
        Table, "copy_from", lambda self, src, df: copy_from(self, src, df.limit(1))
    )
    with pytest.raises(BackupError, match="has 1 rows in the snapshot tuesday"):
        backups.create("tuesday", warehouse, [HISTORY])
    assert set(bag(backups.snapshots(), "snapshot")) == {"monday"}


def test_incremental_backups_store_only_changes_and_restore_point_in_time(
    spark, warehouse, backups
):
    def append_landed_rows(*offsets):
        rows = [
            landed(offset, obs_date=date(2000 + offset % 2, 1, 1)) for offset in offsets
        ]
        table.append(make_df(spark, rows, LANDED_OBSERVATION))

    table = warehouse.table(LANDED)
    append_landed_rows(1, 2)
    backups.create("tuesday", warehouse, since="monday")
    expected_rows = {"tuesday": bag(table.read())}
    drop_year(table, 2000)
    add_message_field(table, "sensor", StringType(), "old")
    append_landed_rows(4)
    backups.create("wednesday", warehouse, since="tuesday")
    expected_rows["wednesday"] = bag(table.read())

    for name, offsets in {"tuesday": {1, 2}, "wednesday": {4}}.items():
        assert set(bag(backups.open(name).read(LANDED), "topic_offset")) == offsets
        assert not data_files(backups.open(name).table(HISTORY))
        restored = Warehouse(spark, f"{warehouse.root}-{name}")
        assert backups.restore(name, restored)[HISTORY] == 2
        assert bag(restored.read(LANDED)) == expected_rows[name]


def test_incremental_backup_query_matches_reference_sql(spark, delivery):
    backup_rows = queries.incremental_backup(spark, delivery).collect()
    assert_same_rows(
        [row[:5] for row in backup_rows], sql_rows(delivery, INCREMENTAL_BACKUP_ROWS)
    )
    history_increments = [
        row for row in backup_rows if row[1:3] == (HISTORY, "incremental")
    ]
    assert [row.bytes_added for row in history_increments] == [0] * 4


@pytest.mark.parametrize("name", ["monday", "../outside", ""])
def test_backup_rejects_duplicate_and_unsafe_snapshot_names(warehouse, backups, name):
    with pytest.raises(BackupError):
        backups.create(name, warehouse)


def test_backup_and_restore_split_large_file_across_tasks(spark, warehouse, tmp_path):
    warehouse.table(HISTORY).append(
        make_large_history(spark).coalesce(1), shuffle=False
    )
    backups = BackupStore(spark, str(tmp_path / "backups"))
    restored = Warehouse(spark, str(tmp_path / "restored"))
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        backups.create("monday", warehouse)
        assert backups.restore("monday", restored) == {HISTORY: 20_000}
    for warehouse_copy in (backups.open("monday"), restored):
        files = data_files(warehouse_copy.table(HISTORY))
        assert max(pq.read_metadata(file).num_rows for file in files) <= 10_000
