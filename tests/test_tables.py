"""Tests for table storage layout, overwrites, crash recovery and schema evolution."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.frames import create_local_frame
from skyledger.sources.folders import Folder, get_shared_folder
from skyledger.sources.layout import Layout, SchemaChangeError
from skyledger.sources.merge import upsert
from skyledger.sources.tables import Table
from tests.support.compare import bag, data_files, settings
from tests.support.faults import stopping

SCHEMA = "year int, id long, value string"
ROWS = [(2001, 2, "b"), (2001, 1, "a"), (2002, 3, "c"), (2003, 4, None)]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), Layout(("id",), "year", "year"))
    table.overwrite(create_local_frame(spark, ROWS, SCHEMA))
    return table


def test_rows_are_stored_partitioned_sorted_and_compressed(spark, table):
    (file,) = data_files(table, "year=2001")
    assert pq.ParquetFile(file).read()["id"].to_pylist() == [1, 2]
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
    assert bag(Table(spark, table.folder.path).read()) == Counter(ROWS)


def test_skewed_partition_is_written_by_multiple_tasks(spark, table):
    year = F.when(F.col("id") % 3 == 0, 2000).otherwise(F.col("id") % 20)
    skewed_df = spark.range(90_000, numPartitions=8).select(year.alias("year"), "id")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        table.overwrite(skewed_df)
    assert len(data_files(table, "year=2000")) > 1


def test_overwrite_replaces_all_existing_rows(spark, table):
    table.overwrite(create_local_frame(spark, [(2002, 9, "z")], SCHEMA))
    assert bag(table.read()) == {(2002, 9, "z"): 1}
    table.overwrite(create_local_frame(spark, [], SCHEMA))
    assert table.partitions() == []
    assert table.read().columns == ["year", "id", "value"]


def test_failed_overwrite_preserves_existing_rows(spark, table):
    invalid_df = create_local_frame(spark, ROWS, SCHEMA).withColumn(
        "id", F.col("value").cast("long")
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        table.overwrite(invalid_df.withColumnRenamed("value", "renamed"))
    assert bag(table.read()) == Counter(ROWS)


def test_failed_initial_write_does_not_create_table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "new"))
    with stopping(Table, "_write", after=True):
        table.overwrite(spark.range(2))
    assert not table.exists()
    table.overwrite(spark.range(1))
    assert bag(table.read()) == {0: 1}


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, table):
    (file,) = data_files(table, "year=2002")
    orphaned_task_dir = Path(
        table.data_path, "_temporary/0/task_1_0001_m_000000/year=2002"
    )
    orphaned_task_dir.mkdir(parents=True)
    (orphaned_task_dir / "part-killed.parquet").write_bytes(file.read_bytes())

    table.append(create_local_frame(spark, [(2004, 5, "e")], SCHEMA))

    assert sorted(bag(table.read(), "id").elements()) == [1, 2, 3, 4, 5]


def test_only_specified_partitions_are_replaced(spark, table):
    files_before = data_files(table, "year=2003")
    table.replace_partitions(
        create_local_frame(spark, [(2001, 9, "z")], SCHEMA), [2001, 2002]
    )
    assert bag(table.read()) == Counter([(2001, 9, "z"), ROWS[-1]])
    assert data_files(table, "year=2003") == files_before
    assert not data_files(table, "year=2002")


@pytest.mark.parametrize(
    ("owner", "method", "call"),
    [(Table, "_discard", 1), *((Folder, "rename", call) for call in (2, 3, 4, 5))],
)
def test_interrupted_rewrite_is_completed_before_next_write(
    spark, table, owner, method, call
):
    # Fail at each step after journaling, even between removing old files and moving new ones in.
    with stopping(owner, method, at_call=call):
        table.rewrite_partitions(
            table.read().filter("id > 1 AND id <> 3"), [2001, 2002, 2003]
        )

    table.append(create_local_frame(spark, [(2001, 7, "new")], SCHEMA))
    table.recover()

    assert sorted(bag(table.read(), "id").elements()) == [2, 4, 7]


def test_completed_rewrite_cleans_up_temporary_files(table):
    table.rewrite_partitions(table.read([2001]), [2001])
    assert set(Path(table.folder.path).rglob("*.parquet")) == data_files(table)


def test_rewrite_moves_staged_files_without_copying(table):
    with stopping(Table, "_apply"):
        table.rewrite_partitions(table.read(), table.partitions())
    staged_inodes = {
        file.stat().st_ino
        for file in Path(table.folder.path).glob("rewrite-*/**/*.parquet")
    }
    table.recover()
    assert {file.stat().st_ino for file in data_files(table)} == staged_inodes
    assert pq.read_table(table.data_path).num_rows == len(ROWS)


def test_upsert_replaces_by_key_and_skips_other_partitions(spark, table):
    files_before = data_files(table, "year=2002")
    upsert(
        table,
        create_local_frame(spark, [(2001, 1, "A"), (2004, 5, "e")], SCHEMA),
        ["year", "id"],
    )
    assert bag(table.read(), "value") == Counter(["A", "b", "c", None, "e"])
    assert data_files(table, "year=2002") == files_before


def test_added_column_returns_default_without_rewriting_files(spark, table):
    files_before = data_files(table)
    table.evolve(StructType.fromDDL(f"{SCHEMA}, flag string"), {"flag": "none"})
    assert data_files(table) == files_before

    table.append(
        create_local_frame(spark, [(2001, 5, "e", "ok")], f"{SCHEMA}, flag string")
    )
    table.append(create_local_frame(spark, [(2001, 6, "f")], SCHEMA))
    assert bag(table.read(), "flag") == {"none": 5, "ok": 1}


@pytest.mark.parametrize(
    "columns",
    [
        "year int, id long",
        "year int, id long, renamed string",
        "year int, id string, value string",
        f"{SCHEMA}, without_default string",
    ],
)
def test_breaking_schema_changes_are_rejected(table, columns):
    with pytest.raises(SchemaChangeError):
        table.evolve(StructType.fromDDL(columns), {"renamed": ""})
    assert bag(table.read()) == Counter(ROWS)


def test_directory_with_unmanaged_files_is_not_modified(spark, tmp_path):
    unmanaged_file = tmp_path / "data" / "part=0" / "precious.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).overwrite(spark.range(1))
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).clear_partitions([0])
    assert unmanaged_file.read_text() == "keep"


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert get_shared_folder(spark).path == spark.conf.get("spark.checkpoint.dir")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
