"""Tests that streaming output is independent of batch boundaries, arrival order and restarts."""

import itertools
import os
import shutil
import time
from collections import Counter
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import IntegerType, StringType

from skyledger.functions.clock import wall_clock
from skyledger.ingest.sql import DECODE_MESSAGES
from skyledger.lifecycle.backup import BackupStore
from skyledger.lifecycle.maintenance import compact, drop_year
from skyledger.plans.registry import LANDED, MESSAGES, TABLES
from skyledger.plans.streams import run_stream, start_stream
from skyledger.plans.warehouse import Warehouse
from skyledger.schemas import MESSAGE_ID
from skyledger.sources.layout import SchemaChangeError
from skyledger.sources.tables import Table
from skyledger.streaming import queries, sql
from skyledger.streaming.deadlines import DeadlineMonitor
from skyledger.streaming.landing import add_message_field
from skyledger.streaming.runs import StreamRunner, await_all, build_offset_filter
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    bag,
    run_duckdb,
    sql_rows,
)
from tests.support.faults import stopping
from tests.support.rows import (
    NOW,
    ago,
    make_df,
    landed,
    message,
    payload,
    delivery_report,
    write_file,
)

REJECTED_SQL = f"""
SELECT topic_partition, topic_offset, coalesce(msg_value, '') AS raw_message
FROM observation_messages ANTI JOIN ({DECODE_MESSAGES}) USING (topic_partition, topic_offset)
"""
DISTINCT_KEYS_SQL = (
    "SELECT DISTINCT msg_key FROM observation_messages WHERE msg_key IS NOT NULL"
)
UNKEYED_SQL = "SELECT topic_partition, topic_offset FROM observation_messages WHERE msg_key IS NULL"

# Stream name -> (input tables, {output table: SQL for its expected final contents}).
STREAM_CASES = {
    "landing": ([MESSAGES], {LANDED: sql.STREAM_INGEST, "dead_letters": REJECTED_SQL}),
    "deduplication": (
        [MESSAGES],
        {"unique_messages": DISTINCT_KEYS_SQL, "unkeyed_messages": UNKEYED_SQL},
    ),
    "throughput": ([MESSAGES], {"message_throughput": sql.STREAM_THROUGHPUT}),
    "alerts": ([MESSAGES], {"extreme_alerts": sql.STREAM_EXTREME_ALERTS}),
    "station_years": ([LANDED], {"live_station_yearly": sql.STREAM_STATION_YEARLY}),
    "deadlines": (
        ["delivery_reports", LANDED],
        {"missed_deadlines": sql.STREAM_LATE_MESSAGES},
    ),
}


@pytest.fixture
def deliver(warehouse):
    """Return a helper that adds a Parquet file to a source table in the warehouse."""
    file_ids = itertools.count()

    def add_file(table_name, *rows):
        path = Path(
            warehouse.root, f"{table_name}.parquet", f"{next(file_ids)}.parquet"
        )
        write_file(path, rows, TABLES[table_name].schema)

    return add_file


def write_shuffled_files(sample, warehouse, table_name, files):
    rows = pq.read_table(f"{sample}/{table_name}.parquet")
    table_dir = Path(warehouse.root, f"{table_name}.parquet")
    table_dir.mkdir(parents=True)
    shuffled_indices = np.random.default_rng(len(table_name)).permutation(len(rows))
    for file_id, chunk in enumerate(np.array_split(shuffled_indices, files)):
        pq.write_table(rows.take(chunk), table_dir / f"{file_id}.parquet")


def wait_until(condition, timeout_seconds=90):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.mark.parametrize("stream", STREAM_CASES)
def test_stream_handles_out_of_order_batches_and_crash_after_write(
    sample, warehouse, stream
):
    inputs, outputs = STREAM_CASES[stream]
    for name in inputs:
        write_shuffled_files(sample, warehouse, name, files=3)
    shutil.copy(f"{sample}/countries.parquet", warehouse.root)

    with stopping(Table, "_write", after=True, at_call=3):
        run_stream(warehouse, stream, files_per_batch=1)
    run_stream(warehouse, stream, files_per_batch=1)
    run_stream(warehouse, stream)

    for name, expected_sql in outputs.items():
        columns, _ = run_duckdb(sample, expected_sql)
        assert_matches_sql(
            warehouse.table(name).read().select(*columns), sample, expected_sql
        )


@pytest.mark.parametrize("stream", STREAM_CASES)
def test_stream_ingests_late_file_with_month_old_mtime(sample, warehouse, stream):
    inputs, outputs = STREAM_CASES[stream]
    for name in inputs:
        write_shuffled_files(sample, warehouse, name, files=2)
    shutil.copy(f"{sample}/countries.parquet", warehouse.root)
    late_file = Path(warehouse.root, f"{inputs[0]}.parquet", "1.parquet")
    os.utime(late_file, (time.time() - 30 * 86_400,) * 2)
    hidden_file = late_file.rename(late_file.with_name("_hidden"))

    run_stream(warehouse, stream)
    hidden_file.rename(late_file)
    run_stream(warehouse, stream)

    for name, expected_sql in outputs.items():
        columns, _ = run_duckdb(sample, expected_sql)
        assert_matches_sql(
            warehouse.table(name).read().select(*columns), sample, expected_sql
        )


def test_rejected_messages_are_dead_lettered_with_error_text(spark, delivery):
    rejected = queries.route_dead_letters(spark, delivery).collect()
    assert_same_rows([row[:3] for row in rejected], sql_rows(delivery, REJECTED_SQL))
    assert all(
        row.error_text and row.ingested_at == NOW.replace(tzinfo=None)
        for row in rejected
    )


def test_deduplication_keeps_one_source_message_per_key(spark, delivery):
    deduped_df = queries.stream_deduplicate(spark, delivery)
    messages = bag(
        spark.read.parquet(f"{delivery}/{MESSAGES}.parquet"), *deduped_df.columns
    )
    assert_matches_sql(deduped_df.select("msg_key"), delivery, DISTINCT_KEYS_SQL)
    assert bag(deduped_df) <= messages


@pytest.mark.parametrize("remember_for", [None, "1 hour"])
def test_deduplication_persists_state_and_keeps_late_keys(
    warehouse, deliver, remember_for
):
    batches = (
        [message(offset, msg_key="hot") for offset in range(3000)],
        [
            message(5000, msg_key="hot"),
            message(5001, msg_key="late", produced_at=ago(days=900)),
        ],
    )
    for rows in batches:
        deliver(MESSAGES, *rows)
        run_stream(warehouse, "deduplication", remember_for=remember_for)
    assert bag(warehouse.read("unique_messages"), "msg_key") == {"hot": 1, "late": 1}


@pytest.mark.parametrize(
    ("stream", "output"),
    [
        ("landing", LANDED),
        ("alerts", "extreme_alerts"),
        ("station_years", "live_station_yearly"),
    ],
)
def test_running_stream_ingests_current_day_readings_on_arrival(
    warehouse, deliver, stream, output
):
    deliver(MESSAGES)
    deliver("countries")
    warehouse.table(LANDED).create(TABLES[LANDED].schema)
    today = str(wall_clock().date())

    (query,) = start_stream(warehouse, stream, every="100 milliseconds")
    try:
        for offset, station_id in enumerate("AB"):
            reading = payload(station_id=station_id, date=today, tempMax=500)
            deliver(MESSAGES, message(offset, reading))
            if stream == "station_years":
                run_stream(warehouse, "landing")
            query.processAllAvailable()
    finally:
        query.stop()

    assert bag(warehouse.read(output), "station_id") == {"A": 1, "B": 1}


def test_station_years_stream_does_not_double_count_after_compaction(
    warehouse, deliver
):
    for offset in range(2):
        deliver(MESSAGES, message(offset, payload()))
        run_stream(warehouse, "landing")
    run_stream(warehouse, "station_years")
    compact(warehouse.table(LANDED))
    run_stream(warehouse, "station_years")
    assert bag(warehouse.read("live_station_yearly"), "observation_days") == {2: 1}


def test_station_years_stream_stays_in_sync_after_source_rewrites(
    spark, sample, warehouse
):
    def run_and_assert_in_sync(predicate="true"):
        run_stream(warehouse, "station_years")
        expected_sql = f"SELECT * FROM ({sql.STREAM_STATION_YEARLY}) WHERE {predicate}"
        assert_matches_sql(warehouse.read("live_station_yearly"), sample, expected_sql)

    table = warehouse.table(LANDED)
    landed_df = Warehouse(spark, sample).read(LANDED)
    table.append(landed_df.filter("topic_offset % 2 = 0"))
    run_stream(warehouse, "station_years")
    table.append(landed_df.filter("topic_offset % 2 = 1"))
    run_and_assert_in_sync()
    compact(table)
    drop_year(table, 2020)
    run_and_assert_in_sync("year <> 2020")


def test_source_rewrite_fails_running_stream_before_double_counting(spark, warehouse):
    table = warehouse.table(LANDED)
    table.append(make_df(spark, [landed()], TABLES[LANDED].schema))
    (query,) = start_stream(warehouse, "station_years", every="100 milliseconds")
    try:
        query.processAllAvailable()
        table.rewrite_partitions(table.read(), table.partitions())
        wait_until(query.exception)
    finally:
        query.stop()
    assert bag(warehouse.read("live_station_yearly"), "observation_days") == {1: 1}


def test_restored_log_is_not_reingested_and_rejects_compaction(
    spark, warehouse, tmp_path
):
    def append_and_ingest(target, *messages):
        target.table(MESSAGES).append(make_df(spark, messages, TABLES[MESSAGES].schema))
        run_stream(target, "landing", files_per_batch=1)

    append_and_ingest(
        warehouse, message(0, payload()), message(1, "not JSON"), message(3, payload())
    )
    backups = BackupStore(spark, f"{tmp_path}/backups")
    restored = Warehouse(spark, f"{tmp_path}/new")
    backups.create("monday", warehouse)
    backups.restore("monday", restored)
    with pytest.raises(ValueError, match="a log that streams follow"):
        compact(restored.table(MESSAGES))

    append_and_ingest(restored, message(2, payload()), message(4, payload()))

    assert bag(restored.read(LANDED), "topic_offset") == Counter([0, 2, 3, 4])
    assert bag(restored.read("dead_letters"), "topic_offset") == {1: 1}


def test_deduplication_keeps_one_state_row_per_key_and_pre_aggregates_hot_keys(
    warehouse, deliver
):
    deliver(
        MESSAGES,
        *(message(offset, msg_key=f"key-{offset % 3}") for offset in range(3000)),
    )
    keyed_query, unkeyed_query = start_stream(warehouse, "deduplication")
    await_all([keyed_query, unkeyed_query])
    (state,) = keyed_query.recentProgress[0].stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        3,
        0,
    )


def test_field_added_between_runs_is_populated_for_new_messages_only(
    warehouse, deliver
):
    table = warehouse.table(LANDED)
    deliver(MESSAGES, message(0, payload(qualityFlag="early", sensorCount=1)))
    run_stream(warehouse, "landing")

    add_message_field(table, "quality_flag", StringType(), "")
    add_message_field(table, "quality_flag", StringType(), "")
    add_message_field(table, "sensor_count", IntegerType(), -1)
    with pytest.raises(SchemaChangeError):
        add_message_field(table, "temp_max", StringType(), "")
    deliver(MESSAGES, message(1, payload(qualityFlag="ok", sensorCount=3)))
    deliver(MESSAGES, message(2, payload(qualityFlag=3, sensorCount="ok")))
    run_stream(warehouse, "landing")

    actual = bag(table.read(), "topic_offset", "quality_flag", "sensor_count")
    assert actual == Counter([(0, "", -1), (1, "ok", 3), (2, "", -1)])


def test_deadline_stays_open_until_message_lands_or_times_out(warehouse, deliver):
    def get_offsets(table_name):
        return sorted(bag(warehouse.read(table_name), "topic_offset").elements())

    deliver(LANDED, landed(0, ingested_at=ago(seconds=50)))
    deliver(
        "delivery_reports",
        delivery_report(1, ago(seconds=60)),
        delivery_report(2, ago(seconds=60)),
    )
    run_stream(warehouse, "deadlines")
    assert (get_offsets("open_deadlines"), get_offsets("missed_deadlines")) == (
        [1, 2],
        [],
    )

    deliver(LANDED, landed(1, ingested_at=NOW))
    deliver("delivery_reports", delivery_report(0, ago(seconds=60)))
    run_stream(warehouse, "deadlines")
    assert 1 not in get_offsets("open_deadlines")

    warehouse.now += timedelta(seconds=240)
    run_stream(warehouse, "deadlines")
    assert (get_offsets("open_deadlines"), get_offsets("missed_deadlines")) == ([], [2])


def test_running_monitor_flags_missed_deadlines_while_both_streams_are_idle(
    warehouse, deliver
):
    deliver(LANDED)
    deliver("delivery_reports", delivery_report(1, NOW))
    pending = warehouse.table("open_deadlines")
    missed = warehouse.table("missed_deadlines")
    runner = StreamRunner(
        warehouse.checkpoint_path("deadlines"), "1 second", lambda: warehouse.now
    )
    monitor = DeadlineMonitor(lambda: warehouse.read(LANDED), pending, missed, runner)

    query = monitor.start(
        warehouse.stream("delivery_reports"), warehouse.stream(LANDED)
    )
    try:
        wait_until(lambda: query.recentProgress)
        assert not missed.partitions()
        warehouse.now += timedelta(minutes=5)
        wait_until(missed.partitions)
    finally:
        query.stop()
    run_stream(warehouse, "deadlines")
    assert bag(missed.read(), "topic_offset") == {1: 1}


@pytest.mark.parametrize("partitions", [0, 3, 500])
def test_offset_filter_selects_batch_messages_for_any_partition_count(
    spark, partitions
):
    schema = TABLES["delivery_reports"].schema
    batch_df = make_df(
        spark, [delivery_report(1000 + n, NOW, n) for n in range(partitions)], schema
    )
    older_df = make_df(spark, [delivery_report(5, NOW, n) for n in range(500)], schema)
    filtered_df = batch_df.union(older_df).filter(build_offset_filter(batch_df))
    assert bag(filtered_df, *MESSAGE_ID) == bag(batch_df, *MESSAGE_ID)
