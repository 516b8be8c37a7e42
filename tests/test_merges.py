"""Tests that merges rewrite only changed data and are idempotent across reruns and failures."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger.lifecycle.merges import (
    WATERMARK_COLUMNS,
    ConflictingDumpError,
    merge_station_dumps,
    refresh_readings,
    refresh_station_years,
    upsert_observations,
)
from skyledger.lifecycle.sql import STATION_HISTORY
from skyledger.models.staging import (
    enrich_observations,
    stage_landed,
    stage_observations,
)
from skyledger.models.station_years import station_yearly
from skyledger.plans.build import build_models, control_totals, refresh_models
from skyledger.plans.registry import HISTORY, LANDED
from skyledger.plans.sql import REFRESH_WAREHOUSE
from skyledger.plans.warehouse import Warehouse
from skyledger.schemas import LANDED_OBSERVATION, OBSERVATION, STATION_SNAPSHOT
from skyledger.sources.tables import Table
from tests.support.compare import assert_matches_sql, bag, data_files
from tests.support.faults import stopping
from tests.support.rows import NOW, ago, make_df, landed, observation, snapshot

OLD_DAY = date(1950, 1, 1)
HISTORY_ROWS = [
    observation(temp_avg=1),
    observation(temp_avg=2),
    observation(obs_date=OLD_DAY),
]
LANDED_ROWS = [
    landed(9, temp_avg=30, ingested_at=ago(days=3)),
    landed(1, temp_avg=40, ingested_at=ago(days=1)),
    landed(2, "AS002", date(2020, 1, 1), temp_avg=50, ingested_at=ago(days=1)),
]


@pytest.fixture
def raw(spark):
    return make_df(spark, HISTORY_ROWS, OBSERVATION), make_df(
        spark, LANDED_ROWS, LANDED_OBSERVATION
    )


def full_build(history_df, landed_df):
    return station_yearly(
        enrich_observations(stage_observations(history_df, landed_df, NOW.date()))
    )


def test_upsert_replaces_station_day_rows_after_interruption(warehouse, raw):
    history_table = warehouse.table(HISTORY)
    history_table.overwrite(raw[0])
    unaffected_files = data_files(history_table, "year=1950")

    with stopping(Table, "_discard", after=True):
        upsert_observations(history_table, raw[1])
    upsert_observations(history_table, raw[1])

    assert bag(history_table.read(), "temp_avg") == Counter([0, 40, 50])
    assert data_files(history_table, "year=1950") == unaffected_files


@pytest.mark.parametrize("written", [False, True])
def test_interrupted_refresh_does_not_double_count(warehouse, raw, written):
    table = warehouse.table("station_yearly")
    refresh_station_years(table, *raw, NOW.date(), landed_before=ago(days=1))
    unaffected_files = data_files(table, "decade=1950")

    with stopping(Table, "_discard", after=written):
        refresh_station_years(table, *raw, NOW.date())

    assert refresh_station_years(table, *raw, NOW.date()).isEmpty()
    assert bag(table.read().drop(*WATERMARK_COLUMNS)) == bag(full_build(*raw))
    assert data_files(table, "decade=1950") == unaffected_files


def test_incremental_refresh_requires_only_new_rows(warehouse, raw):
    history_df, landed_df = raw
    table = warehouse.table("station_yearly")
    refresh_station_years(
        table, history_df, landed_df, NOW.date(), landed_before=ago(days=1)
    )

    incremental_inputs = history_df.limit(0), landed_df.filter("topic_offset < 9")
    merged_df = refresh_station_years(table, *incremental_inputs, NOW.date())

    assert set(bag(merged_df, "year", "merge_action")) == {
        (2000, "updated"),
        (2020, "inserted"),
    }
    assert bag(table.read().drop(*WATERMARK_COLUMNS)) == bag(full_build(*raw))


def test_refresh_merges_late_arriving_and_previously_future_dated_rows(
    spark, warehouse, raw
):
    history_df, landed_df = raw
    tomorrow = date(2025, 1, 2)
    table = warehouse.table("station_yearly")
    future_row = landed(3, obs_date=tomorrow, ingested_at=ago(days=2))
    late_rows = [
        landed(4, ingested_at=ago(days=1)),
        landed(5, "NEW", ingested_at=ago(days=9)),
    ]
    landed_df = landed_df.union(make_df(spark, [future_row], LANDED_OBSERVATION))
    refresh_station_years(table, history_df, landed_df, NOW.date())

    landed_df = landed_df.union(
        make_df(spark, [*late_rows, landed(6)], LANDED_OBSERVATION)
    )
    refresh_station_years(table, history_df, landed_df, tomorrow)

    rebuilt_df = station_yearly(
        enrich_observations(stage_observations(history_df, landed_df, tomorrow))
    )
    assert bag(table.read().drop(*WATERMARK_COLUMNS)) == bag(rebuilt_df)


def test_out_of_order_and_interrupted_refreshes_match_full_build(spark, sample):
    warehouse = Warehouse.sandbox(spark, sample, NOW)
    landed_df = warehouse.read(LANDED)
    table = warehouse.table(LANDED)
    table.append(landed_df.filter("topic_offset % 3 = 0"))
    build_models(warehouse)
    initial_files = data_files(warehouse.table("enrich_observations"))

    table.append(landed_df.filter("topic_offset % 3 = 1"))
    with stopping(Table, "append", after=True):
        refresh_models(warehouse)
    refresh_models(warehouse)
    table.append(landed_df.filter("topic_offset % 3 = 2"))
    refresh_models(warehouse)

    assert refresh_models(warehouse).isEmpty()
    assert_matches_sql(control_totals(warehouse), sample, REFRESH_WAREHOUSE)
    assert initial_files < data_files(warehouse.table("enrich_observations"))


def test_refresh_rebuilds_table_without_watermark_columns(warehouse, raw):
    table = warehouse.table("station_yearly")
    table.overwrite(full_build(*raw))
    with stopping(Table, "rewrite_partitions"):
        refresh_station_years(table, *raw, NOW.date())
    refresh_station_years(table, *raw, NOW.date())
    assert bag(table.read().drop(*WATERMARK_COLUMNS)) == bag(full_build(*raw))


def test_merging_out_of_order_and_overlapping_snapshots_builds_full_history(
    spark, sample, warehouse
):
    snapshots_df = spark.read.parquet(f"{sample}/station_snapshots.parquet")
    history_table = warehouse.table("station_history")
    for start_year, end_year in (
        (2016, 2019),
        (2020, 2024),
        (2011, 2015),
        (2018, 2024),
    ):
        merge_station_dumps(
            history_table,
            snapshots_df.filter(F.year("snapshot_date").between(start_year, end_year)),
        )
    assert_matches_sql(history_table.read().drop("last_seen"), sample, STATION_HISTORY)


def test_merge_rejects_late_snapshot_that_splits_existing_version(spark, warehouse):
    history_table = warehouse.table("station_history")
    initial_snapshots = [
        snapshot("A", year, name="HILL") for year in (2011, 2013, 2015)
    ]
    merge_station_dumps(
        history_table, make_df(spark, initial_snapshots, STATION_SNAPSHOT)
    )
    with pytest.raises(ConflictingDumpError):
        merge_station_dumps(
            history_table, make_df(spark, [snapshot("A", 2012)], STATION_SNAPSHOT)
        )
    assert history_table.read().count() == 1


def test_late_reading_is_not_compared_with_other_stations(
    spark, warehouse, monkeypatch
):
    initial_rows = [landed(n, f"AS{n:03d}") for n in range(200)]
    late_rows = [initial_rows[0], landed(200, None)]
    before_df, after_df = (
        make_df(spark, rows, LANDED_OBSERVATION)
        for rows in (initial_rows, initial_rows + late_rows)
    )
    enriched_table = warehouse.table("enrich_observations")
    enriched_table.overwrite(enrich_observations(stage_landed(before_df, NOW.date())))
    original_except_all = type(after_df).exceptAll
    compared_row_counts = []

    def spy_except_all(left_df, right_df):
        compared_row_counts.append(left_df.count() + right_df.count())
        return original_except_all(left_df, right_df)

    monkeypatch.setattr(type(after_df), "exceptAll", spy_except_all)
    refresh_readings(
        enriched_table, warehouse.table("extreme_events"), after_df, NOW.date()
    )

    assert compared_row_counts == [4]
    assert bag(enriched_table.read()) == bag(
        enrich_observations(stage_landed(after_df, NOW.date()))
    )
