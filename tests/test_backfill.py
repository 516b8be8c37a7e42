"""Tests for backfilling historical observations and loading the station list."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from skyledger.ingest.backfill import (
    LoadResult,
    backfill,
    load_stations,
    verify_backfill,
)
from skyledger.ingest.normalize import (
    normalize_observations,
    read_source_observations,
    scan_years,
)
from skyledger.plans.registry import HISTORY
from skyledger.schemas import LISTED_STATION, OBSERVATION
from tests.support.compare import bag, data_files
from tests.support.rows import NOW, make_df, observation, station


def years(spark, *obs_years, **overrides):
    rows = [observation(obs_date=date(year, 1, 1), **overrides) for year in obs_years]
    return make_df(spark, rows, OBSERVATION)


@pytest.fixture
def history(warehouse):
    return warehouse.table(HISTORY)


def test_backfill_is_idempotent_with_or_without_force(spark, history):
    source_df = years(spark, 1900, 1900, 1950, 2011).union(
        years(spark, 1900, weather_type=21)
    )

    assert backfill(source_df, history) == LoadResult("loaded", 3, 1, (1900, 1950))
    rows = bag(history.read())
    files = data_files(history)

    assert backfill(source_df, history) == LoadResult("skipped", 3)
    assert data_files(history) == files
    assert backfill(source_df, history, force=True).status == "loaded"
    assert bag(history.read()) == rows


def test_backfill_skips_existing_years_and_loads_missing_years(spark, history):
    backfill(years(spark, 1900), history)
    result = backfill(years(spark, 1900, 1900, 1901, temp_max=5), history)
    assert result.loaded_years == (1901,)
    assert bag(history.scan(), "year", "temp_max") == {(1900, 0): 1, (1901, 5): 1}


def test_scan_handles_many_non_contiguous_years(spark, sample):
    source_df = read_source_observations(spark, f"{sample}/observations_source.parquet")
    odd_years = range(1763, 2011, 2)
    expected_df = source_df.filter(F.year("obs_date").isin(*odd_years))
    assert bag(scan_years(source_df, odd_years)) == bag(expected_df)


def test_year_filter_is_pushed_down_as_date_ranges(spark, sample, capsys):
    source_df = read_source_observations(spark, f"{sample}/observations_source.parquet")
    scan_years(source_df, {1901, 1902, 1950}).explain("formatted")
    (pushed_filters,) = re.findall("PushedFilters: .*", capsys.readouterr().out)
    bounds = re.findall(r"\d{4}-\d\d-\d\d", pushed_filters)
    assert bounds == ["1901-01-01", "1902-12-31", "1950-01-01", "1950-12-31"]


def test_forced_backfill_clears_year_with_no_source_rows(spark, history):
    backfill(years(spark, 1984, 1985), history)
    files_1984 = data_files(history, "year=1984")
    backfill(years(spark, 1984, 1986), history, 1985, 1985, force=True)
    assert data_files(history) == files_1984


def test_retry_after_failed_backfill_loads_all_years(spark, history):
    source_df = years(spark, 1900, 1901).repartition(2)
    failing_col = F.when(
        F.year("obs_date") == 1901, F.raise_error("bad block")
    ).otherwise("HILL")
    with pytest.raises(Exception, match="bad block"):
        backfill(source_df.withColumn("name", failing_col), history)
    assert backfill(source_df, history).loaded_years == (1900, 1901)


def test_backfill_rejects_start_year_after_end_year(spark, history):
    with pytest.raises(ValueError, match="after the end year"):
        backfill(years(spark, 1900), history, 2000, 1999)
    assert not history.exists()


def test_stations_load_once_unless_forced(spark, warehouse):
    table = warehouse.table("stations")
    later = NOW + timedelta(days=1)
    first_df, second_df = (
        make_df(spark, [station(name)] * 2, LISTED_STATION) for name in "AB"
    )

    assert load_stations(first_df, table, NOW) == LoadResult("loaded", 2)
    assert load_stations(second_df, table, later) == LoadResult("skipped", 2)
    assert bag(table.read(), "id") == {"A": 2}
    load_stations(second_df, table, later, force=True)
    assert bag(table.read(), "id", "loaded_at") == {
        ("B", later.replace(tzinfo=None)): 2
    }


@pytest.mark.parametrize(
    ("observations", "stations", "status"),
    [(0, 1, "fail"), (1, 0, "warn"), (1, 1, "pass")],
)
def test_verification_status(spark, observations, stations, status):
    stations_df = make_df(spark, [station("A")] * stations, LISTED_STATION)
    assert (
        verify_backfill(years(spark, *[1900] * observations), stations_df)
        .first()
        .status
        == status
    )


@pytest.mark.parametrize(
    ("location", "expected"),
    [
        ("named_struct('lat', -27.5D, 'lon', 135.25D)", (135.25, -27.5)),
        ("named_struct('1', 135.25F, '2', -27.5F)", (135.25, -27.5)),
        ("array(135.25D, -27.5D)", (135.25, -27.5)),
        ("array(NULL, -27.5D)", (0, -27.5)),
        ("array(135.25D)", (0, 0)),
    ],
)
def test_struct_and_array_locations_are_normalized(spark, tmp_path, location, expected):
    path = str(tmp_path / "source")
    years(spark, 1900).withColumn("location", F.expr(location)).write.parquet(path)
    row = normalize_observations(read_source_observations(spark, path)).first()
    assert (row.location.lon, row.location.lat) == expected


def test_missing_measures_can_be_kept_null(spark):
    source_df = years(spark, 1900, temp_avg=None, name=None)
    row = normalize_observations(source_df, keep_nulls=True).first()
    assert (row.temp_avg, row.name) == (None, "")
