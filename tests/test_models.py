"""Tests for model business rules against hand-computed results."""

from datetime import date

from skyledger.models import marts
from skyledger.models.station_years import combine_station_years, station_yearly
from skyledger.models.stations import with_listing_as_of
from skyledger.plans.warehouse import Warehouse
from skyledger.schemas import OBSERVATION, STATION_SNAPSHOT
from tests.support.compare import bag
from tests.support.rows import NOW, make_df, observation, readings, snapshot


def test_global_mean_weights_station_years_equally(spark):
    rows = [observation("A", temp_avg=100), *[observation("B", temp_avg=200)] * 3]
    result = marts.global_temperature_yearly(
        station_yearly(readings(spark, rows)), NOW
    ).first()
    assert (
        result.global_avg_temp_c,
        result.station_count,
        result.total_observations,
    ) == (15.0, 2, 4)


def test_relocated_station_has_two_station_years_but_counts_once(spark):
    rows = [
        observation(lat=1.0),
        observation(lat=2.0),
        observation(lat=2.0, name="  HILL "),
    ]
    station_years_df = station_yearly(readings(spark, rows))
    assert bag(station_years_df, "observation_days") == {1: 1, 2: 1}
    assert (
        marts.global_temperature_yearly(station_years_df, NOW).first().station_count
        == 1
    )


def test_extreme_events_use_first_matching_event_type(spark):
    rows = [
        observation("A", temp_max=450, precipitation=1000),
        observation("B", temp_max=449, weather_type=10),
        observation("C", temp_min=-299, precipitation=999, snowfall=299),
    ]
    events_df = marts.extreme_events(readings(spark, rows)).select(
        "station_id", "event_type"
    )
    assert dict(events_df.collect()) == {"A": "extreme_heat", "B": "tornado"}


def test_country_total_is_unaffected_by_floating_point_error(spark):
    # Summing 0.1 ten times in double precision gives slightly less than 1.
    rows = [observation(f"AS{number}", precipitation=1) for number in range(10)]
    mart_df = marts.precipitation_by_country(
        station_yearly(readings(spark, rows)), min_days=1
    )
    assert mart_df.first().country_total_precipitation_mm == 1


def test_station_records_keeps_hottest_stations_and_breaks_ties_by_id(spark):
    rows = [
        observation(station_id, temp_max=temp)
        for station_id, temp in zip("DCBA", (9, 5, 5, 1))
    ]
    records_df = marts.station_records(
        station_yearly(readings(spark, rows)), min_days=1, limit=2
    )
    assert [row.station_id for row in records_df.collect()] == ["D", "B"]


def test_combined_partial_station_years_match_full_aggregation(spark, sample):
    enriched_df = Warehouse(spark, sample, NOW).read("enrich_observations")
    odd_df, even_df = (
        station_yearly(enriched_df.filter(f"day(obs_date) % 2 = {parity}"))
        for parity in (1, 0)
    )
    assert bag(combine_station_years(odd_df.union(even_df))) == bag(
        station_yearly(enriched_df)
    )


def test_as_of_join_uses_latest_station_snapshot_on_or_before_date(spark):
    snapshots = [
        snapshot("A", 2011, name="OLD"),
        snapshot("A", 2015, name="NEW"),
        snapshot("B", 2020),
    ]
    expected = {
        date(2010, 12, 31): None,
        date(2011, 1, 1): "OLD",
        date(2014, 12, 31): "OLD",
        date(2015, 1, 1): "NEW",
        date(2099, 1, 1): "NEW",
    }
    observations_df = make_df(
        spark, [observation("A", day) for day in expected], OBSERVATION
    )
    joined_df = with_listing_as_of(
        observations_df, make_df(spark, snapshots, STATION_SNAPSHOT)
    )
    assert sorted(bag(joined_df, "obs_date", "listing.name").elements()) == list(
        expected.items()
    )
