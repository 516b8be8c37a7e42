"""Boundary tests with hand-computed results and rows on both sides of each threshold."""

from datetime import date, timedelta

import pytest

from skyledger.catalog import get_all_queries
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    DAY,
    NOW,
    ago,
    date_range,
    dead_letter,
    job_run,
    landed,
    message,
    observation,
    delivery_report,
    request,
    write_dataset,
)


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(name, parameters=None, **tables):
        data_dir = write_dataset(tmp_path, **tables)
        return get_all_queries()[name](spark, data_dir, **(parameters or {})).collect()

    return run_query


def make_daily_observations(station_id, year, days=1, **overrides):
    return [
        observation(station_id, day, **overrides)
        for day in date_range(date(year, 1, 1), days)
    ]


def test_decade_comparison_respects_year_bounds_and_requires_both_decades(ask):
    means = {
        1959: 999,
        1960: 100,
        1969: 110,
        1970: 999,
        2009: 999,
        2010: 120,
        2019: 141,
        2020: 999,
    }
    rows = [
        row
        for year, mean in means.items()
        for row in make_daily_observations("AS1", year, temp_avg=mean)
    ]
    rows += [
        *make_daily_observations("PO1", 1960),
        *make_daily_observations("", 1960),
        *make_daily_observations("", 2010),
    ]
    actual = ask(
        "decade_comparison",
        {"earlier": 1960, "later": 2010},
        observations_historical=rows,
    )
    assert_same_rows(actual, [("AS", 10.5, 13.05, 2.55)])


def test_holiday_stations_use_inclusive_temperature_range_and_minimum_coverage(ask):
    rows = [
        *make_daily_observations("COOL", 2000, 100, temp_avg=149),
        *make_daily_observations("LOW", 2000, 100, temp_avg=150, precipitation=2),
        *make_daily_observations("HIGH", 2000, 100, temp_avg=250, precipitation=1),
        *make_daily_observations("HOT", 2000, 100, temp_avg=251),
        *make_daily_observations("PATCHY", 2000, 99, temp_avg=200),
    ]
    actual = ask("best_holiday_stations", observations_historical=rows)
    assert list(map(tuple, actual)) == [("HIGH", 25, 10, 1), ("LOW", 15, 20, 1)]


def test_warming_trend_requires_five_years_of_thirty_readings(ask):
    rows = []
    for offset in range(5):
        rows += make_daily_observations(
            "FULL", 1990 + offset, 30, temp_avg=100 + offset
        )
        rows += make_daily_observations(
            "SHORT", 1990 + offset, 30 if offset else 29, temp_avg=100
        )
    actual = ask("station_warming_trends", observations_historical=rows)
    assert_same_rows(actual, [("FULL", 5, 1990, 1994, 1.0, 11.0)])


def test_warming_map_handles_pole_and_antimeridian_and_requires_matching_months(ask):
    rows = [
        observation("APART", date(1950, 2, 1), temp_avg=5),
        *make_daily_observations("APART", 2010, temp_avg=9),
    ]
    for station_id, lat, lon in (
        ("EDGE", 90.0, 180.0),
        ("WEST", -0.1, -5.0),
        ("NONE", 0.0, 0.0),
    ):
        for year, mean in ((1959, 100), (2010, 115)):
            rows += make_daily_observations(
                station_id, year, temp_avg=mean, lat=lat, lon=lon
            )
    actual = ask("warming_map", observations_historical=rows)
    assert_same_rows(actual, [(85, -180, 1, 1, 1.5), (-5, -5, 1, 1, 1.5)])


def test_spike_must_differ_from_both_adjacent_days_by_over_25_degrees(ask):
    series = {
        "SPIKE": (100, 351, 90),
        "STEEP": (100, 350, 90),
        "GAP": (1, 400, 0),
        "": (1, 400, 1),
    }
    rows = [
        observation(station_id, day, temp_max=high)
        for station_id, highs in series.items()
        for day, high in zip(date_range(DAY, 3), highs, strict=True)
    ]
    actual = ask("screen_readings", observations_historical=rows)
    assert [(row.temp_max, row.reason) for row in actual] == [(351, "spike")]


def test_availability_uses_seven_day_window_and_is_met_at_99_percent(ask):
    runs = [job_run(0, "FAILURE", ago(days=8)), job_run(1, "QUEUED", None)]
    runs += [job_run(2, "SUCCESS", ago(days=2))] * 99 + [
        job_run(3, "SUCCESS", ago(days=1))
    ]
    assert_same_rows(
        ask("run_availability", job_runs=runs),
        [
            (date(2024, 12, 24), 1, 0, 0.0, False),
            (date(2024, 12, 30), 100, 99, 0.99, True),
            (date(2024, 12, 31), 100, 100, 1.0, True),
        ],
    )


def test_slo_thresholds_are_inclusive(ask):
    actual = ask(
        "slo_report",
        observations_streaming=[landed(0), landed(1)],
        delivery_reports=[
            delivery_report(n, ago(seconds=age))
            for n, age in enumerate((3900, 3901, 299))
        ],
        job_runs=[
            job_run(0, "SUCCESS", ago(days=1)),
            job_run(1, "FAILURE", ago(days=7)),
        ],
        request_log=[request(5000), request(99_000, event_time=ago(days=1))],
    )
    assert_same_rows(
        actual,
        [
            ("freshness", 3600.0, 3600.0, True),
            ("availability", 1.0, 0.99, True),
            ("completeness", 0.5, 0.99, False),
            ("latency", 5.0, 5.0, True),
        ],
    )


@pytest.mark.parametrize("excess", [0, 1])
def test_alerts_fire_only_above_their_thresholds(ask, excess):
    actual = ask(
        "alert_status",
        observations_streaming=[landed(0, ingested_at=ago(seconds=300 + excess))],
        observation_messages=[message(1_000_000 + excess)],
    )
    assert {row.alert: (row.measured, row.firing) for row in actual} == {
        "ingestion_stalled": (300 + excess, bool(excess)),
        "consumer_lag_high": (1_000_000 + excess, bool(excess)),
        "data_stale": (300 + excess, False),
    }


def test_lag_timeline_forward_fills_idle_partitions(ask):
    reports = [
        delivery_report(9, ago(minutes=2)),
        delivery_report(7, ago(seconds=119), 1),
        delivery_report(9, NOW, 1),
    ]
    rows = [
        landed(4, ingested_at=ago(minutes=2)),
        landed(8, topic_partition=1, ingested_at=NOW),
    ]
    actual = sorted(
        ask("lag_timeline", delivery_reports=reports, observations_streaming=rows)
    )
    by_minute = [
        (row.check_time.minute, row.total_lag, row.lagging_partitions) for row in actual
    ]
    assert by_minute == [(58, 5, 1), (59, 5, 1), (0, 6, 2)]


def test_replay_reconciles_only_if_all_rows_for_station_day_match(ask):
    actual = ask(
        "reconcile_replay",
        observations_historical=[
            *map(observation, ("SAME", "SAME", "REVISED", "UNSENT"))
        ],
        observations_streaming=[
            landed(0, "SAME", snowfall=5),
            landed(1, "REVISED"),
            landed(2, "REVISED", temp_min=1),
            landed(3, "NEW"),
        ],
    )
    assert_same_rows(
        actual, [("SAME", DAY, 2, 1, 1, True), ("REVISED", DAY, 1, 2, 2, False)]
    )


def test_dead_letters_are_deduplicated_and_grouped_by_utc_day(ask):
    rows = [
        dead_letter(0, ingested_at=ago(seconds=1)),
        *[dead_letter(1, ingested_at=NOW)] * 2,
    ]
    midnight = NOW.replace(tzinfo=None)
    before = midnight - timedelta(seconds=1)
    assert_same_rows(
        ask("dead_letter_summary", dead_letters=rows),
        [
            (before.date(), "empty", 1, before, before),
            (NOW.date(), "empty", 1, midnight, midnight),
        ],
    )
