"""Tests for estimation, fitting and clustering against brute-force results and error bounds."""

import math
from collections import defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pytest

from skyledger.analytics import estimation, network, queries, sql
from skyledger.models.sql import EXTREME_EVENTS, READINGS
from skyledger.schemas import OBSERVATION
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows, bag, sql_rows
from tests.support.rows import date_range, make_df, observation


def test_small_station_counts_are_exact(spark, delivery):
    counts_df = queries.approx_station_counts(spark, delivery)
    assert_matches_sql(counts_df, delivery, sql.EXACT_STATION_COUNTS)


def test_large_station_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "concat('US', id) AS station_id", "1999 AS year"
    )
    baseline = bag(network.approx_station_counts(df), "station_estimate")
    with_duplicates_df = network.approx_station_counts(
        df.union(df.limit(70_000)).repartition(5)
    )
    assert bag(with_duplicates_df, "station_estimate") == baseline
    assert all(estimate == pytest.approx(200_000, rel=0.03) for estimate in baseline)


def test_sites_match_pairwise_brute_force(spark, delivery):
    def has_valid_coords(lat, lon):
        is_present = None not in (lat, lon) and (lat, lon) != (0, 0)
        return is_present and abs(lat) <= 90 and abs(lon) <= 180

    def are_linked(a, b):
        if a[0] == b[0] or (a[1] and a[1] == b[1]):
            return True
        both_valid = has_valid_coords(*a[2:]) and has_valid_coords(*b[2:])
        return both_valid and brute_force.haversine_km(a[2:], b[2:]) <= 2

    stations_sql = "SELECT station_id, wmo_id, latitude, longitude FROM stations_source"
    rows = [row for row in sql_rows(delivery, stations_sql) if row[0]]
    sites = [
        {row[0] for row in component}
        for component in brute_force.group_linked_items(rows, are_linked)
    ]
    expected = [
        (station_id, min(site), len(site)) for site in sites for station_id in site
    ]
    assert_same_rows(queries.station_sites(spark, delivery).collect(), expected)


def test_episodes_match_pairwise_brute_force(spark, delivery):
    def are_linked(a, b):
        lon_adjacent = abs(a[3] - b[3]) <= 1 or {a[3], b[3]} == {-180, 179}
        return (
            lon_adjacent
            and a[0] == b[0]
            and abs(a[2] - b[2]) <= 1
            and abs((a[1] - b[1]).days) <= 1
        )

    events = sql_rows(
        delivery,
        f"""SELECT event_type, obs_date, floor(latitude)::INT, floor(longitude)::INT, station_id
            FROM ({EXTREME_EVENTS}) WHERE abs(latitude) <= 90 AND abs(longitude) <= 180""",
    )
    expected = [
        (
            *min(episode)[:4],
            max(episode)[1],
            len(episode),
            len({event[4] for event in episode}),
        )
        for episode in brute_force.group_linked_items(events, are_linked)
    ]
    assert_same_rows(
        queries.extreme_event_episodes(spark, delivery).collect(), expected
    )


def test_adjusted_series_matches_ten_reference_iterations(spark, delivery):
    by_year = defaultdict(dict)
    by_station = defaultdict(dict)
    for station, year, mean in sql_rows(delivery, sql.YEARLY_MEANS):
        by_year[year][station] = by_station[station][year] = mean

    def compute_mean_residuals(groups, effects):
        return {
            key: fmean(
                mean - effects.get(effect_key, 0) for effect_key, mean in means.items()
            )
            for key, means in groups.items()
        }

    raw_means = compute_mean_residuals(by_year, {})
    offsets = {}
    for _ in range(10):
        levels = compute_mean_residuals(by_year, offsets)
        offsets = compute_mean_residuals(by_station, levels)

    expected = [
        (year, len(means), raw_means[year], levels[year])
        for year, means in by_year.items()
    ]
    assert_same_rows(
        queries.adjusted_global_temperature(spark, delivery).collect(), expected
    )


def test_climate_zones_converge_and_cost_no_more_than_equal_size_bins(spark, delivery):
    zones = queries.climate_zones(spark, delivery).collect()
    stations_sql = f"""
        SELECT station_id, avg(temp_max) / 10, avg(temp_min) / 10 FROM ({READINGS})
        WHERE station_id <> '' AND temp_max <> 0 AND temp_min <> 0
        GROUP BY 1 HAVING count(*) >= 30"""
    assert_same_rows([row[:3] for row in zones], sql_rows(delivery, stations_sql))

    centres = {row.zone_id: row[4:] for row in zones}
    assert sorted(centres) == list(range(min(5, len({row[1:3] for row in zones}))))
    distances = [math.dist(row[1:3], row[4:]) for row in zones]
    nearest = [
        min(math.dist(row[1:3], centre) for centre in centres.values()) for row in zones
    ]
    assert distances == pytest.approx(nearest)

    cost = sum(distance**2 for distance in distances)
    bins = np.array_split(np.array(sorted(row[1:3] for row in zones)), 5)
    clusters = (
        np.array([row[1:3] for row in zones if row.zone_id == zone]) for zone in centres
    )
    assert cost <= brute_force.within_cluster_sum_of_squares(bins) + 1e-9
    assert brute_force.within_cluster_sum_of_squares(clusters) >= 0.99 * cost - 1e-9


def test_holdout_rmse_matches_least_squares(spark, sample):
    estimates_df = queries.estimate_missing_temperature(spark, sample)
    pdf = estimates_df.toPandas().assign(constant=1)
    train, test = (pdf[pdf.row_role == role] for role in ("train", "test"))
    features = ["temp_max", "temp_min", "constant"]
    weights = np.linalg.lstsq(train[features], train.temp_avg, rcond=None)[0]
    expected_rmse = (
        math.sqrt(((test[features] @ weights - test.temp_avg) ** 2).mean()) / 10
    )

    assert {day.day % 5 for day in test.obs_date} == {0}
    assert estimation.compute_test_rmse(estimates_df).first().rmse_c == pytest.approx(
        expected_rmse
    )


def test_every_valid_row_gets_a_role_and_a_finite_estimate(spark, delivery):
    estimates_df = queries.estimate_missing_temperature(spark, delivery)
    expected_sql = """
        SELECT station_id, obs_date, temp_avg, temp_max, temp_min,
               CASE WHEN temp_avg IS NULL OR temp_avg NOT BETWEEN temp_min AND temp_max
                    THEN 'missing' WHEN day(obs_date) % 5 = 0 THEN 'test' ELSE 'train' END
                   AS row_role
        FROM observations_source
        WHERE obs_date IS NOT NULL AND temp_min BETWEEN -900 AND temp_max AND temp_max <= 600"""
    assert_matches_sql(estimates_df.drop("estimate_c"), delivery, expected_sql)
    assert all(map(math.isfinite, bag(estimates_df, "estimate_c")))


def test_holdout_means_do_not_leak_into_estimates(spark):
    def compute_estimates(holdout_mean):
        rows = [
            observation(obs_date=day, temp_max=200 + day.day, temp_min=day.day**2 % 17)
            | {"temp_avg": 100 + day.day if day.day % 5 else holdout_mean}
            for day in date_range(date(2000, 1, 1), 31)
        ]
        source_df = make_df(spark, rows, OBSERVATION)
        return bag(estimation.estimate_missing_temperature(source_df), "estimate_c")

    assert (
        compute_estimates(50)
        == compute_estimates(190)
        == compute_estimates(9999)
        == compute_estimates(None)
    )
