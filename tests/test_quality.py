"""Tests that data quality checks detect and store failures without modifying the models."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger.plans.warehouse import Warehouse
from skyledger.quality.checks import orphan_stations
from skyledger.quality.screening import with_quarantine_reason
from skyledger.quality.suite import get_failures_table_name, run_checks
from skyledger.schemas import LISTED_STATION
from tests.support.compare import bag, settings, count_shuffled_rows
from tests.support.rows import (
    DAY,
    NOW,
    date_range,
    make_df,
    observation,
    station,
    write_dataset,
)


@pytest.fixture
def clean(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path,
        observations_historical=[
            observation(temp_max=500),
            observation(obs_date=date(2001, 1, 1)),
        ],
        stations_source=[station("AS001")],
    )
    return Warehouse.sandbox(spark, dataset_dir, NOW)


def get_failed_checks(report):
    failed_df = report.outcomes.filter(~F.col("passed"))
    return set(bag(failed_df, "model", "check_name", "column_name", "failures"))


def test_all_checks_pass_on_clean_data_and_create_failures_tables(clean):
    report = run_checks(clean)
    checks = bag(report.outcomes, "model", "check_name", "column_name")
    assert report.passed
    assert len(checks) == 27
    assert {get_failures_table_name(*check) for check in checks} <= set(
        clean.stored_tables()
    )


def test_failures_are_stored_until_model_is_repaired(clean):
    models = ["enrich_observations", "extreme_events"]
    invalid_events_df = clean.derive("extreme_events").withColumn(
        "event_type", F.lit("comet")
    )
    invalid_columns = {
        "country_code": F.lit(None).cast("string"),
        "temp_max_c": F.col("temp_max_c") * 2,
    }
    clean.store("extreme_events", invalid_events_df.union(invalid_events_df))
    clean.store(
        "enrich_observations",
        clean.derive("enrich_observations").withColumns(invalid_columns),
    )

    report = run_checks(clean, models)

    failures_table_name = get_failures_table_name(
        "enrich_observations", "temperature_range", "temp_max_c"
    )
    assert not report.passed
    assert get_failed_checks(report) == {
        ("enrich_observations", "not_null", "country_code", 2),
        ("enrich_observations", "temperature_range", "temp_max_c", 1),
        ("extreme_events", "accepted_values", "event_type", 1),
    }
    assert bag(clean.read(failures_table_name), "temp_max_c") == {100.0: 1}
    assert clean.read("enrich_observations").count() == 2

    for model in models:
        clean.store(model, clean.derive(model))
    assert run_checks(clean, models).passed
    assert clean.read(failures_table_name).isEmpty()


@pytest.mark.parametrize(
    ("listed", "threshold", "passes"),
    [(["A"], 0, False), (["A"], 1, True), ([], 0, True)],
)
def test_orphan_check_fails_above_threshold_unless_station_list_is_empty(
    spark, listed, threshold, passes
):
    check = orphan_stations(
        make_df(spark, map(station, listed), LISTED_STATION), threshold
    )
    observed_df = make_df(spark, map(station, "ABB"), LISTED_STATION)
    assert check.tolerates(check.failures(observed_df).count()) == passes


def test_screening_shuffles_only_readings_near_spikes(spark, tmp_path):
    days = date_range(DAY, 20)
    rows = [
        observation(f"AS{n:03d}", day, temp_max=100) for n in range(100) for day in days
    ]
    rows += [
        observation("AS001", days[5], temp_max=400),
        observation("AS002", snowfall=-1),
    ]
    warehouse = Warehouse(
        spark, write_dataset(tmp_path, observations_historical=rows), NOW
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        screened_df = with_quarantine_reason(warehouse.read("stage_observations"))
        assert count_shuffled_rows(screened_df) < 100
    assert bag(screened_df, "reason") == {None: 2000, "spike": 1, "negative_amount": 1}
