"""Daily data quality checks for the warehouse models."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.functions.clock import run_date
from skyledger.functions.weather import EVENT_TYPES, PLAUSIBLE_TENTHS
from skyledger.operators.frames import map_concurrently, create_local_frame
from skyledger.plans.registry import MODELS
from skyledger.plans.warehouse import Warehouse
from skyledger.quality.census import RawDataProfile, get_unmaterialized_row_models
from skyledger.quality.checks import (
    ORPHANS,
    Check,
    accepted_values,
    no_future_dates,
    not_null,
    orphan_stations,
    temperature_range,
    unique,
)

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "model string, check_name string, column_name string, failures bigint, passed boolean"


class CheckResult(NamedTuple):
    """The result of a single data quality check."""

    model: str
    check_name: str
    column_name: str
    failures: int
    passed: bool


@dataclass(frozen=True)
class QualityReport:
    """The persisted check results (``outcomes``) of a run and whether all checks ``passed``."""

    outcomes: DataFrame
    passed: bool


def model_checks(warehouse: Warehouse) -> dict[str, list[Check]]:
    """Return the 27 data quality checks, keyed by model name."""
    return {
        "stage_observations": [
            *map(not_null, ("station_id", "obs_date")),
            accepted_values("source_type", ("historical", "streaming")),
            no_future_dates("obs_date", run_date(warehouse.now)),
            orphan_stations(warehouse.read("stage_stations")),
        ],
        "stage_stations": [not_null("station_id"), unique("station_id")],
        "enrich_observations": [
            *map(not_null, ("station_id", "obs_date", "year", "country_code")),
            temperature_range(
                "temp_max_c", *(tenths / 10 for tenths in PLAUSIBLE_TENTHS)
            ),
        ],
        "station_yearly": [*map(not_null, ("station_id", "year"))],
        "global_temperature_yearly": [
            *map(not_null, ("year", "station_count", "global_avg_temp_c")),
            unique("year"),
        ],
        "extreme_events": [
            *map(not_null, ("station_id", "obs_date", "event_type")),
            accepted_values("event_type", EVENT_TYPES),
        ],
        "precipitation_by_country": [*map(not_null, ("country_code", "year"))],
        "station_records": [not_null("station_id"), unique("station_id")],
        "ingestion_metrics": [not_null("source_type")],
    }


def get_failures_table_name(model: str, check_name: str, column: str) -> str:
    """Return the name of the table that stores a check's latest failures."""
    return f"failures_{model}_{check_name}_{column}"


def run_checks(
    warehouse: Warehouse,
    models: Collection[str] = MODELS,
    profile: RawDataProfile | None = None,
) -> QualityReport:
    """Run all checks for ``models`` and write each check's failures and the report to tables."""
    checks = {
        model: suite
        for model, suite in model_checks(warehouse).items()
        if model in models
    }
    if not profile and checks.keys() & get_unmaterialized_row_models(warehouse):
        profile = RawDataProfile(warehouse, checks)
    return run_model_checks(warehouse, checks, "quality_report", profile)


def run_model_checks(
    warehouse: Warehouse,
    checks: Mapping[str, Sequence[Check]],
    report_name: str,
    profile: RawDataProfile | None = None,
) -> QualityReport:
    """Run the given checks for each model and write the results to the table ``report_name``."""
    spark = warehouse.spark
    results_by_model = map_concurrently(
        spark, lambda item: _check_model(warehouse, *item, profile), checks.items()
    )
    results = [result for model_results in results_by_model for result in model_results]

    failed = [result for result in results if not result.passed]
    for result in failed:
        log.error("%s.%s fails %s", result.model, result.column_name, result.check_name)
    report_df = warehouse.store(
        report_name, create_local_frame(spark, results, _REPORT_SCHEMA)
    )
    return QualityReport(report_df, passed=not failed)


def _check_model(
    warehouse: Warehouse,
    model: str,
    checks: Sequence[Check],
    profile: RawDataProfile | None,
) -> list[CheckResult]:
    if profile and model == "ingestion_metrics" and not warehouse.table(model).exists():
        model_df = profile.ingestion_metrics()
    else:
        model_df = warehouse.read(model)
    # Use a single scan to determine which row-level checks could fail.
    if is_profiled := profile and model in profile.covers:
        may_fail_flags = profile.may_fail(model, len(checks))
    else:
        may_fail_flags = (
            model_df.agg(*(check.may_fail() for check in checks)).first()
            if checks
            else ()
        )

    results = []
    for check, may_fail in zip(checks, may_fail_flags, strict=True):
        table = warehouse.table(
            get_failures_table_name(model, check.name, check.column)
        )
        use_staged_stations = is_profiled and check.name == ORPHANS
        failures_df = check.failures(
            profile.staged_stations() if use_staged_stations else model_df
        )
        table.create(failures_df.schema)
        if may_fail or table.partitions():
            table.overwrite(failures_df)
        count = table.read().count() if table.partitions() else 0
        results.append(
            CheckResult(model, check.name, check.column, count, check.tolerates(count))
        )
    return results
