"""Audits of the raw inputs for data quality issues that loading and staging would mask.

Each audit writes its failures to ``failures_raw_*`` warehouse tables and returns its findings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import run_date
from skyledger.functions.weather import PLAUSIBLE_TENTHS, WEATHER_CODES
from skyledger.operators.frames import map_concurrently, union_labelled
from skyledger.plans.registry import HISTORY, LANDED, MESSAGES, SOURCE
from skyledger.plans.warehouse import Warehouse
from skyledger.quality import checks
from skyledger.quality.profiling import null_counts, rows_with_nulls
from skyledger.schemas import STATION_DAY


def nulls(warehouse: Warehouse) -> DataFrame:
    """Count the nulls in each column of the source observations and stations."""
    tables = {name: warehouse.read(name) for name in (SOURCE, "stations_source")}

    def store_failures(name: str) -> None:
        # Most source rows have a null measure, so output files are large even without a shuffle.
        failures = rows_with_nulls(tables[name])
        warehouse.store(f"failures_raw_not_null_{name}", failures, shuffle=False)

    map_concurrently(warehouse.spark, store_failures, tables)
    return union_labelled(
        {name: null_counts(df) for name, df in tables.items()}, "table_name"
    )


def repeated_keys(warehouse: Warehouse) -> DataFrame:
    """Find duplicate station ids and message keys."""
    keys = {"stations_source": "station_id", MESSAGES: "msg_key"}
    failures = {
        name: checks.unique(key)
        .failures(warehouse.read(name))
        .withColumnRenamed(key, "key_value")
        for name, key in keys.items()
    }
    return warehouse.store(
        "failures_raw_unique", union_labelled(failures, "table_name")
    )


def unknown_weather_codes(warehouse: Warehouse) -> DataFrame:
    """Find weather codes outside the accepted set, per table."""
    return _store_failures(
        warehouse, checks.accepted_values("weather_type", WEATHER_CODES)
    )


def future_dates(warehouse: Warehouse) -> DataFrame:
    """Count observations dated after the run date, for each table that has any."""
    failures = _store_failures(
        warehouse, checks.no_future_dates("obs_date", run_date(warehouse.now))
    )
    return failures.groupBy("table_name").agg(F.count("*").alias("future_date_count"))


def impossible_temperatures(warehouse: Warehouse) -> DataFrame:
    """Count observations with an out-of-range ``temp_max``, for each table that has any."""
    failures = _store_failures(
        warehouse, checks.temperature_range("temp_max", *PLAUSIBLE_TENTHS)
    )
    return failures.groupBy("table_name").agg(F.count("*").alias("out_of_range_count"))


def orphan_stations(
    warehouse: Warehouse, threshold: int = checks.ORPHAN_THRESHOLD
) -> DataFrame:
    """Find observed stations missing from the station list and report whether the check passes."""
    check = checks.orphan_stations(warehouse.read("stage_stations"), threshold)
    failures = check.failures(warehouse.read("stage_observations"))
    orphans = warehouse.store(f"failures_raw_{check.name}", failures)
    count = orphans.count()
    summary = {
        "orphan_count": F.lit(count).cast("long"),
        "passed": F.lit(check.tolerates(count)),
    }
    return orphans.withColumns(summary)


AUDITS = (
    nulls,
    repeated_keys,
    unknown_weather_codes,
    future_dates,
    impossible_temperatures,
    orphan_stations,
)


def passed(findings: DataFrame) -> bool:
    """Return whether an audit's findings are empty or all marked as passed."""
    if "passed" in findings.columns:
        findings = findings.filter(~F.col("passed"))
    return findings.isEmpty()


def _store_failures(warehouse: Warehouse, check: checks.Check) -> DataFrame:
    columns = dict.fromkeys([*STATION_DAY, check.column])
    failures = {
        name: check.failures(warehouse.read(name).select(*columns))
        for name in (SOURCE, HISTORY, LANDED)
    }
    return warehouse.store(
        f"failures_raw_{check.name}", union_labelled(failures, "table_name")
    )
