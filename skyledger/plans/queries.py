"""Named warehouse-wide jobs. They write to a sandbox and treat ``folder`` as read-only."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import DEFAULT_LAST_BUILD, DEFAULT_NOW, timestamp_literal
from skyledger.plans import custom
from skyledger.plans.adhoc import MAX_ROWS, run_sql
from skyledger.plans.build import (
    build_and_test,
    build_models,
    control_totals,
    refresh_models,
    run_pipeline,
)
from skyledger.plans.registry import LANDED, SOURCE
from skyledger.plans.warehouse import Location, Warehouse
from skyledger.quality.checks import not_null

BUSIEST_STATION_MONTHS = """
SELECT station_id, year(obs_date) AS year, month(obs_date) AS month,
       count(*) AS row_count, max(temp_max) AS highest_temp_max
FROM stage_observations
GROUP BY ALL
ORDER BY row_count DESC, station_id, year, month
"""

# The inner round removes floating-point error from summation order, so exact ties round correctly.
COUNTRY_TEMPERATURE_YEARLY = """
SELECT country_code, year, countries.station_count, avg_temp_c, global_avg_temp_c,
       round(avg_temp_c - global_avg_temp_c, 2) AS difference_c
FROM (
    SELECT country_code, year, count(DISTINCT station_id) AS station_count,
           bround(round(avg(avg_temp_c), 11), 2) AS avg_temp_c
    FROM staging.station_yearly
    GROUP BY country_code, year
) AS countries
JOIN marts.global_temperature_yearly USING (year)
"""


def build_warehouse(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Build all nine models from the raw tables, test them, and return their row counts."""
    sandbox = Warehouse.sandbox(spark, folder, now)
    row_counts, _ = build_and_test(sandbox)
    return row_counts


def refresh_warehouse(
    spark: SparkSession,
    folder: Location,
    now: datetime = DEFAULT_NOW,
    built_at: datetime = DEFAULT_LAST_BUILD,
) -> DataFrame:
    """Build stored models as of ``built_at``, refresh with newer rows, and return control totals."""
    sandbox = Warehouse.sandbox(spark, folder, now)
    landed_df = sandbox.read(LANDED)
    is_new = F.col("ingested_at") >= timestamp_literal(built_at)
    for batch_df in (landed_df.filter(~is_new), landed_df.filter(is_new)):
        sandbox.table(LANDED).append(batch_df)
        refresh_models(sandbox)
    return control_totals(sandbox)


def build_custom_model(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Build and test a SQL mart comparing each country's yearly temperature with the global mean."""
    sandbox = Warehouse.sandbox(spark, folder, now)
    name = "country_temperature_yearly"
    build_models(sandbox, ["station_yearly"])
    missing_country_sql = f"SELECT * FROM marts.{name} WHERE country_code = ''"
    checks = [
        not_null("year"),
        custom.sql_check(sandbox, "has_country", missing_country_sql),
    ]
    custom.build_custom_model(sandbox, name, COUNTRY_TEMPERATURE_YEARLY, checks)
    return sandbox.read(name)


def source_to_marts(
    spark: SparkSession, folder: Location, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Load a new warehouse from the source files and message log, and return its global mart."""
    sandbox = Warehouse.sandbox(spark, folder, now)
    run_pipeline(sandbox, sandbox.read(SOURCE))
    return sandbox.read("global_temperature_yearly").drop("updated_at")


def sql_over_views(
    spark: SparkSession,
    folder: Location,
    now: datetime = DEFAULT_NOW,
    text: str = BUSIEST_STATION_MONTHS,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Return up to ``max_rows`` rows of a query; the default ranks station-months by row count."""
    return run_sql(Warehouse(spark, folder, now), text, max_rows)
