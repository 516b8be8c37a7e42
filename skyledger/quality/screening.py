"""Validate readings and quarantine those that are out of range, inconsistent or spikes."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.weather import is_plausible_temperature
from skyledger.operators.frames import checkpoint, map_concurrently
from skyledger.operators.joins import lookup_join, split_by_keys
from skyledger.operators.task_sizes import small_tasks
from skyledger.plans.warehouse import Warehouse
from skyledger.schemas import STATION_DAY

log = logging.getLogger(__name__)

CLEAN = "clean_observations"
QUARANTINE = "quarantined_observations"

# A temp_max is a spike if it is over this many tenths of a degree above or below both adjacent days.
SPIKE_THRESHOLD_TENTHS = 250


def with_quarantine_reason(staged: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first rule each row violates, or null for valid rows.

    A temperature of 0 is treated as missing and triggers no rule. Only rows near a spike day are
    shuffled for the join with the spike bounds.
    """
    high, low = F.col("temp_max"), F.col("temp_min")
    is_in_range = F.least(
        *map(is_plausible_temperature, ("temp_avg", "temp_max", "temp_min"))
    )
    reason = (
        F.when(~is_in_range, "out_of_range")
        .when((low > high) & (low != 0) & (high != 0), "min_above_max")
        .when(F.least("precipitation", "snowfall", "snow_depth") < 0, "negative_amount")
        .when((high != 0) & ~high.between(F.col("floor"), F.col("ceiling")), "spike")
    )
    with small_tasks(staged.sparkSession):
        bounds = checkpoint(_find_spike_days(staged))
    candidates, unmatched = split_by_keys(staged, bounds.select(*STATION_DAY))
    joined = lookup_join(candidates, bounds, STATION_DAY).unionByName(
        unmatched, allowMissingColumns=True
    )
    return joined.select(*staged.columns, reason.alias("reason"))


def screen(warehouse: Warehouse) -> dict[str, int]:
    """Overwrite the clean and quarantine tables; return row counts for 'clean' and each reason."""
    flagged = with_quarantine_reason(warehouse.read("stage_observations"))
    is_valid = F.isnull("reason")
    tables = {
        CLEAN: flagged.filter(is_valid).drop("reason"),
        QUARANTINE: flagged.filter(~is_valid),
    }
    clean, quarantine = map_concurrently(
        warehouse.spark, lambda name: warehouse.store(name, tables[name]), tables
    )
    counts = {
        "clean": clean.count(),
        **dict(quarantine.groupBy("reason").count().collect()),
    }
    log.info("screened readings: %s", counts)
    return counts


def _find_spike_days(staged: DataFrame) -> DataFrame:
    """Return the few station-days with a ``temp_max`` below ``floor`` or above ``ceiling``."""
    has_valid_max = (F.col("temp_max") != 0) & is_plausible_temperature("temp_max")
    station_days = (
        staged.filter(has_valid_max & (F.col("station_id") != ""))
        .groupBy(*STATION_DAY)
        .agg(F.min("temp_max").alias("lowest"), F.max("temp_max").alias("highest"))
    )
    # Each window partition has one row per day, regardless of how many readings the station has.
    window = Window.partitionBy("station_id").orderBy("obs_date")

    def lead_and_lag(column: str) -> tuple[Column, Column]:
        return F.lead(column).over(window), F.lag(column).over(window)

    bounds = {
        "floor": F.least(*lead_and_lag("lowest")) - SPIKE_THRESHOLD_TENTHS,
        "ceiling": F.greatest(*lead_and_lag("highest")) + SPIKE_THRESHOLD_TENTHS,
        "flanked": F.datediff(*lead_and_lag("obs_date")) == 2,
    }
    is_out_of_bounds = (F.col("lowest") < F.col("floor")) | (
        F.col("highest") > F.col("ceiling")
    )
    spike_days = station_days.withColumns(bounds).filter(
        F.col("flanked") & is_out_of_bounds
    )
    return spike_days.select(*STATION_DAY, "floor", "ceiling")
