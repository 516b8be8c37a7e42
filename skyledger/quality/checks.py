"""Data quality check definitions. By default, a check passes if it finds no failures."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORPHANS = "orphan_stations"
ORPHAN_THRESHOLD = 1_000_000


@dataclass(frozen=True)
class Check:
    """A data quality check on one column.

    ``failures`` returns one row per failure. ``suspect`` is a predicate matching the violating
    rows, set for checks that can be evaluated row by row; a single scan can then verify all such
    checks on a table. ``tolerates`` returns whether a given failure count still passes.
    """

    name: str
    column: str
    failures: Callable[[DataFrame], DataFrame]
    suspect: Column | None = None
    tolerates: Callable[[int], bool] = lambda count: count == 0

    def may_fail(self, row_filter: Column | bool = True) -> Column:
        """Return an aggregate that is true if rows matching ``row_filter`` may fail the check."""
        return (
            F.lit(True)
            if self.suspect is None
            else F.bool_or(self.suspect & row_filter)
        )


def not_null(column: str) -> Check:
    """Build a check that fails for each row in which the column is null."""
    return _row_check("not_null", column, F.isnull(column))


def no_future_dates(column: str, as_of: date) -> Check:
    """Build a check that fails for each row dated after ``as_of``."""
    return _row_check("no_future_dates", column, F.col(column) > as_of)


def temperature_range(column: str, low: float, high: float) -> Check:
    """Build a check that fails for each row with a temperature outside the bounds; nulls pass."""
    return _row_check("temperature_range", column, ~F.col(column).between(low, high))


def unique(column: str) -> Check:
    """Build a check that fails for each duplicated non-null value."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        counts = _count_occurrences(df.filter(F.col(column).isNotNull()), column)
        return counts.filter(F.col("occurrences") > 1)

    return Check("unique", column, find_duplicates)


def accepted_values(column: str, values: Collection) -> Check:
    """Build a check that fails for each distinct non-null value not in ``values``."""
    is_invalid = ~F.col(column).isin(*values)
    return Check(
        "accepted_values",
        column,
        lambda df: _count_occurrences(df.filter(is_invalid), column),
        is_invalid,
    )


def orphan_stations(stations: DataFrame, threshold: int = ORPHAN_THRESHOLD) -> Check:
    """Build a check that fails for each station id missing from ``stations``.

    Up to ``threshold`` orphan ids are tolerated, or any number if ``stations`` is empty. A
    threshold of 0 makes it a strict referential integrity check. Input with a ``row_count`` column
    is treated as pre-aggregated, with each row representing that many observations.
    """

    def find_orphans(df: DataFrame) -> DataFrame:
        count = F.sum("row_count") if "row_count" in df.columns else F.count("*")
        observed = df.groupBy("station_id").agg(count.alias("row_count"))
        return observed.join(
            stations.select("station_id").distinct(), "station_id", "left_anti"
        )

    return Check(
        ORPHANS,
        "station_id",
        find_orphans,
        tolerates=lambda count: count <= threshold or stations.isEmpty(),
    )


def _row_check(name: str, column: str, is_invalid: Column) -> Check:
    return Check(name, column, lambda df: df.filter(is_invalid), is_invalid)


def _count_occurrences(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("occurrences"))
