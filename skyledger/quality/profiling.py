"""Profiles of the raw tables and of the bias introduced by load-time defaults."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import from_tenths
from skyledger.operators.frames import top_n, union_labelled
from skyledger.operators.joins import lookup_join
from skyledger.schemas import MEASURES, STATION_DAY

CORE_MEASURES = ("temp_avg", "temp_max", "temp_min", "precipitation")


def row_counts(
    tables: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Return the ``row_count`` of each table, with the table name in ``label_column``."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_labelled(counts, label_column)


def null_counts(df: DataFrame) -> DataFrame:
    """Count the nulls in every top-level column in a single scan."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("null_count"),
        )
        for name in df.columns
    )
    return (
        df.agg(F.array(*column_stats).alias("columns"), F.count("*").alias("row_count"))
        .select(F.inline("columns"), "row_count")
        .withColumn("passed", F.col("null_count") == 0)
    )


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Return the rows in which any top-level column is null."""
    return df.filter(F.array_contains(F.array(*map(F.isnull, df.columns)), True))


def data_boundaries(history: DataFrame) -> DataFrame:
    """Return one row with the date range, temperature extremes and station count."""
    return history.agg(
        F.min("obs_date").alias("earliest_date"),
        F.max("obs_date").alias("latest_date"),
        from_tenths(F.min("temp_min")).alias("min_temp_c"),
        from_tenths(F.max("temp_max")).alias("max_temp_c"),
        F.count_distinct("station_id").alias("station_count"),
    )


def stations_without_precipitation(history: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top zero-precipitation stations by record count; they likely have no gauge."""
    dry_stations = (
        history.groupBy("station_id", "name")
        .agg(
            F.count("*").alias("record_count"),
            F.max("obs_date").alias("latest_date"),
            F.sum("precipitation").alias("precipitation"),
        )
        .filter(F.col("precipitation") == 0)
        .drop("precipitation")
    )
    return top_n(dry_stations, limit, F.desc("record_count"), "station_id", "name")


def missing_value_bias(source: DataFrame) -> DataFrame:
    """Compute the bias in the mean caused by filling nulls with 0, per year and measure."""
    measure_stats = (
        F.struct(
            F.lit(name).alias("measure_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            from_tenths(F.avg(F.coalesce(name, F.lit(0)))).alias("mean_defaulted"),
            from_tenths(F.avg(name)).alias("mean_known"),
        )
        for name in CORE_MEASURES
    )
    return (
        source.filter(F.col("obs_date").isNotNull())
        .groupBy(F.year("obs_date").alias("year"))
        .agg(F.array(*measure_stats).alias("measures"))
        .select("year", F.inline("measures"))
        .withColumn("bias", F.col("mean_defaulted") - F.col("mean_known"))
    )


def reconcile_replay(history: DataFrame, landed: DataFrame) -> DataFrame:
    """Find station-days double-counted across both tables and flag whether their values match."""
    columns = (*STATION_DAY, *CORE_MEASURES)
    landed_keys = landed.select(*STATION_DAY).distinct()
    # The history is far larger than the landing table, so semi-join it before aggregating.
    replayed = lookup_join(
        history.select(*columns), landed_keys, STATION_DAY, "left_semi"
    )
    versions = (
        union_labelled(
            {"historical": replayed, "streaming": landed.select(*columns)}, "source"
        )
        .groupBy(*columns)
        .agg(
            F.count_if(F.col("source") == "historical").alias("historical_rows"),
            F.count_if(F.col("source") == "streaming").alias("streaming_rows"),
        )
    )
    return (
        versions.groupBy(*STATION_DAY)
        .agg(
            F.sum("historical_rows").alias("historical_rows"),
            F.sum("streaming_rows").alias("streaming_rows"),
            F.count("*").alias("version_count"),
        )
        .filter(F.col("historical_rows") > 0)
        .withColumn("agrees", F.col("version_count") == 1)
    )


def station_coverage(source: DataFrame) -> DataFrame:
    """Compute the date range of non-null values and its gaps, per station and measure."""
    station_days = (
        source.filter(F.col("obs_date").isNotNull() & (F.col("station_id") != ""))
        .groupBy(*STATION_DAY)
        .agg(*(F.bool_or(F.col(name).isNotNull()).alias(name) for name in MEASURES))
    )
    # There is one row per station-day. All ten measures share this window, so it sorts only once.
    prior_days = (
        Window.partitionBy("station_id")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def covered_date(measure: str) -> Column:
        return F.when(F.col(measure), F.col("obs_date"))

    def gap_before(measure: str) -> Column:
        return (
            F.datediff(
                covered_date(measure), F.max(covered_date(measure)).over(prior_days)
            )
            - 1
        )

    def summarize_coverage(measure: str) -> Column:
        first = F.min(covered_date(measure))
        last = F.max(covered_date(measure))
        gap = f"{measure}_gap"
        return F.struct(
            F.lit(measure).alias("measure_name"),
            first.alias("first_date"),
            last.alias("last_date"),
            F.count_if(measure).alias("covered_days"),
            (F.count_if(measure) / (F.datediff(last, first) + 1)).alias(
                "coverage_share"
            ),
            F.count_if(F.col(gap) > 0).alias("gap_count"),
            F.zeroifnull(F.max(gap)).cast("long").alias("longest_gap_days"),
        )

    return (
        station_days.withColumns({f"{name}_gap": gap_before(name) for name in MEASURES})
        .groupBy("station_id")
        .agg(F.array(*map(summarize_coverage, MEASURES)).alias("measures"))
        .select("station_id", F.inline("measures"))
        .filter(F.col("covered_days") > 0)
    )
