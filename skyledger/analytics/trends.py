"""Temperature trends computed against each station's own historical baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.temperature import measured
from skyledger.functions.geo import is_valid_coordinate
from skyledger.functions.numbers import (
    constant,
    from_tenths,
    round_half_even,
    to_tenths,
)
from skyledger.operators.frames import checkpoint

MIN_READINGS_PER_YEAR = 30
CELL_DEGREES = 5


def temperature_anomalies(readings: DataFrame) -> DataFrame:
    """Compare each station's monthly mean with its normal (that month's mean over all years)."""
    # The window runs after aggregation, so each partition holds only one row per year.
    station_month_window = Window.partitionBy("station_id", "month")
    return (
        measured(readings, "temp_avg_c")
        .groupBy("station_id", "year", "month")
        .agg(F.count("*").alias("reading_count"), _mean_temperature())
        .withColumn("normal_temp_c", F.avg("mean_temp_c").over(station_month_window))
        .withColumn("normal_years", F.count("*").over(station_month_window))
        .withColumn(
            "anomaly_c",
            round_half_even(F.col("mean_temp_c") - F.col("normal_temp_c"), 2),
        )
    )


def warming_map(
    readings: DataFrame, base_decade: int = 1950, target_decade: int = 2010
) -> DataFrame:
    """Compute the mean temperature change between two decades for each grid cell.

    Cells are keyed by their south-west corner. Changes are computed per station, cell and calendar
    month, so new stations and uneven seasonal coverage do not bias the result. Coordinates (0, 0)
    are treated as missing.
    """

    def in_decade(decade: int) -> Column:
        return F.col("year").between(decade, decade + 9)

    def decade_mean(decade: int) -> Column:
        return F.avg(F.when(in_decade(decade), to_tenths("temp_avg_c")))

    def floor_to_grid(column: str) -> Column:
        return (F.floor(F.floor(column) / CELL_DEGREES) * CELL_DEGREES).cast("int")

    has_location = (F.col("latitude") != 0) | (F.col("longitude") != 0)
    station_month_changes = (
        measured(readings, "temp_avg_c")
        .filter(
            (in_decade(base_decade) | in_decade(target_decade))
            & has_location
            & is_valid_coordinate("latitude", "longitude")
        )
        .groupBy(
            F.least(floor_to_grid("latitude"), F.lit(90 - CELL_DEGREES)).alias(
                "cell_lat"
            ),
            (F.pmod(floor_to_grid("longitude") + 180, 360) - 180).alias("cell_lon"),
            "station_id",
            "month",
        )
        .agg(
            from_tenths(decade_mean(target_decade) - decade_mean(base_decade)).alias(
                "change"
            )
        )
        .filter(F.col("change").isNotNull())
    )
    return station_month_changes.groupBy("cell_lat", "cell_lon").agg(
        F.count_distinct("station_id").alias("station_count"),
        F.count("*").alias("pair_count"),
        round_half_even(F.avg("change"), 2).alias("warming_c"),
    )


def yearly_means(
    readings: DataFrame, min_readings: int = MIN_READINGS_PER_YEAR
) -> DataFrame:
    """Compute ``mean_temp_c`` for each station and year with at least ``min_readings`` values."""
    return (
        measured(readings, "temp_avg_c")
        .groupBy("station_id", "year")
        .agg(_mean_temperature(), F.count("*").alias("reading_count"))
        .filter(F.col("reading_count") >= min_readings)
        .drop("reading_count")
    )


def station_warming_trends(means: DataFrame, min_years: int = 5) -> DataFrame:
    """Fit a least-squares linear trend to each station's yearly means."""
    years_from_2000 = F.col("year") - 2000
    return (
        means.groupBy("station_id")
        .agg(
            F.count("*").alias("year_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            (F.regr_slope("mean_temp_c", years_from_2000) * 10).alias(
                "trend_c_per_decade"
            ),
            F.regr_intercept("mean_temp_c", years_from_2000).alias("fitted_2000_c"),
        )
        .filter(F.col("year_count") >= min_years)
    )


def adjusted_global_temperature(means: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute yearly global temperatures, adjusted for the changing mix of warm and cold stations.

    Yearly means are modelled as a level per year plus an offset per station, fitted by alternating
    least squares. Each station's means are collected into one array with an entry per year, so
    computing its offset needs no shuffle and each iteration exchanges only one level per year.
    """
    station_series = checkpoint(
        means.groupBy("station_id")
        .agg(F.collect_list(F.struct("year", "mean_temp_c")).alias("means"))
        .select("means")
    )
    offset = F.lit(0.0)
    for _ in range(iterations - 1):
        year_levels = (
            _estimate_year_levels(station_series, offset)
            .select("year", "adjusted_temp_c")
            .collect()
        )
        offset = _estimate_station_offset(dict(year_levels))
    return _estimate_year_levels(station_series, offset)


def _mean_temperature() -> Column:
    return from_tenths(F.avg(to_tenths("temp_avg_c"))).alias("mean_temp_c")


def _estimate_year_levels(station_series: DataFrame, offset: Column) -> DataFrame:
    return (
        station_series.withColumn("offset", offset)
        .select("offset", F.inline("means"))
        .groupBy("year")
        .agg(
            F.count("*").alias("station_count"),
            F.avg("mean_temp_c").alias("raw_temp_c"),
            F.avg(F.col("mean_temp_c") - F.col("offset")).alias("adjusted_temp_c"),
        )
    )


def _estimate_station_offset(year_levels: dict[int, float]) -> Column:
    years = range(min(year_levels, default=0), max(year_levels, default=0) + 1)
    level_array = constant([year_levels.get(year) for year in years], "array<double>")
    residual_sum = F.aggregate(
        "means",
        F.lit(0.0),
        lambda acc, entry: acc
        + entry["mean_temp_c"]
        - level_array[entry["year"] - years.start],
    )
    return residual_sum / F.size("means")
