"""Row-level models that conform both raw observation tables to one schema and convert units.

None of these transformations shuffles, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import from_tenths
from skyledger.functions.weather import extract_country_code, is_plausible_temperature
from skyledger.schemas import MEASURES, OBSERVATION, STATION_DAY

FIRST_STAGED_DAY = date(1900, 1, 1)


def to_history_schema(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform landed rows to the historical schema and append the ``keep`` columns."""
    return landed.select(
        *STATION_DAY,
        *(F.col(name).cast(OBSERVATION[name].dataType) for name in MEASURES),
        F.struct("lon", "lat").alias("location"),
        "elevation",
        "name",
        *keep,
    )


def flatten_location(df: DataFrame) -> DataFrame:
    """Flatten the ``location`` struct into ``lon`` and ``lat``, preserving column order."""
    return df.select(
        *("location.*" if name == "location" else name for name in df.columns)
    )


def observations_all(history: DataFrame, landed: DataFrame) -> DataFrame:
    """Union both raw tables, unfiltered, using the historical schema."""
    return history.select(*OBSERVATION.names).unionByName(to_history_schema(landed))


def stage_landed(
    landed: DataFrame, as_of: date | Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply the :func:`stage_observations` transformation to landed rows only."""
    return _tag_source(to_history_schema(landed, keep), "streaming", keep).filter(
        is_in_staging_range(as_of)
    )


def stage_observations(
    history: DataFrame, landed: DataFrame, as_of: date, keep: Sequence[str] = ()
) -> DataFrame:
    """Union both raw tables from 1900 through ``as_of``, tagged by source. Duplicates are kept."""
    return tag_observations(history, landed, keep).filter(is_in_staging_range(as_of))


def tag_observations(
    history: DataFrame, landed: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Union and tag both raw tables like :func:`stage_observations`, without the date filter."""
    tagged_landed = _tag_source(to_history_schema(landed, keep), "streaming", keep)
    return _tag_source(history, "historical", keep).unionByName(tagged_landed)


def is_in_staging_range(as_of: date | Column) -> Column:
    """Check whether ``obs_date`` is between 1900-01-01 and ``as_of``, inclusive."""
    return F.col("obs_date").between(FIRST_STAGED_DAY, as_of)


def stage_stations(stations: DataFrame) -> DataFrame:
    """Rename the station id and name columns, drop rows with empty ids and trim the names."""
    return (
        stations.withColumnsRenamed({"id": "station_id", "name": "station_name"})
        .filter(F.col("station_id") != "")
        .withColumn("station_name", F.trim("station_name"))
    )


def enrich_observations(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return readings: staged rows with a plausible maximum temperature, in standard units."""
    return convert_units(staged.filter(is_plausible_temperature("temp_max")), keep)


def convert_units(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert staged rows to the :func:`enrich_observations` schema without filtering."""
    return staged.select(
        *STATION_DAY,
        F.year("obs_date").alias("year"),
        F.month("obs_date").alias("month"),
        from_tenths("temp_avg").alias("temp_avg_c"),
        from_tenths("temp_max").alias("temp_max_c"),
        from_tenths("temp_min").alias("temp_min_c"),
        from_tenths("precipitation").alias("precipitation_mm"),
        F.col("snowfall").alias("snowfall_mm"),
        F.col("snow_depth").alias("snow_depth_mm"),
        F.col("percent_daily_sun").alias("pct_sun"),
        from_tenths("average_wind_speed").alias("avg_wind_ms"),
        from_tenths("max_wind_speed").alias("max_wind_ms"),
        "weather_type",
        "longitude",
        "latitude",
        "elevation",
        F.trim("name").alias("station_name"),
        extract_country_code("station_id").alias("country_code"),
        "source_type",
        *keep,
    )


def _tag_source(df: DataFrame, source_type: str, keep: Sequence[str]) -> DataFrame:
    return df.select(
        *STATION_DAY,
        *MEASURES,
        F.col("location.lon").alias("longitude"),
        F.col("location.lat").alias("latitude"),
        "elevation",
        "name",
        F.lit(source_type).alias("source_type"),
        *keep,
    )
