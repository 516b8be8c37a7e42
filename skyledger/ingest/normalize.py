"""Normalize source rows, where any field may be null, by filling in default values."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
)

from skyledger.functions.clock import timestamp_literal
from skyledger.schemas import MEASURES, OBSERVATION, STATION_ATTRIBUTES
from skyledger.sources.files import read_files

DEFAULT_DATE = date(1970, 1, 1)


def or_default(value: Column, data_type: DataType) -> Column:
    """Replace nulls with the type's default: '' for strings, 1970-01-01 for dates, otherwise 0."""
    default = {StringType(): "", DateType(): DEFAULT_DATE}.get(data_type, 0)
    return F.coalesce(value, F.lit(default).cast(data_type))


def read_source_observations(spark: SparkSession, path: str) -> DataFrame:
    """Read source files with the declared schema, keeping the source type of ``location``."""
    fields = {field.name: field for field in OBSERVATION}
    source_schema = spark.read.parquet(path).schema
    if "location" in source_schema.names:
        fields["location"] = source_schema["location"]
    return read_files(spark, path, StructType(list(fields.values())))


def year_range(start_year: int, end_year: int) -> range:
    """Return the years from ``start_year`` to ``end_year``, inclusive."""
    if start_year > end_year:
        raise ValueError(
            f"the start year {start_year} is after the end year {end_year}"
        )
    return range(start_year, end_year + 1)


def in_years(years: Collection[int]) -> Column:
    """Build a predicate for ``obs_date`` in ``years``, using date ranges to allow pushdown."""
    return _in_year_ranges(
        "obs_date",
        [
            (date(start, 1, 1), date(end, 12, 31))
            for start, end in _merge_year_ranges(years)
        ],
    )


def of_years(rows: DataFrame, years: Collection[int]) -> DataFrame:
    """Filter to ``years``, using partition pruning if possible and row group skipping otherwise."""
    if "year" not in rows.columns:
        return rows.filter(in_years(years))
    if "decade" in rows.columns:
        rows = rows.filter(
            _in_year_ranges(
                "decade",
                [(start - start % 10, end) for start, end in _merge_year_ranges(years)],
            )
        )
    return rows.filter(_in_year_ranges("year", _merge_year_ranges(years)))


def scan_years(source: DataFrame, years: Collection[int]) -> DataFrame:
    """Filter source rows to ``years``, treating null dates as 1970."""
    predicate = in_years(years)
    if DEFAULT_DATE.year in years:
        predicate |= F.isnull("obs_date")
    return source.filter(predicate)


def normalize_observations(source: DataFrame, *, keep_nulls: bool = False) -> DataFrame:
    """Conform source rows to the history schema, replacing nulls with defaults.

    Filling measures with 0 biases averages towards zero; ``keep_nulls`` leaves measures null.
    """

    def normalize_field(field: StructField) -> Column:
        if field.name == "location":
            lon, lat = _extract_coordinates(source.schema["location"].dataType)
            return F.struct(
                _normalize_coordinate(lon).alias("lon"),
                _normalize_coordinate(lat).alias("lat"),
            )
        if keep_nulls and field.name in MEASURES:
            return F.col(field.name)
        return or_default(F.col(field.name), field.dataType)

    return source.select(
        *(normalize_field(field).alias(field.name) for field in OBSERVATION)
    )


def normalize_stations(source: DataFrame, now: datetime) -> DataFrame:
    """Conform source stations to the table schema, filling nulls in all columns but ``wmo_id``."""
    return source.select(
        or_default(F.col("station_id"), StringType()).alias("id"),
        *(
            or_default(F.col(field.name), field.dataType).alias(field.name)
            for field in STATION_ATTRIBUTES
            if field.name != "wmo_id"
        ),
        "wmo_id",
        timestamp_literal(now).alias("loaded_at"),
    )


def _merge_year_ranges(years: Collection[int]) -> list[tuple[int, int]]:
    """Merge consecutive years into inclusive ``(start, end)`` ranges."""
    starts = sorted({year for year in years if year - 1 not in years})
    ends = sorted({year for year in years if year + 1 not in years})
    return list(zip(starts, ends, strict=True))


def _in_year_ranges(column: str, ranges: list[tuple]) -> Column:
    predicate = F.lit(False)
    for start, end in ranges:
        predicate |= F.col(column).between(start, end)
    return predicate


def _extract_coordinates(data_type: DataType) -> tuple[Column, Column]:
    location = F.col("location")
    if isinstance(data_type, ArrayType):
        pair = F.when(F.size(location) >= 2, location)
        return F.get(pair, 0), F.get(pair, 1)
    if isinstance(data_type, StructType):
        for lon, lat in (("lon", "lat"), ("1", "2")):
            if {lon, lat} <= set(data_type.names):
                return location[lon], location[lat]
    raise TypeError(
        f"location must be a pair or have the fields lon/lat or 1/2, not {data_type.simpleString()}"
    )


def _normalize_coordinate(coordinate: Column) -> Column:
    return F.coalesce(coordinate.cast("double"), F.lit(0.0))
