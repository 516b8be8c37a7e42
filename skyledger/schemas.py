"""Explicit schemas for the raw tables. Ingestion never relies on schema inference.

Temperatures, precipitation and wind speeds are stored in tenths (of a degree Celsius, a millimetre
and a metre per second). Snowfall and snow depth are whole millimetres.
"""

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


MEASURES = (
    "temp_avg",
    "temp_max",
    "temp_min",
    "precipitation",
    "snowfall",
    "snow_depth",
    "percent_daily_sun",
    "average_wind_speed",
    "max_wind_speed",
    "weather_type",
)

STATION_DAY = ("station_id", "obs_date")
MESSAGE_ID = ("topic_partition", "topic_offset")

OBSERVATION = _build_schema(
    station_id=StringType(),
    obs_date=DateType(),
    temp_avg=IntegerType(),
    temp_max=IntegerType(),
    temp_min=IntegerType(),
    precipitation=LongType(),
    snowfall=LongType(),
    snow_depth=LongType(),
    percent_daily_sun=ShortType(),
    average_wind_speed=LongType(),
    max_wind_speed=LongType(),
    weather_type=ByteType(),
    location=_build_schema(lon=DoubleType(), lat=DoubleType()),
    elevation=FloatType(),
    name=StringType(),
)

MESSAGE_READING = _build_schema(
    station_id=StringType(),
    obs_date=DateType(),
    temp_avg=IntegerType(),
    temp_max=IntegerType(),
    temp_min=IntegerType(),
    precipitation=IntegerType(),
    snowfall=IntegerType(),
    snow_depth=IntegerType(),
    percent_daily_sun=ByteType(),
    average_wind_speed=IntegerType(),
    max_wind_speed=IntegerType(),
    weather_type=ByteType(),
    lat=DoubleType(),
    lon=DoubleType(),
    elevation=FloatType(),
    name=StringType(),
)

STATION_ATTRIBUTES = _build_schema(
    name=StringType(),
    country=StringType(),
    state=StringType(),
    latitude=FloatType(),
    longitude=FloatType(),
    elevation=FloatType(),
    wmo_id=StringType(),
)

_LOG_POSITION = _build_schema(topic_offset=LongType(), topic_partition=LongType())

MESSAGE = _build_schema(
    _LOG_POSITION,
    msg_key=StringType(),
    msg_value=StringType(),
    produced_at=TimestampType(),
)
LANDED_OBSERVATION = _build_schema(
    MESSAGE_READING, _LOG_POSITION, ingested_at=TimestampType()
)
DEAD_LETTER = _build_schema(
    _build_schema(raw_message=StringType(), error_text=StringType()),
    _LOG_POSITION,
    ingested_at=TimestampType(),
)
DELIVERY_REPORT = _build_schema(_LOG_POSITION, produced_at=TimestampType())
DEADLINE = _build_schema(
    topic_partition=LongType(),
    topic_offset=LongType(),
    produced_at=TimestampType(),
    deadline=TimestampType(),
)

LISTED_STATION = _build_schema(
    _build_schema(station_id=StringType()), STATION_ATTRIBUTES
)
LOADED_STATION = _build_schema(
    _build_schema(id=StringType()), STATION_ATTRIBUTES, loaded_at=TimestampType()
)
STATION_SNAPSHOT = _build_schema(
    _build_schema(station_id=StringType(), snapshot_date=DateType()), STATION_ATTRIBUTES
)
COUNTRY = _build_schema(country_code=StringType(), country_name=StringType())

REQUEST = _build_schema(
    event_time=TimestampType(),
    query_duration_ms=LongType(),
    event_kind=StringType(),
    query_kind=StringType(),
    database_names=ArrayType(StringType()),
)
JOB_RUN = _build_schema(
    run_id=LongType(),
    job_name=StringType(),
    run_status=StringType(),
    started_at=TimestampType(),
    ended_at=TimestampType(),
)
