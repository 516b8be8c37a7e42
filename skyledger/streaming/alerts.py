"""Extreme weather alerts generated directly from the message stream."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.weather import event_type
from skyledger.ingest.messages import decode_valid_readings
from skyledger.models.staging import enrich_observations, stage_landed
from skyledger.models.stations import with_country_name
from skyledger.schemas import MESSAGE_ID, STATION_DAY
from skyledger.sources.tables import Table
from skyledger.streaming.runs import StreamRunner, make_idempotent_writer


def extreme_alerts(
    messages_df: DataFrame, countries_df: DataFrame, as_of: date | Column
) -> DataFrame:
    """Return one alert for each message that qualifies for the extreme events mart."""
    staged_df = stage_landed(decode_valid_readings(messages_df), as_of, keep=MESSAGE_ID)
    events_df = (
        enrich_observations(staged_df, keep=MESSAGE_ID)
        .withColumn("event_type", event_type())
        .filter(F.col("event_type").isNotNull())
    )
    return with_country_name(events_df, countries_df).select(
        *MESSAGE_ID,
        *STATION_DAY,
        "event_type",
        "country_name",
        "temp_max_c",
        "temp_min_c",
        "precipitation_mm",
        F.col("snowfall_mm").cast("int"),
    )


def start_alerts(
    messages_df: DataFrame, countries_df: DataFrame, table: Table, runner: StreamRunner
) -> StreamingQuery:
    """Start a query that appends :func:`extreme_alerts` to ``table``, skipping malformed messages."""
    alerts_df = extreme_alerts(messages_df, countries_df, runner.today())
    table.create(alerts_df.schema)
    return runner.start(alerts_df, make_idempotent_writer(table, runner))
