"""DuckDB reference queries used in tests to verify the final output of the streaming jobs."""

from skyledger.ingest.sql import DECODE_MESSAGES, LANDING_MESSAGES
from skyledger.models.sql import EVENT_TYPE, IS_READING, NOW, STATION_YEAR_COLUMNS
from skyledger.monitoring.sql import DELIVERIES

STREAM_INGEST = f"SELECT *, {NOW} AS ingested_at FROM ({DECODE_MESSAGES})"

EVOLVE_MESSAGE_SCHEMA = f"""
SELECT topic_partition, topic_offset, station_id, obs_date, temp_max, '' AS quality_flag
FROM observations_streaming
UNION ALL
SELECT topic_partition, topic_offset, station_id, obs_date, temp_max, quality_flag
FROM ({LANDING_MESSAGES})
"""

STREAM_THROUGHPUT = """
SELECT date_trunc('minute', make_timestamp(epoch_us(produced_at))) AS window_start,
       count(*) AS message_count, count(*) / 60 AS messages_per_sec,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS payload_bytes
FROM observation_messages
GROUP BY 1
"""

STREAM_EXTREME_ALERTS = f"""
SELECT topic_partition, topic_offset, station_id, obs_date, {EVENT_TYPE} AS event_type,
       country_name, temp_max / 10 AS temp_max_c, temp_min / 10 AS temp_min_c,
       precipitation / 10 AS precipitation_mm, snowfall AS snowfall_mm
FROM ({DECODE_MESSAGES}) LEFT JOIN countries ON country_code = left(station_id, 2)
WHERE {IS_READING} AND event_type IS NOT NULL
"""

STREAM_STATION_YEARLY = f"""
SELECT {STATION_YEAR_COLUMNS} FROM observations_streaming WHERE {IS_READING} GROUP BY ALL
"""

STREAM_LATE_MESSAGES = f"""
SELECT topic_partition, topic_offset, produced_at, deadline
FROM ({DELIVERIES})
WHERE deadline <= {NOW} AND NOT on_time
"""
