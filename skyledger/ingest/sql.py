"""DuckDB reference queries that tests compare against the output of the load jobs."""

from skyledger.models.sql import FLAT_HISTORY, NOW

SCAN_YEAR_RANGE = """
SELECT * EXCLUDE (location, elevation, name), location.lon AS lon, location.lat AS lat,
       elevation, name
FROM observations_source
WHERE coalesce(year(obs_date), 1970) BETWEEN 1763 AND 2010
"""

NORMALIZE_OBSERVATIONS = """
SELECT coalesce(station_id, '') AS station_id, coalesce(obs_date, DATE '1970-01-01') AS obs_date,
       coalesce(temp_avg, 0) AS temp_avg, coalesce(temp_max, 0) AS temp_max,
       coalesce(temp_min, 0) AS temp_min, coalesce(precipitation, 0) AS precipitation,
       coalesce(snowfall, 0) AS snowfall, coalesce(snow_depth, 0) AS snow_depth,
       coalesce(percent_daily_sun, 0) AS percent_daily_sun,
       coalesce(average_wind_speed, 0) AS average_wind_speed,
       coalesce(max_wind_speed, 0) AS max_wind_speed, coalesce(weather_type, 0) AS weather_type,
       coalesce(location.lon, 0) AS lon, coalesce(location.lat, 0) AS lat,
       coalesce(elevation, 0) AS elevation, coalesce(name, '') AS name
FROM observations_source
"""

BACKFILL_HISTORICAL = f"""
SELECT *, year(obs_date)::INT AS year
FROM ({NORMALIZE_OBSERVATIONS})
WHERE year(obs_date) BETWEEN 1763 AND 2010
  AND weather_type BETWEEN 0 AND 20
  AND percent_daily_sun BETWEEN 0 AND 255
  AND least(precipitation, snowfall, snow_depth, average_wind_speed, max_wind_speed) >= 0
  AND greatest(precipitation, snowfall, snow_depth, average_wind_speed, max_wind_speed) < 2 ** 32
"""

RESUME_BACKFILL = f"""
SELECT year(obs_date)::INT AS year, 'skipped' AS status, 0::BIGINT AS rows_added,
       count(*) AS row_count, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM observations_historical
GROUP BY 1
UNION ALL
SELECT year, 'loaded', count(*), count(*), min(obs_date), max(obs_date)
FROM ({BACKFILL_HISTORICAL})
WHERE year NOT IN (SELECT year(obs_date) FROM observations_historical)
GROUP BY 1
"""

RELOAD_YEAR = f"""
SELECT year(obs_date)::INT AS year, count(*) AS row_count,
       count(DISTINCT station_id) AS station_count, min(obs_date) AS first_date,
       max(obs_date) AS last_date, sum(temp_max)::BIGINT AS temp_max_sum
FROM (
    SELECT * FROM ({FLAT_HISTORY}) WHERE year(obs_date) <> 1985
    UNION ALL
    SELECT * EXCLUDE (year) FROM ({BACKFILL_HISTORICAL}) WHERE year = 1985)
GROUP BY 1
"""

LOAD_STATIONS = f"""
SELECT coalesce(station_id, '') AS id, coalesce(name, '') AS name, coalesce(country, '') AS country,
       coalesce(state, '') AS state, coalesce(latitude, 0) AS latitude,
       coalesce(longitude, 0) AS longitude, coalesce(elevation, 0) AS elevation, wmo_id,
       {NOW} AS loaded_at
FROM stations_source
"""

VERIFY_BACKFILL = """
SELECT *, CASE WHEN total_rows = 0 THEN 'fail' WHEN station_rows = 0 THEN 'warn' ELSE 'pass' END
          AS status
FROM (
    SELECT count(*) AS total_rows, min(obs_date) AS first_date, max(obs_date) AS last_date,
           count(DISTINCT year(obs_date)) AS year_count,
           (SELECT count(*) FROM stations_source) AS station_rows
    FROM observations_historical)
"""

ROWS_PER_YEAR = """
SELECT year(obs_date)::INT AS year, count(*) AS row_count, min(obs_date) AS first_date,
       max(obs_date) AS last_date
FROM observations_historical
GROUP BY 1
"""

VALIDATE_RECORDS = f"""
SELECT year(obs_date)::INT AS year,
       CASE WHEN station_id = '' THEN 'empty_id'
            WHEN weather_type NOT BETWEEN 0 AND 20 THEN 'bad_weather_type'
            ELSE 'sent' END AS outcome,
       count(*) AS row_count
FROM ({NORMALIZE_OBSERVATIONS})
GROUP BY ALL
"""


def _message_field_sql(name: str, sql_type: str) -> str:
    """Build SQL to parse a message field: its default if missing or null, and null if invalid."""
    integer_types = "'BIGINT', 'UBIGINT'"
    numeric_types = f"{integer_types}, 'DOUBLE'"
    accepted_types = {
        "VARCHAR": "'VARCHAR'",
        "DOUBLE": numeric_types,
        "FLOAT": numeric_types,
    }.get(sql_type, integer_types)
    default = "''" if sql_type == "VARCHAR" else f"0::{sql_type}"
    return f"""
    CASE WHEN coalesce(json_type(body, '$.{name}'), 'NULL') = 'NULL' THEN {default}
         WHEN json_type(body, '$.{name}') IN ({accepted_types})
         THEN try_cast(body ->> '$.{name}' AS {sql_type}) END"""


LANDING_MESSAGES = f"""
SELECT *
FROM (
    SELECT topic_partition, topic_offset,
           {_message_field_sql("station_id", "VARCHAR")} AS station_id,
           CASE WHEN (body ->> '$.date') SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'
                THEN try_cast(body ->> '$.date' AS DATE) END AS obs_date,
           {_message_field_sql("tempAvg", "INT")} AS temp_avg,
           {_message_field_sql("tempMax", "INT")} AS temp_max,
           {_message_field_sql("tempMin", "INT")} AS temp_min,
           {_message_field_sql("precipitation", "INT")} AS precipitation,
           {_message_field_sql("snowfall", "INT")} AS snowfall,
           {_message_field_sql("snowDepth", "INT")} AS snow_depth,
           {_message_field_sql("percentDailySun", "TINYINT")} AS percent_daily_sun,
           {_message_field_sql("averageWindSpeed", "INT")} AS average_wind_speed,
           {_message_field_sql("maxWindSpeed", "INT")} AS max_wind_speed,
           {_message_field_sql("weatherType", "TINYINT")} AS weather_type,
           {_message_field_sql("lat", "DOUBLE")} AS lat,
           {_message_field_sql("lon", "DOUBLE")} AS lon,
           {_message_field_sql("elevation", "FLOAT")} AS elevation,
           {_message_field_sql("name", "VARCHAR")} AS name,
           coalesce({_message_field_sql("qualityFlag", "VARCHAR")}, '') AS quality_flag
    FROM (SELECT *, try_cast(msg_value AS JSON) AS body FROM observation_messages))
WHERE COLUMNS(*) IS NOT NULL
"""

DECODE_MESSAGES = f"SELECT * EXCLUDE (quality_flag) FROM ({LANDING_MESSAGES})"
