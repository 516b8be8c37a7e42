"""What the models hold, stated in DuckDB SQL over the delivered tables; tests compare the two."""


def half_even(value: str, decimals: int) -> str:
    """SQL for ``value`` to so many ``decimals``, with exact halves going to the even neighbour."""
    return f"round_even(round(({value}) * 1e{decimals}, 8), 0) / 1e{decimals} + 0.0"


NOW = "TIMESTAMP '2025-01-01 00:00:00'"

MEASURE_COLUMNS = """
    temp_avg, temp_max, temp_min, precipitation, snowfall, snow_depth, percent_daily_sun,
    average_wind_speed, max_wind_speed, weather_type
"""

EVENT_TYPE = """
    CASE WHEN temp_max >= 450 THEN 'extreme_heat'
         WHEN temp_min <= -300 THEN 'extreme_cold'
         WHEN precipitation >= 1000 THEN 'heavy_rain'
         WHEN snowfall >= 300 THEN 'heavy_snow'
         WHEN weather_type = 10 THEN 'tornado' END
"""

IS_STAGED = "obs_date BETWEEN DATE '1900-01-01' AND DATE '2025-01-01'"
IS_READING = f"{IS_STAGED} AND temp_max BETWEEN -900 AND 600"

FLAT_HISTORY = f"""
SELECT station_id, obs_date, {MEASURE_COLUMNS}, location.lon AS lon, location.lat AS lat,
       elevation, name
FROM observations_historical
"""

# Landing times as plain UTC timestamps, whatever the connection's time zone.
LANDED_ROWS = """
SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at) FROM observations_streaming
"""

OBSERVATIONS_ALL = f"""
{FLAT_HISTORY}
UNION ALL
SELECT station_id, obs_date, {MEASURE_COLUMNS}, lon, lat, elevation, name
FROM observations_streaming
"""

TAGGED_OBSERVATIONS = f"""
SELECT *, 'historical' AS source_type FROM ({FLAT_HISTORY})
UNION ALL BY NAME
SELECT *, 'streaming' AS source_type FROM ({LANDED_ROWS})
"""

READINGS = f"SELECT * FROM ({TAGGED_OBSERVATIONS}) WHERE {IS_READING}"

STAGE_OBSERVATIONS = f"""
SELECT station_id, obs_date, {MEASURE_COLUMNS}, lon AS longitude, lat AS latitude, elevation, name,
       source_type
FROM ({TAGGED_OBSERVATIONS})
WHERE {IS_STAGED}
"""

STAGE_STATIONS = f"""
SELECT station_id, trim(coalesce(name, ''), ' ') AS station_name,
       coalesce(country, '') AS country, coalesce(state, '') AS state,
       coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude,
       coalesce(elevation, 0) AS elevation, wmo_id, {NOW} AS loaded_at
FROM stations_source
WHERE station_id <> ''
"""

ENRICH_OBSERVATIONS = f"""
SELECT station_id, obs_date, year(obs_date)::INT AS year, month(obs_date)::INT AS month,
       temp_avg / 10 AS temp_avg_c, temp_max / 10 AS temp_max_c, temp_min / 10 AS temp_min_c,
       precipitation / 10 AS precipitation_mm, snowfall AS snowfall_mm,
       snow_depth AS snow_depth_mm, percent_daily_sun AS pct_sun,
       average_wind_speed / 10 AS avg_wind_ms, max_wind_speed / 10 AS max_wind_ms, weather_type,
       lon AS longitude, lat AS latitude, elevation, trim(name, ' ') AS station_name,
       left(station_id, 2) AS country_code, source_type
FROM ({READINGS})
"""

STATION_YEAR_COLUMNS = """
    station_id, year(obs_date)::INT AS year, left(station_id, 2) AS country_code,
    trim(name, ' ') AS station_name, lat AS latitude, lon AS longitude, elevation,
    avg(temp_avg) / 10 AS avg_temp_c, max(temp_max) / 10 AS max_temp_c,
    min(temp_min) / 10 AS min_temp_c, sum(precipitation) / 10 AS total_precipitation_mm,
    avg(average_wind_speed) / 10 AS avg_wind_ms,
    count(*) FILTER (precipitation > 10) AS rainy_days,
    count(*) FILTER (snowfall > 0) AS snowy_days,
    count(*) FILTER (temp_max >= 350) AS extreme_heat_days,
    count(*) FILTER (temp_min <= -100) AS extreme_cold_days,
    count(*) AS observation_days
"""

STATION_YEARLY = f"SELECT {STATION_YEAR_COLUMNS} FROM ({READINGS}) GROUP BY ALL"

GLOBAL_YEAR_COLUMNS = f"""
    year, count(DISTINCT station_id) AS station_count,
    {half_even("avg(avg_temp_c)", 2)} AS global_avg_temp_c,
    {half_even("avg(max_temp_c)", 2)} AS global_avg_max_temp_c,
    {half_even("avg(min_temp_c)", 2)} AS global_avg_min_temp_c,
    {half_even("avg(total_precipitation_mm)", 1)} AS avg_precipitation_mm,
    sum(observation_days)::BIGINT AS total_observations
"""

GLOBAL_TEMPERATURE_YEARLY = f"""
SELECT {GLOBAL_YEAR_COLUMNS}, {NOW} AS updated_at FROM ({STATION_YEARLY}) GROUP BY year
"""

EXTREME_EVENTS = f"""
SELECT station_id, obs_date, year(obs_date)::INT AS year, left(station_id, 2) AS country_code,
       trim(name, ' ') AS station_name, lat AS latitude, lon AS longitude,
       temp_max / 10 AS temp_max_c, temp_min / 10 AS temp_min_c,
       precipitation / 10 AS precipitation_mm, snowfall AS snowfall_mm, weather_type,
       {EVENT_TYPE} AS event_type
FROM ({READINGS})
WHERE event_type IS NOT NULL
"""

PRECIPITATION_BY_COUNTRY = f"""
SELECT country_code, year, count(DISTINCT station_id) AS station_count,
       {half_even("avg(total_precipitation_mm)", 1)} AS avg_precipitation_mm,
       floor(sum(total_precipitation_mm::DECIMAL(30, 1)))::BIGINT AS country_total_precipitation_mm,
       {half_even("avg(rainy_days)", 1)} AS avg_rainy_days
FROM ({STATION_YEARLY})
WHERE observation_days >= 30 AND country_code <> ''
GROUP BY ALL
"""

ALL_STATION_RECORDS = f"""
SELECT station_id, station_name, country_code, latitude, longitude, elevation,
       max(max_temp_c) AS all_time_max_temp_c, min(min_temp_c) AS all_time_min_temp_c,
       avg(avg_temp_c) AS avg_annual_temp_c, count(*) AS years_of_data
FROM ({STATION_YEARLY})
WHERE observation_days >= 100
GROUP BY ALL
"""

STATION_ORDER = "station_id, station_name, latitude, longitude, elevation"

STATION_RECORDS = f"""
{ALL_STATION_RECORDS} ORDER BY all_time_max_temp_c DESC, {STATION_ORDER} LIMIT 500
"""

INGESTION_METRICS = f"""
SELECT {NOW} AS metric_time, 'historical' AS source_type, count(*) AS total_rows,
       min(obs_date) AS earliest_date, max(obs_date) AS latest_date,
       count(DISTINCT year(obs_date)) AS year_count, {NOW} AS updated_at
FROM observations_historical
UNION ALL
SELECT {NOW}, 'streaming', count(*), min(obs_date), max(obs_date), count(DISTINCT year(obs_date)),
       max(ingested_at)
FROM ({LANDED_ROWS})
"""

STATION_REGIONS = f"""
SELECT station_id, country, state AS region
FROM ({STAGE_STATIONS})
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY country, state) = 1
"""

ENRICH_WITH_STATIONS = f"""
SELECT station_id, obs_date, temp_avg_c, temp_max_c, temp_min_c, precipitation_mm, source_type,
       country, region
FROM ({ENRICH_OBSERVATIONS}) LEFT JOIN ({STATION_REGIONS}) USING (station_id)
"""

ONE_ROW_PER_DUMP = """
SELECT *
FROM station_snapshots
WHERE station_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY station_id, snapshot_date
    ORDER BY name NULLS LAST, country NULLS LAST, state NULLS LAST, latitude NULLS LAST,
             longitude NULLS LAST, elevation NULLS LAST, wmo_id NULLS LAST) = 1
"""

READINGS_WITH_STATION_VERSION = f"""
SELECT landed.station_id, obs_date, topic_partition, topic_offset, temp_max, snapshot_date,
       listed.name AS listed_name, state AS listed_state, listed.elevation AS listed_elevation,
       wmo_id
FROM observations_streaming AS landed
ASOF LEFT JOIN ({ONE_ROW_PER_DUMP}) AS listed
    ON landed.station_id = listed.station_id AND obs_date >= snapshot_date
"""
