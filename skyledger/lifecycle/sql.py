"""DuckDB reference queries that the tests compare with the maintenance jobs' results.

File counts and sizes depend on the writer, so the ``*_ROWS`` queries omit them.
"""

from skyledger.models.sql import (
    FLAT_HISTORY,
    LANDED_ROWS,
    MEASURE_COLUMNS,
    NOW,
    ONE_ROW_PER_DUMP,
    READINGS,
    STATION_YEAR_COLUMNS,
)

RETENTION_CLEANUP_ROWS = f"""
SELECT table_name, partition_name, count(*) AS rows_before,
       count(*) FILTER (ingested_at > {NOW} - to_days(days)) AS rows_kept,
       min(ingested_at) FILTER (ingested_at > {NOW} - to_days(days)) AS oldest_kept_at
FROM (
    SELECT 'observations_streaming' AS table_name, year(obs_date)::VARCHAR AS partition_name,
           ingested_at, 90 AS days
    FROM ({LANDED_ROWS})
    UNION ALL
    SELECT 'dead_letters', 'all', make_timestamp(epoch_us(ingested_at)), 30 FROM dead_letters)
GROUP BY 1, 2
"""

DROP_PARTITION = """
SELECT year(obs_date)::INT AS year, count(*) AS row_count, min(obs_date) AS first_date,
       max(obs_date) AS last_date
FROM observations_streaming
WHERE year(obs_date) <> 2011
GROUP BY 1
"""

DEDUPLICATE_OBSERVATIONS = f"""
SELECT station_id, obs_date, {MEASURE_COLUMNS}, lat, lon, elevation, name, topic_partition,
       topic_offset, ingested_at, count(*) OVER (PARTITION BY station_id, obs_date) AS copies
FROM ({LANDED_ROWS})
QUALIFY row_number() OVER (
    PARTITION BY station_id, obs_date ORDER BY ingested_at, topic_partition, topic_offset) = 1
"""

UPSERT_OBSERVATIONS = f"""
SELECT *, 'kept' AS merge_action
FROM ({FLAT_HISTORY}) ANTI JOIN observations_streaming USING (station_id, obs_date)
UNION ALL
SELECT station_id, obs_date, {MEASURE_COLUMNS}, lon, lat, elevation, name,
       coalesce(merge_action, 'inserted')
FROM observations_streaming
LEFT JOIN (
    SELECT DISTINCT station_id, obs_date, 'updated' AS merge_action FROM observations_historical
) USING (station_id, obs_date)
QUALIFY row_number() OVER (
    PARTITION BY station_id, obs_date
    ORDER BY ingested_at DESC, topic_partition DESC, topic_offset DESC) = 1
"""

INCREMENTAL_REFRESH = f"""
SELECT {STATION_YEAR_COLUMNS},
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM (
    SELECT *, coalesce(ingested_at >= TIMESTAMP '2024-12-01', false) AS is_new FROM ({READINGS}))
GROUP BY ALL
"""

STATION_HISTORY = f"""
SELECT station_id, snapshot_date AS valid_from, lead(snapshot_date) OVER timeline AS valid_to,
       (row_number() OVER timeline)::INT AS version_number, valid_to IS NULL AS is_current,
       name, country, state, latitude, longitude, elevation, wmo_id
FROM (
    SELECT *, (name, country, state, latitude, longitude, elevation, wmo_id) AS attributes
    FROM ({ONE_ROW_PER_DUMP})
    QUALIFY attributes IS DISTINCT FROM
            lag(attributes) OVER (PARTITION BY station_id ORDER BY snapshot_date))
WINDOW timeline AS (PARTITION BY station_id ORDER BY snapshot_date)
"""

INCREMENTAL_BACKUP_ROWS = f"""
WITH arrived AS (
    SELECT 'observations_historical' AS name, NULL::TIMESTAMP AS ingested_at, false AS dropped
    FROM observations_historical
    UNION ALL
    SELECT 'observations_streaming', ingested_at,
           year(obs_date) = 2011 AND ingested_at <= {NOW} - to_hours(9)
    FROM ({LANDED_ROWS})
    UNION ALL
    SELECT 'dead_letters', make_timestamp(epoch_us(ingested_at)), false FROM dead_letters
)
SELECT {NOW} - to_hours(age) AS backup_time, table_name,
       if(age = 21, 'full', 'incremental') AS backup_kind, count(name) AS rows_restored,
       max(ingested_at) AS last_ingested_at
FROM unnest([21, 18, 12, 6, 0]) AS ages(age)
CROSS JOIN unnest(['observations_historical', 'observations_streaming', 'dead_letters'])
    AS names(table_name)
LEFT JOIN arrived
    ON name = table_name AND coalesce(ingested_at <= {NOW} - to_hours(age), true)
    AND NOT (dropped AND age < 9)
GROUP BY age, table_name
"""

RECLAIM_DISK_SPACE_ROWS = f"""
SELECT partition_name::INT AS year, rows_before, rows_kept AS rows_cleaned
FROM ({RETENTION_CLEANUP_ROWS})
WHERE table_name = 'observations_streaming'
"""
