"""What the monitoring queries return, stated in DuckDB SQL; tests compare the two."""

from skyledger.models.sql import INGESTION_METRICS, LANDED_ROWS, NOW

_REQUESTS = "SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time) FROM request_log"

_STARTED_RUNS = """
SELECT make_timestamp(epoch_us(started_at)) AS started_at, run_status = 'SUCCESS' AS succeeded
FROM job_runs
WHERE started_at IS NOT NULL
"""

HEALTH_CHECK = f"""
SELECT (SELECT count(*) FROM observations_historical) AS historical_rows,
       count(*) AS streaming_rows, max(ingested_at) AS last_ingested_at
FROM ({LANDED_ROWS})
"""

INGESTION_RATE = f"""
SELECT count(*) / 60 AS rows_per_sec, count(*) AS rows_last_60s, max(ingested_at) AS last_insert_at
FROM ({LANDED_ROWS})
WHERE ingested_at > {NOW} - INTERVAL 60 SECOND
"""

INGESTION_TIMELINE = f"""
SELECT grain, date_trunc(grain, ingested_at) AS bucket_start, count(*) AS row_count
FROM ({LANDED_ROWS})
JOIN (VALUES ('minute', 600), ('second', 300)) AS grains (grain, span)
    ON ingested_at > {NOW} - to_seconds(span)
GROUP BY 1, 2
"""

INGESTION_STALLS = f"""
SELECT lag(moment) OVER (ORDER BY moment) AS stall_start, moment AS stall_end,
       date_diff('second', stall_start, moment) AS stall_seconds, NOT landed AS ongoing
FROM (
    SELECT moment, bool_or(landed) AS landed
    FROM (
        SELECT ingested_at AS moment, true AS landed FROM ({LANDED_ROWS}) WHERE moment <= {NOW}
        UNION ALL
        SELECT {NOW}, false)
    GROUP BY 1)
QUALIFY moment > stall_start + INTERVAL 300 SECOND
"""

DATA_FRESHNESS = f"""
SELECT source_type, total_rows, updated_at,
       date_diff('second', updated_at, {NOW} + INTERVAL 1 HOUR) AS staleness_sec,
       coalesce(staleness_sec > 3600, true) AS violates_slo
FROM ({INGESTION_METRICS})
"""

_IDLE_SECONDS = (
    f"SELECT date_diff('second', max(ingested_at), {NOW}) AS idle FROM ({LANDED_ROWS})"
)

FRESHNESS_ALERT = f"""
SELECT CASE WHEN idle IS NOT NULL THEN greatest(idle, 0) + 7200 END AS stalest_seconds,
       CASE WHEN idle <= 0 THEN 'OK' ELSE 'ALERT' END AS status,
       least(idle, 0) + 7200 AS freshest_seconds, freshest_seconds > 3600 AS violates_slo
FROM ({_IDLE_SECONDS})
"""

PARTITION_OFFSETS = """
SELECT topic_partition, max(topic_offset) AS latest_offset, count(*) AS row_count
FROM observations_streaming
GROUP BY 1
"""

CONSUMER_LAG = f"""
SELECT *, (sum(partition_lag) OVER ())::BIGINT AS total_lag, total_lag > 1000000 AS alert
FROM (
    SELECT topic_partition, max(topic_offset) + 1 AS end_offset,
           latest_offset + 1 AS committed_offset,
           greatest(coalesce(end_offset - committed_offset, 0), 0) AS partition_lag
    FROM observation_messages LEFT JOIN ({PARTITION_OFFSETS}) USING (topic_partition)
    GROUP BY topic_partition, latest_offset)
"""

LOST_OFFSET_RANGES = """
SELECT topic_partition,
       lag(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset) + 1
           AS first_offset,
       topic_offset - 1 AS last_offset, topic_offset - first_offset AS lost_count
FROM (
    SELECT topic_partition, topic_offset FROM observations_streaming
    UNION
    SELECT topic_partition, topic_offset FROM dead_letters)
QUALIFY lost_count > 0
"""

DEAD_LETTER_SUMMARY = """
SELECT rejected_at::DATE AS rejected_on, error_text,
       count(DISTINCT (topic_partition, topic_offset)) AS message_count,
       min(rejected_at) AS first_at, max(rejected_at) AS last_at
FROM (SELECT *, make_timestamp(epoch_us(ingested_at)) AS rejected_at FROM dead_letters)
GROUP BY 1, 2
"""

MART_QUERY_DURATIONS = f"""
SELECT query_duration_ms
FROM ({_REQUESTS})
WHERE event_kind = 'QueryFinish' AND database_names = ['marts']
  AND event_time > {NOW} - INTERVAL 1 DAY
"""

INSERT_ACTIVITY = f"""
SELECT count(*) AS insert_count, avg(query_duration_ms) AS avg_duration_ms
FROM ({_REQUESTS})
WHERE query_kind = 'Insert' AND event_time > {NOW} - INTERVAL 5 MINUTE
"""

DELIVERIES = f"""
SELECT topic_partition, topic_offset, make_timestamp(epoch_us(min(produced_at))) AS produced_at,
       make_timestamp(epoch_us(min(reports.produced_at))) + INTERVAL 300 SECOND AS deadline,
       min(ingested_at) AS landed_at, coalesce(landed_at <= deadline, false) AS on_time
FROM delivery_reports AS reports LEFT JOIN ({LANDED_ROWS}) USING (topic_partition, topic_offset)
GROUP BY 1, 2
"""

MESSAGE_COMPLETENESS = f"""
SELECT produced_at::DATE AS produced_on, count(*) AS produced_count,
       count(*) FILTER (on_time) AS on_time_count,
       count(*) FILTER (landed_at > deadline) AS late_count,
       count(*) FILTER (landed_at IS NULL) AS missing_count,
       on_time_count / produced_count AS on_time_share,
       100 * on_time_count >= 99 * produced_count AS meets_slo
FROM ({DELIVERIES})
GROUP BY 1
"""

RUN_AVAILABILITY = f"""
SELECT run_day, count(*) AS total_runs, count(*) FILTER (succeeded) AS success_count,
       success_count / total_runs AS success_share,
       100 * success_count >= 99 * total_runs AS meets_slo
FROM (SELECT DISTINCT started_at::DATE AS run_day FROM ({_STARTED_RUNS}))
JOIN ({_STARTED_RUNS}) ON started_at::DATE BETWEEN run_day - 6 AND run_day
GROUP BY 1
"""

SLO_REPORT = f"""
SELECT objective, measured, target,
       coalesce(CASE WHEN is_ceiling THEN measured <= target ELSE measured >= target END, false)
           AS met
FROM (
    SELECT 'freshness' AS objective, idle::DOUBLE AS measured, 3600e0 AS target, true AS is_ceiling
    FROM ({_IDLE_SECONDS})
    UNION ALL
    SELECT 'availability', avg(succeeded::INT), 0.99e0, false
    FROM ({_STARTED_RUNS}) WHERE started_at > {NOW} - INTERVAL 7 DAY
    UNION ALL
    SELECT 'completeness', avg(on_time::INT), 0.99e0, false
    FROM ({DELIVERIES}) WHERE deadline <= {NOW}
    UNION ALL
    SELECT 'latency', list_sort(list(query_duration_ms))[(95 * count(*) + 99) // 100] / 1000,
           5e0, true
    FROM ({MART_QUERY_DURATIONS}))
"""

ALERT_STATUS = f"""
SELECT *, coalesce(measured > threshold, true) AS firing
FROM (
    SELECT 'ingestion_stalled' AS alert, idle::DOUBLE AS measured, 300e0 AS threshold
    FROM ({_IDLE_SECONDS})
    UNION ALL
    SELECT 'consumer_lag_high', coalesce(sum(partition_lag), 0), 1e6 FROM ({CONSUMER_LAG})
    UNION ALL
    SELECT 'data_stale', CASE WHEN idle IS NOT NULL THEN greatest(idle, 0) END, 7200e0
    FROM ({_IDLE_SECONDS}))
"""

LAG_TIMELINE = """
WITH facts AS (
    SELECT topic_partition, (micros + 59999999) // 60000000 AS minute, max(sent) AS sent,
           max(landed) AS landed
    FROM (
        SELECT topic_partition, epoch_us(produced_at) AS micros, topic_offset AS sent
        FROM delivery_reports
        UNION ALL BY NAME
        SELECT topic_partition, epoch_us(ingested_at) AS micros, topic_offset AS landed
        FROM observations_streaming)
    GROUP BY ALL
)
SELECT make_timestamp(minute * 60000000) AS check_time, sum(lag)::BIGINT AS total_lag,
       count(*) FILTER (lag > 0) AS lagging_partitions, total_lag > 1000000 AS alert
FROM (
    SELECT minute, greatest(max(sent) OVER so_far - max(landed) OVER so_far, 0) AS lag
    FROM (SELECT DISTINCT minute FROM facts) CROSS JOIN (SELECT DISTINCT topic_partition FROM facts)
    LEFT JOIN facts USING (minute, topic_partition)
    WINDOW so_far AS (PARTITION BY topic_partition ORDER BY minute))
GROUP BY minute
"""
