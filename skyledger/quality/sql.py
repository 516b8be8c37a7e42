"""What the data tests and profiles return, stated in DuckDB SQL; tests compare the two."""

from skyledger.models import sql as models
from skyledger.schemas import LISTED_STATION, MEASURES, OBSERVATION

_RAW_OBSERVATIONS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, obs_date, temp_max, weather_type FROM {table}"
    for table in (
        "observations_source",
        "observations_historical",
        "observations_streaming",
    )
)

CHECK_NOT_NULL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               count(*) FILTER ({column} IS NULL) AS null_count, count(*) AS row_count,
               null_count = 0 AS passed
        FROM {table}"""
    for table, schema in (
        ("observations_source", OBSERVATION),
        ("stations_source", LISTED_STATION),
    )
    for column in schema.names
)

CHECK_UNIQUE = """
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'stations_source' AS table_name, station_id AS key_value FROM stations_source
    UNION ALL
    SELECT 'observation_messages', msg_key FROM observation_messages)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES = f"""
SELECT table_name, weather_type, count(*) AS occurrences
FROM ({_RAW_OBSERVATIONS})
WHERE weather_type NOT BETWEEN 0 AND 20
GROUP BY ALL
"""

CHECK_NO_FUTURE_DATES = f"""
SELECT table_name, count(*) AS future_date_count
FROM ({_RAW_OBSERVATIONS})
WHERE obs_date > DATE '2025-01-01'
GROUP BY 1
"""

CHECK_TEMPERATURE_RANGE = f"""
SELECT table_name, count(*) AS out_of_range_count
FROM ({_RAW_OBSERVATIONS})
WHERE temp_max NOT BETWEEN -900 AND 600
GROUP BY 1
"""

_KNOWN_STATION_IDS = "SELECT station_id FROM stations_source WHERE station_id <> ''"

CHECK_ORPHAN_STATIONS = f"""
SELECT station_id, count(*) AS row_count, count(*) OVER () AS orphan_count,
       count(*) OVER () <= 1000000 OR NOT EXISTS ({_KNOWN_STATION_IDS}) AS passed
FROM ({models.STAGE_OBSERVATIONS})
WHERE station_id NOT IN ({_KNOWN_STATION_IDS})
GROUP BY station_id
"""

# How each kind of test counts the failures of the tested column.
_FAILURE_COUNTS = {
    "not_null": "count(*) - count(tested)",
    "unique": "count(DISTINCT tested) FILTER (copies > 1)",
    "accepted_values": """count(DISTINCT tested) FILTER (tested NOT IN (
        'historical', 'streaming',
        'extreme_heat', 'extreme_cold', 'heavy_rain', 'heavy_snow', 'tornado'))""",
    "no_future_dates": "count(*) FILTER (tested > DATE '2025-01-01')",
    "temperature_range": "count(*) FILTER (tested NOT BETWEEN -90 AND 60)",
    "orphan_stations": f"count(DISTINCT tested) FILTER (tested NOT IN ({_KNOWN_STATION_IDS}))",
}


def _build_checks_sql(model: str, **columns_by_check: str) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{model}' AS model, '{check}' AS check_name, '{column}' AS column_name,
                   {_FAILURE_COUNTS[check]} AS failures
            FROM (SELECT {column} AS tested, count(*) OVER (PARTITION BY {column}) AS copies
                  FROM {model})"""
        for check, columns in columns_by_check.items()
        for column in columns.split()
    )


_MODEL_TESTS = "\nUNION ALL\n".join(
    [
        _build_checks_sql(
            "stage_observations",
            not_null="station_id obs_date",
            accepted_values="source_type",
            no_future_dates="obs_date",
            orphan_stations="station_id",
        ),
        _build_checks_sql("stage_stations", not_null="station_id", unique="station_id"),
        _build_checks_sql(
            "enrich_observations",
            not_null="station_id obs_date year country_code",
            temperature_range="temp_max_c",
        ),
        _build_checks_sql("station_yearly", not_null="station_id year"),
        _build_checks_sql(
            "global_temperature_yearly",
            not_null="year station_count global_avg_temp_c",
            unique="year",
        ),
        _build_checks_sql(
            "extreme_events",
            not_null="station_id obs_date event_type",
            accepted_values="event_type",
        ),
        _build_checks_sql("precipitation_by_country", not_null="country_code year"),
        _build_checks_sql(
            "station_records", not_null="station_id", unique="station_id"
        ),
        _build_checks_sql("ingestion_metrics", not_null="source_type"),
    ]
)

QUALITY_REPORT = f"""
WITH stage_observations AS ({models.STAGE_OBSERVATIONS}),
     stage_stations AS ({models.STAGE_STATIONS}),
     enrich_observations AS ({models.ENRICH_OBSERVATIONS}),
     station_yearly AS ({models.STATION_YEARLY}),
     global_temperature_yearly AS ({models.GLOBAL_TEMPERATURE_YEARLY}),
     extreme_events AS ({models.EXTREME_EVENTS}),
     precipitation_by_country AS ({models.PRECIPITATION_BY_COUNTRY}),
     station_records AS ({models.STATION_RECORDS}),
     ingestion_metrics AS ({models.INGESTION_METRICS})
SELECT *, CASE WHEN check_name = 'orphan_stations'
               THEN failures <= 1000000 OR NOT EXISTS ({_KNOWN_STATION_IDS})
               ELSE failures = 0 END AS passed
FROM ({_MODEL_TESTS})
"""

ROW_COUNTS = """
SELECT 'observations_historical' AS table_name, count(*) AS row_count FROM observations_historical
UNION ALL SELECT 'observations_streaming', count(*) FROM observations_streaming
UNION ALL SELECT 'dead_letters', count(*) FROM dead_letters
UNION ALL SELECT 'stations_source', count(*) FROM stations_source
"""

DATA_BOUNDARIES = """
SELECT min(obs_date) AS earliest_date, max(obs_date) AS latest_date,
       min(temp_min) / 10 AS min_temp_c, max(temp_max) / 10 AS max_temp_c,
       count(DISTINCT station_id) AS station_count
FROM observations_historical
"""

STATIONS_WITHOUT_PRECIPITATION = """
SELECT station_id, name, count(*) AS record_count, max(obs_date) AS latest_date
FROM observations_historical
GROUP BY 1, 2
HAVING sum(precipitation) = 0
ORDER BY 3 DESC, 1, 2
LIMIT 20
"""

MISSING_VALUE_BIAS = """
SELECT year(obs_date)::INT AS year, measure_name, count(*) AS row_count,
       count(*) - count(tenths) AS null_count, avg(coalesce(tenths, 0)) / 10 AS mean_defaulted,
       avg(tenths) / 10 AS mean_known, mean_defaulted - mean_known AS bias
FROM observations_source
UNPIVOT INCLUDE NULLS (tenths FOR measure_name IN (temp_avg, temp_max, temp_min, precipitation))
WHERE obs_date IS NOT NULL
GROUP BY 1, 2
"""

RECONCILE_REPLAY = f"""
SELECT station_id, obs_date, count(*) FILTER (source_type = 'historical') AS historical_rows,
       count(*) FILTER (source_type = 'streaming') AS streaming_rows,
       count(DISTINCT (temp_avg, temp_max, temp_min, precipitation)) AS version_count,
       version_count = 1 AS agrees
FROM ({models.TAGGED_OBSERVATIONS})
GROUP BY 1, 2
HAVING historical_rows > 0 AND streaming_rows > 0
"""

_COVERED_DAYS = "\nUNION\n".join(
    f"""SELECT station_id, '{measure}' AS measure_name, obs_date FROM observations_source
        WHERE station_id <> '' AND obs_date IS NOT NULL AND {measure} IS NOT NULL"""
    for measure in MEASURES
)

STATION_COVERAGE = f"""
SELECT station_id, measure_name, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) AS covered_days, covered_days / (last_date - first_date + 1) AS coverage_share,
       count(*) FILTER (gap > 0) AS gap_count, coalesce(max(gap), 0) AS longest_gap_days
FROM (
    SELECT *, obs_date - 1 - lag(obs_date) OVER series AS gap FROM ({_COVERED_DAYS})
    WINDOW series AS (PARTITION BY station_id, measure_name ORDER BY obs_date))
GROUP BY 1, 2
"""

SCREEN_READINGS = f"""
WITH taken AS ({models.STAGE_OBSERVATIONS}),
neighbours AS (
    SELECT station_id, obs_date + step AS obs_date, min(temp_max) AS low, max(temp_max) AS high
    FROM taken, (VALUES (-1), (1)) AS steps(step)
    WHERE station_id <> '' AND temp_max <> 0 AND temp_max BETWEEN -900 AND 600
    GROUP BY 1, 2 HAVING count(DISTINCT step) = 2
)
SELECT station_id, obs_date, source_type, temp_avg, temp_max, temp_min, precipitation, snowfall,
       snow_depth,
       CASE WHEN least(temp_avg, temp_max, temp_min) < -900
                 OR greatest(temp_avg, temp_max, temp_min) > 600 THEN 'out_of_range'
            WHEN nullif(temp_min, 0) > nullif(temp_max, 0) THEN 'min_above_max'
            WHEN precipitation < 0 OR snowfall < 0 OR snow_depth < 0 THEN 'negative_amount'
            WHEN temp_max <> 0 AND (temp_max - high > 250 OR low - temp_max > 250) THEN 'spike'
       END AS reason
FROM taken LEFT JOIN neighbours USING (station_id, obs_date)
WHERE reason IS NOT NULL
"""
