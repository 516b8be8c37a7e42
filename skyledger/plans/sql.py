"""DuckDB reference queries that tests compare with the results of the warehouse-wide jobs."""

from skyledger.ingest.sql import BACKFILL_HISTORICAL, DECODE_MESSAGES
from skyledger.models import sql as models

BUILD_WAREHOUSE = f"""
SELECT 'stage_observations' AS model, 'staging' AS layer, count(*) AS row_count
FROM ({models.STAGE_OBSERVATIONS})
UNION ALL SELECT 'stage_stations', 'staging', count(*) FROM ({models.STAGE_STATIONS})
UNION ALL SELECT 'enrich_observations', 'intermediate', count(*) FROM ({models.ENRICH_OBSERVATIONS})
UNION ALL SELECT 'station_yearly', 'intermediate', count(*) FROM ({models.STATION_YEARLY})
UNION ALL SELECT 'global_temperature_yearly', 'marts', count(*)
FROM ({models.GLOBAL_TEMPERATURE_YEARLY})
UNION ALL SELECT 'extreme_events', 'marts', count(*) FROM ({models.EXTREME_EVENTS})
UNION ALL SELECT 'precipitation_by_country', 'marts', count(*)
FROM ({models.PRECIPITATION_BY_COUNTRY})
UNION ALL SELECT 'station_records', 'marts', count(*) FROM ({models.STATION_RECORDS})
UNION ALL SELECT 'ingestion_metrics', 'marts', count(*) FROM ({models.INGESTION_METRICS})
"""

SOURCE_TO_MARTS = f"""
SELECT {models.GLOBAL_YEAR_COLUMNS}
FROM (
    SELECT {models.STATION_YEAR_COLUMNS}
    FROM (SELECT * EXCLUDE (year) FROM ({BACKFILL_HISTORICAL}) UNION ALL BY NAME {DECODE_MESSAGES})
    WHERE {models.IS_READING}
    GROUP BY ALL)
GROUP BY year
"""

SQL_OVER_VIEWS = f"""
SELECT station_id, year(obs_date)::INT AS year, month(obs_date)::INT AS month,
       count(*) AS row_count, max(temp_max) AS highest_temp_max
FROM ({models.STAGE_OBSERVATIONS})
GROUP BY ALL
ORDER BY row_count DESC, station_id, year, month
LIMIT 10000
"""

REFRESH_WAREHOUSE = "\nUNION ALL\n".join(
    f"""SELECT '{model}' AS model, year, count(*) AS row_count, sum(figure)::BIGINT AS control_total
        FROM (SELECT {year_expr} AS year, {measure_expr} AS figure FROM ({getattr(models, model.upper())}))
        GROUP BY year"""
    for model, year_expr, measure_expr in (
        ("enrich_observations", "year", "round(temp_max_c * 10)"),
        ("extreme_events", "year", "round(temp_max_c * 10)"),
        ("station_yearly", "year", "observation_days"),
        ("global_temperature_yearly", "year", "total_observations"),
        ("precipitation_by_country", "year", "country_total_precipitation_mm"),
        ("station_records", "0", "years_of_data"),
        ("ingestion_metrics", "0", "total_rows"),
    )
)

BUILD_CUSTOM_MODEL = f"""
SELECT countries.*, global_avg_temp_c, round(avg_temp_c - global_avg_temp_c, 2) AS difference_c
FROM (
    SELECT country_code, year, count(DISTINCT station_id) AS station_count,
           {models.half_even("avg(avg_temp_c)", 2)} AS avg_temp_c
    FROM ({models.STATION_YEARLY}) GROUP BY 1, 2
) AS countries
JOIN ({models.GLOBAL_TEMPERATURE_YEARLY}) USING (year)
"""
