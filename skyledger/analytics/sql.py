"""What the climate queries return, stated in DuckDB SQL; tests compare the two."""

from skyledger.analytics.precipitation import CHARTED_COUNTRIES, EUROPEAN_COUNTRIES
from skyledger.functions.weather import WEATHER_LABELS
from skyledger.models.sql import (
    ALL_STATION_RECORDS,
    EXTREME_EVENTS,
    FLAT_HISTORY,
    GLOBAL_TEMPERATURE_YEARLY,
    PRECIPITATION_BY_COUNTRY,
    READINGS,
    STATION_ORDER,
    STATION_RECORDS,
    STATION_REGIONS,
    STATION_YEARLY,
    half_even,
)

GLOBAL_TEMPERATURE_TREND = f"""
SELECT year, global_avg_temp_c, global_avg_max_temp_c, global_avg_min_temp_c, station_count
FROM ({GLOBAL_TEMPERATURE_YEARLY})
"""

WARMEST_YEARS = f"""
SELECT year, global_avg_temp_c, station_count
FROM ({GLOBAL_TEMPERATURE_YEARLY})
ORDER BY global_avg_temp_c DESC, year
LIMIT 20
"""

HOTTEST_STATIONS = f"""
SELECT * EXCLUDE (elevation, all_time_min_temp_c)
FROM ({STATION_RECORDS})
ORDER BY all_time_max_temp_c DESC, {STATION_ORDER}
LIMIT 20
"""

COLDEST_STATIONS = f"""
SELECT * EXCLUDE (elevation, all_time_max_temp_c, years_of_data)
FROM ({STATION_RECORDS})
ORDER BY all_time_min_temp_c, {STATION_ORDER}
LIMIT 20
"""

COLDEST_STATIONS_OVERALL = f"""
SELECT * EXCLUDE (elevation, all_time_max_temp_c, years_of_data)
FROM ({ALL_STATION_RECORDS})
ORDER BY all_time_min_temp_c, {STATION_ORDER}
LIMIT 20
"""

HIGHEST_TEMPERATURES = f"""
SELECT station_id, name, obs_date, temp_max / 10 AS temp_max_c, lon, lat, elevation
FROM ({FLAT_HISTORY})
WHERE temp_max > 0
ORDER BY temp_max DESC, station_id, obs_date, name, lon, lat, elevation
LIMIT 20
"""

HOTTEST_IN_COUNTRY = f"""
SELECT station_id, name, max(temp_max) / 10 AS max_temp_c, avg(temp_avg) / 10 AS avg_temp_c,
       lat, lon
FROM ({FLAT_HISTORY})
WHERE starts_with(station_id, 'AS') AND temp_max > 0
GROUP BY ALL
ORDER BY max_temp_c DESC, station_id, name, lat, lon
LIMIT 20
"""

DECADE_COMPARISON = f"""
SELECT *, {half_even("avg_temp_2000s - avg_temp_1950s", 2)} AS warming_delta_c
FROM (
    SELECT country_code,
           avg(avg_temp_c) FILTER (year BETWEEN 1950 AND 1959) AS avg_temp_1950s,
           avg(avg_temp_c) FILTER (year BETWEEN 2000 AND 2009) AS avg_temp_2000s
    FROM ({STATION_YEARLY})
    WHERE country_code <> ''
    GROUP BY 1)
WHERE avg_temp_1950s IS NOT NULL AND avg_temp_2000s IS NOT NULL
ORDER BY warming_delta_c DESC, country_code
LIMIT 30
"""

BEST_HOLIDAY_STATIONS = f"""
SELECT *
FROM (
    SELECT station_id, {half_even("avg(avg_temp_c)", 2)} AS avg_temp_c,
           {half_even("avg(total_precipitation_mm)", 1)} AS avg_precipitation_mm,
           count(*) AS station_years
    FROM ({STATION_YEARLY})
    WHERE observation_days >= 100
    GROUP BY 1)
WHERE avg_temp_c BETWEEN 15 AND 25
ORDER BY avg_precipitation_mm, station_id
LIMIT 10
"""

HOTTEST_DAY_BY_REGION = f"""
SELECT country, region, max(temp_max) / 10 AS temp_max_c,
       first(obs_date ORDER BY temp_max DESC, obs_date) AS obs_date,
       first(station_id ORDER BY temp_max DESC, obs_date, station_id) AS station_id,
       count(DISTINCT station_id) AS station_count
FROM ({READINGS}) JOIN ({STATION_REGIONS}) USING (station_id)
WHERE temp_max > 0
GROUP BY 1, 2
"""

APPROX_TEMPERATURE_PERCENTILES = f"""
SELECT country_code, month, n AS reading_count, maxima[(5 * n + 99) // 100] / 10 AS p05_c,
       maxima[(50 * n + 99) // 100] / 10 AS p50_c, maxima[(95 * n + 99) // 100] / 10 AS p95_c
FROM (
    SELECT left(station_id, 2) AS country_code, month(obs_date)::INT AS month, count(*) AS n,
           list(temp_max ORDER BY temp_max) AS maxima
    FROM ({READINGS})
    WHERE station_id <> '' AND temp_max <> 0
    GROUP BY 1, 2)
"""

COUNTRY_PRECIPITATION_SERIES = f"""
SELECT year, country_code, avg_precipitation_mm, avg_rainy_days
FROM ({PRECIPITATION_BY_COUNTRY})
WHERE year >= 1970 AND country_code IN {CHARTED_COUNTRIES}
"""

RAINIEST_STATIONS = f"""
SELECT station_id, {half_even("avg(total_precipitation_mm)", 1)} AS avg_precipitation_mm,
       count(*) AS station_years
FROM ({STATION_YEARLY})
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 20
"""

WETTEST_COUNTRIES = f"""
SELECT country_code, {half_even("avg(avg_precipitation_mm)", 1)} AS avg_precipitation_mm,
       count(*) AS year_count
FROM ({PRECIPITATION_BY_COUNTRY})
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 20
"""

PRECIPITATION_BY_COUNTRY_NAME = f"""
SELECT year(obs_date)::INT AS year, coalesce(country_name, '') AS country_name,
       avg(precipitation) / 10 AS avg_precipitation_mm
FROM ({READINGS}) LEFT JOIN countries ON country_code = left(station_id, 2)
WHERE obs_date > DATE '1970-01-01' AND left(station_id, 2) IN {EUROPEAN_COUNTRIES}
GROUP BY 1, 2
"""

SNOW_COVERAGE = """
SELECT year(obs_date)::INT AS year, avg(snow_depth) AS avg_snow_depth_mm,
       count(*) FILTER (snow_depth > 0) AS snowy_station_days, count(*) AS total_days
FROM observations_historical
WHERE snow_depth >= 0
GROUP BY 1
"""

SNOW_ANOMALY = f"""
SELECT year, avg_snow_depth_mm, avg(avg_snow_depth_mm) OVER () AS baseline_mm,
       avg_snow_depth_mm - baseline_mm AS anomaly_mm
FROM ({SNOW_COVERAGE})
"""

WEATHER_TYPE_DISTRIBUTION = f"""
SELECT weather_type,
       CASE WHEN weather_type >= 0 THEN {list(WEATHER_LABELS)}[weather_type::INT + 1] END
           AS weather_label,
       count(*) AS occurrences,
       {half_even("100 * count(*) / (SELECT count(*) FROM observations_historical)", 2)} AS pct
FROM observations_historical
GROUP BY weather_type
"""

EXTREME_EVENT_COUNTS = f"""
SELECT year, event_type, count(*) AS event_count FROM ({EXTREME_EVENTS}) GROUP BY ALL
"""

HEAT_WAVES = f"""
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date,
       count(DISTINCT obs_date) AS day_count, max(temp_max) / 10 AS peak_temp_c
FROM (
    SELECT *, obs_date - (dense_rank() OVER (PARTITION BY station_id ORDER BY obs_date))::INT AS run
    FROM ({READINGS})
    WHERE station_id <> '' AND temp_max >= 350)
GROUP BY station_id, run
HAVING day_count >= 3
"""

TEMPERATURE_ANOMALIES = f"""
SELECT *, {half_even("mean_temp_c - normal_temp_c", 2)} AS anomaly_c
FROM (
    SELECT *, avg(mean_temp_c) OVER same_month AS normal_temp_c,
           count(*) OVER same_month AS normal_years
    FROM (
        SELECT station_id, year(obs_date)::INT AS year, month(obs_date)::INT AS month,
               count(*) AS reading_count, avg(temp_avg) / 10 AS mean_temp_c
        FROM ({READINGS})
        WHERE station_id <> '' AND temp_avg <> 0
        GROUP BY ALL)
    WINDOW same_month AS (PARTITION BY station_id, month))
"""

YEARLY_MEANS = f"""
SELECT station_id, year(obs_date)::INT AS year, avg(temp_avg) / 10 AS mean_temp_c
FROM ({READINGS})
WHERE station_id <> '' AND temp_avg <> 0
GROUP BY ALL
HAVING count(*) >= 30
"""

STATION_WARMING_TRENDS = f"""
SELECT station_id, count(*) AS year_count, min(year) AS first_year, max(year) AS last_year,
       regr_slope(mean_temp_c, year) * 10 AS trend_c_per_decade,
       avg(mean_temp_c) + regr_slope(mean_temp_c, year) * (2000 - avg(year)) AS fitted_2000_c
FROM ({YEARLY_MEANS})
GROUP BY 1
HAVING count(*) >= 5
"""

STATIONS_PER_COUNTRY = f"""
SELECT left(station_id, 2) AS country_code, count(DISTINCT station_id) AS station_count
FROM ({READINGS})
WHERE station_id <> ''
GROUP BY 1
"""

EXACT_STATION_COUNTS = f"""
SELECT coalesce(country_code, 'ALL') AS country_code, coalesce(decade, -1) AS decade,
       count(*) AS reading_count, count(DISTINCT station_id) AS station_estimate
FROM (
    SELECT station_id, left(station_id, 2) AS country_code,
           (year(obs_date) // 10 * 10)::INT AS decade
    FROM ({READINGS})
    WHERE station_id <> '')
GROUP BY CUBE (country_code, decade)
HAVING count(*) > 0
"""

WARMING_MAP = f"""
SELECT cell_lat, cell_lon, count(DISTINCT station_id) AS station_count, count(*) AS pair_count,
       {half_even("avg(change)", 2)} AS warming_c
FROM (
    SELECT station_id, month(obs_date), least(floor(lat / 5) * 5, 85)::INT AS cell_lat,
           if(lon = 180, -180, floor(lon / 5) * 5)::INT AS cell_lon,
           (avg(temp_avg) FILTER (year(obs_date) BETWEEN 2010 AND 2019)
            - avg(temp_avg) FILTER (year(obs_date) BETWEEN 1950 AND 1959)) / 10 AS change
    FROM ({READINGS})
    WHERE station_id <> '' AND temp_avg <> 0 AND (lat <> 0 OR lon <> 0)
      AND abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY ALL)
WHERE change IS NOT NULL
GROUP BY ALL
"""
