"""DuckDB reference queries for the statistical jobs with deterministic results."""

from spellgrid.plans.common_sql import SERIES, TEMPERATURE, VALID_OBSERVATIONS, daily

GUMBEL_RETURN_LEVELS = f"""
WITH RECURSIVE {daily()}, yearly AS (
    SELECT lat, lon, max(value) AS x FROM daily GROUP BY {SERIES}, year(day) HAVING count(*) >= 300
), centred AS MATERIALIZED (
    SELECT lat, lon, avg(x) OVER cell AS centre, x - avg(x) OVER cell AS d FROM yearly
    WINDOW cell AS (PARTITION BY lat, lon)
    QUALIFY count(*) OVER cell >= 10 AND min(x) OVER cell < max(x) OVER cell
), newton(lat, lon, step, b) AS (
    SELECT lat, lon, 0, stddev_pop(d) * sqrt(6) / pi() FROM centred GROUP BY lat, lon
    UNION ALL
    SELECT lat, lon, step + 1, b - (b + m1) / (1 + (m2 - m1 * m1) / (b * b)) FROM (
        SELECT lat, lon, step, b, sum(d * exp(-d / b)) / sum(exp(-d / b)) AS m1,
               sum(d * d * exp(-d / b)) / sum(exp(-d / b)) AS m2
        FROM newton JOIN centred USING (lat, lon) WHERE step < 30 GROUP BY lat, lon, step, b
    )
), fits AS (
    SELECT lat, lon, count(*) AS maxima, min(centre) - b * ln(avg(exp(-d / b))) AS location,
           b AS scale
    FROM newton JOIN centred USING (lat, lon) WHERE step = 30 GROUP BY lat, lon, b
)
SELECT *, location - scale * ln(-ln(1 - 1 / 20)) AS level_20,
       location - scale * ln(-ln(1 - 1 / 100)) AS level_100
FROM fits
"""

MAPPED_SITE_STATISTICS = f"""
WITH {VALID_OBSERVATIONS}, sites AS (
    SELECT latitude, longitude, floor(latitude * 8 + 0.5) / 8 AS lat,
           floor(longitude * 8 + 0.5) / 8 AS lon, temp_c,
           row_number() OVER (site ORDER BY temp_c) AS place, count(*) OVER site AS n
    FROM site_readings
    WHERE year(timelist) BETWEEN 2006 AND 2015
      AND NOT (isnan(latitude) OR isnan(longitude) OR isnan(temp_c))
    WINDOW site AS (PARTITION BY latitude, longitude)
), model AS (
    SELECT lat, lon, year(time) > 2015 AS is_future,
           count(*) FILTER (year(time) <= 2015) OVER (cell ORDER BY value) AS k,
           count(*) FILTER (year(time) <= 2015) OVER cell AS m
    FROM usable WHERE {TEMPERATURE} AND year(time) >= 2006 WINDOW cell AS (PARTITION BY lat, lon)
), mapped AS (
    SELECT latitude, longitude, greatest(1, (k * n + m - 1) // m) AS place
    FROM (SELECT DISTINCT latitude, longitude, lat, lon, n FROM sites) JOIN model USING (lat, lon)
    WHERE is_future AND m > 0
)
SELECT latitude, longitude, lat, lon, count(*) AS future_values, avg(temp_c) AS mean_temp_c,
       avg((temp_c >= 35)::INT) AS hot_share
FROM mapped JOIN sites USING (latitude, longitude, place) GROUP BY ALL
"""
