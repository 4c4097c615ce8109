"""DuckDB reference queries for the extreme-event detection jobs."""

from spellgrid.plans.common_sql import (
    EVENT_DAY_COLUMNS,
    SERIES,
    TEMPERATURE,
    fixed_level_detection,
    daily,
    detection,
    quantiles,
)

_FIFTY_YEARS = "year(time) BETWEEN 2006 AND 2055"

SINGLE_MEMBER_EVENT_DAYS = f"""
WITH {daily(f"{TEMPERATURE} AND member_id = 105")}, {quantiles(0.99)}, {detection()}
SELECT {EVENT_DAY_COLUMNS}, 99 AS percentile, event_kind, member_id FROM event_days
"""

ALL_MEMBER_EVENT_DAYS = f"""
WITH {daily(f"{TEMPERATURE} AND {_FIFTY_YEARS}")}, {quantiles(0.98)}, {detection()}
SELECT member_id, {EVENT_DAY_COLUMNS}, 98 AS percentile, event_kind FROM event_days
"""

COLD_SPELL_DAYS = f"""
WITH {daily()}, {quantiles(0.02)},
     {detection("SELECT * FROM daily NATURAL JOIN thresholds WHERE value <= quant")}
SELECT member_id, {EVENT_DAY_COLUMNS}, 2 AS percentile, event_kind FROM event_days
"""

POOLED_EVENT_DAYS = f"""
WITH {daily(_FIFTY_YEARS)}, {quantiles(0.98, by="event_kind, lat, lon")}, {detection()}
SELECT member_id, {EVENT_DAY_COLUMNS}, 98 AS percentile, event_kind FROM event_days
"""

FIXED_LEVEL_EVENT_DAYS = f"""
WITH {daily(f"{TEMPERATURE} AND {_FIFTY_YEARS}")}, {fixed_level_detection(308.15)}
SELECT member_id, {EVENT_DAY_COLUMNS}, NULL::INT AS percentile, event_kind FROM event_days
"""

HEAVY_PRECIPITATION_DAYS = f"""
WITH {daily(f"event_kind = 'prect' AND {_FIFTY_YEARS}")}, {quantiles(0.98)}, {detection()}
SELECT member_id, {EVENT_DAY_COLUMNS}, 98 AS percentile, event_kind FROM event_days
"""

SEASONAL_EVENT_DAYS = f"""
WITH {daily(name="all_year")}, daily AS (
    SELECT *, CASE WHEN month(day) IN (6, 7, 8) THEN 'jja' ELSE 'djf' END AS season
    FROM all_year WHERE month(day) IN (6, 7, 8, 12, 1, 2)
), {quantiles(0.98, by=f"season, {SERIES}")}, {detection(scope="season")}
SELECT season, member_id, {EVENT_DAY_COLUMNS} FROM event_days
"""

SITE_EVENT_DAYS = f"""
WITH daily AS (
    SELECT latitude AS lat, longitude AS lon, timelist::DATE AS day, avg(temp_c) AS value
    FROM site_readings
    WHERE timelist IS NOT NULL AND NOT (isnan(latitude) OR isnan(longitude) OR isnan(temp_c))
    GROUP BY ALL
), {fixed_level_detection(35, series="lat, lon")}
SELECT {EVENT_DAY_COLUMNS}, 'temp_c' AS event_kind FROM event_days
"""
