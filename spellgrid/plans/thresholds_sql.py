"""DuckDB SQL reference queries for the exact threshold jobs."""

from spellgrid.plans.common_sql import HAS_KEYS, SERIES, daily, detection, nan_to_null

FLAGGED_OBSERVATIONS = f"""
SELECT *, coalesce(climate_index >= member_quant, false)::INT AS member_hw,
       coalesce(climate_index >= cell_quant, false)::INT AS cell_hw
FROM (
    SELECT {SERIES}, time, {nan_to_null("trefhtmx")} AS climate_index,
           quantile_cont(climate_index, 0.98::DOUBLE) OVER (PARTITION BY {SERIES}) AS member_quant,
           quantile_cont(climate_index, 0.98::DOUBLE) OVER (PARTITION BY lat, lon) AS cell_quant
    FROM observations WHERE {HAS_KEYS}
)
"""

CALIBRATED_THRESHOLDS = f"""
WITH {daily()}, stretches AS (
    SELECT {SERIES}, day AS first_day, min(value) OVER three_days AS low FROM daily
    WINDOW three_days AS (
        PARTITION BY {SERIES} ORDER BY day RANGE BETWEEN CURRENT ROW AND INTERVAL 2 DAY FOLLOWING
    )
    QUALIFY count(*) OVER three_days = 3
), levels AS (
    SELECT {SERIES}, day, max(low) AS level
    FROM (SELECT *, first_day + unnest([0, 1, 2]) AS day FROM stretches) GROUP BY ALL
), observed AS (
    SELECT lat, lon, count(*) AS observed_days FROM daily GROUP BY ALL
), thresholds AS (
    SELECT lat, lon, max(level) AS quant FROM observed NATURAL JOIN (
        SELECT *, count(*) OVER (PARTITION BY lat, lon ORDER BY level DESC) AS covered FROM levels
    ) WHERE 50 * covered >= observed_days GROUP BY ALL
), {detection(scope="event_kind")}
SELECT lat, lon, observed_days, quant, sum(events)::BIGINT AS events,
       sum(event_days)::BIGINT AS event_days
FROM observed LEFT JOIN metrics USING (lat, lon) GROUP BY ALL
"""
