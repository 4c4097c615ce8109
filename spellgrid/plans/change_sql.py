"""DuckDB SQL equivalents of the trend, period comparison and ensemble spread jobs."""

from spellgrid.plans.common_sql import HEAT_WAVES, SERIES, daily, detection, quantiles

_YEARS = f"""{HEAT_WAVES}, years AS (
    SELECT {SERIES}, year(day) AS year, count(*) AS observed_days,
           count(*) FILTER (is_start = 1) AS events, count(group_id) AS event_days,
           avg(e.value) AS intensity
    FROM daily LEFT JOIN event_days e USING ({SERIES}, day) GROUP BY ALL
)"""

_IN_PERIODS = """periods AS (
    SELECT *, CASE WHEN year(day) BETWEEN 2006 AND 2015 THEN 'early'
                   WHEN year(day) BETWEEN 2051 AND 2060 THEN 'late' END AS period
    FROM all_years WHERE period IS NOT NULL
)"""

YEARLY_METRICS = f"WITH {_YEARS} SELECT * FROM years"

EVENT_DAY_TREND = f"""
WITH {_YEARS}, sums AS (
    SELECT lat, lon, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy
    FROM (SELECT *, year - 2055 AS x, event_days AS y FROM years WHERE observed_days >= 300)
    GROUP BY ALL HAVING count(DISTINCT year) > 1
)
SELECT lat, lon, n AS points, 10 * (n * sxy - sx * sy) / (n * sxx - sx * sx) AS days_per_decade,
       (sy * sxx - sx * sxy) / (n * sxx - sx * sx) AS days_in_2055
FROM sums
"""

METRICS_PER_PERIOD = f"""
WITH {daily(name="all_years")}, {_IN_PERIODS}, daily AS (
    SELECT * FROM periods QUALIFY count(DISTINCT period) OVER (PARTITION BY {SERIES}) = 2
), early AS (
    SELECT * FROM daily WHERE period = 'early'
), {quantiles(0.98, source="early")}, {detection(scope="period")}
SELECT lat, lon, period, count(DISTINCT member_id) AS members, count(*) AS observed_days,
       365 * count(DISTINCT group_id) / count(*) AS frequency,
       365 * count(group_id) / count(*) AS duration, avg(e.value) AS intensity
FROM daily LEFT JOIN event_days e USING ({SERIES}, period, day) GROUP BY ALL
"""

THRESHOLD_SHIFT = f"""
WITH {daily("true", name="all_years")}, {_IN_PERIODS},
     {quantiles(0.5, 0.9, 0.98, by="period, event_kind, lat, lon", source="periods")}
SELECT event_kind, lat, lon, probability AS percentile, early.quant AS early_quant,
       late.quant AS late_quant, avg((value >= early.quant)::INT) AS late_share
FROM thresholds early JOIN thresholds late USING (event_kind, lat, lon, probability)
JOIN periods USING (event_kind, lat, lon)
WHERE early.period = 'early' AND late.period = 'late' AND periods.period = 'late'
GROUP BY ALL
"""

MEMBER_RATE_SPREAD = f"""
WITH {daily()}, {quantiles(0.98, by="lat, lon")}, {detection()}, rates AS (
    SELECT {SERIES}, 365 * count(group_id) / count(*) AS rate
    FROM daily LEFT JOIN event_days USING ({SERIES}, day) GROUP BY ALL
)
SELECT lat, lon, count(*) AS members, count(*) FILTER (rate > 0) AS members_with_events,
       avg(rate) AS mean_rate, median(rate) AS median_rate, min(rate) AS min_rate,
       max(rate) AS max_rate
FROM rates GROUP BY ALL
"""
