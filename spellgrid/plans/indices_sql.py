"""DuckDB reference queries for the climate indices."""

from spellgrid.plans.common_sql import HAS_KEYS, HEAT_WAVES, SERIES

_RAIN = f"""rain AS (
    SELECT *, 365 * year(day) + dayofyear(make_date(2001, month(day), day(day))) AS day_no FROM (
        SELECT {SERIES}, time::DATE AS day, avg(greatest(prect, 0) * 86400000) AS mm
        FROM observations
        WHERE {HAS_KEYS} AND NOT isnan(prect) AND strftime(time, '%m-%d') <> '02-29' GROUP BY ALL
    )
)"""

PRECIPITATION_INDICES = f"""
WITH {_RAIN}, five_days AS (
    SELECT {SERIES}, year(day) AS year, last_day_no, sum(mm) AS mm
    FROM (SELECT *, day_no + unnest(range(5)) AS last_day_no FROM rain)
    GROUP BY ALL HAVING count(*) = 5
)
SELECT * FROM (
    SELECT {SERIES}, year(day) AS year, count(*) AS observed_days,
           count(*) FILTER (mm >= 1) AS wet_days,
           coalesce(sum(mm) FILTER (mm >= 1), 0) AS wet_total_mm, max(mm) AS max_1day_mm
    FROM rain GROUP BY ALL
) NATURAL LEFT JOIN (SELECT {SERIES}, year, max(mm) AS max_5day_mm FROM five_days GROUP BY ALL)
"""

DRY_SPELLS = f"""
WITH {_RAIN}, dry AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY {SERIES} ORDER BY day) AS spell
    FROM rain WHERE mm < 1
)
SELECT {SERIES}, min(day) AS start_day, max(day) AS end_day, count(*) AS duration,
       sum(mm) AS total_mm
FROM dry GROUP BY {SERIES}, spell HAVING duration >= 10
"""

HEAT_WAVE_SEASONS = f"""
WITH {HEAT_WAVES}
SELECT {SERIES}, year(if(lat < 0, day - INTERVAL 6 MONTH, day)) AS summer, min(day) AS first_day,
       max(day) AS last_day, max(day) - min(day) + 1 AS season_days, count(*) AS event_days,
       sum(value - quant) AS degree_days
FROM event_days GROUP BY ALL
"""
