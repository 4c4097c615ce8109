"""DuckDB SQL equivalents of the compound extremes jobs."""

from spellgrid.plans.common_sql import HAS_KEYS, SERIES, daily, detection, quantiles

HEAT_THEN_RAIN = f"""
WITH {daily("true")}, {quantiles(0.98)}, {detection()}
SELECT {SERIES}, heat.start_day AS heat_start, rain.start_day AS rain_start,
       heat.end_day AS heat_end, rain.end_day AS rain_end,
       rain.start_day - heat.end_day AS lag_days, heat.peak AS heat_peak, rain.peak AS rain_peak
FROM events heat JOIN events rain USING ({SERIES})
WHERE heat.event_kind = 'trefhtmx' AND rain.event_kind = 'prect'
  AND rain.start_day BETWEEN heat.start_day AND heat.end_day + 7
"""

_HOT_DRY_DAYS = (
    "SELECT * FROM daily NATURAL JOIN thresholds NATURAL JOIN dry WHERE value >= quant"
)
HOT_DRY_METRICS = f"""
WITH {daily()}, {quantiles(0.9)}, dry AS (
    SELECT {SERIES}, time::DATE AS day FROM observations
    WHERE {HAS_KEYS} AND NOT isnan(prect) GROUP BY {SERIES}, day HAVING avg(prect) <= 0
), {detection(_HOT_DRY_DAYS)}
SELECT {SERIES}, quant, events AS frequence, event_days AS total_duration, longest_duration,
       intensity
FROM metrics
"""
