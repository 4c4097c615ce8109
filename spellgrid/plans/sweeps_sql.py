"""DuckDB SQL reference queries for the sweep jobs."""

from spellgrid.plans.common_sql import (
    EVENT_DAY_COLUMNS,
    PER_MEMBER_DETECTION,
    SERIES,
    fixed_level_detection,
    daily,
    detection,
    quantiles,
    stored_thresholds,
)

_SERIES_METRICS = """events AS frequence, event_days AS total_duration,
    intensity AS mean_climate_index"""
_SWEPT = """year(time) BETWEEN 2006 AND 2055
    AND (member_id BETWEEN 1 AND 34 OR member_id BETWEEN 101 AND 104)"""

SWEPT_EVENT_DAYS = f"""
WITH {daily(_SWEPT)}, {quantiles(0.8, 0.85, 0.9)}, {PER_MEMBER_DETECTION}
SELECT {EVENT_DAY_COLUMNS}, round(100 * probability)::INT AS percentile, event_kind, member_id
FROM event_days
"""

METRICS_PER_LEVEL = f"""
WITH {daily()}, {fixed_level_detection(303.15, 308.15, 313.15)}
SELECT quant, {SERIES}, {_SERIES_METRICS} FROM metrics
"""

METRICS_PER_BASELINE_PERCENTILE = f"""
WITH {daily("year(time) BETWEEN 2016 AND 2100")}, {stored_thresholds(0.8, 0.85, 0.9)}, {detection()}
SELECT event_kind, probability AS percentile, nullif(member_id, 0) AS member_id, lat, lon, quant,
       {_SERIES_METRICS}, '2016-1-2100-12' AS percentile_period
FROM metrics
"""
