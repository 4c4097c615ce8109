"""DuckDB SQL equivalents of the archive data quality and update jobs."""

from spellgrid.plans.common_sql import (
    HAS_KEYS,
    LATEST_DELIVERIES,
    SERIES,
    daily,
    detection,
    nan_to_null,
    quantiles,
    stored_thresholds,
)

_ARCHIVE = f"""archive AS (
    SELECT {SERIES}, time::DATE AS day, avg({nan_to_null("trefhtmx")}) AS trefhtmx,
           avg({nan_to_null("prect")}) AS prect, count(*) AS source_rows
    FROM observations WHERE {HAS_KEYS} GROUP BY ALL
)"""

_MERGED = f"""{_ARCHIVE}, {LATEST_DELIVERIES}, merged AS (
    SELECT {SERIES}, day, if(delivery_id IS NULL, a.trefhtmx, f.trefhtmx) AS trefhtmx,
           if(delivery_id IS NULL, a.prect, f.prect) AS prect, delivery_id,
           CASE WHEN delivery_id IS NULL THEN 'archive' WHEN source_rows IS NULL THEN 'inserted'
                ELSE 'updated' END AS origin
    FROM archive a FULL JOIN latest f USING ({SERIES}, day)
)"""

SERIES_QUALITY = f"""
WITH marked AS (
    SELECT *, time::DATE AS day, count(*) OVER same_day > 1 AS repeated,
           count(DISTINCT {nan_to_null("trefhtmx")}) OVER same_day > 1
               OR count(DISTINCT {nan_to_null("prect")}) OVER same_day > 1 AS conflicting
    FROM observations WINDOW same_day AS (PARTITION BY {SERIES}, time::DATE)
)
SELECT {SERIES}, count(*) AS row_count, count(*) - count(time) AS null_times,
       count(*) - count({nan_to_null("trefhtmx")}) AS missing_trefhtmx,
       count(*) - count({nan_to_null("prect")}) AS missing_prect,
       count(*) FILTER (prect < 0) AS negative_prect, count(DISTINCT day) AS days,
       min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) FILTER (repeated) AS repeated_days,
       count(DISTINCT day) FILTER (conflicting) AS conflicting_days
FROM marked GROUP BY {SERIES}
"""

SERIES_GAPS = f"""
WITH {daily()}, {quantiles(0.98)}
SELECT * FROM (
    SELECT {SERIES}, day + 1 AS gap_start, lead(day) OVER series - 1 AS gap_end,
           lead(day) OVER series - day - 1 AS gap_days,
           least(value, lead(value) OVER series) >= quant AS splits_run
    FROM daily NATURAL JOIN thresholds WINDOW series AS (PARTITION BY {SERIES} ORDER BY day)
) WHERE gap_days > 1 OR (gap_days = 1 AND strftime(gap_start, '%m-%d') <> '02-29')
"""

DAILY_MEANS = f"""
WITH {_ARCHIVE} SELECT {SERIES}, day::TIMESTAMP AS time, trefhtmx, prect, source_rows FROM archive
"""

MERGED_ARCHIVE = f"WITH {_MERGED} SELECT * FROM merged"

REFRESHED_EVENTS = f"""
WITH {_MERGED}, daily AS (
    SELECT 'old' AS state, 'trefhtmx' AS event_kind, {SERIES}, day, trefhtmx AS value FROM archive
    UNION ALL
    SELECT 'new', 'trefhtmx', {SERIES}, day, trefhtmx FROM merged
), {stored_thresholds(0.98)}, {detection(scope="state")}
SELECT {SERIES}, start_day, end_day, duration, mean_value,
       count(*) OVER (PARTITION BY {SERIES}, start_day, end_day) = 1 AS is_new
FROM events QUALIFY state = 'new'
"""
