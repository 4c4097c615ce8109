"""DuckDB SQL equivalents of the baseline jobs."""

from spellgrid.plans.common_sql import (
    EVENT_DAY_COLUMNS,
    PER_MEMBER_DETECTION,
    SERIES,
    TEMPERATURE,
    daily,
    nan_to_null,
    quantiles,
    stored_thresholds,
)

_BASE_YEARS = "year(time) BETWEEN 2006 AND 2015"
_EVENT_DAYS = (
    f"nullif(member_id, 0) AS member_id, {EVENT_DAY_COLUMNS}, probability AS percentile"
)

BASE_PERIOD_THRESHOLDS = f"""
WITH {daily(_BASE_YEARS)}, {quantiles(0.8, 0.85, 0.9, 0.95, 0.98, 0.99)}
SELECT {SERIES}, event_kind, probability AS percentile, quant FROM thresholds
"""

DAYS_ABOVE_STORED_BASELINE = f"""
WITH {daily(f"{TEMPERATURE} AND year(time) BETWEEN 2006 AND 2055")},
     {stored_thresholds(0.98)}, {PER_MEMBER_DETECTION}
SELECT {_EVENT_DAYS}, '2006-1-2055-12' AS percentile_period, event_kind FROM event_days
"""

DAYS_ABOVE_OWN_BASELINE = f"""
WITH {daily(name="all_years")},
     base AS (SELECT * FROM all_years WHERE year(day) BETWEEN 2006 AND 2015),
     daily AS (SELECT * FROM all_years WHERE year(day) BETWEEN 2016 AND 2100),
     {quantiles(0.98, source="base")}, {PER_MEMBER_DETECTION}
SELECT {_EVENT_DAYS}, '2016-1-2100-12' AS percentile_period, event_kind FROM event_days
"""

MERGED_THRESHOLDS = f"""
WITH {daily(f"{TEMPERATURE} AND {_BASE_YEARS}")}, {quantiles(0.98)}, stored AS (
    SELECT {SERIES}, event_kind, percentile AS probability, max(quant) AS old
    FROM baseline_thresholds
    WHERE member_id IS NOT NULL AND event_kind IS NOT NULL
      AND NOT (isnan(lat) OR isnan(lon) OR isnan(percentile) OR isnan(quant))
    GROUP BY ALL
)
SELECT {SERIES}, event_kind, probability AS percentile, coalesce(quant, old) AS quant,
       CASE WHEN quant IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END
           AS origin
FROM stored FULL JOIN thresholds USING ({SERIES}, event_kind, probability)
"""

BASELINE_COVERAGE = f"""
SELECT {SERIES}, count(*) FILTER (observed) AS observation_rows,
       count(*) FILTER (NOT observed) AS threshold_rows,
       count(DISTINCT {nan_to_null("quant")}) AS distinct_quants,
       CASE WHEN observation_rows = 0 THEN 'unused' WHEN threshold_rows = 0 THEN 'missing'
            WHEN distinct_quants = 0 THEN 'unusable' WHEN distinct_quants > 1 THEN 'conflict'
            ELSE 'ok' END AS status
FROM (
    SELECT {SERIES}, true AS observed, NULL::DOUBLE AS quant FROM observations
    UNION ALL
    SELECT {SERIES}, false, quant
    FROM baseline_thresholds WHERE {TEMPERATURE} AND percentile = 0.98::DOUBLE
)
WHERE member_id IS NOT NULL AND NOT (isnan(lat) OR isnan(lon))
GROUP BY {SERIES}
"""
