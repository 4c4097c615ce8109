"""DuckDB reference queries for the result-table jobs."""

from spellgrid.plans.common_sql import (
    EVENT_DAY_COLUMNS,
    PER_MEMBER_DETECTION,
    SERIES,
    daily,
    detection,
    quantiles,
)

STORED_ROWS_PER_STAGE = f"""
WITH {daily()}, {quantiles(0.95, 0.98)}, {detection()}, copies(stage, percentile, copies) AS (
    VALUES (1, 95, 1), (1, 98, 1), (2, 95, 1), (2, 98, 2),
           (3, 95, 1), (3, 98, 1), (4, 95, 0), (4, 98, 1)
)
SELECT stage, percentile, copies * count(day) AS stored_rows
FROM copies LEFT JOIN event_days ON percentile = round(100 * probability)
GROUP BY stage, percentile, copies
"""

AUDITED_PARTITIONS = f"""
WITH {daily("year(time) BETWEEN 2006 AND 2055")}, {quantiles(0.95, 0.97, 0.98)},
{PER_MEMBER_DETECTION}, once AS (
    SELECT *, count(*) OVER (PARTITION BY percentile, event_kind, {SERIES}, time_list) AS versions,
           count(*) OVER (PARTITION BY percentile, event_kind, {SERIES}) AS cell_rows
    FROM (SELECT *, count(*) AS copies FROM stored_results GROUP BY ALL)
), partitions AS (
    SELECT percentile, unnest(['trefhtmx', 'prect']) AS event_kind, member_id
    FROM (SELECT DISTINCT unnest([95, 98]) AS percentile, member_id FROM observations)
    WHERE member_id IS NOT NULL
    UNION SELECT percentile, event_kind, member_id FROM once
), findings AS (
    SELECT percentile, event_kind, member_id, coalesce(sum(copies), 0) AS stored_rows,
           count(copies) AS distinct_rows,
           CASE WHEN count(copies) = 0 THEN 'missing' WHEN max(versions) > 1 THEN 'conflicting'
                WHEN bool_or(total_duration <> cell_rows) THEN 'incomplete'
                WHEN max(copies) > 1 THEN 'doubled' ELSE 'ok' END AS status,
           status IN ('ok', 'doubled') AS kept
    FROM partitions NATURAL LEFT JOIN once GROUP BY percentile, event_kind, member_id
), candidates AS (
    SELECT true AS kept, percentile, event_kind, member_id, group_id, climate_index FROM once
    UNION ALL
    SELECT false, round(100 * probability)::INT, event_kind, member_id, group_id, value
    FROM event_days
)
SELECT percentile, event_kind, member_id, stored_rows::BIGINT AS stored_rows, distinct_rows, status,
       count(group_id) AS final_rows, count(DISTINCT group_id) AS events,
       avg(climate_index) AS mean_value
FROM findings NATURAL LEFT JOIN candidates GROUP BY ALL
"""

FIRST_EVENT_DAYS = f"""
WITH {daily()}, {quantiles(0.99)}, {detection()}
SELECT member_id, {EVENT_DAY_COLUMNS} FROM event_days ORDER BY {SERIES}, day LIMIT 1000
"""
