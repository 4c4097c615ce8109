"""DuckDB reference queries for event catalogs and metrics."""

from spellgrid.plans.common_sql import (
    HEAT_WAVES,
    SERIES,
    TEMPERATURE,
    daily,
    detection,
    quantiles,
)

_NOLEAP_DAILY = daily(f"{TEMPERATURE} AND strftime(time, '%m-%d') <> '02-29'")
_NOLEAP_FOLLOWS = """day - previous = 1
    OR (day - previous = 2 AND strftime(day - 1, '%m-%d') = '02-29')"""

NUMBERED_EXCEEDANCES = f"""
WITH {HEAT_WAVES}
SELECT {SERIES}, day, value AS climate_index, quant, row_num, is_start, group_id, duration,
       duration >= 2 AS in_block
FROM run_days
"""

EVENT_CATALOG = f"""
WITH {daily("true")}, {quantiles(0.98)}, {detection()}
SELECT event_kind, {SERIES}, start_day, end_day, duration, peak, mean_value, quant,
       row_number() OVER (series ORDER BY start_day) AS event_no,
       (sum(duration) OVER series)::BIGINT AS total_duration
FROM events WINDOW series AS (PARTITION BY event_kind, {SERIES})
"""

SERIES_METRICS = f"""
WITH {HEAT_WAVES}
SELECT {SERIES}, quant, events AS frequence, event_days AS total_duration,
       event_days / events AS mean_event_duration, longest_duration, intensity
FROM metrics
"""

NOLEAP_EVENTS = f"""
WITH {_NOLEAP_DAILY}, {quantiles(0.98)}, {detection(follows=_NOLEAP_FOLLOWS)}
SELECT {SERIES}, start_day, end_day, duration, mean_value, quant,
       list_contains([strftime(d, '%m-%d') FOR d IN range(start_day, end_day, INTERVAL 1 DAY)],
                     '02-29') AS spans_leap_day
FROM events
"""

_WARM_DAYS = "SELECT * FROM dated NATURAL JOIN thresholds WHERE value >= quant"
WARM_SPELLS = f"""
WITH {_NOLEAP_DAILY}, dated AS (
    SELECT *, dayofyear(make_date(2001, month(day), day(day))) AS date_no FROM daily
), pooled AS (
    SELECT lat, lon, (date_no + unnest(range(-7, 8)) + 364) % 365 + 1 AS date_no, value FROM dated
), {quantiles(0.9, by="lat, lon, date_no", source="pooled")},
   {detection(_WARM_DAYS, follows=_NOLEAP_FOLLOWS)}
SELECT {SERIES}, start_day, end_day, duration, mean_value, quant AS mean_quant FROM events
"""

EVENTS_PER_MINIMUM_DURATION = f"""
WITH {HEAT_WAVES}, tried AS (
    SELECT lat, lon, unnest(range(1, 11)) AS min_duration FROM (SELECT DISTINCT lat, lon FROM daily)
)
SELECT t.lat, t.lon, min_duration, count(DISTINCT group_id) AS events, count(day) AS event_days,
       avg(value) AS intensity
FROM tried t LEFT JOIN run_days r ON t.lat = r.lat AND t.lon = r.lon AND duration >= min_duration
GROUP BY ALL
"""

WORST_EVENTS = f"""
WITH {HEAT_WAVES}
SELECT lat, lon, row_number() OVER worst_first AS place, member_id, start_day, duration, peak,
       mean_value
FROM events
WINDOW worst_first AS (
    PARTITION BY lat, lon ORDER BY duration DESC, peak DESC, start_day, member_id
)
QUALIFY place <= 5
"""

DAILY_EXTENT = f"""
WITH {HEAT_WAVES}
SELECT member_id, day, count(*) AS cells, count(group_id) AS event_cells,
       sum(if(group_id IS NULL, 0, cos(radians(lat)))) / sum(cos(radians(lat))) AS area_share
FROM daily LEFT JOIN event_days USING ({SERIES}, day) GROUP BY ALL
"""

EPISODES = f"""
WITH RECURSIVE {HEAT_WAVES}, links AS MATERIALIZED (
    SELECT a.group_id AS a, b.group_id AS b
    FROM events a JOIN events b ON a.member_id = b.member_id
     AND a.start_day <= b.end_day AND b.start_day <= a.end_day
     AND abs(a.lat - b.lat) <= 0.125 AND abs(a.lon - b.lon) <= 0.125
), reached(a, b) AS (
    SELECT * FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
), episodes AS (
    SELECT member_id, min({{'start_day': start_day, 'lat': lat, 'lon': lon}}) AS earliest,
           max(end_day) AS end_day, count(*) AS events, count(DISTINCT (lat, lon)) AS cells,
           sum(duration)::BIGINT AS cell_days, max(peak) AS peak
    FROM events JOIN (SELECT a, min(b) AS episode FROM reached GROUP BY a) ON a = group_id
    GROUP BY member_id, episode
)
SELECT member_id, earliest.*, end_day, events, cells, cell_days, peak FROM episodes
"""
