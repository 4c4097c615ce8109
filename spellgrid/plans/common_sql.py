"""Shared DuckDB common table expressions (CTEs) for the SQL equivalents of the jobs.

They favour ease of verification over performance and share no logic with the Spark operators.
"""

SERIES = "member_id, lat, lon"
TEMPERATURE = "event_kind = 'trefhtmx'"

EVENT_DAY_COLUMNS = """lat, lon, day::TIMESTAMP AS time_list, value AS climate_index, quant,
    events AS frequence, intensity AS mean_climate_index, group_id::DOUBLE AS group_id,
    duration AS single_event_dur, event_days AS total_duration"""

VALID_OBSERVATIONS = """usable AS (
    SELECT * FROM (
        SELECT 'trefhtmx' AS event_kind, member_id, lat, lon, time, trefhtmx AS value
        FROM observations
        UNION ALL
        SELECT 'prect', member_id, lat, lon, time, prect FROM observations WHERE prect > 0
    ) WHERE NOT (isnan(value) OR isnan(lat) OR isnan(lon))
)"""

HAS_KEYS = (
    "member_id IS NOT NULL AND time IS NOT NULL AND NOT (isnan(lat) OR isnan(lon))"
)


def nan_to_null(column: str) -> str:
    """Return a SQL expression that replaces NaN with NULL in ``column``."""
    return f"if(isnan({column}), NULL, {column})"


LATEST_DELIVERIES = f"""latest AS (
    SELECT {SERIES}, time::DATE AS day, delivery_id, received_at,
           {nan_to_null("trefhtmx")} AS trefhtmx, {nan_to_null("prect")} AS prect
    FROM observation_feed WHERE {HAS_KEYS}
    QUALIFY row_number() OVER (PARTITION BY {SERIES}, time::DATE ORDER BY delivery_id DESC) = 1
)"""


def daily(predicate: str = TEMPERATURE, name: str = "daily") -> str:
    """Build CTEs that average valid observations by variable, series and day."""
    return f"""{VALID_OBSERVATIONS}, {name} AS (
        SELECT event_kind, {SERIES}, time::DATE AS day, avg(value) AS value
        FROM usable WHERE {HAS_KEYS} AND {predicate} GROUP BY ALL
    )"""


def quantiles(
    *probabilities: float, by: str = f"event_kind, {SERIES}", source: str = "daily"
) -> str:
    """Build a ``thresholds`` CTE with the quantiles of each group's values."""
    selects = " UNION ALL ".join(
        f"SELECT {by}, {p}::DOUBLE AS probability, quantile_cont(value, {p}::DOUBLE) AS quant "
        f"FROM {source} GROUP BY {by}"
        for p in probabilities
    )
    return f"thresholds AS ({selects})"


def stored_thresholds(*probabilities: float) -> str:
    """Build a ``thresholds`` CTE from the baseline, keeping the highest valid value per key."""
    probabilities_sql = ", ".join(f"{p}::DOUBLE" for p in probabilities)
    return f"""thresholds AS (
        SELECT event_kind, {SERIES}, percentile AS probability, max(quant) AS quant
        FROM baseline_thresholds WHERE percentile IN ({probabilities_sql}) AND NOT isnan(quant) GROUP BY ALL
    )"""


def detection(
    exceedances_sql: str = "SELECT * FROM daily NATURAL JOIN thresholds WHERE value >= quant",
    scope: str = "event_kind, probability",
    series: str = SERIES,
    follows: str = "day - previous = 1",
) -> str:
    """Build CTEs that group consecutive exceedance days into runs and events.

    The output CTEs are ``run_days``, ``event_days``, ``runs``, ``events`` and ``metrics``.
    """
    keys = f"{scope}, {series}"
    return f"""hot AS (
        SELECT *, lag(day) OVER (PARTITION BY {keys} ORDER BY day) AS previous FROM ({exceedances_sql})
    ), marked AS (
        SELECT *, CASE WHEN {follows} THEN 0 ELSE 1 END AS is_start FROM hot
    ), numbered AS (
        SELECT *, (sum(is_start) OVER job)::BIGINT AS group_id, row_number() OVER job AS row_num
        FROM marked WINDOW job AS (PARTITION BY {scope} ORDER BY {series}, day)
    ), run_days AS (
        SELECT *, count(*) OVER (PARTITION BY {scope}, group_id) AS duration FROM numbered
    ), event_days AS (
        SELECT *, (sum(is_start) OVER series)::BIGINT AS events,
               count(*) OVER series AS event_days, avg(value) OVER series AS intensity
        FROM run_days WHERE duration >= 3 WINDOW series AS (PARTITION BY {keys})
    ), runs AS (
        SELECT {keys}, group_id, avg(quant) AS quant, min(day) AS start_day, max(day) AS end_day,
               count(*) AS duration, max(value) AS peak, avg(value) AS mean_value
        FROM run_days GROUP BY {keys}, group_id
    ), events AS (
        SELECT * FROM runs WHERE duration >= 3
    ), metrics AS (
        SELECT {keys}, max(quant) AS quant, count(DISTINCT group_id) AS events,
               count(*) AS event_days, max(duration) AS longest_duration, avg(value) AS intensity
        FROM event_days GROUP BY {keys}
    )"""


def fixed_level_detection(*levels: float, series: str = SERIES) -> str:
    """Build the :func:`detection` CTEs for fixed thresholds."""
    exceedances_sql = " UNION ALL ".join(
        f"SELECT *, {level}::DOUBLE AS level, level AS quant FROM daily WHERE value >= level"
        for level in levels
    )
    return detection(exceedances_sql, scope="level", series=series)


PER_MEMBER_DETECTION = detection(
    scope="event_kind, probability, member_id", series="lat, lon"
)
HEAT_WAVES = f"{daily()}, {quantiles(0.98)}, {detection()}"
