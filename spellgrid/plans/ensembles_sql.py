"""DuckDB SQL equivalents of the ensemble jobs."""

from spellgrid.plans.common_sql import daily, detection, nan_to_null, quantiles

_MODELS = [f"m{number}" for number in range(1, 7)]
_MEMBERS = [*range(1, 36), *range(101, 106)]

ANNUAL_METRICS = "events / 10 AS frequency, event_days / 10 AS total_dur, intensity"
PARSED_TIME = r"""CASE WHEN regexp_full_match(time, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
    THEN try_strptime(time, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END"""

DAILY_OF_MEANS = """daily AS (
    SELECT lat, lon, datetime AS day, avg(mean) AS value FROM means
    WHERE datetime IS NOT NULL AND mean IS NOT NULL AND NOT (isnan(lat) OR isnan(lon))
    GROUP BY ALL
)"""


def detection_with_24h_step(scope: str = "probability") -> str:
    return detection(
        scope=scope, series="lat, lon", follows="epoch(day - previous) = 86400"
    )


HEAT_WAVES_OF_MEANS = f"""{DAILY_OF_MEANS}, {quantiles(0.98, by="lat, lon")}, {detection_with_24h_step()}"""

_MEANS = f"""means AS (
    SELECT lat, lon, {PARSED_TIME} AS datetime,
           list_avg([m FOR m IN [{", ".join(_MODELS)}] IF NOT isnan(m)]) AS mean
    FROM ensemble_wide
)"""
_HEAT_WAVE_DAYS = """SELECT lat, lon, day AS datetime, value AS mean, quant, group_id, duration
FROM event_days"""

ROW_MEANS = f"WITH {_MEANS} SELECT * FROM means"

MEAN_HEAT_WAVE_DAYS = f"WITH {_MEANS}, {HEAT_WAVES_OF_MEANS} {_HEAT_WAVE_DAYS}"

DAYS_ABOVE_GIVEN_THRESHOLDS = f"""
WITH {_MEANS}, {DAILY_OF_MEANS}, thresholds AS (
    SELECT 'given' AS source, lat, lon, max(quant) AS quant
    FROM cell_thresholds WHERE NOT isnan(quant) GROUP BY ALL
), {detection_with_24h_step("source")} {_HEAT_WAVE_DAYS}
"""

ANNUAL_CELL_METRICS = f"""
WITH {_MEANS}, {HEAT_WAVES_OF_MEANS} SELECT lat, lon, {ANNUAL_METRICS} FROM metrics
"""

METRICS_REPORT = f"""
WITH {_MEANS}, {HEAT_WAVES_OF_MEANS}
SELECT lat, lon, day AS datetime, value AS trefhtmx, quant, events / 10 AS frequency,
       event_days / 10 AS total_dur, duration AS single_dur, intensity
FROM event_days
"""

MEAN_THRESHOLDS = (
    f"WITH {_MEANS}, {HEAT_WAVES_OF_MEANS} SELECT lat, lon, quant FROM thresholds"
)

METRICS_PER_MODEL = f"""
WITH daily AS (
    SELECT model, lat, lon, {PARSED_TIME} AS day, avg(value) AS value
    FROM (UNPIVOT ensemble_wide ON {", ".join(_MODELS)} INTO NAME model VALUE value)
    WHERE day IS NOT NULL AND NOT (isnan(lat) OR isnan(lon) OR isnan(value)) GROUP BY ALL
), {quantiles(0.98, by="model, lat, lon")}, {detection_with_24h_step("model")}
SELECT model, lat, lon, quant, {ANNUAL_METRICS} FROM metrics
"""

_QUANTILE_COLUMNS = ", ".join(
    f"quantile_cont({nan_to_null(model)}, 0.98::DOUBLE) AS {model}" for model in _MODELS
)
QUANTILES_PER_MODEL = f"""
SELECT lat, lon, {_QUANTILE_COLUMNS}
FROM ensemble_wide WHERE NOT (isnan(lat) OR isnan(lon)) GROUP BY lat, lon
"""

DAILY_MEMBER_SPREAD = f"""
WITH {daily()}
SELECT lat, lon, day, count(*) AS members, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value
FROM daily GROUP BY ALL
"""

_MEMBER_COLUMNS = ", ".join(
    f"max(value) FILTER (member_id = {m}) AS m{m}" for m in _MEMBERS
)
MEMBERS_AS_COLUMNS = f"""
WITH {daily()}
SELECT lat, lon, day::VARCHAR AS time, {_MEMBER_COLUMNS}
FROM daily WHERE member_id IN {tuple(_MEMBERS)} GROUP BY lat, lon, day
"""
