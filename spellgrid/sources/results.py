"""Layouts of the result tables, which hold one row per day of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellgrid.keys import CELL, PRECIPITATION, SERIES, TEMPERATURE
from spellgrid.sources.layout import Layout

CELL_COLUMNS = {
    "lat": ("DOUBLE", "Latitude of the cell in degrees"),
    "lon": ("DOUBLE", "Longitude of the cell in degrees"),
}
MEMBER_COLUMN = {"member_id": ("BIGINT", "Ensemble member")}
SERIES_COLUMNS = MEMBER_COLUMN | CELL_COLUMNS
DAY_KEY_COLUMNS = SERIES_COLUMNS | {"day": ("DATE", "Calendar day")}
REASON_COLUMN = {"reason": ("STRING", "The first fault found")}
KIND_COLUMN = {"event_kind": ("STRING", "Name of the variable")}
QUANT_COLUMN = {"quant": ("DOUBLE", "Threshold in the unit of the variable")}
VARIABLE_COLUMNS = {
    TEMPERATURE: ("DOUBLE", "Maximum temperature of the day in kelvin"),
    PRECIPITATION: ("DOUBLE", "Precipitation in metres per second"),
}
OBSERVATION_COLUMNS = (
    SERIES_COLUMNS | {"time": ("TIMESTAMP_NTZ", "Model day")} | VARIABLE_COLUMNS
)

EVENT_DAY_COLUMNS = {
    **CELL_COLUMNS,
    "time_list": ("TIMESTAMP_NTZ", "Midnight of the event day"),
    "climate_index": ("DOUBLE", "Value on that day"),
    **QUANT_COLUMN,
    "frequence": ("INT", "Number of events in the series"),
    "mean_climate_index": ("DOUBLE", "Mean value over all event days of the series"),
    "group_id": ("DOUBLE", "Number of the run among all runs, short ones included"),
    "single_event_dur": ("INT", "Days in this event"),
    "total_duration": ("INT", "Days in all events of the series"),
}

_PERCENTILE = {
    "percentile": ("INT", "Percentile of the threshold; null for a fixed level")
}

BY_MEMBER = Layout(
    "Event days, with a partition for each percentile, variable and member",
    EVENT_DAY_COLUMNS | _PERCENTILE | KIND_COLUMN | MEMBER_COLUMN,
    partition_by=("percentile", "event_kind", "member_id"),
    order_by=(*CELL, "time_list"),
)
POOLED_AND_BY_MEMBER = Layout(
    "Event days of single members, and in the partitions of member 0 those of the pooled run",
    {"series_member_id": ("BIGINT", "The member whose days these are")}
    | BY_MEMBER.columns,
    partition_by=BY_MEMBER.partition_by,
    order_by=("series_member_id", *BY_MEMBER.order_by),
)
ALL_MEMBERS = Layout(
    "Event days of all members, with a partition for each percentile and variable",
    MEMBER_COLUMN | EVENT_DAY_COLUMNS | _PERCENTILE | KIND_COLUMN,
    partition_by=("percentile", "event_kind"),
    order_by=(*SERIES, "time_list"),
)
WITHOUT_MEMBERS = Layout(
    "Event days of a table without members",
    EVENT_DAY_COLUMNS | _PERCENTILE | KIND_COLUMN,
    partition_by=("percentile", "event_kind"),
    order_by=(*CELL, "time_list"),
)
AGAINST_BASELINE = Layout(
    "Event days measured against stored baseline thresholds",
    {
        **MEMBER_COLUMN,
        **EVENT_DAY_COLUMNS,
        "percentile": (
            "DOUBLE",
            "Probability of the baseline threshold, as a fraction",
        ),
        "percentile_period": (
            "STRING",
            "Analysed period: first year and month, then the last",
        ),
        **KIND_COLUMN,
    },
    partition_by=("percentile_period", "event_kind"),
    order_by=(*SERIES, "time_list"),
)

_DETECTOR_COLUMN_MAP = {
    "time_list": "day",
    "climate_index": "value",
    "frequence": "events",
    "mean_climate_index": "intensity",
    "group_id": "group_id",
    "single_event_dur": "duration",
    "total_duration": "event_days",
}


def with_result_columns(numbered_event_days: DataFrame) -> DataFrame:
    """Add the result table columns by aliasing and casting the detector's output columns."""
    return numbered_event_days.withColumns(
        {
            target_col: F.expr(
                f"CAST({source_col} AS {EVENT_DAY_COLUMNS[target_col][0]})"
            )
            for target_col, source_col in _DETECTOR_COLUMN_MAP.items()
        }
    )
