"""Incremental refresh of a heat-wave table when individual days change."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellgrid.keys import SERIES
from spellgrid.operators.detection import detect
from spellgrid.operators.observations import Binding
from spellgrid.operators.runs import MIN_DURATION
from spellgrid.operators.series import DailySeries
from spellgrid.operators.thresholds import Percentile, Threshold
from spellgrid.operators.versions import DAY_KEY
from spellgrid.scratch import stage, staging_scope
from spellgrid.sources.layout import Layout
from spellgrid.sources.results import QUANT_COLUMN, SERIES_COLUMNS
from spellgrid.sources.upsert import KeyedTable
from spellgrid.sources.warehouse import Warehouse

EVENTS = Layout(
    "One row per heat wave",
    {
        **SERIES_COLUMNS,
        "start_day": ("DATE", "First day"),
        "end_day": ("DATE", "Last day"),
        "duration": ("BIGINT", "Number of days"),
        "peak": ("DOUBLE", "Highest daily value"),
        "mean_value": ("DOUBLE", "Mean of the daily values"),
        **QUANT_COLUMN,
        "is_new": (
            "BOOLEAN",
            "Whether a refresh created the event or changed its dates",
        ),
    },
    order_by=(*SERIES, "start_day"),
)

# Takes the requested (series, day) keys and returns their current rows, or a superset.
DayReader = Callable[[DataFrame], DataFrame]

_EVENT_KEY = [*SERIES, "start_day", "end_day"]


class EventTable:
    """Table of heat waves detected against a data-independent threshold, such as a baseline."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        threshold: Threshold,
        grain: str,
        min_duration: int = MIN_DURATION,
    ) -> None:
        if isinstance(threshold, Percentile):
            raise ValueError(
                "a percentile moves with the data; store it as a baseline first"
            )
        layout = EVENTS.partitioned_by_date("start_day", grain)
        self.table = KeyedTable(warehouse, name, layout, [*SERIES, "start_day"])
        self.threshold = threshold
        self.min_duration = min_duration

    def build_once(self, observations: DataFrame) -> None:
        """Load the initial events from the archive, unless a previous run already has."""
        events_df = self._detect(observations, Binding()).withColumn(
            "is_new", F.lit(False)
        )
        self.table.base.load_once(lambda: stage(events_df))

    def refresh(self, changes_df: DataFrame, read_days: DayReader) -> None:
        """Extend, merge, split or delete events affected by the series and days in ``changes_df``.

        Only a region around the changes is recomputed. A run of days that contains or adjoins a
        changed day is either a stored event with known dates or shorter than the minimum duration.
        The days within that margin, plus all days of the stored events that overlap them,
        therefore cover every event that can change without truncating any.
        """
        self.table.base.finish_rewrite()
        margin = max(self.min_duration - 1, 1)
        day_range = F.sequence(F.date_sub("day", margin), F.date_add("day", margin))
        with staging_scope(changes_df.sparkSession):
            nearby_df = stage(
                changes_df.select(*SERIES, F.explode(day_range).alias("day")).distinct()
            )
            bound_cols = F.min("day").alias("first"), F.max("day").alias("last")
            bounds_df = stage(nearby_df.groupBy(*SERIES).agg(*bound_cols))
            existing_df = self.table.matching(bounds_df.select(*SERIES)).join(
                bounds_df, list(SERIES)
            )
            candidates_df = existing_df.filter("end_day >= first AND start_day <= last")
            overlap_df = _explode_event_days(candidates_df).join(
                nearby_df, list(DAY_KEY), "left_semi"
            )
            stale_df = stage(overlap_df.select(*_EVENT_KEY, "is_new").distinct())
            region_df = stage(
                nearby_df.unionByName(_explode_event_days(stale_df).select(*DAY_KEY))
            )
            days_df = read_days(region_df).join(region_df, list(DAY_KEY), "left_semi")
            recomputed_df = self._detect(days_df, Binding(time="day")).join(
                stale_df, _EVENT_KEY, "left"
            )
            self.table.put(recomputed_df.fillna({"is_new": True}), instead_of=stale_df)

    def _detect(self, df: DataFrame, binding: Binding) -> DataFrame:
        series = DailySeries.from_observations(df, binding=binding)
        return detect(series, self.threshold, self.min_duration).events()


def _explode_event_days(events_df: DataFrame) -> DataFrame:
    return events_df.withColumn("day", F.explode(F.sequence("start_day", "end_day")))
