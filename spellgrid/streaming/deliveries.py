"""Jobs that keep the highest delivery ID per series and day, regardless of arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from spellgrid.keys import CELL, TEMPERATURE
from spellgrid.operators.ensemble import member_statistics
from spellgrid.operators.observations import split_by_key_validity
from spellgrid.operators.runs import MIN_DURATION
from spellgrid.operators.thresholds import Threshold
from spellgrid.operators.versions import DAY_KEY, clean_deliveries, latest
from spellgrid.refresh import EventTable
from spellgrid.scratch import stage
from spellgrid.sources.layout import Layout
from spellgrid.sources.results import (
    CELL_COLUMNS,
    DAY_KEY_COLUMNS,
    OBSERVATION_COLUMNS,
    REASON_COLUMN,
    VARIABLE_COLUMNS,
)
from spellgrid.sources.upsert import KeyedTable, append_batch
from spellgrid.sources.warehouse import Warehouse
from spellgrid.streaming.job import DEFAULT_GRAIN, StreamJob

_DELIVERY_COLUMNS = {
    "delivery_id": (
        "BIGINT",
        "The delivery; within a series a higher one was sent later",
    ),
    "received_at": ("TIMESTAMP_NTZ", "When it first arrived"),
}
DELIVERED_DAYS = Layout(
    "The delivery that counts for each series and day",
    DAY_KEY_COLUMNS | _DELIVERY_COLUMNS | VARIABLE_COLUMNS,
    order_by=DAY_KEY,
)
SKIPPED_DELIVERIES = Layout(
    "Deliveries that name no series or day",
    _DELIVERY_COLUMNS | OBSERVATION_COLUMNS | REASON_COLUMN,
).partitioned_by_batch()
ENSEMBLE_MEANS = Layout(
    "Each cell's daily temperature over the members that have reported",
    {
        **CELL_COLUMNS,
        "day": DAY_KEY_COLUMNS["day"],
        "members": ("BIGINT", "Members with a value"),
        "mean_value": ("DOUBLE", "Their mean"),
        "min_value": ("DOUBLE", "Their lowest value"),
        "max_value": ("DOUBLE", "Their highest value"),
    },
    order_by=(*CELL, "day"),
)


class _LatestDeliveries(StreamJob):
    """Base job that upserts the latest delivery per series and day into ``<name>_days``."""

    def __init__(self, warehouse: Warehouse, grain: str) -> None:
        super().__init__(warehouse)
        layout = DELIVERED_DAYS.partitioned_by_date("day", grain)
        self.days = KeyedTable(warehouse, f"{self.name}_days", layout, DAY_KEY)

    def _store(self, batch_df: DataFrame) -> None:
        get_latest_deliveries = partial(latest, key=DAY_KEY, version="delivery_id")
        self.days.upsert(clean_deliveries(batch_df), get_latest_deliveries)


class DeliveryIngest(_LatestDeliveries):
    """Maintain a daily observation table and quarantine deliveries with invalid keys."""

    name = "ingest"

    def __init__(self, warehouse: Warehouse, grain: str = DEFAULT_GRAIN) -> None:
        super().__init__(warehouse, grain)
        self.skipped = warehouse.table("skipped_deliveries", SKIPPED_DELIVERIES)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        _, invalid_deliveries = split_by_key_validity(batch_df)
        append_batch(self.skipped, invalid_deliveries, batch_id, key=["delivery_id"])
        self._store(batch_df)

    def result(self) -> DataFrame:
        return self.days.read()


class EnsembleMeans(_LatestDeliveries):
    """Update each cell's daily ensemble mean as new and revised member values arrive."""

    name = "ensemble_means"

    def __init__(self, warehouse: Warehouse, grain: str = DEFAULT_GRAIN) -> None:
        super().__init__(warehouse, grain)
        layout = ENSEMBLE_MEANS.partitioned_by_date("day", grain)
        self.means = KeyedTable(warehouse, self.name, layout, [*CELL, "day"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store(batch_df)
        affected_keys = stage(
            clean_deliveries(batch_df).select(*self.means.key).distinct()
        )
        observations = self.days.matching(affected_keys).dropna(subset=TEMPERATURE)
        means = observations.groupBy(*CELL, "day").agg(*member_statistics(TEMPERATURE))
        self.means.put(means, instead_of=affected_keys)

    def result(self) -> DataFrame:
        return self.means.read()


class EventTracker(_LatestDeliveries):
    """Track heat waves. Late data and revisions can extend, merge, split or retract events."""

    name = "tracked_events"

    def __init__(
        self,
        warehouse: Warehouse,
        threshold: Threshold,
        grain: str = DEFAULT_GRAIN,
        min_duration: int = MIN_DURATION,
    ) -> None:
        super().__init__(warehouse, grain)
        self.events = EventTable(warehouse, self.name, threshold, grain, min_duration)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store(batch_df)
        self.events.refresh(clean_deliveries(batch_df), self.days.matching)

    def result(self) -> DataFrame:
        return self.events.table.read().drop("is_new")
