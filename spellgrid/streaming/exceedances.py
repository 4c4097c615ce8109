"""Jobs that compare every delivery with the baseline. Revisions never retract earlier results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from spellgrid.keys import CELL, SERIES, TEMPERATURE, VARIABLES
from spellgrid.operators.observations import select_valid_values
from spellgrid.operators.thresholds import Baseline
from spellgrid.scratch import stage
from spellgrid.sources.layout import BATCH, Layout
from spellgrid.sources.results import (
    CELL_COLUMNS,
    KIND_COLUMN,
    OBSERVATION_COLUMNS,
    QUANT_COLUMN,
    SERIES_COLUMNS,
)
from spellgrid.sources.upsert import KeyedTable, append_batch
from spellgrid.sources.warehouse import Warehouse
from spellgrid.streaming.job import DEFAULT_GRAIN, StreamJob

ALERTS = Layout(
    "Delivered values that reached their baseline threshold",
    {
        "delivery_id": ("BIGINT", "The delivery"),
        **KIND_COLUMN,
        **SERIES_COLUMNS,
        "time": OBSERVATION_COLUMNS["time"],
        "climate_index": ("DOUBLE", "The delivered value"),
        **QUANT_COLUMN,
    },
    order_by=("delivery_id",),
)

_MONTH = {"month_start": ("DATE", "First day of the month")}
_PEAK = {"peak": ("DOUBLE", "Highest temperature delivered")}
SERIES_MONTHS = Layout(
    "The days that each series delivered in a month",
    {
        **SERIES_COLUMNS,
        **_MONTH,
        "delivered": ("BIGINT", "Bit n is set if day n was delivered"),
        "hot": ("BIGINT", "Bit n is set if a delivery for day n reached the threshold"),
        **_PEAK,
    },
    order_by=SERIES,
)
CELL_MONTHS = Layout(
    "Running monthly counts of each cell",
    {
        **CELL_COLUMNS,
        **_MONTH,
        "member_days": (
            "BIGINT",
            "Distinct pairs of member and day that were delivered",
        ),
        "hot_days": ("BIGINT", "Those that reached the threshold"),
        **_PEAK,
    },
    order_by=CELL,
)


class ExceedanceAlerts(StreamJob):
    """Emit one alert for each delivered value at or above its baseline threshold."""

    name = "alerts"

    def __init__(
        self, warehouse: Warehouse, threshold: Baseline, grain: str = DEFAULT_GRAIN
    ) -> None:
        super().__init__(warehouse)
        self.threshold = threshold
        layout = ALERTS.partitioned_by_date("date(time)", grain).partitioned_by_batch()
        self.alerts = warehouse.table(self.name, layout)

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        joined = _join_thresholds(
            super().source(reader, input_dir), VARIABLES, self.threshold
        )
        return joined.filter("value >= quant").withColumnRenamed(
            "value", "climate_index"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            self.alerts, stage(batch_df), batch_id, key=["delivery_id", "event_kind"]
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop(BATCH)


class MonthlyExceedance(StreamJob):
    """Maintain running monthly counts of delivered days and hot days per cell.

    Days are stored as bitmasks per series and month, so duplicates do not affect the counts.
    """

    name = "monthly_exceedance"

    def __init__(
        self, warehouse: Warehouse, threshold: Baseline, grain: str = DEFAULT_GRAIN
    ) -> None:
        super().__init__(warehouse)
        self.threshold = threshold

        def open_monthly_table(name: str, layout: Layout) -> KeyedTable:
            partitioned = layout.partitioned_by_date("month_start", grain)
            return KeyedTable(
                warehouse, name, partitioned, [*layout.order_by, "month_start"]
            )

        self.series_months = open_monthly_table(f"{self.name}_series", SERIES_MONTHS)
        self.counts = open_monthly_table(self.name, CELL_MONTHS)

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        day_bit = F.expr("shiftleft(1L, dayofmonth(time))")
        return _join_thresholds(
            super().source(reader, input_dir), [TEMPERATURE], self.threshold
        ).select(
            *SERIES,
            F.trunc(F.to_date("time"), "month").alias("month_start"),
            day_bit.alias("delivered"),
            F.when(F.col("value") >= F.col("quant"), day_bit).otherwise(0).alias("hot"),
            F.col("value").alias("peak"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        monthly_updates = stage(_merge_series_months(batch_df))
        self.series_months.upsert(monthly_updates, _merge_series_months)
        affected_months = self.series_months.matching(
            monthly_updates.select(*self.counts.key)
        )
        by_cell_month = affected_months.groupBy(*self.counts.key)
        self.counts.put(
            by_cell_month.agg(
                F.sum(F.bit_count("delivered")).alias("member_days"),
                F.sum(F.bit_count("hot")).alias("hot_days"),
                F.max("peak").alias("peak"),
            )
        )

    def result(self) -> DataFrame:
        return self.counts.read()


def _join_thresholds(
    feed: DataFrame, variables: Sequence[str], threshold: Baseline
) -> DataFrame:
    return threshold.join(
        select_valid_values(feed, variables, ("delivery_id", *SERIES, "time"))
    )


def _merge_series_months(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SERIES, "month_start").agg(
        F.bit_or("delivered").alias("delivered"),
        F.bit_or("hot").alias("hot"),
        F.max("peak").alias("peak"),
    )
