"""The detector: series and a threshold in, events and their metrics out."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellgrid.keys import CELL, SERIES
from spellgrid.operators.runs import (
    MIN_DURATION,
    PER_DAY_COLUMNS,
    event_metrics,
    label_runs,
    number_event_days,
    pack_event_days,
    summarise_runs,
)
from spellgrid.operators.series import DailySeries
from spellgrid.operators.shards import SHARD
from spellgrid.operators.thresholds import Threshold
from spellgrid.scratch import stage


def detect(
    series: DailySeries,
    threshold: Threshold,
    min_duration: int = MIN_DURATION,
    below: bool = False,
) -> Detection:
    """Find events: maximal runs of ``min_duration`` or more days at or above the threshold.

    With ``below``, the days at or below it count instead, as for cold spells.
    """
    series = replace(series, copies=threshold.copies(below))
    return Detection.of(threshold.attach(series), min_duration, below)


@dataclass(frozen=True)
class Detection:
    """Views of one detection, from single days to one row per series.

    ``run_days`` holds the days that reach their threshold, labelled with their runs of any
    length. Unless it is staged, it and the views carry the column ``shard``; group by that too,
    and further steps per series need no shuffle.
    """

    series: DailySeries
    run_days: DataFrame
    min_duration: int
    below: bool = False
    is_staged: bool = False
    pieces: DataFrame | None = None

    @classmethod
    def of(
        cls, series: DailySeries, min_duration: int = MIN_DURATION, below: bool = False
    ) -> Detection:
        """Detect in series that already carry their ``quant``."""
        if min_duration < 1:
            raise ValueError("an event lasts at least one day")
        extreme, reaches = (
            ("array_min", "<= quant") if below else ("array_max", ">= quant")
        )
        weeks = series.with_weeks(
            series.weeks.filter(f"{extreme}(values) {reaches}")
        ).gathered()
        days = weeks.days().filter(f"value {reaches}")
        return cls(
            series, label_runs(days, weeks.grouping, weeks.step), min_duration, below
        )

    def staged(self) -> Detection:
        """Run the detection now, so that several views share one pass over the input."""
        if self.is_staged:
            return self
        return replace(self, run_days=stage(self.run_days.drop(SHARD)), is_staged=True)

    def packed(self) -> Detection:
        """Run the detection now, for :meth:`numbered_event_days` and :meth:`totals` only."""
        if self.pieces is not None:
            return self
        return replace(
            self, pieces=stage(pack_event_days(self.run_days, self.min_duration))
        )

    def thresholds(self) -> DataFrame:
        """The ``quant`` of each series that reaches it, as any series does its own percentile."""
        return (
            self.run_days.filter("day_no = 1")
            .select(*self._per_series_columns())
            .drop(SHARD)
        )

    def runs(self) -> DataFrame:
        """One row per run of any length; its ``peak`` is its most extreme value."""
        peak = "min(value)" if self.below else "max(value)"
        return summarise_runs(self.run_days, self._per_series_columns(), peak)

    def events(self) -> DataFrame:
        """One row per event."""
        return self.runs().filter(self._in_event)

    def event_days(self) -> DataFrame:
        """One row per event day, with its series' ``events``, ``event_days`` and ``intensity``."""
        series = f"OVER (PARTITION BY {', '.join(self._per_series_columns())})"
        return self.run_days.filter(self._in_event).selectExpr(
            "*",
            f"sum(is_start) {series} AS events",
            f"count(*) {series} AS event_days",
            f"avg(value) {series} AS intensity",
        )

    def numbered_event_days(
        self, restart_per_member: bool = False, levels_together: bool = False
    ) -> DataFrame:
        """:meth:`event_days` with ``group_id`` and ``row_num``; the detection runs at once.

        The numbers start afresh for each variable and threshold level, and if asked for each
        member. ``levels_together`` suits a table whose partitions hold several threshold levels.
        """
        scope = self.series.keys_without(*(CELL if restart_per_member else SERIES))
        levels = ("probability", "quant") if levels_together else ()
        stored_by = [key for key in scope if key not in levels]
        return number_event_days(
            self.packed().pieces, self.series.keys, scope, stored_by
        )

    def metrics(self, keep_eventless: bool = False) -> DataFrame:
        """Event metrics per series; ``keep_eventless`` keeps series with only short runs."""
        per_series = self.run_days.groupBy(*self._per_series_columns())
        metrics = per_series.agg(*event_metrics(self.min_duration))
        return metrics if keep_eventless else metrics.filter("events > 0")

    def totals(self) -> dict[str, int]:
        """Count all ``events`` and ``event_days``."""
        parts = self.metrics() if self.pieces is None else self.pieces
        sums = [
            f"coalesce(sum({name}), 0) AS {name}" for name in ("events", "event_days")
        ]
        return parts.selectExpr(*sums).first().asDict()

    def tally(
        self, by: Sequence[str | Column], weight: Column | None = None
    ) -> DataFrame:
        """Event metrics beside ``observed_days`` for any grouping, groups without events included.

        An event counts in the group of its first day. With a ``weight``, ``event_share`` is the
        event days' part of the observed days' weight.
        """
        all_days = self.series.days()
        event_days = self.run_days.filter(self._in_event)
        # Renaming on top keeps the two sides identical below, so they share one scan and shuffle.
        days = all_days.toDF(*all_days.columns).unionByName(
            event_days, allowMissingColumns=True
        )
        observed = F.col("duration").isNull()
        aggregates = event_metrics(self.min_duration)
        if weight is not None:
            in_events = F.sum(F.when(observed, 0.0).otherwise(weight))
            share = F.try_divide(in_events, F.sum(F.when(observed, weight)))
            # The two sums add up in different orders, which can leave the ratio just above 1.
            aggregates.append(F.least(share, F.lit(1.0)).alias("event_share"))
        return days.groupBy(*by).agg(
            F.count_if(observed).alias("observed_days"), *aggregates
        )

    @property
    def _in_event(self) -> str:
        return f"duration >= {self.min_duration}"

    def _per_series_columns(self) -> list[str]:
        return [name for name in self.run_days.columns if name not in PER_DAY_COLUMNS]
