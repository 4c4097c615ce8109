"""Calibrate thresholds so that events cover a target fraction of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spellgrid.operators.detection import detect
from spellgrid.operators.quantiles import order_statistics
from spellgrid.operators.runs import MIN_DURATION, event_metrics
from spellgrid.operators.series import DailySeries
from spellgrid.operators.thresholds import Given
from spellgrid.scratch import stage

_NO_EVENT_LEVEL = float("-inf")


def calibrate(
    series: DailySeries, one_day_in: int, min_duration: int = MIN_DURATION
) -> DataFrame:
    """Find each cell's highest threshold whose events cover at least ``1 / one_day_in`` of days.

    No search is needed: each day has a maximum threshold at which it is still an event day, so
    the result is an order statistic of those levels. Returns ``observed_days``, ``quant`` and the
    resulting ``events`` and ``event_days``. The last three are null if no threshold meets the
    target.
    """
    series = series.staged()
    cell_keys = series.keys_without("member_id")
    levels = stage(
        _event_levels(series.gathered(), min_duration).select(*cell_keys, "value")
    )
    order_stats = order_statistics(levels, cell_keys, [f"n - ceil(n / {one_day_in})"])
    quant = F.nullif(F.col("picks")[0], F.lit(_NO_EVENT_LEVEL))
    thresholds = stage(
        order_stats.select(
            *cell_keys, F.col("n").alias("observed_days"), quant.alias("quant")
        )
    )
    detection = detect(series, Given(thresholds, cell_keys), min_duration)
    metrics = detection.run_days.groupBy(*cell_keys).agg(*event_metrics(min_duration))
    return thresholds.join(
        metrics.select(*cell_keys, "events", "event_days"), cell_keys, "left"
    )


def _event_levels(series: DailySeries, min_duration: int) -> DataFrame:
    """Replace each value with the highest threshold at which its day is part of an event.

    This is the largest rolling minimum among the windows of ``min_duration`` consecutive days
    that contain the day.
    """
    window = Window.partitionBy(*series.grouping).orderBy("day")
    offsets = range(min_duration)
    is_consecutive = (
        F.datediff(F.lead("day", offsets[-1]).over(window), "day") == offsets[-1]
    )
    rolling_min = F.least(
        "value", *[F.lead("value", offset).over(window) for offset in offsets]
    )
    level = F.greatest(
        F.lit(_NO_EVENT_LEVEL),
        *[F.lag("lowest", offset).over(window) for offset in offsets],
    )
    return (
        series.days()
        .withColumn("lowest", F.when(is_consecutive, rolling_min))
        .withColumn("value", level)
    )
