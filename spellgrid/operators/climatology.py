"""Seasonal thresholds that vary by day of year."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spellgrid.functions.dates import DAYS_PER_YEAR, Step, noleap_day_of_year
from spellgrid.operators.quantiles import quantiles_from_sorted
from spellgrid.operators.series import DailySeries
from spellgrid.operators.shards import SHARD, shard_by

# The year is partitioned into buckets ("arcs") of this many days.
_ARC_DAYS = 31
_ARC_POSITIONS_TYPE = "ARRAY<ARRAY<STRUCT<arc: INT, place: INT>>>"


def with_calendar_day_threshold(
    series: DailySeries, probability: float, half_window: int
) -> DataFrame:
    """Add the ``quant`` threshold for each daily value's cell and day of year.

    The quantile pools all members and years, over the days within ``half_window`` days on either
    side, wrapping at the year boundary. To avoid replicating values for every window that contains
    them, each day-of-year bucket is shuffled once, with padding, and aggregated with a sliding
    window.
    """
    if series.step is not Step.NOLEAP_DAY or not 0 <= half_window <= _ARC_DAYS:
        raise ValueError(
            f"needs the 365-day calendar and a half window of at most {_ARC_DAYS} days"
        )
    cell_keys = series.keys_without("member_id")
    bucket_keys = [*cell_keys, "arc"]
    positions = F.from_json(
        F.lit(json.dumps(_build_arc_positions(half_window))), _ARC_POSITIONS_TYPE
    )
    bucketed = series.days().select(
        "*", F.inline(positions[noleap_day_of_year(F.col("day")) - 1])
    )
    daily_cols = ("member_id", "day", "value")
    by_day_of_year = (
        shard_by(bucketed, bucket_keys)
        .groupBy("place", SHARD, *bucket_keys)
        .agg(*[F.collect_list(name).alias(name) for name in daily_cols])
    )
    window = (
        Window.partitionBy(SHARD, *bucket_keys)
        .orderBy("place")
        .rangeBetween(-half_window, half_window)
    )
    sorted_values = F.sort_array(F.flatten(F.collect_list("value").over(window)))
    in_bucket = f"place >= arc AND place < least(arc + {_ARC_DAYS}, {DAYS_PER_YEAR})"
    thresholds = quantiles_from_sorted(
        by_day_of_year.withColumn("ranked", sorted_values).filter(in_bucket),
        [probability],
    )
    return thresholds.select(*cell_keys, "quant", F.inline(F.arrays_zip(*daily_cols)))


def _build_arc_positions(padding: int) -> list[list[dict[str, int]]]:
    """Map each day of year to the padded buckets that contain it and its position in each.

    Positions extend past the year boundaries so that windows can wrap around.
    """
    positions: list[list[dict[str, int]]] = [[] for _ in range(DAYS_PER_YEAR)]
    for bucket_start in range(0, DAYS_PER_YEAR, _ARC_DAYS):
        for position in range(
            bucket_start - padding,
            min(bucket_start + _ARC_DAYS, DAYS_PER_YEAR) + padding,
        ):
            positions[position % DAYS_PER_YEAR].append(
                {"arc": bucket_start, "place": position}
            )
    return positions
