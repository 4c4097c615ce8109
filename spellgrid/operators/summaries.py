"""Compact yearly quantile summaries for estimating thresholds over any range of years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellgrid.keys import CELL

SUMMARY_POINTS = 200
_SKETCH_ACCURACY = 1000


def yearly_summaries(df: DataFrame) -> DataFrame:
    """Compute the count ``n`` and evenly spaced quantiles of ``value`` per cell and ``year``.

    Each element of ``points`` represents an equal fraction of the year's values.
    """
    midpoints = [(i + 0.5) / SUMMARY_POINTS for i in range(SUMMARY_POINTS)]
    return df.groupBy(*CELL, F.year("time").alias("year")).agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", midpoints, _SKETCH_ACCURACY).alias("points"),
    )


def period_quantiles(
    summaries: DataFrame, periods: Sequence[tuple[int, int]], probability: float
) -> DataFrame:
    """Estimate each cell's ``quant`` for inclusive ranges of years, with the exact count ``n``.

    The rank error is at most half the spacing between points plus the sketch error, or 0.35 % of
    ``n`` in total, regardless of how many years are merged.
    """
    period_labels = [
        F.when(F.col("year").between(start, end), f"{start}-{end}")
        for start, end in periods
    ]
    points = (
        summaries.withColumn("period", F.explode(F.array(*period_labels)))
        .filter(F.col("period").isNotNull())
        .select("period", *CELL, "n", F.posexplode("points").alias("point_no", "point"))
    )
    return points.groupBy("period", *CELL).agg(
        F.sum(F.when(F.col("point_no") == 0, F.col("n"))).alias("n"),
        F.percentile("point", probability, frequency=F.col("n")).alias("quant"),
    )
