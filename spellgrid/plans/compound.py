"""Jobs that detect compound heat and precipitation extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellgrid.keys import PRECIPITATION, SERIES, TEMPERATURE, VARIABLES
from spellgrid.operators.compound import (
    filter_concurrent_exceedances,
    join_sequential_events,
)
from spellgrid.operators.detection import Detection, detect
from spellgrid.operators.series import DailySeries
from spellgrid.operators.thresholds import Percentile
from spellgrid.plans.common import DEFAULT_PROBABILITY
from spellgrid.scratch import stage
from spellgrid.sources.inputs import read_table


def compound_heat_then_rain(
    spark: SparkSession,
    data_dir: str,
    probability: float = DEFAULT_PROBABILITY,
    within_days: int = 7,
) -> DataFrame:
    """Join heat waves to heavy-precipitation events starting during or up to ``within_days`` after."""
    series = DailySeries.from_observations(
        read_table(spark, data_dir, "observations"), VARIABLES
    )
    events = detect(series, Percentile(probability)).events()
    events = stage(events.select(*series.keys, "start_day", "end_day", "peak"))
    heat, rain = (
        events.filter(F.col("event_kind") == v) for v in (TEMPERATURE, PRECIPITATION)
    )
    return join_sequential_events(heat, rain, within_days).select(
        *SERIES,
        F.col("first.start_day").alias("heat_start"),
        F.col("second.start_day").alias("rain_start"),
        F.col("first.end_day").alias("heat_end"),
        F.col("second.end_day").alias("rain_end"),
        F.datediff("second.start_day", "first.end_day").alias("lag_days"),
        F.col("first.peak").alias("heat_peak"),
        F.col("second.peak").alias("rain_peak"),
    )


def compound_hot_dry(
    spark: SparkSession, data_dir: str, probability: float = 0.9
) -> DataFrame:
    """Compute per-series metrics for spells of hot days with no precipitation."""
    observations = read_table(spark, data_dir, "observations")
    temperature = Percentile(probability).attach(
        DailySeries.from_observations(observations)
    )
    precipitation = DailySeries.from_column(observations, F.col(PRECIPITATION))
    hot_dry = filter_concurrent_exceedances(
        temperature, precipitation, lambda amount: amount <= 0
    )
    return (
        Detection.of(hot_dry)
        .metrics()
        .select(
            *SERIES,
            "quant",
            F.col("events").alias("frequence"),
            F.col("event_days").alias("total_duration"),
            "longest_duration",
            "intensity",
        )
    )
