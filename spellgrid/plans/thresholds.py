"""Threshold jobs: exceedance flags on raw observations, approximate percentiles and calibration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellgrid.functions.values import parse_finite_number
from spellgrid.keys import CELL, SERIES, TEMPERATURE, VARIABLES
from spellgrid.operators.calibration import calibrate
from spellgrid.operators.detection import detect
from spellgrid.operators.observations import select_valid_values
from spellgrid.operators.quantiles import approximate_quantiles
from spellgrid.operators.summaries import period_quantiles, yearly_summaries
from spellgrid.operators.thresholds import (
    SKETCH_ACCURACY,
    ApproximatePercentile,
    flag_against_quantiles,
)
from spellgrid.plans.common import DEFAULT_PROBABILITY, read_temperature_series
from spellgrid.scratch import keeps_only_result, stage
from spellgrid.sizing import small_tasks
from spellgrid.sources.inputs import read_table
from spellgrid.sources.layout import Layout
from spellgrid.sources.results import CELL_COLUMNS
from spellgrid.sources.warehouse import Warehouse

YEARLY_SUMMARIES = Layout(
    "The distribution of each cell's temperatures in each year",
    {
        **CELL_COLUMNS,
        "year": ("INT", "Calendar year"),
        "n": ("BIGINT", "Number of values"),
        "points": ("ARRAY<DOUBLE>", "Evenly spaced quantiles, ascending"),
    },
)


def flag_exceedance(
    spark: SparkSession, data_dir: str, probability: float = DEFAULT_PROBABILITY
) -> DataFrame:
    """Flag each raw temperature against its per-series and pooled per-cell percentiles."""
    temperatures_df = (
        read_table(spark, data_dir, "observations")
        .dropna(subset=[*SERIES, "time"])
        .select(*SERIES, "time", parse_finite_number(F.col(TEMPERATURE)).alias("value"))
    )
    flagged_df = flag_against_quantiles(temperatures_df, probability)
    return flagged_df.withColumnRenamed("value", "climate_index").select(
        *SERIES,
        "time",
        "climate_index",
        "member_quant",
        "cell_quant",
        "member_hw",
        "cell_hw",
    )


def approx_pooled_thresholds(
    spark: SparkSession,
    data_dir: str,
    probabilities: Sequence[float] = (0.9, 0.95, 0.98, 0.99),
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Estimate per-cell upper percentiles over all raw values in one pass with bounded memory."""
    values_df = select_valid_values(
        read_table(spark, data_dir, "observations"), VARIABLES, CELL
    )
    quantiles_df = approximate_quantiles(
        values_df, ("event_kind", *CELL), probabilities, accuracy
    )
    percentile = F.col("probability").alias("percentile")
    return quantiles_df.select("event_kind", *CELL, percentile, "n", "quant")


def approx_extremes(
    spark: SparkSession,
    data_dir: str,
    probability: float = DEFAULT_PROBABILITY,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return heat-wave metrics for every series using an approximate percentile threshold."""
    threshold = ApproximatePercentile(probability, accuracy=accuracy)
    metrics_df = detect(read_temperature_series(spark, data_dir), threshold).metrics(
        keep_eventless=True
    )
    return metrics_df.select(
        *SERIES,
        "n",
        "quant",
        F.col("events").alias("frequence"),
        F.col("event_days").alias("total_duration"),
        "intensity",
    )


def approx_period_thresholds(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    periods: Sequence[tuple[int, int]] = (
        (2006, 2015),
        (2006, 2055),
        (2051, 2060),
        (2006, 2100),
    ),
    probability: float = DEFAULT_PROBABILITY,
) -> DataFrame:
    """Write yearly per-cell summaries and estimate each period's threshold from them alone."""
    observations = read_table(spark, data_dir, "observations")
    table = (warehouse or Warehouse.fresh(spark)).table(
        "yearly_summaries", YEARLY_SUMMARIES
    )
    table.replace(
        yearly_summaries(
            select_valid_values(observations, [TEMPERATURE], (*CELL, "time"))
        )
    )
    return period_quantiles(table.read(), periods, probability)


@keeps_only_result
def calibrate_threshold(
    spark: SparkSession, data_dir: str, one_day_in: int = 50
) -> DataFrame:
    """Find each cell's highest threshold with heat waves on at least one day in ``one_day_in``."""
    series = read_temperature_series(spark, data_dir)
    with small_tasks(series.weeks):
        return stage(calibrate(series, one_day_in).drop("event_kind"))
