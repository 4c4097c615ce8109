"""Defaults and helpers shared by the jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spellgrid.config import RunConfig
from spellgrid.functions.dates import Period
from spellgrid.operators.detection import Detection, detect
from spellgrid.operators.series import DailySeries
from spellgrid.operators.thresholds import Percentile
from spellgrid.runner import run
from spellgrid.sources.inputs import read_table
from spellgrid.sources.warehouse import Warehouse

DEFAULT_PROBABILITY = 0.98

BASE_PERIOD = Period(2006, 2015)
AFTER_BASE_PERIOD = Period(2016, 2100)
FIRST_FIFTY_YEARS = Period(2006, 2055)
MID_CENTURY = Period(2051, 2060)

# Annual maxima and event-day counts are unreliable for years with fewer daily values.
MIN_DAYS_PER_YEAR = 300

# Default number of years used to annualise metrics.
DECADE = 10
ANNUAL_METRICS = {
    "frequency": "Events per year",
    "total_dur": "Event days per year",
    "intensity": "Mean value over the event days",
}

# Default parameter sweep, as [start, stop, step] ranges with an exclusive stop.
SWEEP_MEMBERS = ((1, 35, 1), (101, 105, 1))
SWEEP_PROBABILITIES = (0.8, 0.91, 0.05)


def run_in_folder(
    config: RunConfig, spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    """Run a configuration on the tables in ``data_dir`` and return the stored result table."""
    table_reader = partial(read_table, spark, data_dir)
    return run(config, table_reader, warehouse or Warehouse.fresh(spark)).read()


def read_temperature_series(spark: SparkSession, data_dir: str) -> DailySeries:
    """Read daily maximum temperatures from the archive for all members and years."""
    return DailySeries.from_observations(read_table(spark, data_dir, "observations"))


def detect_heat_waves(
    spark: SparkSession, data_dir: str, probability: float
) -> Detection:
    """Detect heat waves in the archive using a per-series percentile threshold."""
    return detect(read_temperature_series(spark, data_dir), Percentile(probability))
