"""Extreme-event detection jobs that produce one row per event day."""

from __future__ import annotations

from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellgrid import files
from spellgrid.config import Mode, RunConfig, Sweep
from spellgrid.functions.dates import Period
from spellgrid.keys import PRECIPITATION, TEMPERATURE
from spellgrid.operators.detection import detect
from spellgrid.operators.observations import Binding
from spellgrid.operators.series import DailySeries
from spellgrid.operators.thresholds import Percentile
from spellgrid.plans.common import FIRST_FIFTY_YEARS, DEFAULT_PROBABILITY, run_in_folder
from spellgrid.sources.inputs import read_table
from spellgrid.sources.results import EVENT_DAY_COLUMNS, with_result_columns
from spellgrid.sources.warehouse import Warehouse

SEASONS = {
    "jja": Period(first_month=6, last_month=8),
    "djf": Period(first_month=12, last_month=2),
}
SITE_BINDING = Binding(lat="latitude", lon="longitude", time="timelist", member=None)


def extremes_single_member(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    member: int = 105,
    probability: float = 0.99,
) -> DataFrame:
    """Write one ensemble member's heat-wave days for all years to that member's partition."""
    config = RunConfig(
        Sweep.of(TEMPERATURE, probability, members=member), "member_extremes"
    )
    return run_in_folder(config, spark, data_dir, warehouse)


def extremes_all_members(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    variable: str = TEMPERATURE,
    probability: float = DEFAULT_PROBABILITY,
    level: float | None = None,
    period: Period = FIRST_FIFTY_YEARS,
) -> DataFrame:
    """Write event days for all members, using a per-series percentile threshold.

    An absolute ``level`` overrides the probability.
    """
    sweep = Sweep.of(variable, probability, level)
    config = RunConfig(sweep, "extremes", mode=Mode.ALL_MEMBERS, period=period)
    return run_in_folder(config, spark, data_dir, warehouse)


def extremes_absolute_threshold(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    level: float = 308.15,
) -> DataFrame:
    """Write spells at or above ``level`` kelvin (default: 35 Celsius) with a null percentile."""
    return extremes_all_members(spark, data_dir, warehouse, level=level)


def extremes_heavy_precipitation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write multi-day heavy precipitation events, using each series' wet-day percentile."""
    return extremes_all_members(spark, data_dir, warehouse, variable=PRECIPITATION)


def cold_spells(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    probability: float = 0.02,
) -> DataFrame:
    """Write all members' spells at or below a low percentile to the ``cold_spells`` table."""
    sweep = Sweep.of(TEMPERATURE, probability)
    config = RunConfig(sweep, "cold_spells", mode=Mode.ALL_MEMBERS, below=True)
    return run_in_folder(config, spark, data_dir, warehouse)


def extremes_pooled_from_config(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    config_path: str | None = None,
) -> DataFrame:
    """Run detection from a JSON config file; the default pools all members for both variables."""
    if config_path is None:
        text = (
            resources.files(__package__)
            .joinpath("standard_run.json")
            .read_text("utf-8")
        )
    else:
        text = files.read_bytes(spark, config_path).decode("utf-8-sig")
    return run_in_folder(RunConfig.from_json(text), spark, data_dir, warehouse)


def extremes_custom_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = "site_readings",
    variable: str = "temp_c",
    binding: Binding = SITE_BINDING,
    level: float = 35.0,
) -> DataFrame:
    """Write spells at or above ``level`` from a table with custom column names and no members."""
    sweep = Sweep.of(variable, levels=level)
    config = RunConfig(sweep, f"{table}_extremes", source=table, binding=binding)
    return run_in_folder(config, spark, data_dir, warehouse).drop("percentile")


def extremes_by_season(
    spark: SparkSession,
    data_dir: str,
    seasons: Mapping[str, Period] = SEASONS,
    probability: float = DEFAULT_PROBABILITY,
) -> DataFrame:
    """Detect warm spells for all seasons in one scan, using per-season percentile thresholds."""
    series = DailySeries.from_periods(
        read_table(spark, data_dir, "observations"), seasons
    )
    event_days = detect(series, Percentile(probability)).numbered_event_days()
    return with_result_columns(event_days).select(
        F.col("period").alias("season"), "member_id", *EVENT_DAY_COLUMNS
    )
