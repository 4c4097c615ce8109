"""Parameter sweeps over members, thresholds and variables, each run as a single Spark plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellgrid.config import Mode, RunConfig, Sweep
from spellgrid.functions.dates import Period
from spellgrid.functions.ranges import RangeSpec
from spellgrid.keys import CELL, SERIES, TEMPERATURE, VARIABLES
from spellgrid.plans.common import (
    AFTER_BASE_PERIOD,
    FIRST_FIFTY_YEARS,
    SWEEP_MEMBERS,
    SWEEP_PROBABILITIES,
    run_in_folder,
)
from spellgrid.resume import ResumableSweep
from spellgrid.scratch import stage
from spellgrid.sizing import small_tasks
from spellgrid.sources.inputs import read_table
from spellgrid.sources.warehouse import Warehouse

RESUMABLE_TARGET = "resumable_sweep"

_SERIES_METRICS = ("frequence", "total_duration", "mean_climate_index")


def parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    members: RangeSpec = SWEEP_MEMBERS,
    probabilities: RangeSpec = SWEEP_PROBABILITIES,
    variables: Sequence[str] = VARIABLES,
    period: Period = FIRST_FIFTY_YEARS,
) -> DataFrame:
    """Write event days partitioned by member, percentile and variable."""
    sweep = Sweep.of(variables, probabilities, members=members)
    config = RunConfig(sweep, "sweep_extremes", period=period)
    return run_in_folder(config, spark, data_dir, warehouse)


def absolute_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    levels: RangeSpec = (303.15, 313.16, 5),
) -> DataFrame:
    """Write events for a range of absolute temperature thresholds and return per-series metrics."""
    sweep = Sweep.of(TEMPERATURE, levels=levels)
    config = RunConfig(sweep, "level_sweep_extremes", mode=Mode.ALL_MEMBERS)
    result_df = run_in_folder(config, spark, data_dir, warehouse)
    return result_df.select("quant", *SERIES, *_SERIES_METRICS).distinct()


def baseline_sweep(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    probabilities: RangeSpec = SWEEP_PROBABILITIES,
    period: Period = AFTER_BASE_PERIOD,
) -> DataFrame:
    """Write post-baseline events for each baseline percentile and return per-series metrics."""
    sweep = Sweep.of(VARIABLES, probabilities)
    config = RunConfig(
        sweep, "baseline_sweep_extremes", mode=Mode.BASELINE, period=period
    )
    result_df = run_in_folder(config, spark, data_dir, warehouse)
    return result_df.select(
        "event_kind",
        "percentile",
        *SERIES,
        "quant",
        *_SERIES_METRICS,
        "percentile_period",
    ).distinct()


def sweep_per_variable_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    source: str = "observations_{variable}",
    probabilities: RangeSpec = (0.9, 1, 0.01),
) -> DataFrame:
    """Sweep all members using one source table per variable, and summarise the output."""
    sweep = Sweep.of(VARIABLES, probabilities)
    config = RunConfig(
        sweep, "variable_sweep_extremes", source=source, mode=Mode.EACH_MEMBER
    )
    return _summarise_combinations(run_in_folder(config, spark, data_dir, warehouse))


def sweep_resume(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    probabilities: Sequence[float] = (0.9, 0.95, 0.98),
    members_per_step: int | None = None,
) -> DataFrame:
    """Start or resume a temperature sweep over all members, and summarise the result table."""
    observations = read_table(spark, data_dir, "observations")
    resumable_sweep = ResumableSweep(
        observations,
        Sweep((TEMPERATURE,), tuple(probabilities)),
        warehouse or Warehouse.fresh(spark),
        RESUMABLE_TARGET,
    )
    resumable_sweep.run(members_per_step)
    return _summarise_combinations(resumable_sweep.table.read()).select(
        "percentile",
        "member_id",
        F.col("event_days").alias("stored_rows"),
        "events",
        "cells",
        "mean_climate_index",
    )


def _summarise_combinations(result_df: DataFrame) -> DataFrame:
    """Count the cells, events and days in each partition of a result table.

    Each task holds aggregation state for every event it reads, so the summary is materialised
    eagerly using small tasks.
    """
    partition_cols = ("event_kind", "percentile", "member_id")
    events_df = result_df.groupBy(*partition_cols, *CELL, "group_id").agg(
        F.count("*").alias("days"), F.sum("climate_index").alias("total")
    )
    summary_df = events_df.groupBy(*partition_cols).agg(
        F.count_distinct(*CELL).alias("cells"),
        F.count("*").alias("events"),
        F.sum("days").alias("event_days"),
        (F.sum("total") / F.sum("days")).alias("mean_climate_index"),
    )
    with small_tasks(result_df):
        return stage(summary_df)
