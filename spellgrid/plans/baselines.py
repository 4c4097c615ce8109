"""Jobs that maintain base-period thresholds and apply them to other periods."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellgrid.config import Mode, RunConfig, Sweep
from spellgrid.functions.dates import Period
from spellgrid.keys import SERIES, TEMPERATURE, VARIABLES
from spellgrid.operators.baselines import (
    audit_baseline_coverage,
    compute_baseline,
    merge_baseline,
)
from spellgrid.operators.series import DailySeries
from spellgrid.plans.common import (
    AFTER_BASE_PERIOD,
    BASE_PERIOD,
    FIRST_FIFTY_YEARS,
    DEFAULT_PROBABILITY,
    run_in_folder,
)
from spellgrid.runner import run
from spellgrid.scratch import stage, staging_scope
from spellgrid.sources.inputs import read_table
from spellgrid.sources.layout import Layout
from spellgrid.sources.results import KIND_COLUMN, QUANT_COLUMN, SERIES_COLUMNS
from spellgrid.sources.warehouse import Warehouse

BASELINE = Layout(
    "Thresholds of each series over a base period",
    {
        **SERIES_COLUMNS,
        **KIND_COLUMN,
        "percentile": ("DOUBLE", "Probability of the threshold, as a fraction"),
        **QUANT_COLUMN,
    },
    order_by=("event_kind", "percentile", *SERIES),
)
MERGED_BASELINE = replace(
    BASELINE,
    columns={
        **BASELINE.columns,
        "origin": ("STRING", "Kept, updated or inserted by the merge"),
    },
)


def build_baseline(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    probabilities: Sequence[float] = (0.8, 0.85, 0.9, 0.95, 0.98, 0.99),
    variables: Sequence[str] = VARIABLES,
    base_period: Period = BASE_PERIOD,
) -> DataFrame:
    """Write the base-period thresholds of each series to the ``baseline_thresholds`` table."""
    table = (warehouse or Warehouse.fresh(spark)).table("baseline_thresholds", BASELINE)
    with staging_scope(spark):
        table.replace(
            stage(
                _compute_thresholds(
                    spark, data_dir, probabilities, variables, base_period
                )
            )
        )
    return table.read()


def extremes_vs_baseline(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    probability: float = DEFAULT_PROBABILITY,
    period: Period = FIRST_FIFTY_YEARS,
) -> DataFrame:
    """Write heat-wave days detected with the input baseline, labelled by analysis period."""
    return run_in_folder(
        _baseline_run_config(probability, period), spark, data_dir, warehouse
    )


def baseline_build_and_apply(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    probability: float = DEFAULT_PROBABILITY,
    base_period: Period = BASE_PERIOD,
    period: Period = AFTER_BASE_PERIOD,
) -> DataFrame:
    """Write base-period thresholds, then use them to detect and write later heat-wave days."""
    warehouse = warehouse or Warehouse.fresh(spark)
    config = _baseline_run_config(probability, period)
    baseline = build_baseline(
        spark, data_dir, warehouse, [probability], [TEMPERATURE], base_period
    )
    tables = {
        config.source: read_table(spark, data_dir, config.source),
        config.baseline: baseline,
    }
    return run(config, tables.__getitem__, warehouse).read()


def baseline_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    probability: float = DEFAULT_PROBABILITY,
    base_period: Period = BASE_PERIOD,
) -> DataFrame:
    """Upsert recomputed temperature thresholds into a stored copy of the input baseline.

    The first run creates the copy. The merge also drops invalid rows and deduplicates by key.
    """
    table = (warehouse or Warehouse.fresh(spark)).table(
        "merged_baseline", MERGED_BASELINE
    )
    initial = read_table(spark, data_dir, "baseline_thresholds").withColumn(
        "origin", F.lit("kept")
    )
    table.load_once(lambda: initial)
    updates = _compute_thresholds(
        spark, data_dir, [probability], [TEMPERATURE], base_period
    )
    table.rewrite(merge_baseline(table.read(), updates))
    return table.read()


def baseline_coverage_audit(
    spark: SparkSession,
    data_dir: str,
    variable: str = TEMPERATURE,
    probability: float = DEFAULT_PROBABILITY,
) -> DataFrame:
    """Flag series that a baseline run would drop, and conflicting or unmatched thresholds."""
    observations = read_table(spark, data_dir, "observations")
    baseline = read_table(spark, data_dir, "baseline_thresholds")
    return audit_baseline_coverage(observations, baseline, variable, probability)


def _compute_thresholds(
    spark: SparkSession,
    data_dir: str,
    probabilities: Sequence[float],
    variables: Sequence[str],
    period: Period,
) -> DataFrame:
    observations = read_table(spark, data_dir, "observations")
    series = DailySeries.from_observations(observations, variables, period=period)
    return compute_baseline(series, probabilities)


def _baseline_run_config(probability: float, period: Period) -> RunConfig:
    sweep = Sweep.of(TEMPERATURE, probability)
    return RunConfig(sweep, "baseline_extremes", mode=Mode.BASELINE, period=period)
