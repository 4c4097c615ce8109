"""Validate, expand and run the configurations saved in the ``run_configs`` table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, partial
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from spellgrid.config import RunConfig, Sweep
from spellgrid.keys import VARIABLES
from spellgrid.operators.detection import Detection
from spellgrid.operators.grids import validate_configs, combinations
from spellgrid.runner import Run, TableReader, stage_shared_sources
from spellgrid.scratch import staging_scope
from spellgrid.sources.inputs import read_table
from spellgrid.sources.layout import Layout
from spellgrid.sources.warehouse import Table, Warehouse

REJECTED_CONFIGS = Layout(
    "Saved configurations that cannot run",
    {
        "config_id": ("BIGINT", "The configuration"),
        "reason": ("STRING", "The first fault found"),
    },
)

_REPORT_TYPE = (
    "config_id BIGINT, status STRING, reason STRING, mode STRING, output_table STRING, "
    "combinations BIGINT, events BIGINT, event_days BIGINT"
)


def parameter_grid(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Expand each configuration into its combinations of member, variable and threshold.

    Configurations with an invalid sweep are written to ``rejected_configs`` with the reason.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    validated = validate_configs(read_table(spark, data_dir, "run_configs"), VARIABLES)
    rejected = validated.filter("reason IS NOT NULL")
    warehouse.table("rejected_configs", REJECTED_CONFIGS).replace(rejected)
    return combinations(validated)


def config_batch_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    concurrency: int = 8,
) -> DataFrame:
    """Run each valid configuration, write its output table and report on all configurations.

    ``status`` is ``done``, ``rejected`` (with the ``reason``), ``empty`` (its ranges produce no
    combinations) or ``repeat`` (identical to an earlier configuration, so skipped to avoid
    duplicate rows). Configurations with the same source share one scan, and up to
    ``concurrency`` output tables are written in parallel.
    """
    batch = _ConfigBatch(
        cache(partial(read_table, spark, data_dir)), warehouse or Warehouse.fresh(spark)
    )
    saved_configs = read_table(spark, data_dir, "run_configs").orderBy("config_id")
    results = [
        batch.admit(config_id, text)
        for config_id, text in saved_configs.toLocalIterator()
    ]
    totals = batch.run(concurrency)
    report_rows = [result.report(totals) for result in results]
    return spark.createDataFrame(report_rows, _REPORT_TYPE).coalesce(1)


@dataclass(frozen=True)
class _ConfigResult:
    """The outcome of processing one saved configuration."""

    config_id: int
    status: str
    reason: str | None = None
    config: RunConfig | None = None

    def report(self, totals: dict[RunConfig, dict[str, int]]) -> dict[str, Any]:
        row = {
            "config_id": self.config_id,
            "status": self.status,
            "reason": self.reason,
        }
        if self.config is None:
            return row
        return row | {
            "mode": self.config.mode.value,
            "output_table": self.config.target,
            "combinations": self.config.sweep.combinations,
            **totals.get(self.config, {"events": 0, "event_days": 0}),
        }


class _ConfigBatch:
    """A batch of validated, deduplicated configurations to run."""

    def __init__(self, reader: TableReader, warehouse: Warehouse) -> None:
        self.read = reader
        self.warehouse = warehouse
        self.admitted: dict[RunConfig, int] = {}
        self.runs: list[Run] = []
        self.tables: dict[str, Table] = {}

    def admit(self, config_id: int, text: str | None) -> _ConfigResult:
        try:
            config = RunConfig.from_json(text)
            _check_variables(config.sweep)
            if not config.sweep.combinations:
                return _ConfigResult(config_id, "empty", config=config)
            if config in self.admitted:
                reason = f"same as configuration {self.admitted[config]}"
                return _ConfigResult(config_id, "repeat", reason, config)
            run = Run.prepare(config, self.read)
            self.tables[config.target.lower()] = self.warehouse.table(
                config.target, run.layout
            )
        except (ValueError, AnalysisException) as error:
            return _ConfigResult(config_id, "rejected", str(error).splitlines()[0])
        self.admitted[config] = config_id
        self.runs.append(run)
        return _ConfigResult(config_id, "done", config=config)

    def run(self, concurrency: int) -> dict[RunConfig, dict[str, int]]:
        """Run the batch and return the event and event-day counts per configuration."""
        spark = self.warehouse.spark
        with staging_scope(spark), ThreadPoolExecutor(concurrency) as pool:
            runs = stage_shared_sources(self.runs, self.read, self.warehouse)
            futures = [
                pool.submit(inheritable_thread_target(spark)(self._fill), target, runs)
                for target in self.tables
            ]
        return {
            config: totals
            for future in futures
            for config, totals in future.result().items()
        }

    def _fill(self, target: str, runs: list[Run]) -> dict[RunConfig, dict[str, int]]:
        """Write a table's runs serially, as concurrent appends would share its commit directory."""
        target_runs = [run for run in runs if run.config.target.lower() == target]
        with staging_scope(self.warehouse.spark):
            return {
                run.config: _sum_detection_totals(run.write_to(self.tables[target]))
                for run in target_runs
            }


def _sum_detection_totals(detections: list[Detection]) -> dict[str, int]:
    detection_totals = [detection.totals() for detection in detections]
    return {
        name: sum(totals[name] for totals in detection_totals)
        for name in detection_totals[0]
    }


def _check_variables(sweep: Sweep) -> None:
    if unknown := [name for name in sweep.variables if name not in VARIABLES]:
        raise ValueError(f"unknown variable {unknown[0]!r}")
