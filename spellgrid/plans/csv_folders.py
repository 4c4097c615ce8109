"""Jobs that read a folder of wide-format CSV files instead of the data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellgrid.keys import CELL
from spellgrid.operators.ensemble import detect_heat_waves_in_means
from spellgrid.operators.runs import add_annual_rates
from spellgrid.plans.common import ANNUAL_METRICS, DECADE, DEFAULT_PROBABILITY
from spellgrid.scratch import keeps_only_result
from spellgrid.sources.csv_files import REJECTED_LINES, WideCsv
from spellgrid.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def scan_csv(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the CSV files as one typed row per line and model, and quarantine rejected lines."""
    return _load(spark, folder, warehouse).values()


@keeps_only_result
def csv_heat_wave_metrics(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    probability: float = DEFAULT_PROBABILITY,
    years: float = DECADE,
) -> DataFrame:
    """Compute annual heat-wave metrics per cell from CSV files, and quarantine rejected lines."""
    detection = detect_heat_waves_in_means(
        _load(spark, folder, warehouse).means(), probability
    )
    return add_annual_rates(detection.metrics(), years).select(
        *CELL, "quant", *ANNUAL_METRICS
    )


def _load(spark: SparkSession, folder: str, warehouse: Warehouse | None) -> WideCsv:
    wide_csv = WideCsv(spark, folder)
    rejected_table = (warehouse or Warehouse.fresh(spark)).table(
        "rejected_lines", REJECTED_LINES
    )
    rejected_table.replace(wide_csv.rejected())
    if rejected_count := rejected_table.read().agg(F.sum("occurrences")).first()[0]:
        log.warning(
            "%d lines were rejected; see %s", rejected_count, rejected_table.name
        )
    return wide_csv
