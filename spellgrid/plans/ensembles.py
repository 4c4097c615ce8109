"""Heat-wave, threshold and metric jobs for the ensemble mean and individual models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellgrid.keys import CELL, TEMPERATURE
from spellgrid.operators.detection import Detection, detect
from spellgrid.operators.ensemble import (
    daily_spread,
    detect_heat_waves_in_means,
    mean_series,
    pivot_members,
    model_series,
    quantile_per_model,
    row_means,
)
from spellgrid.operators.runs import add_annual_rates
from spellgrid.operators.series import DailySeries
from spellgrid.operators.thresholds import Percentile
from spellgrid.plans.common import (
    ANNUAL_METRICS,
    DECADE,
    DEFAULT_PROBABILITY,
    read_temperature_series,
)
from spellgrid.scratch import stage
from spellgrid.sources.csv_files import export_csv, read_csv
from spellgrid.sources.inputs import SCHEMAS, read_table
from spellgrid.sources.layout import Layout
from spellgrid.sources.results import CELL_COLUMNS, QUANT_COLUMN
from spellgrid.sources.warehouse import Warehouse, table_name

ENSEMBLE_MEMBERS = (*range(1, 36), *range(101, 106))

CELL_THRESHOLDS = Layout("Thresholds of the ensemble mean", CELL_COLUMNS | QUANT_COLUMN)


def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model mean and parsed timestamp of every wide row, sorted by cell and time."""
    return _read_ensemble_means(spark, data_dir).orderBy(
        *map(F.asc_nulls_last, (*CELL, "datetime"))
    )


def ensemble_heat_waves(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    probability: float = DEFAULT_PROBABILITY,
) -> DataFrame:
    """Return the heat-wave days of the ensemble mean, and store each cell's threshold."""
    warehouse = warehouse or Warehouse.fresh(spark)
    detection = detect_heat_waves_in_means(
        _read_ensemble_means(spark, data_dir), probability
    ).staged()
    warehouse.table("ensemble_thresholds", CELL_THRESHOLDS).replace(
        detection.thresholds()
    )
    return _heat_wave_days(detection)


def heat_waves_given_thresholds(
    spark: SparkSession, data_dir: str, thresholds_csv: str | None = None
) -> DataFrame:
    """Return the heat-wave days of the ensemble mean using caller-supplied thresholds.

    Thresholds are read from the ``cell_thresholds`` table, or from a CSV in the format written
    by :func:`save_thresholds`.
    """
    if thresholds_csv is None:
        thresholds = read_table(spark, data_dir, "cell_thresholds")
    else:
        thresholds = read_csv(spark, thresholds_csv, SCHEMAS["cell_thresholds"])
    return _heat_wave_days(
        detect_heat_waves_in_means(
            _read_ensemble_means(spark, data_dir), thresholds=thresholds
        )
    )


def annual_cell_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model_name: str = "ensemble_mean",
    probability: float = DEFAULT_PROBABILITY,
    years: float = DECADE,
) -> DataFrame:
    """Compute heat waves per year, heat-wave days per year and intensity for each cell.

    Each metric is also written to the ``annual_<metric>_<model>`` table, in a column named after
    the model, so it can be joined with the tables of other models.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    detection = detect_heat_waves_in_means(
        _read_ensemble_means(spark, data_dir), probability
    )
    metrics = stage(
        add_annual_rates(detection.metrics(), years).select(*CELL, *ANNUAL_METRICS)
    )
    for metric, description in ANNUAL_METRICS.items():
        layout = Layout(
            description, CELL_COLUMNS | {model_name: ("DOUBLE", description)}
        )
        table = warehouse.table(table_name(f"annual_{metric}", model_name), layout)
        table.replace(metrics.select(*CELL, F.col(metric).alias(model_name)))
    return metrics


def metrics_report(
    spark: SparkSession,
    data_dir: str,
    variable: str = TEMPERATURE,
    probability: float = DEFAULT_PROBABILITY,
    years: float = DECADE,
) -> DataFrame:
    """Return ensemble-mean heat-wave days with annual cell metrics, sorted by cell and time."""
    event_days = detect_heat_waves_in_means(
        _read_ensemble_means(spark, data_dir), probability
    ).event_days()
    report = add_annual_rates(event_days, years).select(
        *CELL,
        F.col("day").alias("datetime"),
        F.col("value").alias(variable),
        "quant",
        "frequency",
        "total_dur",
        F.col("duration").alias("single_dur"),
        "intensity",
    )
    # Stage first: a global sort samples its input, which would otherwise recompute the detection.
    return stage(report).orderBy(*CELL, "datetime")


def per_model_metrics(
    spark: SparkSession,
    data_dir: str,
    probability: float = DEFAULT_PROBABILITY,
    years: float = DECADE,
) -> DataFrame:
    """Compute annual metrics per model and cell, using each model's own percentile threshold."""
    series = model_series(read_table(spark, data_dir, "ensemble_wide"))
    metrics = detect(series, Percentile(probability)).metrics()
    return add_annual_rates(metrics, years).select(
        "model", *CELL, "quant", *ANNUAL_METRICS
    )


def save_thresholds(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    probability: float = DEFAULT_PROBABILITY,
    output: str | None = None,
) -> DataFrame:
    """Export per-cell percentile thresholds of the ensemble mean to CSV for use in later runs."""
    output = (warehouse or Warehouse.fresh(spark)).new_output(
        output, "cell_thresholds.csv"
    )
    thresholds = Percentile(probability).table(
        mean_series(_read_ensemble_means(spark, data_dir)).staged()
    )
    return export_csv(thresholds.select(*CELL, "quant"), output)


def model_quantiles(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    probability: float = DEFAULT_PROBABILITY,
    output: str | None = None,
) -> DataFrame:
    """Export the percentile for each model and cell to CSV."""
    output = (warehouse or Warehouse.fresh(spark)).new_output(
        output, "model_quantiles.csv"
    )
    quantiles = quantile_per_model(
        read_table(spark, data_dir, "ensemble_wide"), probability
    )
    return export_csv(quantiles, output)


def ensemble_mean_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean and range per cell across equally weighted archive members."""
    return daily_spread(read_temperature_series(spark, data_dir)).drop("event_kind")


def long_to_wide_export(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    members: Sequence[int] = ENSEMBLE_MEMBERS,
    output: str | None = None,
) -> DataFrame:
    """Pivot archive temperatures to the wide format the ensemble jobs read, and export to CSV."""
    output = (warehouse or Warehouse.fresh(spark)).new_output(
        output, "ensemble_wide.csv"
    )
    observations = read_table(spark, data_dir, "observations")
    series = DailySeries.from_observations(observations, members=members)
    return export_csv(pivot_members(series, members), output)


def _read_ensemble_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_means(read_table(spark, data_dir, "ensemble_wide"))


def _heat_wave_days(detection: Detection) -> DataFrame:
    return detection.numbered_event_days().select(
        *CELL,
        F.col("day").alias("datetime"),
        F.col("value").alias("mean"),
        "quant",
        "group_id",
        "duration",
    )
