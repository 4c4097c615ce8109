"""Operators for ensembles in wide format (column per model) and long format (row per member)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spellgrid.functions.dates import Step
from spellgrid.functions.sql import quoted_col, sql_columns
from spellgrid.functions.values import row_mean
from spellgrid.keys import CELL, WIDE_KEYS
from spellgrid.operators.detection import Detection, detect
from spellgrid.operators.observations import (
    require_columns,
    unpivot_values,
    time_column,
)
from spellgrid.operators.quantiles import exact_quantiles
from spellgrid.operators.runs import MIN_DURATION
from spellgrid.operators.series import DailySeries
from spellgrid.operators.shards import SHARD, shard_by
from spellgrid.operators.thresholds import Given, Percentile


def model_columns(wide_df: DataFrame) -> dict[str, Column]:
    """Return every column except ``lat``, ``lon`` and ``time``, cast to double."""
    require_columns(wide_df, WIDE_KEYS)
    model_names = [name for name in wide_df.columns if name.lower() not in WIDE_KEYS]
    if not model_names:
        raise ValueError("the table has no model column")
    return {name: quoted_col(name).try_cast("double") for name in model_names}


def row_means(wide_df: DataFrame) -> DataFrame:
    """Return ``lat``, ``lon``, ``datetime`` and the row-wise ``mean`` of the available models."""
    mean = row_mean(list(model_columns(wide_df).values()))
    return wide_df.select(
        *CELL, _timestamp(wide_df).alias("datetime"), mean.alias("mean")
    )


def mean_series(means: DataFrame) -> DailySeries:
    """Build a series per cell from :func:`row_means`, using an exact 24-hour step."""
    values_df = means.selectExpr(*CELL, "datetime AS time", "mean AS value")
    return DailySeries.from_values(values_df.dropna(), CELL, Step.EXACT_24_HOURS)


def detect_heat_waves_in_means(
    means: DataFrame,
    probability: float | None = None,
    thresholds: DataFrame | None = None,
    min_duration: int = MIN_DURATION,
) -> Detection:
    """Detect events in :func:`row_means`; consecutive values must be exactly 24 hours apart.

    Pass either a ``probability`` or a table of ``thresholds`` with ``lat``, ``lon``, ``quant``.
    """
    if (probability is None) == (thresholds is None):
        raise ValueError("give exactly one threshold source: a probability or a table")
    threshold = Percentile(probability) if thresholds is None else Given(thresholds)
    return detect(mean_series(means), threshold, min_duration)


def model_series(wide_df: DataFrame) -> DailySeries:
    """Build a series per ``model`` and cell, using an exact 24-hour step."""
    timestamped_df = wide_df.withColumn("time", _timestamp(wide_df))
    long_df = unpivot_values(timestamped_df, WIDE_KEYS, "model", model_columns(wide_df))
    return DailySeries.from_values(long_df, ("model", *CELL), Step.EXACT_24_HOURS)


def quantile_per_model(wide_df: DataFrame, probability: float) -> DataFrame:
    """Return one row per cell with each model's quantile over all its rows, ignoring ``time``."""
    model_cols = model_columns(wide_df)
    long_df = unpivot_values(wide_df, CELL, "model", model_cols)
    quantiles = exact_quantiles(long_df, ("model", *CELL), [probability])
    cells = wide_df.select(*CELL).dropna()
    return (
        quantiles.unionByName(cells, allowMissingColumns=True)
        .groupBy(*CELL)
        .agg(
            *[
                F.max(F.when(F.col("model") == m, F.col("quant"))).alias(m)
                for m in model_cols
            ]
        )
    )


def member_statistics(value_col: str) -> list[Column]:
    """Return count, mean, min and max aggregates for rows with one value per member."""
    return [
        F.count(value_col).alias("members"),
        F.avg(value_col).alias("mean_value"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
    ]


def daily_spread(series: DailySeries) -> DataFrame:
    """Compute the count, mean, min and max of the member values per cell and day."""
    return _group_by_cell_and_day(series).agg(*member_statistics("value")).drop(SHARD)


def pivot_members(series: DailySeries, member_ids: Sequence[int]) -> DataFrame:
    """Pivot to wide format, with ``time`` as a string and one ``m<id>`` column per member."""
    member_exprs = {
        f"m{m}": f"max(value) FILTER (WHERE member_id = {m})" for m in member_ids
    }
    wide_df = _group_by_cell_and_day(series).agg(*sql_columns(**member_exprs))
    return wide_df.selectExpr(*CELL, "string(day) AS time", *member_exprs)


def _timestamp(wide_df: DataFrame) -> Column:
    return time_column(wide_df, "time").cast("timestamp_ntz")


def _group_by_cell_and_day(series: DailySeries) -> GroupedData:
    """Group by cell and day, shuffling whole weeks instead of single days."""
    cell_keys = series.keys_without("member_id")
    weeks = shard_by(series.weeks, [*cell_keys, "week"])
    return series.with_weeks(weeks).days().groupBy(SHARD, *cell_keys, "day")
