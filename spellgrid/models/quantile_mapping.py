"""Bias correction by empirical quantile mapping from model cells to sites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellgrid.functions.values import magnitude_bin
from spellgrid.keys import CELL, GRID_STEP
from spellgrid.operators.running import with_running_totals
from spellgrid.scratch import stage

_BLOCKS = 1024


def snap_to_grid(degrees: Column) -> Column:
    """Round a coordinate to the nearest grid point, rounding ties up."""
    return F.floor(degrees / GRID_STEP + 0.5) * GRID_STEP


def mapped_distribution(
    readings: DataFrame, site_keys: Sequence[str], model: DataFrame
) -> DataFrame:
    """Count the future model values ``mapped`` to each distinct ``value`` of each site.

    ``readings`` contains ``site_keys``, the cell keys and ``value``. ``model`` contains the cell
    keys, ``value`` and ``is_future``. With n readings and m training values, a model value with k
    training values at or below it maps to the reading of rank ``max(1, ceil(k * n / m))``.

    Mapping each future value for each site would need a cross join of sites and values within
    each cell. Because the mapping is monotonic, each reading is instead assigned an interval of k,
    and the cell's cumulative count of future values is looked up at both bounds.
    """
    readings = stage(
        readings.groupBy(*site_keys, *CELL, "value").agg(F.count("*").alias("readings"))
    )
    model_counts = stage(
        model.join(readings.select(*CELL).distinct(), list(CELL), "left_semi")
        .groupBy(*CELL, "value")
        .agg(
            F.count_if(~F.col("is_future")).alias("training"),
            F.count_if("is_future").alias("future"),
        )
    )
    value_bucket = magnitude_bin(F.col("value"), _BLOCKS)
    future_ranks = (
        with_running_totals(model_counts, CELL, value_bucket, ["value"], ["training"])
        .filter((F.col("future") > 0) & (F.col("training_total") > 0))
        .select(
            *CELL,
            F.col("training_total").alias("m"),
            (F.col("training_before") + F.col("training")).alias("k"),
            "future",
        )
    )
    training_counts = (
        model_counts.groupBy(*CELL)
        .agg(F.sum("training").alias("m"))
        .filter(F.col("m") > 0)
    )
    readings_before = F.col("readings_before")
    rank_bounds = F.array(
        _last_mapped_rank(readings_before + F.col("readings"), sign=1),
        _last_mapped_rank(readings_before, sign=-1),
    )
    lookups = (
        with_running_totals(readings, site_keys, value_bucket, ["value"], ["readings"])
        .join(training_counts, list(CELL))
        .select(*site_keys, *CELL, "value", "m", F.inline(rank_bounds))
    )

    combined = stage(future_ranks.unionByName(lookups, allowMissingColumns=True))
    rank_bucket = F.floor(F.col("k") / F.col("m") * _BLOCKS)
    # Future rows have a null sign, so they sort before lookup rows with the same k.
    cumulative_counts = with_running_totals(
        combined, CELL, rank_bucket, ["k", "sign"], ["future"]
    )
    return (
        cumulative_counts.filter(F.col("sign").isNotNull())
        .groupBy(*site_keys, *CELL, "value")
        .agg(F.sum(F.col("sign") * F.col("future_before")).alias("mapped"))
    )


def _last_mapped_rank(rank: Column, sign: int) -> Column:
    """Return the highest k that maps to a reading at or below ``rank``, using exact arithmetic."""
    product = rank.cast("decimal(19, 0)") * F.col("m")
    k = F.when(
        rank > 0, F.call_function("div", product, F.col("readings_total"))
    ).otherwise(-1)
    return F.struct(k.alias("k"), F.lit(sign).alias("sign"))
