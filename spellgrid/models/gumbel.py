"""Maximum-likelihood Gumbel fits of block maxima."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Enough iterations to shrink the bracket below double precision.
_BISECTION_STEPS = 56


def fit_gumbel(maxima: DataFrame, keys: Sequence[str], min_maxima: int) -> DataFrame:
    """Fit ``location`` and ``scale`` to each group's ``value``s; ``maxima`` is the sample size.

    Groups with too few maxima or constant values are dropped. Each group's maxima are collected
    into a single array, with one element per member and year.
    """
    samples = (
        maxima.groupBy(*keys)
        .agg(
            F.count("*").alias("maxima"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            F.collect_list("value").alias("sample"),
        )
        .filter((F.col("maxima") >= min_maxima) & (F.col("lowest") < F.col("highest")))
        .withColumn("mean_excess", _mean_over_excesses(lambda excess: excess))
    )
    bracket = F.array(F.lit(0.0), F.col("mean_excess"))
    fitted_scale = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)),
        bracket,
        _bisection_step,
        _midpoint,
    )
    scale = F.col("scale")
    location = F.col("lowest") - scale * F.ln(
        _mean_over_excesses(lambda excess: F.exp(-excess / scale))
    )
    return samples.withColumn("scale", fitted_scale).select(
        *keys, "maxima", location.alias("location"), "scale"
    )


def return_level(years: float) -> Column:
    """Return the level that the fitted annual maximum exceeds once every ``years`` years on average."""
    return F.col("location") - F.col("scale") * math.log(-math.log(1 - 1 / years))


def _mean_over_excesses(func: Callable[[Column], Column]) -> Column:
    """Average ``func`` over the sample, subtracting the minimum first to avoid exponential overflow."""
    total = F.aggregate(
        "sample", F.lit(0.0), lambda acc, x: acc + func(x - F.col("lowest"))
    )
    return total / F.col("maxima")


def _midpoint(bracket: Column) -> Column:
    return (bracket[0] + bracket[1]) / 2


def _bisection_step(bracket: Column, _: Column) -> Column:
    """Bisect the likelihood equation: scale = mean - mean weighted by exp(-x / scale)."""
    scale = _midpoint(bracket)
    too_large = (
        _mean_over_excesses(
            lambda x: (scale - F.col("mean_excess") + x) * F.exp(-x / scale)
        )
        > 0
    )
    return F.when(too_large, F.array(bracket[0], scale)).otherwise(
        F.array(scale, bracket[1])
    )
