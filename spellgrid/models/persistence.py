"""Predict on a run's first day whether it will last long enough to be an event."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellgrid.functions.dates import DAYS_PER_YEAR
from spellgrid.operators.runs import MIN_DURATION
from spellgrid.operators.series import DailySeries

# Distances from the threshold are clipped at this many kelvin, so that a single outlier cannot
# dominate the fit.
_MAX_MARGIN = 15.0
_TRAILING_WINDOWS = (3, 10, 30)


def build_run_features(
    series: DailySeries, min_duration: int = MIN_DURATION
) -> DataFrame:
    """Return one row per run: ``start_day``, ``first_value``, ``became_event`` and ``signals``.

    The features in ``signals`` use no data after the first day: its margin over the threshold,
    trailing mean margins, trailing hot-day fractions, and the local season.
    """
    series = series.gathered()
    day_window = Window.partitionBy(*series.grouping).orderBy("day")
    history_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    is_hot = F.col("value") >= F.col("quant")

    def is_hot_at(offset: int) -> Column:
        is_contiguous = (
            F.datediff(F.lead("day", offset).over(day_window), "day") == offset
        )
        return (is_contiguous & F.lead(is_hot, offset).over(day_window)).eqNullSafe(
            True
        )

    def trailing_mean(cumsum_col: str, n_days: int) -> Column:
        window_sum = F.col(cumsum_col) - F.coalesce(
            F.lag(cumsum_col, n_days).over(day_window), F.lit(0)
        )
        return F.coalesce(
            F.try_divide(window_sum, F.least("earlier_days", F.lit(n_days))), F.lit(0.0)
        )

    margin = F.col("value") - F.col("quant")
    margin = F.greatest(F.least(margin, F.lit(_MAX_MARGIN)), F.lit(-_MAX_MARGIN))
    days = series.days().withColumns(
        {
            "is_start": is_hot & ~is_hot_at(-1),
            "became_event": F.array_min(
                F.array(is_hot, *map(is_hot_at, range(1, min_duration)))
            ),
            "earlier_days": F.count("*").over(history_window),
            "earlier_margins": F.sum(margin).over(history_window),
            "earlier_hot_days": F.sum(is_hot.cast("int")).over(history_window),
        }
    )
    season_angle = F.dayofyear("day") * (2 * math.pi / DAYS_PER_YEAR)
    hemisphere = F.when(F.col("lat") < 0, -1).otherwise(1)
    features = F.array(
        margin,
        F.sqrt(margin),
        *[
            trailing_mean("earlier_margins", n_days)
            for n_days in (1, *_TRAILING_WINDOWS)
        ],
        *[trailing_mean("earlier_hot_days", n_days) for n_days in _TRAILING_WINDOWS],
        hemisphere * F.sin(season_angle),
        hemisphere * F.cos(season_angle),
    )
    return (
        days.withColumn("signals", features)
        .filter("is_start")
        .withColumnsRenamed({"day": "start_day", "value": "first_value"})
        .select(
            *series.keys, "start_day", "first_value", "quant", "became_event", "signals"
        )
    )


def train(runs: DataFrame) -> LogisticRegressionModel:
    """Fit a lightly regularised logistic regression to one or more runs."""
    examples = _with_features(runs).withColumn(
        "label", F.col("became_event").cast("double")
    )
    return LogisticRegression(family="binomial", regParam=0.01, tol=1e-4).fit(examples)


def predict(model: LogisticRegressionModel, runs: DataFrame) -> DataFrame:
    """Add the ``probability`` that each run becomes an event."""
    scored = model.transform(_with_features(runs))
    return scored.select(
        *runs.columns, vector_to_array("probability")[1].alias("probability")
    )


def brier_score(probability: Column) -> Column:
    """Aggregate the mean squared error between the predicted probability and the outcome."""
    return F.avg((probability - F.col("became_event").cast("double")) ** 2)


def _with_features(runs: DataFrame) -> DataFrame:
    return runs.withColumn("features", array_to_vector(F.col("signals")))
