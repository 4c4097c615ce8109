"""Jobs that compute heat-wave trends, period comparisons and ensemble spread."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spellgrid.functions.dates import DAYS_PER_YEAR, Period
from spellgrid.keys import CELL, SERIES, VARIABLES
from spellgrid.operators.detection import detect
from spellgrid.operators.series import DailySeries
from spellgrid.operators.thresholds import Given, Percentile, PooledPercentile
from spellgrid.plans.common import (
    BASE_PERIOD,
    DECADE,
    MID_CENTURY,
    MIN_DAYS_PER_YEAR,
    DEFAULT_PROBABILITY,
    detect_heat_waves,
    read_temperature_series,
)
from spellgrid.scratch import keeps_only_result, stage
from spellgrid.sources.inputs import read_table


def yearly_event_metrics(
    spark: SparkSession, data_dir: str, probability: float = DEFAULT_PROBABILITY
) -> DataFrame:
    """Aggregate heat-wave metrics by series and year, including years with no events.

    An event is counted in its start year; each event day is counted in its own calendar year.
    """
    group_by = [*SERIES, F.year("day").alias("year")]
    return (
        detect_heat_waves(spark, data_dir, probability)
        .tally(group_by)
        .drop("longest_duration")
    )


def event_day_trend(
    spark: SparkSession,
    data_dir: str,
    probability: float = DEFAULT_PROBABILITY,
    target_year: int = 2055,
) -> DataFrame:
    """Fit a linear trend to annual heat-wave days per cell, using member-years with enough data."""
    yearly_metrics = yearly_event_metrics(spark, data_dir, probability)
    event_days = F.col("event_days")
    year_offset = F.col("year") - target_year
    return (
        yearly_metrics.filter(F.col("observed_days") >= MIN_DAYS_PER_YEAR)
        .groupBy(*CELL)
        .agg(
            F.count("*").alias("points"),
            (F.regr_slope(event_days, year_offset) * DECADE).alias("days_per_decade"),
            F.regr_intercept(event_days, year_offset).alias(f"days_in_{target_year}"),
            (F.min("year") < F.max("year")).alias("has_trend"),
        )
        .filter("has_trend")
        .drop("has_trend")
    )


@keeps_only_result
def period_change(
    spark: SparkSession,
    data_dir: str,
    probability: float = DEFAULT_PROBABILITY,
    early: Period = BASE_PERIOD,
    late: Period = MID_CENTURY,
) -> DataFrame:
    """Compare heat-wave metrics per cell across two periods, using the early threshold for both.

    Only members with data in both periods are included, so both rows cover the same simulations.
    """
    observations = read_table(spark, data_dir, "observations")
    series = DailySeries.from_periods(
        observations, {"early": early, "late": late}
    ).staged()
    quantiles = _pivot_period_quantiles(Percentile(probability).table(series), SERIES)
    thresholds = stage(quantiles.select(*SERIES, F.col("early_quant").alias("quant")))
    per_series = detect(series, Given(thresholds, SERIES)).tally([*SERIES, "period"])
    observed_days = F.sum("observed_days")
    event_days = F.sum("event_days")
    summed_values = F.sum(F.col("intensity") * F.col("event_days"))
    return per_series.groupBy(*CELL, "period").agg(
        F.count("*").alias("members"),
        observed_days.alias("observed_days"),
        _annual_rate(F.sum("events"), observed_days).alias("frequency"),
        _annual_rate(event_days, observed_days).alias("duration"),
        F.try_divide(summed_values, event_days).alias("intensity"),
    )


@keeps_only_result
def threshold_shift(
    spark: SparkSession,
    data_dir: str,
    probabilities: Sequence[float] = (0.5, 0.9, 0.98),
    early: Period = BASE_PERIOD,
    late: Period = MID_CENTURY,
) -> DataFrame:
    """Compare pooled percentiles per cell between the early and late periods.

    ``late_share`` is the fraction of late-period days at or above the early threshold.
    """
    observations = read_table(spark, data_dir, "observations")
    periods = {"early": early, "late": late}
    series = DailySeries.from_periods(observations, periods, VARIABLES).staged()
    cell_keys = ["event_kind", *CELL]
    quantiles = PooledPercentile(*probabilities).table(series)
    period_quantiles = stage(
        _pivot_period_quantiles(quantiles, [*cell_keys, "probability"])
    )
    late_weeks = series.weeks.filter(F.col("period") == "late").join(
        period_quantiles, cell_keys
    )
    is_exceedance = (F.col("value") >= F.col("early_quant")).cast("int")
    return (
        series.with_weeks(late_weeks)
        .days()
        .groupBy(
            *cell_keys,
            F.col("probability").alias("percentile"),
            "early_quant",
            "late_quant",
        )
        .agg(F.avg(is_exceedance).alias("late_share"))
    )


@keeps_only_result
def ensemble_metric_spread(
    spark: SparkSession, data_dir: str, probability: float = DEFAULT_PROBABILITY
) -> DataFrame:
    """Summarise annual heat-wave days across members, using each cell's pooled threshold."""
    detection = detect(
        read_temperature_series(spark, data_dir), PooledPercentile(probability)
    )
    rate = _annual_rate(F.col("event_days"), F.col("observed_days"))
    return (
        detection.tally(SERIES)
        .groupBy(*CELL)
        .agg(
            F.count("*").alias("members"),
            F.count_if(F.col("events") > 0).alias("members_with_events"),
            F.avg(rate).alias("mean_rate"),
            F.median(rate).alias("median_rate"),
            F.min(rate).alias("min_rate"),
            F.max(rate).alias("max_rate"),
        )
    )


def _annual_rate(count: Column, observed_days: Column) -> Column:
    return DAYS_PER_YEAR * count / observed_days


def _pivot_period_quantiles(quantiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot quantiles into ``early_quant`` and ``late_quant``, dropping keys missing either."""
    columns = [
        F.max(F.when(F.col("period") == period, F.col("quant"))).alias(
            f"{period}_quant"
        )
        for period in ("early", "late")
    ]
    return quantiles.groupBy(*keys).agg(*columns).dropna()
