"""Standard climate indices: precipitation extremes, dry spells and heat-wave timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spellgrid.functions.dates import Step, noleap_day_of_year
from spellgrid.functions.sql import sql_columns
from spellgrid.keys import PRECIPITATION, SERIES
from spellgrid.operators.runs import label_runs, summarise_runs
from spellgrid.operators.series import DailySeries
from spellgrid.operators.shards import SHARD
from spellgrid.plans.common import DEFAULT_PROBABILITY, detect_heat_waves
from spellgrid.scratch import stage
from spellgrid.sizing import small_tasks
from spellgrid.sources.inputs import read_table

WET_DAY_MM = 1.0

_MM_PER_DAY_IN_ONE_METRE_PER_SECOND = 1000 * 86_400


def precipitation_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wet-day count, wet-day total and 1-day and 5-day maxima per series and year.

    Amounts are in millimetres. A 5-day window requires five consecutive days within one year of
    the models' 365-day calendar.
    """
    series = _millimetres(spark, data_dir)
    days = series.days().withColumns(
        {"year": F.year("day"), "date_no": noleap_day_of_year(F.col("day"))}
    )
    window = (
        Window.partitionBy(*series.grouping, "year")
        .orderBy("date_no")
        .rangeBetween(-4, 0)
    )
    rolling_sum = F.when(F.count("*").over(window) == 5, F.sum("value").over(window))
    agg_exprs = sql_columns(
        observed_days="count(*)",
        wet_days=f"count_if(value >= {WET_DAY_MM})",
        wet_total_mm=f"sum(if(value >= {WET_DAY_MM}, value, 0))",
        max_1day_mm="max(value)",
        max_5day_mm="max(five_day_total)",
    )
    by_year = days.withColumn("five_day_total", rolling_sum).groupBy(
        *series.grouping, "year"
    )
    return by_year.agg(*agg_exprs).drop(SHARD)


def dry_spells(spark: SparkSession, data_dir: str, min_duration: int = 10) -> DataFrame:
    """Return runs of at least ``min_duration`` dry days (under 1 mm); a missing day ends a run."""
    series = _millimetres(spark, data_dir)
    dry_days = series.days().filter(F.col("value") < WET_DAY_MM)
    run_days = label_runs(dry_days, series.grouping, series.step)
    runs = summarise_runs(run_days, series.grouping, total_mm="sum(value)")
    spells = runs.filter(F.col("duration") >= min_duration)
    with small_tasks(series.weeks):
        return stage(
            spells.select(*SERIES, "start_day", "end_day", "duration", "total_mm")
        )


def heat_wave_season(
    spark: SparkSession, data_dir: str, probability: float = DEFAULT_PROBABILITY
) -> DataFrame:
    """Compute heat-wave season dates and degree days above threshold per series and summer.

    In the Southern Hemisphere a summer runs from July to June and is labelled by its start year.
    """
    event_days = detect_heat_waves(spark, data_dir, probability).event_days()
    summer = F.year("day") - ((F.col("lat") < 0) & (F.month("day") < 7)).cast("int")
    agg_exprs = sql_columns(
        first_day="min(day)",
        last_day="max(day)",
        season_days="datediff(max(day), min(day)) + 1",
        event_days="count(*)",
        degree_days="sum(value - quant)",
    )
    return (
        event_days.groupBy(SHARD, *SERIES, summer.alias("summer"))
        .agg(*agg_exprs)
        .drop(SHARD)
    )


def _millimetres(spark: SparkSession, data_dir: str) -> DailySeries:
    """Read daily precipitation in mm, including dry days. Clip tiny negative model values to 0."""
    rate = F.col(PRECIPITATION)
    daily_mm = (
        F.when(rate < 0, 0.0).otherwise(rate) * _MM_PER_DAY_IN_ONE_METRE_PER_SECOND
    )
    observations = read_table(spark, data_dir, "observations")
    return DailySeries.from_column(observations, daily_mm, Step.NOLEAP_DAY).gathered()
