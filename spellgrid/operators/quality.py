"""Data quality checks that each series has one valid row per day."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellgrid.functions.dates import Step
from spellgrid.functions.values import parse_finite_number
from spellgrid.keys import PRECIPITATION, SERIES, TEMPERATURE
from spellgrid.operators.observations import group_by_week, weekday_conditions
from spellgrid.operators.series import DailySeries


def quality_report(observations: DataFrame) -> DataFrame:
    """Count missing values, duplicates and conflicts per series, including null-key groups."""
    temperature, precipitation = (
        parse_finite_number(F.col(v)) for v in (TEMPERATURE, PRECIPITATION)
    )
    counts = {
        "row_count": F.count("*"),
        "null_times": F.count_if(F.col("time").isNull()),
        f"missing_{TEMPERATURE}": F.count_if(temperature.isNull()),
        f"missing_{PRECIPITATION}": F.count_if(precipitation.isNull()),
        f"negative_{PRECIPITATION}": F.count_if(precipitation < 0),
    }

    def count_days_where(predicate: Callable[[Column], Column]) -> Column:
        return sum(
            F.when(predicate(on_day), 1).otherwise(0) for on_day in weekday_conditions()
        )

    def has_conflicts(on_day: Column) -> Column:
        return _has_conflicting_values(
            F.when(on_day, temperature)
        ) | _has_conflicting_values(F.when(on_day, precipitation))

    weekly_stats = group_by_week(observations, SERIES).agg(
        *[count.alias(name) for name, count in counts.items()],
        count_days_where(lambda on_day: F.count_if(on_day) > 0).alias("days"),
        F.min(F.to_date("time")).alias("first_day"),
        F.max(F.to_date("time")).alias("last_day"),
        count_days_where(lambda on_day: F.count_if(on_day) > 1).alias("repeated_days"),
        count_days_where(has_conflicts).alias("conflicting_days"),
    )
    return weekly_stats.groupBy(*SERIES).agg(
        *[F.sum(name).alias(name) for name in (*counts, "days")],
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        *[F.sum(name).alias(name) for name in ("repeated_days", "conflicting_days")],
    )


def find_gaps(series: DailySeries) -> DataFrame:
    """Return the ranges of missing days in each series. Requires a ``quant`` threshold column.

    A missing 29 February alone is not a gap, since the models use a no-leap calendar.
    ``splits_run`` is true if the values on both sides of the gap are at or above the threshold.
    """
    series = series.gathered()
    series_window = Window.partitionBy(*series.grouping).orderBy("day")
    meets_threshold = F.col("value") >= F.col("quant")
    lagged_df = series.days().withColumns(
        {
            "before": F.lag("day").over(series_window),
            "splits_run": meets_threshold & F.lag(meets_threshold).over(series_window),
        }
    )
    return lagged_df.filter(
        ~Step.NOLEAP_DAY.follows(F.col("day"), F.col("before"))
    ).select(
        *series.keys,
        F.date_add("before", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", "before") - 1).cast("bigint").alias("gap_days"),
        "splits_run",
    )


def _has_conflicting_values(value: Column) -> Column:
    return F.min(value) < F.max(value)
