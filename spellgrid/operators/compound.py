"""Compound events involving two variables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellgrid.keys import SERIES
from spellgrid.operators.series import DailySeries


def filter_concurrent_exceedances(
    primary: DailySeries, secondary: DailySeries, condition: Callable[[Column], Column]
) -> DailySeries:
    """Keep the exceedances of ``primary`` on days when ``secondary`` satisfies ``condition``."""
    candidates = primary.weeks.filter(F.array_max("values") >= F.col("quant"))
    secondary_weeks = secondary.weeks.withColumnRenamed("values", "others")
    joined = candidates.join(secondary_weeks.hint("merge"), [*secondary.keys, "week"])
    masked_values = F.zip_with(
        "values", "others", lambda value, other: F.when(condition(other), value)
    )
    return primary.with_weeks(joined.withColumn("values", masked_values).drop("others"))


def join_sequential_events(
    first: DataFrame, second: DataFrame, within_days: int
) -> DataFrame:
    """Join events in the same series where the second starts during or shortly after the first.

    The second event may start up to ``within_days`` days after the first ends. Returns the series
    keys and both events as the structs ``first`` and ``second``. Candidate start days are part of
    the join key, so the join produces no pairs that need to be filtered out afterwards.
    """
    candidate_days = F.sequence("start_day", F.date_add("end_day", within_days))
    earlier = first.select(
        *SERIES, F.struct("*").alias("first"), F.explode(candidate_days).alias("day")
    )
    later = second.select(
        *SERIES, F.struct("*").alias("second"), F.col("start_day").alias("day")
    )
    return earlier.join(later.hint("merge"), [*SERIES, "day"]).drop("day")
