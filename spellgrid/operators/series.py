"""Daily time series, stored as one row per series and week."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellgrid.functions.dates import ALL_TIME, Period, Step, is_leap_day
from spellgrid.functions.ranges import IntegerRangeSet
from spellgrid.functions.sql import is_in
from spellgrid.keys import SERIES, TEMPERATURE
from spellgrid.operators.observations import (
    DEFAULT_BINDING,
    Binding,
    select_observations,
    select_valid_values,
)
from spellgrid.operators.shards import SHARD, shard_by
from spellgrid.scratch import stage, stage_in_buckets
from spellgrid.sizing import get_parallelism, estimate_task_count

_WEEK = 7


@dataclass(frozen=True)
class DailySeries:
    """Time series with at most one value per day.

    ``weeks`` contains the ``keys``, ``week`` (the week's first day), ``values`` (seven daily
    means, null for a missing day) and any columns attached later, such as a threshold.

    Rows are aggregated map-side and shuffled by series and week, which avoids skew from hot keys.
    After aggregation, a calendar-day series is bounded by its date range regardless of duplicate
    input rows. Packing a week into each row leaves a seventh of the rows to shuffle, sort and join.

    ``copies`` is the estimated fan-out in rows per day, for example from multiple thresholds.
    """

    weeks: DataFrame
    keys: tuple[str, ...]
    step: Step = Step.CALENDAR_DAY
    is_gathered: bool = False
    copies: float = 1
    is_shared: bool = False

    @classmethod
    def from_values(
        cls, df: DataFrame, keys: Sequence[str], step: Step = Step.CALENDAR_DAY
    ) -> DailySeries:
        """Build series of daily means. ``keys``, ``time`` and ``value`` must not be missing.

        With ``Step.EXACT_24_HOURS``, rows are averaged by exact timestamp instead. With
        ``Step.NOLEAP_DAY`` (the 365-day calendar), rows dated 29 February are dropped.
        """
        if step is Step.NOLEAP_DAY:
            df = df.filter(~is_leap_day(F.col("time")))
        weekday = f"pmod(unix_date(date(time)), {_WEEK})"
        week_start = _add_days("time", f"-{weekday}", step)
        means = ", ".join(
            f"avg(value) FILTER (WHERE weekday = {day})" for day in range(_WEEK)
        )
        weeks = (
            df.selectExpr(
                *keys, f"{week_start} AS week", f"{weekday} AS weekday", "value"
            )
            .groupBy(*keys, "week")
            .agg(F.expr(f"array({means}) AS values"))
        )
        return cls(weeks, tuple(keys), step)

    @classmethod
    def from_observations(
        cls,
        table: DataFrame,
        variables: Sequence[str] = (TEMPERATURE,),
        *,
        binding: Binding = DEFAULT_BINDING,
        period: Period = ALL_TIME,
        members: Iterable[int] | None = None,
        positive_only: bool = False,
        step: Step = Step.CALENDAR_DAY,
    ) -> DailySeries:
        """Build one series per variable (``event_kind``), member and cell from long-format data."""
        selected_df = select_observations(table, variables, binding, period, members)
        valid_df = select_valid_values(
            selected_df, variables, (*binding.series_keys, "time"), positive_only
        )
        return cls.from_values(valid_df, ("event_kind", *binding.series_keys), step)

    @classmethod
    def from_column(
        cls, observations: DataFrame, value: Column, step: Step = Step.CALENDAR_DAY
    ) -> DailySeries:
        """Build one series per member and cell from any expression, without filtering by sign."""
        values_df = observations.select(*SERIES, "time", value.alias("value"))
        return cls.from_values(values_df.dropna(), SERIES, step)

    @classmethod
    def from_periods(
        cls,
        observations: DataFrame,
        periods: Mapping[str, Period],
        variables: Sequence[str] = (TEMPERATURE,),
    ) -> DailySeries:
        """Build separate series for each named ``period`` in one scan. Periods may overlap."""
        period_filters = {
            name: period.contains(F.col("time")) for name, period in periods.items()
        }
        period_labels = F.array(
            *[F.when(condition, name) for name, condition in period_filters.items()]
        )
        labelled_df = observations.filter(
            reduce(or_, period_filters.values())
        ).withColumn("period", F.explode(period_labels))
        valid_df = select_valid_values(
            labelled_df, variables, ("period", *SERIES, "time")
        )
        return cls.from_values(valid_df, ("period", "event_kind", *SERIES))

    def days(self) -> DataFrame:
        """Explode to one row per daily value: the keys, attached columns, ``day`` and ``value``."""
        # The outer variant stops Spark from inferring a filter that would prevent shuffle reuse.
        explode_sql = "posexplode_outer(values) AS (weekday, value)"
        return (
            self.weeks.selectExpr("* EXCEPT (values)", explode_sql)
            .filter("value IS NOT NULL")
            .selectExpr(
                "* EXCEPT (week, weekday)",
                f"{_add_days('week', 'weekday', self.step)} AS day",
            )
        )

    def narrowed(
        self, variables: Sequence[str], period: Period, members: Iterable[int] | None
    ) -> DailySeries:
        """Filter existing series by variable, period and member, like :meth:`from_observations`."""
        weeks = self.weeks.filter(is_in("event_kind", variables))
        if members is not None:
            weeks = weeks.filter(IntegerRangeSet.of(members).holds("member_id"))
        if period != ALL_TIME:
            days = [
                F.expr(_add_days("week", str(day), self.step)) for day in range(_WEEK)
            ]
            masked_values = [
                F.when(period.contains(day), F.col("values")[i])
                for i, day in enumerate(days)
            ]
            weeks = weeks.withColumn("values", F.array(*masked_values)).filter(
                "isnotnull(array_max(values))"
            )
        return self.with_weeks(weeks)

    def gathered(self) -> DailySeries:
        """Repartition by series so that later operations on :attr:`grouping` need no shuffle.

        The partition count scales with the input so that each task's data fits in memory.
        """
        if self.is_gathered:
            return self
        weeks = shard_by(
            self.weeks, self.keys, estimate_task_count(self.weeks, self.copies)
        )
        return replace(self, weeks=weeks, is_gathered=True)

    @property
    def grouping(self) -> tuple[str, ...]:
        """The grouping columns for per-series aggregations and windows."""
        return (SHARD, *self.keys) if self.is_gathered else self.keys

    @property
    def is_bounded(self) -> bool:
        """Whether a series' length is bounded by its date range. False for exact timestamps."""
        return self.step is not Step.EXACT_24_HOURS

    def ranked(self) -> DataFrame:
        """Return one row per series with a ``weeks`` array and its ascending values in ``ranked``.

        A century of daily values takes less than a megabyte.
        """
        if not self.is_bounded:
            raise ValueError("a series of exact times may be too long for one row")
        weeks_sql = "collect_list(struct(week, values))"
        return self.weeks.groupBy(*self.grouping).agg(
            F.expr(f"{weeks_sql} AS weeks"),
            F.expr(f"sort_array(array_compact(flatten({weeks_sql}.values))) AS ranked"),
        )

    def keys_without(self, *excluded_keys: str) -> list[str]:
        """Return the series keys except ``excluded_keys``, for grouping at a coarser grain."""
        return [key for key in self.keys if key not in excluded_keys]

    def with_weeks(self, weeks: DataFrame, *extra_keys: str) -> DailySeries:
        return replace(self, weeks=weeks, keys=(*self.keys, *extra_keys))

    def staged(self, together: Sequence[str] | None = None) -> DailySeries:
        """Materialise the series for analyses that scan them multiple times.

        Rows are clustered by the ``together`` keys, which default to the series keys. Each group
        is written to as few files as its size allows, so later aggregations can combine map-side.
        """
        if self.is_shared:
            return self
        return self.with_weeks(
            stage(self.weeks.hint("rebalance", *(together or self.keys)))
        )

    def shared(self, database: str, fan_out: float = 1) -> DailySeries:
        """Write the series to a bucketed table so that analyses need not reshuffle or restage."""
        num_buckets = max(
            estimate_task_count(self.weeks, fan_out), get_parallelism(self.weeks)
        )
        weeks = stage_in_buckets(
            shard_by(self.weeks, self.keys, num_buckets), SHARD, num_buckets, database
        )
        return replace(self, weeks=weeks, is_gathered=True, is_shared=True)


def _add_days(time_sql: str, days_sql: str, step: Step) -> str:
    if step is Step.EXACT_24_HOURS:
        return f"{time_sql} + {days_sql} * INTERVAL 24 HOURS"
    return f"date_add(date({time_sql}), {days_sql})"
