"""Helpers for timestamps, analysis periods and the 365-day (no-leap) climate model calendar."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365
# An arbitrary non-leap year.
COMMON_YEAR = 2001

_DATE_WITH_OPTIONAL_TIME = r"^(?!0000)\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss]``, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_DATE_WITH_OPTIONAL_TIME), text.try_cast("timestamp_ntz"))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return total seconds from ``start`` to ``end``, including days and fractional seconds."""
    return (end - start).cast("decimal(24, 6)").cast("double")


def is_leap_day(day: Column) -> Column:
    return (F.month(day) == 2) & (F.dayofmonth(day) == 29)


def noleap_day_of_year(day: Column) -> Column:
    """Return the day of year from 1 to 365, with 1 March as day 60 in every year."""
    days_remaining = F.datediff(F.make_date(F.year(day), F.lit(12), F.lit(31)), day)
    return F.when(F.month(day) <= 2, F.dayofyear(day)).otherwise(
        DAYS_PER_YEAR - days_remaining
    )


def noleap_date(offset: Column, epoch_year: int) -> Column:
    """Return the date ``offset`` days after 1 January of ``epoch_year`` in a 365-day calendar."""
    year = (F.floor(offset / DAYS_PER_YEAR) + epoch_year).cast("int")
    year_start = F.lit(datetime.date(COMMON_YEAR, 1, 1))
    common_year_date = F.date_add(
        year_start, F.pmod(offset, F.lit(DAYS_PER_YEAR)).cast("int")
    )
    return F.make_date(year, F.month(common_year_date), F.dayofmonth(common_year_date))


class Step(Enum):
    """The rule that determines whether two observations in a series are consecutive."""

    CALENDAR_DAY = "calendar_day"
    NOLEAP_DAY = "noleap_day"
    EXACT_24_HOURS = "exact_24_hours"

    def follows(self, time: Column, previous: Column) -> Column:
        if self is Step.EXACT_24_HOURS:
            return time - previous == F.expr("INTERVAL 24 HOURS")
        days_apart = F.datediff(time, previous)
        if self is Step.NOLEAP_DAY:
            return (days_apart == 1) | (
                (days_apart == 2) & is_leap_day(F.date_sub(time, 1))
            )
        return days_apart == 1


@dataclass(frozen=True)
class Period:
    """An inclusive year range, restricted to an inclusive month range within each year.

    A year of ``None`` leaves that end unbounded. Months may wrap around the year end: 12 to 2
    is the Northern Hemisphere winter.
    """

    first_year: int | None = None
    last_year: int | None = None
    first_month: int = 1
    last_month: int = 12

    def __post_init__(self) -> None:
        years = [year for year in (self.first_year, self.last_year) if year is not None]
        if not all(datetime.MINYEAR <= year <= datetime.MAXYEAR for year in years):
            raise ValueError("years must lie between 1 and 9999")
        if years != sorted(years):
            raise ValueError("the first year lies after the last year")
        if not (1 <= self.first_month <= 12 and 1 <= self.last_month <= 12):
            raise ValueError("months must lie between 1 and 12")

    @classmethod
    def spanning(cls, periods: Sequence[Period]) -> Period:
        """Return the smallest range of full years that covers all the periods."""
        starts = [p.first_year for p in periods]
        ends = [p.last_year for p in periods]
        return cls(
            None if None in starts else min(starts), None if None in ends else max(ends)
        )

    @classmethod
    def of_years(cls, years: Iterable[int]) -> list[Period]:
        """Merge consecutive years into the fewest periods that cover exactly those years."""
        years = set(years)
        starts, ends = (
            sorted(y for y in years if y + offset not in years) for offset in (-1, 1)
        )
        return list(map(cls, starts, ends))

    @property
    def label(self) -> str | None:
        """A label such as ``2006-1-2055-12``, or ``None`` if either end is unbounded."""
        if self.first_year is None or self.last_year is None:
            return None
        return (
            f"{self.first_year}-{self.first_month}-{self.last_year}-{self.last_month}"
        )

    def contains(self, time: Column) -> Column:
        """Build a date or timestamp filter. Years use a range to allow predicate pushdown."""
        condition = F.lit(True)
        if self.first_year is not None:
            condition &= time >= _year_start(self.first_year)
        if self.last_year is not None:
            condition &= time < _year_start(self.last_year + 1)
        season_length = (self.last_month - self.first_month) % 12 + 1
        if season_length < 12:
            condition &= (
                F.pmod(F.month(time) - self.first_month, F.lit(12)) < season_length
            )
        return condition


ALL_TIME = Period()


def _year_start(year: int) -> Column:
    return F.make_date(F.lit(year), F.lit(1), F.lit(1))
