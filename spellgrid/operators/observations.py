"""Map raw observations to the standard schema, then filter and clean them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType

from spellgrid.functions.dates import ALL_TIME, Period, parse_time
from spellgrid.functions.ranges import IntegerRangeSet
from spellgrid.functions.sql import quoted_col
from spellgrid.functions.values import parse_finite_number
from spellgrid.keys import CELL, PRECIPITATION, SERIES, TEMPERATURE, VARIABLES

# Per-variable overrides of positive_only: precipitation percentiles describe wet days only, and
# temperatures are never filtered by sign.
_POSITIVE_ONLY = {PRECIPITATION: True, TEMPERATURE: False}
_DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class Binding:
    """Key column names of a source table; ``member=None`` means it has no member column."""

    lat: str = "lat"
    lon: str = "lon"
    time: str = "time"
    member: str | None = "member_id"

    @property
    def series_keys(self) -> tuple[str, ...]:
        return SERIES if self.member else CELL


DEFAULT_BINDING = Binding()


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    available_cols = {column.lower() for column in df.columns}
    if missing_cols := [
        name for name in required_cols if name.lower() not in available_cols
    ]:
        raise ValueError(f"the table has no column {', '.join(missing_cols)}")


def time_column(df: DataFrame, name: str) -> Column:
    """Return the named date or timestamp column, parsing it if it is a string column."""
    is_string = isinstance(df.select(quoted_col(name)).schema[0].dataType, StringType)
    return parse_time(quoted_col(name)) if is_string else quoted_col(name)


def select_observations(
    df: DataFrame,
    variables: Sequence[str],
    binding: Binding = DEFAULT_BINDING,
    period: Period = ALL_TIME,
    members: Iterable[int] | None = None,
) -> DataFrame:
    """Filter by period and members, returning ``[member_id,] lat, lon, time, *variables``."""
    if members is not None and not binding.member:
        raise ValueError("cannot select members from a table that has none")
    member_cols = [binding.member] if binding.member else []
    require_columns(
        df, [*member_cols, binding.lat, binding.lon, binding.time, *variables]
    )
    observations = df.select(
        *[quoted_col(name).cast("bigint").alias("member_id") for name in member_cols],
        quoted_col(binding.lat).cast("double").alias("lat"),
        quoted_col(binding.lon).cast("double").alias("lon"),
        time_column(df, binding.time).alias("time"),
        *[quoted_col(variable) for variable in variables],
    ).filter(period.contains(F.col("time")))
    return (
        observations
        if members is None
        else observations.filter(IntegerRangeSet.of(members).holds("member_id"))
    )


def unpivot_values(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    value_cols: Mapping[str, Column],
) -> DataFrame:
    """Unpivot ``value_cols`` into rows of ``id_cols``, ``label_col`` and ``value``.

    Rows with a null or NaN in ``id_cols`` or ``value`` are dropped.
    """
    if len(value_cols) == 1:
        # A literal label is pushed down as a scan filter on any table joined on that column.
        ((name, value),) = value_cols.items()
        long_df = df.select(
            *id_cols, F.lit(name).alias(label_col), value.alias("value")
        )
    else:
        long_df = df.unpivot(
            list(id_cols),
            [v.alias(k) for k, v in value_cols.items()],
            label_col,
            "value",
        )
    return long_df.dropna(subset=[*id_cols, "value"])


def select_valid_values(
    observations: DataFrame,
    variables: Sequence[str],
    id_cols: Sequence[str],
    positive_only: bool = False,
) -> DataFrame:
    """Return one row of ``id_cols``, ``event_kind`` and ``value`` for each valid value.

    ``positive_only`` drops zero and negative values. Regardless of this flag, they are always
    dropped for precipitation and always kept for temperature.
    """
    value_cols = {}
    for variable in variables:
        value = quoted_col(variable).cast("double")
        require_positive = _POSITIVE_ONLY.get(variable, positive_only)
        value_cols[variable] = F.when(value > 0, value) if require_positive else value
    return unpivot_values(observations, id_cols, "event_kind", value_cols)


def split_by_key_validity(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with valid series keys and time, and the rejected rows with a ``reason``."""
    errors = []
    for name in (*SERIES, "time"):
        is_fractional = isinstance(observations.schema[name].dataType, FractionalType)
        key = parse_finite_number(F.col(name)) if is_fractional else F.col(name)
        errors.append(F.when(key.isNull(), f"missing {name}"))
    reason = F.coalesce(*errors)
    rejected = observations.withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )
    return observations.filter(reason.isNull()), rejected


def daily_means(
    observations: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Compute each variable's mean and count ``source_rows`` per series and calendar ``day``."""
    valid_df, _ = split_by_key_validity(observations)
    daily_aggregates = [
        F.struct(
            F.date_add("week_start", offset).alias("day"),
            *[
                F.avg(F.when(day_filter, parse_finite_number(quoted_col(name)))).alias(
                    name
                )
                for name in variables
            ],
            F.count_if(day_filter).alias("source_rows"),
        )
        for offset, day_filter in enumerate(weekday_conditions())
    ]
    weeks = group_by_week(valid_df, SERIES).agg(
        F.array(*daily_aggregates).alias("days")
    )
    return weeks.select(*SERIES, F.inline_outer("days")).filter("source_rows > 0")


def group_by_week(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` and the ``week_start`` of ``time``.

    Use :func:`weekday_conditions` to aggregate individual days. Most days have only one row, so
    grouping by day would store and shuffle the keys for nearly every input row.
    """
    day = F.to_date("time")
    weekday = F.pmod(F.unix_date(day), _DAYS_PER_WEEK)
    df_with_week = df.withColumns(
        {"week_start": F.date_sub(day, weekday), "day_in_week": weekday}
    )
    return df_with_week.groupBy(*keys, "week_start")


def weekday_conditions() -> list[Column]:
    """Return one filter condition per day of the week, for use with :func:`group_by_week`."""
    return [F.col("day_in_week") == offset for offset in range(_DAYS_PER_WEEK)]
