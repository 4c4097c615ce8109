"""Validate a table of saved configurations and expand their ranges using only built-in functions.

Ranges use fixed-point arithmetic in units of 1e-18, so their values are exact decimals. They are
expanded in blocks distributed across the cluster, so a range may have any length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellgrid.config import PERIOD_KEYS, SWEEP_KEYS
from spellgrid.functions.labels import member_label, percentile_label
from spellgrid.functions.values import finite_number
from spellgrid.keys import NO_MEMBER
from spellgrid.scratch import stage

_NUMERIC_KEYS = ("quant", "set_quantile", "member_id")
_DECIMAL_PLACES = 18
_SCALE_FACTOR = 10**_DECIMAL_PLACES
_PERCENTILES = 101
_BLOCK_SIZE = 1 << 16


def validate_configs(configs: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Parse and validate each ``config_json``; ``reason`` is the first error, or null if valid."""
    entries = F.from_json("config_json", "MAP<STRING, STRING>")
    raw_values = {
        key: F.nullif(entries[key], F.lit("NULL"))
        for key in (*SWEEP_KEYS, *PERIOD_KEYS)
    }
    raw_values["member_id"] = F.coalesce(raw_values["member_id"], F.lit(str(NO_MEMBER)))
    array_values = {
        key: F.from_json("config_json", f"{key} ARRAY<STRING>")[key]
        for key in SWEEP_KEYS
    }
    period = F.array(*[raw_values[key] for key in PERIOD_KEYS])
    has_braces = F.col("config_json").rlike(r"(?s)^\s*\{.*\}\s*$")
    parsed = configs.select(
        "config_id",
        (entries.isNotNull() & has_braces).alias("is_object"),
        F.coalesce(
            array_values["var_col_name"], F.array(raw_values["var_col_name"])
        ).alias("variables"),
        F.when(F.forall(period, F.isnotnull), F.array_join(period, "-")).alias(
            "percentile_period"
        ),
        *[
            _parse_numeric_setting(raw_values[key], array_values[key]).alias(key)
            for key in _NUMERIC_KEYS
        ],
    )
    # Materialise the parsed settings first because validation references each one many times.
    return stage(stage(parsed).withColumn("reason", _first_validation_error(variables)))


def combinations(validation_results: DataFrame) -> DataFrame:
    """Return one row per valid configuration and distinct member, variable and threshold."""
    valid_configs = validation_results.filter("reason IS NULL")
    member_id = F.col("member_id.text").try_cast("decimal(38, 0)").cast("long")
    members = _expand_setting_values(
        valid_configs,
        "member_id",
        member_id,
        lambda n: F.call_function("div", n, F.lit(_SCALE_FACTOR)),
    )

    is_absolute = F.col("set_quantile.text").isNotNull()
    level = F.when(is_absolute, F.col("set_quantile")).otherwise(F.col("quant"))
    configs_with_level = valid_configs.withColumn("level", level)
    levels = _expand_setting_values(
        configs_with_level, "level", F.col("level.single"), after=_fixed_point_to_double
    )
    event_kinds = F.explode(F.array_distinct("variables")).alias("event_kind")
    settings = valid_configs.select(
        "config_id", "percentile_period", is_absolute.alias("fixed"), event_kinds
    )
    quant = F.when(~F.col("fixed"), F.col("level"))
    return members.join(levels.join(settings, "config_id"), "config_id").select(
        "config_id",
        member_label(F.col("member_id")).alias("member_id"),
        "event_kind",
        quant.alias("quant"),
        percentile_label(quant).alias("percentile"),
        F.when(F.col("fixed"), F.col("level")).alias("set_quantile"),
        "percentile_period",
    )


def _parse_numeric_setting(text: Column, items: Column) -> Column:
    """Parse a setting into a struct of its ``text`` and a ``single`` number or ``ranges``."""
    is_nested = F.forall(items, lambda item: item.startswith("["))
    nested_arrays = F.transform(items, lambda item: F.from_json(item, "ARRAY<STRING>"))
    ranges = F.when(is_nested, nested_arrays).when(items.isNotNull(), F.array(items))
    ranges = F.transform(
        F.transform(ranges, lambda bounds: F.transform(bounds, _to_fixed_point)),
        _parse_range,
    )
    return F.struct(
        text.alias("text"), finite_number(text).alias("single"), ranges.alias("ranges")
    )


def _to_fixed_point(text: Column) -> Column:
    """Parse a string into units of 1e-18, or null if non-numeric or not exactly representable."""
    number = text.try_cast(f"decimal(37, {_DECIMAL_PLACES})")
    integer_part = F.floor(number).cast("decimal(20, 0)")
    fractional_part = F.pmod(number, F.lit(1)).cast(
        f"decimal({_DECIMAL_PLACES}, {_DECIMAL_PLACES})"
    )
    units = integer_part * _SCALE_FACTOR + (fractional_part * _SCALE_FACTOR).cast(
        f"decimal({_DECIMAL_PLACES}, 0)"
    )
    return F.when(number.cast("double") == finite_number(text), units)


def _parse_range(bounds: Column) -> Column:
    """Parse ``[start, stop, step]`` into ``start``, ``step`` and ``count``, or null if invalid."""
    start, stop, step = (F.get(bounds, position) for position in range(3))
    span = F.greatest(stop - start, F.lit(0))
    within_size_limit = span.cast("double") < step.cast("double") * 2**48
    is_valid = (
        (F.size(bounds) == 3)
        & (start + stop).isNotNull()
        & (step > 0)
        & within_size_limit
    )
    count = F.call_function("div", span + step - 1, step)
    return F.when(
        is_valid,
        F.struct(start.alias("start"), step.alias("step"), count.alias("count")),
    )


def _fixed_point_to_double(units: Column) -> Column:
    return F.concat(units.cast("string"), F.lit(f"E-{_DECIMAL_PLACES}")).cast("double")


def _first_validation_error(variables: Sequence[str]) -> Column:
    def expand_range(spec: Column) -> Column:
        # Cap the expansion: one more value than there are percentiles guarantees a duplicate label.
        indices = F.sequence(F.lit(0), F.least(spec["count"] - 1, F.lit(_PERCENTILES)))
        return F.transform(
            indices,
            lambda index: _fixed_point_to_double(spec["start"] + index * spec["step"]),
        )

    def is_int64_range(spec: Column) -> Column:
        last_value = spec["start"] + (spec["count"] - 1) * spec["step"]
        has_valid_step = (spec["count"] == 1) | (spec["step"] % _SCALE_FACTOR == 0)
        fits_int64 = (
            F.greatest(-spec["start"], last_value)
            < F.lit(2**63 - 1).cast("decimal(19, 0)") * _SCALE_FACTOR
        )
        return (spec["start"] % _SCALE_FACTOR == 0) & has_valid_step & fits_int64

    def get_non_empty_ranges(key: str) -> Column:
        return F.filter(F.col(key)["ranges"], lambda spec: spec["count"] > 0)

    uses_probability = F.col("set_quantile.text").isNull()
    range_values = F.flatten(F.transform(get_non_empty_ranges("quant"), expand_range))
    probabilities = F.array_distinct(F.coalesce(range_values, F.array("quant.single")))
    labels = F.array_distinct(F.transform(probabilities, percentile_label))
    member_id = F.col("member_id.single")
    validation_rules = {
        "not a JSON object": F.col("is_object"),
        "unknown variable": F.forall("variables", lambda name: name.isin(*variables)),
        "neither a probability nor an absolute threshold is set": ~uses_probability
        | F.col("quant.text").isNotNull(),
        **{
            f"{key} must be a number or [start, stop, step] ranges with a positive step": F.expr(
                f"{key}.text IS NULL OR {key}.single IS NOT NULL "
                f"OR forall({key}.ranges, each -> each IS NOT NULL)"
            )
            for key in _NUMERIC_KEYS
        },
        "a member is not a 64-bit whole number": F.coalesce(
            F.forall(get_non_empty_ranges("member_id"), is_int64_range),
            (member_id % 1 == 0) & (F.abs(member_id) < 2.0**63),
        ),
        "a probability lies outside 0..1": ~uses_probability
        | F.forall(probabilities, lambda probability: probability.between(0, 1)),
        "different probabilities share a percentile": F.when(
            ~uses_probability, True
        ).otherwise(F.size(labels) == F.size(probabilities)),
    }
    return F.coalesce(
        *[
            F.when(~condition.eqNullSafe(True), message)
            for message, condition in validation_rules.items()
        ]
    )


def _expand_setting_values(
    configs: DataFrame,
    key: str,
    scalar_value: Column,
    before: Callable[[Column], Column] = lambda number: number,
    after: Callable[[Column], Column] = lambda number: number,
) -> DataFrame:
    """Expand a setting into one row per configuration and distinct value.

    ``before`` converts each range's start and step; ``after`` converts the expanded values.
    """
    ranges = configs.select("config_id", F.inline(F.col(key)["ranges"])).filter(
        "count > 0"
    )
    ranges = ranges.withColumns(
        {name: before(F.col(name)) for name in ("start", "step")}
    )
    ranges = ranges.withColumn(
        "first", F.explode(F.expr(f"sequence(0L, count - 1, {_BLOCK_SIZE**2})"))
    )
    for stride in (_BLOCK_SIZE, 1):
        last_index = f"least(first + {stride * _BLOCK_SIZE}, count) - 1"
        ranges = ranges.withColumn(
            "first", F.explode(F.expr(f"sequence(first, {last_index}, {stride})"))
        )
        if stride > 1:
            num_partitions = configs.sparkSession.sparkContext.defaultParallelism
            ranges = ranges.repartition(num_partitions, "config_id", "first")
    range_values = ranges.select("config_id", after(F.expr("start + first * step")))
    scalar_values = configs.filter(F.col(key)["single"].isNotNull()).select(
        "config_id", scalar_value.alias(key)
    )
    return scalar_values.union(range_values).distinct()
