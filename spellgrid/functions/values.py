"""Column expressions for numeric values that may be null or NaN.

Spark orders NaN above every number, so a NaN would exceed any threshold and propagate through
any mean. The library therefore converts NaN to null on ingestion.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_SMALLEST_EXPONENT = -1075
_DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def parse_finite_number(value: Column) -> Column:
    return F.nanvl(value.cast("double"), F.lit(None).cast("double"))


def finite_number(text: Column) -> Column:
    """Parse a decimal number, returning null for invalid input, ``NaN`` and infinities."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def row_mean(values: Sequence[Column]) -> Column:
    """Return the mean across columns, ignoring null and NaN, or null if all are missing."""
    cleaned = [parse_finite_number(value) for value in values]
    total = reduce(operator.add, (F.coalesce(value, F.lit(0.0)) for value in cleaned))
    count = reduce(operator.add, (value.isNotNull().cast("int") for value in cleaned))
    return F.try_divide(total, count)


def array_mean(values: Column) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    non_null = F.array_compact(values)
    return F.try_divide(
        F.aggregate(non_null, F.lit(0.0), lambda acc, x: acc + x), F.size(non_null)
    )


def magnitude_bin(value: Column, bins_per_doubling: int) -> Column:
    """Assign an order-preserving log-scale bin without needing the variable's unit or range."""
    magnitude = F.rint((F.log2(F.abs(value)) - _SMALLEST_EXPONENT) * bins_per_doubling)
    return F.coalesce(F.signum(value) * magnitude, F.lit(0.0))


def exceedance_flag(value: Column, threshold: Column) -> Column:
    """Return 1 if ``value >= threshold`` and 0 otherwise, including when either is missing."""
    return F.when(
        parse_finite_number(value) >= parse_finite_number(threshold), 1
    ).otherwise(0)
