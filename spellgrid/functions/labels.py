"""Percentile and member labels for stored results."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentile_of(probability: float | Decimal) -> int:
    """Convert to a percentile with decimal half-up rounding: 0.29 gives 29 and 0.975 gives 98."""
    return int((Decimal(str(probability)) * 100).to_integral_value(ROUND_HALF_UP))


def percentile_label(probability: Column) -> Column:
    """Column expression equivalent of :func:`percentile_of`."""
    # The epsilon rounds up ties whose floating-point value is slightly too low, such as 0.285.
    return F.floor(probability * 100 + (0.5 + 1e-12)).cast("int")


def normalize_probabilities(
    probabilities: Iterable[float | Decimal],
) -> tuple[float, ...]:
    """Deduplicate and sort probabilities, raising if distinct values map to the same partition."""
    by_label: dict[int, float | Decimal] = {}
    for probability in probabilities:
        if not 0 <= probability <= 1:
            raise ValueError(f"probability {probability} lies outside 0..1")
        label = percentile_of(probability)
        if by_label.setdefault(label, probability) != probability:
            raise ValueError(
                f"probabilities {by_label[label]} and {probability} share percentile {label}"
            )
    return tuple(sorted(float(probability) for probability in by_label.values()))


def member_label(member_id: Column) -> Column:
    """Map member 0, the sentinel for a run without a member, to null."""
    return F.when(member_id != 0, member_id)
