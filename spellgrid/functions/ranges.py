"""Parse sweep parameters specified as numbers or ``[start, stop, step]`` ranges."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from decimal import MAX_PREC, Context, Decimal, InvalidOperation
from itertools import chain, count, groupby, islice, pairwise, takewhile

from pyspark.sql import Column
from pyspark.sql import functions as F

Number = int | float | str | Decimal
RangeSpec = Number | Sequence[Number] | Sequence[Sequence[Number]]

_EXACT_CONTEXT = Context(prec=MAX_PREC)
_MAX_IN_LIST_SIZE = 3


@dataclass(frozen=True)
class IntegerRangeSet:
    """A set of integers stored as ranges to avoid holding every value in memory."""

    ranges: frozenset[range]

    @classmethod
    def of(cls, numbers: Iterable[int]) -> IntegerRangeSet:
        if isinstance(numbers, cls):
            return numbers
        return cls(frozenset(range(number, number + 1) for number in numbers))

    def __bool__(self) -> bool:
        return any(self.ranges)

    def __contains__(self, number: int) -> bool:
        return any(number in r for r in self.ranges)

    def __iter__(self) -> Iterator[int]:
        return (number for number, _ in groupby(heapq.merge(*self.ranges)))

    def __len__(self) -> int:
        bounds = sorted({bound for r in self.ranges for bound in (r.start, r.stop)})
        total = 0
        # The same ranges are active between adjacent bounds, so membership is periodic there.
        for start, stop in pairwise(bounds):
            period = math.lcm(*(r.step for r in self._within(start, stop).ranges))
            full_periods, remainder = divmod(stop - start, period)
            for repeats, width in ((full_periods, period), (1, remainder)):
                total += repeats and repeats * sum(
                    1 for _ in self._within(start, start + width)
                )
        return total

    def __or__(self, other: IntegerRangeSet) -> IntegerRangeSet:
        return IntegerRangeSet(self.ranges | other.ranges)

    def without(self, number: int) -> IntegerRangeSet:
        return self._within(-(2**63), number) | self._within(number + 1, 2**63)

    def holds(self, column: Column | str) -> Column:
        """Build a set membership filter on ``column`` that supports predicate pushdown."""
        value = F.col(column) if isinstance(column, str) else column
        short_ranges = {r for r in self.ranges if not r[_MAX_IN_LIST_SIZE:]}
        condition = (
            value.isin(sorted(set(chain(*short_ranges))))
            if short_ranges
            else F.lit(False)
        )
        for r in self.ranges - short_ranges:
            matches_step = (
                r.step == 1 or F.pmod(value, F.lit(r.step)) == r.start % r.step
            )
            condition |= value.between(r[0], r[-1]) & matches_step
        return condition

    def _within(self, start: int, stop: int) -> IntegerRangeSet:
        def count_steps_to(r: range, bound: int) -> int:
            return max(-((r.start - bound) // r.step), 0)

        clipped = (
            r[count_steps_to(r, start) : count_steps_to(r, stop)] for r in self.ranges
        )
        return IntegerRangeSet(frozenset(filter(None, clipped)))


def to_decimal(number: object) -> Decimal:
    """Parse a finite number or numeric string without floating-point rounding."""
    try:
        parsed = Decimal(str(number))
    except InvalidOperation:
        raise ValueError(f"{number!r} is not a number") from None
    if not parsed.is_finite() or math.isinf(parsed):
        raise ValueError(f"{number!r} is not a finite number")
    return parsed


def to_integer(number: object) -> int:
    parsed = to_decimal(number)
    if parsed != parsed.to_integral_value() or abs(parsed) >= 2**63:
        raise ValueError(f"{number} is not a 64-bit whole number")
    return int(parsed)


def expand_range_spec(spec: RangeSpec) -> Iterator[Decimal]:
    """Expand a number, a range or a list of ranges into an iterator of values.

    Ranges exclude the stop value and use decimal arithmetic, so ``[0.8, 0.91, 0.05]`` yields
    exactly 0.8, 0.85 and 0.9. The spec is validated eagerly; values are generated lazily.
    """
    if not _is_list(spec):
        return iter([to_decimal(spec)])
    return chain(*[_expand_range(*bounds) for bounds in _parse_ranges(spec)])


def expand_integers(spec: RangeSpec) -> IntegerRangeSet:
    if not _is_list(spec):
        return IntegerRangeSet.of([to_integer(spec)])
    ranges = set()
    for start, stop, step in _parse_ranges(spec):
        if start < stop:
            first = to_integer(start)
            end = to_integer(math.ceil(stop))
            ranges.add(
                range(
                    first, end, to_integer(step) if start + step < stop else end - first
                )
            )
    return IntegerRangeSet(frozenset(ranges))


def expand_floats(spec: RangeSpec, limit: int = 100_000) -> tuple[float, ...]:
    """Return the sorted distinct values.

    Raises ``ValueError`` for more than ``limit`` values, since they are all held in memory.
    """
    values = list(islice(expand_range_spec(spec), limit + 1))
    if len(values) > limit:
        raise ValueError(
            f"one run cannot take more than {limit} thresholds; divide the ranges"
        )
    return tuple(sorted(set(map(float, values))))


def _is_list(item: object) -> bool:
    return isinstance(item, (list, tuple))


def _parse_ranges(spec: Sequence) -> list[tuple[Decimal, Decimal, Decimal]]:
    ranges = []
    for bounds in spec if all(_is_list(item) for item in spec) else [spec]:
        if len(bounds) != 3:
            raise ValueError(
                f"a range needs start, stop and step, not {len(bounds)} entries"
            )
        start, stop, step = (to_decimal(bound) for bound in bounds)
        if step <= 0:
            raise ValueError(f"a range needs a positive step, not {step}")
        ranges.append((start, stop, step))
    return ranges


def _expand_range(start: Decimal, stop: Decimal, step: Decimal) -> Iterator[Decimal]:
    return takewhile(
        lambda value: value < stop,
        (_EXACT_CONTEXT.fma(i, step, start) for i in count()),
    )
