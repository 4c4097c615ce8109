"""Run configuration: detection parameters, source table and target table."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from typing import Any, TypeVar

from spellgrid.functions.dates import ALL_TIME, Period
from spellgrid.functions.labels import normalize_probabilities
from spellgrid.functions.ranges import (
    IntegerRangeSet,
    RangeSpec,
    expand_range_spec,
    expand_floats,
    expand_integers,
    to_integer,
)
from spellgrid.keys import NO_MEMBER
from spellgrid.operators.observations import DEFAULT_BINDING, Binding
from spellgrid.operators.runs import MIN_DURATION
from spellgrid.sources.warehouse import validate_name

log = logging.getLogger(__name__)

T = TypeVar("T")

SWEEP_KEYS = ("var_col_name", "quant", "set_quantile", "member_id")
PERIOD_KEYS = ("start_year", "start_month", "end_year", "end_month")


class Mode(Enum):
    """How thresholds are shared across ensemble members and how results are partitioned."""

    # Process each listed member separately, one partition per member. For member 0, or if no
    # member is given, analyse all members against one pooled threshold per cell.
    SINGLE_MEMBER = "single_member"
    # Process each member separately, one partition per member, whether or not members are listed.
    EACH_MEMBER = "each_member"
    # Write all members to one partition, comparing each series with its own percentile.
    ALL_MEMBERS = "all_members"
    # Compare each series with its threshold from a stored baseline table.
    BASELINE = "baseline"


@dataclass(frozen=True)
class Sweep:
    """The parameter grid of variables, thresholds and members for a run."""

    variables: tuple[str, ...]
    probabilities: tuple[float, ...] = ()
    levels: tuple[float, ...] = ()
    members: IntegerRangeSet = IntegerRangeSet.of([NO_MEMBER])

    def __post_init__(self) -> None:
        normalize_probabilities(self.probabilities)
        object.__setattr__(self, "members", IntegerRangeSet.of(self.members))

    @classmethod
    def of(
        cls,
        variables: str | Sequence[str],
        probabilities: RangeSpec | None = None,
        levels: RangeSpec | None = None,
        members: RangeSpec | None = None,
    ) -> Sweep:
        """Expand numbers or ``[start, stop, step]`` ranges; ``levels`` override probabilities."""
        names = variables if isinstance(variables, (list, tuple)) else [variables]
        if not all(isinstance(name, str) for name in names):
            raise ValueError("variables must be a name or a list of names")
        if probabilities is None and levels is None:
            raise ValueError("neither a probability nor an absolute threshold is set")
        expanded_probabilities = (
            () if probabilities is None else expand_range_spec(probabilities)
        )
        return cls(
            variables=tuple(dict.fromkeys(names)),
            probabilities=(
                normalize_probabilities(expanded_probabilities)
                if levels is None
                else ()
            ),
            levels=() if levels is None else expand_floats(levels),
            members=expand_integers(NO_MEMBER if members is None else members),
        )

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Sweep:
        return cls.of(*map(settings.get, SWEEP_KEYS))

    @property
    def member_filter(self) -> IntegerRangeSet | None:
        """The members to read, or ``None`` for all."""
        return None if NO_MEMBER in self.members else self.members

    @property
    def combinations(self) -> int:
        return (
            len(self.variables)
            * len(self.probabilities or self.levels)
            * len(self.members)
        )


@dataclass(frozen=True)
class RunConfig:
    """Configuration for a single detection run.

    ``source`` is the input table name and may contain a ``{variable}`` placeholder if each
    variable has its own table. ``period_label`` overrides the label under which a baseline run is
    stored. ``below`` detects events at or below the threshold; use a separate ``target`` for
    these runs.
    """

    sweep: Sweep
    target: str
    source: str = "observations"
    mode: Mode = Mode.SINGLE_MEMBER
    period: Period = ALL_TIME
    min_duration: int = MIN_DURATION
    binding: Binding = DEFAULT_BINDING
    positive_only: bool = False
    baseline: str = "baseline_thresholds"
    period_label: str | None = None
    below: bool = False

    def __post_init__(self) -> None:
        validate_name(self.target)
        for table_name in (self.baseline, *map(self.source_of, self.sweep.variables)):
            for identifier in table_name.split(".", 2):
                validate_name(identifier)
        if self.min_duration < 1:
            raise ValueError("an event lasts at least one day")

    @classmethod
    def from_json(cls, text: str | None, /, **overrides: Any) -> RunConfig:
        """Parse a JSON configuration, raising a descriptive ``ValueError`` if it is invalid.

        Unknown keys are ignored with a warning.
        """
        settings = parse_settings(text, **overrides)
        if "SQL_path" in settings and "mode" not in settings:
            modes = ", ".join(mode.value for mode in Mode)
            raise ValueError(f"SQL_path chooses nothing; set mode to one of {modes}")
        known_keys = {*SWEEP_KEYS, *PERIOD_KEYS, "output_table", "drop_nan"}

        def get_setting(key: str, convert: Callable[[Any], T], default: T) -> T:
            known_keys.add(key)
            try:
                return convert(settings[key]) if key in settings else default
            except ValueError as error:
                raise ValueError(f"{key}: {error}") from None

        period = ALL_TIME
        if not get_setting("SELECT_ALL_TIME", _parse_bool, False):
            period = Period(
                get_setting("start_year", to_integer, None),
                get_setting("end_year", to_integer, None),
                get_setting("start_month", to_integer, 1),
                get_setting("end_month", to_integer, 12),
            )
        config = cls(
            sweep=Sweep.from_settings(settings),
            target=settings.get("output_table"),
            source=get_setting("tablename", str, cls.source),
            mode=get_setting("mode", Mode, cls.mode),
            period=period,
            min_duration=get_setting(
                "duration_threshold", to_integer, cls.min_duration
            ),
            binding=Binding(
                get_setting("lat_col_name", str, Binding.lat),
                get_setting("lon_col_name", str, Binding.lon),
                get_setting("time_col_name", str, Binding.time),
            ),
            positive_only=get_setting(
                "select_positive", _parse_bool, cls.positive_only
            ),
            baseline=get_setting("baseline_table", str, cls.baseline),
            period_label=get_setting("percentile_period", str, format_period(settings)),
        )
        if unknown_keys := sorted(settings.keys() - known_keys):
            log.warning(
                "ignoring unknown configuration keys: %.200s", ", ".join(unknown_keys)
            )
        return config

    def source_of(self, variable: str) -> str:
        return self.source.replace("{variable}", variable)


def parse_settings(text: str | None, /, **overrides: Any) -> dict[str, Any]:
    """Parse a JSON object with numbers kept as strings, apply overrides and drop null entries."""
    try:
        document = json.loads(text or "", parse_int=str, parse_float=str)
    except (json.JSONDecodeError, RecursionError) as error:
        raise ValueError(f"not valid JSON: {error}") from None
    if not isinstance(document, dict):
        raise ValueError("not a JSON object")
    settings = document | overrides
    return {
        key: value for key, value in settings.items() if value not in (None, "NULL")
    }


def format_period(settings: Mapping[str, Any]) -> str | None:
    """Join the configured period bounds verbatim into a label such as ``2006-1-2055-12``."""
    bounds = [settings.get(key) for key in PERIOD_KEYS]
    return None if None in bounds else "-".join(map(str, bounds))


def _parse_bool(value: object) -> bool:
    text = str(value).upper()
    if text not in ("TRUE", "FALSE", "1", "0"):
        raise ValueError(f"{value!r} is neither TRUE nor FALSE")
    return text in ("TRUE", "1")
