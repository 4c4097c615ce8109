"""Build a single Spark plan from a run configuration and write its event days."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellgrid.config import Mode, RunConfig, Sweep
from spellgrid.functions.dates import Period
from spellgrid.functions.labels import member_label, percentile_label, percentile_of
from spellgrid.keys import NO_MEMBER
from spellgrid.operators.detection import Detection, detect
from spellgrid.operators.observations import DEFAULT_BINDING, Binding
from spellgrid.operators.series import DailySeries
from spellgrid.operators.thresholds import (
    Absolute,
    Baseline,
    Percentile,
    PooledPercentile,
    Threshold,
)
from spellgrid.scratch import staging_scope
from spellgrid.sizing import small_tasks
from spellgrid.sources import results
from spellgrid.sources.layout import Layout
from spellgrid.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

TableReader = Callable[[str], DataFrame]


def run(
    config: RunConfig,
    read_table: TableReader,
    warehouse: Warehouse,
    overwrite: bool = False,
) -> Table:
    """Append a configuration's event days to its result table, creating the table if needed.

    ``read_table`` returns an input table by name, e.g. ``spark.table``. The configuration is
    validated against its tables before anything is written. With ``overwrite``, existing rows for
    the same variables, thresholds and members are deleted, even if this run finds no events. All
    other rows are preserved.
    """
    prepared_run = Run.prepare(config, read_table)
    table = warehouse.table(config.target, prepared_run.layout)
    with staging_scope(warehouse.spark), small_tasks(prepared_run.series.weeks):
        prepared_run.write_to(table, overwrite)
    return table


@dataclass(frozen=True)
class Run:
    """A configuration bound to its tables. All combinations share one scan of each source."""

    config: RunConfig
    series: DailySeries
    threshold: Threshold
    layout: Layout

    @classmethod
    def prepare(cls, config: RunConfig, read_table: TableReader) -> Run:
        """Validate the configuration against its tables without computing anything."""
        if not config.sweep.combinations:
            raise ValueError("the ranges leave no combination to run")
        series = _load_series(config, read_table)
        layout = _select_layout(config, "member_id" in series.keys)
        return cls(config, series, _build_threshold(config, read_table), layout)

    def write_to(self, table: Table, overwrite: bool = False) -> list[Detection]:
        """Detect events, write the event days and return the packed detections."""
        config = self.config
        detections = []
        result_dfs = []
        for series, pooled in self._analyses():
            threshold = self.threshold
            if pooled and not config.sweep.levels:
                threshold = PooledPercentile(*config.sweep.probabilities)
            detections.append(
                detect(series, threshold, config.min_duration, config.below).packed()
            )
            result_dfs.append(self._result_rows(detections[-1], pooled))
        output_df = reduce(DataFrame.unionByName, result_dfs)
        if overwrite:
            table.replace_where(self._addressed(), output_df)
        else:
            table.append(output_df)
        log.info("wrote %d combinations to %s", config.sweep.combinations, table.name)
        return detections

    def _analyses(self) -> list[tuple[DailySeries, bool]]:
        """Return ``(series, pooled)`` pairs, where ``pooled`` means members share a threshold."""
        if self.layout is not results.POOLED_AND_BY_MEMBER:
            is_single_member = self.config.mode is Mode.SINGLE_MEMBER
            return [
                (self.series, is_single_member and self.layout is results.ALL_MEMBERS)
            ]
        series = self.series.staged()
        member_predicate = self.config.sweep.members.without(NO_MEMBER).holds(
            "member_id"
        )
        return [
            (series, True),
            (series.with_weeks(series.weeks.filter(member_predicate)), False),
        ]

    def _result_rows(self, detection: Detection, pooled: bool) -> DataFrame:
        number_across_members = pooled or self.layout is results.ALL_MEMBERS
        absolute_levels = self.config.sweep.levels
        event_days_df = detection.numbered_event_days(
            restart_per_member=not number_across_members,
            levels_together=bool(absolute_levels)
            or self.layout is results.AGAINST_BASELINE,
        )
        probability = (
            F.lit(None).cast("double") if absolute_levels else F.col("probability")
        )
        labels = {"percentile": percentile_label(probability)}
        if self.layout is results.AGAINST_BASELINE:
            labels = {
                "percentile": probability,
                "percentile_period": F.lit(self._period_label),
                "member_id": member_label(F.col("member_id")),
            }
        elif self.layout is results.POOLED_AND_BY_MEMBER:
            labels["series_member_id"] = F.col("member_id")
            labels["member_id"] = F.lit(NO_MEMBER) if pooled else F.col("member_id")
        return results.with_result_columns(event_days_df).withColumns(labels)

    def _addressed(self) -> Column:
        """Build a predicate matching the stored rows for this run's combinations."""
        sweep = self.config.sweep
        uses_baseline = self.layout is results.AGAINST_BASELINE
        predicate = F.col("event_kind").isin(*sweep.variables)
        if sweep.levels:
            predicate &= F.col("percentile").isNull() & F.col("quant").isin(
                *sweep.levels
            )
        else:
            labels = [percentile_of(probability) for probability in sweep.probabilities]
            stored_percentiles = (
                [label / 100 for label in labels] if uses_baseline else labels
            )
            predicate &= F.col("percentile").isin(stored_percentiles)
        if uses_baseline:
            predicate &= F.col("percentile_period").eqNullSafe(self._period_label)
        if sweep.member_filter is not None:
            predicate &= sweep.member_filter.holds("member_id")
        return predicate

    @property
    def _period_label(self) -> str | None:
        return self.config.period_label or self.config.period.label


def stage_shared_sources(
    runs: Sequence[Run], read_table: TableReader, warehouse: Warehouse
) -> list[Run]:
    """Stage each shared source's daily series once and return runs that reuse it."""
    runs_by_source = defaultdict(list)
    for job in runs:
        runs_by_source[
            job.config.source, job.config.binding, job.config.positive_only
        ].append(job)
    shared_runs = []
    for group in runs_by_source.values():
        if len(group) > 1:
            series = _load_series(
                _build_superset_config([job.config for job in group]), read_table
            )
            copies = max(job.threshold.copies(job.config.below) for job in group)
            with small_tasks(series.weeks):
                shared_series = series.shared(warehouse.database, copies)
            group = [
                replace(job, series=_filter_series(shared_series, job.config))
                for job in group
            ]
        shared_runs += group
    return shared_runs


def _build_superset_config(configs: Sequence[RunConfig]) -> RunConfig:
    """Build a configuration covering the variables, members and periods of all ``configs``."""
    sweep = Sweep(
        variables=tuple(sorted({name for c in configs for name in c.sweep.variables})),
        members=reduce(or_, (c.sweep.members for c in configs)),
    )
    return replace(
        configs[0], sweep=sweep, period=Period.spanning([c.period for c in configs])
    )


def _filter_series(series: DailySeries, config: RunConfig) -> DailySeries:
    return series.narrowed(
        config.sweep.variables, config.period, config.sweep.member_filter
    )


def _load_series(config: RunConfig, read_table: TableReader) -> DailySeries:
    variables_by_source = defaultdict(list)
    for variable in config.sweep.variables:
        variables_by_source[config.source_of(variable)].append(variable)
    source_series = []
    for source, variables in variables_by_source.items():
        source_df = read_table(source)
        source_series.append(
            DailySeries.from_observations(
                source_df,
                variables,
                binding=_resolve_binding(config.binding, source_df),
                period=config.period,
                members=config.sweep.member_filter,
                positive_only=config.positive_only,
            )
        )
    return source_series[0].with_weeks(
        reduce(DataFrame.unionByName, (s.weeks for s in source_series))
    )


def _resolve_binding(binding: Binding, source_df: DataFrame) -> Binding:
    """Unbind the default member column if the source table does not have it."""
    columns = {column.lower() for column in source_df.columns}
    if binding.member == DEFAULT_BINDING.member and binding.member not in columns:
        return replace(binding, member=None)
    return binding


def _select_layout(config: RunConfig, has_members: bool) -> Layout:
    if config.mode is Mode.BASELINE:
        if not has_members:
            raise ValueError("a baseline run needs a table with members")
        return results.AGAINST_BASELINE
    if not has_members:
        return results.WITHOUT_MEMBERS
    if config.mode is Mode.SINGLE_MEMBER and config.sweep.member_filter is None:
        individual_members = config.sweep.members.without(NO_MEMBER)
        return (
            results.POOLED_AND_BY_MEMBER if individual_members else results.ALL_MEMBERS
        )
    return results.ALL_MEMBERS if config.mode is Mode.ALL_MEMBERS else results.BY_MEMBER


def _build_threshold(config: RunConfig, read_table: TableReader) -> Threshold:
    sweep = config.sweep
    if sweep.levels:
        return Absolute(*sweep.levels)
    if config.mode is Mode.BASELINE:
        return Baseline(read_table(config.baseline), *sweep.probabilities)
    return Percentile(*sweep.probabilities)
