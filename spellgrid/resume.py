"""Resumable percentile sweeps that skip completed work and avoid duplicate rows on restart."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellgrid.config import Sweep
from spellgrid.functions.dates import ALL_TIME, Period
from spellgrid.functions.labels import percentile_label, percentile_of
from spellgrid.operators.detection import Detection
from spellgrid.operators.runs import MIN_DURATION
from spellgrid.operators.series import DailySeries
from spellgrid.operators.thresholds import Percentile
from spellgrid.scratch import staging_scope
from spellgrid.sources.layout import Layout
from spellgrid.sources.results import BY_MEMBER, with_result_columns
from spellgrid.sources.warehouse import (
    Partition,
    Warehouse,
    partition_filter,
    create_small_dataframe,
)

PROGRESS = Layout(
    "Combinations of a sweep that are finished, with or without events",
    {name: BY_MEMBER.columns[name] for name in BY_MEMBER.partition_by},
)


class ResumableSweep:
    """A sweep that writes to ``target`` and tracks completed combinations in ``<target>_progress``.

    Each combination of percentile, variable and member is a partition. It is marked complete only
    after its rows are written, so an incomplete partition is simply overwritten on restart.
    """

    def __init__(
        self,
        observations: DataFrame,
        sweep: Sweep,
        warehouse: Warehouse,
        target: str,
        period: Period = ALL_TIME,
        min_duration: int = MIN_DURATION,
    ) -> None:
        if sweep.levels:
            raise ValueError(
                "absolute thresholds share a partition and cannot be resumed"
            )
        self.observations = observations
        self.sweep = sweep
        self.period = period
        self.min_duration = min_duration
        self.table = warehouse.table(target, BY_MEMBER)
        self.progress = warehouse.table(f"{target}_progress", PROGRESS)

    def pending(self) -> list[Partition]:
        """Return the combinations that have not completed yet."""
        partition_cols = BY_MEMBER.partition_by
        completed = {
            tuple(p.values()) for p in self.table.partitions_of(self.progress.read())
        }
        combinations = product(
            [
                str(percentile_of(probability))
                for probability in self.sweep.probabilities
            ],
            self.sweep.variables,
            [str(member) for member in self._members()],
        )
        return [
            dict(zip(partition_cols, key))
            for key in combinations
            if key not in completed
        ]

    def run(self, members_per_step: int | None = None) -> int:
        """Run the pending combinations and return how many were processed.

        Smaller steps lose less work if interrupted, but each step rescans the input.
        """
        pending = self.pending()
        members = list(dict.fromkeys(partition["member_id"] for partition in pending))
        step_size = members_per_step or len(members) or 1
        for offset in range(0, len(members), step_size):
            step_members = set(members[offset : offset + step_size])
            self._run_step([p for p in pending if p["member_id"] in step_members])
        return len(pending)

    def _members(self) -> Iterable[int]:
        member_filter = self.sweep.member_filter
        return (
            list_member_ids(self.observations)
            if member_filter is None
            else member_filter
        )

    def _run_step(self, partitions: Sequence[Partition]) -> None:
        incomplete_partitions = self.table.partitions_of(self.table.read(partitions))
        with staging_scope(self.table.spark):
            event_days_df = compute_partition_rows(
                self.observations,
                partitions,
                self.sweep.probabilities,
                self.period,
                self.min_duration,
            )
            self.table.replace(event_days_df, cleared=incomplete_partitions)
        self.progress.append(create_small_dataframe(self.table.spark, partitions))


def list_member_ids(observations: DataFrame) -> list[int]:
    members_df = observations.select("member_id").dropna().distinct()
    return sorted(row.member_id for row in members_df.collect())


def compute_partition_rows(
    observations: DataFrame,
    partitions: Sequence[Partition],
    probabilities: Iterable[float],
    period: Period,
    min_duration: int = MIN_DURATION,
) -> DataFrame:
    """Compute result rows for only the given (percentile, variable, member) partitions."""
    percentiles = {int(partition["percentile"]) for partition in partitions}
    series = DailySeries.from_observations(
        observations,
        sorted({partition["event_kind"] for partition in partitions}),
        period=period,
        members={int(partition["member_id"]) for partition in partitions},
    )
    selected_probabilities = [
        p for p in probabilities if percentile_of(p) in percentiles
    ]
    with_thresholds = Percentile(*selected_probabilities).attach(series)
    labelled_df = with_thresholds.weeks.withColumn(
        "percentile", percentile_label(F.col("probability"))
    )
    filtered_series = with_thresholds.with_weeks(
        labelled_df.filter(partition_filter(partitions))
    )
    event_days_df = Detection.of(filtered_series, min_duration).numbered_event_days(
        restart_per_member=True
    )
    return with_result_columns(event_days_df)
