"""Monitor a sweep's progress from polled snapshots of the job list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spellgrid.operators.jobs import hourly_progress, get_latest_job_states, start_hour
from spellgrid.scratch import stage
from spellgrid.sources.inputs import SCHEMAS
from spellgrid.sources.layout import Layout
from spellgrid.sources.upsert import KeyedTable, null_safe_join
from spellgrid.sources.warehouse import Warehouse
from spellgrid.streaming.job import StreamJob

_COSTS = {
    "cpu_cost": ("BIGINT", "Billed CPU units"),
    "memory_cost": ("BIGINT", "Billed memory units"),
}

JOB_STATES = Layout(
    "Each job as it was last seen",
    {
        "job_id": ("STRING", "The job"),
        "polled_at": ("TIMESTAMP_NTZ", "When it was last seen"),
        "status": ("STRING", "Its status then"),
        "successful": ("BOOLEAN", "Its outcome"),
        "start_time": ("TIMESTAMP_NTZ", "When it started"),
        "end_time": ("TIMESTAMP_NTZ", "When it ended"),
        **_COSTS,
    },
    order_by=("job_id",),
)

HOURLY_PROGRESS = Layout(
    "The jobs that started in each hour",
    {
        "start_hour": ("TIMESTAMP_NTZ", "The hour; null for jobs without a start"),
        "jobs": ("BIGINT", "All of them"),
        "unfinished": ("BIGINT", "Those that have not terminated"),
        "succeeded": ("BIGINT", "Those that terminated successfully"),
        "failed": ("BIGINT", "The other terminated ones"),
        **_COSTS,
    },
)


class JobMonitor(StreamJob):
    """Maintain costs and counts of unfinished, succeeded and failed jobs by start hour."""

    name = "job_progress"
    schema = SCHEMAS["job_log"]

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.states = KeyedTable(warehouse, "job_states", JOB_STATES, ["job_id"])
        self.progress = KeyedTable(
            warehouse, self.name, HOURLY_PROGRESS, ["start_hour"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = stage(get_latest_job_states(batch_df))
        versions = stage(
            self.states.matching(incoming.select("job_id")).unionByName(incoming)
        )
        updated = get_latest_job_states(versions)
        hours = stage(versions.select(start_hour()).distinct())
        existing = self.states.read().select("*", start_hour())
        jobs_in_hours = null_safe_join(existing, hours, hours.columns, "semi")
        unchanged = null_safe_join(
            jobs_in_hours.drop(*hours.columns), incoming, ["job_id"], "anti"
        )
        # Write the summary first: updating a job's state loses its previous start hour, which a
        # replay would need in order to recompute that hour.
        self.progress.put(
            hourly_progress(unchanged.unionByName(updated)), instead_of=hours
        )
        self.states.put(updated)

    def result(self) -> DataFrame:
        return self.progress.read()
