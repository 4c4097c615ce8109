"""Derive current job states and hourly progress from polling history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellgrid.operators.versions import latest

TERMINATED = "TERMINATED"

_STATE_COLUMNS = (
    "status",
    "successful",
    "start_time",
    "end_time",
    "cpu_cost",
    "memory_cost",
)


def get_latest_job_states(polls: DataFrame) -> DataFrame:
    """Return the most recently polled state of each job."""
    return latest(
        polls.select("job_id", "polled_at", *_STATE_COLUMNS), ["job_id"], "polled_at"
    )


def start_hour() -> Column:
    start = F.col("start_time")
    # Avoid date_trunc: it converts via the session time zone, shifting times in the spring DST gap.
    hour = F.to_date(start).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(start)
    )
    return hour.alias("start_hour")


def hourly_progress(job_states: DataFrame) -> DataFrame:
    """Count unfinished, succeeded and failed jobs and sum their costs by start hour."""
    is_terminated = F.col("status") == TERMINATED
    is_successful = F.col("successful").eqNullSafe(True)
    return job_states.groupBy(start_hour()).agg(
        F.count("*").alias("jobs"),
        F.count_if(~is_terminated).alias("unfinished"),
        F.count_if(is_terminated & is_successful).alias("succeeded"),
        F.count_if(is_terminated & ~is_successful).alias("failed"),
        *[
            F.coalesce(F.sum(cost), F.lit(0)).alias(cost)
            for cost in ("cpu_cost", "memory_cost")
        ],
    )
