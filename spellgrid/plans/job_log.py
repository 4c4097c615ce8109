"""Job status, duration and cost metrics from a polled job log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spellgrid.functions.dates import elapsed_seconds
from spellgrid.operators.jobs import TERMINATED, get_latest_job_states
from spellgrid.scratch import stage
from spellgrid.sources.inputs import read_table
from spellgrid.sources.layout import Layout
from spellgrid.sources.warehouse import Warehouse

_SECONDS_PER_MINUTE = 60
_SECONDS_PER_HOUR = 3600

_JOB_COLUMNS = {
    "job_id": ("STRING", "The job"),
    "status": ("STRING", "Its latest status"),
}
UNFINISHED_JOBS = Layout("Jobs that had not terminated when last polled", _JOB_COLUMNS)
UNSUCCESSFUL_JOBS = Layout(
    "Jobs of a batch that failed or have no outcome yet",
    {
        **_JOB_COLUMNS,
        "start_time": ("TIMESTAMP_NTZ", "When it started"),
        "end_time": ("TIMESTAMP_NTZ", "When it ended"),
        "seconds": ("DOUBLE", "Its run time"),
    },
)


def job_status_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count total, terminated, running and unfinished jobs, and overwrite ``unfinished_jobs``."""
    warehouse = warehouse or Warehouse.fresh(spark)
    jobs = stage(_jobs(spark, data_dir).select(*_JOB_COLUMNS))
    is_unfinished = F.col("status") != TERMINATED
    warehouse.table("unfinished_jobs", UNFINISHED_JOBS).replace(
        jobs.filter(is_unfinished)
    )
    return jobs.agg(
        F.count("*").alias("total_jobs"),
        F.count_if(~is_unfinished).alias("terminated_jobs"),
        F.count_if(F.col("status") == "RUNNING").alias("running_jobs"),
        F.count_if(is_unfinished).alias("unfinished_jobs"),
    )


def job_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's duration in seconds, minutes and hours."""
    return _jobs(spark, data_dir).select(
        "job_id",
        "status",
        "start_time",
        "end_time",
        "seconds",
        (F.col("seconds") / _SECONDS_PER_MINUTE).alias("minutes"),
        (F.col("seconds") / _SECONDS_PER_HOUR).alias("hours"),
    )


def job_sample_estimate(
    spark: SparkSession,
    data_dir: str,
    latest: int = 400,
    sample_size: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Estimate the total serial run time of the latest jobs from a sample.

    Sampling uses a seeded hash of the job ID, so it is deterministic regardless of partitioning.
    """
    sort_key = F.xxhash64(F.lit(seed), "job_id").alias("ticket")
    population = (
        _jobs(spark, data_dir)
        .filter(F.col("seconds") >= 0)
        .orderBy(F.desc("start_time"), F.desc("job_id"))
        .limit(latest)
        .agg(
            F.sort_array(F.collect_list(F.struct(sort_key, "job_id", "seconds"))).alias(
                "jobs"
            )
        )
    )
    sample = F.slice("jobs", 1, sample_size)
    total_hours = (
        F.aggregate(sample["seconds"], F.lit(0.0), lambda a, b: a + b)
        / _SECONDS_PER_HOUR
    )
    mean_hours = F.try_divide(total_hours, F.size(sample))
    return population.select("*", F.inline(sample)).select(
        "job_id",
        (F.col("seconds") / _SECONDS_PER_MINUTE).alias("minutes"),
        F.size("jobs").cast("bigint").alias("population"),
        mean_hours.alias("mean_hours"),
        (F.array_max(sample["seconds"]) / _SECONDS_PER_HOUR).alias("max_hours"),
        (mean_hours * F.size("jobs")).alias("serial_hours"),
    )


def job_batch_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    started_from: str = "2023-07-30 07:29:35",
    started_until: str = "2023-07-30 07:31:59",
) -> DataFrame:
    """Summarise successful jobs started in a time range; write others to ``unsuccessful_jobs``."""
    warehouse = warehouse or Warehouse.fresh(spark)
    bounds = [
        F.lit(bound).cast("timestamp_ntz") for bound in (started_from, started_until)
    ]
    jobs = stage(_jobs(spark, data_dir).filter(F.col("start_time").between(*bounds)))
    is_successful = F.col("successful").eqNullSafe(True)
    warehouse.table("unsuccessful_jobs", UNSUCCESSFUL_JOBS).replace(
        jobs.filter(~is_successful)
    )

    def sum_cost(col_name: str) -> Column:
        return F.coalesce(
            F.sum(F.when(is_successful, F.col(col_name))), F.lit(0)
        ).alias(col_name)

    def when_valid(col_name: str) -> Column:
        return F.when(is_successful & (F.col("seconds") >= 0), F.col(col_name))

    return jobs.agg(
        F.count_if(is_successful).alias("successful_jobs"),
        F.count_if(~is_successful).alias("other_jobs"),
        sum_cost("cpu_cost"),
        sum_cost("memory_cost"),
        elapsed_seconds(
            F.min(when_valid("start_time")), F.max(when_valid("end_time"))
        ).alias("span_seconds"),
        F.sum(when_valid("seconds")).alias("total_seconds"),
        F.min(when_valid("seconds")).alias("min_seconds"),
    )


def job_duration_histogram(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Count successful jobs in equal-width duration bins; all but the last are right-open."""
    seconds = F.col("seconds")
    jobs = _jobs(spark, data_dir).filter(F.col("successful") & (seconds >= 0))
    durations = stage(jobs.select("seconds"))
    low, high = durations.agg(F.min(seconds), F.max(seconds)).fillna(0).first()
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_index = F.least(F.floor(bins * (seconds - low) / (high - low)), F.lit(bins - 1))
    counts = F.array(*[F.count_if(bin_index == i) for i in range(bins)])
    return (
        durations.agg(F.when(F.count("*") > 0, counts).alias("counts"))
        .select(F.posexplode("counts").alias("bin", "jobs"))
        .select(
            "bin",
            (low + F.col("bin") * (high - low) / bins).alias("lower_seconds"),
            (low + (F.col("bin") + 1) * (high - low) / bins).alias("upper_seconds"),
            "jobs",
        )
    )


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    states = get_latest_job_states(read_table(spark, data_dir, "job_log"))
    return states.withColumn(
        "seconds", elapsed_seconds(F.col("start_time"), F.col("end_time"))
    )
