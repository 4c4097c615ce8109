"""DuckDB reference queries for the job log metrics."""

JOBS = """jobs AS (
    SELECT *, epoch(end_time - start_time) AS seconds FROM job_log
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY polled_at DESC) = 1
)"""

STATUS_COUNTS = f"""
WITH {JOBS}
SELECT count(*) AS total_jobs, count(*) FILTER (status = 'TERMINATED') AS terminated_jobs,
       count(*) FILTER (status = 'RUNNING') AS running_jobs,
       count(*) FILTER (status <> 'TERMINATED') AS unfinished_jobs
FROM jobs
"""

RUN_TIMES = f"""
WITH {JOBS}
SELECT job_id, status, start_time, end_time, seconds, seconds / 60 AS minutes,
       seconds / 3600 AS hours
FROM jobs
"""

BATCH_SUMMARY = f"""
WITH {JOBS}, batch AS (
    SELECT *, successful AND seconds >= 0 AS timed FROM jobs
    WHERE start_time BETWEEN '2023-07-30 07:29:35' AND '2023-07-30 07:31:59'
)
SELECT count(*) FILTER (successful) AS successful_jobs,
       count(*) FILTER (successful IS NOT TRUE) AS other_jobs,
       coalesce(sum(cpu_cost) FILTER (successful), 0)::BIGINT AS cpu_cost,
       coalesce(sum(memory_cost) FILTER (successful), 0)::BIGINT AS memory_cost,
       epoch(max(end_time) FILTER (timed) - min(start_time) FILTER (timed)) AS span_seconds,
       sum(seconds) FILTER (timed) AS total_seconds, min(seconds) FILTER (timed) AS min_seconds
FROM batch
"""

RUN_TIME_HISTOGRAM = f"""
WITH {JOBS}, spans AS (
    SELECT seconds, min(seconds) OVER () AS shortest, max(seconds) OVER () AS longest
    FROM jobs WHERE successful AND seconds >= 0
), tried AS (
    SELECT seconds, if(shortest = longest, 0.5, 0) AS pad, shortest - pad AS lo,
           longest + pad AS hi, unnest(range(10)) AS bin
    FROM spans
)
SELECT bin, lo + bin * (hi - lo) / 10 AS lower_seconds,
       lo + (bin + 1) * (hi - lo) / 10 AS upper_seconds,
       count(*) FILTER (bin = least(floor(10 * (seconds - lo) / (hi - lo)), 9)) AS jobs
FROM tried GROUP BY bin, lo, hi
"""
