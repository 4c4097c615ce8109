"""Detect runs of consecutive days and compute event frequency, duration and intensity."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellgrid.functions.dates import Step
from spellgrid.functions.sql import sql_columns
from spellgrid.keys import CELL, GRID_STEP
from spellgrid.operators.running import with_running_totals
from spellgrid.operators.shards import SHARD
from spellgrid.scratch import stage
from spellgrid.sizing import get_parallelism
from spellgrid.sources.layout import ROWS_PER_FILE, WRITE_TASK

MIN_DURATION = 3

# The columns of labelled runs that vary within a series.
PER_DAY_COLUMNS = ("day", "value", "is_start", "day_no", "run_no", "duration")

# The (packed, unpacked) SQL types of each counter column.
_COUNTER_TYPES = {
    "is_start": ("boolean", "int"),
    "run_no": ("int", "bigint"),
    "duration": ("int", "bigint"),
}
_DAYS_PER_CHUNK = 4096


def label_runs(
    days: DataFrame, keys: Sequence[str], step: Step = Step.CALENDAR_DAY
) -> DataFrame:
    """Group the days of each series into maximal runs of consecutive days (gaps and islands).

    ``days`` has one row per series and ``day``. Adds ``day_no`` and ``run_no`` (both one-based
    within the series), ``is_start`` (1 on a run's first day) and the run's ``duration``.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    series_window = f"{partition_clause} ORDER BY day"
    is_consecutive = step.follows(
        F.col("day"), F.expr(f"lag(day) OVER ({series_window})")
    )
    return (
        days.withColumn("is_start", F.when(is_consecutive, 0).otherwise(1))
        .selectExpr(
            "*",
            f"row_number() OVER ({series_window}) AS day_no",
            f"sum(is_start) OVER ({series_window} ROWS UNBOUNDED PRECEDING) AS run_no",
        )
        .selectExpr("*", f"count(*) OVER ({partition_clause}, run_no) AS duration")
    )


def summarise_runs(
    run_days: DataFrame,
    keys: Sequence[str],
    peak: str = "max(value)",
    **extra_aggregates: str,
) -> DataFrame:
    """Return one row per run with its dates, duration, peak, mean and any extra SQL aggregates."""
    return run_days.groupBy(*keys, "run_no").agg(
        *sql_columns(
            start_day="min(day)",
            end_day="max(day)",
            duration="count(*)",
            peak=peak,
            mean_value="avg(value)",
            **extra_aggregates,
        )
    )


def event_metrics(min_duration: int) -> list[Column]:
    """Return aggregate expressions over labelled days in runs of at least ``min_duration`` days.

    ``intensity`` is averaged over days, so longer events carry more weight.
    """
    in_event = f"duration >= {min_duration}"
    return sql_columns(
        events=f"count(*) FILTER (WHERE {in_event} AND is_start = 1)",
        event_days=f"count(*) FILTER (WHERE {in_event})",
        longest_duration=f"max(duration) FILTER (WHERE {in_event})",
        intensity=f"avg(value) FILTER (WHERE {in_event})",
    )


def add_annual_rates(metrics: DataFrame, years: float) -> DataFrame:
    """Add ``frequency`` (events per year) and ``total_dur`` (event days per year)."""
    if years <= 0:
        raise ValueError("the number of years must be positive")
    return metrics.withColumns(
        {"frequency": F.col("events") / years, "total_dur": F.col("event_days") / years}
    )


def pack_event_days(run_days: DataFrame, min_duration: int) -> DataFrame:
    """Pack each series' labelled days into one row per chunk, keeping only event days.

    Each per-day column becomes an array, so a series' keys and metrics are stored and shuffled
    once per chunk instead of once per day. The ``runs`` and ``days`` counts also include runs
    shorter than ``min_duration``.
    """
    event_filter = f"FILTER (WHERE duration >= {min_duration})"
    downcasts = {
        name: f"{packed_type}({name})"
        for name, (packed_type, _) in _COUNTER_TYPES.items()
    }
    aggregates = sql_columns(
        runs="sum(is_start)",
        days="count(*)",
        events=f"count_if(is_start = 1) {event_filter}",
        event_days=f"count(*) {event_filter}",
        total=f"sum(value) {event_filter}",
        **{
            f"each_{c}": f"collect_list({downcasts.get(c, c)}) {event_filter}"
            for c in PER_DAY_COLUMNS
        },
    )
    series_cols = [name for name in run_days.columns if name not in PER_DAY_COLUMNS]
    chunk_id = F.expr(f"day_no div {_DAYS_PER_CHUNK} AS piece")
    return (
        run_days.groupBy(*series_cols, chunk_id).agg(*aggregates).drop(SHARD, "piece")
    )


def number_event_days(
    chunks: DataFrame,
    keys: Sequence[str],
    scope_keys: Sequence[str],
    partition_cols: Sequence[str],
) -> DataFrame:
    """Return one row per event day with its series' metrics and cross-series sequence numbers.

    ``group_id`` numbers runs and ``row_num`` numbers their days. Both start at 1 in each
    ``scope_keys`` group, are ordered by the remaining keys and then time, and also count short
    runs. To avoid a global sort, each series is numbered independently and offset by the counts
    of the preceding series. ``chunks``, the output of :func:`pack_event_days`, is scanned twice
    and should be materialised.

    Days are exploded only after reaching their ``writing_task``. A table partitioned by
    ``partition_cols``, a subset of ``scope_keys``, can write them in order without a shuffle.
    """
    count_cols = ["runs", "days", "events", "event_days"]
    sums = {name: f"sum({name})" for name in count_cols}
    metrics = sql_columns(**sums, intensity="try_divide(sum(total), sum(event_days))")
    series_metrics = stage(chunks.groupBy(*keys).agg(*metrics))
    leading_keys = [key for key in keys if key not in (*scope_keys, *CELL)]
    latitude_band = F.struct(
        *leading_keys, F.floor(F.col("lat") / GRID_STEP).alias("band")
    )
    offsets = with_running_totals(
        series_metrics, scope_keys, latitude_band, CELL, ["runs", "days", "event_days"]
    )
    offsets, num_tasks = _assign_write_tasks(
        offsets.filter("event_days > 0"), series_metrics, partition_cols
    )

    chunks = chunks.filter("event_days > 0").drop(*count_cols, "total")
    repartitioned_df = _repartition_by_write_task(
        chunks, stage(offsets), scope_keys, [*leading_keys, *CELL], num_tasks
    )
    day_exprs = {name: f"each_{name}[place]" for name in PER_DAY_COLUMNS}
    day_exprs |= {
        name: f"{unpacked_type}({day_exprs[name]})"
        for name, (_, unpacked_type) in _COUNTER_TYPES.items()
    }
    return repartitioned_df.selectExpr(
        "*", "explode(sequence(0, size(each_day) - 1)) AS place"
    ).selectExpr(
        *chunks.drop(*[f"each_{name}" for name in day_exprs]).columns,
        *[f"{expr} AS {name}" for name, expr in day_exprs.items()],
        "events",
        "event_days",
        "intensity",
        f"runs_before + {day_exprs['run_no']} AS group_id",
        f"days_before + {day_exprs['day_no']} AS row_num",
        WRITE_TASK,
    )


def _assign_write_tasks(
    offsets: DataFrame, series_metrics: DataFrame, partition_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Assign each table partition a contiguous range of write tasks, about one per output file.

    Also returns the number of tasks. Only one count per partition is collected to the driver.
    """
    partition_hash = F.xxhash64(F.lit(0), *partition_cols).alias("partition")
    partition_sizes = (
        series_metrics.groupBy(partition_hash)
        .agg(F.sum("event_days").alias("size"))
        .toArrow()
    )
    row_counts = partition_sizes["size"].to_numpy()
    num_tasks = max(
        get_parallelism(offsets), math.ceil(row_counts.sum() / ROWS_PER_FILE)
    )
    first_task_ids = (
        (row_counts.cumsum() - row_counts) / max(row_counts.sum(), 1) * num_tasks
    ).astype("int64")
    task_ranges = offsets.sparkSession.createDataFrame(
        partition_sizes.append_column("first_task", pa.array(first_task_ids))
    )
    task_id_sql = f"first_task + event_days_before * ceil(size / {ROWS_PER_FILE}) div event_days_total"
    joined_df = offsets.select("*", partition_hash).join(
        F.broadcast(task_ranges), "partition"
    )
    return (
        joined_df.selectExpr(*offsets.columns, f"int({task_id_sql}) AS {WRITE_TASK}"),
        num_tasks,
    )


def _repartition_by_write_task(
    chunks: DataFrame,
    offsets: DataFrame,
    scope_keys: Sequence[str],
    order_cols: Sequence[str],
    num_tasks: int,
) -> DataFrame:
    """Repartition chunks by their series' write task and attach the series' metrics and offsets.

    Joining to ``offsets`` would shuffle the chunks twice. Instead, each chunk's task is found by
    binary search over a broadcast array of the first series in each task.
    """
    series_key = f"struct({', '.join(order_cols)})"
    scope_struct = F.struct(F.lit(0), *scope_keys).alias("scope")
    task_boundaries = (
        offsets.groupBy(scope_struct, WRITE_TASK)
        .agg(F.expr(f"min({series_key}) AS series"))
        .groupBy("scope")
        .agg(
            F.expr(f"sort_array(collect_list(struct(series, {WRITE_TASK}))) AS starts")
        )
    )
    step_sizes = ", ".join(
        str(1 << bit) for bit in reversed(range(num_tasks.bit_length()))
    )
    search_step_sql = (
        f"(i, step) -> if(get(starts, i + step).series <= {series_key}, i + step, i)"
    )
    task_id_sql = f"starts[aggregate(array({step_sizes}), 0, {search_step_sql})].{WRITE_TASK} AS {WRITE_TASK}"
    joined_df = chunks.select("*", scope_struct).join(
        F.broadcast(task_boundaries), "scope"
    )
    keys = [WRITE_TASK, *scope_keys, *order_cols]
    series_stats_sql = (
        "struct(events, event_days, intensity, runs_before, days_before) AS numbers"
    )
    return (
        joined_df.selectExpr(*chunks.columns, task_id_sql)
        .unionByName(
            offsets.selectExpr(*keys, series_stats_sql), allowMissingColumns=True
        )
        .repartitionById(num_tasks, WRITE_TASK)
        .withColumn(
            "own", F.expr(f"first(numbers, true) OVER (PARTITION BY {', '.join(keys)})")
        )
        .filter("each_day IS NOT NULL")
        .select(*chunks.columns, "own.*", WRITE_TASK)
    )
