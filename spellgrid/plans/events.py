"""Jobs that list exceedance days and events, and compute their metrics per series and cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spellgrid.functions.dates import Step
from spellgrid.keys import CELL, SERIES, VARIABLES
from spellgrid.operators.climatology import with_calendar_day_threshold
from spellgrid.operators.detection import detect
from spellgrid.operators.episodes import build_episodes
from spellgrid.operators.runs import MIN_DURATION, label_runs, summarise_runs
from spellgrid.operators.series import DailySeries
from spellgrid.operators.shards import SHARD, shard_by
from spellgrid.operators.thresholds import Percentile
from spellgrid.plans.common import (
    DEFAULT_PROBABILITY,
    detect_heat_waves,
    read_temperature_series,
)
from spellgrid.scratch import keeps_only_result
from spellgrid.sources.inputs import read_table

_SPAN = ("start_day", "end_day", "duration")


def exceedance_days(
    spark: SparkSession, data_dir: str, probability: float = DEFAULT_PROBABILITY
) -> DataFrame:
    """Return all days at or above the threshold with row numbers and run IDs, for any run length."""
    detection = detect(
        read_temperature_series(spark, data_dir),
        Percentile(probability),
        min_duration=1,
    )
    return detection.numbered_event_days().select(
        *SERIES,
        "day",
        F.col("value").alias("climate_index"),
        "quant",
        "row_num",
        "is_start",
        "group_id",
        "duration",
        (F.col("duration") > 1).alias("in_block"),
    )


def event_catalog(
    spark: SparkSession, data_dir: str, probability: float = DEFAULT_PROBABILITY
) -> DataFrame:
    """Return one row per heat or heavy-precipitation event, with its dates, peak and mean."""
    series = DailySeries.from_observations(
        read_table(spark, data_dir, "observations"), VARIABLES
    )
    events = detect(series, Percentile(probability)).events()
    series_window = Window.partitionBy(SHARD, *series.keys)
    return events.select(
        *series.keys,
        *_SPAN,
        "peak",
        "mean_value",
        "quant",
        F.row_number()
        .over(series_window.orderBy("start_day"))
        .cast("bigint")
        .alias("event_no"),
        F.sum("duration").over(series_window).alias("total_duration"),
    )


def series_metrics(
    spark: SparkSession, data_dir: str, probability: float = DEFAULT_PROBABILITY
) -> DataFrame:
    """Compute heat-wave frequency, duration (total, mean and longest) and intensity per series."""
    metrics = detect_heat_waves(spark, data_dir, probability).metrics()
    return metrics.select(
        *SERIES,
        "quant",
        F.col("events").alias("frequence"),
        F.col("event_days").alias("total_duration"),
        F.try_divide("event_days", "events").alias("mean_event_duration"),
        "longest_duration",
        "intensity",
    )


def extremes_noleap_calendar(
    spark: SparkSession, data_dir: str, probability: float = DEFAULT_PROBABILITY
) -> DataFrame:
    """Detect heat waves using the models' 365-day calendar, so leap days do not split events."""
    events = detect(_noleap_series(spark, data_dir), Percentile(probability)).events()
    spans_leap_day = F.datediff("end_day", "start_day") >= F.col("duration")
    return events.select(
        *SERIES, *_SPAN, "mean_value", "quant", spans_leap_day.alias("spans_leap_day")
    )


def extremes_calendar_day_threshold(
    spark: SparkSession, data_dir: str, probability: float = 0.9, half_window: int = 7
) -> DataFrame:
    """Detect warm spells in any season using calendar-day percentile thresholds."""
    days = with_calendar_day_threshold(
        _noleap_series(spark, data_dir), probability, half_window
    )
    keys = (SHARD, *SERIES)
    run_days = label_runs(
        shard_by(days.filter("value >= quant"), SERIES), keys, Step.NOLEAP_DAY
    )
    runs = summarise_runs(run_days, keys, mean_quant="avg(quant)")
    events = runs.filter(F.col("duration") >= MIN_DURATION)
    return events.select(*SERIES, *_SPAN, "mean_value", "mean_quant")


def duration_sensitivity(
    spark: SparkSession,
    data_dir: str,
    probability: float = DEFAULT_PROBABILITY,
    up_to: int = 10,
) -> DataFrame:
    """Compute event metrics per cell for each minimum duration from 1 to ``up_to`` days."""
    run_days = detect_heat_waves(spark, data_dir, probability).run_days
    by_length = run_days.groupBy(
        *CELL, F.least("duration", F.lit(up_to)).alias("length")
    ).agg(
        F.sum("is_start").alias("runs"),
        F.count("*").alias("days"),
        F.sum("value").alias("total"),
    )
    exploded = by_length.withColumn(
        "min_duration", F.explode(F.sequence(F.lit(1), F.lit(up_to)))
    )
    runs, days, total = (
        F.sum(
            F.when(F.col("length") >= F.col("min_duration"), F.col(name)).otherwise(0)
        )
        for name in ("runs", "days", "total")
    )
    return exploded.groupBy(*CELL, "min_duration").agg(
        runs.alias("events"),
        days.alias("event_days"),
        F.try_divide(total, days).alias("intensity"),
    )


def top_events_per_cell(
    spark: SparkSession,
    data_dir: str,
    probability: float = DEFAULT_PROBABILITY,
    places: int = 5,
) -> DataFrame:
    """Return the top ``places`` heat waves per cell across members, by duration and then peak."""
    rank_window = Window.partitionBy(*CELL).orderBy(
        F.desc("duration"), F.desc("peak"), "start_day", "member_id"
    )
    events = detect_heat_waves(spark, data_dir, probability).events()
    return (
        events.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            *CELL, "place", "member_id", "start_day", "duration", "peak", "mean_value"
        )
    )


def daily_event_extent(
    spark: SparkSession, data_dir: str, probability: float = DEFAULT_PROBABILITY
) -> DataFrame:
    """Compute the cell count and area fraction affected by heat waves per member and day."""
    cell_area = F.cos(F.radians("lat"))
    metrics = detect_heat_waves(spark, data_dir, probability).tally(
        ["member_id", "day"], cell_area
    )
    return metrics.select(
        "member_id",
        "day",
        F.col("observed_days").alias("cells"),
        F.col("event_days").alias("event_cells"),
        F.col("event_share").alias("area_share"),
    )


@keeps_only_result
def spacetime_event_clusters(
    spark: SparkSession, data_dir: str, probability: float = DEFAULT_PROBABILITY
) -> DataFrame:
    """Cluster heat waves in neighbouring cells into episodes, with their extent and duration."""
    events = detect_heat_waves(spark, data_dir, probability).events()
    return build_episodes(events.select(*SERIES, *_SPAN, "peak"))


def _noleap_series(spark: SparkSession, data_dir: str) -> DailySeries:
    observations = read_table(spark, data_dir, "observations")
    return DailySeries.from_observations(observations, step=Step.NOLEAP_DAY)
