"""Validate the raw archive, build the daily table, and apply incremental updates from the feed."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellgrid.functions.dates import Period
from spellgrid.keys import SERIES
from spellgrid.operators.observations import daily_means, split_by_key_validity
from spellgrid.operators.quality import find_gaps, quality_report
from spellgrid.operators.thresholds import Baseline, Percentile
from spellgrid.operators.versions import (
    DAY_KEY,
    archive_versions,
    feed_versions,
    settle_days,
)
from spellgrid.plans.common import DEFAULT_PROBABILITY, read_temperature_series
from spellgrid.refresh import EventTable
from spellgrid.scratch import stage
from spellgrid.sizing import small_tasks
from spellgrid.sources.inputs import read_table
from spellgrid.sources.layout import Layout
from spellgrid.sources.results import (
    DAY_KEY_COLUMNS,
    OBSERVATION_COLUMNS,
    REASON_COLUMN,
    VARIABLE_COLUMNS,
)
from spellgrid.sources.upsert import KeyedTable
from spellgrid.sources.warehouse import Warehouse

DAILY_OBSERVATIONS = Layout(
    "One row per member, cell and day",
    OBSERVATION_COLUMNS | {"source_rows": ("BIGINT", "Raw rows that were averaged")},
    order_by=(*SERIES, "time"),
)
SKIPPED_OBSERVATIONS = Layout(
    "Raw rows that name no day", OBSERVATION_COLUMNS | REASON_COLUMN
)
DAILY_ARCHIVE = Layout(
    "The daily archive with the feed merged in",
    {
        **DAY_KEY_COLUMNS,
        **VARIABLE_COLUMNS,
        "delivery_id": ("BIGINT", "The delivery that set the values, if any"),
        "origin": ("STRING", "Either archive, updated or inserted"),
    },
    order_by=DAY_KEY,
)


def observation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each series for missing, duplicate and conflicting rows before a long-running job."""
    observations = read_table(spark, data_dir, "observations")
    with small_tasks(observations):
        return stage(quality_report(observations))


def series_gaps(
    spark: SparkSession, data_dir: str, probability: float = DEFAULT_PROBABILITY
) -> DataFrame:
    """List the gaps in each temperature series and flag those that may have split a heat wave."""
    series = Percentile(probability).attach(read_temperature_series(spark, data_dir))
    with small_tasks(series.weeks):
        return stage(find_gaps(series).drop("event_kind", "probability"))


def daily_observation_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one row per series and day, sorted, and quarantine rejected rows with their reason."""
    warehouse = warehouse or Warehouse.fresh(spark)
    observations = read_table(spark, data_dir, "observations")
    _, rejected_df = split_by_key_validity(observations)
    warehouse.table("skipped_observations", SKIPPED_OBSERVATIONS).replace(rejected_df)
    table = warehouse.table("daily_observations", DAILY_OBSERVATIONS)
    table.replace(daily_means(observations).withColumnRenamed("day", "time"))
    return table.read()


def observations_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    grain: str = "year",
) -> DataFrame:
    """Upsert the feed's new days and corrections into the daily archive table.

    The first run performs the initial archive load. An upsert writes only the days in the feed.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    layout = DAILY_ARCHIVE.partitioned_by_date("day", grain)
    table = KeyedTable(warehouse, "daily_archive", layout, DAY_KEY)
    table.base.load_once(
        lambda: archive_versions(read_table(spark, data_dir, "observations"))
    )
    with small_tasks(table.base.read()):
        table.upsert(
            feed_versions(read_table(spark, data_dir, "observation_feed")), settle_days
        )
    return table.read()


def incremental_event_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    probability: float = DEFAULT_PROBABILITY,
    grain: str = "year",
) -> DataFrame:
    """Incrementally refresh the heat wave table, reprocessing only days near those in the feed.

    The first run builds the event table from the archive.
    """
    observations, feed, baseline = (
        read_table(spark, data_dir, name)
        for name in ("observations", "observation_feed", "baseline_thresholds")
    )
    updates_df = feed_versions(feed)

    def load_current_days(day_keys_df: DataFrame) -> DataFrame:
        years = [
            year for (year,) in day_keys_df.select(F.year("day")).distinct().collect()
        ]
        year_filters = [
            period.contains(F.col("time")) for period in Period.of_years(years)
        ]
        filtered_df = observations.filter(reduce(or_, year_filters, F.lit(False)))
        dated_df = filtered_df.withColumn("day", F.to_date("time"))
        archive_df = archive_versions(
            dated_df.join(day_keys_df, list(DAY_KEY), "left_semi")
        )
        return settle_days(archive_df.unionByName(updates_df))

    threshold = Baseline(baseline, probability)
    events = EventTable(
        warehouse or Warehouse.fresh(spark), "heat_waves", threshold, grain
    )
    events.build_once(observations)
    events.refresh(updates_df, load_current_days)
    return events.table.read().drop("peak", "quant")
