"""Check physical plan properties that affect scalability, such as scans, shuffles and pushdown."""

import re

import pytest
from pyspark.sql import functions as F

from spellgrid import DailySeries, Percentile, Period, detect
from spellgrid.plans import change, ensembles, events, thresholds
from spellgrid.sources.inputs import read_table
from spellgrid.sources.layout import Layout


def final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize(
    ("job", "expected_shuffles"),
    [
        (events.series_metrics, 2),
        (events.event_catalog, 2),
        (thresholds.approx_extremes, 2),
        (ensembles.ensemble_mean_long, 2),
        (events.extremes_calendar_day_threshold, 3),
        (change.yearly_event_metrics, 3),
    ],
)
def test_job_scans_once_without_python_udfs(spark, data_dir, job, expected_shuffles):
    plan = final_plan(job(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert count_shuffles(plan) == expected_shuffles
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan)


def test_sweep_uses_one_scan_and_two_shuffles(spark, data_dir):
    df = read_table(spark, data_dir, "observations")
    series = DailySeries.from_observations(df, ["trefhtmx", "prect"])
    plan = final_plan(detect(series, Percentile(0.9, 0.95, 0.98, 0.99)).event_days())
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 2)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    df = read_table(spark, data_dir, "observations")
    series = DailySeries.from_observations(
        df, period=Period(2006, 2015), members=[1, 105]
    )
    series.weeks.explain("formatted")
    plan = capsys.readouterr().out
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    for predicate in (
        "GreaterThanOrEqual(time,2006",
        "LessThan(time,2016",
        "In(member_id",
    ):
        assert predicate in pushed_filters
    assert "prect" not in re.search("ReadSchema: .*", plan)[0]


def test_duplicate_days_are_aggregated_before_building_series(spark):
    duplicates_df = spark.range(500_000).select(
        F.lit(1).alias("member_id"),
        F.lit(0.0).alias("lat"),
        F.lit(0.0).alias("lon"),
        F.expr("date_add(DATE '1970-01-01', int(id % 14))").alias("time"),
        F.col("id").alias("trefhtmx"),
    )
    assert DailySeries.from_observations(duplicates_df).weeks.count() == 2


def test_read_prunes_unselected_partitions(spark, warehouse):
    layout = Layout("Days", {"day": ("DATE", "Day")}).partitioned_by_date(
        "day", "month"
    )
    table = warehouse.table("days", layout)
    table.append(
        spark.range(90).selectExpr("date_add(DATE '2006-01-01', int(id)) AS day")
    )
    february_df = table.read([{"partition_month": "2006-02-01"}])
    assert february_df.count() == 28
    assert all("2006-02-01" in path for path in february_df.inputFiles())
