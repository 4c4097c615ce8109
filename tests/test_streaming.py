"""Test streaming jobs with late, duplicate and revised input, and replay of uncommitted batches."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException

from spellgrid import Baseline, streaming
from spellgrid.sources.inputs import SCHEMAS
from tests.support import (
    NAN,
    at,
    make_dataframe,
    parse_date,
    rows_written,
    collect_sorted,
)

RECEIVED_AT = at("2023-08-01")


def make_delivery_row(delivery_id, day, value, member=1, rain=0.0):
    return delivery_id, RECEIVED_AT, member, 0.0, 0.0, day and at(day), value, rain


@pytest.fixture
def baseline(spark):
    levels = [
        (1, "trefhtmx", 10.0),
        (1, "trefhtmx", 9.0),
        (1, "prect", 0.0),
        (2, "trefhtmx", 10.0),
    ]
    rows = [
        (member, 0.0, 0.0, variable, 0.98, threshold)
        for member, variable, threshold in levels
    ]
    return Baseline(make_dataframe(spark, rows, SCHEMAS["baseline_thresholds"]), 0.98)


@pytest.fixture
def land(spark, tmp_path):
    def write_rows(*rows, table="observation_feed"):
        df = make_dataframe(spark, rows, SCHEMAS[table]).coalesce(1)
        df.write.mode("append").parquet(str(tmp_path))
        return str(tmp_path)

    return write_rows


def crash_and_resume(make_job, input_dir):
    """Apply the next micro-batch, fail before it commits, then replay it with a new job."""
    failing_job = make_job()
    original_apply = failing_job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise ConnectionError("stopped on purpose")

    failing_job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        failing_job.catch_up(input_dir)
    return make_job().catch_up(input_dir)


def test_ingest_keeps_highest_delivery_id_regardless_of_arrival_order(warehouse, land):
    invalid_row = make_delivery_row(9, None, 1.0)
    land(
        make_delivery_row(5, "2057-01-01", 5.0),
        make_delivery_row(2, "2057-01-02", 2.0),
        invalid_row,
    )
    input_dir = land(make_delivery_row(1, "2057-01-01 12:00", 1.0))
    job = streaming.DeliveryIngest(warehouse)
    job.catch_up(input_dir, files_per_batch=1)
    land(
        make_delivery_row(6, "2057-01-02", NAN),
        make_delivery_row(7, "2008-02-29", 7.0),
        invalid_row,
    )
    daily_df = crash_and_resume(lambda: streaming.DeliveryIngest(warehouse), input_dir)
    assert collect_sorted(daily_df, "day", "delivery_id", "trefhtmx") == [
        (parse_date("2008-02-29"), 7, 7),
        (parse_date("2057-01-01"), 5, 5),
        (parse_date("2057-01-02"), 6, None),
    ]
    assert collect_sorted(job.skipped.read(), "delivery_id", "reason") == [
        (9, "missing time")
    ]


def test_running_stream_ingests_new_files(warehouse, land):
    job = streaming.DeliveryIngest(warehouse, grain="day")
    query = job.start(land(), every="100 milliseconds")
    try:
        query.processAllAvailable()
        land(make_delivery_row(1, "2057-01-01", 5.0))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.result(), "delivery_id") == [(1,)]


def test_late_data_and_revisions_merge_split_and_delete_events(
    warehouse, land, baseline
):
    def make_tracker():
        return streaming.EventTracker(warehouse, baseline)

    def make_hot_days(first_id, start_date, num_days):
        dates = [
            parse_date(start_date) + datetime.timedelta(days=n) for n in range(num_days)
        ]
        return [
            make_delivery_row(first_id + n, str(day), 10.0)
            for n, day in enumerate(dates)
        ]

    input_dir = land(
        *make_hot_days(10, "2057-01-28", 3),
        *make_hot_days(20, "2057-02-01", 3),
        *make_hot_days(30, "2057-05-01", 3),
        *make_hot_days(40, "2057-08-01", 7),
    )
    assert make_tracker().catch_up(input_dir).count() == 4
    land(
        make_delivery_row(13, "2057-01-31", 17.0),
        make_delivery_row(90, "2057-05-02", 9.5),
        make_delivery_row(91, "2057-08-04", None),
        make_delivery_row(1, "2057-08-02", 0.0),
    )
    assert collect_sorted(
        crash_and_resume(make_tracker, input_dir), "start_day", "duration", "mean_value"
    ) == [
        (parse_date("2057-01-28"), 7, 11),
        (parse_date("2057-08-01"), 3, 10),
        (parse_date("2057-08-05"), 3, 10),
    ]


def test_revision_replaces_member_value_in_ensemble_mean(warehouse, land):
    input_dir = land(
        make_delivery_row(1, "2057-01-01", 9.0), make_delivery_row(2, "2057-03-01", 4.0)
    )
    streaming.EnsembleMeans(warehouse).catch_up(input_dir)
    land(
        make_delivery_row(3, "2057-01-01", 1.0),
        make_delivery_row(4, "2057-01-01", 2.0, member=2),
        make_delivery_row(5, "2057-03-01", NAN),
    )
    means_df = crash_and_resume(lambda: streaming.EnsembleMeans(warehouse), input_dir)
    assert collect_sorted(means_df) == [(0, 0, parse_date("2057-01-01"), 2, 1.5, 1, 2)]


def test_alerts_are_deduplicated_by_delivery_and_variable(warehouse, land, baseline):
    duplicate_row = make_delivery_row(1, "2057-01-01", 10.0, rain=1e-8)
    input_dir = land(
        duplicate_row,
        duplicate_row,
        make_delivery_row(2, "2057-01-02", NAN),
        make_delivery_row(3, "2057-01-02", 99.0, 7),
    )
    streaming.ExceedanceAlerts(warehouse, baseline).catch_up(input_dir)
    land(
        duplicate_row,
        make_delivery_row(4, "2057-01-01", 9.5),
        make_delivery_row(5, "2006-01-01", 11.0),
    )
    alerts_df = crash_and_resume(
        lambda: streaming.ExceedanceAlerts(warehouse, baseline), input_dir
    )
    expected = [(1, "prect"), (1, "trefhtmx"), (5, "trefhtmx")]
    assert collect_sorted(alerts_df, "delivery_id", "event_kind") == expected


def test_monthly_counts_deduplicate_by_member_and_day(warehouse, land, baseline):
    input_dir = land(
        make_delivery_row(1, "2057-01-31", 12.0),
        make_delivery_row(2, "2057-01-01", 1.0),
    )
    streaming.MonthlyExceedance(warehouse, baseline).catch_up(input_dir)
    land(
        make_delivery_row(3, "2057-01-31 12:00", 1.0),
        make_delivery_row(4, "2057-01-31", 10.0, member=2),
        make_delivery_row(5, "2057-01-05", 99.0, member=7),
    )
    counts_df = crash_and_resume(
        lambda: streaming.MonthlyExceedance(warehouse, baseline), input_dir
    )
    assert collect_sorted(counts_df) == [(0, 0, parse_date("2057-01-01"), 3, 2, 12)]


def test_csv_ingest_loads_each_file_once_and_records_empty_files(warehouse, tmp_path):
    (tmp_path / "a.csv").write_text(
        "lat,lon,time,x,y\n1,2,2006-01-01,1,2\n1,2,2006-01-01,1,2\n"
    )
    (tmp_path / "a[1].csv").write_text("lat,lon,time,x\n")
    (tmp_path / "bom.csv").write_text("", encoding="utf-8-sig")
    (tmp_path / "empty.csv").write_text("")
    job = streaming.CsvIngest(warehouse)
    job.catch_up(str(tmp_path))
    # The last line is intentionally truncated.
    (tmp_path / "b.csv").write_text("z,time,lon,lat\nNA,2006-01-02,2,1\n7,2006")
    ledger_df = crash_and_resume(lambda: streaming.CsvIngest(warehouse), str(tmp_path))
    assert collect_sorted(ledger_df) == [
        ("a.csv", 2, 0, at("2006-01-01"), at("2006-01-01"), 1.5),
        ("a[1].csv", 0, 0, None, None, None),
        ("b.csv", 1, 1, at("2006-01-02"), at("2006-01-02"), None),
        ("bom.csv", 0, 0, None, None, None),
        ("empty.csv", 0, 0, None, None, None),
    ]
    assert collect_sorted(job.means.read(), "mean") == [(None,), (1.5,), (1.5,)]
    assert collect_sorted(job.rejected.read(), "file_name", "line") == [
        ("b.csv", "7,2006")
    ]


def test_running_stream_records_empty_file_in_single_file_batch(warehouse, tmp_path):
    job = streaming.CsvIngest(warehouse)
    query = job.start(str(tmp_path), every="100 milliseconds")
    try:
        query.processAllAvailable()
        (tmp_path / "empty 1+1%.csv").write_text("")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.result(), "file_name", "good_lines") == [
        ("empty 1+1%.csv", 0)
    ]


def test_file_backlog_is_fully_loaded_in_bounded_batches(spark, warehouse, tmp_path):
    for index in range(5):
        (tmp_path / f"{index}.csv").write_text(
            "lat,lon,time,x\n" + "1,2,2006-01-01,3\n" * index
        )
    job = streaming.CsvIngest(warehouse)
    spark.conf.set("spark.sql.streaming.fileSource.log.compactInterval", 2)
    try:
        ledger_df = job.catch_up(str(tmp_path), files_per_batch=2)
    finally:
        spark.conf.unset("spark.sql.streaming.fileSource.log.compactInterval")
    assert collect_sorted(ledger_df, "file_name", "good_lines") == [
        (f"{n}.csv", n) for n in range(5)
    ]
    assert collect_sorted(job.ledger.read().groupBy("batch_id").count()) == [
        (0, 2),
        (1, 2),
        (2, 1),
    ]


@pytest.mark.parametrize(
    "make_job",
    [
        lambda warehouse, _: streaming.EnsembleMeans(warehouse, "year"),
        lambda warehouse, baseline: streaming.EventTracker(warehouse, baseline, "year"),
        lambda warehouse, baseline: streaming.MonthlyExceedance(
            warehouse, baseline, "year"
        ),
    ],
    ids=["means", "events", "months"],
)
def test_one_revised_day_writes_one_row_to_each_table(
    warehouse, land, baseline, make_job
):
    days = [
        str(parse_date("2057-01-01") + datetime.timedelta(days=n)) for n in range(365)
    ]
    input_dir = land(
        *[
            make_delivery_row(n, day, 12.0 if n % 5 else 0.0)
            for n, day in enumerate(days)
        ]
    )
    job = make_job(warehouse, baseline)
    job.catch_up(input_dir)
    with rows_written(warehouse) as row_counts:
        job.catch_up(land(make_delivery_row(999, days[7], 20.0)))
    assert sum(row_counts) == 2


def test_jobs_are_grouped_by_start_hour_from_latest_poll(warehouse, land):
    def make_poll_row(job_id, day, status, successful, start):
        return (
            job_id,
            status,
            successful,
            start and at(start),
            None,
            day,
            None,
            at(f"2023-08-0{day}"),
        )

    input_dir = land(
        make_poll_row("a", 1, "RUNNING", None, "2023-03-12 01:59"),
        make_poll_row("b", 3, "TERMINATED", None, None),
        table="job_log",
    )
    streaming.JobMonitor(warehouse).catch_up(input_dir)
    land(
        make_poll_row("a", 2, "TERMINATED", True, "2023-03-12 02:01"),
        make_poll_row("b", 1, "RUNNING", None, None),
        table="job_log",
    )
    assert collect_sorted(
        crash_and_resume(lambda: streaming.JobMonitor(warehouse), input_dir)
    ) == [
        (None, 1, 0, 0, 1, 3, 0),
        (at("2023-03-12 02:00"), 1, 0, 1, 0, 2, 0),
    ]


def test_new_poll_writes_one_job_row_and_one_hourly_row(warehouse, land):
    def make_poll_row(job_id, day):
        return (
            str(job_id),
            "RUNNING",
            None,
            at(f"2023-07-0{job_id % 9 + 1}"),
            None,
            1,
            1,
            at(day),
        )

    monitor = streaming.JobMonitor(warehouse)
    monitor.catch_up(
        land(
            *[make_poll_row(job_id, "2023-08-01") for job_id in range(99)],
            table="job_log",
        )
    )
    with rows_written(warehouse) as row_counts:
        progress_df = monitor.catch_up(
            land(make_poll_row(5, "2023-08-02"), table="job_log")
        )
    assert sum(row_counts) == 2 and collect_sorted(progress_df, "jobs") == [(11,)] * 9
