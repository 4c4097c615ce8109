import datetime

import pytest

from spellgrid.plans import job_log
from spellgrid.sources.inputs import SCHEMAS
from tests.support import at, write_data_dir, make_dataframe, collect_sorted

START = at("2023-07-30 07:30")


def make_poll_row(job_id, status, successful, minutes, polled=1, started=0):
    start = START + datetime.timedelta(seconds=started)
    end = None if minutes is None else start + datetime.timedelta(minutes=minutes)
    return (
        job_id,
        status,
        successful,
        start,
        end,
        5,
        None,
        START + datetime.timedelta(days=polled),
    )


@pytest.fixture
def folder_of(spark, tmp_path):
    return lambda polls: write_data_dir(
        tmp_path, job_log=make_dataframe(spark, polls, SCHEMAS["job_log"])
    )


def test_reports_use_latest_poll_and_list_unsuccessful_jobs(
    spark, folder_of, warehouse
):
    input_dir = folder_of(
        [
            make_poll_row("done", "TERMINATED", True, 1500, polled=2),
            make_poll_row("done", "RUNNING", False, None),
            make_poll_row("failed", "TERMINATED", False, 1),
            make_poll_row("paused", "SUSPENDED", None, None),
            make_poll_row("paused", "SUSPENDED", None, None),
        ]
    )
    assert collect_sorted(job_log.job_status_counts(spark, input_dir, warehouse)) == [
        (3, 2, 0, 1)
    ]
    assert collect_sorted(spark.table(f"{warehouse.database}.unfinished_jobs")) == [
        ("paused", "SUSPENDED")
    ]
    summary_df = job_log.job_batch_summary(spark, input_dir, warehouse)
    assert collect_sorted(summary_df) == [(1, 2, 5, 0, 90_000, 90_000, 90_000)]
    unsuccessful_df = spark.table(f"{warehouse.database}.unsuccessful_jobs")
    assert collect_sorted(unsuccessful_df, "job_id", "seconds") == [
        ("failed", 60),
        ("paused", None),
    ]
    histogram_df = job_log.job_duration_histogram(spark, input_dir, bins=2)
    assert collect_sorted(histogram_df) == [
        (0, 89_999.5, 90_000, 0),
        (1, 90_000, 90_000.5, 1),
    ]


def test_sample_uses_latest_jobs_and_is_deterministic_per_seed(spark, folder_of):
    polls = [
        make_poll_row(f"job-{n:02}", "TERMINATED", True, n, started=n // 2)
        for n in range(60)
    ]
    input_dir = folder_of(
        [*polls, make_poll_row("backwards", "TERMINATED", True, -1, started=99)]
    )

    def collect_sample(seed):
        return job_log.job_sample_estimate(spark, input_dir, 25, 10, seed).collect()

    rows = collect_sample(seed=1)
    minutes = [row.minutes for row in rows]
    assert len(set(minutes)) == 10 and min(minutes) >= 35
    for row in rows:
        assert row.job_id == f"job-{row.minutes:02.0f}"
        expected = (
            25,
            sum(minutes) / 600,
            max(minutes) / 60,
            sum(minutes) / 60 * 25 / 10,
        )
        assert tuple(row)[2:] == pytest.approx(expected)
    assert collect_sample(seed=1) == rows != collect_sample(seed=2)


def test_histogram_and_sample_are_empty_without_finished_jobs(spark, folder_of):
    input_dir = folder_of([make_poll_row("open", "RUNNING", None, None)])
    assert job_log.job_duration_histogram(spark, input_dir).isEmpty()
    assert job_log.job_sample_estimate(spark, input_dir).isEmpty()
