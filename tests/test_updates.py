"""Stored tables reflect corrections, and updates are idempotent."""

import datetime
import random

import pytest

from spellgrid import Absolute
from spellgrid.plans import archive, baselines
from spellgrid.refresh import EventTable
from spellgrid.sources.inputs import SCHEMAS
from tests.support import (
    NAN,
    at,
    brute_force_daily,
    brute_force_runs,
    write_data_dir,
    make_dataframe,
    local_path,
    observations,
    parse_date,
    rows_written,
    series_rows,
    collect_sorted,
)


@pytest.mark.parametrize("min_duration", [1, 4])
def test_incremental_refresh_matches_full_recompute(spark, warehouse, min_duration):
    def compute_expected_events(rows):
        return {
            (key[0], run[0], run[-1])
            for key, daily in brute_force_daily(rows).items()
            for run in brute_force_runs(daily, 10)
            if len(run) >= min_duration
        }

    def to_daily_df(rows):
        return observations(spark, rows).selectExpr(
            "* EXCEPT (time)", "date(time) AS day"
        )

    rng, original_rows = random.Random(min_duration), []
    for member in range(60):
        values = rng.choices([10, 1, None], weights=[12, 2, 1], k=70)
        original_rows += series_rows(values, "2007-11-25", (member, 0.0, 0.0))
    corrections = {
        row: (*row[:4], rng.choice([10.0, 1.0, None]), None)
        for row in original_rows[::23]
    }
    corrected_rows = [corrections.get(row, row) for row in original_rows]

    events = EventTable(warehouse, "events", Absolute(10), "month", min_duration)
    events.build_once(observations(spark, original_rows))
    original_events = compute_expected_events(original_rows)
    expected = [
        (*event, event not in original_events)
        for event in sorted(compute_expected_events(corrected_rows))
    ]
    for _ in range(2):
        events.refresh(
            to_daily_df(list(corrections.values())),
            lambda *_: to_daily_df(corrected_rows),
        )
        actual = collect_sorted(
            events.table.read(), "member_id", "start_day", "end_day", "is_new"
        )
        assert actual == expected


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = series_rows([1, 2, 3], start="2006-12-31")
    rows += [
        (1, 0.0, 0.0, at("2006-12-31 12:00"), 3.0, NAN),
        (1, NAN, 0.0, None, 9.0, 9.0),
    ]
    deliveries = [
        (2, "2007-01-01", NAN),
        (1, "2007-01-01 06:00", 8.0),
        (3, "2008-01-01", 5.0),
    ]
    feed = [
        (n, datetime.datetime.min, 1, 0.0, 0.0, at(day), v, v)
        for n, day, v in deliveries
    ]
    baseline = [
        (member, 0.0, 0.0, "trefhtmx", 0.98, q)
        for member, q in ((1, 9), (2, 4), (2, 5))
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("updates"),
        observations=observations(spark, rows),
        observation_feed=make_dataframe(spark, feed, SCHEMAS["observation_feed"]),
        baseline_thresholds=make_dataframe(
            spark, baseline, SCHEMAS["baseline_thresholds"]
        ),
    )


def test_feed_upsert_is_idempotent_and_skips_unaffected_partitions(
    spark, folder, warehouse
):
    archive.observations_upsert(spark, folder, warehouse)
    (unaffected_file,) = local_path(warehouse.folder).glob(
        "daily_archive/*=2006-01-01/*.parquet"
    )
    merged_df = archive.observations_upsert(spark, folder, warehouse)
    assert unaffected_file.exists()
    assert collect_sorted(
        merged_df, "day", "trefhtmx", "prect", "delivery_id", "origin"
    ) == [
        (parse_date("2006-12-31"), 2, 1, None, "archive"),
        (parse_date("2007-01-01"), None, None, 2, "updated"),
        (parse_date("2007-01-02"), 3, 3, None, "archive"),
        (parse_date("2008-01-01"), 5, 5, 3, "inserted"),
    ]


def test_daily_table_accounts_for_each_source_row_once(spark, folder, warehouse):
    archive.daily_observation_table(spark, folder, warehouse)
    daily_df = archive.daily_observation_table(spark, folder, warehouse)
    assert collect_sorted(daily_df, "source_rows") == [(1,), (1,), (2,)]
    skipped_df = spark.table(f"{warehouse.database}.skipped_observations")
    assert collect_sorted(skipped_df, "reason") == [("missing lat",)]


def test_baseline_rebuild_and_upsert_keep_one_row_per_key(spark, folder, warehouse):
    for _ in range(2):
        baseline_df = baselines.build_baseline(spark, folder, warehouse, [0.5])
        assert collect_sorted(baseline_df, "event_kind", "quant") == [
            ("prect", 2),
            ("trefhtmx", 2),
        ]
        merged_df = baselines.baseline_upsert(spark, folder, warehouse)
        assert collect_sorted(merged_df, "member_id", "quant") == [
            (1, pytest.approx(2.96)),
            (2, 5),
        ]


@pytest.mark.parametrize(
    "job", [archive.observations_upsert, archive.incremental_event_refresh]
)
def test_corrections_in_every_year_do_not_rewrite_other_series(
    spark, tmp_path, warehouse, job
):
    years, members = range(2006, 2010), range(40)
    spells = [
        series_rows([9] * 4, f"{y}-06-01", (m, 0.0, 0.0))
        for y in years
        for m in members
    ]
    baseline = [(member, 0.0, 0.0, "trefhtmx", 0.98, 5.0) for member in members]
    feed = [
        (y, datetime.datetime.min, 1, 0.0, 0.0, at(f"{y}-06-04"), 1.0, 1.0)
        for y in years
    ]
    folder = write_data_dir(
        tmp_path,
        observations=observations(spark, sum(spells, [])),
        observation_feed=make_dataframe(spark, [], SCHEMAS["observation_feed"]),
        baseline_thresholds=make_dataframe(
            spark, baseline, SCHEMAS["baseline_thresholds"]
        ),
    )
    initial_count = job(spark, folder, warehouse).count()
    corrections = make_dataframe(spark, feed, SCHEMAS["observation_feed"])
    corrections.write.parquet(f"{folder}/observation_feed.parquet", mode="append")
    with rows_written(warehouse) as written_counts:
        assert job(spark, folder, warehouse).count() == initial_count
    assert sum(written_counts) == len(feed)
