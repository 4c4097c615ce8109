"""Tests that approximate thresholds stay within their documented rank error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from spellgrid.plans import thresholds
from tests.support import brute_force_daily, brute_force_runs, read_parquet_rows


@pytest.fixture(scope="module")
def archive(data_dir):
    return pd.read_parquet(f"{data_dir}/observations.parquet")


def assert_within_rank_error(row, values, probability, relative_error):
    sorted_values, n = np.sort(values), len(values)
    rank_tolerance = relative_error * n + 2
    min_rank = max(math.floor(probability * n - rank_tolerance), 1)
    max_rank = min(math.ceil(probability * n + rank_tolerance), n)
    assert row.n == n
    assert sorted_values[min_rank - 1] <= row.quant <= sorted_values[max_rank - 1]


def values_per_cell(pdf, variable):
    return dict(list(pdf.dropna(subset=variable).groupby(["lat", "lon"])[variable]))


def test_approx_pooled_thresholds_are_within_rank_error(spark, data_dir, archive):
    cells = {
        "trefhtmx": values_per_cell(archive, "trefhtmx"),
        "prect": values_per_cell(archive[archive.prect > 0], "prect"),
    }
    rows = thresholds.approx_pooled_thresholds(spark, data_dir).collect()
    assert len(rows) == 4 * sum(map(len, cells.values()))
    for row in rows:
        assert_within_rank_error(
            row, cells[row.event_kind][row.lat, row.lon], row.percentile, 0.0005
        )


def test_approx_period_thresholds_are_within_rank_error(spark, data_dir, archive):
    cells = {
        f"{a}-{b}": values_per_cell(
            archive[archive.time.dt.year.between(a, b)], "trefhtmx"
        )
        for a, b in ((2006, 2015), (2006, 2055), (2051, 2060), (2006, 2100))
    }
    rows = thresholds.approx_period_thresholds(spark, data_dir).collect()
    assert len(rows) == sum(map(len, cells.values()))
    for row in rows:
        assert_within_rank_error(row, cells[row.period][row.lat, row.lon], 0.98, 0.0035)


def test_events_are_exact_given_approx_threshold(spark, data_dir):
    series = brute_force_daily(
        row.values() for row in read_parquet_rows(data_dir, "observations")
    )
    rows = thresholds.approx_extremes(spark, data_dir).collect()
    assert len(rows) == len(series)
    for row in rows:
        daily = series[row.member_id, row.lat, row.lon]
        assert_within_rank_error(row, list(daily.values()), 0.98, 0.0005)
        events = [run for run in brute_force_runs(daily, row.quant) if len(run) >= 3]
        values = [daily[day] for event in events for day in event]
        assert (row.frequence, row.total_duration) == (len(events), len(values))
        assert row.intensity == (pytest.approx(np.mean(values)) if values else None)
