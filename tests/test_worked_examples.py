"""Check jobs against hand-calculated results for small datasets."""

import pytest

from spellgrid.plans import archive, change, compound, events, extremes, indices
from tests.support import (
    ABSENT,
    write_data_dir,
    observations,
    parse_date,
    series_rows,
    collect_sorted,
)

MILLIMETRE = 1 / 86_400_000


@pytest.fixture
def folder_of(spark, tmp_path):
    return lambda rows: write_data_dir(tmp_path, observations=observations(spark, rows))


def with_precipitation(rows, amounts_mm):
    return [
        (*row[:5], amount * MILLIMETRE)
        for row, amount in zip(rows, amounts_mm, strict=True)
    ]


def test_rain_pairs_with_heat_wave_only_within_a_week_of_its_end(spark, folder_of):
    temperatures = [40, 40, 40, *range(14)]
    rain_mm = [0] * 9 + [5, 5, 5, 0, 5, 5, 5, 0]
    pairs = compound.compound_heat_then_rain(
        spark, folder_of(with_precipitation(series_rows(temperatures), rain_mm))
    )
    columns = "heat_end", "rain_start", "lag_days", "heat_peak"
    assert collect_sorted(pairs, *columns) == [
        (parse_date("2006-01-03"), parse_date("2006-01-10"), 7, 40)
    ]


def test_wet_day_ends_hot_dry_spell(spark, folder_of):
    # The median of the eleven values is 30, and it rains on the fourth hot day.
    rows = with_precipitation(
        series_rows([30, 31, 35, 32, 33, 34, *range(5)]), [0, 0, 0, 2] + [0] * 7
    )
    spells = compound.compound_hot_dry(spark, folder_of(rows), probability=0.5)
    assert collect_sorted(spells) == [(1, 0, 0, 30, 1, 3, 3, 32)]


def test_both_periods_use_early_period_as_baseline(spark, folder_of):
    folder = folder_of(
        series_rows([1, 2, 3, 4, 5]) + series_rows([2, 4, 6, 8, 10], "2051-01-01")
    )
    assert collect_sorted(change.period_change(spark, folder, probability=0.5)) == [
        (0, 0, "early", 1, 5, 73, 3 * 73, 4),
        (0, 0, "late", 1, 5, 73, 4 * 73, 7),
    ]
    shifts = change.threshold_shift(spark, folder, [0.5]).filter(
        "event_kind = 'trefhtmx'"
    )
    assert collect_sorted(shifts, "early_quant", "late_quant", "late_share") == [
        (3, 6, 0.8)
    ]


def test_trend_excludes_years_with_low_coverage(spark, folder_of):
    def make_year_rows(year, hot_days, other_days):
        return series_rows([9] * hot_days + [1] * other_days, f"{year}-01-01")

    folder = folder_of(
        make_year_rows(2015, 3, 300)
        + make_year_rows(2035, 7, 300)
        + make_year_rows(2045, 50, 200)
    )
    trend = change.event_day_trend(spark, folder, probability=1.0)
    assert collect_sorted(trend) == [pytest.approx((0, 0, 2, 2, 11))]


def test_reports_gaps_but_ignores_missing_leap_day(spark, folder_of):
    rows = series_rows([9, ABSENT, 9, ABSENT, ABSENT, 9, ABSENT, 1], "2008-02-28")
    assert collect_sorted(
        archive.series_gaps(spark, folder_of(rows)).drop("member_id", "lat", "lon")
    ) == [
        (parse_date("2008-03-02"), parse_date("2008-03-03"), 2, True),
        (parse_date("2008-03-05"), parse_date("2008-03-05"), 1, False),
    ]


def test_calendar_day_threshold_flags_mild_winter_but_not_typical_summer(
    spark, folder_of
):
    rows = series_rows([0, 2, 4], "2006-01-10") + series_rows([2, 4, 12], "2007-01-10")
    rows += series_rows([31, 30, 31], "2006-07-10") + series_rows(
        [30, 31, 30], "2007-07-10"
    )
    spells = events.extremes_calendar_day_threshold(
        spark, folder_of(rows), 0.5, half_window=0
    )
    assert collect_sorted(spells, "start_day", "mean_value", "mean_quant") == [
        (parse_date("2007-01-10"), 6, 4)
    ]


def test_rainfall_indices_and_dry_spells(spark, folder_of):
    rain_mm = [2, 0.5, 10, 0, 4, 3, 0.25, -0.01, 0.5, 1.5]
    folder = folder_of(with_precipitation(series_rows([0] * 10), rain_mm))
    yearly_indices = indices.precipitation_indices(spark, folder)
    assert collect_sorted(yearly_indices) == [
        pytest.approx((1, 0, 0, 2006, 10, 5, 20.5, 10, 17.5))
    ]
    spells = indices.dry_spells(spark, folder, min_duration=3)
    assert collect_sorted(spells, "start_day", "total_mm") == [
        (parse_date("2006-01-07"), pytest.approx(0.75))
    ]


def test_southern_hemisphere_summer_spans_year_boundary(spark, folder_of):
    # The median of the eleven values is 10.
    values = [10, 11, 12, 0, 0, 10, 10, 14, 0, 0, 0]
    rows = [
        row
        for lat in (-9.0, 9.0)
        for row in series_rows(values, "2006-12-28", (1, lat, 0.0))
    ]
    seasons = indices.heat_wave_season(spark, folder_of(rows), probability=0.5)
    assert collect_sorted(
        seasons, "lat", "summer", "season_days", "event_days", "degree_days"
    ) == [
        (-9, 2006, 8, 6, 7),
        (9, 2006, 3, 3, 3),
        (9, 2007, 3, 3, 4),
    ]


def test_cold_spells_include_days_equal_to_threshold(spark, folder_of):
    # The median of the seven values is 3. The first day's run is too short, but uses group_id 1.
    spells = extremes.cold_spells(
        spark, folder_of(series_rows([0, 9, 3, 1, 2, 8, 7])), None, 0.5
    )
    columns = "climate_index", "quant", "group_id", "mean_climate_index"
    assert collect_sorted(spells, *columns) == [
        (1, 3, 2, 2),
        (2, 3, 2, 2),
        (3, 3, 2, 2),
    ]
