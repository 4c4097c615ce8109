import datetime
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spellgrid import (
    Absolute,
    Baseline,
    Binding,
    DailySeries,
    Given,
    Percentile,
    Period,
    PooledPercentile,
    Step,
    detect,
)
from spellgrid.operators.runs import add_annual_rates
from spellgrid.sources.inputs import SCHEMAS
from tests.support import (
    ABSENT,
    NAN,
    at,
    brute_force_daily,
    brute_force_runs,
    make_dataframe,
    observations,
    parse_date,
    series_rows,
    collect_sorted,
)


def make_series(spark, rows, *variables, **options):
    return DailySeries.from_observations(
        observations(spark, rows), variables or ["trefhtmx"], **options
    )


def run_lengths(series, threshold=10):
    runs_df = detect(series, Absolute(threshold)).runs()
    return [
        duration for _, duration in collect_sorted(runs_df, "start_day", "duration")
    ]


def random_rows(seed):
    """Generate autocorrelated rows with ties, gaps, duplicates, missing keys and pre-1970 dates."""
    rng = random.Random(seed)
    rows = []
    for key in [
        (m, lat, lon)
        for m in (0, 7)
        for lat in (-0.1, 0.0, 0.05, 9.0)
        for lon in (1, 2)
    ]:
        time = at(rng.choice(["1969-11-20", "2008-01-20"]))
        value = 0.0
        for _ in range(rng.choice([1, 4, 150])):
            time += datetime.timedelta(
                hours=rng.choice([0, 6, 24, 24, 24, 24, 24, 24, 48])
            )
            value = round(0.8 * value + rng.gauss(0, 2))
            row = [*key, time, float(value), None]
            if rng.random() < 0.05:
                row[rng.randrange(5)] = None
            if rng.random() < 0.03:
                row[rng.choice([1, 2, 4])] = NAN
            rows.append(tuple(row))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("seed", "min_duration"), [(1, 1), (2, 3), (3, 9)])
def test_event_days_match_brute_force(spark, seed, min_duration):
    rows = random_rows(seed)
    probabilities = (0.0, 0.25, 0.75, 1.0)
    expected = []
    for probability in probabilities:
        group_id = row_num = 0
        for key, daily in sorted(brute_force_daily(rows).items()):
            threshold = np.quantile(list(daily.values()), probability)
            runs = brute_force_runs(daily, threshold)
            events = [run for run in runs if len(run) >= min_duration]
            values = [daily[day] for event in events for day in event]
            for run in runs:
                group_id += 1
                for day in run:
                    row_num += 1
                    if run in events:
                        counts = (group_id, row_num, len(run), len(events), len(values))
                        stats = pytest.approx(threshold), pytest.approx(np.mean(values))
                        expected.append((probability, *key, day, *counts, *stats))

    detection = detect(
        make_series(spark, rows), Percentile(*probabilities), min_duration
    )
    columns = (
        "probability member_id lat lon day group_id row_num duration events event_days"
    )
    actual = collect_sorted(
        detection.numbered_event_days(), *columns.split(), "quant", "intensity"
    )
    assert actual and actual == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.none() | st.floats(-1e6, 1e6), min_size=9), min_size=5, max_size=20
    ),
    st.integers(1, 7),
)
def test_runs_are_maximal_and_higher_percentile_days_are_a_subset(
    spark, all_values, partitions
):
    rows = [
        row
        for n, v in enumerate(all_values)
        for row in series_rows(v, key=(n, 0.0, 0.0))
    ]
    series = DailySeries.from_observations(
        observations(spark, rows).repartition(partitions)
    )
    runs = detect(series, Percentile(0.3, 0.8)).runs().collect()
    days = {0.3: set(), 0.8: set()}
    for run in runs:
        start_ordinal = run.start_day.toordinal()
        padded_days = [
            (run.member_id, start_ordinal + n) for n in range(-1, run.duration + 1)
        ]
        assert days[run.probability].isdisjoint(padded_days)
        assert run.end_day.toordinal() == start_ordinal + run.duration - 1
        days[run.probability].update(padded_days[1:-1])
    assert days[0.8] <= days[0.3]
    assert {member for member, _ in days[0.8]} == {
        key[0] for key in brute_force_daily(rows)
    }


def test_metrics_are_day_weighted_and_runs_do_not_span_series(spark):
    rows = [
        *series_rows([10, 10, 1, 10, 11, 12, 1, 12, 12, 14, 13]),
        *series_rows([10, 10, None, 10, 10, ABSENT, 10], key=(1, 0.0, 1.0)),
        *series_rows([10, 10], start="2006-01-08", key=(1, 0.0, 2.0)),
        *series_rows([10], start="2006-01-10", key=(2, 0.0, 2.0)),
    ]
    metrics_df = add_annual_rates(
        detect(make_series(spark, rows), Absolute(10)).metrics(), years=10
    )
    columns = "lon events event_days longest_duration intensity frequency total_dur"
    assert collect_sorted(metrics_df, *columns.split()) == [
        (0.0, 2, 7, 4, 12.0, 0.2, 0.7)
    ]


def test_quantiles_interpolate_linearly(spark):
    thresholds_df = Percentile(0.3, 0.6).table(
        make_series(spark, series_rows([300, 100, 200]))
    )
    assert collect_sorted(thresholds_df, "quant") == [
        (pytest.approx(160),),
        (pytest.approx(220),),
    ]


def test_constant_series_produces_single_event(spark):
    events_df = detect(
        make_series(spark, series_rows([0.1] * 40)), Percentile(0.98)
    ).events()
    assert collect_sorted(events_df, "start_day", "duration") == [
        (parse_date("2006-01-01"), 40)
    ]


def test_positive_only_flag_affects_only_unknown_variables(spark):
    df = observations(spark, series_rows([0, 0, 0, 2, 4, 6])).selectExpr(
        "*", "prect AS snow"
    )
    for positive_only, snow_median in ((False, 1), (True, 4)):
        series = DailySeries.from_observations(
            df, ["prect", "snow", "trefhtmx"], positive_only=positive_only
        )
        medians = collect_sorted(Percentile(0.5).table(series), "event_kind", "quant")
        assert medians == [("prect", 4), ("snow", snow_median), ("trefhtmx", 1)]


def test_nan_breaks_a_run(spark):
    assert run_lengths(make_series(spark, series_rows([10, NAN, 10]))) == [1, 1]


def test_time_of_day_affects_runs_only_with_exact_24_hour_step(spark):
    times = ["2006-01-01 23:59", "2006-01-02 00:01", "2006-01-03 00:01"]
    rows = [(1, 0.0, 0.0, at(time), 10.0, None) for time in times]
    assert run_lengths(make_series(spark, rows)) == [3]
    assert run_lengths(make_series(spark, rows, step=Step.EXACT_24_HOURS)) == [1, 2]


def test_missing_leap_day_splits_runs_only_in_gregorian_calendar(spark):
    rows = series_rows([10, 10, ABSENT, 10], start="2008-02-27")
    assert run_lengths(make_series(spark, rows)) == [2, 1]
    rows_with_leap_day = series_rows([10, 10, 10, 10], start="2008-02-27")
    assert run_lengths(
        make_series(spark, rows_with_leap_day, step=Step.NOLEAP_DAY)
    ) == [3]


def test_winter_event_spans_year_boundary(spark):
    rows = series_rows([10] * 35, start="2006-11-29")
    winter = Period(first_month=12, last_month=2)
    assert run_lengths(make_series(spark, rows, period=winter)) == [33]


def test_filtering_series_matches_filtering_source_table(spark):
    rows = random_rows(seed=4)
    period = Period(1970, 2008, 12, 1)
    actual = make_series(spark, rows, "trefhtmx", "prect").narrowed(
        ["trefhtmx"], period, [7]
    )
    expected = make_series(spark, rows, period=period, members=[7])
    assert collect_sorted(actual.weeks) == collect_sorted(expected.weeks) != []


def test_pooled_threshold_is_shared_but_runs_are_per_member(spark):
    rows = series_rows([1, 2, 9]) + series_rows([9, 9, 3], key=(2, 0.0, 0.0))
    runs_df = detect(make_series(spark, rows), PooledPercentile(0.5)).runs()
    assert collect_sorted(runs_df, "member_id", "quant", "duration") == [
        (1, 6.0, 1),
        (2, 6.0, 2),
    ]


def test_given_thresholds_are_deduplicated_to_max_valid_value(spark):
    rows = series_rows([5, 7, 7, 7]) + series_rows([7, 7, 7], key=(1, 0.0, 1.0))
    threshold_rows = [(0.0, 0.0, quant) for quant in (5.0, 6.0, 6.0, NAN, None)] + [
        (0.0, 1.0, NAN)
    ]
    threshold = Given(
        make_dataframe(spark, threshold_rows, "lat DOUBLE, lon DOUBLE, quant DOUBLE")
    )
    event_days_df = detect(make_series(spark, rows), threshold).event_days()
    assert (
        collect_sorted(event_days_df, "lon", "quant", "event_days")
        == [(0.0, 6.0, 3)] * 3
    )


def test_baseline_lookup_matches_rounded_probability_and_exact_variable_name(spark):
    baselines = [
        ("trefhtmx", 0.85, 6.0),
        ("TREFHTMX", 0.85, 9.0),
        ("trefhtmx", 85.0, 9.0),
    ]
    rows = [(1, 0.0, 0.0, *row) for row in baselines]
    threshold = Baseline(
        make_dataframe(spark, rows, SCHEMAS["baseline_thresholds"]), 0.8 + 0.05
    )
    events_df = detect(make_series(spark, series_rows([7, 7, 7])), threshold).events()
    assert collect_sorted(events_df, "probability", "quant") == [(0.85, 6.0)]


def test_supports_special_column_names_string_timestamps_and_no_member_column(spark):
    rows = [(1, 2, time, 40) for time in ("2007-01-01", "2007-01-02 06:00:00", "junk")]
    df = make_dataframe(
        spark, rows, "`geo.y` INT, `geo x` INT, `when` STRING, `t (°C)` INT"
    )
    binding = Binding("geo.y", "geo x", "when", member=None)
    assert run_lengths(
        DailySeries.from_observations(df, ["t (°C)"], binding=binding)
    ) == [2]
    with pytest.raises(ValueError, match="no column humidity"):
        DailySeries.from_observations(df, ["humidity"], binding=binding)


def test_empty_input_produces_no_events(spark):
    detection = detect(make_series(spark, []), PooledPercentile(0.9))
    assert detection.numbered_event_days().isEmpty()
