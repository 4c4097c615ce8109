import datetime
import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spellgrid.functions.dates import (
    Period,
    elapsed_seconds,
    noleap_date,
    noleap_day_of_year,
    parse_time,
)
from spellgrid.functions.labels import (
    normalize_probabilities,
    percentile_label,
    percentile_of,
)
from spellgrid.functions.ranges import expand_range_spec, expand_floats, expand_integers
from spellgrid.functions.sql import literal
from spellgrid.functions.values import (
    exceedance_flag,
    finite_number,
    magnitude_bin,
    row_mean,
)
from tests.support import NAN, at, make_dataframe, parse_date


def evaluate(spark, expression, rows, ddl):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0] for row in make_dataframe(spark, rows, ddl).select(expression).collect()
    ]


def test_ranges_exclude_stop_and_avoid_float_drift():
    assert expand_floats([0.8, 0.91, 0.05]) == (0.8, 0.85, 0.9)
    assert expand_floats([0.7, 0.8, 0.05]) == (0.7, 0.75)
    assert expand_floats("0.98") == (0.98,)
    assert [*expand_integers([[1, 35, 1], [101, 105, 1]])] == [
        *range(1, 35),
        *range(101, 105),
    ]
    assert [*expand_integers([[1, 4, 1], ["3", "6", "2"]])] == [1, 2, 3, 5]
    assert [*expand_integers([9, 9, 1])] == [*expand_integers([])] == []


@given(st.lists(st.tuples(st.integers(-9, 40), st.integers(-9, 40), st.integers(1, 6))))
def test_integer_ranges_match_builtin_set_semantics(ranges):
    members = expand_integers(ranges)
    expected = {n for bounds in ranges for n in range(*bounds)}
    assert (list(members), len(members)) == (sorted(expected), len(expected))
    assert (set(members.without(0)), 0 in members) == (expected - {0}, 0 in expected)


def test_large_member_range_is_not_materialized(spark):
    members = expand_integers([[1, "1e10", 2], [0, "1e10", 5]])
    assert len(members) == 6 * 10**9
    filtered_df = spark.range(-3, 8).filter(members.holds("id"))
    assert [row.id for row in filtered_df.collect()] == [0, 1, 3, 5, 7]


@given(st.integers(-50, 50), st.integers(-50, 50), st.integers(1, 9))
def test_float_range_matches_scaled_integer_range(start, stop, step):
    expected = tuple(value / 100 for value in range(start, stop, step))
    assert expand_floats([start / 100, stop / 100, step / 100]) == expected


@pytest.mark.parametrize(
    "spec",
    [
        [1, 12],
        [1, 5, 0],
        [5, 1, -1],
        "high",
        True,
        "NaN",
        "1e999",
        [[1, 2, 1], 3],
        {"a": 1},
    ],
)
def test_rejects_malformed_ranges(spec):
    with pytest.raises(ValueError):
        expand_range_spec(spec)


def test_percentile_labels_round_half_up_in_python_and_spark(spark):
    probabilities = [thousandths / 1000 for thousandths in range(1001)]
    expected = [(thousandths + 5) // 10 for thousandths in range(1001)]
    assert list(map(percentile_of, probabilities)) == expected
    assert (
        evaluate(spark, percentile_label(F.col("p")), probabilities, "p DOUBLE")
        == expected
    )


def test_rejects_duplicate_labels_without_materializing_range():
    with pytest.raises(ValueError, match="share percentile 0"):
        normalize_probabilities(expand_range_spec([0, 1, "1e-20"]))


def test_parse_time_accepts_only_valid_dates_in_supported_formats(spark):
    valid = ["2008-02-29", "2007-03-11 02:30:00"]
    invalid = [
        "2006-02-30",
        "2006-1-1",
        "2006",
        "2006-01-01T00:00:00",
        "2006-01-01\n",
        "",
        None,
    ]
    parsed = evaluate(spark, parse_time(F.col("t")), valid + invalid, "t STRING")
    assert parsed == [*map(at, valid), *[None] * len(invalid)]


def test_noleap_calendar_skips_leap_days(spark):
    start = parse_date("2004-01-01")
    days = [start + datetime.timedelta(days=n) for n in range(3000)]
    days = [day for day in days if (day.month, day.day) != (2, 29)]
    offsets = list(range(-730, len(days) - 730))
    assert evaluate(spark, noleap_date(F.col("o"), 2006), offsets, "o INT") == days
    days_of_year = evaluate(spark, noleap_day_of_year(F.col("d")), days, "d DATE")
    assert days_of_year == [offset % 365 + 1 for offset in offsets]


def test_period_filters_years_and_months_independently_with_month_wraparound(spark):
    inside = ["2006-01-01", "2006-12-01", "2007-02-28 23:00", "2007-12-31 23:59:59"]
    outside = ["2005-12-31 23:59:59", "2006-03-01", "2007-11-30", "2008-01-01"]
    winter = Period(2006, 2007, 12, 2)
    times = [at(text) for text in inside + outside]
    actual = evaluate(spark, winter.contains(F.col("t")), times, "t TIMESTAMP_NTZ")
    assert actual == [True] * 4 + [False] * 4
    assert winter.label == "2006-12-2007-2"


@pytest.mark.parametrize("bounds", [(2010, 2006), (2006, 2010, 0, 12), (0, 2010)])
def test_rejects_invalid_periods(bounds):
    with pytest.raises(ValueError):
        Period(*bounds)


def test_elapsed_seconds_includes_days_and_ignores_dst(spark):
    rows = [
        (at("2023-03-11 12:00"), at("2023-03-13 12:00:00.25")),
        (at("2023-01-02"), None),
    ]
    seconds = elapsed_seconds(F.col("a"), F.col("b"))
    assert evaluate(spark, seconds, rows, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ") == [
        172800.25,
        None,
    ]


def test_row_mean_skips_missing_values(spark):
    rows = [(300, 302, 304), (300, None, 303), (300, NAN, 302), (None, NAN, None)]
    mean = row_mean([F.col(name) for name in "abc"])
    assert evaluate(spark, mean, rows, "a DOUBLE, b DOUBLE, c DOUBLE") == [
        302,
        301.5,
        301,
        None,
    ]


def test_finite_number_parses_only_finite_decimal_strings(spark):
    texts = [
        "1.5",
        "-2e1",
        ".5",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x1p3",
        "*****",
        "",
        None,
    ]
    parsed = evaluate(spark, finite_number(F.col("t")), texts, "t STRING")
    assert parsed == [1.5, -20, 0.5, *[None] * 8]


def test_exceedance_flag_is_zero_when_value_or_threshold_is_missing(spark):
    rows = [(5, 5), (4, 5), (NAN, 5), (None, 5), (5, None), (NAN, NAN)]
    flag = exceedance_flag(F.col("v"), F.col("q"))
    assert evaluate(spark, flag, rows, "v DOUBLE, q DOUBLE") == [1, 0, 0, 0, 0, 0]


def test_magnitude_bins_preserve_order_across_double_range(spark):
    values = [
        -math.inf,
        -1e300,
        -1.0,
        -5e-324,
        0.0,
        5e-324,
        1e-8,
        1.0,
        300.0,
        1e300,
        math.inf,
    ]
    bins = evaluate(spark, magnitude_bin(F.col("v"), 256), values, "v DOUBLE")
    assert bins == sorted(set(bins))


def test_string_literal_escapes_quotes_and_backslashes(spark):
    text = "it's a \\' trap \\"
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text
