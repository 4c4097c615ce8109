import json

import pytest

from spellgrid import Binding, Mode, Period, RunConfig, Sweep

SETTINGS = {
    "var_col_name": ["prect", "trefhtmx", "prect"],
    "drop_nan": "FALSE",
    "select_positive": "TRUE",
    "lat_col_name": "y",
    "start_year": "2006",
    "end_year": 2055,
    "start_month": "06",
    "end_month": "8",
    "SELECT_ALL_TIME": "FALSE",
    "set_quantile": "NULL",
    "quant": [0.8, 0.91, 0.05],
    "duration_threshold": "4",
    "member_id": "NULL",
    "tablename": "archive_{variable}",
    "output_table": "results",
}


def make_config(**overrides):
    return RunConfig.from_json(json.dumps(SETTINGS | overrides))


def test_parses_numbers_and_booleans_from_strings():
    assert make_config() == RunConfig(
        Sweep(("prect", "trefhtmx"), (0.8, 0.85, 0.9)),
        target="results",
        source="archive_{variable}",
        mode=Mode.SINGLE_MEMBER,
        period=Period(2006, 2055, 6, 8),
        min_duration=4,
        binding=Binding(lat="y"),
        positive_only=True,
        period_label="2006-06-2055-8",
    )


def test_absolute_threshold_overrides_probability():
    sweep = make_config(set_quantile="35", quant="95").sweep
    assert (sweep.levels, sweep.probabilities) == ((35.0,), ())


def test_select_all_time_overrides_period():
    assert make_config(SELECT_ALL_TIME=True).period == Period()


def test_member_id_zero_disables_member_filter():
    assert make_config(member_id=0).sweep.member_filter is None
    assert list(make_config(member_id=[3, 12, 4]).sweep.member_filter) == [3, 7, 11]


def test_warns_about_unknown_keys(caplog):
    assert make_config(mdoe="baseline") == make_config()
    assert [record.getMessage().split(": ")[1] for record in caplog.records] == ["mdoe"]


def test_accepts_database_qualified_source_table():
    assert (
        make_config(tablename="archive.{variable}").source_of("prect")
        == "archive.prect"
    )


def test_overrides_take_precedence_over_json_values():
    config = RunConfig.from_json(json.dumps(SETTINGS), quant=0.99, mode="baseline")
    assert (config.sweep.probabilities, config.mode) == ((0.99,), Mode.BASELINE)


@pytest.mark.parametrize(
    ("changes", "reason"),
    [
        ({"quant": "95"}, "outside 0..1"),
        ({"quant": None}, "neither a probability"),
        ({"quant": [0.99, 0.994, 0.002]}, "share percentile 99"),
        ({"quant": [0.9, 0.99, 0], "set_quantile": 35}, "positive step"),
        ({"member_id": 1.5}, "whole number"),
        ({"var_col_name": None}, "variables must be"),
        ({"mode": "fastest"}, "mode"),
        ({"SQL_path": "merge.sql"}, "set mode"),
        ({"tablename": "archive..days"}, "table name"),
        ({"set_quantile": [0, 1e9, 1]}, "divide the ranges"),
        ({"end_month": 13}, "months"),
        ({"duration_threshold": 0}, "at least one day"),
        ({"select_positive": "maybe"}, "select_positive"),
        ({"output_table": "../elsewhere"}, "table name"),
        ({"output_table": None}, "table name"),
    ],
)
def test_rejects_invalid_config_with_descriptive_error(changes, reason):
    with pytest.raises(ValueError, match=reason):
        make_config(**changes)


@pytest.mark.parametrize("text", [None, "", '{"quant": ', "[]", "7"])
def test_rejects_input_that_is_not_a_json_object(text):
    with pytest.raises(ValueError, match="JSON"):
        RunConfig.from_json(text)
