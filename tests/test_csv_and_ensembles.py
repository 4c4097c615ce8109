import pytest

from spellgrid import DailySeries
from spellgrid.operators.ensemble import (
    detect_heat_waves_in_means,
    pivot_members,
    quantile_per_model,
    row_means,
)
from spellgrid.plans import csv_folders, ensembles
from spellgrid.sources.csv_files import WideCsv, export_csv, read_csv
from spellgrid.sources.warehouse import table_name
from tests.support import (
    NAN,
    at,
    write_data_dir,
    make_dataframe,
    observations,
    series_rows,
    collect_sorted,
)

WIDE_SCHEMA = "lat DOUBLE, lon DOUBLE, time STRING, `run 1.a` DOUBLE, `模式` DOUBLE"

# Synthetic test files, with intentionally malformed content.
FILES = {
    "a +1%.csv": (
        '\ufeff\r\n"time","Run Ó",lon,lat,b\r\n'
        '2006-01-01,"300.5",2,1,NA\r\n'
        "\r\n"
        '"time","Run Ó",lon,lat,b\r\n'
        "2006-02-30,300,2,1,301\r\n"
        "2006-01-02,300,2,,301\r\n"
        "2006-01-02,300,2,1\r\n"
        "2006-01-02,300,2,1\r\n"
        "2006-01-02 00:00:00,300,2,1,301"
    ),
    "b.csv": "lat,lon,time,c\n1,2,2006-01-03,300.5\n1,2,2006-01-04,*****\n",
    "header only.csv": "lat,lon,time,c\n",
    "blank.csv": "\n\n",
    "headless.csv": "1,2,2006-01-03,300\n",
}


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path)


def test_scan_uses_per_file_headers_and_quarantines_malformed_lines(
    spark, folder, warehouse
):
    assert collect_sorted(csv_folders.scan_csv(spark, folder, warehouse)) == [
        ("a +1%.csv", 1, 2, at("2006-01-01"), "Run Ó", 300.5),
        ("a +1%.csv", 1, 2, at("2006-01-01"), "b", None),
        ("a +1%.csv", 1, 2, at("2006-01-02"), "Run Ó", 300),
        ("a +1%.csv", 1, 2, at("2006-01-02"), "b", 301),
        ("b.csv", 1, 2, at("2006-01-03"), "c", 300.5),
        ("b.csv", 1, 2, at("2006-01-04"), "c", None),
    ]
    assert collect_sorted(spark.table(f"{warehouse.database}.rejected_lines")) == [
        ("a +1%.csv", '"time","Run Ó",lon,lat,b', "repeated header", 1),
        ("a +1%.csv", "2006-01-02,300,2,,301", "bad coordinates", 1),
        ("a +1%.csv", "2006-01-02,300,2,1", "wrong number of fields", 2),
        ("a +1%.csv", "2006-02-30,300,2,1,301", "bad time", 1),
        ("headless.csv", "1,2,2006-01-03,300", "no header", 1),
    ]


def test_ledger_includes_files_without_data(spark, folder):
    ledger_df = WideCsv(spark, folder).ledger()
    assert collect_sorted(
        ledger_df, "file_name", "good_lines", "bad_lines", "max_mean"
    ) == [
        ("a +1%.csv", 2, 5, 300.5),
        ("b.csv", 2, 0, 300.5),
        ("blank.csv", 0, 0, None),
        ("header only.csv", 0, 0, None),
        ("headless.csv", 0, 1, None),
    ]


def test_heat_wave_spans_multiple_files(spark, folder):
    metrics_df = csv_folders.csv_heat_wave_metrics(spark, folder)
    assert collect_sorted(metrics_df) == [(1, 2, 300.5, 0.1, 0.3, 300.5)]


def test_file_split_across_partitions_uses_single_header(spark, tmp_path):
    lines = [f"{n},2,2006-01-01,{n}" for n in range(60_000)]
    (tmp_path / "large.csv").write_text(
        "\n".join(["m,lon,time,lat", *lines, "lat,lon,time,x"])
    )
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 1
    wide_csv = WideCsv(spark, str(tmp_path))
    assert wide_csv.values().filter("model = 'm' AND value = lat").count() == len(lines)
    assert collect_sorted(wide_csv.rejected(), "line") == [("lat,lon,time,x",)]


def test_wide_table_round_trips_through_csv_and_supports_row_means(spark, tmp_path):
    cell = (0.1 + 0.2, 1e-9)
    rows = series_rows([1 / 3, 2], key=(1, *cell)) + series_rows(
        [None, 4], key=(2, *cell)
    )
    wide_df = pivot_members(
        DailySeries.from_observations(observations(spark, rows)), [1, 2, 3]
    )
    assert collect_sorted(export_csv(wide_df, str(tmp_path / "wide"))) == [
        (*cell, "2006-01-01", 1 / 3, None, None),
        (*cell, "2006-01-02", 2, 4, None),
    ]
    means_df = row_means(read_csv(spark, str(tmp_path / "wide")))
    assert collect_sorted(means_df) == [
        (*cell, at("2006-01-01"), 1 / 3),
        (*cell, at("2006-01-02"), 3),
    ]


def test_quantile_per_model_handles_special_column_names_and_keeps_all_null_cells(
    spark,
):
    rows = [(0, 0, "junk", 1, None), (0, 0, None, 3, NAN)]
    rows += [(0, 1, "", None, None), (None, 0, "", 5, 5)]
    quantiles_df = quantile_per_model(make_dataframe(spark, rows, WIDE_SCHEMA), 0.5)
    assert quantiles_df.columns == ["lat", "lon", "run 1.a", "模式"]
    assert collect_sorted(quantiles_df) == [(0, 0, 2, None), (0, 1, None, None)]


def test_requires_exactly_one_threshold_source(spark):
    means_df = row_means(make_dataframe(spark, [], WIDE_SCHEMA))
    for kwargs in ({}, {"probability": 0.9, "thresholds": means_df}):
        with pytest.raises(ValueError, match="exactly one"):
            detect_heat_waves_in_means(means_df, **kwargs)


def test_ensemble_jobs_write_thresholds_and_per_model_metric_tables(
    spark, tmp_path, warehouse
):
    rows = [(0, 0, f"2006-01-0{day}", 4, 6) for day in (3, 1, 2)] + [
        (0, 1, "2006-01-01", 7, None)
    ]
    input_dir = write_data_dir(
        tmp_path, ensemble_wide=make_dataframe(spark, rows, WIDE_SCHEMA)
    )
    event_days = collect_sorted(
        ensembles.ensemble_heat_waves(spark, input_dir, warehouse)
    )
    thresholds_df = spark.table(f"{warehouse.database}.ensemble_thresholds")
    assert collect_sorted(thresholds_df) == [(0, 0, 5), (0, 1, 7)]

    assert collect_sorted(
        ensembles.save_thresholds(spark, input_dir, warehouse)
    ) == collect_sorted(thresholds_df)
    csv_path = warehouse.path("cell_thresholds.csv")
    assert (
        collect_sorted(
            ensembles.heat_waves_given_thresholds(spark, input_dir, csv_path)
        )
        == event_days
    )

    models = "model v1.2", "model v1-2"
    for model in models:
        ensembles.annual_cell_metrics(
            spark, input_dir, warehouse, model_name=model, years=2
        )
    for metric, value in (("frequency", 0.5), ("total_dur", 1.5), ("intensity", 5)):
        for model in models:
            metric_df = spark.table(
                f"{warehouse.database}.{table_name(f'annual_{metric}', model)}"
            )
            assert metric_df.first().asDict() == {"lat": 0, "lon": 0, model: value}

    report = ensembles.metrics_report(spark, input_dir, variable="tas").collect()
    assert [(row.datetime.day, row.tas) for row in report] == [(1, 5), (2, 5), (3, 5)]
