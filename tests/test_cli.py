import json
import shutil

import pytest

from spellgrid.cli import JOBS, STREAMS, main
from spellgrid.sources.csv_files import read_csv
from tests.support import write_data_dir, observations, series_rows, collect_sorted


@pytest.fixture
def options(spark, tmp_path, warehouse):
    rows = series_rows([1, 9, 9, 9, 9], start="2006-12-28")
    input_dir = write_data_dir(tmp_path, observations=observations(spark, rows))
    return ["--data", input_dir, "--database", warehouse.database]


def test_list_prints_all_jobs_and_streams_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(JOBS) + len(STREAMS)
    assert all(line.endswith(".") for line in lines)


def test_run_applies_config_overrides(spark, tmp_path, warehouse, options, capsys):
    config = tmp_path / "run.json"
    config.write_text(
        json.dumps({"var_col_name": "prect", "quant": 95, "output_table": "wet"})
    )
    with pytest.raises(SystemExit):
        main(["run", str(config), *options])
    assert "outside 0..1" in capsys.readouterr().err
    main(["run", str(config), *options, "--set", "quant=0.95"])
    main(["run", str(config), *options, "--set", "quant=0.95", "--overwrite"])
    assert (
        collect_sorted(spark.table(f"{warehouse.database}.wet"), "percentile")
        == [(95,)] * 4
    )


def test_job_accepts_parameters_and_exports_csv(spark, tmp_path, options):
    export_path = str(tmp_path / "export")
    overrides = ["--set", "period=[2006, 2006]", "--set", "level=5"]
    main(["job", "extremes_all_members", *options, *overrides, "--csv", export_path])
    assert (
        collect_sorted(read_csv(spark, export_path), "single_event_dur") == [(3,)] * 3
    )


def test_stream_reads_baseline_from_data_dir(spark, data_dir, tmp_path, warehouse):
    shutil.copy(f"{data_dir}/observation_feed.parquet", tmp_path)
    options = [
        "--data",
        data_dir,
        "--database",
        warehouse.database,
        "--set",
        "grain=year",
    ]
    main(["stream", "alerts", str(tmp_path), *options])
    alerts_df = spark.table(f"{warehouse.database}.alerts")
    assert alerts_df.count() == alerts_df.filter("climate_index >= quant").count() > 0
