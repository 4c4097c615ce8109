import json
from collections import Counter
from dataclasses import replace
from itertools import product

import pytest

from spellgrid import Binding, Mode, RunConfig, Sweep, run
from spellgrid.config import parse_settings
from spellgrid.operators.grids import validate_configs, combinations
from spellgrid.plans import result_tables, saved_configs
from spellgrid.resume import ResumableSweep
from spellgrid.sources.inputs import SCHEMAS
from spellgrid.sources.warehouse import Table
from tests.support import (
    write_data_dir,
    make_dataframe,
    local_path,
    observations,
    series_rows,
    collect_sorted,
)

DAILY_VALUES = [1, 9, 0, 7, 8, 9, 2, 3, 6, 6, 6, 1]


@pytest.fixture(scope="module")
def archive(spark):
    rows = series_rows(DAILY_VALUES) + series_rows(
        DAILY_VALUES[::-1], key=(2, 0.0, 0.0)
    )
    return observations(spark, rows + series_rows([5], key=(0, 0.0, 0.0)))


def test_sweep_over_per_variable_tables_matches_single_run(archive, warehouse):
    tables = {
        "of_prect": archive.drop("trefhtmx"),
        "of_trefhtmx": archive.drop("prect"),
    }
    sweep = Sweep.of(["prect", "trefhtmx"], [0.5, 0.71, 0.2], members=[1, 3, 1])
    config = RunConfig(sweep, "swept", source="of_{variable}")
    sweep_table = run(config, tables.get, warehouse)
    assert len(sweep_table.partitions_of(sweep_table.read())) == 8

    single_config = replace(
        config, sweep=Sweep.of("prect", 0.7, members=2), target="single"
    )
    partition = {"percentile": "70", "event_kind": "prect", "member_id": "2"}
    assert collect_sorted(
        run(single_config, tables.get, warehouse).read()
    ) == collect_sorted(sweep_table.read([partition]))


def test_member_range_including_zero_adds_pooled_run(archive, warehouse):
    def run_for_members(members):
        sweep = Sweep.of("trefhtmx", 0.6, members=members)
        config = RunConfig(sweep, f"members_{members[0]}_to_{members[1]}")
        return run(config, lambda _: archive, warehouse).read()

    combined_df, pooled_df, per_member_df = map(
        run_for_members, ([0, 3, 1], [0, 1, 1], [1, 3, 1])
    )
    assert (
        collect_sorted(combined_df.filter("member_id > 0"), *per_member_df.columns)
        == collect_sorted(per_member_df)
        != []
    )
    assert (
        collect_sorted(combined_df.filter("member_id = 0").drop("member_id"))
        == collect_sorted(pooled_df)
        != []
    )


@pytest.mark.parametrize("mode", [Mode.ALL_MEMBERS, Mode.BASELINE])
def test_overwrite_replaces_only_matching_threshold(spark, archive, warehouse, mode):
    threshold_rows = [
        (1, 0.0, 0.0, "trefhtmx", 0.9, 6.0),
        (1, 0.0, 0.0, "trefhtmx", 0.98, 7.0),
    ]
    baseline_df = make_dataframe(spark, threshold_rows, SCHEMAS["baseline_thresholds"])

    def overwrite_and_count(threshold_index, source_df):
        *_, probability, level = threshold_rows[threshold_index]
        sweep = Sweep.of(
            "trefhtmx", probability, None if mode is Mode.BASELINE else level, 1
        )
        tables = {"observations": source_df, "baseline_thresholds": baseline_df}
        table = run(
            RunConfig(sweep, "kept", mode=mode), tables.get, warehouse, overwrite=True
        )
        return collect_sorted(table.read().groupBy("quant").count())

    assert overwrite_and_count(0, archive) == [(6, 6)]
    assert (
        overwrite_and_count(1, archive)
        == overwrite_and_count(1, archive)
        == [(6, 6), (7, 3)]
    )
    assert overwrite_and_count(0, archive.filter("trefhtmx < 5")) == [(7, 3)]
    assert overwrite_and_count(1, archive.filter("trefhtmx < 5")) == []


def test_appended_runs_keep_fixed_levels_separate_from_percentiles(archive, warehouse):
    for sweep in (Sweep.of("trefhtmx", 0.7), Sweep.of("trefhtmx", 0.7, levels=6)):
        table = run(
            RunConfig(sweep, "both", mode=Mode.ALL_MEMBERS),
            lambda _: archive,
            warehouse,
        )
    assert collect_sorted(table.read().groupBy("percentile").count()) == [
        (None, 12),
        (70, 6),
    ]


@pytest.mark.parametrize(
    "config",
    [
        RunConfig(Sweep.of("snow", 0.9), "never"),
        RunConfig(Sweep.of("prect", 0.9), "never", binding=Binding(lat="latitude")),
        RunConfig(Sweep.of("prect", 0.9, members=[9, 9, 1]), "never"),
    ],
)
def test_invalid_config_raises_without_creating_table(
    spark, archive, warehouse, config
):
    with pytest.raises(ValueError):
        run(config, lambda _: archive, warehouse)
    assert not spark.catalog.tableExists(f"{warehouse.database}.never")


def test_resumed_sweep_matches_uninterrupted_sweep(archive, warehouse, monkeypatch):
    sweep = Sweep.of("trefhtmx", [0.5, 0.71, 0.2])
    uninterrupted_sweep = ResumableSweep(archive, sweep, warehouse, "unbroken")
    assert uninterrupted_sweep.run() == 6

    interrupted_sweep = ResumableSweep(archive, sweep, warehouse, "stopped")
    original_replace = Table.replace

    def fail_mid_write_for_member_2(self, df, partitions):
        if df.filter("member_id = 2").isEmpty():
            return original_replace(self, df, partitions)
        self.append(df.limit(2))
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "replace", fail_mid_write_for_member_2)
        interrupted_sweep.run(members_per_step=2)
    completed_files = set(
        local_path(warehouse.folder).glob("stopped/*/*/member_id=1/*.parquet")
    )

    assert interrupted_sweep.run() == 2
    assert interrupted_sweep.run() == 0
    assert completed_files and all(path.exists() for path in completed_files)
    assert collect_sorted(interrupted_sweep.table.read()) == collect_sorted(
        uninterrupted_sweep.table.read()
    )


@pytest.fixture(scope="module")
def folder(spark, archive, tmp_path_factory):
    def serialize_settings(table_name, **settings):
        return json.dumps(
            {"var_col_name": "trefhtmx", "output_table": table_name} | settings
        )

    period = {
        "start_year": 2006,
        "start_month": "01",
        "end_year": 2006,
        "end_month": 12,
    }
    configs = [
        serialize_settings(
            "fixed", set_quantile=[6, 8, 1], quant=95, member_id=1, duration_threshold=3
        ),
        serialize_settings("fixed", set_quantile=[6, 8, 1], quant=95, member_id="1"),
        serialize_settings(
            "stored", quant=0.975, mode="baseline", duration_threshold=1, **period
        ),
        serialize_settings("nothing", quant=0.9, member_id=[9, 9, 1]),
        serialize_settings("unknown", quant=0.9, var_col_name="TREFHTMX"),
        serialize_settings("no_source", quant=0.9, tablename="missing"),
        None,
    ]
    baseline_rows = [(2, 0.0, 0.0, "trefhtmx", 0.98, 9.0)]
    return write_data_dir(
        tmp_path_factory.mktemp("configs"),
        observations=archive,
        run_configs=make_dataframe(
            spark, list(enumerate(configs, 1)), SCHEMAS["run_configs"]
        ),
        baseline_thresholds=make_dataframe(
            spark, baseline_rows, SCHEMAS["baseline_thresholds"]
        ),
    )


def test_grid_lists_combinations_and_stores_rejected_configs(spark, folder, warehouse):
    assert collect_sorted(saved_configs.parameter_grid(spark, folder, warehouse)) == [
        *[
            (config_id, 1, "trefhtmx", None, None, level, None)
            for config_id in (1, 2)
            for level in (6.0, 7.0)
        ],
        (3, None, "trefhtmx", 0.975, 98, None, "2006-01-2006-12"),
        (6, None, "trefhtmx", 0.9, 90, None, None),
    ]
    rejection_reasons = dict(
        spark.table(f"{warehouse.database}.rejected_configs").collect()
    )
    assert rejection_reasons.keys() == {5, 7}
    assert "unknown variable" in rejection_reasons[5] and "JSON" in rejection_reasons[7]


def run_config_checks(spark, *config_overrides):
    json_configs = [
        json.dumps({"var_col_name": "prect", "quant": 0.9} | override)
        for override in config_overrides
    ]
    return validate_configs(
        make_dataframe(spark, list(enumerate(json_configs)), SCHEMAS["run_configs"]),
        ["prect"],
    )


def test_grid_validation_and_expansion_match_single_run(spark):
    values = [
        "NULL",
        "high",
        True,
        -1,
        0.285,
        7,
        1e300,
        [],
        [1, 2],
        [0, 1, 0],
        [0, 1, -1],
    ]
    values += [[3, 3, 1], [-7, "2", 3], [[1, 5, 1], [3, 9, 2]], [[1, 2, 1], 3]]
    values += [[0.7, 0.8, 0.05], [1, 2.5, 7.5]]
    values += [
        [-0.25, 0.2, 0.1],
        [1e-8, 3.1e-8, 1e-8],
        [0, 1, 0.001],
        [0, None, 1],
        {"a": 1},
    ]
    config_overrides = [
        {key: value}
        for key in ("quant", "set_quantile", "member_id")
        for value in values
    ]
    config_overrides += [
        {"var_col_name": names} for names in (None, [], ["prect", "prect"], [["prect"]])
    ]
    expected_rows, rejected_ids = [], set()
    for config_id, override in enumerate(config_overrides):
        try:
            json_config = json.dumps({"var_col_name": "prect", "quant": 0.9} | override)
            sweep = Sweep.from_settings(parse_settings(json_config))
        except ValueError:
            rejected_ids.add(config_id)
            continue
        thresholds = [(p, None) for p in sweep.probabilities] + [
            (None, level) for level in sweep.levels
        ]
        for member, _, threshold in product(sweep.members, sweep.variables, thresholds):
            expected_rows.append((config_id, member or None, *threshold))
    configs_df = run_config_checks(spark, *config_overrides)
    assert {row.config_id for row in configs_df.collect() if row.reason} == rejected_ids
    grid_rows = collect_sorted(
        combinations(configs_df), "config_id", "member_id", "quant", "set_quantile"
    )
    assert Counter(grid_rows) == Counter(expected_rows)


def test_grid_expands_ten_million_members_without_python_udfs(spark):
    grid_df = combinations(run_config_checks(spark, {"member_id": [1, 10_000_001, 1]}))
    assert collect_sorted(grid_df.selectExpr("count(*)", "max(member_id)")) == [
        (10**7, 10**7)
    ]
    assert "Python" not in grid_df._jdf.queryExecution().executedPlan().toString()


def test_batch_runs_each_distinct_valid_config_once(spark, folder, warehouse):
    report_df = saved_configs.config_batch_run(spark, folder, warehouse)
    assert collect_sorted(report_df, "config_id", "status", "events", "event_days") == [
        (1, "done", 3, 9),
        (2, "repeat", 3, 9),
        (3, "done", 2, 2),
        (4, "empty", 0, 0),
        *[(config_id, "rejected", None, None) for config_id in (5, 6, 7)],
    ]
    assert spark.table(f"{warehouse.database}.fixed").count() == 9
    stored_df = spark.table(f"{warehouse.database}.stored")
    assert (
        collect_sorted(stored_df, "member_id", "percentile_period")
        == [(2, "2006-01-2006-12")] * 2
    )


def test_preview_exports_single_sorted_csv_with_header(spark, folder, warehouse):
    result_tables.result_preview_export(
        spark, folder, warehouse, probability=0.7, rows=4
    )
    (path,) = local_path(warehouse.path("preview.csv")).glob("*.csv")
    header, *lines = path.read_text().splitlines()
    assert header.startswith("member_id,lat,lon,time_list,")
    assert [line[:29] for line in lines] == [
        f"{member},0.0,0.0,2006-01-0{day} 00:00:00"
        for member, day in ((1, 4), (1, 5), (1, 6), (2, 7))
    ]


def test_export_to_existing_path_raises_without_creating_tables(
    spark, folder, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="exists already"):
        result_tables.result_preview_export(
            spark, folder, warehouse, output=str(tmp_path)
        )
    assert spark.catalog.listTables(warehouse.database) == []


def test_audit_repairs_only_corrupted_partitions_and_is_idempotent(
    spark, tmp_path, warehouse
):
    rows = [
        row
        for member in range(5)
        for row in series_rows(DAILY_VALUES, key=(member, 0.0, 0.0))
    ]
    source_df = observations(spark, rows)
    config = RunConfig(Sweep.of("trefhtmx", 0.5), "whole", mode=Mode.EACH_MEMBER)
    expected_df = run(config, lambda _: source_df, warehouse).read()
    incomplete_df = expected_df.filter(
        "member_id != 0 AND NOT (member_id = 1 AND day(time_list) = 4)"
    )
    conflicting_df = expected_df.filter("member_id = 2").withColumn(
        "quant", expected_df.quant + 1
    )
    orphaned_df = incomplete_df.filter("member_id = 1").withColumn(
        "member_id", expected_df.member_id + 8
    )
    corrupted_df = (
        incomplete_df.union(conflicting_df)
        .union(expected_df.filter("member_id = 3"))
        .union(orphaned_df)
    )
    folder = write_data_dir(
        tmp_path, observations=source_df, stored_results=corrupted_df
    )

    def run_audit():
        report_df = result_tables.result_table_audit(
            spark, folder, warehouse, [50], ["trefhtmx"]
        )
        return collect_sorted(report_df, "member_id", "status", "final_rows")

    expected_statuses = enumerate(
        ["missing", "incomplete", "conflicting", "doubled", "ok"]
    )
    assert run_audit() == [
        *[(member, status, 6) for member, status in expected_statuses],
        (9, "incomplete", 0),
    ]
    repaired_df = spark.table(f"{warehouse.database}.audited_results")
    assert collect_sorted(repaired_df) == collect_sorted(expected_df)
    assert run_audit() == [(member, "ok", 6) for member in range(5)]
    assert all(local_path(path).exists() for path in repaired_df.inputFiles())
