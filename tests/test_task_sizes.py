"""Jobs scale their task count with input size and return the same rows when they do."""

import math
import uuid
from contextlib import ExitStack

import pyarrow.parquet as pq
import pytest

from spellgrid import detect, sizing
from spellgrid.config import RunConfig, Sweep
from spellgrid.plans import archive, indices, statistics, sweeps, thresholds
from spellgrid.runner import Run, stage_shared_sources
from spellgrid.session import temporary_setting
from tests.support import collect_sorted

TASKS = 20
# These must be lowered for Spark to split the small files and shuffles used in tests.
MIN_SIZE_CONFIG_KEYS = (
    "spark.sql.files.openCostInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create a data directory of 60 synthetic series with heat waves, dry spells and gaps."""
    path = tmp_path_factory.mktemp("archive")
    days = spark.range(60 * 300).filter("id % 97 > 0")
    observations = days.selectExpr(
        "id div 300 % 2 + 1 AS member_id",
        "double(id div 600) AS lat",
        "0D AS lon",
        "CAST(date_add(DATE '2054-08-01', int(id % 300)) AS TIMESTAMP_NTZ) AS time",
        "rint(300 + 9 * sin(id / 5)) + hash(id) % 3 AS trefhtmx",
        "if(id % 40 < 20, 0D, id % 40) AS prect",
    )
    series = observations.select("member_id", "lat", "lon").distinct()
    tables = {
        "observations": observations,
        "observations_trefhtmx": observations.drop("prect"),
        "observations_prect": observations.drop("trefhtmx"),
        "observation_feed": observations.filter("day(time) = 20").selectExpr(
            "xxhash64(*) AS delivery_id",
            "time AS received_at",
            "* EXCEPT (time)",
            "time + INTERVAL 20 DAYS AS time",
        ),
        "baseline_thresholds": series.selectExpr(
            "*",
            "'trefhtmx' AS event_kind",
            "stack(3, 0.8D, 304D, 0.9D, 306D, 0.98D, 308D) AS (percentile, quant)",
        ),
    }
    for name, df in tables.items():
        # Match a real archive's compression so the files are smaller than their shuffle data.
        pq.write_table(
            df.toArrow(),
            path / f"{name}.parquet",
            row_group_size=500,
            compression="zstd",
            use_dictionary=False,
            write_statistics=False,
            column_encoding={"time": "DELTA_BINARY_PACKED"},
        )
    return path


@pytest.fixture
def split_stages(spark, folder, monkeypatch):
    """Return a function that counts a job's highly parallel stages on a simulated large input.

    It also checks that the rows match a default run and the Spark config is left unchanged.
    """
    sc = spark.sparkContext
    input_bytes = (folder / "observations.parquet").stat().st_size

    def count_parallel_stages(job):
        expected = collect_sorted(job(spark, str(folder)))
        job_group = uuid.uuid4().hex
        monkeypatch.setattr(sizing, "BYTES_PER_TASK", math.ceil(input_bytes / TASKS))
        with ExitStack() as stack:
            for key in MIN_SIZE_CONFIG_KEYS:
                stack.enter_context(temporary_setting(spark, key, "1"))
            sc.setLocalProperty("spark.jobGroup.id", job_group)
            stack.callback(sc.setLocalProperty, "spark.jobGroup.id", None)
            conf_before = spark.conf.getAll
            assert collect_sorted(job(spark, str(folder))) == expected != []
            assert spark.conf.getAll == conf_before
        tracker = sc.statusTracker()
        job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {
            stage_id for job_info in job_infos for stage_id in job_info.stageIds
        }
        stages = filter(None, map(tracker.getStageInfo, stage_ids))
        return sum(stage.numCompletedTasks >= 0.75 * TASKS for stage in stages)

    return count_parallel_stages


def test_baseline_sweep_parallelizes_scan_week_and_run_stages(split_stages):
    assert split_stages(sweeps.baseline_sweep) >= 3


def test_series_shared_across_configs_need_no_extra_shuffle(
    split_stages, warehouse, capsys
):
    def compute_metrics(spark, folder):
        def read_table(name):
            return spark.read.parquet(f"{folder}/{name}.parquet")

        configs = [
            RunConfig(Sweep.of("trefhtmx", level), "events") for level in (0.8, 0.9)
        ]
        run, _ = stage_shared_sources(
            [Run.prepare(config, read_table) for config in configs],
            read_table,
            warehouse,
        )
        metrics_df = detect(run.series, run.threshold).metrics()
        metrics_df.explain()
        assert "Exchange" not in capsys.readouterr().out
        return metrics_df

    assert split_stages(compute_metrics) >= 4


def test_dry_spells_parallelizes_scan_week_and_run_stages(split_stages):
    assert split_stages(indices.dry_spells) >= 3


def test_upsert_parallelizes_load_and_prefilters_stored_rows(split_stages, capsys):
    def upsert_and_explain(spark, folder):
        merged_df = archive.observations_upsert(spark, folder)
        merged_df.explain()
        return merged_df

    assert split_stages(upsert_and_explain) >= 3
    assert "filter_bits" in capsys.readouterr().out


def test_series_gaps_parallelizes_scan_week_and_day_stages(split_stages):
    assert split_stages(archive.series_gaps) >= 3


def test_forecast_parallelizes_scan_week_and_day_stages(split_stages):
    def run_forecast(spark, folder):
        forecast = statistics.event_persistence_forecast(spark, folder)
        return forecast.selectExpr("* EXCEPT (probability)", "round(probability, 4)")

    assert split_stages(run_forecast) >= 3


def test_calibration_parallelizes_scan_week_and_day_stages(split_stages):
    assert split_stages(thresholds.calibrate_threshold) >= 3


def test_sweep_parallelizes_scan_of_each_variable_table(split_stages):
    def run_sweep(spark, folder):
        return sweeps.sweep_per_variable_tables(spark, folder, probabilities=0.8)

    assert split_stages(run_sweep) >= 4


def test_sweep_summary_parallelizes_scan_and_event_stages(split_stages, monkeypatch):
    def fake_run_in_folder(_, spark, folder, *__):
        return spark.read.parquet(f"{folder}/observations.parquet").selectExpr(
            *(
                "'trefhtmx' AS event_kind",
                "90 AS percentile",
                "member_id",
                "lat",
                "lon",
            ),
            "double(unix_date(date(time)) div 3) AS group_id",
            "trefhtmx AS climate_index",
        )

    monkeypatch.setattr(sweeps, "run_in_folder", fake_run_in_folder)
    assert split_stages(sweeps.sweep_per_variable_tables) >= 2


def test_quality_report_parallelizes_scan_and_week_stages(split_stages):
    assert split_stages(archive.observation_quality_report) >= 2
