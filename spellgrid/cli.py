"""Command-line interface for running a configuration, a built-in job or a stream."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from spellgrid import files, streaming
from spellgrid.config import RunConfig
from spellgrid.functions.dates import Period
from spellgrid.operators.observations import Binding
from spellgrid.operators.thresholds import Baseline
from spellgrid.plans import (
    archive,
    arrays,
    baselines,
    change,
    compound,
    csv_folders,
    ensembles,
    events,
    extremes,
    indices,
    job_log,
    result_tables,
    saved_configs,
    statistics,
    sweeps,
    thresholds,
)
from spellgrid.plans.common import DEFAULT_PROBABILITY
from spellgrid.runner import run
from spellgrid.scratch import staging_scope
from spellgrid.session import cluster_session, local_session
from spellgrid.sources.csv_files import export_csv
from spellgrid.sources.inputs import read_table
from spellgrid.sources.warehouse import Warehouse
from spellgrid.streaming.job import FILES_PER_BATCH

_JOB_MODULES = (
    extremes,
    sweeps,
    saved_configs,
    result_tables,
    baselines,
    thresholds,
    events,
    compound,
    change,
    indices,
    statistics,
    ensembles,
    csv_folders,
    arrays,
    archive,
    job_log,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    job.name: job
    for job in (
        streaming.DeliveryIngest,
        streaming.EnsembleMeans,
        streaming.EventTracker,
        streaming.ExceedanceAlerts,
        streaming.MonthlyExceedance,
        streaming.CsvIngest,
        streaming.JobMonitor,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for kind, registry in (("job", JOBS), ("stream", STREAMS)):
            for name, entry in registry.items():
                print(f"{kind} {name}: {inspect.getdoc(entry).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("spellgrid").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        local_session(args.local) if args.local else cluster_session()
    )
    try:
        with staging_scope(spark):
            args.action(args, Warehouse.open(spark, args.database, args.output))
    except ValueError as error:
        parser.exit(2, f"error: {error}\n")


def _run_config(args: argparse.Namespace, warehouse: Warehouse) -> None:
    spark = warehouse.spark
    text = files.read_bytes(spark, args.config).decode("utf-8-sig")
    config = RunConfig.from_json(text, **dict(args.set))
    run(config, _get_table_reader(args, spark), warehouse, args.overwrite)


def _run_job(args: argparse.Namespace, warehouse: Warehouse) -> None:
    job = JOBS[args.name]
    result_df = job(
        warehouse.spark, args.data, **_build_job_kwargs(job, args, warehouse)
    )
    if args.csv:
        export_csv(result_df, args.csv)
    elif args.parquet:
        result_df.write.parquet(args.parquet)
    else:
        result_df.show()


def _run_stream(args: argparse.Namespace, warehouse: Warehouse) -> None:
    job = STREAMS[args.name]
    kwargs = _build_job_kwargs(job, args, warehouse)
    if "threshold" in inspect.signature(job).parameters:
        baseline_df = _get_table_reader(args, warehouse.spark)(args.baseline)
        kwargs["threshold"] = Baseline(baseline_df, args.probability)
    job(**kwargs).start(
        args.folder, args.files_per_batch, args.every
    ).awaitTermination()


def _get_table_reader(
    args: argparse.Namespace, spark: SparkSession
) -> Callable[[str], DataFrame]:
    return partial(read_table, spark, args.data) if args.data else spark.table


def _build_job_kwargs(
    job: Callable, args: argparse.Namespace, warehouse: Warehouse
) -> dict[str, Any]:
    """Build kwargs from ``--set``, converting lists to ``Period`` or ``Binding`` where needed."""
    parameters = inspect.signature(job).parameters
    kwargs = {"warehouse": warehouse} if "warehouse" in parameters else {}
    for name, value in args.set:
        if name not in parameters:
            raise ValueError(f"{args.name} has no parameter {name}")
        param_type = type(parameters[name].default)
        kwargs[name] = param_type(*value) if param_type in (Period, Binding) else value
    return kwargs


def _assignment(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--database", default="spellgrid", help="database for stored results"
    )
    shared.add_argument(
        "--output", help="folder of that database, if it has to be created"
    )
    shared.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    shared.add_argument(
        "--set",
        type=_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="override a parameter; the value is read as JSON where possible",
    )

    parser = argparse.ArgumentParser(prog="spellgrid", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and streams")

    run_parser = subparsers.add_parser(
        "run", parents=[shared], help="run a JSON configuration"
    )
    run_parser.add_argument("config", help="path of the configuration")
    run_parser.add_argument(
        "--data", help="folder of input tables; without it, the catalog is used"
    )
    run_parser.add_argument(
        "--overwrite", action="store_true", help="replace the earlier results"
    )
    run_parser.set_defaults(action=_run_config)

    job_parser = subparsers.add_parser(
        "job", parents=[shared], help="run a ready-made job"
    )
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument("--data", required=True, help="folder of the input")
    export_group = job_parser.add_mutually_exclusive_group()
    export_group.add_argument(
        "--csv", help="write the result to this new folder as CSV"
    )
    export_group.add_argument(
        "--parquet", help="write the result to this new folder as Parquet"
    )
    job_parser.set_defaults(action=_run_job)

    stream_parser = subparsers.add_parser(
        "stream", parents=[shared], help="start or resume a stream"
    )
    stream_parser.add_argument("name", choices=STREAMS, metavar="NAME")
    stream_parser.add_argument("folder", help="folder in which files arrive")
    stream_parser.add_argument(
        "--every", help="keep polling at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream_parser.add_argument(
        "--data", help="folder of the baseline; without it, the catalog is used"
    )
    stream_parser.add_argument("--baseline", default="baseline_thresholds")
    stream_parser.add_argument("--probability", type=float, default=DEFAULT_PROBABILITY)
    stream_parser.set_defaults(action=_run_stream)
    return parser
