"""Maintenance and preview export jobs for partitioned result tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellgrid.audit import audit_partitions, repair_partitions
from spellgrid.config import Mode, RunConfig, Sweep
from spellgrid.functions.dates import Period
from spellgrid.functions.labels import percentile_label
from spellgrid.keys import SERIES, TEMPERATURE, VARIABLES
from spellgrid.operators.detection import detect
from spellgrid.operators.thresholds import Percentile
from spellgrid.plans.common import (
    FIRST_FIFTY_YEARS,
    run_in_folder,
    read_temperature_series,
)
from spellgrid.resume import list_member_ids
from spellgrid.scratch import stage, staging_scope
from spellgrid.sources.csv_files import export_csv
from spellgrid.sources.inputs import read_table
from spellgrid.sources.results import (
    ALL_MEMBERS,
    BY_MEMBER,
    EVENT_DAY_COLUMNS,
    with_result_columns,
)
from spellgrid.sources.warehouse import Table, Warehouse, create_small_dataframe


def result_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test a new catalog or file system by running a table lifecycle with real results.

    The table uses a dedicated database and is dropped at the end. Stage 1 creates it and appends
    two percentiles. Stage 2 repeats the create and appends the higher percentile again, duplicating
    its rows. Stage 3 overwrites that partition to remove the duplicates, and stage 4 truncates the
    other partition. Returns the row count per percentile after each stage.
    """
    lower_pct, higher_pct = 95, 98
    warehouse = Warehouse.fresh(spark)
    stage_counts = []

    def record_counts(stage_number: int, table: Table) -> None:
        row_counts = dict(table.read().groupBy("percentile").count().collect())
        stage_counts.extend(
            {
                "stage": stage_number,
                "percentile": pct,
                "stored_rows": row_counts.get(pct, 0),
            }
            for pct in (lower_pct, higher_pct)
        )

    with staging_scope(spark):
        threshold = Percentile(lower_pct / 100, higher_pct / 100)
        numbered = detect(
            read_temperature_series(spark, data_dir), threshold
        ).numbered_event_days()
        labelled = numbered.withColumn(
            "percentile", percentile_label(F.col("probability"))
        )
        event_days = stage(with_result_columns(labelled).select(*ALL_MEMBERS.columns))
        rerun_rows = event_days.filter(F.col("percentile") == higher_pct)

        table = warehouse.table("rehearsal", ALL_MEMBERS)
        table.append(event_days)
        record_counts(1, table)
        table.create()
        table.append(rerun_rows)
        record_counts(2, table)
        table.replace(rerun_rows)
        record_counts(3, table)
        table.empty_partition(percentile=lower_pct, event_kind=TEMPERATURE)
        record_counts(4, table)
        table.drop()
    return create_small_dataframe(spark, stage_counts).select(
        F.col("stage").cast("int"), F.col("percentile").cast("int"), "stored_rows"
    )


def result_table_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    percentiles: Sequence[int] = (95, 98),
    variables: Sequence[str] = VARIABLES,
    members: Sequence[int] | None = None,
    period: Period = FIRST_FIFTY_YEARS,
) -> DataFrame:
    """Audit a result table and repair duplicated, incomplete and missing partitions.

    The first run loads ``stored_results`` into ``audited_results``. Every combination of the given
    percentiles, variables and members is expected, by default with all observed members. Returns
    each partition's status before repair, and its row count, event count and mean value afterwards.
    """
    table = (warehouse or Warehouse.fresh(spark)).table("audited_results", BY_MEMBER)
    table.load_once(lambda: read_table(spark, data_dir, "stored_results"))
    observations = read_table(spark, data_dir, "observations")
    keys = list(BY_MEMBER.partition_by)
    members = list_member_ids(observations) if members is None else members
    combinations = product(percentiles, variables, members)
    expected_partitions = [
        dict(zip(keys, map(str, combination))) for combination in combinations
    ]
    findings = stage(audit_partitions(table, expected_partitions))
    repair_partitions(table, findings, observations, period)
    agg_exprs = [
        F.count("*").alias("final_rows"),
        F.count_distinct("group_id").alias("events"),
        F.avg("climate_index").alias("mean_value"),
    ]
    repaired_stats = table.read().groupBy(*keys).agg(*agg_exprs)
    return findings.join(repaired_stats, keys, "left").fillna(
        0, ["final_rows", "events"]
    )


def result_preview_export(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    probability: float = 0.99,
    rows: int = 1000,
    output: str | None = None,
) -> DataFrame:
    """Write all members' heat-wave days and export the table's first rows as one CSV file."""
    warehouse = warehouse or Warehouse.fresh(spark)
    output = warehouse.new_output(output, "preview.csv")
    sweep = Sweep.of(TEMPERATURE, probability)
    config = RunConfig(sweep, "previewed_extremes", mode=Mode.ALL_MEMBERS)
    results = run_in_folder(config, spark, data_dir, warehouse)
    preview = (
        results.select("member_id", *EVENT_DAY_COLUMNS)
        .orderBy(*SERIES, "time_list")
        .limit(rows)
    )
    return export_csv(preview, output)
