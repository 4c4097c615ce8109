"""Build, merge and audit the table of baseline thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellgrid.functions.values import parse_finite_number
from spellgrid.keys import SERIES
from spellgrid.operators.series import DailySeries
from spellgrid.operators.thresholds import Percentile, max_threshold_per_key

BASELINE_KEY = (*SERIES, "event_kind", "percentile")


def compute_baseline(series: DailySeries, probabilities: Sequence[float]) -> DataFrame:
    """Compute the thresholds for each series, with ``percentile`` expressed as a fraction."""
    thresholds = Percentile(*probabilities).table(series)
    return thresholds.withColumnRenamed("probability", "percentile").select(
        *BASELINE_KEY, "quant"
    )


def merge_baseline(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the existing baseline, returning one row per key.

    ``origin`` records whether each row was ``kept``, ``updated`` or ``inserted``.
    """
    old, new = (
        max_threshold_per_key(df, BASELINE_KEY).withColumnRenamed("quant", name)
        for df, name in ((existing, "old"), (updates, "new"))
    )
    origin = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    return old.join(new, list(BASELINE_KEY), "full").select(
        *BASELINE_KEY, F.coalesce("new", "old").alias("quant"), origin.alias("origin")
    )


def audit_baseline_coverage(
    observations: DataFrame, baseline: DataFrame, variable: str, probability: float
) -> DataFrame:
    """Return a coverage ``status`` for each series in the observations or the baseline.

    ``unused`` thresholds match no observations. A baseline run silently drops series whose
    threshold is ``missing`` or ``unusable``, and uses the highest threshold on a ``conflict``.
    """
    observation_counts = observations.groupBy(*SERIES).agg(
        F.count("*").alias("observation_rows")
    )
    threshold_counts = (
        baseline.filter(
            (F.col("event_kind") == variable) & (F.col("percentile") == probability)
        )
        .groupBy(*SERIES)
        .agg(
            F.count("*").alias("threshold_rows"),
            F.count_distinct(parse_finite_number(F.col("quant"))).alias(
                "distinct_quants"
            ),
        )
    )
    status = (
        F.when(F.col("observation_rows") == 0, "unused")
        .when(F.col("threshold_rows") == 0, "missing")
        .when(F.col("distinct_quants") == 0, "unusable")
        .when(F.col("distinct_quants") > 1, "conflict")
        .otherwise("ok")
    )
    joined = observation_counts.dropna().join(
        threshold_counts.dropna(), list(SERIES), "full"
    )
    return joined.fillna(0).withColumn("status", status)
