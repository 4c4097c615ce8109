"""Strategies for assigning thresholds to series.

Each strategy attaches a ``quant`` column to the series. Strategies with multiple levels add a key
that identifies the level, so a full threshold sweep runs as one query plan over one scan.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellgrid.functions.labels import percentile_of
from spellgrid.functions.values import exceedance_flag
from spellgrid.keys import CELL, SERIES
from spellgrid.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    quantiles_from_sorted,
)
from spellgrid.operators.series import DailySeries
from spellgrid.operators.shards import SHARD, join_on_shards
from spellgrid.scratch import stage

SKETCH_ACCURACY = 2000


class Threshold(ABC):
    @abstractmethod
    def attach(self, series: DailySeries) -> DailySeries:
        """Add the ``quant`` threshold column, dropping series that have no threshold."""

    def copies(self, below: bool = False) -> float:
        """Estimate how many levels a day may meet (at least 1). Used only for task sizing."""
        return 1


class Percentile(Threshold):
    """Exact per-series quantile thresholds, keyed by ``probability``."""

    def __init__(self, *probabilities: float) -> None:
        if not probabilities or not all(0 <= p <= 1 for p in probabilities):
            raise ValueError("give at least one probability, each between 0 and 1")
        self.probabilities = sorted({float(p) for p in probabilities})

    def table(self, series: DailySeries) -> DataFrame:
        """Return the thresholds: keys, daily value count ``n``, ``probability`` and ``quant``."""
        if group_keys := self._unbounded_pool(series):
            return exact_quantiles(
                series.weeks, group_keys, self.probabilities, packed="values"
            )
        ranked_df = series.gathered().ranked().drop(SHARD, "weeks")
        return quantiles_from_sorted(ranked_df, self.probabilities)

    def attach(self, series: DailySeries) -> DailySeries:
        if group_keys := self._unbounded_pool(series):
            series = series.staged(together=group_keys)
            weeks = join_on_shards(series.weeks, stage(self.table(series)), group_keys)
        else:
            series = series.gathered()
            series_quantiles = quantiles_from_sorted(
                series.ranked(), self.probabilities
            )
            weeks = series_quantiles.selectExpr("* EXCEPT (weeks)", "inline(weeks)")
        return series.with_weeks(weeks, "probability")

    def copies(self, below: bool = False) -> float:
        return max(sum(p if below else 1 - p for p in self.probabilities), 1)

    def _unbounded_pool(self, series: DailySeries) -> list[str] | None:
        """Return the quantile grouping keys, or None if the date range bounds the group size."""
        return None if series.is_bounded else list(series.keys)


class PooledPercentile(Percentile):
    """Exact quantiles of a cell's daily values across all members. Runs are still per member."""

    def _unbounded_pool(self, series: DailySeries) -> list[str]:
        return series.keys_without("member_id")


class ApproximatePercentile(Percentile):
    """Sketch-based per-series quantiles, with a rank error of at most ``n / accuracy``."""

    def __init__(self, *probabilities: float, accuracy: int = SKETCH_ACCURACY) -> None:
        super().__init__(*probabilities)
        self.accuracy = accuracy

    def table(self, series: DailySeries) -> DataFrame:
        """Return the thresholds. Sketches combine map-side, so series need not be co-located."""
        # Referencing every column keeps this branch's shuffles identical to the weeks branch's.
        days = series.days().dropna()
        return approximate_quantiles(
            days, series.grouping, self.probabilities, self.accuracy
        )

    def attach(self, series: DailySeries) -> DailySeries:
        # Run detection already requires partitioning by series, so the sketches and their join
        # reuse that shuffle. An equality condition on the keys would trigger another shuffle.
        series, series_key = series.gathered(), F.struct(*series.keys)
        estimates = (
            self.table(series)
            .withColumn("owners", F.array(series_key))
            .drop(*series.keys)
        )
        weeks = series.weeks.join(estimates.hint("shuffle_hash"), SHARD)
        weeks = weeks.filter(F.array_contains("owners", series_key)).drop("owners")
        return series.with_weeks(weeks, "probability")


class Absolute(Threshold):
    """Fixed thresholds in the variable's unit, keyed by ``quant`` itself."""

    def __init__(self, *levels: float) -> None:
        if not levels:
            raise ValueError("give at least one level")
        self.levels = sorted({float(level) for level in levels})

    def attach(self, series: DailySeries) -> DailySeries:
        levels = F.explode(F.lit(self.levels))
        return series.with_weeks(series.weeks.withColumn("quant", levels), "quant")

    def copies(self, below: bool = False) -> float:
        return len(self.levels)


class Given(Threshold):
    """A caller-supplied lookup table of ``keys`` and ``quant``. Unmatched series have no events."""

    def __init__(self, table: DataFrame, keys: Sequence[str] = CELL) -> None:
        self.keys = list(keys)
        self.thresholds = max_threshold_per_key(table, keys)

    def attach(self, series: DailySeries) -> DailySeries:
        return series.with_weeks(series.weeks.join(self.thresholds, self.keys))


class Baseline(Threshold):
    """Thresholds from a stored baseline table, keyed by ``probability``.

    Probabilities are rounded to two decimal places for lookup. Variable names and coordinates must
    match exactly; :func:`spellgrid.operators.baselines.audit_baseline_coverage` reports mismatches.
    """

    def __init__(self, baseline: DataFrame, *probabilities: float) -> None:
        rounded_probabilities = [
            percentile_of(probability) / 100 for probability in probabilities
        ]
        self.level_count = len(set(rounded_probabilities))
        matched_df = baseline.filter(F.col("percentile").isin(rounded_probabilities))
        self.thresholds = max_threshold_per_key(
            matched_df.withColumnRenamed("percentile", "probability"),
            ["event_kind", *SERIES, "probability"],
        )

    def attach(self, series: DailySeries) -> DailySeries:
        return series.with_weeks(self.join(series.weeks), "probability")

    def copies(self, below: bool = False) -> float:
        return max(self.level_count, 1)

    def join(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``quant`` by joining on ``event_kind`` and the series keys."""
        return join_on_shards(df, self.thresholds, ["event_kind", *SERIES])


def max_threshold_per_key(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to the highest valid ``quant`` per key to prevent join fan-out."""
    valid_df = table.dropna(subset=[*keys, "quant"])
    return valid_df.groupBy(*keys).agg(F.max("quant").alias("quant"))


def flag_against_quantiles(df: DataFrame, probability: float) -> DataFrame:
    """Compare each raw ``value`` with its series and cell quantiles, keeping all rows.

    Adds ``member_quant`` and ``cell_quant``, and the 0/1 flags ``member_hw`` and ``cell_hw``.
    """
    # Explode each value into two groups so that member and cell quantiles share the same scans.
    scopes_sql = "inline(array(('member' AS scope, member_id), ('cell' AS scope, 0L AS member_id)))"
    exploded_df = df.selectExpr(*CELL, "value", scopes_sql)
    quantiles = stage(exact_quantiles(exploded_df, ["scope", *SERIES], [probability]))
    for scope, keys in (("member", SERIES), ("cell", CELL)):
        quant_col = f"{scope}_quant"
        thresholds = quantiles.filter(F.col("scope") == scope).selectExpr(
            *keys, f"quant AS {quant_col}"
        )
        flag = exceedance_flag(F.col("value"), F.col(quant_col))
        df = df.join(stage(thresholds), list(keys), "left").withColumn(
            f"{scope}_hw", flag
        )
    return df
