"""Exact quantiles for arbitrarily large groups.

Spark's ``percentile`` holds all distinct values of a group in one task's memory, and
``percentile_approx`` does not interpolate. This module locates each target rank with a histogram,
which supports map-side aggregation. A bin that contains a target rank is called a bracket.
Oversized brackets are split repeatedly, so only a bounded number of values is collected per rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellgrid.functions.sql import sql_columns
from spellgrid.functions.values import magnitude_bin
from spellgrid.operators.shards import SHARD, join_on_shards, shard_by
from spellgrid.scratch import stage

MAX_BRACKET_SIZE = 200_000

_BINS_PER_DOUBLING = 128
_BINS_PER_SPLIT = 1024
_RANK_SQL = "((n - 1) * probability)"


def quantiles_from_sorted(rows: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Compute quantiles from the ascending array ``ranked``, with one row per ``probability``.

    ``ranked`` is replaced by its size ``n``, and ``quant`` is interpolated linearly at the
    zero-based rank ``probability * (n - 1)``.
    """
    quant = _interpolation_sql(
        f"ranked[int(floor({_RANK_SQL}))]", f"ranked[int(ceil({_RANK_SQL}))]"
    )
    return rows.selectExpr(
        "*",
        "bigint(size(ranked)) AS n",
        f"explode({_double_array_sql(probabilities)}) AS probability",
    ).selectExpr("* EXCEPT (ranked)", f"{quant} AS quant")


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    *,
    packed: str | None = None,
    max_bracket_size: int = MAX_BRACKET_SIZE,
) -> DataFrame:
    """Return ``keys``, ``n``, ``probability`` and the linearly interpolated ``quant`` per group.

    Each input row has a single ``value``, or an array of values in the column named by ``packed``.
    Missing keys and values are ignored. ``rows`` is scanned at least twice.
    """
    adjacent_ranks = [
        f"{round_fn}((n - 1) * {float(p)!r}D)"
        for p in probabilities
        for round_fn in ("floor", "ceil")
    ]
    order_stats = order_statistics(
        rows, keys, adjacent_ranks, packed=packed, max_bracket_size=max_bracket_size
    )
    quant = _interpolation_sql("picks[2 * i]", "picks[2 * i + 1]")
    return _explode_probabilities(order_stats, keys, probabilities, quant)


def approximate_quantiles(
    rows: DataFrame, keys: Sequence[str], probabilities: Sequence[float], accuracy: int
) -> DataFrame:
    """Approximate :func:`exact_quantiles` in one pass, with rank error at most ``n / accuracy``."""
    estimates = F.expr(
        f"percentile_approx(value, {_double_array_sql(probabilities)}, {int(accuracy)})"
    )
    estimates_df = (
        rows.dropna(subset=[*keys, "value"])
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
    )
    return _explode_probabilities(estimates_df, keys, probabilities, "estimates[i]")


def order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    rank_exprs: Sequence[str],
    *,
    packed: str | None = None,
    max_bracket_size: int = MAX_BRACKET_SIZE,
) -> DataFrame:
    """Return ``keys``, the group size ``n`` and ``picks``, the values at the requested ranks.

    Ranks are zero-based SQL expressions in terms of ``n``. Ranks in the same bin share a bracket.
    """
    value_sql, max_value_sql = (
        (f"explode({packed})", f"array_max({packed})") if packed else ("value",) * 2
    )
    values = rows.selectExpr(*keys, f"{value_sql} AS x").dropna()
    bins = values.withColumn("bin", magnitude_bin(F.col("x"), _BINS_PER_DOUBLING))
    target_ranks_sql = ", ".join(
        f"({i} AS pick, bigint({r}) AS rank)" for i, r in enumerate(rank_exprs)
    )
    histogram = _build_histogram(bins, keys).selectExpr(
        "*", "total AS n", f"array({target_ranks_sql}) AS wanted"
    )
    brackets = stage(_filter_bins_by_rank(histogram, keys))

    def select_bracket_values(brackets_df: DataFrame) -> DataFrame:
        candidates = join_on_shards(rows, brackets_df, keys).filter(
            f"{max_value_sql} >= low"
        )
        return candidates.selectExpr(*brackets_df.columns, f"{value_sql} AS x").filter(
            "x BETWEEN low AND high"
        )

    bracket_keys = [*keys, "n", "wanted"]
    needs_split = f"low < high AND size > {max_bracket_size}"
    while not brackets.filter(needs_split).isEmpty():
        bins = select_bracket_values(brackets.filter(needs_split)).selectExpr(
            "*", f"floor((x - low) / (high - low) * {_BINS_PER_SPLIT}) AS bin"
        )
        refined_brackets = _filter_bins_by_rank(
            _build_histogram(bins, bracket_keys), keys
        )
        brackets = stage(
            brackets.filter(f"NOT ({needs_split})").unionByName(refined_brackets)
        )

    # Brackets whose values are all equal need no rescan: every rank in them has the same value.
    constant_brackets = brackets.filter("low = high").selectExpr("*", "low AS x")
    bracket_values = shard_by(
        select_bracket_values(brackets.filter("low < high")).unionByName(
            constant_brackets
        ),
        keys,
    )
    value_at_rank = "ranked[int(least(w.rank, size(ranked) - 1))]"
    return (
        bracket_values.groupBy(SHARD, *bracket_keys)
        .agg(F.expr("sort_array(collect_list(x)) AS ranked"))
        .selectExpr(
            SHARD,
            *keys,
            "n",
            f"transform(wanted, w -> (w.pick, {value_at_rank} AS x)) AS found",
        )
        .groupBy(SHARD, *keys, "n")
        .agg(F.expr("sort_array(flatten(collect_list(found))).x AS picks"))
        .drop(SHARD)
    )


def _double_array_sql(numbers: Sequence[float]) -> str:
    return f"array({', '.join(f'{float(number)!r}D' for number in numbers)})"


def _interpolation_sql(lower: str, upper: str) -> str:
    fraction = f"({_RANK_SQL} - floor({_RANK_SQL}))"
    return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {fraction})"


def _explode_probabilities(
    groups: DataFrame, keys: Sequence[str], probabilities: Sequence[float], quant: str
) -> DataFrame:
    """Return one row per group and probability; ``quant`` may use the probability index ``i``."""
    exploded_df = groups.selectExpr(
        "*", f"posexplode({_double_array_sql(probabilities)}) AS (i, probability)"
    )
    return exploded_df.selectExpr(*keys, "n", "probability", f"{quant} AS quant")


def _build_histogram(bins: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each bin's count (``size``), minimum (``low``) and maximum (``high``).

    ``below`` counts the values in lower bins, and ``total`` counts all values in the group.
    """
    partition_clause = f"PARTITION BY {', '.join(by)}"
    aggregates = sql_columns(size="count(*)", low="min(x)", high="max(x)")
    return (
        bins.groupBy(*by, "bin")
        .agg(*aggregates)
        .selectExpr(
            "*",
            f"sum(size) OVER ({partition_clause} ORDER BY low) - size AS below",
            f"sum(size) OVER ({partition_clause}) AS total",
        )
    )


def _filter_bins_by_rank(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the bins that contain ``wanted`` ranks, and make those ranks relative to their bin."""
    ranks_in_bin = "filter(wanted, w -> w.rank >= below AND w.rank < below + size)"
    relative_ranks = f"transform({ranks_in_bin}, w -> (w.pick AS pick, w.rank - below AS rank)) AS wanted"
    matching_bins = histogram.filter(f"size({ranks_in_bin}) > 0")
    return matching_bins.selectExpr(*keys, "n", relative_ranks, "size", "low", "high")
