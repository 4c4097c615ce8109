"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Documents are aggregated into cells, one per combination of values. Iterative proportional fitting
(raking) scales the cell weights to each dimension's targets in turn, and each document is then
sampled with its cell's probability. Only built-in functions are used, and cells stay distributed.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellgrid.llm.frames import LookupTable, SizedTable, unique_column_name, tidy

# Target shares by value, or an exponent from 0 (uniform) to 1 (the corpus distribution).
Target = Mapping[str | None, float] | float

_log = logging.getLogger(__name__)


def token_count(text: Column | str) -> Column:
    """Count whitespace-separated words plus one end token. Null is treated as empty text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def keyword_topic(
    text: Column | str, lexicon: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first topic with a keyword in the text, or ``default`` if none matches."""
    topic_matches = [
        F.when(F.contains(text, F.lit(keyword)), topic)
        for topic, keywords in lexicon.items()
        for keyword in keywords
    ]
    return F.coalesce(*topic_matches, F.lit(default))


@tidy
def rake(
    documents: DataFrame,
    targets: Mapping[str, Target],
    tokens: Column | str,
    fraction: float,
    tolerance: float = 1e-3,
    max_sweeps: int = 100,
) -> DataFrame:
    """Calibrate each cell's ``probability`` so that a sample contains ``fraction`` of all tokens.

    ``targets`` has one entry per column to balance; values are compared as strings. Explicit shares
    are normalised over the observed values, and unlisted values get zero. Null is its own category,
    and null token counts are treated as zero. There is no oversampling: a value with too few tokens
    is kept in full and stays below its target. Raking converges when a sweep reallocates at most
    ``tolerance`` of the sample. Returns the columns as a struct ``cell``, with its ``tokens``.
    """
    if not targets or not 0 < fraction <= 1:
        raise ValueError("there must be targets, and a fraction above 0 and at most 1")
    token_sum = F.coalesce(F.sum(tokens), F.lit(0)).alias("tokens")
    cells_df = SizedTable(
        documents.groupBy(_cell_key(targets).alias("cell")).agg(token_sum)
    ).table
    budget = fraction * (cells_df.agg(F.sum("tokens")).first()[0] or 0)

    weights_df = cells_df.withColumn("weight", F.lit(float(fraction)))
    for index, (column, target) in enumerate(targets.items()):
        shares_df = _marginal_totals(cells_df, column, F.col("tokens")).withColumn(
            "margin", _target_share(target)
        )
        scale = budget / (shares_df.agg(F.sum("margin")).first()[0] or 1)
        joined_df = _join_marginal_totals(weights_df, shares_df, column)
        weights_df = joined_df.withColumn(
            f"target{index}", F.col("margin") * scale
        ).drop("margin")

    # Each step reads the cells twice, so materialize it to keep the query plan from doubling.
    weights_df = SizedTable(weights_df).table
    probability = F.least("weight", F.lit(1.0))
    for _ in range(max_sweeps):
        weights_df = weights_df.withColumn("before", probability)
        for index, column in enumerate(targets):
            marginals_df = _marginal_totals(
                weights_df, column, F.col("tokens") * probability
            )
            factor = F.coalesce(F.try_divide(f"target{index}", "margin"), F.lit(1.0))
            weight = F.col("weight") * factor
            raked_df = _join_marginal_totals(
                weights_df, marginals_df, column
            ).withColumn("weight", weight)
            weights_df = SizedTable(raked_df.drop("margin")).table
        delta = weights_df.agg(
            F.sum(F.col("tokens") * F.abs(probability - F.col("before")))
        ).first()[0]
        if (delta or 0) <= tolerance * budget:
            break
    else:
        _log.warning(
            "raking still moved %.3g of the sample in its last sweep", delta / budget
        )
    return weights_df.select("cell", "tokens", probability.alias("probability"))


def sample_mixture(
    documents: DataFrame, cells_df: DataFrame, seed: int = 0
) -> DataFrame:
    """Add each row's ``probability`` from the raked ``cells_df``, and a ``sampled`` flag.

    Existing columns with those names are replaced. The random draw is a hash of ``doc_id`` and
    ``seed``, so it is deterministic, and rows with the same id (including null) get the same draw.
    Rows with no matching cell are never sampled. Empty input produces empty output.
    """
    temp_col = unique_column_name(documents, "raked")
    join_key = _cell_key(cells_df.select("cell.*").columns)
    joined_df = LookupTable(cells_df, ["cell"]).attach(
        documents, [join_key], temp_col, "doc_id"
    )
    probability = F.coalesce(F.col(temp_col)["probability"], F.lit(0.0))
    draw = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(f"mixture {seed}")), 11) / 2**53
    )
    return joined_df.withColumns(
        {"probability": probability, "sampled": draw < probability}
    ).drop(temp_col)


def _cell_key(columns: Sequence[str]) -> Column:
    return F.struct(*[F.col(column).cast("string").alias(column) for column in columns])


def _marginal_totals(cells_df: DataFrame, column: str, amount: Column) -> DataFrame:
    return cells_df.groupBy(F.col("cell")[column].alias("value")).agg(
        F.sum(amount).alias("margin")
    )


def _join_marginal_totals(
    cells_df: DataFrame, marginals_df: DataFrame, column: str
) -> DataFrame:
    return cells_df.join(
        marginals_df, F.col("cell")[column].eqNullSafe(F.col("value"))
    ).drop("value")


def _target_share(target: Target) -> Column:
    if not isinstance(target, Mapping):
        return F.when(F.col("margin") > 0, F.pow("margin", float(target))).otherwise(
            0.0
        )
    if any(share < 0 for share in target.values()):
        raise ValueError("shares must not be negative")
    cases = [
        F.when(F.col("value").eqNullSafe(key), float(share))
        for key, share in target.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))
