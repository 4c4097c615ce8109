"""Compute running totals without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from spellgrid.functions.sql import sql_columns


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block_key: Column,
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_before`` (sum over the group's preceding rows) and ``<col>_total`` per column.

    ``block_key`` splits each group into blocks and must be non-decreasing in ``order_cols`` order.
    Rows are summed within their block, so the group-wide window processes only one row per block.
    """
    blocked_df = df.withColumn("block", block_key)
    group_window = f"PARTITION BY {', '.join(keys)}" if keys else ""
    block_window = (
        f"PARTITION BY {', '.join([*keys, 'block'])} ORDER BY {', '.join(order_cols)}"
    )
    offsets = (
        blocked_df.groupBy(*keys, "block")
        .agg(*sql_columns(**{c: f"sum({c})" for c in sum_cols}))
        .selectExpr(
            *keys,
            "block",
            *[
                f"{_preceding_sum_sql(c, f'{group_window} ORDER BY block')} AS {c}_offset"
                for c in sum_cols
            ],
            *[f"sum({c}) OVER ({group_window}) AS {c}_total" for c in sum_cols],
        )
    )
    # The window already requires a shuffle by block, so the join shares that shuffle.
    return blocked_df.join(offsets.hint("shuffle_hash"), [*keys, "block"]).selectExpr(
        *df.columns,
        *[
            f"{c}_offset + {_preceding_sum_sql(c, block_window)} AS {c}_before"
            for c in sum_cols
        ],
        *[f"{c}_total" for c in sum_cols],
    )


def _preceding_sum_sql(col_name: str, window: str) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"coalesce(sum({col_name}) OVER ({window} {frame}), 0)"
