"""Deduplicate versioned records, keeping the latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellgrid.functions.values import parse_finite_number
from spellgrid.keys import SERIES, VARIABLES
from spellgrid.operators.observations import daily_means, split_by_key_validity

DAY_KEY = (*SERIES, "day")

_MIN_DELIVERY_ID = -(2**63)


def latest(rows: DataFrame, key: Sequence[str], version: Column | str) -> DataFrame:
    """Return the row with the highest version per key. Rows tied on version must be identical."""
    value_cols = [name for name in rows.columns if name not in key]
    return rows.groupBy(*key).agg(
        *[F.max_by(name, version).alias(name) for name in value_cols]
    )


def clean_deliveries(feed: DataFrame) -> DataFrame:
    """Return the deliveries with valid series keys and a ``day``, converting NaN to null."""
    valid_df, _ = split_by_key_validity(feed)
    return valid_df.select(
        *SERIES,
        F.to_date("time").alias("day"),
        "delivery_id",
        "received_at",
        *[
            parse_finite_number(F.col(variable)).alias(variable)
            for variable in VARIABLES
        ],
    )


def archive_versions(observations: DataFrame) -> DataFrame:
    """Return the archive's daily means in the schema expected by :func:`settle_days`."""
    metadata_cols = {
        "delivery_id": F.lit(None).cast("bigint"),
        "origin": F.lit("archive"),
    }
    return daily_means(observations).drop("source_rows").withColumns(metadata_cols)


def feed_versions(feed: DataFrame) -> DataFrame:
    """Return the feed's deliveries in the schema expected by :func:`settle_days`."""
    return (
        clean_deliveries(feed)
        .drop("received_at")
        .withColumn("origin", F.lit("inserted"))
    )


def settle_days(versions: DataFrame) -> DataFrame:
    """Merge versions into one row per series and day.

    The highest ``delivery_id`` overwrites both values, even with nulls. ``origin`` is ``archive``
    for archive-only days, ``inserted`` for feed-only days and ``updated`` otherwise.
    """
    version = F.coalesce("delivery_id", F.lit(_MIN_DELIVERY_ID))
    origin = (
        F.when(F.max("delivery_id").isNull(), "archive")
        .when(F.bool_or(F.col("origin") != "inserted"), "updated")
        .otherwise("inserted")
    )
    return versions.groupBy(*DAY_KEY).agg(
        *[F.max_by(variable, version).alias(variable) for variable in VARIABLES],
        F.max("delivery_id").alias("delivery_id"),
        origin.alias("origin"),
    )
