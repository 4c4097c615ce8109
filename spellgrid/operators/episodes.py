"""Group events in neighbouring cells into regional episodes."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellgrid.keys import CELL, GRID_STEP
from spellgrid.scratch import stage


def build_episodes(events: DataFrame, max_distance: float = GRID_STEP) -> DataFrame:
    """Return one row per connected component of a member's events, identified by its first event.

    Two events are linked if they overlap by at least one day and their cells are at most
    ``max_distance`` degrees apart in both latitude and longitude.
    """
    events = stage(events.withColumn("node", F.monotonically_increasing_id()))
    labelled = events.join(
        connected_components(_link_events(events, max_distance)), "node", "left"
    )
    per_cell = labelled.groupBy(
        "member_id", F.coalesce("leader", "node").alias("episode"), *CELL
    )
    cell_stats = per_cell.agg(
        F.min("start_day").alias("start_day"),
        F.max("end_day").alias("end_day"),
        F.count("*").alias("events"),
        F.sum("duration").alias("cell_days"),
        F.max("peak").alias("peak"),
    )
    return (
        cell_stats.groupBy("member_id", "episode")
        .agg(
            F.min(F.struct("start_day", *CELL)).alias("first"),
            F.max("end_day").alias("end_day"),
            F.sum("events").alias("events"),
            F.count("*").alias("cells"),
            F.sum("cell_days").alias("cell_days"),
            F.max("peak").alias("peak"),
        )
        .select(
            "member_id", "first.*", "end_day", "events", "cells", "cell_days", "peak"
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with the ``leader`` of its component.

    Each iteration contracts every node into the neighbour with the lowest hash, using a new salt
    each time. This shrinks any graph, even a long chain, by a constant factor, so the number of
    iterations is logarithmic and each processes less data than the last. See Bögeholz, Brand and
    Todor, "In-database connected component analysis", ICDE 2020.
    """
    contractions: list[DataFrame] = []
    edges = stage(_normalize_edges(edges))
    while not contractions or not edges.isEmpty():
        endpoints = F.array("a", "b")
        neighbours = edges.select(
            F.explode(endpoints).alias("node"), endpoints.alias("ends")
        ).select("node", F.explode("ends").alias("neighbour"))
        min_hash_neighbour = F.min_by(
            "neighbour", F.xxhash64("neighbour", F.lit(len(contractions)))
        )
        leaders = stage(
            neighbours.groupBy("node").agg(min_hash_neighbour.alias("leader"))
        )
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            joined = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
            edges = joined.withColumn(endpoint, F.col("leader")).drop("leader")
        edges = stage(_normalize_edges(edges))

    labels = contractions.pop()
    for contraction in reversed(contractions):
        final_leaders = labels.toDF("leader", "final")
        labels = contraction.join(final_leaders, "leader", "left").select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") < F.col("b")).distinct()


def _link_events(events: DataFrame, max_distance: float) -> DataFrame:
    """Build edges between a member's events that overlap in time and lie within ``max_distance``.

    If two events overlap, one starts during the other. Each event is therefore joined only on its
    start day against the surrounding 3x3 tiles, matching at most one event per neighbouring cell.
    """

    def build_tile_key(row_offset: int, column_offset: int) -> Column:
        row, column = (
            F.floor(F.col(axis) / max_distance).cast("double") for axis in CELL
        )
        return F.struct(
            (row + row_offset).alias("row"), (column + column_offset).alias("column")
        )

    neighbour_tiles = F.array(
        *[build_tile_key(*offset) for offset in product((-1, 0, 1), repeat=2)]
    )
    cell = F.struct(*CELL)
    event_starts = events.select(
        "member_id",
        F.col("node").alias("a"),
        cell.alias("cell_a"),
        F.col("start_day").alias("day"),
        F.explode(neighbour_tiles).alias("tile"),
    )
    event_days = events.select(
        "member_id",
        F.col("node").alias("b"),
        cell.alias("cell_b"),
        F.explode(F.sequence("start_day", "end_day")).alias("day"),
        build_tile_key(0, 0).alias("tile"),
    )
    distance = F.greatest(
        *[F.abs(F.col("cell_a")[axis] - F.col("cell_b")[axis]) for axis in CELL]
    )
    # Force a sort-merge join: size estimates ignore exploded rows, so a broadcast is unsafe.
    candidate_pairs = event_starts.join(
        event_days.hint("merge"), ["member_id", "day", "tile"]
    )
    return candidate_pairs.filter(distance <= max_distance).select("a", "b")
