"""Table-to-table steps of a breadth-first traversal over a state table.

State rows are ``(name, connections, distance, status)`` with status 0 pending, 1 ready (the
frontier) and 2 done.  A traversal round is: expand the ready rows into their neighbours, settle
the ready rows, and merge everything per name.  Because merging keeps the greatest status, a
done vertex is never expanded again, so cycles are harmless.

These steps let callers inspect, save and resume a traversal.  The hop-distance searches in
:mod:`hopgraph.operators.hops` answer distance questions without carrying neighbour lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgraph.functions.arrays import empty_string_array
from hopgraph.functions.choice import if_else, typed_null
from hopgraph.operators.adjacency import adjacency_set
from hopgraph.session import SALT, cut_lineage, keyed_cache, over_salts

PENDING, READY, DONE = 0, 1, 2
STATE_COLUMNS = ("name", "connections", "distance", "status")


def bfs_seed(edges: DataFrame, source: str, source_distance: int | None = 0) -> DataFrame:
    """Initial state: distinct neighbour lists, ``source`` ready at ``source_distance``, others pending."""
    return adjacency_set(edges).select(
        "name",
        "connections",
        if_else("name", source, typed_null("int") if source_distance is None else F.lit(source_distance).cast("int"), typed_null("int")).alias("distance"),
        if_else("name", source, READY, PENDING).cast("int").alias("status"),
    )


def bfs_expand(state: DataFrame, round_number: int) -> DataFrame:
    """Each neighbour of each ready row becomes ``(neighbour, [], round, ready)``; repeats kept."""
    return state.where(F.col("status") == READY).select(
        F.explode("connections").alias("name"),
        empty_string_array().alias("connections"),
        F.lit(round_number).cast("int").alias("distance"),
        F.lit(READY).cast("int").alias("status"),
    )


def bfs_settle(state: DataFrame) -> DataFrame:
    """Ready rows become done; every other row passes through unchanged."""
    return state.select(
        "name", "connections", "distance",
        if_else("status", READY, DONE, F.col("status")).cast("int").alias("status"),
    )


def bfs_merge(state: DataFrame) -> DataFrame:
    """One row per name: lists concatenated and sorted (nulls last), least distance, greatest status."""
    return state.groupBy("name").agg(
        F.array_sort(F.flatten(F.collect_list("connections"))).alias("connections"),
        F.min("distance").alias("distance"),
        F.max("status").alias("status"),
    )


def bfs_round(state: DataFrame, round_number: int) -> DataFrame:
    """One round: merge the expansion and the settled state."""
    return bfs_merge(bfs_expand(state, round_number).unionByName(bfs_settle(state)))


def bfs_advance(state: DataFrame, rounds: int = 3, first_round: int = 1) -> DataFrame:
    """Run ``rounds`` rounds numbered from ``first_round``; returns the state after the last one.

    The first round merges the neighbour lists of every name, which never change after it.  Later
    rounds carry only distance and status and look neighbours up in arcs that stay where they are; the
    lists are joined to the last round.  Each round is checkpointed, so the next one reads a finished table.
    """
    current = state.select(*STATE_COLUMNS)
    if rounds <= 0:
        return bfs_merge(current)
    merged = cut_lineage(bfs_round(current, first_round))
    labels = merged
    if rounds > 1:
        arcs = neighbour_arcs(merged)
        for i in range(first_round + 1, first_round + rounds):
            labels = cut_lineage(label_round(labels, arcs, i))
        arcs.unpersist()
    return with_connections(labels, merged)


def _key(name: str) -> Column:
    """``name`` as a key that is never null, so that rows without a name meet in a plain join."""
    return F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit(""))


def neighbour_arcs(merged: DataFrame) -> DataFrame:
    """Cached ``(key, friend)`` rows of the ``merged`` neighbour lists for :func:`label_round`."""
    return keyed_cache(merged.select(_key("name").alias("key"), F.explode("connections").alias("friend")), "key", "friend")


def label_round(labels: DataFrame, arcs: DataFrame, round_number: int) -> DataFrame:
    """One round on ``(name, distance, status)``; only the ready names move to the ``arcs``."""
    ready = labels.where(F.col("status") == READY).select(_key("name").alias("key"))
    reached = arcs.join(over_salts(ready, arcs), ["key", SALT]).select(
        F.col("friend").alias("name"), F.lit(round_number).cast("int").alias("distance"), F.lit(READY).alias("status")
    )
    settled = labels.select("name", "distance", if_else("status", READY, DONE, F.col("status")).cast("int").alias("status"))
    return (
        reached.unionByName(settled)
        .groupBy("name").agg(F.min("distance").alias("distance"), F.max("status").alias("status"))
    )


def with_connections(labels: DataFrame, merged: DataFrame) -> DataFrame:
    """State rows of ``labels`` with the neighbour lists of ``merged``; names new since then have none."""
    lists = merged.select(F.col("name").alias("_name"), "connections")
    found = labels.select("name", "distance", "status").join(lists, F.col("name").eqNullSafe(F.col("_name")), "left")
    return found.select("name", F.coalesce("connections", empty_string_array()).alias("connections"), "distance", "status")


def next_round(state: DataFrame) -> DataFrame:
    """One-row frame holding 1 + the greatest non-null distance of ``state`` (1 if there is none)."""
    return state.agg((F.coalesce(F.max("distance"), F.lit(0)) + 1).cast("int").alias("first_round"))
