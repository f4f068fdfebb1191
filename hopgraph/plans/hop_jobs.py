"""Hop-distance jobs over edge lists: CSV in, CSV out, and a round-by-round traversal trace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.functions.arrays import empty_string_array
from hopgraph.operators.adjacency import adjacency_list
from hopgraph.operators.hops import distinct_arcs, frontier_search, hop_distances
from hopgraph.operators.traversal import DONE, PENDING, READY
from hopgraph.sources.csv_files import read_csv_strings, write_csv

DISTANCE_SCHEMA = "name STRING, distance INT"


def hop_distances_csv(
    spark: SparkSession, edges_path: str, source: str, output_path: str, max_hops: int | None = 3
) -> DataFrame:
    """Read the edge CSV (header ``name,friend``), write ``name,distance`` rows as headerless CSV.

    The output folder is replaced.  Returns the written rows read back.
    """
    edges = read_csv_strings(spark, edges_path).select("name", "friend")
    write_csv(hop_distances(edges, source, max_hops), output_path, header=False)
    return read_csv_strings(spark, output_path, header=False, schema=DISTANCE_SCHEMA)


def round_trace(edges: DataFrame, source: str, rounds: int = 4) -> DataFrame:
    """State of every vertex after each round of a search whose source starts without a distance.

    One row per round r and vertex v, where v is a ``name`` value (null included) or lies within r
    hops.  h(v) is the fewest edges (at least one) from the source, so the source itself gets the
    length of its shortest cycle.  distance = h(v) once h(v) <= r; status is 2 for the seeded
    source and for h(v) < r, 1 for h(v) = r, else 0; connections is v's sorted neighbour list with
    parallel edges kept.  All rounds come from a single search: after round r a vertex h hops
    away is done if h < r, ready if h = r and pending otherwise.
    """
    arcs = distinct_arcs(edges)
    first = arcs.where(F.col("name") == F.lit(source)).select(F.col("friend").alias("name"))
    reached = frontier_search(arcs, first, first_distance=1, max_distance=rounds)
    listed = adjacency_list(edges).withColumn("_listed", F.lit(True))
    vertices = listed.join(reached.withColumnRenamed("distance", "_h"), "name", "full")
    r = F.col("round")
    h = F.col("_h")
    seeded_source = F.coalesce(F.col("_listed"), F.lit(False)) & (F.col("name") == F.lit(source))
    per_round = vertices.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round")
    ).where(F.col("_listed").isNotNull() | (h <= r))
    return per_round.select(
        r.cast("int").alias("round"),
        "name",
        F.when(h <= r, h).cast("int").alias("distance"),
        F.coalesce(F.col("connections"), empty_string_array()).alias("connections"),
        F.when(seeded_source | (h < r), F.lit(DONE))
        .when(h == r, F.lit(READY))
        .otherwise(F.lit(PENDING))
        .cast("int")
        .alias("status"),
    )


def round_trace_csv(spark: SparkSession, edges_path: str, source: str, rounds: int = 4) -> DataFrame:
    """:func:`round_trace` over an edge CSV with header ``name,friend``."""
    return round_trace(read_csv_strings(spark, edges_path).select("name", "friend"), source, rounds)


def round_status_counts(trace: DataFrame) -> DataFrame:
    """``(round, status, vertices)``: how many trace rows share each round and status."""
    return trace.groupBy("round", "status").agg(F.count(F.lit(1)).alias("vertices"))
