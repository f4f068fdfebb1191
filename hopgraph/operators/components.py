"""Weakly connected components by alternating large-star and small-star rounds.

This is the edge-rewriting method of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014): it needs O(log^2 n) rounds, not one per unit of graph diameter as label
propagation does, and every round is a few grouped minimums and joins.  Edges are kept as
``(hi, lo)`` pairs with ``hi > lo``.  At the fixed point every component is a star around its
least vertex, which becomes the label of all its members.

Hot vertices (a hub joined to a third of the graph, or the centre of a star that holds most of it)
appear only in grouped minimums, which combine map-side, and in joins against one row per vertex.
Those rows are checkpointed first: adaptive execution splits a hot vertex of a join only if both sides
come straight from a shuffle, not from an aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.session import cut_lineage


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the least vertex of u's closed neighbourhood."""
    both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least = cut_lineage(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
    # At most one row per edge; repeats are folded by the small-star step's final distinct.
    return (
        both.where(F.col("v") > F.col("u"))
        .join(least, "u")
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link u and every neighbour smaller than u to the least of them."""
    least = pairs.groupBy("hi").agg(F.min("lo").alias("m"))
    to_min = pairs.join(least, "hi").where(F.col("lo") != F.col("m")).select(
        F.col("lo").alias("hi"), F.col("m").alias("lo")
    )
    own = least.select("hi", F.col("m").alias("lo"))
    return to_min.unionByName(own).distinct()


def _is_star_forest(pairs: DataFrame) -> bool:
    """True when every ``hi`` has exactly one partner and no ``lo`` is itself a ``hi``.

    Then every component is a star around its least vertex, which is the algorithm's fixed point.
    One grouped aggregate decides it: per vertex, the number of pairs it leads and whether it
    is ever a partner.
    """
    roles = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("hi").alias("v"), F.lit(1).alias("leads"), F.lit(0).alias("partner")),
                F.struct(F.col("lo").alias("v"), F.lit(0).alias("leads"), F.lit(1).alias("partner")),
            )
        ).alias("r")
    ).select("r.*")
    per_vertex = roles.groupBy("v").agg(F.sum("leads").alias("leads"), F.max("partner").alias("partner"))
    bad = per_vertex.where((F.col("leads") > 1) | ((F.col("leads") >= 1) & (F.col("partner") == 1)))
    return bad.isEmpty()


def weak_components(edges: DataFrame, src: str = "name", dst: str = "friend") -> DataFrame:
    """``(name, component)`` for every non-null handle; the label is the component's least handle."""
    vertices = (
        edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    pairs = (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        .select(
            F.greatest(F.col(src), F.col(dst)).alias("hi"),
            F.least(F.col(src), F.col(dst)).alias("lo"),
        )
        .distinct()
    )
    # Each round reads the previous edge set several times, so every round is checkpointed: a
    # merely persisted chain would still be analysed as a plan that grows six-fold per round.
    pairs = cut_lineage(pairs)
    while not _is_star_forest(pairs):
        pairs = cut_lineage(_small_star(_large_star(pairs)))
    # In a star forest each "hi" has exactly one partner, the least vertex of its component.
    labels = pairs.select("hi", F.col("lo").alias("component"))
    return vertices.join(labels, vertices.name == labels.hi, "left").select(
        "name", F.coalesce(F.col("component"), F.col("name")).alias("component")
    )


def component_sizes(edges: DataFrame, src: str = "name", dst: str = "friend") -> DataFrame:
    """``(component, vertices, edges)``: members and distinct undirected edges per component, largest first.

    Edges are counted once per unordered pair of distinct endpoints (self-loops and repeats fold
    away) and assigned to the component of their lesser endpoint by a join on one row per vertex.
    """
    labels = cut_lineage(weak_components(edges, src, dst))
    vertices = labels.groupBy("component").agg(F.count(F.lit(1)).alias("vertices"))
    pairs = (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        .select(F.least(F.col(src), F.col(dst)).alias("name"), F.greatest(F.col(src), F.col(dst)).alias("other"))
        .distinct()
    )
    edge_counts = cut_lineage(pairs).join(labels, "name").groupBy("component").agg(F.count(F.lit(1)).alias("edges"))
    return (
        vertices.join(edge_counts, "component", "left")
        .select(
            "component",
            F.col("vertices").cast("bigint").alias("vertices"),
            F.coalesce(F.col("edges"), F.lit(0)).cast("bigint").alias("edges"),
        )
        .orderBy(F.col("vertices").desc(), F.col("component"))
    )
