"""Since when each vertex has been reachable, in a graph that grew edge by edge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.operators.hops import BROADCAST_BYTES, COMPACT_EVERY
from hopgraph.session import SALT, checkpoint_sized, cut_lineage, keyed_cache, over_salts


def reachable_since(edges: DataFrame, source: str, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``(name, since)`` for every vertex but ``source`` that a directed path leads to from it.

    ``edges`` has ``name``, ``friend`` and ``added_at``.  A path exists once its latest edge does, so
    ``since`` is the least such time over all paths.  An edge counts from its earliest known time on;
    edges without any are left out.

    Each round passes on only the times that became earlier in the round before.  The edges are shuffled
    once, and a vertex with a third of them is spread over many partitions.
    """
    known = edges.where("name IS NOT NULL AND friend IS NOT NULL AND added_at IS NOT NULL AND name != friend")
    arcs = keyed_cache(known.groupBy("name", "friend").agg(F.min("added_at").alias("added_at")), "name", "friend")
    start = edges.sparkSession.range(1).select(F.lit(source).alias("name"), F.lit(None).cast("timestamp").alias("since"))
    found, size, nbytes = checkpoint_sized(start)
    rounds = [found.limit(0)]
    while size > 0:
        out = arcs.join(F.broadcast(found), "name") if nbytes <= broadcast_bytes else arcs.join(over_salts(found, arcs), ["name", SALT])
        # The source has no time, which greatest() leaves out.
        reached = (
            out.where(F.col("friend") != source)
            .groupBy(F.col("friend").alias("name")).agg(F.min(F.greatest("since", "added_at")).alias("since"))
        )
        before = _earliest(rounds).withColumnRenamed("since", "before")
        found, size, nbytes = checkpoint_sized(
            reached.join(before, "name", "left").where("before IS NULL OR since < before").select("name", "since")
        )
        rounds.append(found)
        if len(rounds) > COMPACT_EVERY:
            rounds = [cut_lineage(_earliest(rounds))]
    arcs.unpersist()
    return _earliest(rounds)


def _earliest(rounds: list[DataFrame]) -> DataFrame:
    every = rounds[0]
    for found in rounds[1:]:
        every = every.unionByName(found)
    return every.groupBy("name").agg(F.min("since").alias("since"))
