"""Approximate counts and quantiles that stay cheap at any scale.

Distinct counts and per-vertex reach sizes use HyperLogLog sketches; reach sizes propagate
sketches along the edges one hop per round, as in the ANF method of Palmer, Gibbons and Faloutsos
(KDD 2002), so every vertex is estimated at once without a search per vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.operators.adjacency import out_degrees
from hopgraph.operators.hops import distinct_arcs
from hopgraph.session import SALT, cut_lineage, keyed_cache, over_salts

# log2 of HyperLogLog buckets per reach sketch: 10 gives about 3.3% relative standard error, so a
# 15% error is more than four standard errors away, while every vertex's sketch stays at most a
# few hundred bytes as it travels along the edges each hop.
REACH_LG_K = 10


def handles(edges: DataFrame, src: str = "name", dst: str = "friend") -> DataFrame:
    """Distinct non-null values of both endpoint columns, as ``vertex``."""
    return (
        edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("vertex"))
        .where(F.col("vertex").isNotNull())
    )


def approx_vertex_count(edges: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """One row: an estimate of the number of distinct non-null handles."""
    return handles(edges).agg(F.approx_count_distinct("vertex", relative_error).cast("bigint").alias("vertices"))


def approx_out_degree_quantiles(
    edges: DataFrame, probabilities=(0.5, 0.9, 0.99, 1.0), accuracy: int = 10000
) -> DataFrame:
    """``(probability, degree)``: approximate quantiles of distinct out-degree over all names."""
    probs = [float(p) for p in probabilities]
    q = out_degrees(edges).agg(
        F.percentile_approx("out_neighbours", probs, accuracy).alias("q")
    )
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"), F.col("q").alias("degree"))).alias("z")
    ).select(F.col("z.probability").cast("double").alias("probability"), F.col("z.degree").cast("bigint").alias("degree"))


def reach_size_estimate(
    edges: DataFrame, max_hops: int = 3, lg_k: int = REACH_LG_K, src: str = "name", dst: str = "friend"
) -> DataFrame:
    """``(name, reach)`` for every non-null name: estimated vertices within ``max_hops``, itself included.

    Round k holds, per name, a sketch of everything within k hops: its own sketch of round k-1
    merged with those of its friends.  The first round sketches the friends themselves, so friends
    without edges of their own need no sketch.  The edges are shuffled once for all rounds.  Estimates
    are clamped to [1, number of handles].
    """
    names = edges.where(F.col(src).isNotNull()).select(F.col(src).alias("name")).distinct()
    near = names.select("name", F.col("name").alias("friend"))
    arcs = keyed_cache(distinct_arcs(edges, src, dst), "friend", "name")
    if max_hops > 0:
        near = near.unionByName(arcs.select("name", "friend"))
    current = cut_lineage(near.groupBy("name").agg(F.hll_sketch_agg("friend", lg_k).alias("sketch")))
    for _ in range(1, max_hops):
        of_friends = over_salts(current.withColumnRenamed("name", "friend"), arcs)
        incoming = arcs.join(of_friends, ["friend", SALT]).select("name", "sketch")
        current = cut_lineage(incoming.unionByName(current).groupBy("name").agg(F.hll_union_agg("sketch", True).alias("sketch")))
    arcs.unpersist()
    n_handles = handles(edges, src, dst).distinct().count()
    estimate = F.hll_sketch_estimate("sketch")
    return current.select("name", F.least(F.greatest(estimate, F.lit(1)), F.lit(n_handles)).cast("bigint").alias("reach"))
