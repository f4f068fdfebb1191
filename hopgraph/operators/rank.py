"""Stationary random-surfer scores (PageRank) of a directed graph by power iteration.

rank(v) = (1-d)/N + d * (S/N + sum over edges u->v of rank(u)/out(u)), where S is the summed rank
of vertices without out-edges (their mass is spread evenly).  Each iteration is one Spark job:
the contributions are a join of the edges with the current ranks and a grouped sum (combined
map-side, so a hub's in-edges cross the shuffle as partial sums).  The previous rank rides along
in the same row, so the convergence test needs no extra join; S and the largest relative change
come back as a single aggregate row.  Every iteration's table is checkpointed: it reads the
previous one twice, so without a cut the plan would double in size each iteration.

Iteration stops when no rank moves by more than ``tolerance`` relative to itself; the distance to
the exact solution is then at most about ``tolerance * d / (1 - d)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.session import SALT, cut_lineage, keyed_cache, over_salts, persist_now, reliable_cache


def page_rank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_iterations: int = 500,
) -> DataFrame:
    """``(vertex, rank)`` for every row of ``vertices`` (column ``vertex``).

    ``edges`` has ``src`` and ``dst`` columns; duplicates are removed.  Iteration stops once no
    rank changes by more than ``tolerance`` relative to its value; if that takes more than
    ``max_iterations``, it raises instead of returning unfinished ranks.
    """
    links = keyed_cache(edges.select("src", "dst").distinct(), "src", "dst")
    out_deg = links.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("out"))
    table = vertices.select("vertex").distinct().join(out_deg, "vertex", "left").select(
        "vertex", F.coalesce("out", F.lit(0)).alias("out")
    )
    table, n = reliable_cache(table)
    if n == 0:
        return table.select("vertex", F.lit(None).cast("double").alias("rank"))
    ranks, _ = persist_now(table.select("vertex", "out", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(F.col("out") == 0).agg(F.sum("rank")).first()[0] or 0.0
    held = [ranks]
    for _ in range(max_iterations):
        spread = (1.0 - damping) / n + damping * dangling / n
        contrib = (
            links.join(over_salts(ranks.where(F.col("out") > 0).withColumnRenamed("vertex", "src"), links), ["src", SALT])
            .groupBy("dst")
            .agg(F.sum(F.col("rank") / F.col("out")).alias("incoming"))
        )
        nxt = ranks.join(contrib, ranks.vertex == contrib.dst, "left").select(
            "vertex",
            "out",
            (F.lit(spread) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("previous"),
        )
        nxt = cut_lineage(nxt)
        stats = nxt.agg(
            F.sum(F.when(F.col("out") == 0, F.col("rank"))).alias("dangling"),
            F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank")).alias("change"),
        ).first()
        for df in held:
            df.unpersist()
        held = [nxt]
        ranks = nxt.select("vertex", "out", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["change"] is not None and stats["change"] <= tolerance:
            break
    else:
        raise RuntimeError(f"Ranks still change by more than {tolerance} after {max_iterations} iterations")
    links.unpersist()
    table.unpersist()
    return ranks.select("vertex", "rank")
