"""Keyed aggregations over edge lists and traversal state.

All group on one key and treat a null key as a group of its own.  Lists are sorted ascending by
code point (Spark compares strings by their UTF-8 bytes, which orders code points the same way)
with nulls last.  Every aggregate here is planned as a map-side partial aggregate followed by a
final one, so a hot key sends one partial row per map task across the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgraph.functions.arrays import concat_arrays, concat_distinct_arrays


def handles(edges: DataFrame, src: str = "name", dst: str = "friend") -> DataFrame:
    """``(name)``: every distinct non-null handle at either end of an edge row."""
    ends = edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("name"))
    return ends.where(F.col("name").isNotNull()).distinct()


def adjacency_list(edges: DataFrame, src: str = "name", dst: str = "friend") -> DataFrame:
    """``(name, connections)``: every non-null out-neighbour, parallel edges kept, sorted."""
    return edges.groupBy(F.col(src).alias("name")).agg(
        F.sort_array(F.collect_list(dst)).alias("connections")
    )


def adjacency_set(edges: DataFrame, src: str = "name", dst: str = "friend") -> DataFrame:
    """``(name, connections)``: the distinct non-null out-neighbours, sorted."""
    return edges.groupBy(F.col(src).alias("name")).agg(
        F.sort_array(F.collect_set(dst)).alias("connections")
    )


def group_min_max(df: DataFrame, key: str, min_col: str, max_col: str) -> DataFrame:
    """Least non-null ``min_col`` and greatest non-null ``max_col`` per ``key``."""
    return df.groupBy(key).agg(F.min(min_col).alias(min_col), F.max(max_col).alias(max_col))


def group_concat(df: DataFrame, key: str, arrays: str, distinct_arrays: bool = False) -> DataFrame:
    """Per key, the elements of all (or of all distinct) non-null arrays, sorted, nulls last."""
    agg = concat_distinct_arrays(arrays) if distinct_arrays else concat_arrays(arrays)
    return df.groupBy(key).agg(agg.alias(arrays))


def sum_by_key(df: DataFrame, key: str, value: str | Column, alias: str = "total") -> DataFrame:
    """64-bit sum of ``value`` per ``key``; null values are skipped, a group of only nulls gives null."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(key).agg(F.sum(v.cast("bigint")).alias(alias))


def vertex_degrees(edges: DataFrame, src: str = "name", dst: str = "friend") -> DataFrame:
    """Edge-row and distinct-neighbour counts in both directions for every non-null handle.

    Two grouped aggregates, both combined map-side: every row yields an "out" side for a present
    source and an "in" side for a present target (the other endpoint may be null, which keeps
    handles seen only next to a null in the result); the first aggregate counts rows per
    (vertex, direction, other end), the second folds those counts per vertex.  A hub's sides are
    spread by their other end in the first shuffle and arrive as one partial row per map task in
    the second.
    """
    sides = edges.select(
        F.explode(
            F.array(
                F.struct(F.col(src).alias("vertex"), F.lit(True).alias("out"), F.col(dst).alias("other")),
                F.struct(F.col(dst).alias("vertex"), F.lit(False).alias("out"), F.col(src).alias("other")),
            )
        ).alias("s")
    ).select("s.*").where(F.col("vertex").isNotNull())
    pairs = sides.groupBy("vertex", "out", "other").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("other").isNotNull()
    outward = present & F.col("out")
    inward = present & ~F.col("out")
    zero = F.lit(0).cast("bigint")
    return pairs.groupBy("vertex").agg(
        F.coalesce(F.sum(F.when(outward, F.col("n"))), zero).cast("bigint").alias("out_edges"),
        F.count(F.when(outward, F.lit(1))).cast("bigint").alias("out_neighbours"),
        F.coalesce(F.sum(F.when(inward, F.col("n"))), zero).cast("bigint").alias("in_edges"),
        F.count(F.when(inward, F.lit(1))).cast("bigint").alias("in_neighbours"),
    )


def out_degrees(edges: DataFrame, src: str = "name", dst: str = "friend") -> DataFrame:
    """``(name, out_neighbours)`` for every non-null name: its number of distinct non-null friends."""
    return (
        edges.where(F.col(src).isNotNull())
        .groupBy(F.col(src).alias("name"))
        .agg(F.countDistinct(dst).alias("out_neighbours"))
    )


def top_out_degree(edges: DataFrame, k: int = 20, src: str = "name", dst: str = "friend") -> DataFrame:
    """The ``k`` names with the most distinct out-neighbours, ties by name, with their rank.

    The ranking is a top-k sort, which Spark runs as a per-partition top-k and one merge of
    ``k`` rows per partition, never a global sort.
    """
    ranked = out_degrees(edges, src, dst).orderBy(F.col("out_neighbours").desc(), F.col("name").asc()).limit(k)
    return ranked.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), "name", "out_neighbours"
    )


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.col("out_neighbours").desc(), F.col("name").asc())


def sink_vertices(edges: DataFrame, src: str = "name", dst: str = "friend") -> DataFrame:
    """Distinct non-null ``friend`` values that never occur as a ``name`` value.

    One grouped aggregate over both roles of every handle, combined map-side: a handle is a sink
    when it was seen as a target and never as a source.
    """
    roles = edges.select(
        F.explode(
            F.array(
                F.struct(F.col(src).alias("name"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                F.struct(F.col(dst).alias("name"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
            )
        ).alias("r")
    ).select("r.*").where(F.col("name").isNotNull())
    seen = roles.groupBy("name").agg(F.max("starts").alias("starts"), F.max("ends").alias("ends"))
    return seen.where((F.col("ends") == 1) & (F.col("starts") == 0)).select("name")
