"""Friend suggestions: the handles that most of a handle's friends have an edge to.

A two-step path leads from a handle over a friend to a candidate.  Most friends have few followers or
few friends, so their paths are listed and counted.  A popular friend, with many of both, would give one
path for every pair of them.  Its paths are not listed: handles with the same popular friends see the
same candidates through them, so those are counted and ranked once for all such handles.  Each handle
then reads only as far down that ranking as it may have to.

Paths and candidates hold a number for each handle, which is much shorter to shuffle than the handle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopgraph.operators.adjacency import handles
from hopgraph.operators.hops import distinct_arcs
from hopgraph.session import cut_lineage

#: Two-step paths over one handle from which on it counts as popular.
POPULAR_PATHS = 1_000_000
_PARTS = 64


def friend_suggestions(edges: DataFrame, k: int = 10, popular_paths: int = POPULAR_PATHS) -> DataFrame:
    """``(name, rank, suggestion, shared)``: the ``k`` best candidates of every handle.

    A candidate is another handle that ``name`` has no edge to, but at least one of its friends has;
    ``shared`` counts these friends.  More shared friends rank first, then the lesser handle.  The
    result does not depend on ``popular_paths``, only the work does.
    """
    named = cut_lineage(distinct_arcs(edges).where("name != friend"))
    # Numbers rise with the handles, so equally good candidates rank the same by either.
    numbers = cut_lineage(handles(named).orderBy("name").select("name", F.monotonically_increasing_id().alias("id")))
    arcs = named.join(numbers, "name").select("friend", F.col("id").alias("from"))
    arcs = arcs.join(numbers.withColumnRenamed("name", "friend"), "friend").select(F.col("from").alias("name"), F.col("id").alias("friend"))
    found = _best_candidates(cut_lineage(arcs), k, popular_paths)
    # The rows of a handle still lie together, so its name is joined first, without a shuffle of them.
    found = found.withColumnRenamed("name", "id").join(numbers, "id").drop("id")
    found = found.join(numbers.select(F.col("id").alias("suggestion"), F.col("name").alias("_suggestion")), "suggestion")
    return found.select("name", "rank", F.col("_suggestion").alias("suggestion"), "shared")


def _best_candidates(arcs: DataFrame, k: int, popular_paths: int) -> DataFrame:
    """:func:`friend_suggestions` on distinct ``arcs`` between numbers."""
    followers = arcs.groupBy(F.col("friend").alias("middle")).agg(F.count(F.lit(1)).alias("followers"))
    friends = arcs.groupBy(F.col("name").alias("middle")).agg(F.count(F.lit(1)).alias("friends"))
    popular = cut_lineage(followers.join(friends, "middle").where(F.col("followers") * F.col("friends") > popular_paths).select("middle"))

    onward = arcs.select(F.col("name").alias("middle"), F.col("friend").alias("suggestion"))
    inward = arcs.select("name", F.col("friend").alias("middle"))
    listed = (
        inward.join(popular, "middle", "left_anti").join(onward, "middle")
        .groupBy("name", "suggestion").agg(F.count(F.lit(1)).alias("shared"))
    )
    candidates = listed
    if not popular.isEmpty():
        candidates = _with_popular_friends(cut_lineage(listed), inward.join(popular, "middle"), onward.join(popular, "middle"), friends, k)
    known = arcs.withColumnRenamed("friend", "suggestion")
    new = candidates.where("name != suggestion").join(known, ["name", "suggestion"], "left_anti")
    best = Window.partitionBy("name").orderBy(F.col("shared").desc(), "suggestion")
    ranked = new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("name", "rank", "suggestion", "shared")


def _with_popular_friends(listed: DataFrame, inward: DataFrame, onward: DataFrame, friends: DataFrame, k: int) -> DataFrame:
    """Add to the ``listed`` candidates those over popular friends, as far down as ``k`` can be needed."""
    circles = inward.groupBy("name").agg(F.array_sort(F.collect_list("middle")).alias("middles"))
    circles = circles.select("name", F.sha2(F.to_json("middles"), 256).alias("circle"), "middles")
    # A handle passes over itself, its friends and its listed candidates before it has k new ones.
    passed = listed.groupBy("name").agg(F.count(F.lit(1)).alias("listed"))
    circles = circles.join(friends.withColumnRenamed("middle", "name"), "name").join(passed, "name", "left")
    circles = cut_lineage(circles.withColumn("depth", F.col("friends") + F.coalesce("listed", F.lit(0)) + k + 1))
    shapes = circles.groupBy("circle").agg(F.first("middles").alias("middles"), F.max("depth").alias("deepest"))
    seen = cut_lineage(
        shapes.select("circle", F.explode("middles").alias("middle")).join(onward, "middle")
        .groupBy("circle", "suggestion").agg(F.count(F.lit(1)).alias("shared"))
    )
    # Long rankings are cut in parts first, so that no task sorts all candidates of a circle.
    order = [F.col("shared").desc(), F.col("suggestion")]
    part = F.pmod(F.xxhash64("suggestion"), F.lit(_PARTS))
    ranking = seen.join(shapes.select("circle", "deepest"), "circle").withColumn("part", part)
    for group in (["circle", "part"], ["circle"]):
        ranking = ranking.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where("place <= deepest")
    over_popular = (
        circles.select("name", "circle", "depth").join(ranking.select("circle", "suggestion", "shared", "place"), "circle")
        .where("place <= depth").join(listed, ["name", "suggestion"], "left_anti")
        .select("name", "suggestion", "shared")
    )
    more = seen.withColumnRenamed("shared", "more")
    both = listed.join(circles.select("name", "circle"), "name", "left").join(more, ["circle", "suggestion"], "left")
    return both.select("name", "suggestion", (F.col("shared") + F.coalesce("more", F.lit(0))).alias("shared")).unionByName(over_popular)
