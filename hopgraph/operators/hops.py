"""Breadth-first hop distances over directed edge lists, one frontier at a time.

The search never reshuffles the whole graph state per hop.  The distinct non-null arcs are
checkpointed and cached once; each hop joins only the current frontier to them, drops vertices
already seen with an anti join, and checkpoints the new frontier.  A frontier whose measured size is at
most ``broadcast_bytes`` is broadcast, so the arcs are scanned in place without a shuffle; a larger
one is joined by shuffle, where adaptive execution splits the partitions of hot vertices.
Frontiers live in the reliable checkpoint folder, so recovery after a lost executor never
replays an earlier hop.

Semantics shared by every search here: edges run ``name`` to ``friend``; a row with a null
endpoint adds no edge; a source is seeded only if it occurs as a ``name`` value (even on a row
whose ``friend`` is null); handles compare as exact strings.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgraph.operators.adjacency import top_out_degree
from hopgraph.session import SALT, checkpoint_sized, cut_lineage, keyed_cache, over_salts

# Largest frontier, in estimated bytes, that is broadcast to the arc scan instead of shuffled.  The
# size is measured on every frontier (see ``checkpoint_sized``), so long handles count as they are.
BROADCAST_BYTES = 64 * 1024 * 1024
# Levels kept as separate tables before they are merged into one.
COMPACT_EVERY = 8
# Handles with the most friends whose reach is worked out once for all requests of a summary.
HUBS = 3


def reverse_edges(edges: DataFrame, src: str = "name", dst: str = "friend") -> DataFrame:
    """The edge list with every row's endpoints swapped, under the same column names."""
    return edges.select(F.col(dst).alias(src), F.col(src).alias(dst))


def both_directions(edges: DataFrame, src: str = "name", dst: str = "friend") -> DataFrame:
    """Bag union of the edge list and its reverse, matched by column position."""
    forward = edges.select(src, dst)
    return forward.union(reverse_edges(forward, src, dst))


def edges_as_of(edges: DataFrame, as_of: str, time_col: str = "added_at") -> DataFrame:
    """Edge rows added at or before ``as_of`` (UTC); rows without a time are not known to exist then."""
    return edges.where(F.col(time_col) <= F.to_timestamp(F.lit(f"{as_of} UTC")))


def distinct_arcs(edges: DataFrame, src: str = "name", dst: str = "friend") -> DataFrame:
    """Distinct ``(name, friend)`` pairs with both endpoints present.

    The distinct is planned with a map-side partial aggregate, so copies of one edge collapse
    before the shuffle, and it hashes on both columns, so a hub's edges spread over partitions.
    """
    return (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .select(F.col(src).alias("name"), F.col(dst).alias("friend"))
        .distinct()
    )


def frontier_search(
    arcs: DataFrame,
    start: DataFrame,
    *,
    first_distance: int = 0,
    max_distance: int | None = None,
    keys: tuple[str, ...] = (),
    limit_col: str | None = None,
    around: Callable[[], Column] | None = None,
    per_key: tuple[str, ...] = (),
    broadcast_bytes: int = BROADCAST_BYTES,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Fewest hops from the ``start`` vertices, which lie at ``first_distance``.

    ``arcs`` holds distinct ``(name, friend)`` pairs; they are shuffled once and stay partitioned by
    name, so that a hop moves only its frontier.  ``start`` has the ``keys`` columns, ``name``
    and, if ``limit_col`` is given, a per-row hop limit: each key runs its own search, and a key
    stops expanding once its distance reaches its limit (a null limit never stops).  The search
    ends when no frontier is left or ``max_distance`` is reached.

    ``around`` gives the hops of some other known path to an arc's ``friend``, from columns of the arc
    and the ``per_key`` columns of ``start``.  A vertex that it reaches in as few hops is left out and
    not searched beyond; the others are returned with it as ``around``.  ``start`` then has that column too.

    Returns ``keys + (name,
    distance)``, read from tables in the reliable checkpoint folder.

    Every frontier is checkpointed, so each hop's plan reads finished tables instead of
    replaying (and re-describing) all earlier hops; every ``compact_every`` hops the levels found
    so far are merged into one table so that long chains keep the plan small.
    """
    key_cols = list(keys)
    vertex_cols = key_cols + ["name"]
    carried = [*([limit_col] if limit_col else []), *per_key]
    other = ["around"] if around else []

    frontier, size, nbytes = checkpoint_sized(start.select(*vertex_cols, *carried, *other).distinct())
    levels = [frontier.select(*vertex_cols, *other, F.lit(first_distance).alias("distance"))]
    distance = first_distance
    arcs = keyed_cache(arcs, "name", "friend")
    while size > 0 and (max_distance is None or distance < max_distance):
        distance += 1
        active = frontier
        if limit_col:
            active = frontier.where(F.col(limit_col).isNull() | (F.col(limit_col) >= distance))
        active = active.drop(*other)
        if nbytes <= broadcast_bytes:
            out_of_frontier = arcs.join(F.broadcast(active), "name")
        else:
            out_of_frontier = arcs.join(over_salts(active, arcs), ["name", SALT])
        if around:
            out_of_frontier = out_of_frontier.withColumn("around", around()).where(F.col("around").isNull() | (F.col("around") > distance))
        reached = (
            out_of_frontier.select(*key_cols, F.col("friend").alias("name"), *carried, *other)
            .distinct()
        )
        seen = _union_all(levels).select(*vertex_cols)
        frontier, size, nbytes = checkpoint_sized(reached.join(seen, vertex_cols, "left_anti"))
        levels.append(frontier.select(*vertex_cols, *other, F.lit(distance).alias("distance")))
        if compact_every and len(levels) > compact_every:
            levels = [cut_lineage(_union_all(levels))]
    arcs.unpersist()
    # The levels are checkpointed tables (at most ``compact_every`` of them), so their union is a
    # flat plan and needs no further write.
    return _union_all(levels).select(*vertex_cols, *other, F.col("distance").cast("int").alias("distance"))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def hop_distances(
    edges: DataFrame,
    source: str,
    max_hops: int | None = 3,
    *,
    src: str = "name",
    dst: str = "friend",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """``(name, distance)`` for every vertex within ``max_hops`` directed hops of ``source``.

    The source itself is at 0.  If ``source`` never occurs as a ``name`` value the result is
    empty.  ``max_hops=None`` searches until no new vertex is found.
    """
    seed = edges.where(F.col(src) == F.lit(source)).select(F.col(src).alias("name"))
    return frontier_search(
        distinct_arcs(edges, src, dst), seed, max_distance=max_hops, broadcast_bytes=broadcast_bytes
    )


def multi_source_hop_distances(
    edges: DataFrame,
    requests: DataFrame,
    *,
    key: str = "request_id",
    source: str = "source",
    limit: str = "max_hops",
    default_limit: int = 3,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """``(key, name, distance)``: the bounded hop distances of every request at once.

    A null limit means ``default_limit``.  Requests with a null or unknown source give no rows.
    One search runs per distinct source, as deep as its deepest request, and each request keeps
    the rows within its own limit: distances from a source do not depend on the limit.
    """
    per_source, wanted = source_distances(edges, requests, key, source, limit, default_limit, broadcast_bytes)
    return (
        per_source.join(wanted, "_source")
        .where(F.col("distance") <= F.col("_limit"))
        .select(F.col("_key").alias(key), "name", "distance")
    )


def reach_summary(
    edges: DataFrame,
    requests: DataFrame,
    *,
    key: str = "request_id",
    source: str = "source",
    limit: str = "max_hops",
    default_limit: int = 3,
    hubs: int = HUBS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """``(key, reached, deepest)``: how many vertices each request reaches and the greatest distance.

    Requests that reach nothing are absent.

    A source that reaches a hub reaches all that the hub does, which may be most of the graph.  These
    vertices are counted by their hops from the ``hubs`` handles with the most friends, once for all
    sources.  Only vertices that are nearer to a source than over any hub are searched for and listed.
    The result does not depend on ``hubs``, only the work does.
    """
    wanted, seeds, request_bytes = _sources(edges, requests, key, source, limit, default_limit)
    seeds = cut_lineage(seeds)
    deepest = seeds.agg(F.max("_limit")).first()[0] or 0
    arcs = cut_lineage(distinct_arcs(edges))
    marks = cut_lineage(top_out_degree(edges, hubs).select((F.col("rank") - 1).alias("hub"), "name"))

    def hops_of(arcs: DataFrame, column: str) -> DataFrame:
        found = frontier_search(arcs, marks, max_distance=deepest, keys=("hub",), broadcast_bytes=broadcast_bytes)
        columns = [F.max(F.when(F.col("hub") == i, F.col("distance"))).alias(f"{column}{i}") for i in range(hubs)]
        return cut_lineage(found.groupBy("name").agg(*columns))

    beyond, before = hops_of(arcs, "_from"), hops_of(reverse_edges(arcs), "_to")
    to_hubs, from_hubs = [f"_to{i}" for i in range(hubs)], [f"_from{i}" for i in range(hubs)]

    def over_hubs() -> Column:
        return F.array_min(F.array(*[F.col(a) + F.col(b) for a, b in zip(to_hubs, from_hubs, strict=True)]))

    seeds = cut_lineage(seeds.join(before, "name", "left"))
    start = seeds.join(beyond, "name", "left").withColumn("around", over_hubs()).where("around IS NULL OR around > 0")
    listed = frontier_search(
        arcs.join(beyond.withColumnRenamed("name", "friend"), "friend", "left"), start,
        keys=("_source",), limit_col="_limit", around=over_hubs, per_key=tuple(to_hubs), broadcast_bytes=broadcast_bytes,
    )
    # Few combinations of hops from the hubs stand for all vertices, and few of hops to them for all sources.
    kinds = cut_lineage(beyond.groupBy(*from_hubs).agg(F.count(F.lit(1)).alias("vertices")))
    places = seeds.select(*to_hubs).distinct().crossJoin(F.broadcast(kinds)).withColumn("distance", over_hubs())
    places = cut_lineage(places.where("distance IS NOT NULL").groupBy(*to_hubs, "distance").agg(F.sum("vertices").alias("vertices")))
    same = reduce(Column.__and__, [seeds[c].eqNullSafe(places[c]) for c in to_hubs])
    over = seeds.join(F.broadcast(places), same).select("_source", "distance", "vertices")
    # A listed vertex counts at its own distance and no longer at the greater one over a hub.
    moved = F.explode(F.array(
        F.struct("distance", F.lit(1).cast("bigint").alias("vertices")),
        F.struct(F.col("around").alias("distance"), F.lit(-1).cast("bigint").alias("vertices")),
    ))
    nearer = listed.select("_source", moved.alias("m")).select("_source", "m.*").where("distance IS NOT NULL")
    counts = over.unionByName(nearer).groupBy("_source", "distance").agg(F.sum("vertices").alias("vertices")).where("vertices > 0")
    return (
        (F.broadcast(wanted) if request_bytes <= broadcast_bytes else wanted).join(counts, "_source")
        .where(F.col("distance") <= F.col("_limit"))
        .groupBy(F.col("_key").alias(key))
        .agg(F.sum("vertices").alias("reached"), F.max("distance").alias("deepest"))
    )


def source_distances(
    edges: DataFrame,
    requests: DataFrame,
    key: str = "request_id",
    source: str = "source",
    limit: str = "max_hops",
    default_limit: int = 3,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Distances from every requested source, and the requests, marked for broadcast if small enough.

    The first has ``_source``, ``name`` and ``distance``, the second ``_key``, ``_source`` and ``_limit``.
    """
    wanted, seeds, request_bytes = _sources(edges, requests, key, source, limit, default_limit)
    per_source = frontier_search(
        distinct_arcs(edges), seeds, keys=("_source",), limit_col="_limit", broadcast_bytes=broadcast_bytes
    )
    return per_source, F.broadcast(wanted) if request_bytes <= broadcast_bytes else wanted


def _sources(
    edges: DataFrame, requests: DataFrame, key: str, source: str, limit: str, default_limit: int
) -> tuple[DataFrame, DataFrame, int]:
    """The requests with a source, every known source with its greatest limit, and the size of the former."""
    wanted = requests.where(F.col(source).isNotNull()).select(
        F.col(key).alias("_key"),
        F.col(source).alias("_source"),
        F.coalesce(F.col(limit).cast("int"), F.lit(default_limit)).alias("_limit"),
    )
    wanted, _, request_bytes = checkpoint_sized(wanted)
    names = edges.where(F.col("name").isNotNull()).select(F.col("name").alias("_source")).distinct()
    seeds = (
        wanted.groupBy("_source").agg(F.max("_limit").alias("_limit"))
        .join(names, "_source", "left_semi")
        .select("_source", F.col("_source").alias("name"), "_limit")
    )
    return wanted, seeds, request_bytes


def hop_histogram(distances: DataFrame) -> DataFrame:
    """``(distance, vertices)``: how many result rows lie at each distance."""
    return distances.groupBy("distance").agg(F.count(F.lit(1)).alias("vertices"))


def shortest_hop_paths(
    edges: DataFrame,
    source: str,
    max_hops: int | None = 3,
    *,
    src: str = "name",
    dst: str = "friend",
) -> DataFrame:
    """``(name, distance, path)``: one fewest-hop path from ``source`` to every vertex it reaches.

    The parent of a vertex at distance d is its least predecessor (in code-point order) at d - 1,
    so paths are deterministic.  Paths are built one level at a time: each level joins its parents
    to the finished paths of the level before, so no path is ever longer than the hop limit and no
    level is gathered in one task.
    """
    distances = hop_distances(edges, source, max_hops, src=src, dst=dst)
    arcs = distinct_arcs(edges, src, dst)
    at = distances.select(F.col("name").alias("friend"), F.col("distance").alias("d"))
    before = distances.select("name", F.col("distance").alias("d_parent"))
    parents = (
        arcs.join(at, "friend")
        .join(before, "name")
        .where(F.col("d_parent") == F.col("d") - 1)
        .groupBy(F.col("friend").alias("name"), "d")
        .agg(F.min("name").alias("parent"))
    )
    parents = cut_lineage(parents)
    level = distances.where(F.col("distance") == 0).select("name", F.array(F.col("name")).alias("path"))
    level = cut_lineage(level)
    done = [level.select("name", F.lit(0).alias("distance"), "path")]
    depth = 0
    while not level.isEmpty():
        depth += 1
        step = parents.where(F.col("d") == depth).select("name", "parent").join(
            level.select(F.col("name").alias("parent"), F.col("path").alias("parent_path")), "parent"
        )
        level = cut_lineage(step.select("name", F.concat("parent_path", F.array(F.col("name"))).alias("path")))
        done.append(level.select("name", F.lit(depth).alias("distance"), "path"))
    return _union_all(done).select("name", F.col("distance").cast("int").alias("distance"), "path")
