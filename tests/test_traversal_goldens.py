"""Hop distances, round traces and state rounds on small hand-built graphs, against plain Python searches."""

from __future__ import annotations

import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from hopgraph.operators import hops, traversal
from hopgraph.plans.hop_jobs import round_trace

# The sample graph: b -> d -> e -> b is a cycle and f has no outgoing edge.
SAMPLE = [("a", "b"), ("a", "c"), ("b", "d"), ("d", "e"), ("d", "f"), ("e", "b"), ("c", "f")]
EDGE_SCHEMA = "name STRING, friend STRING"


def edges_df(spark, rows):
    return spark.createDataFrame(rows, EDGE_SCHEMA)


def as_dict(df):
    return {r["name"]: r["distance"] for r in df.collect()}


def python_hops(rows, source, max_hops):
    """Breadth-first search over non-null arcs; the source is seeded only if it is a name value."""
    if source not in {n for n, _ in rows}:
        return {}
    out = {}
    for n, f in rows:
        if n is not None and f is not None:
            out.setdefault(n, set()).add(f)
    dist = {source: 0}
    queue = deque([source])
    while queue:
        v = queue.popleft()
        if max_hops is not None and dist[v] >= max_hops:
            continue
        for w in out.get(v, ()):
            if w not in dist:
                dist[w] = dist[v] + 1
                queue.append(w)
    return dist


@pytest.mark.parametrize(
    "source,expected",
    [
        ("a", {"a": 0, "b": 1, "c": 1, "d": 2, "f": 2, "e": 3}),
        ("b", {"b": 0, "d": 1, "e": 2, "f": 2}),
        ("c", {"c": 0, "f": 1}),
        ("f", {}),
        ("zz", {}),
    ],
)
def test_sample_graph_hops(spark, source, expected):
    assert as_dict(hops.hop_distances(edges_df(spark, SAMPLE), source, 3)) == expected


def test_odd_rows(spark):
    rows = [
        ("s", None),  # a null friend still seeds its name
        ("s", "s"),  # self-loop
        ("s", "t"),
        ("s", "t"),  # parallel edge
        (None, "u"),
        ("t", None),
        ("t", " u"),  # handles compare exactly
        (" u", "U"),
        ("U", "v"),
        ("v", "w"),
    ]
    df = edges_df(spark, rows)
    assert as_dict(hops.hop_distances(df, "s", 3)) == {"s": 0, "t": 1, " u": 2, "U": 3}
    assert as_dict(hops.hop_distances(df, "s", None)) == {"s": 0, "t": 1, " u": 2, "U": 3, "v": 4, "w": 5}
    assert as_dict(hops.hop_distances(df, "s", 0)) == {"s": 0}
    assert as_dict(hops.hop_distances(edges_df(spark, [("x", None)]), "x", 3)) == {"x": 0}
    assert as_dict(hops.hop_distances(edges_df(spark, []), "x", 3)) == {}


def test_long_chain_without_limit(spark):
    chain = [(f"n{i}", f"n{i + 1}") for i in range(30)]
    got = as_dict(hops.hop_distances(edges_df(spark, chain), "n0", None))
    assert got == {f"n{i}": i for i in range(31)}


def test_random_graphs_match_python_search(spark):
    rng = random.Random(7)
    for trial in range(4):
        n = rng.randint(5, 40)
        rows = [(f"v{rng.randrange(n)}", f"v{rng.randrange(n)}") for _ in range(rng.randint(0, 3 * n))]
        rows += [(None, "v0"), ("v1", None)]
        limit = rng.choice([1, 2, 3, None])
        got = as_dict(hops.hop_distances(edges_df(spark, rows), "v1", limit))
        assert got == python_hops(rows, "v1", limit), (trial, rows, limit)


def test_round_trace_sample(spark):
    trace = round_trace(edges_df(spark, SAMPLE), "a", 4)
    got = {(r["round"], r["name"]): (r["distance"], r["status"]) for r in trace.collect()}
    expected = {
        1: {"a": (None, 2), "b": (1, 1), "c": (1, 1), "d": (None, 0), "e": (None, 0)},
        2: {"a": (None, 2), "b": (1, 2), "c": (1, 2), "d": (2, 1), "e": (None, 0), "f": (2, 1)},
        3: {"a": (None, 2), "b": (1, 2), "c": (1, 2), "d": (2, 2), "e": (3, 1), "f": (2, 2)},
        4: {"a": (None, 2), "b": (1, 2), "c": (1, 2), "d": (2, 2), "e": (3, 2), "f": (2, 2)},
    }
    assert got == {(r, v): s for r, row in expected.items() for v, s in row.items()}


def test_round_trace_source_on_a_cycle(spark):
    trace = round_trace(edges_df(spark, SAMPLE), "b", 4)
    got = {r["round"]: (r["distance"], r["status"]) for r in trace.where(F.col("name") == "b").collect()}
    assert got == {1: (None, 2), 2: (None, 2), 3: (3, 2), 4: (3, 2)}


def test_state_rounds_agree_with_hop_distances(spark):
    df = edges_df(spark, SAMPLE + [("a", None), (None, "a")])
    state = traversal.bfs_advance(traversal.bfs_seed(df, "a", 0), rounds=3)
    reached = {r["name"]: r["distance"] for r in state.where(F.col("distance").isNotNull()).collect()}
    assert reached == as_dict(hops.hop_distances(df, "a", 3))


def test_advancing_in_two_steps_equals_one(spark):
    state = traversal.bfs_seed(edges_df(spark, SAMPLE), "a", 0)
    once = traversal.bfs_advance(state, rounds=3)
    twice = traversal.bfs_advance(traversal.bfs_advance(state, rounds=1), rounds=2, first_round=2)
    assert sorted(map(_state_key, once.collect())) == sorted(map(_state_key, twice.collect()))


def _state_key(row):
    return (row["name"], tuple(row["connections"]), row["distance"], row["status"])


def test_shortest_paths_sample(spark):
    rows = SAMPLE + [("a", "d0"), ("d0", "d")]  # d is two hops away by two routes: least parent wins
    got = {r["name"]: r["path"] for r in hops.shortest_hop_paths(edges_df(spark, rows), "a", 3).collect()}
    assert got == {
        "a": ["a"], "b": ["a", "b"], "c": ["a", "c"], "d0": ["a", "d0"],
        "d": ["a", "b", "d"], "f": ["a", "c", "f"], "e": ["a", "b", "d", "e"],
    }


@pytest.mark.parametrize("source", ["a", "b", "f"])
def test_trace_equals_state_rounds_from_distance_free_seed(spark, source):
    from hopgraph.functions.choice import if_else, typed_null
    from hopgraph.operators.adjacency import adjacency_list

    rows = SAMPLE + [("a", "b"), ("d", None), (None, "a"), ("b", "b")]
    df = edges_df(spark, rows)
    seed = adjacency_list(df).select(
        "name",
        "connections",
        typed_null("int").alias("distance"),
        if_else("name", source, 1, 0).cast("int").alias("status"),
    )
    trace = round_trace(df, source, 4)
    for r in range(1, 5):
        state = traversal.bfs_advance(seed, rounds=r)
        want = sorted(map(_state_key, state.collect()), key=str)
        got = sorted(map(_state_key, trace.where(F.col("round") == r).drop("round").collect()), key=str)
        assert got == want, r


def test_component_sizes_on_odd_rows(spark):
    from hopgraph.operators.components import component_sizes

    rows = [
        ("a", "b"), ("b", "a"), ("b", "c"), ("c", "c"),  # one component; repeats and a self-loop
        ("x", "y"), ("y", "x"),
        ("lone", None), (None, "sink"),  # handles seen only next to a null
    ]
    got = [tuple(r) for r in component_sizes(edges_df(spark, rows)).collect()]
    assert got == [("a", 3, 2), ("x", 2, 1), ("lone", 1, 0), ("sink", 1, 0)]


def test_hop_distances_as_of_cut_off(spark):
    from datetime import datetime

    from hopgraph.queries import graph

    rows = [
        ("quill_daily", "b", datetime(2026, 1, 5)),
        ("b", "c", datetime(2026, 3, 31, 23, 59)),
        ("c", "d", datetime(2026, 4, 1, 0, 0, 1)),  # after the cut-off
        ("b", "e", None),  # no time: not known to exist at the cut-off
    ]
    edges = spark.createDataFrame(rows, "name STRING, friend STRING, added_at TIMESTAMP")
    cut = hops.edges_as_of(edges, graph.AS_OF)
    assert as_dict(hops.hop_distances(cut, "quill_daily", 3)) == {"quill_daily": 0, "b": 1, "c": 2}
