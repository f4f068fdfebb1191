"""Approximate counts, quantiles and reach sizes stay within their stated error of exact answers."""

from __future__ import annotations

import math
import random
from collections import deque

from pyspark.sql import functions as F

from hopgraph.operators import sketches
from hopgraph.operators.adjacency import out_degrees


def test_vertex_count_within_five_percent(spark, sf001):
    edges = spark.read.parquet(f"{sf001}/friend_edges.parquet")
    exact = sketches.handles(edges).distinct().count()
    estimate = sketches.approx_vertex_count(edges).first()["vertices"]
    assert abs(estimate - exact) <= 0.05 * exact


def test_out_degree_quantiles_within_rank_error(spark, sf001):
    edges = spark.read.parquet(f"{sf001}/friend_edges.parquet")
    degrees = sorted(r["out_neighbours"] for r in out_degrees(edges).collect())
    n = len(degrees)
    for row in sketches.approx_out_degree_quantiles(edges).collect():
        target = math.ceil(row["probability"] * n)
        positions = [i + 1 for i, d in enumerate(degrees) if d == row["degree"]]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n, row


def _exact_reach(rows, max_hops):
    out = {}
    for a, b in rows:
        out.setdefault(a, set()).add(b)
    reach = {}
    for s in out:
        seen = {s: 0}
        queue = deque([s])
        while queue:
            v = queue.popleft()
            if seen[v] == max_hops:
                continue
            for w in out.get(v, ()):
                if w not in seen:
                    seen[w] = seen[v] + 1
                    queue.append(w)
        reach[s] = len(seen)
    return reach


def test_reach_estimates_within_fifteen_percent(spark):
    rng = random.Random(3)
    n = 400
    rows = [(f"v{rng.randrange(n)}", f"v{rng.randrange(n)}") for _ in range(900)]
    rows += [("hub", f"v{i}") for i in range(0, n, 2)] + [(f"v{i}", "hub") for i in range(0, n, 37)]
    edges = spark.createDataFrame(rows + [("lonely", None)], "name STRING, friend STRING")
    got = {r["name"]: r["reach"] for r in sketches.reach_size_estimate(edges, 3).collect()}
    exact = _exact_reach(rows, 3)
    exact["lonely"] = 1
    assert set(got) == set(exact)
    close = sum(1 for v in exact if abs(got[v] - exact[v]) <= 0.15 * exact[v])
    assert close >= 0.95 * len(exact)
    vertices = edges.select(F.explode(F.array("name", "friend")).alias("v")).where("v IS NOT NULL").distinct().count()
    assert all(1 <= r <= vertices for r in got.values())
