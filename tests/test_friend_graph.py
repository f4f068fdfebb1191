"""Operators on the friend graph equal plain versions on random graphs, most with a hub in the middle."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from hopgraph.operators.suggestions import friend_suggestions

SCHEMA = "name string, friend string, load_id int"


def _graph(seed: int, vertices: int, edges: int) -> list[tuple]:
    """Random edges, some repeated, with self-loops, nulls and a hub that many follow and that follows many."""
    r = random.Random(seed)
    names = [f"{r.choice('aBé')}{i}" for i in range(vertices)]
    rows = [(r.choice(names), r.choice(names), k % 3) for k in range(edges)]
    rows += [(n, "hub", 1) for n in names[::3]] + [("hub", n, 1) for n in names[::2]]
    rows += [(n, "hub2", 1) for n in names[::6]] + [("hub2", n, 1) for n in names[1::2]]
    return rows + rows[:20] + [(None, names[0], 1), (names[1], None, 1), (None, None, 1), ("alone", None, 1), ("self", "self", 1)]


def _arcs(rows) -> dict[str, set[str]]:
    out = defaultdict(set)
    for a, b, _ in rows:
        if a is not None and b is not None and a != b:
            out[a].add(b)
    return out


def _vertices(rows) -> set[str]:
    return {v for a, b, _ in rows for v in (a, b) if v is not None}


@pytest.mark.parametrize("popular_paths", [10**6, 300, 0])
def test_suggestions_equal_a_plain_count_however_popular_friends_are_handled(spark, popular_paths):
    rows = _graph(1, 60, 150)
    out = _arcs(rows)
    expected = []
    for u in out:
        shared = Counter(c for v in out[u] for c in out.get(v, ()) if c != u and c not in out[u])
        best = sorted((-n, c) for c, n in shared.items())[:4]
        expected += [(u, rank, c, -n) for rank, (n, c) in enumerate(best, 1)]
    found = friend_suggestions(spark.createDataFrame(rows, SCHEMA), 4, popular_paths)
    assert found.columns == ["name", "rank", "suggestion", "shared"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def _plain_components(rows) -> dict[str, str]:
    out, reach = _arcs(rows), {}
    for v in _vertices(rows):
        seen, todo = {v}, [v]
        while todo:
            for w in out.get(todo.pop(), set()) - seen:
                seen.add(w)
                todo.append(w)
        reach[v] = seen
    return {v: min(w for w in reach[v] if v in reach[w]) for v in reach}


def _near(rows) -> dict[str, set[str]]:
    near = {v: set() for v in _vertices(rows)}
    for a, friends in _arcs(rows).items():
        for b in friends:
            near[a].add(b)
            near[b].add(a)
    return near


def _distances(out, source) -> dict[str, int]:
    found, level = {source: 0}, [source]
    while level:
        level = sorted({w for v in level for w in out.get(v, ()) if w not in found})
        found |= dict.fromkeys(level, max(found.values()) + 1)
    return found
