"""Times of reachability against a plain search over every moment of small random graphs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from hopgraph.operators.reachable_since import reachable_since

START = datetime(2026, 1, 1)


def _plain(edges, source):
    since = {}
    for now in sorted({at for _, _, at in edges if at}):
        reached, todo = {source}, [source]
        while todo:
            name = todo.pop()
            for friend in {f for n, f, at in edges if n == name and f and at and at <= now} - reached:
                reached.add(friend)
                todo.append(friend)
        for name in reached - {source}:
            since.setdefault(name, now)
    return since


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_times_equal_those_of_a_search_at_every_moment(spark, broadcast_bytes):
    r = random.Random(broadcast_bytes)
    names = [f"v{i}" for i in range(25)]
    edges = [(r.choice([*names, None]), r.choice([*names, None]), r.choice([None, *(START + timedelta(hours=h) for h in range(40))])) for _ in range(70)]
    edges += [("v0", f"v{i}", START + timedelta(hours=50 - i)) for i in range(1, 5)] + edges[:9]
    table = spark.createDataFrame(edges, "name string, friend string, added_at timestamp").repartition(3)
    found = reachable_since(table, "v0", broadcast_bytes).collect()
    assert len(found) > 5 and {x.name: x.since for x in found} == _plain(edges, "v0")
    assert reachable_since(table, "nobody", broadcast_bytes).isEmpty()
