"""The work of graph jobs grows with their input: what would be repeated for many keys is done once."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hopgraph.operators import  hops, sketches, suggestions, user_code

EDGES = "name string, friend string"
STATE = "name string, connections array<string>, distance int, status int"


def _reached(rows, source, limit):
    out = defaultdict(set)
    for a, b in rows:
        out[a].add(b)
    hops_to, level = {source: 0}, [source]
    for hop in range(1, limit + 1):
        level = [v for v in {b for a in level for b in out[a]} if v not in hops_to]
        hops_to |= dict.fromkeys(level, hop)
    return len(hops_to), max(hops_to.values())


@pytest.mark.parametrize("hubs", [1, 3])
def test_reach_beyond_a_hub_is_not_listed_for_every_source(spark, monkeypatch, hubs):
    r = random.Random(5)
    rows = [("hub", f"v{i}") for i in range(600)] + [(f"v{r.randrange(900)}", f"v{r.randrange(900)}") for _ in range(700)]
    rows += [(f"s{i}", "hub") for i in range(40)] + [(f"s{i}", f"v{r.randrange(900)}") for i in range(60)]
    requests = [(i, f"s{i % 60}", i % 6) for i in range(90)] + [(90, "hub", 4), (91, "v1", 9)]
    listed = []
    search = hops.frontier_search

    def counted(*args, **options):
        found = search(*args, **options)
        listed.append(found.count())
        return found

    monkeypatch.setattr(hops, "frontier_search", counted)
    found = hops.reach_summary(
        spark.createDataFrame(rows, EDGES), spark.createDataFrame(requests, "request_id int, source string, max_hops int"),
        **({"hubs": hubs} if hubs != hops.HUBS else {}),
    )
    names = {a for a, _ in rows}
    assert {tuple(x) for x in found.collect()} == {(i, *_reached(rows, s, n)) for i, s, n in requests if s in names}
    assert sum(listed) < 10_000


@pytest.mark.parametrize("popular_paths", [0, 1000])
def test_candidates_are_counted_as_numbers_not_handles(spark, monkeypatch, popular_paths):
    written = []
    monkeypatch.setattr(suggestions, "cut_lineage", lambda df, keep=suggestions.cut_lineage: written.append(df) or keep(df))
    rows = [("u", "a"), ("u", "b"), ("a", "é"), ("a", "z"), ("a", "Z"), ("b", "z"), ("b", "b"), ("b", None)]
    found = suggestions.friend_suggestions(spark.createDataFrame(rows, EDGES), 3, popular_paths).collect()
    assert sorted(map(tuple, found)) == [("u", 1, "z", 2), ("u", 2, "Z", 1), ("u", 3, "é", 1)]
    assert "string" not in next(df for df in reversed(written) if "circle" not in df.columns).schema.simpleString()


def _fold_and_count_keys(rows: pa.Table) -> pa.Table:
    folded = user_code.fold_state_rows(rows)
    return folded.set_column(3, "status", pa.array([folded.num_rows] * folded.num_rows, pa.int32()))


def test_rare_keys_are_folded_many_at_a_time(spark):
    rows = spark.range(3000).select(
        F.concat(F.lit("v"), F.col("id") % 1000).alias("name"), F.array(F.col("id").cast("string")).alias("connections"),
        F.lit(None).cast("int").alias("distance"), F.lit(0).alias("status"),
    )
    folded = user_code.grouped_fold(rows, "name", _fold_and_count_keys, STATE).collect()
    assert len(folded) == 1000 and all(len(x["connections"]) == 3 for x in folded)
    assert sum(x["status"] == 1 for x in folded) < 100


def test_a_key_may_go_on_over_many_batches(spark):
    r = random.Random(2)
    rows = [(r.choice(["hub", "hub", None, "a", "b", "é"]), r.choice([["x"], ["y", None], [], None]), r.choice([None, 1, 2]), r.choice([0, 1])) for _ in range(400)]
    expected = defaultdict(lambda: [Counter(), set(), set()])
    for name, friends, distance, status in rows:
        expected[name][0].update(friends or [])
        expected[name][1].add(distance)
        expected[name][2].add(status)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "3")
    try:
        found = user_code.grouped_fold(spark.createDataFrame(rows, STATE), "name", user_code.fold_state_rows, STATE).collect()
    finally:
        spark.conf.set(size, before)
    assert len(found) == len(expected)
    for x in found:
        friends, distances, statuses = expected[x["name"]]
        assert (Counter(x["connections"]), x["distance"], x["status"]) == (friends, min(distances - {None}), max(statuses))


def test_friends_without_edges_get_no_sketch(spark, monkeypatch):
    written = []
    monkeypatch.setattr(sketches, "cut_lineage", lambda df, keep=sketches.cut_lineage: written.append(keep(df)) or written[-1])
    edges = spark.createDataFrame([("a", f"v{i}") for i in range(50)] + [("b", "a")], EDGES)
    found = {x["name"]: x["reach"] for x in sketches.reach_size_estimate(edges, 3).collect()}
    assert abs(found["a"] - 51) <= 5 and abs(found["b"] - 52) <= 5
    assert max(df.count() for df in written) == 2
