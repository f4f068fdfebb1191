"""Results do not depend on how the input rows are split into partitions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hopgraph.operators import adjacency, components, hops, user_code
from hopgraph.plans.link_jobs import inbound_link_counts, page_links
from hopgraph.session import SALT, SALTS, keyed_cache, over_salts


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def _per_load(edges):
    counted = user_code.map_partitions(edges.select("load_id"), user_code.rows_per_load, "load_id bigint, edges bigint")
    return counted.groupBy("load_id").agg(F.sum("edges").alias("edges"))


def _folded(edges):
    lifted = edges.select(
        "name",
        F.array("friend").alias("connections"),
        F.lit(None).cast("int").alias("distance"),
        F.lit(0).alias("status"),
    )
    folded = user_code.grouped_fold(
        lifted, "name", user_code.fold_state_rows, "name string, connections array<string>, distance int, status int"
    )
    return folded.select("name", F.array_sort("connections").alias("connections"), "status")


EDGE_JOBS = {
    "adjacency_set": adjacency.adjacency_set,
    "vertex_degrees": adjacency.vertex_degrees,
    "hop_distances": lambda e: hops.hop_distances(e, "quill_daily", 3),
    "weak_components": components.weak_components,
    "partition_counts": _per_load,
    "grouped_fold": _folded,
}


@pytest.mark.parametrize("job", sorted(EDGE_JOBS))
def test_edge_jobs_ignore_partitioning(spark, odd, job):
    edges = spark.read.parquet(f"{odd}/friend_edges.parquet")
    one = _rows(EDGE_JOBS[job](edges.repartition(1)))
    many = _rows(EDGE_JOBS[job](edges.repartition(13, "friend")))
    assert one == many


def test_link_jobs_ignore_partitioning(spark, odd):
    dump = spark.read.parquet(f"{odd}/wiki_dump.parquet")
    one = inbound_link_counts(page_links(dump.repartition(1)))
    many = inbound_link_counts(page_links(dump.repartition(11)))
    assert _rows(one) == _rows(many)


def test_only_frequent_keys_of_a_cache_are_spread(spark):
    hub = spark.range(20_000).selectExpr("'hub' AS name", "CAST(id AS string) AS friend")
    others = spark.range(40_000).selectExpr("CONCAT('v', id % 20000) AS name", "CAST(id AS string) AS friend")
    arcs = keyed_cache(hub.union(others), "name", "friend")
    assert arcs.where("name = 'hub'").select(SALT).distinct().count() == SALTS
    vertices = arcs.select("name").distinct()
    moved = over_salts(vertices, arcs)
    # At most 500 other keys can be taken for frequent ones; all 20,001 would be 320,016 rows.
    assert moved.count() <= 20_001 + 501 * (SALTS - 1)
    assert arcs.join(moved, ["name", SALT]).count() == 60_000
    arcs.unpersist()
