"""Jobs that save progress: they resume after a stop, and repeating a step changes nothing."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from hopgraph.operators.adjacency import adjacency_set
from hopgraph.operators.hops import hop_distances
from hopgraph.operators.traversal import bfs_advance, next_round
from hopgraph.plans.pages import latest_revisions, revisions, upsert_pages
from hopgraph.plans.resume import resume_traversal


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_traversal_resume_after_stop(spark, odd, scratch):
    state = spark.read.parquet(f"{odd}/walk_state.parquet")
    first = next_round(state).first()["first_round"]
    resume_traversal(state, scratch, rounds=3, stop_after=1)
    got = resume_traversal(state, scratch, rounds=3)
    assert _rows(got) == _rows(bfs_advance(state, 3, first))


def test_upserts_ignore_order_split_and_repeats(spark, odd, scratch):
    dump = spark.read.parquet(f"{odd}/wiki_dump.parquet")
    newer = dump.where(F.col("revision.timestamp") >= F.lit("2026-03-01"))
    older = dump.where((F.col("revision.timestamp") < F.lit("2026-03-01")) | F.col("revision.timestamp").isNull())
    upsert_pages(f"{scratch}/a", newer)
    upsert_pages(f"{scratch}/a", older)
    split = upsert_pages(f"{scratch}/a", older)
    whole = latest_revisions(revisions(dump))
    assert _rows(split) == _rows(whole)
