"""Link targets, page audits, cleaned edges and growth on small hand-worked inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hopgraph.operators.hops import frontier_search
from hopgraph.plans.edge_history import clean_edge_list
from hopgraph.plans.link_targets import link_target_titles, page_link_audit
from hopgraph.queries import graph
from hopgraph.sources.csv_files import read_csv_strings, write_csv
from hopgraph.sources.xml_dump import read_page_dump, read_page_dump_split, write_page_dump
from tests.reference import assert_same_rows

DUMP = "id BIGINT, title STRING, revision STRUCT<id: BIGINT, timestamp: TIMESTAMP, text: STRUCT<_VALUE: STRING>>"


def test_links_lead_to_titles_whatever_label_section_or_first_letter(spark):
    links = ["Tea", "Tea|a drink", "Tea#History", " Tea ", "tea", "TEA", "|x", "Gone", "Tea"]
    found = link_target_titles(
        spark.createDataFrame([("A", link) for link in links], "title STRING, link STRING"),
        spark.createDataFrame([("Tea",), ("A",), ("Tea",), (None,)], "title STRING"),
    )
    expected = {x: "Tea" for x in links[:5]} | dict.fromkeys(links[5:8])
    assert {r.link: r.target for r in found.collect()} == expected and found.count() == 8


def test_audit_counts_current_links_only(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        (1, "A", (1, old, ("[[C]]",))),
        (1, "A", (2, new, ("[[B]] [[b|again]] [[Gone]] [[A]] [[|x]]",))),
        (2, "B", (3, new, ("[[A]]",))),
        (3, "C", None),
    ]
    found = {tuple(r) for r in page_link_audit(spark.createDataFrame(rows, DUMP)).collect()}
    assert found == {("A", 1, 1, 1), ("B", 1, 1, 0), ("C", 0, 0, 0)}


def test_clean_edges_merge_spellings(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("Zoé", " bo", None), ("zoé ", "BO", day), ("a b", "a b", None), (None, "x", day)]
    found = {tuple(r) for r in clean_edge_list(spark.createDataFrame(rows, "name STRING, friend STRING, added_at TIMESTAMP")).collect()}
    assert found == {("zoé", "bo", day, 2), ("a b", "a b", None, 1)}


def test_growth_matches_sql(spark, sf0001):
    assert_same_rows(graph.daily_graph_growth(spark, sf0001), sf0001, graph.DAILY_GRAPH_GROWTH_SQL)


def test_csv_values_with_line_feeds_need_multi_line(spark, scratch):
    rows = spark.createDataFrame([("a\nb", "c\rd")], "name STRING, friend STRING")
    with pytest.raises(Exception, match="line feed"):
        write_csv(rows, f"{scratch}/plain", header=True)
    write_csv(rows, f"{scratch}/multi", header=True, multi_line=True)
    assert [tuple(r) for r in read_csv_strings(spark, f"{scratch}/multi", multi_line=True).collect()] == [("a\nb", "c\rd")]


@pytest.mark.parametrize("read", [read_page_dump, read_page_dump_split])
def test_white_space_text_is_kept(spark, scratch, read):
    texts = {"spaces": "  ", "lines": "\n\n", "word": " w ", "empty": None}
    pages = spark.createDataFrame(list(texts.items()), "title STRING, text STRING").select(
        "title", F.struct(F.struct(F.col("text").alias("_VALUE")).alias("text")).alias("revision")
    )
    write_page_dump(pages, scratch)
    assert {r.title: r.text for r in read(spark, scratch).select("title", "revision.text._VALUE").toDF("title", "text").collect()} == texts


def test_large_frontiers_find_the_same_vertices(spark):
    arcs = spark.createDataFrame([("hub", f"v{k}") for k in range(200)] + [("v7", "w"), ("w", "hub")], "name STRING, friend STRING")
    start = spark.createDataFrame([("hub",)], "name STRING")
    found = {tuple(r) for r in frontier_search(arcs, start, broadcast_bytes=-1).collect()}
    assert found == {("hub", 0), ("w", 2)} | {(f"v{k}", 1) for k in range(200)}
