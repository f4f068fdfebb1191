"""Wiki dump queries agree with their reference SQL; link extraction on the worked examples; exact link rank."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hopgraph.functions.links import wiki_links
from hopgraph.operators.user_code import links_in_text
from hopgraph.plans.search_index import pages_with_word, write_search_index
from hopgraph.queries import wiki as q
from tests.reference import assert_same_rows

CASES = [
    (q.page_links_table, q.PAGE_LINKS_SQL),
    (q.nested_field, q.NESTED_FIELD_SQL),
    (q.regex_extract_all, q.REGEX_EXTRACT_ALL_SQL),
    (q.link_adjacency, q.LINK_ADJACENCY_SQL),
    (q.inbound_link_counts, q.INBOUND_LINK_COUNTS_SQL),
    (q.top_linked_titles, q.TOP_LINKED_TITLES_SQL),
    (q.link_graph_hops, q.LINK_GRAPH_HOPS_SQL),
    (q.link_edges_csv, q.LINK_EDGES_CSV_SQL),
    (q.page_current_upsert, q.PAGE_CURRENT_UPSERT_SQL),
    (q.page_link_history, q.PAGE_LINK_HISTORY_SQL),
    (q.page_search_index, q.PAGE_SEARCH_INDEX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql)


EXAMPLES = [
    ("[[A]] and [[B]]", ["A", "B"]),
    ("[[A]] [[A]]", ["A", "A"]),
    ("[[A|b]]", ["A|b"]),
    ("[[A#s]]", ["A#s"]),
    ("[[A]", ["A"]),
    ("[[]]", [""]),
    ("[[[A]]]", ["[A"]),
    ("[[File:x|see [[B]] c]]", ["File:x|see [[B"]),
    ("[[A\nB]]", []),
    ("[[A\r\nB]]", []),
    ("[[A B]]", []),
    ("[[A\n[[B]]", ["B"]),
    ("[A] none", []),
    ("[[a[[]", ["a[[", ""]),
    ("[[[]", ["[", ""]),
    ("[[ Velmont Portal ]] [[velmont portal]] [[Ünïcödé]]", [" Velmont Portal ", "velmont portal", "Ünïcödé"]),
    (None, None),
]


def test_link_examples_native_and_user_function(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(EXAMPLES)], "i INT, text STRING")
    got = {r["i"]: r["links"] for r in df.select("i", wiki_links("text").alias("links")).collect()}
    for i, (text, want) in enumerate(EXAMPLES):
        assert got[i] == want, text
        assert links_in_text(text) == (want or []), text


def test_user_function_explodes_to_page_links(spark, odd):
    from collections import Counter

    exploded = q.scalar_udf(spark, odd).select("title", F.explode("links").alias("link"))
    native = q.page_links_table(spark, odd)
    assert Counter(map(tuple, exploded.collect())) == Counter(map(tuple, native.collect()))
    assert q.scalar_udf(spark, odd).where(F.col("links").isNull()).count() == 0


def test_link_rank_matches_exact_solution(spark, sf001):
    d = 0.85
    ranked = {r["vertex"]: r["rank"] for r in q.link_rank(spark, sf001).collect()}
    titles = {r["title"] for r in spark.read.parquet(f"{sf001}/wiki_dump.parquet").select("title").collect()}
    pairs = {(r["title"], r["link"]) for r in q.page_links_table(spark, sf001).collect()}
    vertices = sorted(titles | {link for _, link in pairs})
    index = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    out = np.zeros(n)
    for u, _ in pairs:
        out[index[u]] += 1
    # Dense system: rank = (1-d)/N + d * (dangling/N + M rank), solved directly.
    m = np.zeros((n, n))
    for u, v in pairs:
        m[index[v], index[u]] += 1.0 / out[index[u]]
    m += np.outer(np.ones(n), (out == 0).astype(float)) / n
    exact = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    assert set(ranked) == set(vertices)
    for v in vertices:
        assert abs(ranked[v] - exact[index[v]]) <= 1e-4 * exact[index[v]], v
    assert abs(sum(ranked.values()) - 1.0) < 1e-6


def test_pages_are_found_by_word_from_the_stored_index(spark, scratch):
    revision = "struct<id: bigint, timestamp: timestamp, text: struct<_VALUE: string>>"
    texts = {1: "Caf\u00e9 [[tea]] tea", 2: "cafe\u0301, CAF\u00c9!", 3: "tea", 4: None}
    rows = [(i, "t", (1, None, (text,))) for i, text in texts.items()]
    write_search_index(spark.createDataFrame(rows, f"id bigint, title string, revision {revision}"), scratch)
    assert [(r.id, r.occurrences) for r in pages_with_word(spark, scratch, "CAFE\u0301").collect()] == [(2, 2), (1, 1)]
    assert pages_with_word(spark, scratch, "coffee").isEmpty()
