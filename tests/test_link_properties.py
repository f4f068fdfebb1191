"""The Python link finder and Spark's native extraction agree on random bracket-heavy texts."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hopgraph.functions.links import wiki_links
from hopgraph.operators.user_code import links_in_text

# Made-up markup: brackets, pipes, hashes, letters and every line terminator, densely mixed.
ALPHABET = ["[", "]", "|", "#", "a", "B", " ", "é", "\n", "\r", "\u0085", " ", " ", "[[", "]]"]
TEXTS = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=30).map("".join), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_python_and_native_link_extraction_agree(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, text STRING")
    native = {r["i"]: r["links"] for r in df.select("i", wiki_links("text").alias("links")).collect()}
    for i, text in enumerate(texts):
        assert links_in_text(text) == native[i], repr(text)


def test_rank_raises_when_it_does_not_converge(spark):
    import pytest

    from hopgraph.operators.rank import page_rank

    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "src string, dst string")
    vertices = spark.createDataFrame([("a",), ("b",), ("c",)], "vertex string")
    with pytest.raises(RuntimeError, match="iterations"):
        page_rank(vertices, edges, damping=0.99, tolerance=1e-9, max_iterations=2)
