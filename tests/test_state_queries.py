"""Traversal-state queries agree with their reference SQL, on clean and odd data."""

from __future__ import annotations

import pytest

from hopgraph.queries import state as q
from tests.reference import assert_same_rows

CASES = [
    (q.group_min_max, q.GROUP_MIN_MAX_SQL),
    (q.concat_arrays, q.CONCAT_ARRAYS_SQL),
    (q.concat_distinct_arrays, q.CONCAT_DISTINCT_ARRAYS_SQL),
    (q.explode_array, q.EXPLODE_ARRAY_SQL),
    (q.flatten_array, q.FLATTEN_ARRAY_SQL),
    (q.computed_column, q.COMPUTED_COLUMN_SQL),
    (q.typed_literals, q.TYPED_LITERALS_SQL),
    (q.bfs_expand, q.BFS_EXPAND_SQL),
    (q.bfs_settle, q.BFS_SETTLE_SQL),
    (q.bfs_merge, q.BFS_MERGE_SQL),
    (q.bfs_advance, q.BFS_ADVANCE_SQL),
    (q.traversal_resume, q.TRAVERSAL_RESUME_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql)


def test_concat_examples(spark):
    from hopgraph.operators.adjacency import group_concat

    df = spark.createDataFrame(
        [("k", ["x", "y"]), ("k", ["x", "y"]), ("k", ["y"]), ("k", None), ("n", None)],
        "name STRING, connections ARRAY<STRING>",
    )
    every = {r["name"]: r["connections"] for r in group_concat(df, "name", "connections").collect()}
    distinct = {r["name"]: r["connections"] for r in group_concat(df, "name", "connections", True).collect()}
    assert every == {"k": ["x", "x", "y", "y", "y"], "n": []}
    assert distinct == {"k": ["x", "y", "y"], "n": []}
