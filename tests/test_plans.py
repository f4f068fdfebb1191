"""Physical plans: filters and columns reach the scan, aggregates combine map-side, hot paths stay in the JVM."""

from __future__ import annotations

from hopgraph.operators import components, traversal
from hopgraph.queries import graph, wiki
from hopgraph.session import SALT, over_salts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan: str) -> bool:
    return not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow"))


def test_equality_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(graph.filter_equals(spark, sf001))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,quill_daily)]" in plan


def test_scans_read_only_used_columns(spark, sf001):
    assert "ReadSchema: struct<name:string,friend:string>" in _plan(graph.adjacency_set(spark, sf001))
    assert "ReadSchema: struct<title:string,revision:struct<text:struct<_VALUE:string>>>" in _plan(
        wiki.page_links_table(spark, sf001)
    )


def test_user_functions_run_on_arrow_batches(spark, sf001):
    assert "ArrowEvalPython" in _plan(wiki.scalar_udf(spark, sf001))
    assert "MapInPandas" in _plan(graph.map_rows(spark, sf001))


def test_later_traversal_rounds_move_only_the_ready_names(spark):
    merged = spark.createDataFrame([("a", ["b", None], 0, 1), (None, ["c"], None, 0)], "name string, connections array<string>, distance int, status int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        arcs = traversal.neighbour_arcs(merged)
        joined = arcs.join(over_salts(merged.selectExpr("name AS key")), ["key", SALT])
        shuffles = [line for line in _plan(joined).split("InMemoryRelation")[0].splitlines() if "Exchange" in line]
        rows = traversal.label_round(merged, arcs, 1).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert not shuffles
    assert {tuple(r) for r in rows} == {("a", 0, 2), ("b", 1, 1), (None, 1, 1)}


def test_the_centre_of_a_large_star_is_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    before = {key: spark.conf.get(key) for key in settings}
    pairs = spark.range(1, 100_000, numPartitions=8).selectExpr("CONCAT('v', id) AS hi", "'a' AS lo")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        linked = components._large_star(pairs)
        assert len(linked.collect()) == 99_999
        assert "skew=true" in _plan(linked)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
