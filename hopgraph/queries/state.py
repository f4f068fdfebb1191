"""Queries over ``walk_state``, the saved rows of a breadth-first traversal between rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.functions.arrays import empty_string_array
from hopgraph.functions.choice import typed_null
from hopgraph.operators import adjacency as adj
from hopgraph.operators import traversal
from hopgraph.plans.resume import resume_traversal
from hopgraph.session import read_table, work_dir


def _state(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "walk_state")


def group_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Least distance and greatest status per name."""
    return adj.group_min_max(_state(spark, folder), "name", "distance", "status")


GROUP_MIN_MAX_SQL = "SELECT name, MIN(distance) AS distance, MAX(status) AS status FROM walk_state GROUP BY name"


def concat_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """All neighbour lists of each name concatenated, sorted with nulls last."""
    return adj.group_concat(_state(spark, folder), "name", "connections")


# Sorted concatenation of the group's lists; DuckDB's flatten of an empty list of lists is [].
CONCAT_ARRAYS_SQL = """
SELECT name, list_sort(flatten(COALESCE(list(connections) FILTER (WHERE connections IS NOT NULL), [])), 'ASC', 'NULLS LAST')::VARCHAR[] AS connections
FROM walk_state GROUP BY name
"""


def concat_distinct_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct neighbour lists of each name concatenated, sorted with nulls last."""
    return adj.group_concat(_state(spark, folder), "name", "connections", distinct_arrays=True)


CONCAT_DISTINCT_ARRAYS_SQL = """
SELECT name, list_sort(flatten(COALESCE(list(DISTINCT connections) FILTER (WHERE connections IS NOT NULL), [])), 'ASC', 'NULLS LAST')::VARCHAR[] AS connections
FROM walk_state GROUP BY name
"""


def explode_array(spark: SparkSession, folder: str) -> DataFrame:
    """One row per neighbour-list element; null or empty lists give none."""
    return _state(spark, folder).select("name", F.explode("connections").alias("neighbour"))


EXPLODE_ARRAY_SQL = "SELECT name, unnest(connections) AS neighbour FROM walk_state"


def flatten_array(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's neighbours followed by its own name, from the nested array ``[connections, [name]]``."""
    state = _state(spark, folder)
    return state.select("name", F.flatten(F.array(F.col("connections"), F.array(F.col("name")))).alias("members"))


FLATTEN_ARRAY_SQL = """
SELECT name, CASE WHEN connections IS NOT NULL THEN list_concat(connections, [name]) END AS members FROM walk_state
"""


def computed_column(spark: SparkSession, folder: str) -> DataFrame:
    """Every state row plus ``next_distance = distance + 1``."""
    return _state(spark, folder).withColumn("next_distance", (F.col("distance") + 1).cast("int"))


COMPUTED_COLUMN_SQL = """
SELECT name, connections, distance, status, CAST(distance + 1 AS INTEGER) AS next_distance FROM walk_state
"""


def typed_literals(spark: SparkSession, folder: str) -> DataFrame:
    """Every name with a constant round 0, a typed null distance and an empty neighbour list."""
    return _state(spark, folder).select(
        "name",
        F.lit(0).cast("int").alias("round"),
        typed_null("int").alias("distance"),
        empty_string_array().alias("connections"),
    )


TYPED_LITERALS_SQL = """
SELECT name, CAST(0 AS INTEGER) AS round, CAST(NULL AS INTEGER) AS distance, []::VARCHAR[] AS connections FROM walk_state
"""


def bfs_expand(spark: SparkSession, folder: str, round_number: int = 1) -> DataFrame:
    """The frontier step of round ``round_number`` over the saved state."""
    return traversal.bfs_expand(_state(spark, folder), round_number)


BFS_EXPAND_SQL = """
SELECT unnest(connections) AS name, []::VARCHAR[] AS connections, CAST(1 AS INTEGER) AS distance, CAST(1 AS INTEGER) AS status
FROM walk_state WHERE status = 1
"""


def bfs_settle(spark: SparkSession, folder: str) -> DataFrame:
    """The saved state with its ready rows marked done."""
    return traversal.bfs_settle(_state(spark, folder))


BFS_SETTLE_SQL = """
SELECT name, connections, distance, CAST(CASE WHEN status = 1 THEN 2 ELSE status END AS INTEGER) AS status FROM walk_state
"""


def bfs_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The saved state merged to one row per name."""
    return traversal.bfs_merge(_state(spark, folder))


BFS_MERGE_SQL = """
SELECT name, list_sort(flatten(COALESCE(list(connections) FILTER (WHERE connections IS NOT NULL), [])), 'ASC', 'NULLS LAST')::VARCHAR[] AS connections,
       MIN(distance) AS distance, MAX(status) AS status
FROM walk_state GROUP BY name
"""


def bfs_advance(spark: SparkSession, folder: str, rounds: int = 3, first_round: int = 1) -> DataFrame:
    """The saved state advanced ``rounds`` rounds, numbered from ``first_round``."""
    return traversal.bfs_advance(_state(spark, folder), rounds, first_round)


def traversal_resume(spark: SparkSession, folder: str, rounds: int = 3) -> DataFrame:
    """The saved state advanced ``rounds`` rounds past its greatest distance, each round saved."""
    return resume_traversal(_state(spark, folder), work_dir(spark, "traversal-resume"), rounds)


def _advance_sql(first_round: int | str, rounds: int) -> str:
    """Reference SQL for advancing ``walk_state``: one CTE per round, numbered from ``first_round``.

    ``first_round`` is a number or a scalar SQL expression.
    """
    merge = """SELECT name, list_sort(flatten(COALESCE(list(connections) FILTER (WHERE connections IS NOT NULL), [])), 'ASC', 'NULLS LAST')::VARCHAR[] AS connections,
       MIN(distance) AS distance, MAX(status) AS status FROM ({rows}) GROUP BY name"""
    steps = []
    previous = "walk_state"
    for i in range(rounds):
        rows = (
            f"SELECT unnest(connections) AS name, []::VARCHAR[] AS connections, CAST(({first_round}) + {i} AS INTEGER) AS distance, 1 AS status "
            f"FROM {previous} WHERE status = 1 UNION ALL "
            f"SELECT name, connections, distance, CASE WHEN status = 1 THEN 2 ELSE status END FROM {previous}"
        )
        steps.append(f"r{i} AS ({merge.format(rows=rows)})")
        previous = f"r{i}"
    if not steps:
        return merge.format(rows="SELECT * FROM walk_state")
    return (
        "WITH " + ",\n".join(steps)
        + f"\nSELECT name, connections, CAST(distance AS INTEGER) AS distance, CAST(status AS INTEGER) AS status FROM {previous}"
    )


BFS_ADVANCE_SQL = _advance_sql(1, 3)
TRAVERSAL_RESUME_SQL = _advance_sql("SELECT COALESCE(MAX(distance), 0) + 1 FROM walk_state", 3)
