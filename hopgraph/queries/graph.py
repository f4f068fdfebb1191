"""Queries over the ``friend_edges`` and ``hop_requests`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.functions.arrays import to_array as to_array_column
from hopgraph.functions.choice import if_else as if_else_column
from hopgraph.operators import adjacency as adj
from hopgraph.operators import hops, sketches, user_code
from hopgraph.operators.components import component_sizes as components_sized
from hopgraph.operators.components import weak_components as components_of
from hopgraph.operators.traversal import bfs_seed as seed_state
from hopgraph.plans import edge_history
from hopgraph.plans.hop_jobs import DISTANCE_SCHEMA
from hopgraph.plans.hop_jobs import round_status_counts as status_counts
from hopgraph.plans.hop_jobs import round_trace
from hopgraph.plans.table_jobs import edge_rejects as edge_rejects_of
from hopgraph.plans.table_jobs import write_quarantine
from hopgraph.plans.incremental import apply_edge_loads, apply_loads_to_distances
from hopgraph.session import read_table, work_dir
from hopgraph.sources.csv_files import read_csv_strings, write_csv

# The hub handle, present at every scale; the default source of the graph queries.
HUB = "quill_daily"
# A frequent edge target that never starts an edge; the default target of reverse searches.
HOT_TARGET = "lumen_cast"


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "friend_edges")


def adjacency_list(spark: SparkSession, folder: str) -> DataFrame:
    """Out-neighbours of every name, parallel edges kept, sorted."""
    return adj.adjacency_list(_edges(spark, folder))


ADJACENCY_LIST_SQL = """
SELECT name, COALESCE(list(friend ORDER BY friend) FILTER (WHERE friend IS NOT NULL), []::VARCHAR[]) AS connections
FROM friend_edges GROUP BY name
"""


def adjacency_set(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct out-neighbours of every name, sorted."""
    return adj.adjacency_set(_edges(spark, folder))


ADJACENCY_SET_SQL = """
SELECT name, COALESCE(list(DISTINCT friend ORDER BY friend) FILTER (WHERE friend IS NOT NULL), []::VARCHAR[]) AS connections
FROM friend_edges GROUP BY name
"""


def grouped_fold(spark: SparkSession, folder: str, source: str = HUB) -> DataFrame:
    """Each name's rows folded by user code into a state row: all friends (nulls kept), status marks the source."""
    edges = _edges(spark, folder)
    lifted = edges.select(
        "name",
        F.array(F.col("friend")).alias("connections"),
        F.lit(None).cast("int").alias("distance"),
        if_else_column("name", source, 1, 0).cast("int").alias("status"),
    )
    folded = user_code.grouped_fold(
        lifted, "name", user_code.fold_state_rows,
        "name string, connections array<string>, distance int, status int",
    )
    return folded.select("name", F.array_sort("connections").alias("connections"), "distance", "status")


GROUPED_FOLD_SQL = """
SELECT name, list_sort(list(friend), 'ASC', 'NULLS LAST') AS connections, CAST(NULL AS INTEGER) AS distance,
       CAST(CASE WHEN name = 'quill_daily' THEN 1 ELSE 0 END AS INTEGER) AS status
FROM friend_edges GROUP BY name
"""


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In- and out-degree of every handle, as edge rows and as distinct neighbours."""
    return adj.vertex_degrees(_edges(spark, folder))


VERTEX_DEGREES_SQL = """
WITH e AS (SELECT name, friend FROM friend_edges WHERE name IS NOT NULL AND friend IS NOT NULL),
v AS (SELECT name AS vertex FROM friend_edges WHERE name IS NOT NULL
      UNION SELECT friend FROM friend_edges WHERE friend IS NOT NULL),
o AS (SELECT name AS vertex, COUNT(*) AS c, COUNT(DISTINCT friend) AS d FROM e GROUP BY name),
i AS (SELECT friend AS vertex, COUNT(*) AS c, COUNT(DISTINCT name) AS d FROM e GROUP BY friend)
SELECT v.vertex, CAST(COALESCE(o.c, 0) AS BIGINT) AS out_edges, CAST(COALESCE(o.d, 0) AS BIGINT) AS out_neighbours,
       CAST(COALESCE(i.c, 0) AS BIGINT) AS in_edges, CAST(COALESCE(i.d, 0) AS BIGINT) AS in_neighbours
FROM v LEFT JOIN o USING (vertex) LEFT JOIN i USING (vertex)
"""


def sink_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Edge targets that never start an edge row."""
    return adj.sink_vertices(_edges(spark, folder))


SINK_VERTICES_SQL = """
SELECT DISTINCT friend AS name FROM friend_edges WHERE friend IS NOT NULL
EXCEPT SELECT name FROM friend_edges WHERE name IS NOT NULL
"""


def top_out_degree(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The names with the most distinct out-neighbours."""
    return adj.top_out_degree(_edges(spark, folder), k)


TOP_OUT_DEGREE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, name) AS INTEGER) AS rank, name, n AS out_neighbours
FROM (SELECT name, CAST(COUNT(DISTINCT friend) AS BIGINT) AS n FROM friend_edges WHERE name IS NOT NULL GROUP BY name)
ORDER BY n DESC, name LIMIT 20
"""


def weak_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every handle labelled with the least handle of its weakly connected component."""
    return components_of(_edges(spark, folder))


WEAK_COMPONENTS_SQL = """
WITH RECURSIVE u AS (
  SELECT name AS a, friend AS b FROM friend_edges WHERE name IS NOT NULL AND friend IS NOT NULL
  UNION SELECT friend, name FROM friend_edges WHERE name IS NOT NULL AND friend IS NOT NULL),
v AS (SELECT name AS vertex FROM friend_edges WHERE name IS NOT NULL
      UNION SELECT friend FROM friend_edges WHERE friend IS NOT NULL),
lab(vertex, label) USING KEY (vertex) AS (
  SELECT v.vertex, LEAST(v.vertex, COALESCE(MIN(u.b), v.vertex)) FROM v LEFT JOIN u ON u.a = v.vertex GROUP BY v.vertex
  UNION
  SELECT u.b, MIN(x.label) FROM lab x JOIN u ON u.a = x.vertex JOIN recurring.lab r ON r.vertex = u.b
  WHERE x.label < r.label GROUP BY u.b)
SELECT vertex AS name, label AS component FROM lab
"""


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices and distinct undirected edges of every weakly connected component, largest first."""
    return components_sized(_edges(spark, folder))


COMPONENT_SIZES_SQL = f"""
WITH lab AS ({WEAK_COMPONENTS_SQL}),
e AS (SELECT DISTINCT LEAST(name, friend) AS a, GREATEST(name, friend) AS b FROM friend_edges
      WHERE name IS NOT NULL AND friend IS NOT NULL AND name <> friend),
ec AS (SELECT lab.component, CAST(COUNT(*) AS BIGINT) AS edges FROM e JOIN lab ON lab.name = e.a GROUP BY lab.component)
SELECT v.component, v.vertices, COALESCE(ec.edges, 0) AS edges
FROM (SELECT component, CAST(COUNT(*) AS BIGINT) AS vertices FROM lab GROUP BY component) v
LEFT JOIN ec ON ec.component = v.component
"""

# A moment inside the data's time span, the default cut-off of point-in-time searches.
AS_OF = "2026-04-01 00:00:00"


def hop_distances_as_of(
    spark: SparkSession, folder: str, source: str = HUB, max_hops: int = 3, as_of: str = AS_OF
) -> DataFrame:
    """Bounded hop distances over only the edges added at or before ``as_of`` (rows without a time excluded)."""
    return hops.hop_distances(hops.edges_as_of(_edges(spark, folder), as_of), source, max_hops)


HOP_DISTANCES_AS_OF_SQL = f"""
WITH RECURSIVE e AS (SELECT name, friend FROM friend_edges WHERE added_at <= TIMESTAMP '{AS_OF}'),
walk(name, hops) AS (
  SELECT DISTINCT name, 0 FROM e WHERE name = 'quill_daily'
  UNION
  SELECT e.friend, w.hops + 1 FROM walk w JOIN e ON e.name = w.name
  WHERE w.hops < 3 AND e.friend IS NOT NULL)
SELECT name, CAST(MIN(hops) AS INTEGER) AS distance FROM walk GROUP BY name
"""


def hop_distances_table(spark: SparkSession, folder: str, source: str = HUB, max_hops: int = 3) -> DataFrame:
    """Bounded hop distances from ``source`` over the edge table."""
    return hops.hop_distances(_edges(spark, folder), source, max_hops)


def full_reachability(spark: SparkSession, folder: str, source: str = HUB) -> DataFrame:
    """Fewest hops from ``source`` to every vertex it reaches, without a hop limit."""
    return hops.hop_distances(_edges(spark, folder), source, None)


HOP_DISTANCES_SQL = """
WITH RECURSIVE walk(name, hops) AS (
  SELECT DISTINCT name, 0 FROM friend_edges WHERE name = 'quill_daily'
  UNION
  SELECT e.friend, w.hops + 1 FROM walk w JOIN friend_edges e ON e.name = w.name
  WHERE w.hops < 3 AND e.friend IS NOT NULL)
SELECT name, CAST(MIN(hops) AS INTEGER) AS distance FROM walk GROUP BY name
"""

FULL_REACHABILITY_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT name, friend FROM friend_edges WHERE name IS NOT NULL AND friend IS NOT NULL),
walk(name, hops) USING KEY (name) AS (
  SELECT DISTINCT name, 0 FROM friend_edges WHERE name = 'quill_daily'
  UNION
  SELECT e.friend, MIN(w.hops) + 1 FROM walk w JOIN e ON e.name = w.name
  LEFT JOIN recurring.walk r ON r.name = e.friend WHERE r.name IS NULL GROUP BY e.friend)
SELECT name, CAST(hops AS INTEGER) AS distance FROM walk
"""


def reverse_hops(spark: SparkSession, folder: str, target: str = HOT_TARGET, max_hops: int = 3) -> DataFrame:
    """Every vertex that reaches ``target`` within ``max_hops``, with its fewest hops."""
    return hops.hop_distances(hops.reverse_edges(_edges(spark, folder)), target, max_hops)


REVERSE_HOPS_SQL = """
WITH RECURSIVE walk(name, hops) AS (
  SELECT DISTINCT friend, 0 FROM friend_edges WHERE friend = 'lumen_cast'
  UNION
  SELECT e.name, w.hops + 1 FROM walk w JOIN friend_edges e ON e.friend = w.name
  WHERE w.hops < 3 AND e.name IS NOT NULL)
SELECT name, CAST(MIN(hops) AS INTEGER) AS distance FROM walk GROUP BY name
"""


def undirected_hops(spark: SparkSession, folder: str, source: str = HUB, max_hops: int = 3) -> DataFrame:
    """Fewest hops from ``source`` when edges may be walked either way."""
    return hops.hop_distances(hops.both_directions(_edges(spark, folder)), source, max_hops)


UNDIRECTED_HOPS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT name, friend FROM (SELECT name, friend FROM friend_edges UNION ALL SELECT friend, name FROM friend_edges)
  WHERE name IS NOT NULL AND friend IS NOT NULL),
walk(name, hops) AS (
  SELECT DISTINCT name, 0 FROM (SELECT name FROM friend_edges UNION ALL SELECT friend FROM friend_edges) WHERE name = 'quill_daily'
  UNION
  SELECT e.friend, w.hops + 1 FROM walk w JOIN e ON e.name = w.name WHERE w.hops < 3)
SELECT name, CAST(MIN(hops) AS INTEGER) AS distance FROM walk GROUP BY name
"""


def hop_histogram(spark: SparkSession, folder: str, source: str = HUB, max_hops: int = 3) -> DataFrame:
    """How many vertices lie at each distance from ``source``."""
    return hops.hop_histogram(hops.hop_distances(_edges(spark, folder), source, max_hops))


HOP_HISTOGRAM_SQL = f"""
SELECT distance, CAST(COUNT(*) AS BIGINT) AS vertices FROM ({HOP_DISTANCES_SQL}) GROUP BY distance
"""


def round_status_counts(spark: SparkSession, folder: str, source: str = HUB, rounds: int = 4) -> DataFrame:
    """Per round of the traversal trace, how many vertices are pending, ready and done."""
    return status_counts(round_trace(_edges(spark, folder), source, rounds))


ROUND_TRACE_SQL = """
WITH RECURSIVE walk(name, hops) AS (
  SELECT DISTINCT friend, 1 FROM friend_edges WHERE name = 'quill_daily' AND friend IS NOT NULL
  UNION
  SELECT e.friend, w.hops + 1 FROM walk w JOIN friend_edges e ON e.name = w.name
  WHERE w.hops < 4 AND e.friend IS NOT NULL),
reached AS (SELECT name, MIN(hops) AS h FROM walk GROUP BY name),
adj AS (SELECT name, COALESCE(list(friend ORDER BY friend) FILTER (WHERE friend IS NOT NULL), []::VARCHAR[]) AS friends
        FROM friend_edges GROUP BY name),
vert AS (SELECT adj.name AS a_name, reached.name AS r_name, friends, h FROM adj FULL JOIN reached ON adj.name = reached.name)
SELECT CAST(r AS INTEGER) AS round, COALESCE(a_name, r_name) AS name,
       CAST(CASE WHEN h <= r THEN h END AS INTEGER) AS distance,
       COALESCE(friends, []::VARCHAR[]) AS connections,
       CAST(CASE WHEN (a_name IS NOT NULL AND a_name = 'quill_daily') OR h < r THEN 2 WHEN h = r THEN 1 ELSE 0 END AS INTEGER) AS status
FROM vert CROSS JOIN range(1, 5) t(r)
WHERE friends IS NOT NULL OR h <= r
"""

ROUND_STATUS_COUNTS_SQL = f"""
SELECT round, status, CAST(COUNT(*) AS BIGINT) AS vertices FROM ({ROUND_TRACE_SQL}) GROUP BY round, status
"""


def multi_source_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded hop distances for every request of ``hop_requests`` at once."""
    return hops.multi_source_hop_distances(_edges(spark, folder), read_table(spark, folder, "hop_requests"))


MULTI_SOURCE_HOPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT name, friend FROM friend_edges WHERE name IS NOT NULL AND friend IS NOT NULL),
req AS (SELECT request_id, source, COALESCE(max_hops, 3) AS lim FROM hop_requests
        WHERE source IS NOT NULL AND source IN (SELECT name FROM friend_edges)),
src AS (SELECT source, MAX(lim) AS lim FROM req GROUP BY source),
walk(source, name, hops) AS (
  SELECT source, source, 0 FROM src
  UNION
  SELECT w.source, e.friend, w.hops + 1 FROM walk w JOIN e ON e.name = w.name JOIN src ON src.source = w.source
  WHERE w.hops < src.lim),
best AS (SELECT source, name, MIN(hops) AS d FROM walk GROUP BY source, name)
SELECT req.request_id, best.name, CAST(best.d AS INTEGER) AS distance
FROM req JOIN best ON best.source = req.source WHERE best.d <= req.lim
"""


def request_reach_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, how many vertices it reaches and its greatest distance."""
    requests = read_table(spark, folder, "hop_requests")
    per_request = hops.reach_summary(_edges(spark, folder), requests)
    return requests.select("request_id").join(per_request, "request_id", "left").select(
        "request_id",
        F.coalesce(F.col("reached"), F.lit(0)).cast("bigint").alias("reached"),
        F.col("deepest").cast("int").alias("deepest"),
    )


REQUEST_REACH_SUMMARY_SQL = f"""
SELECT r.request_id, CAST(COUNT(m.name) AS BIGINT) AS reached, CAST(MAX(m.distance) AS INTEGER) AS deepest
FROM hop_requests r LEFT JOIN ({MULTI_SOURCE_HOPS_SQL}) m ON m.request_id = r.request_id
GROUP BY r.request_id
"""


def bfs_seed(spark: SparkSession, folder: str, source: str = HUB, source_distance: int | None = 0) -> DataFrame:
    """Initial traversal state from the edge table."""
    return seed_state(_edges(spark, folder), source, source_distance)


BFS_SEED_SQL = """
SELECT name, COALESCE(list(DISTINCT friend ORDER BY friend) FILTER (WHERE friend IS NOT NULL), []::VARCHAR[]) AS connections,
       CAST(CASE WHEN name = 'quill_daily' THEN 0 END AS INTEGER) AS distance,
       CAST(CASE WHEN name = 'quill_daily' THEN 1 ELSE 0 END AS INTEGER) AS status
FROM friend_edges GROUP BY name
"""


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """The edge list together with its reverse, by column position."""
    edges = _edges(spark, folder).select("name", "friend")
    return edges.union(edges.select("friend", "name"))


UNION_ALL_SQL = """
SELECT name, friend FROM friend_edges UNION ALL SELECT friend, name FROM friend_edges
"""


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The ``name`` and ``friend`` columns of every edge row."""
    return _edges(spark, folder).select("name", "friend")


PROJECT_COLUMNS_SQL = "SELECT name, friend FROM friend_edges"


def filter_equals(spark: SparkSession, folder: str, value: str = HUB) -> DataFrame:
    """Edge rows whose ``name`` equals ``value`` exactly."""
    return _edges(spark, folder).where(F.col("name") == F.lit(value))


FILTER_EQUALS_SQL = "SELECT name, friend, added_at, load_id FROM friend_edges WHERE name = 'quill_daily'"


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Edge rows with a ``friend``."""
    return _edges(spark, folder).where(F.col("friend").isNotNull())


FILTER_NOT_NULL_SQL = "SELECT name, friend, added_at, load_id FROM friend_edges WHERE friend IS NOT NULL"


def if_else(spark: SparkSession, folder: str, source: str = HUB) -> DataFrame:
    """Edge rows flagged 1 where ``name`` is ``source``, else 0."""
    return _edges(spark, folder).select("name", "friend", if_else_column("name", source, 1, 0).cast("int").alias("flag"))


IF_ELSE_SQL = """
SELECT name, friend, CAST(CASE WHEN name = 'quill_daily' THEN 1 ELSE 0 END AS INTEGER) AS flag FROM friend_edges
"""


def to_array(spark: SparkSession, folder: str) -> DataFrame:
    """Edge rows with ``friend`` also as a one-element array."""
    return _edges(spark, folder).select("name", "friend", to_array_column("friend").alias("friends"))


TO_ARRAY_SQL = """
SELECT name, friend, CASE WHEN friend IS NOT NULL THEN [friend] END AS friends FROM friend_edges
"""


def edge_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Edge rows with a missing endpoint, from the quarantine table they are written to."""
    return write_quarantine(edge_rejects_of(_edges(spark, folder)), work_dir(spark, "edge-rejects"))


EDGE_REJECTS_SQL = """
SELECT name, friend, added_at, load_id FROM friend_edges WHERE name IS NULL OR friend IS NULL
"""


def flat_map_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each edge emitted in both directions by a user function."""
    return user_code.flat_map_rows(
        _edges(spark, folder).select("name", "friend"), user_code.both_directions_batch, "name string, friend string"
    )


def map_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each edge mapped by a user function to the pair ``(friend, name)``."""
    return user_code.map_rows(
        _edges(spark, folder).select("name", "friend"), user_code.edge_as_pair, "id string, id2 string"
    )


MAP_ROWS_SQL = "SELECT friend AS id, name AS id2 FROM friend_edges"


def map_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-partition row counts by load from a user function, summed per load."""
    counted = user_code.map_partitions(
        _edges(spark, folder).select("load_id"), user_code.rows_per_load, "load_id bigint, edges bigint"
    )
    return counted.groupBy("load_id").agg(F.sum("edges").cast("bigint").alias("edges"))


MAP_PARTITIONS_SQL = "SELECT load_id, CAST(COUNT(*) AS BIGINT) AS edges FROM friend_edges GROUP BY load_id"


def approx_vertex_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct handles."""
    return sketches.approx_vertex_count(_edges(spark, folder))


def approx_out_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of distinct out-degree."""
    return sketches.approx_out_degree_quantiles(_edges(spark, folder))


def reach_size_estimate(spark: SparkSession, folder: str, max_hops: int = 3) -> DataFrame:
    """Estimated number of vertices each name reaches within ``max_hops``."""
    return sketches.reach_size_estimate(_edges(spark, folder), max_hops)


def distance_csv_sink(spark: SparkSession, folder: str, source: str = HUB, max_hops: int = 3) -> DataFrame:
    """Hop distances written twice as headerless CSV into one folder, the second run replacing the first."""
    out = work_dir(spark, "distances-csv")
    distances = hops.hop_distances(_edges(spark, folder), source, max_hops)
    write_csv(distances, out, header=False)
    write_csv(distances, out, header=False)
    return read_csv_strings(spark, out, header=False, schema=DISTANCE_SCHEMA)


def incremental_edge_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The adjacency table after applying every edge load in order to an empty store."""
    return apply_edge_loads(_edges(spark, folder), work_dir(spark, "edge-loads"))


def incremental_hop_distances(spark: SparkSession, folder: str, source: str = HUB, max_hops: int = 3) -> DataFrame:
    """Hop distances kept current load by load, after the last load."""
    return apply_loads_to_distances(_edges(spark, folder), work_dir(spark, "load-distances"), source, max_hops)


def shortest_hop_paths(spark: SparkSession, folder: str, source: str = HUB, max_hops: int = 3) -> DataFrame:
    """One fewest-hop path from ``source`` to every vertex within ``max_hops``, least parent first."""
    return hops.shortest_hop_paths(_edges(spark, folder), source, max_hops)


SHORTEST_HOP_PATHS_SQL = f"""
WITH RECURSIVE d AS ({HOP_DISTANCES_SQL}),
e AS (SELECT DISTINCT name, friend FROM friend_edges WHERE name IS NOT NULL AND friend IS NOT NULL),
parent AS (
  SELECT e.friend AS name, MIN(e.name) AS parent FROM e
  JOIN d child ON child.name = e.friend JOIN d up ON up.name = e.name AND up.distance = child.distance - 1
  GROUP BY e.friend),
paths(name, distance, path) AS (
  SELECT name, 0, [name] FROM d WHERE distance = 0
  UNION ALL
  SELECT p.name, paths.distance + 1, list_append(paths.path, p.name)
  FROM paths JOIN parent p ON p.parent = paths.name
  JOIN d ON d.name = p.name AND d.distance = paths.distance + 1)
SELECT name, CAST(distance AS INTEGER) AS distance, path FROM paths
"""


def clean_edge_list(spark: SparkSession, folder: str) -> DataFrame:
    """The edge table with spellings of one handle merged and every edge once."""
    return edge_history.clean_edge_list(_edges(spark, folder))


def daily_graph_growth(spark: SparkSession, folder: str) -> DataFrame:
    """New and total edges and handles of every day."""
    return edge_history.daily_graph_growth(_edges(spark, folder))


DAILY_GRAPH_GROWTH_SQL = """
WITH e AS (SELECT name, friend, CAST(MIN(added_at) AS DATE) AS day FROM friend_edges
           WHERE name IS NOT NULL AND friend IS NOT NULL GROUP BY ALL HAVING MIN(added_at) IS NOT NULL),
     h AS (SELECT handle, MIN(day) AS day FROM (SELECT name AS handle, day FROM e UNION ALL SELECT friend, day FROM e) GROUP BY handle),
     d AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM e),
     n AS (SELECT day, (SELECT COUNT(*) FROM e WHERE e.day = d.day) AS new_edges, (SELECT COUNT(*) FROM h WHERE h.day = d.day) AS new_handles FROM d)
SELECT day, new_edges, new_handles, CAST(SUM(new_edges) OVER (ORDER BY day) AS BIGINT) AS edges,
       CAST(SUM(new_handles) OVER (ORDER BY day) AS BIGINT) AS handles FROM n
"""
