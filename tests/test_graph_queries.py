"""Graph queries over the edge tables agree with their reference SQL, on clean and odd data."""

from __future__ import annotations

import pytest

from hopgraph.queries import graph as q
from tests.reference import assert_same_rows

CASES = [
    (q.adjacency_list, q.ADJACENCY_LIST_SQL),
    (q.adjacency_set, q.ADJACENCY_SET_SQL),
    (q.grouped_fold, q.GROUPED_FOLD_SQL),
    (q.vertex_degrees, q.VERTEX_DEGREES_SQL),
    (q.sink_vertices, q.SINK_VERTICES_SQL),
    (q.top_out_degree, q.TOP_OUT_DEGREE_SQL),
    (q.weak_components, q.WEAK_COMPONENTS_SQL),
    (q.component_sizes, q.COMPONENT_SIZES_SQL),
    (q.hop_distances_as_of, q.HOP_DISTANCES_AS_OF_SQL),
    (q.shortest_hop_paths, q.SHORTEST_HOP_PATHS_SQL),
    (q.distance_csv_sink, q.HOP_DISTANCES_SQL),
    (q.incremental_edge_loads, q.ADJACENCY_SET_SQL),
    (q.hop_distances_table, q.HOP_DISTANCES_SQL),
    (q.full_reachability, q.FULL_REACHABILITY_SQL),
    (q.reverse_hops, q.REVERSE_HOPS_SQL),
    (q.undirected_hops, q.UNDIRECTED_HOPS_SQL),
    (q.hop_histogram, q.HOP_HISTOGRAM_SQL),
    (q.round_status_counts, q.ROUND_STATUS_COUNTS_SQL),
    (q.multi_source_hops, q.MULTI_SOURCE_HOPS_SQL),
    (q.request_reach_summary, q.REQUEST_REACH_SUMMARY_SQL),
    (q.bfs_seed, q.BFS_SEED_SQL),
    (q.union_all, q.UNION_ALL_SQL),
    (q.project_columns, q.PROJECT_COLUMNS_SQL),
    (q.filter_equals, q.FILTER_EQUALS_SQL),
    (q.filter_not_null, q.FILTER_NOT_NULL_SQL),
    (q.if_else, q.IF_ELSE_SQL),
    (q.to_array, q.TO_ARRAY_SQL),
    (q.edge_rejects, q.EDGE_REJECTS_SQL),
    (q.flat_map_rows, q.UNION_ALL_SQL),
    (q.map_rows, q.MAP_ROWS_SQL),
    (q.map_partitions, q.MAP_PARTITIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)
