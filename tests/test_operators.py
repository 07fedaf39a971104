"""Operators on small hand-built graphs with known answers, and edge cases."""

import pytest
from pyspark.sql import functions as F

from graphloom import Graph
from graphloom.graph import dedup_by_smallest, valid_edges
from graphloom.operators import paths, propagate, values
from graphloom.operators.propagate import NegativeCycleError


def graph(spark, vertices, edges, vschema="id long, value int", eschema="src long, dst long, weight int"):
    return Graph(spark.createDataFrame(vertices, vschema), spark.createDataFrame(edges, eschema))


def rows(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


WEIGHTED_V = [(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E"), (6, "F")]
WEIGHTED_E = [(1, 2, 4), (1, 3, 2), (2, 3, 5), (2, 4, 10), (3, 5, 3), (5, 4, 4), (4, 6, 11)]


def weighted(spark, extra_vertices=()):
    return graph(spark, WEIGHTED_V + list(extra_vertices), WEIGHTED_E, vschema="id long, label string")


def test_max_propagation_on_four_vertices(spark):
    g = graph(spark, [(1, 9), (2, 1), (3, 6), (4, 8)], [(1, 2, 1), (2, 3, 1), (2, 4, 1), (3, 4, 1), (3, 1, 1)])
    assert rows(values.propagate_max(g), "id", "value") == {(1, 9), (2, 9), (3, 9), (4, 9)}


def test_max_propagation_fan_in_keeps_partial_maximum(spark):
    g = graph(spark, [(1, 1), (2, 5), (3, 7), (4, 2)], [(1, 2, 1), (2, 4, 1), (3, 4, 1)])
    assert rows(values.propagate_max(g), "id", "value") == {(1, 1), (2, 5), (3, 7), (4, 7)}


def test_largest_int_is_an_ordinary_value(spark):
    g = graph(spark, [(1, 2147483647), (2, 0)], [(1, 2, 1)])
    assert rows(values.propagate_max(g), "id", "value") == {(1, 2147483647), (2, 2147483647)}


def test_null_values_accept_any_message(spark):
    g = graph(spark, [(1, None), (2, 3), (3, None)], [(2, 3, 1), (3, 1, 1)])
    assert rows(values.propagate_max(g), "id", "value") == {(1, 3), (2, 3), (3, 3)}


def test_shortest_path_tree_and_paths(spark):
    g = weighted(spark)
    tree = paths.shortest_path_tree(g, 1)
    assert rows(tree, "id", "dist", "hops", "pred") == {
        (1, 0, 0, None), (2, 4, 1, 1), (3, 2, 1, 1), (4, 9, 3, 5), (5, 5, 2, 3), (6, 20, 4, 4),
    }
    p = paths.reconstruct_paths(tree, g.vertices)
    got = {r["id"]: (list(r["path"]), list(r["path_labels"])) for r in p.collect()}
    assert got[6] == ([1, 3, 5, 4, 6], ["A", "C", "E", "D", "F"])
    assert got[1] == ([1], ["A"])


def test_duplicate_vertex_rows_give_the_same_tree(spark):
    g = weighted(spark, extra_vertices=[(2, "B")]).dedup_vertices()
    assert rows(paths.shortest_costs(g, 1), "id", "dist") == {(1, 0), (2, 4), (3, 2), (4, 9), (5, 5), (6, 20)}


def test_unreachable_vertices_have_null_cost(spark):
    assert rows(paths.shortest_costs(weighted(spark), 3), "id", "dist") == {
        (1, None), (2, None), (3, 0), (4, 7), (5, 3), (6, 18),
    }


def test_edge_only_vertex_is_present_with_null_state(spark):
    g = graph(spark, [(1, None), (2, None)], [(1, 2, 5), (9, 2, 1)]).with_default_vertices()
    assert rows(paths.shortest_costs(g, 1), "id", "dist") == {(1, 0), (2, 5), (9, None)}


def test_costs_past_32_bits_stay_exact(spark):
    g = graph(spark, [(1, 0), (2, 0), (3, 0)], [(1, 2, 2000000000), (2, 3, 2000000000)])
    assert rows(paths.shortest_costs(g, 1), "id", "dist") == {(1, 0), (2, 2000000000), (3, 4000000000)}


def test_ties_break_by_hops_then_predecessor_id(spark):
    edges = [(1, 2, 1), (1, 3, 1), (2, 4, 1), (3, 4, 1), (4, 5, 1), (3, 5, 2)]
    g = graph(spark, [(i, 0) for i in range(1, 6)], edges)
    tree = paths.shortest_path_tree(g, 1)
    got = {r["id"]: r["pred"] for r in tree.collect()}
    assert got[4] == 2 and got[5] == 3
    tied = paths.tied_predecessors(tree, g, 1)
    assert rows(tied, "id", "n_candidates", "pred") == {(4, 2, 2)}


def test_negative_edge_without_cycle(spark):
    g = graph(spark, [(i, 0) for i in range(1, 5)], [(1, 2, 2), (1, 3, 5), (3, 2, -4), (2, 4, 1)])
    assert rows(paths.shortest_costs(g, 1), "id", "dist") == {(1, 0), (2, 1), (3, 5), (4, 2)}


def test_negative_cycle_raises(spark):
    g = graph(spark, [(1, 0), (2, 0)], [(1, 2, 1), (2, 1, -2)])
    with pytest.raises(NegativeCycleError):
        paths.shortest_costs(g, 1).collect()


def test_negative_cycle_is_found_long_before_the_vertex_count(spark):
    """Two vertices lower each other's cost; the 5,000 others do not delay the error."""
    side = [edge for k in range(10, 5000) for edge in ((1, k, 5), (2, k, 5), (k, 3, 9))]
    cycle = [(1, 2, 4), (2, 3, 1), (3, 2, -2)]
    vertices = [(k, 0) for k in range(1, 5000)]
    with pytest.raises(NegativeCycleError, match="^round (16|32|64) "):
        paths.shortest_costs(graph(spark, vertices, cycle + side), 1).collect()


def test_long_searches_without_a_negative_cycle_end(spark, monkeypatch):
    """Cycle checks in every doubled round leave zero-weight cycles and negative edges alone."""
    monkeypatch.setattr(propagate, "FIRST_CYCLE_CHECK", 1)
    ladder = [edge for k in range(1, 12) for edge in ((k, k + 1, -1), (k + 1, k, 1), (k, 20 + k, 3), (20 + k, k + 1, 0))]
    found = paths.shortest_costs(graph(spark, [(k, 0) for k in range(1, 32)], ladder), 1)
    assert rows(found.where("id <= 12"), "id", "dist") == {(k, 1 - k) for k in range(1, 13)}


def test_zero_weight_cycle_terminates(spark):
    g = graph(spark, [(1, 0), (2, 0)], [(1, 2, 0), (2, 1, 0)])
    assert rows(paths.shortest_path_tree(g, 1), "id", "dist", "pred") == {(1, 0, None), (2, 0, 1)}


def test_unknown_source_raises(spark):
    with pytest.raises(paths.UnknownSourceError):
        paths.shortest_costs(weighted(spark), 99).collect()


def test_null_weight_raises(spark):
    g = graph(spark, [(1, 0), (2, 0)], [(1, 2, None)])
    with pytest.raises(paths.NullWeightError):
        paths.shortest_costs(g, 1).collect()


def test_hop_limit_counts_edges_and_ignores_negative_cycles(spark):
    g = graph(spark, [(i, 0) for i in range(1, 5)], [(1, 2, 1), (2, 3, 1), (3, 4, 1), (2, 1, -5)])
    assert rows(paths.hop_limited_costs(g, 1, 2), "id", "dist") == {(1, -4), (2, 1), (3, 2), (4, None)}


def test_hop_limit_counts_ids_that_only_edges_have(spark):
    g = graph(spark, [(1, 0), (2, 0)], [(1, 3, 1), (3, 2, 1)])
    assert rows(paths.hop_limited_costs(g, 1, 3), "id", "dist") == {(1, 0), (2, 2), (3, 1)}


def test_bfs_hops(spark):
    g = graph(spark, [(i, 0) for i in range(1, 6)], [(1, 2, 9), (2, 3, 9), (1, 3, 9), (3, 4, 9)])
    assert rows(values.bfs_hops(g, 1), "id", "hops") == {(1, 0), (2, 1), (3, 1), (4, 2), (5, None)}


def test_min_ancestor(spark):
    g = graph(spark, [(i, 0) for i in range(1, 6)], [(3, 1, 1), (1, 2, 1), (5, 4, 1), (4, 5, 1)])
    assert rows(values.propagate_min_id(g), "id", "min_ancestor") == {(1, 1), (2, 1), (3, 3), (4, 4), (5, 4)}


SOCIAL_V = [("a", "Alice", 34), ("b", "Bob", 36), ("c", "Charlie", 30), ("d", "David", 29),
            ("e", "Esther", 32), ("f", "Fanny", 36), ("g", "Gabby", 60)]
SOCIAL_E = [("a", "b", "friend"), ("b", "c", "follow"), ("c", "b", "follow"), ("f", "c", "follow"),
            ("e", "f", "follow"), ("e", "d", "friend"), ("d", "a", "friend"), ("a", "e", "friend")]
SOCIAL_RANKS = {"b": 3.081208, "c": 3.013936, "a": 0.253509, "e": 0.203681, "d": 0.180622, "f": 0.180622, "g": 0.086420}


def social(spark, extra_edges=()):
    return Graph(
        spark.createDataFrame(SOCIAL_V, "id string, name string, age int"),
        spark.createDataFrame(SOCIAL_E + list(extra_edges), "src string, dst string, relationship string"),
    )


def test_conflicting_duplicate_keeps_smallest_row(spark):
    df = spark.createDataFrame([(1, "B"), (1, "A"), (2, None), (2, "x")], "id long, label string")
    assert rows(dedup_by_smallest(df, "id", ["label"]), "id", "label") == {(1, "A"), (2, None)}


def test_degrees_count_self_edges_once_each_way(spark):
    g = Graph(
        spark.createDataFrame([("a",), ("b",)], "id string"),
        spark.createDataFrame([("a", "a"), ("a", "b"), ("a", "b")], "src string, dst string"),
    )
    assert rows(g.degrees(), "id", "out_degree", "in_degree") == {("a", 3, 1), ("b", 0, 2)}


def test_triplets_carry_both_endpoints(spark):
    g = weighted(spark)
    t = g.triplets().where(F.col("edge.src") == 4).collect()
    assert [(r["src"]["label"], r["edge"]["weight"], r["dst"]["label"]) for r in t] == [("D", 11, "F")]


def test_graph_rejects_mismatched_id_types(spark):
    with pytest.raises(TypeError):
        graph(spark, [(1, 0)], [("a", "b")], eschema="src string, dst string")


def test_edges_of_a_hub_are_split_among_tasks(spark):
    """Half of all edges end in one vertex; the joins with vertices divide them."""
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        n = 200_000
        vertices = spark.range(2000).union(spark.range(2000))
        hub = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 2500)
        edges = spark.range(0, n, 1, 8).select((F.col("id") % 1999).alias("src"), hub.alias("dst"))
        pairs = valid_edges(vertices, edges).groupBy("src", "dst").count()
        assert pairs.agg(F.sum("count")).first()[0] == edges.where("dst < 2000").count()
        pairs.collect()
        assert "skew=true" in pairs._jdf.queryExecution().executedPlan().toString()
        # The same hub at the other end, where it offers its value.
        offering = Graph(vertices.distinct().withColumn("value", F.col("id")), edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        offers = values.max_offers(offering)
        assert offers.collect()
        assert "skew=true" in offers._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
