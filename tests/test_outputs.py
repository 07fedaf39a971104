"""Job outputs, edge-only ids, and the plan of a round."""

import pytest
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.operators import paths, values
from graphloom.operators.layout import build_layout
from graphloom.plans import routes, wiki
from graphloom.rounds import RoundStore
from graphloom.workspace import job_dir


def write_lines(spark, folder, pages, links):
    for name, lines in (("page_lines", pages), ("link_lines", links)):
        spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_same_out_dir_follows_the_inputs(spark, tmp_path):
    write_lines(spark, tmp_path / "a", ["1\tx", "bad"], ["1\t1"])
    write_lines(spark, tmp_path / "b", ["1\tx"], ["1\t1", "worse", "worst"])
    out = str(tmp_path / "out")
    # A write that was stopped leaves a folder without the marker of success.
    (tmp_path / "out" / "quarantine" / "00000000000000000001-stopped").mkdir(parents=True)
    seen = [{r["line"] for r in wiki.bad_line_quarantine(spark, str(tmp_path / d), out_dir=out).collect()} for d in "aabba"]
    assert seen == [{"bad"}, {"bad"}, {"worse", "worst"}, {"worse", "worst"}, {"bad"}]


@pytest.mark.parametrize("more", [[], [(3, 1)]])
def test_ids_of_edges_only_take_part(spark, more):
    edges = spark.createDataFrame([(1, 3, 1), (3, 2, 1), *[(a, b, 1) for a, b in more]], "src long, dst long, weight int")
    graph = Graph(spark.createDataFrame([(1, 5), (2, 0)], "id long, value int"), edges)
    assert dict(map(tuple, paths.shortest_costs(graph, 1).collect())) == {1: 0, 2: 2, 3: 1}
    assert dict(map(tuple, values.propagate_max(graph).collect())) == {1: 5, 2: 5, 3: 5}


@pytest.mark.parametrize("hot", [False, True])
def test_edges_are_not_shuffled_again(spark, hot):
    rows = [(0 if hot else k, k + 1) for k in range(400)]
    store = RoundStore(spark, job_dir(spark, "layout-test"))
    layout, _ = build_layout(spark, spark.createDataFrame(rows, "src long, dst long"), store)
    assert bool(layout.salted_sources) == hot
    state = spark.range(500).withColumn("val", F.lit(1))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = layout.send(layout.senders(state))
        assert sent.count() == 400
        plan = layout.send(layout.senders(state))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        layout.release()
    above_edges = plan.split("InMemoryTableScan")[0]
    assert above_edges.rindex("Range (") > above_edges.rindex("Exchange hashpartitioning")
