"""General message passing, its trace, and resuming a stopped run."""

import random

import duckdb
from pyspark.sql import functions as F

from graphloom import Graph
from graphloom.operators import values
from graphloom.operators.layout import build_layout
from graphloom.operators.pregel import pregel, superstep
from graphloom.operators.propagate import propagate
from graphloom.plans import routes
from graphloom.rounds import RoundStore


def offers(val, u, v):
    return val[u] is not None and (val[v] is None or val[u] > val[v])


def simulate_max_propagation(values_by_id, edges):
    """Plain-Python supersteps of max propagation: (state rows, message rows)."""
    val = dict(values_by_id)
    messages = [(0, u, v, val[u]) for u, v in edges if offers(val, u, v)]
    sent = [m for m in messages]
    states, step = [], 0
    while sent:
        step += 1
        inbox = {}
        for _, _, v, m in sent:
            inbox[v] = m if v not in inbox else max(inbox[v], m)
        for v, m in inbox.items():
            before = val[v]
            val[v] = m if before is None else max(before, m)
            states.append((step, v, before, m, val[v]))
        sent = [(step, u, v, val[u]) for u, v in edges if u in inbox and offers(val, u, v)]
        messages += sent
    return val, sorted(states), sorted(messages)


def traced(spark, vertices, edges):
    g = Graph(
        spark.createDataFrame(vertices, "id long, value int"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    offer = F.col("src.value").isNotNull() & (F.col("dst.value").isNull() | (F.col("src.value") > F.col("dst.value")))
    return pregel(
        g,
        initial={"value": F.col("value")},
        send=F.when(offer, F.col("src.value")),
        merge=F.max,
        update={"value": F.greatest(F.col("value"), F.col("msg"))},
        trace=True,
    )


def trace_rows(run):
    states = sorted(
        (r["superstep"], r["id"], r["before"]["value"], r["msg"], r["after"]["value"]) for r in run.trace_states().collect()
    )
    messages = sorted((r["superstep"], r["src"], r["dst"], r["msg"]) for r in run.trace_messages().collect())
    return states, messages


def test_hand_trace_of_four_vertices(spark):
    run = traced(spark, [(1, 9), (2, 1), (3, 6), (4, 8)], [(1, 2), (2, 3), (2, 4), (3, 4), (3, 1)])
    states, messages = trace_rows(run)
    assert messages == [(0, 1, 2, 9), (1, 2, 3, 9), (1, 2, 4, 9)]
    assert states == [(1, 2, 1, 9, 9), (2, 3, 6, 9, 9), (2, 4, 8, 9, 9)]
    assert run.supersteps == 2 and run.converged


def test_trace_matches_brute_force_on_random_graphs(spark):
    rng = random.Random(7)
    for _ in range(3):
        n = rng.randint(4, 12)
        vertices = [(i, rng.choice([None, rng.randint(0, 20)])) for i in range(n)]
        # Repeated edges and self-loops included on purpose.
        edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(rng.randint(3, 3 * n))]
        final, states, messages = simulate_max_propagation(dict(vertices), edges)
        run = traced(spark, vertices, edges)
        assert trace_rows(run) == (states, messages)
        assert {(r["id"], r["value"]) for r in run.vertices().collect()} == set(final.items())


def test_general_pregel_equals_fixpoint_engine(spark):
    rng = random.Random(11)
    n = 30
    vertices = [(i, rng.randint(0, 100)) for i in range(n)]
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(60)]
    run = traced(spark, vertices, edges)
    g = Graph(spark.createDataFrame(vertices, "id long, value int"), spark.createDataFrame(edges, "src long, dst long"))
    assert {tuple(r) for r in run.vertices().select("id", "value").collect()} == {
        tuple(r) for r in values.propagate_max(g).collect()
    }


def test_superstep_and_round_limit(spark):
    g = Graph(
        spark.createDataFrame([(i, i) for i in range(5)], "id long, value int"),
        spark.createDataFrame([(i, i + 1) for i in range(4)], "src long, dst long"),
    )
    run = pregel(
        g,
        initial={"hops": F.when(F.col("id") == 0, F.lit(0)), "seen_at": F.lit(None).cast("int")},
        send=F.when(F.col("src.hops").isNotNull() & F.col("dst.hops").isNull(), F.col("src.hops") + 1),
        merge=F.min,
        update={"hops": F.col("msg"), "seen_at": superstep()},
        max_iter=2,
    )
    got = {r["id"]: (r["hops"], r["seen_at"]) for r in run.vertices().collect()}
    assert got == {0: (0, None), 1: (1, 1), 2: (2, 2), 3: (None, None), 4: (None, None)}
    assert not run.converged


def test_stopped_run_resumes_from_last_round(spark, tmp_path):
    chain = [(i, i + 1) for i in range(6)]
    g = Graph(
        spark.createDataFrame([(i, 10 if i == 0 else 0) for i in range(7)], "id long, value int"),
        spark.createDataFrame(chain, "src long, dst long"),
    )
    run_dir = str(tmp_path / "run")
    start = g.vertices.select("id", F.col("value").alias("val"), F.lit(True).alias("active"))

    class RecordingStore(RoundStore):
        def __init__(self, *args):
            super().__init__(*args)
            self.rounds_written = []

        def write(self, df, k, *args, **kwargs):
            self.rounds_written.append(k)
            return super().write(df, k, *args, **kwargs)

    def run(max_rounds):
        store = RecordingStore(spark, run_dir)
        layout, _ = build_layout(spark, g.edges, store, aggregates={"n": F.count(F.lit(1))})
        try:
            return store, propagate(spark, start, layout, F.col("val"), "max", store, max_rounds=max_rounds)
        finally:
            layout.release()

    _, first = run(2)
    assert first.rounds == 2 and not first.converged
    store, second = run(None)
    assert store.rounds_written[0] == 3
    assert second.converged
    assert {r["val"] for r in second.state.collect()} == {10}


def test_trace_tables_match_brute_force_over_whole_tables(spark, data_root):
    data = f"{data_root}/sf0.001"
    con = duckdb.connect()
    places = con.execute(
        f"SELECT id, value FROM read_parquet('{data}/places.parquet') "
        "QUALIFY row_number() OVER (PARTITION BY id ORDER BY label NULLS FIRST, value NULLS FIRST) = 1"
    ).fetchall()
    edges = con.execute(f"SELECT src, dst FROM read_parquet('{data}/routes.parquet')").fetchall()
    vals = dict(places)
    for u, v in edges:
        vals.setdefault(u, None)
        vals.setdefault(v, None)
    _, states, messages = simulate_max_propagation(vals, edges)
    got_states = sorted(tuple(r) for r in routes.propagation_trace_states(spark, data).collect())
    got_messages = sorted(tuple(r) for r in routes.propagation_trace_messages(spark, data).collect())
    assert got_states == states
    assert got_messages == messages


def test_aggregate_messages_one_round(spark):
    from graphloom.operators.pregel import aggregate_messages

    g = Graph(
        spark.createDataFrame([(1, 1), (2, 5), (3, 7), (4, 2)], "id long, value int"),
        spark.createDataFrame([(1, 2), (2, 4), (3, 4), (3, 4), (4, 1)], "src long, dst long"),
    )
    offer = F.when(F.col("src.value") > F.col("dst.value"), F.col("src.value"))
    got = {tuple(r) for r in aggregate_messages(g, offer, F.max).collect()}
    assert got == {(4, 7), (1, 2)}
    counts = {tuple(r) for r in aggregate_messages(g, F.lit(1), F.count).collect()}
    assert counts == {(2, 1), (4, 3), (1, 1)}
