"""Random graphs, rich in chains and cycles, against plain-Python references."""

import random

from graphloom import Graph
from graphloom.operators import paths, values


def random_graph(seed):
    """A few random edges plus long chains, a cycle made only of chain
    vertices, self-loops and parallel edges."""
    rng = random.Random(seed)
    n = rng.randint(8, 14)
    edges = [(rng.randrange(n), rng.randrange(n), rng.randint(0, 9)) for _ in range(rng.randint(n, 2 * n))]
    nxt = n
    for _ in range(2):
        start, length = rng.randrange(n), rng.randint(3, 9)
        prev = start
        for _ in range(length):
            edges.append((prev, nxt, rng.randint(0, 9)))
            prev, nxt = nxt, nxt + 1
        edges.append((prev, rng.randrange(n), rng.randint(0, 9)))
    ring = list(range(nxt, nxt + rng.randint(2, 5)))
    edges += [(a, b, rng.randint(1, 9)) for a, b in zip(ring, ring[1:] + ring[:1])]
    nxt = ring[-1] + 1
    edges.append((0, 0, 3))
    edges.append(edges[0])
    ids = list(range(nxt))
    vals = {i: rng.choice([None, rng.randint(-5, 50)]) for i in ids}
    return ids, vals, edges


def reference_tree(ids, edges, source):
    """Bellman-Ford on (dist, hops), then the smallest tied predecessor."""
    best = {i: None for i in ids}
    best[source] = (0, 0)
    for _ in range(len(ids)):
        changed = False
        for u, v, w in edges:
            if best[u] is not None:
                cand = (best[u][0] + w, best[u][1] + 1)
                if best[v] is None or cand < best[v]:
                    best[v], changed = cand, True
        if not changed:
            break
    pred = {}
    for u, v, w in edges:
        if v != source and best[u] is not None and best[v] == (best[u][0] + w, best[u][1] + 1):
            pred[v] = min(pred.get(v, u), u)
    return {i: (best[i][0] if best[i] else None, best[i][1] if best[i] else None, pred.get(i)) for i in ids}


def reference_max(ids, vals, edges):
    val = dict(vals)
    changed = True
    while changed:
        changed = False
        for u, v, _ in edges:
            if val[u] is not None and (val[v] is None or val[u] > val[v]):
                val[v], changed = val[u], True
    return val


def reference_pagerank(ids, edges, damping=0.925, rounds=20):
    out = {i: 0 for i in ids}
    for u, _, _ in edges:
        out[u] += 1
    r = {i: 1.0 for i in ids}
    for _ in range(rounds):
        s = {i: 0.0 for i in ids}
        for u, v, _ in edges:
            s[v] += r[u] / out[u]
        r = {i: (1 - damping) + damping * s[i] for i in ids}
    total = sum(r.values())
    return {i: r[i] * len(ids) / total for i in ids}


def build(spark, ids, vals, edges):
    return Graph(
        spark.createDataFrame([(i, vals[i]) for i in ids], "id long, value int"),
        spark.createDataFrame(edges, "src long, dst long, weight int"),
    )


def test_shortest_path_tree_on_random_chain_graphs(spark):
    for seed in range(3):
        ids, vals, edges = random_graph(seed)
        g = build(spark, ids, vals, edges)
        got = {r["id"]: (r["dist"], r["hops"], r["pred"]) for r in paths.shortest_path_tree(g, 0).collect()}
        assert got == reference_tree(ids, edges, 0)


def test_max_and_min_propagation_on_random_chain_graphs(spark):
    for seed in range(3, 6):
        ids, vals, edges = random_graph(seed)
        g = build(spark, ids, vals, edges)
        assert {r["id"]: r["value"] for r in values.propagate_max(g).collect()} == reference_max(ids, vals, edges)
        neg = {i: -i for i in ids}
        want = {i: -v for i, v in reference_max(ids, neg, edges).items()}
        assert {r["id"]: r["min_ancestor"] for r in values.propagate_min_id(g).collect()} == want


def test_bfs_hops_on_random_chain_graphs(spark):
    ids, vals, edges = random_graph(9)
    unit = [(u, v, 1) for u, v, _ in edges]
    g = build(spark, ids, vals, edges)
    want = {i: d for i, (d, _, _) in reference_tree(ids, unit, 0).items()}
    assert {r["id"]: r["hops"] for r in values.bfs_hops(g, 0).collect()} == want


def test_same_answer_with_one_or_many_partitions(spark):
    ids, vals, edges = random_graph(21)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    answers = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            g = build(spark, ids, vals, edges)
            answers.append(sorted(tuple(r) for r in paths.shortest_path_tree(g, 0).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert answers[0] == answers[1]
