"""Strong components and bow-tie zones against plain reachability."""

import random

import pytest

from graphloom.graph import Graph
from graphloom.plans import wiki


def reach(edges, start):
    seen, todo = {start}, [start]
    while todo:
        for b in edges.get(todo.pop(), set()) - seen:
            seen.add(b)
            todo.append(b)
    return seen


def by_start(edges):
    found = {}
    for a, b in edges:
        found.setdefault(a, set()).add(b)
    return found


def zones_by_force(ids, edges):
    after = by_start(edges)
    onward = {v: reach(after, v) for v in ids}
    group = {v: min(w for w in onward[v] if v in onward[w]) for v in ids}
    sizes = {}
    for v in ids:
        sizes[group[v]] = sizes.get(group[v], 0) + 1
    core = min(sizes, key=lambda g: (-sizes[g], g))
    joined = reach(by_start(edges + [(b, a) for a, b in edges]), core)
    zone = {}
    for v in ids:
        zone[v] = (
            "core" if group[v] == core else "in" if core in onward[v] else "out" if v in onward[core] else "linked" if v in joined else "apart"
        )
    return group, zone


def graph_of(spark, ids, edges):
    kind = "string" if isinstance(ids[0], str) else "long"
    return Graph(
        spark.createDataFrame([(v,) for v in ids], f"id {kind}"), spark.createDataFrame(edges or [], f"src {kind}, dst {kind}")
    )


CASES = {
    "ring with tails": (list("abcdefgh"), [("b", "c"), ("c", "d"), ("d", "b"), ("a", "b"), ("d", "e"), ("a", "f"), ("b", "b"), ("b", "c")]),
    "equal rings": ([1, 2, 3, 4, 5], [(4, 5), (5, 4), (3, 2), (2, 3), (2, 4), (1, 1)]),
}


def test_wiki_bow_tie(spark, data_root):
    data = f"{data_root}/sf0.001"
    g = wiki.page_graph(spark, data)
    _, zone = zones_by_force([r["id"] for r in g.vertices.collect()], [tuple(r) for r in g.edges.collect()])
    found = {r["id"]: r["zone"] for r in wiki.wiki_bow_tie(spark, data).collect()}
    assert len(set(found.values())) > 2 and found == zone
