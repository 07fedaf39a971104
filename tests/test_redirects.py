"""Chains and loops of redirects, and the rules that decide them, against plain Python."""

import random

from graphloom.operators.trails import longest_trails
from graphloom.plans.redirects import REDIRECTING, longest_rules, redirect_chain_report


def trails_by_force(edges):
    """``{(end, kind): trail}`` by following every vertex step by step."""
    onward = {}
    for a, b in edges:
        if a is not None and b is not None:
            onward[a] = min(b, onward.get(a, b))
    best = {}
    for first in onward:
        seen = [first]
        while seen[-1] in onward and onward[seen[-1]] not in seen:
            seen.append(onward[seen[-1]])
        if seen[-1] in onward:
            loop = seen[seen.index(onward[seen[-1]]):]
            turn = loop.index(min(loop))
            best[min(loop), "loop"] = loop[turn:] + loop[:turn]
        else:
            kept = best.get((seen[-1], "chain"))
            if kept is None or (-len(seen), first) < (-len(kept), kept[0]):
                best[seen[-1], "chain"] = seen
    return best


def assert_trails(spark, edges):
    rows = longest_trails(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert all(r["steps"] == len(r["trail"]) - (r["kind"] == "chain") for r in rows)
    assert len(rows) == len({r["end"] for r in rows})
    assert {(r["end"], r["kind"]): r["trail"] for r in rows} == trails_by_force(edges)


def test_chains_and_loops(spark):
    """One long chain, loops of 1, 2 and 9 with trails into them, ties, repeats and nulls."""
    edges = [(f"a{k:02}", f"a{k + 1:02}") for k in range(37)] + [("b", "a37"), ("b", "a37"), ("b", "zz")]
    edges += [("s", "s"), ("into s", "s"), ("t", "u"), ("u", "t"), (None, "x"), ("y", None)]
    edges += [(f"l{k}", f"l{(k + 4) % 9}") for k in range(9)] + [(f"m{k}", f"m{k + 1}") for k in range(12)] + [("m12", "l5")]
    assert_trails(spark, edges)


def test_random_trails_and_no_edges(spark):
    rng = random.Random(4)
    assert_trails(spark, [(f"v{rng.randrange(150)}", f"v{rng.randrange(150)}") for _ in range(110)])
    assert_trails(spark, [])


def test_longest_rule_of_any_address(spark):
    urls = spark.createDataFrame([(1, "http://a/x"), (1, "http://b/"), (2, "ftp"), (3, None), (4, "http://å")], "k int, url string")
    rules = [("http://", "allow"), ("http://b/", "block"), ("http://a/", None), ("http://å", "block"), ("http://a/xyz", "block")]
    found = longest_rules(urls, spark.createDataFrame(rules, "prefix string, action string"), "k")
    assert {tuple(r) for r in found.collect()} == {(1, "http://a/", None), (4, "http://å", "block")}
    assert longest_rules(urls, spark.createDataFrame([], "prefix string, action string"), "k").isEmpty()


def test_redirect_chain_report(spark, data_root):
    data = f"{data_root}/odd"
    log = spark.read.parquet(f"{data}/redirects.parquet").collect()
    rules = {r["prefix"]: r["action"] for r in spark.read.parquet(f"{data}/url_rules.parquet").collect()}
    expected = {}
    for (end, kind), urls in trails_by_force([(r["source_url"], r["target_url"]) for r in log if r["status"] in REDIRECTING]).items():
        fits = [p for p in rules if any(u.startswith(p) for u in urls)]
        rule = min(fits, key=lambda p: (-len(p), p), default=None)
        expected[end] = (kind, len(urls) - (kind == "chain"), urls, rule, rules.get(rule))
    found = redirect_chain_report(spark, data)
    assert found.columns == ["url", "kind", "n_redirects", "urls", "rule", "action"]
    rows = found.collect()
    assert len(rows) == len(expected)
    assert {r[0]: tuple(r[1:]) for r in rows} == expected
