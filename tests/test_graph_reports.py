"""The graph reports against plain Python, over the small tables and on graphs made up here."""

import collections
import heapq
import random

import pytest
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.operators import paths
from graphloom.operators.pregel import pregel
from graphloom.operators.propagate import NegativeCycleError
from graphloom.plans import routes, wiki


def suggestions_by_force(edges, k=10):
    onward = collections.defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None:
            onward[a].add(b)
    found = {}
    for p in onward:
        shared = collections.Counter(c for m in onward[p] if m != p for c in onward.get(m, ()) if c != m)
        best = sorted((-n, c) for c, n in shared.items() if c != p and c not in onward[p])[:k]
        found |= {(p, c): (-n, place) for place, (n, c) in enumerate(best, 1)}
    return found


def test_delivery_bottlenecks(spark, data_root):
    data = f"{data_root}/sf0.001"
    tree = {r["id"]: r["pred"] for r in routes.sssp_tree(spark, data).where("dist IS NOT NULL").collect()}
    through = dict.fromkeys(tree, 0)
    for v in tree:
        while tree[v] is not None:
            v = tree[v]
            through[v] += 1
    found = routes.delivery_bottlenecks(spark, data)
    assert found.columns == ["id", "label", "n_through"]
    assert {r["id"]: r["n_through"] for r in found.collect()} == through


def least_costs(edges, starts):
    """``{id: (cost, start)}`` by repeated relaxation in order of cost; no negative weights."""
    onward = collections.defaultdict(list)
    for a, b, w in edges:
        onward[a].append((b, w))
    done, queue = {}, [(0, s, s) for s in starts]
    heapq.heapify(queue)
    while queue:
        cost, start, v = heapq.heappop(queue)
        if v not in done:
            done[v] = (cost, start)
            for b, w in onward[v]:
                heapq.heappush(queue, (cost + w, start, b))
    return done


def test_depot_service_areas(spark, data_root):
    data = f"{data_root}/sf0.001"
    edges = [tuple(r) for r in spark.read.parquet(f"{data}/routes.parquet").select("src", "dst", "weight").collect()]
    ids = {r["id"] for r in spark.read.parquet(f"{data}/places.parquet").collect()} | {v for e in edges for v in e[:2]}
    want = least_costs(edges, [d for d in range(1, 21) if d in ids])
    found = {r["id"]: (r["dist"], r["depot"]) for r in routes.depot_service_areas(spark, data).collect()}
    assert found == {v: want.get(v, (None, None)) for v in ids}


def test_nearest_sources_at_no_cost_and_below(spark):
    vertices = spark.createDataFrame([(v,) for v in range(1, 7)], "id long")
    edges = [(2, 1, 0), (1, 2, 0), (2, 3, 5), (4, 3, 5), (3, 5, -2), (5, 6, 1), (6, 5, -1)]
    g = Graph(vertices, spark.createDataFrame(edges, "src long, dst long, weight int"))
    found = {tuple(r) for r in paths.nearest_sources(g, [2, 1, 4, 99]).collect()}
    # A cycle that costs nothing is no negative one.
    assert found == {(1, 1, 0), (2, 1, 0), (3, 1, 5), (4, 4, 0), (5, 1, 3), (6, 1, 4)}
    worse = Graph(vertices, g.edges.union(spark.createDataFrame([(6, 5, -2)], g.edges.schema)))
    with pytest.raises(NegativeCycleError):
        paths.nearest_sources(worse, [4])


def test_pregel_round_limit(spark, data_root):
    data = f"{data_root}/odd"
    first = {r["id"]: r["value"] for r in routes.place_graph(spark, data).vertices.collect()}
    edges = {(r["src"], r["dst"]) for r in spark.read.parquet(f"{data}/routes.parquet").collect()}

    def sent(values, active):
        merged = {}
        for a, b in edges:
            if a in active and values[a] is not None and (values[b] is None or values[a] > values[b]):
                merged[b] = max(merged.get(b, values[a]), values[a])
        return merged

    values, active = dict(first), set(first)
    for _ in range(3):
        messages = sent(values, active)
        values, active = {**values, **messages}, set(messages)
    pending = sent(values, active)
    found = {r["id"]: (r["value"], r["pending"]) for r in routes.pregel_round_limit(spark, data).collect()}
    assert pending and found == {v: (values[v], pending.get(v)) for v in first}


def test_nothing_is_pending_after_the_end(spark):
    g = Graph(spark.createDataFrame([(1, 5), (2, 3)], "id long, value int"), spark.createDataFrame([(1, 2)], "src long, dst long"))
    send = F.when(F.col("src.value") > F.col("dst.value"), F.col("src.value"))
    run = pregel(g, {"value": F.col("value")}, send, F.max, {"value": F.col("msg")}, max_iter=9, keep_pending=True)
    assert run.converged and run.pending.count() == 0
    assert {tuple(r) for r in run.vertices().collect()} == {(1, 5), (2, 5)}


def ranks_by_force(ids, edges, rounds):
    """The scaled ranks of every round from 0 on."""
    degree = collections.Counter(a for a, _ in edges)
    rank = dict.fromkeys(ids, 1.0)
    yield rank
    for _ in range(rounds):
        sums = dict.fromkeys(ids, 0.0)
        for a, b in edges:
            sums[b] += rank[a] / degree[a]
        rank = {v: 0.075 + 0.925 * sums[v] for v in ids}
        total = sum(rank.values())
        yield {v: r * len(ids) / total for v, r in rank.items()}


def test_wiki_rank_round_choice(spark, data_root):
    data = f"{data_root}/sf0.001"
    g = wiki.page_graph(spark, data)
    ids, edges = [r["id"] for r in g.vertices.collect()], [tuple(r) for r in g.edges.collect()]
    ranks = list(ranks_by_force(ids, edges, 20))
    tops = [set(sorted(ids, key=lambda v: (-r[v], v))[:10]) for r in ranks]
    found = {r["round"]: r for r in wiki.wiki_rank_round_choice(spark, data).collect()}
    assert sorted(found) == list(range(1, 21))
    for k, row in found.items():
        moved = [abs(ranks[k][v] - ranks[k - 1][v]) for v in ids]
        moved = [m if m >= 0.000001 else 0.0 for m in moved]
        assert row["mean_change"] == pytest.approx(sum(moved) / len(ids), rel=1e-6, abs=1e-9)
        assert row["max_change"] == pytest.approx(max(moved), rel=1e-6, abs=1e-9)
        assert row["top10_shared"] == len(tops[k] & tops[20])


def test_clean_files_and_their_ranks(spark, data_root, tmp_path):
    data = f"{data_root}/odd"

    def clean(text):
        for space in "\t\r\n":
            text = text.replace(space, " ")
        return " ".join(part for part in text.split(" ") if part)

    page_lines, link_lines = ([r["line"] for r in spark.read.parquet(f"{data}/{t}_lines.parquet").collect()] for t in ("page", "link"))
    pages = {}
    for line in page_lines:
        if line is not None and "\t" in line:
            key, title = map(clean, line.split("\t", 1))
            if key:
                pages[key] = min(pages.get(key, title), title)
    links = [tuple(map(clean, line.split("\t")[:2])) for line in link_lines if line is not None and "\t" in line]
    links = [link for link in links if link[0] in pages and link[1] in pages]
    want = [("pages", f"{k}\t{t}") for k, t in pages.items()] + [("links", "\t".join(link)) for link in links]
    found = wiki.publish_clean_wiki_files(spark, data, out_dir=str(tmp_path))
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert sorted(p.name for p in tmp_path.iterdir()) == ["clean_pages", "links", "pages"]

    effect = {r["id"]: r for r in wiki.wiki_rank_repair_effect(spark, data, max_iter=2).collect()}
    repaired = list(ranks_by_force(list(pages), links, 2))[-1]
    assert {k: r["title"] for k, r in effect.items() if r["rank_repaired"] is not None} == pages
    assert all(r["rank_repaired"] == pytest.approx(repaired[k]) for k, r in effect.items() if k in pages)
    raw = {r["id"] for r in wiki.wiki_page_titles(spark, data).collect()}
    assert {k for k, r in effect.items() if r["rank_raw"] is not None} == raw


def test_title_lookup_paths(spark, data_root):
    data = f"{data_root}/odd"
    titles = {r["id"]: r["title"] for r in wiki.wiki_page_titles(spark, data).collect()}
    onward, n_in = collections.defaultdict(set), collections.Counter()
    for r in wiki.wiki_live_links(spark, data).collect():
        onward[r["src"]].add(r["dst"])
        n_in[r["dst"]] += 1
    source = min(n_in, key=lambda v: (-n_in[v], v))
    expected = {source: (0, None, [titles[source]])}
    nearest = [source]
    while nearest:
        found = {}
        for u in sorted(nearest):
            for v in onward[u] - expected.keys():
                found.setdefault(v, (expected[u][0] + 1, u, expected[u][2] + [titles[v]]))
        expected |= found
        nearest = list(found)
    rows = wiki.wiki_title_lookup_paths(spark, data)
    assert rows.columns == ["id", "hops", "pred", "path"]
    rows = rows.collect()
    assert len(rows) == len(titles)
    assert {r[0]: tuple(r[1:]) for r in rows} == {v: expected.get(v, (None, None, None)) for v in titles}
