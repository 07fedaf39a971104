"""Weighted single-source shortest paths, their tree, and the paths themselves.

Costs are found by synchronous Bellman-Ford on the frontier engine, run on
the graph with its chains contracted (:mod:`graphloom.operators.chains`).
Each vertex holds ``struct(dist, hops)`` and the merge is ``min`` of that
struct, so among equal costs the fewest hops win. The predecessor is the
smallest id offering that least ``(dist, hops)``, found by one aggregation
once the costs are final. None of this depends on how messages are grouped
or in what order they arrive.

* Integral weights are summed as ``bigint`` (costs past 32 bits stay exact;
  ANSI mode raises on 64-bit overflow); other numeric weights as ``double``.
* Negative weights are allowed. A negative cycle reachable from the source
  would make values improve forever; with ``V`` vertices no shortest path
  has ``V`` edges, so a change in round ``V`` raises.
* A null weight or a source that is not a vertex raises before any round.
* Parallel edges collapse to their smallest weight, the only one a shortest
  path can use.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from graphloom import workspace
from graphloom.graph import Graph, edge_only_ids, join_key
from graphloom.operators import chains
from graphloom.operators.layout import build_layout
from graphloom.operators.propagate import propagate
from graphloom.rounds import RoundStore, observed


class UnknownSourceError(ValueError):
    """Raised when the source id is not a vertex."""


class NullWeightError(ValueError):
    """Raised when an edge has a null weight."""


def _weight_type(graph: Graph, weight: str) -> str:
    t = graph.edges.schema[weight].dataType
    return "double" if isinstance(t, (DoubleType, FloatType, DecimalType)) else "bigint"


def _weighted_layout(spark: SparkSession, graph: Graph, weight: str, store: RoundStore):
    wtype = _weight_type(graph, weight)
    edges = graph.edges.select("src", "dst", F.col(weight).cast(wtype).alias("weight"))
    layout, figures = build_layout(
        spark,
        edges,
        store,
        aggregates={"weight": F.min("weight")},
        checks={"null_weights": F.sum(F.col("weight").isNull().cast("long"))},
    )
    if int(figures.get("null_weights") or 0) > 0:
        layout.release()
        raise NullWeightError(f"{figures['null_weights']} edges have a null weight")
    return layout, wtype


def _source_check(source):
    def check(figures: dict) -> None:
        if not int(figures.get("has_source") or 0):
            raise UnknownSourceError(f"source {source!r} is not a vertex")

    return check


def _weighted_pairs(spark: SparkSession, graph: Graph, weight: str, store: RoundStore) -> tuple[DataFrame, str]:
    """Edges collapsed to their smallest weight per ``(src, dst)``, written
    once; raises if any edge has a null weight."""
    wtype = _weight_type(graph, weight)
    obs = Observation("weights")
    edges = (
        graph.edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .select("src", "dst", F.col(weight).cast(wtype).alias("w"))
        .observe(obs, F.sum(F.col("w").isNull().cast("long")).alias("null_weights"))
    )
    path = f"{store.scratch('pairs')}/pairs"
    edges.groupBy("src", "dst").agg(F.min("w").alias("w")).write.mode("errorifexists").parquet(path)
    pairs = spark.read.parquet(path)
    nulls = int(observed(obs, pairs).get("null_weights") or 0)
    if nulls:
        raise NullWeightError(f"{nulls} edges have a null weight")
    return pairs, wtype


def shortest_path_tree(
    graph: Graph, source, weight: str = "weight", run_dir: str | None = None
) -> DataFrame:
    """``(id, dist, hops, pred)`` for every vertex, from ``source``.

    ``dist`` is the least total weight, ``hops`` the fewest edges among
    least-cost paths and ``pred`` the smallest id ``u`` with an edge
    ``u -> v`` such that ``dist(u) + w = dist(v)`` and
    ``hops(u) + 1 = hops(v)``. All three are null where ``source`` does not
    reach; ``pred`` is null for the source.

    The loop carries ``(dist, hops)`` over the graph with its chains
    contracted; ``pred`` then follows from one aggregation over the edges,
    the least ``(dist(u) + w, hops(u) + 1, u)`` offered to each vertex.
    The finished tree is written once, and a rerun with the same
    ``run_dir`` reads it back.
    """
    spark = graph.vertices.sparkSession
    store = RoundStore(spark, run_dir or workspace.job_dir(spark, "shortest_path_tree"))
    if store.latest("tree") is not None:
        return store.read(0, "tree")
    pairs, wtype = _weighted_pairs(spark, graph, weight, store)
    is_source = F.col("id") == F.lit(source)
    origin = F.struct(F.lit(0).cast(wtype).alias("dist"), F.lit(0).alias("hops"))
    start = graph.vertices.select("id", F.when(is_source, origin).alias("val"))
    edges = pairs.select("src", "dst", F.struct(F.col("w").alias("dist"), F.lit(1).alias("hops")).alias("a"))
    final = chains.solve(
        spark,
        start,
        edges,
        chains.add_cost_and_hops(),
        store,
        keep=is_source,
        fail_after_vertex_count=True,
        start_metrics={"has_source": F.max(is_source.cast("int"))},
        check_start=_source_check(source),
    ).select("id", F.col("val.dist").alias("dist"), F.col("val.hops").alias("hops"))
    senders = final.where(F.col("dist").isNotNull()).select(F.col("id").alias("src"), F.col("dist").alias("du"), F.col("hops").alias("hu"))
    offers = (
        pairs.join(senders, "src")
        .groupBy("dst")
        .agg(F.min(F.struct((F.col("du") + F.col("w")).alias("cd"), (F.col("hu") + F.lit(1)).alias("ch"), F.col("src").alias("u"))).alias("b"))
    )
    id_type = graph.vertices.schema["id"].dataType
    tree = final.join(offers, F.col("id") == F.col("dst"), "left").select(
        "id",
        "dist",
        "hops",
        F.when(F.col("dist").isNotNull() & ~is_source, F.col("b.u")).cast(id_type).alias("pred"),
    )
    out, _ = store.write(tree, 0, name="tree")
    return out


def tree_of_hops(hops: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, hops, pred)``: the breadth-first tree that fits ``(id, hops)``.

    ``pred`` is the smallest id one hop nearer with an edge to the vertex; null for
    the source and for vertices with null ``hops``.
    """
    nearer = hops.where(F.col("hops").isNotNull()).select(F.col("id").alias("_src"), (F.col("hops") + 1).alias("_hops"))
    offers = edges.select("src", "dst").join(nearer, join_key("src") == join_key("_src"))
    # Of all that offer the fewest hops, the smallest id; a farther one never wins.
    first = offers.groupBy(F.col("dst").alias("_dst")).agg(F.min(F.struct("_hops", "src")).alias("_best"))
    is_next = F.col("_best._hops") == F.col("hops")
    return hops.join(first, F.col("id") == F.col("_dst"), "left").select("id", "hops", F.when(is_next, F.col("_best.src")).alias("pred"))


def shortest_costs(graph: Graph, source, weight: str = "weight", run_dir: str | None = None) -> DataFrame:
    """``(id, dist)``: least total weight from ``source``; null if unreachable."""
    return shortest_path_tree(graph, source, weight, run_dir).select("id", "dist")


def hop_limited_costs(
    graph: Graph, source, max_hops: int, weight: str = "weight", run_dir: str | None = None
) -> DataFrame:
    """``(id, dist)``: least total weight over walks of at most ``max_hops`` edges.

    This is exactly ``max_hops`` synchronous relaxation rounds, so negative
    cycles only make the costs smaller and never cause a failure. Ids that only edges
    have take part, too.
    """
    spark = graph.vertices.sparkSession
    store = RoundStore(spark, run_dir or workspace.job_dir(spark, "hop_limited_costs"))
    layout, wtype = _weighted_layout(spark, graph, weight, store)
    try:
        is_source = F.col("id") == F.lit(source)
        ids = graph.vertices.select("id")
        start = ids.unionByName(edge_only_ids(ids, layout.edges)).select(
            "id", F.when(is_source, F.lit(0).cast(wtype)).alias("val"), F.coalesce(is_source, F.lit(False)).alias("active")
        )
        run = propagate(
            spark,
            start,
            layout,
            F.col("val") + F.col("weight"),
            "min",
            store,
            max_rounds=max_hops,
            start_metrics={"has_source": F.max(is_source.cast("int"))},
            check_start=_source_check(source),
        )
    finally:
        layout.release()
    return run.state.select("id", F.col("val").alias("dist"))


def reconstruct_paths(
    tree: DataFrame, labels: DataFrame | None = None, run_dir: str | None = None
) -> DataFrame:
    """Expand a predecessor tree into full paths by pointer doubling.

    ``tree`` has ``(id, pred, dist)``; rows with a null ``dist`` are
    unreachable. Returns ``(id, path, path_labels)``: the ids from the root to
    the vertex, both ends included, and the matching labels (null where
    ``labels`` has no row); both null for unreachable vertices.

    Each row holds a path segment and a pointer to the vertex just before
    it. A round prepends the pointed-to row's segment and takes over its
    pointer, so segments double in length and about ``log2(depth)`` rounds
    finish every path. Each round is one self-join, written to the run's
    folder.
    """
    spark = tree.sparkSession
    store = RoundStore(spark, run_dir or workspace.job_dir(spark, "reconstruct_paths"))
    reached = tree.where(F.col("dist").isNotNull()).select("id", "pred")
    if labels is not None:
        reached = reached.join(labels.select("id", F.col("label").alias("_label")), "id", "left")
    else:
        reached = reached.withColumn("_label", F.lit(None).cast("string"))
    start = reached.select(
        "id",
        F.col("pred").alias("anc"),
        F.array(F.col("id")).alias("path"),
        F.array(F.col("_label")).alias("path_labels"),
    )
    open_rows = {"open": F.sum(F.col("anc").isNotNull().cast("long")), "rows": F.count(F.lit(1))}
    latest = store.latest()
    if latest is None:
        state, figures = store.write(start, 0, open_rows)
        k = 0
    else:
        k, figures = latest
        state = store.read(k)
    limit = None
    while int(figures.get("open") or 0) > 0:
        if limit is None:
            limit = k + math.ceil(math.log2(max(2, int(figures.get("rows") or 2)))) + 2
        if k >= limit:
            raise RuntimeError("predecessor pointers form a cycle; the input is not a tree")
        parent = state.select(
            F.col("id").alias("_pid"), F.col("anc").alias("_panc"), F.col("path").alias("_ppath"), F.col("path_labels").alias("_plabels")
        )
        # Finished paths would all meet under one null key; they stay out of the join.
        longer = state.where(F.col("anc").isNotNull()).join(parent, F.col("anc") == F.col("_pid"), "left").select(
            "id",
            F.col("_panc").alias("anc"),
            F.concat("_ppath", "path").alias("path"),
            F.concat("_plabels", "path_labels").alias("path_labels"),
        )
        state, figures = store.write(longer.union(state.where(F.col("anc").isNull())), k + 1, open_rows)
        k += 1
    return tree.select("id").join(state.select("id", "path", "path_labels"), "id", "left")


def subtree_sizes(tree: DataFrame, run_dir: str | None = None) -> DataFrame:
    """``(id, n_below)`` for every reached vertex: how many others have it on their path.

    ``tree`` has ``(id, pred, dist)``, as for :func:`reconstruct_paths`, but no path is
    written out. Each vertex holds the number of vertices less than ``2**k`` steps below
    it and points to its ancestor ``2**k`` steps above. A round adds what those that
    point to it hold, and follows the pointers twice as far, so about ``log2(depth)``
    rounds count every subtree.
    """
    spark = tree.sparkSession
    store = RoundStore(spark, run_dir or workspace.job_dir(spark, "subtree_sizes"))
    start = tree.where(F.col("dist").isNotNull()).select("id", F.col("pred").alias("anc"), F.lit(1).cast("long").alias("size"))
    open_rows = {"open": F.sum(F.col("anc").isNotNull().cast("long")), "rows": F.count(F.lit(1))}
    latest = store.latest()
    k, figures = latest if latest is not None else (0, None)
    state = store.read(k) if latest is not None else None
    if state is None:
        state, figures = store.write(start, 0, open_rows)
    while int(figures.get("open") or 0) > 0:
        if 1 << k > int(figures["rows"]):
            raise RuntimeError("predecessor pointers form a cycle; the input is not a tree")
        pointing = state.where(F.col("anc").isNotNull())
        below = pointing.groupBy(F.col("anc").alias("_id")).agg(F.sum("size").alias("_below"))
        further = state.select(F.col("id").alias("_at"), F.col("anc").alias("_next"))
        # Vertices whose pointer has passed the root stay out of the join on it.
        moved = pointing.join(further, join_key("anc") == join_key("_at"), "left").select("id", F.col("_next").alias("anc"), "size")
        moved = moved.unionByName(state.where(F.col("anc").isNull()))
        nxt = moved.join(below, F.col("id") == F.col("_id"), "left").select(
            "id", "anc", (F.col("size") + F.coalesce("_below", F.lit(0))).alias("size")
        )
        k += 1
        state, figures = store.write(nxt, k, open_rows)
    return state.select("id", (F.col("size") - 1).alias("n_below"))


def nearest_sources(graph: Graph, sources: list, weight: str = "weight", run_dir: str | None = None) -> DataFrame:
    """``(id, source, dist)``: which of ``sources`` reaches each vertex at the least cost.

    Of several sources at the same cost, the smallest id is taken, so a source can
    belong to another one that reaches it at no cost. Both are null where none
    reaches, and listed ids that are not vertices are passed over. A null weight or a
    reachable negative cycle raises.

    One search carries each source's id along with the cost. Values compare by cost, then
    source, then number of edges; the last only tells a cycle that costs nothing from a
    negative one.
    """
    spark = graph.vertices.sparkSession
    store = RoundStore(spark, run_dir or workspace.job_dir(spark, "nearest_sources"))
    pairs, wtype = _weighted_pairs(spark, graph, weight, store)
    is_source = F.col("id").isin(list(sources))
    origin = F.struct(F.lit(0).cast(wtype).alias("dist"), F.col("id").alias("source"), F.lit(0).alias("hops"))
    final = chains.solve(
        spark,
        graph.vertices.select("id", F.when(is_source, origin).alias("val")),
        pairs.select("src", "dst", F.struct(F.col("w").alias("dist"), F.lit(1).alias("hops")).alias("a")),
        chains.add_cost_from_source(),
        store,
        keep=is_source,
        fail_after_vertex_count=True,
    )
    return final.select("id", F.col("val.source").alias("source"), F.col("val.dist").alias("dist"))


def tied_predecessors(tree: DataFrame, graph: Graph, source, weight: str = "weight") -> DataFrame:
    """Vertices with two or more equally good predecessors:
    ``(id, n_candidates, pred)``.

    Candidates of ``v`` are the distinct ``u`` with ``dist(u) + w = dist(v)``
    and ``hops(u) + 1 = hops(v)``. At the fixpoint, ``(dist(v), hops(v))`` is
    the least ``(dist(u) + w, hops(u) + 1)`` over ``v``'s in-edges, so the
    candidates are the senders of that least offer. Two partial aggregates
    find it, with no join on the destination side.
    """
    wtype = _weight_type(graph, weight)
    pairs = graph.edges.groupBy("src", "dst").agg(F.min(F.col(weight).cast(wtype)).alias("w"))
    senders = tree.where(F.col("dist").isNotNull()).select(F.col("id").alias("src"), F.col("dist").alias("du"), F.col("hops").alias("hu"))
    offers = (
        pairs.join(senders, "src")
        .groupBy("dst", (F.col("du") + F.col("w")).alias("cd"), (F.col("hu") + F.lit(1)).alias("ch"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("src").alias("first"))
    )
    best = offers.groupBy("dst").agg(F.min(F.struct("cd", "ch", "n", "first")).alias("b"))
    return best.where((F.col("b.n") >= 2) & (F.col("dst") != F.lit(source))).select(
        F.col("dst").alias("id"), F.col("b.n").alias("n_candidates"), F.col("b.first").alias("pred")
    )
