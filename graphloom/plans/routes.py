"""Jobs over the weighted route graph: ``places`` (vertices) and ``routes`` (edges).

The vertex rule used throughout: one vertex per distinct place id, taking
label and value from its row with the smallest ``(label, value)`` (labels by
code point, nulls first), plus a vertex with null label and value for every
id seen only in routes. Each routes row is a directed edge.

Every job takes a Spark session and the folder holding ``places.parquet``
and ``routes.parquet``, and returns a DataFrame. Iterative jobs write their
rounds under the shared checkpoint folder, keyed by their input files and
parameters, so a rerun after a stop resumes from the last completed round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.columns import cost_line, max_value_line, path_line
from graphloom.graph import Graph, dedup_by_smallest, edge_only_ids, join_key
from graphloom.operators import paths, values
from graphloom.operators.pagerank import pagerank, top_k
from graphloom.operators.pregel import pregel, superstep
from graphloom.plans.common import output_dir, run_dir
from graphloom.sources import tables

# The source place of the shortest-path jobs.
SOURCE = 1
# The hub junctions, where depots stand unless others are named.
DEPOTS = range(1, 21)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.places(spark, data_dir), tables.routes(spark, data_dir)


def place_vertices(places: DataFrame, routes: DataFrame) -> DataFrame:
    """``(id, label, value)``: deduplicated places plus edge-only ids with nulls."""
    kept = dedup_by_smallest(places, "id", ["label", "value"])
    extra = edge_only_ids(places, routes).select(
        "id", F.lit(None).cast("string").alias("label"), F.lit(None).cast("int").alias("value")
    )
    return kept.unionByName(extra)


def place_graph(spark: SparkSession, data_dir: str) -> Graph:
    places, routes = _inputs(spark, data_dir)
    return Graph(place_vertices(places, routes), routes)


def dedup_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per place id with its smallest ``(label, value)`` and row count."""
    return dedup_by_smallest(tables.places(spark, data_dir), "id", ["label", "value"], "n_rows")


def default_vertices(spark: SparkSession, data_dir: str, default_value: int = 1) -> DataFrame:
    """All place rows as they are, plus ``(id, null, default_value)`` for each
    id found only in routes."""
    places, routes = _inputs(spark, data_dir)
    return Graph(places, routes).with_default_vertices(value=default_value).vertices


def duplicate_place_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place ids on two or more rows: ``(id, n_rows, n_variants)``, where
    variants are distinct ``(label, value)`` pairs and null equals null."""
    return (
        tables.places(spark, data_dir)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.struct("label", "value")).alias("n_variants"))
        .where(F.col("n_rows") >= 2)
    )


def route_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route whose ends both have a places row, with both ends' properties."""
    places, routes = _inputs(spark, data_dir)
    v = dedup_by_smallest(places, "id", ["label", "value"])
    s = v.select(F.col("id").alias("_s"), F.col("label").alias("src_label"), F.col("value").alias("src_value"))
    d = v.select(F.col("id").alias("_d"), F.col("label").alias("dst_label"), F.col("value").alias("dst_value"))
    met = routes.join(d, join_key("dst") == join_key("_d")).join(s, join_key("src") == join_key("_s"))
    return met.select(
        "src", "dst", "weight", "src_label", "src_value", "dst_label", "dst_value"
    )


def route_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes per starting place: ``(id, out_degree)``, every row counted."""
    return Graph(tables.places(spark, data_dir), tables.routes(spark, data_dir)).out_degrees()


def route_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing the shape and quality of the route graph.

    Each figure comes from a partial aggregation; the one-row partial
    results are stacked with a union and folded by one last aggregate, so
    no join is needed to put them side by side.
    """
    places, routes = _inputs(spark, data_dir)
    by_id = (
        places.select("id", F.lit(1).alias("p"), F.lit(0).alias("s"))
        .unionByName(routes.select(F.col("src").alias("id"), F.lit(0).alias("p"), F.lit(1).alias("s")))
        .unionByName(routes.select(F.col("dst").alias("id"), F.lit(0).alias("p"), F.lit(0).alias("s")))
        .groupBy("id")
        .agg(F.sum("p").alias("p"), F.max("s").alias("s"))
        .agg(
            F.count(F.lit(1)).alias("vertices"),
            F.sum((F.col("p") == 0).cast("long")).alias("edge_only_ids"),
            F.sum((F.col("p") >= 2).cast("long")).alias("duplicate_ids"),
            F.sum((F.col("s") == 0).cast("long")).alias("sinks"),
        )
    )
    place_rows = places.agg(F.count(F.lit(1)).alias("place_rows"))
    route_rows = routes.agg(
        F.count(F.lit(1)).alias("route_rows"),
        F.sum((F.col("src") == F.col("dst")).cast("long")).alias("self_loops"),
        F.sum((F.col("weight") == 0).cast("long")).alias("zero_weight_routes"),
        F.max("weight").alias("max_weight"),
    )
    copies = (
        routes.groupBy("src", "dst", "weight")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("src", "dst")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("extra"))
        .agg(
            F.sum("extra").alias("repeated_routes"),
            F.sum((F.col("n") >= 2).cast("long")).alias("parallel_pairs"),
        )
    )
    stacked = by_id.unionByName(place_rows, allowMissingColumns=True)
    stacked = stacked.unionByName(route_rows, allowMissingColumns=True).unionByName(copies, allowMissingColumns=True)
    longs = [
        "place_rows", "vertices", "edge_only_ids", "duplicate_ids", "route_rows", "self_loops",
        "repeated_routes", "parallel_pairs", "sinks", "zero_weight_routes",
    ]
    folded = stacked.agg(*[F.max(c).alias(c) for c in longs + ["max_weight"]])
    return folded.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in longs], F.col("max_weight").cast("int")
    )


def max_offer_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message round: the largest greater value offered to each place."""
    return values.max_offers(place_graph(spark, data_dir))


def max_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place's largest value among itself and every place that reaches it."""
    places, routes = _inputs(spark, data_dir)
    g = Graph(place_vertices(places, routes).select("id", "value"), routes)
    return values.propagate_max(g, run_dir=run_dir(spark, "max_propagation", places, routes))


def max_value_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The graph's largest value after propagation, and its report sentence.

    Writes the one-row table and the sentence as text under ``out_dir``.
    """
    places, routes = _inputs(spark, data_dir)
    final = max_propagation(spark, data_dir)
    report = final.agg(F.max("value").alias("max_value")).select("max_value", max_value_line(F.col("max_value")).alias("line"))
    out = output_dir(spark, "max_value_report", out_dir, places, routes)
    table = out.table(report, "table")
    out.lines(table, "lines")
    return table


def places_below_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose propagated value stays null or below the graph maximum."""
    places, routes = _inputs(spark, data_dir)
    final = max_propagation(spark, data_dir)
    top = final.agg(F.max("value")).first()[0]
    labels = dedup_by_smallest(places, "id", ["label", "value"]).select("id", "label")
    below = final.where(F.col("value").isNull() | (F.col("value") < F.lit(top)))
    return below.join(labels, "id", "left").select("id", "label", "value")


def _greater_value() -> Column:
    """The sender's value, if it is greater than the receiver's or that has none."""
    offer = F.col("src.value").isNotNull() & (F.col("dst.value").isNull() | (F.col("src.value") > F.col("dst.value")))
    return F.when(offer, F.col("src.value"))


def _traced_max_propagation(spark: SparkSession, data_dir: str):
    places, routes = _inputs(spark, data_dir)
    g = Graph(place_vertices(places, routes).select("id", "value"), routes.select("src", "dst"))
    return pregel(
        g,
        initial={"value": F.col("value")},
        send=_greater_value(),
        merge=F.max,
        update={"value": F.greatest(F.col("value"), F.col("msg"))},
        run_dir=run_dir(spark, "traced_max_propagation", places, routes),
        trace=True,
    )


def propagation_trace_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per superstep, each updated place: value before, merged message, new value."""
    run = _traced_max_propagation(spark, data_dir)
    return run.trace_states().select(
        F.col("superstep").cast("int"),
        "id",
        F.col("before.value").alias("value"),
        F.col("msg").cast("int").alias("msg"),
        F.col("after.value").alias("new_value"),
    )


def propagation_trace_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per superstep, every message sent along a route (one per routes row)."""
    run = _traced_max_propagation(spark, data_dir)
    return run.trace_messages().select(F.col("superstep").cast("int"), "src", "dst", F.col("msg").cast("int"))


def min_ancestor_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place's smallest id among itself and every place that reaches it."""
    places, routes = _inputs(spark, data_dir)
    g = Graph(place_vertices(places, routes).select("id"), routes)
    return values.propagate_min_id(g, run_dir=run_dir(spark, "min_ancestor_id", places, routes))


def pregel_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """General message passing with caller-written rules, over the route graph.

    The rules here spread the largest place value along routes and record
    the superstep of each place's last change: ``(id, value, updated_in)``,
    where ``updated_in`` is 0 for a place that kept its own value.
    """
    places, routes = _inputs(spark, data_dir)
    g = Graph(place_vertices(places, routes).select("id", "value"), routes.select("src", "dst"))
    run = pregel(
        g,
        initial={"value": F.col("value"), "updated_in": F.lit(0)},
        send=_greater_value(),
        merge=F.max,
        update={"value": F.greatest(F.col("value"), F.col("msg")), "updated_in": superstep()},
        run_dir=run_dir(spark, "pregel_operator", places, routes),
    )
    return run.vertices().select("id", "value", F.col("updated_in").cast("int"))


def _tree(spark: SparkSession, data_dir: str) -> DataFrame:
    places, routes = _inputs(spark, data_dir)
    g = Graph(place_vertices(places, routes).select("id"), routes)
    return paths.shortest_path_tree(g, SOURCE, run_dir=run_dir(spark, "sssp", places, routes, source=SOURCE))


def sssp_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least total route weight from place 1 to every place (null if unreachable)."""
    return _tree(spark, data_dir).select("id", "dist")


def sssp_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least cost, fewest hops and chosen predecessor of every place, from place 1."""
    return _tree(spark, data_dir)


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_by_smallest(tables.places(spark, data_dir), "id", ["label", "value"]).select("id", "label")


def _paths(spark: SparkSession, data_dir: str, tree: DataFrame) -> DataFrame:
    places, routes = _inputs(spark, data_dir)
    return paths.reconstruct_paths(
        tree, _labels(spark, data_dir), run_dir=run_dir(spark, "sssp_paths", places, routes, source=SOURCE)
    )


def sssp_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest paths from place 1 as id lists and label lists."""
    tree = _tree(spark, data_dir)
    return tree.join(_paths(spark, data_dir, tree), "id").select("id", "dist", "path", "path_labels")


def sssp_from_place(spark: SparkSession, data_dir: str, source: int = 2) -> DataFrame:
    """Least cost, hops, predecessor and full path of every place from ``source``."""
    places, routes = _inputs(spark, data_dir)
    g = Graph(place_vertices(places, routes).select("id"), routes)
    tree = paths.shortest_path_tree(g, source, run_dir=run_dir(spark, "sssp", places, routes, source=source))
    full = paths.reconstruct_paths(
        tree, _labels(spark, data_dir), run_dir=run_dir(spark, "sssp_paths", places, routes, source=source)
    )
    return tree.join(full, "id").select("id", "dist", "hops", "pred", "path", "path_labels")


def _source_label(spark: SparkSession, data_dir: str):
    row = _labels(spark, data_dir).where(F.col("id") == F.lit(SOURCE)).first()
    return row["label"] if row else None


def sssp_cost_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Least cost from place 1 to each place, with one sentence per place;
    writes the table and the sentences as text."""
    places, routes = _inputs(spark, data_dir)
    tree = _tree(spark, data_dir)
    s = F.lit(_source_label(spark, data_dir)).cast("string")
    report = tree.join(_labels(spark, data_dir), "id", "left").select(
        "id", "label", "dist", cost_line(s, F.col("label"), F.col("dist")).alias("line")
    )
    out = output_dir(spark, "sssp_cost_report", out_dir, places, routes, source=SOURCE)
    table = out.table(report, "table")
    out.lines(table, "lines")
    return table


def sssp_path_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Least cost and the path itself, as labels, from place 1 to each place,
    with one sentence per place; writes the table and the sentences."""
    places, routes = _inputs(spark, data_dir)
    tree = _tree(spark, data_dir)
    s = F.lit(_source_label(spark, data_dir)).cast("string")
    report = (
        tree.join(_labels(spark, data_dir), "id", "left")
        .join(_paths(spark, data_dir, tree).select("id", F.col("path_labels").alias("path")), "id", "left")
        .select("id", "label", "dist", "hops", "pred", "path", path_line(s, F.col("label"), F.col("path"), F.col("dist")).alias("line"))
    )
    out = output_dir(spark, "sssp_path_report", out_dir, places, routes, source=SOURCE)
    table = out.table(report, "table")
    out.lines(table, "lines")
    return table


def sssp_tied_predecessors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places with two or more equally good predecessors, and the one chosen."""
    places, routes = _inputs(spark, data_dir)
    tree = _tree(spark, data_dir)
    return paths.tied_predecessors(tree, Graph(place_vertices(places, routes).select("id"), routes), SOURCE)


def hop_limited_costs(spark: SparkSession, data_dir: str, max_hops: int = 3) -> DataFrame:
    """Least cost from place 1 over walks of at most ``max_hops`` routes."""
    places, routes = _inputs(spark, data_dir)
    g = Graph(place_vertices(places, routes).select("id"), routes)
    return paths.hop_limited_costs(
        g, SOURCE, max_hops, run_dir=run_dir(spark, "hop_limited_costs", places, routes, source=SOURCE, k=max_hops)
    )


def unreachable_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places other than place 1 that no route path from place 1 reaches."""
    places, routes = _inputs(spark, data_dir)
    v = place_vertices(places, routes)
    hops = values.bfs_hops(
        Graph(v.select("id"), routes), SOURCE, run_dir=run_dir(spark, "reach", places, routes, source=SOURCE)
    )
    return (
        hops.where(F.col("hops").isNull() & (F.col("id") != F.lit(SOURCE)))
        .join(v.select("id", "label"), "id")
        .select("id", "label")
    )


def delivery_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place that place 1 reaches, how many others have it on their shortest path."""
    places, routes = _inputs(spark, data_dir)
    below = paths.subtree_sizes(_tree(spark, data_dir), run_dir=run_dir(spark, "delivery_bottlenecks", places, routes, source=SOURCE))
    return below.join(_labels(spark, data_dir), "id", "left").select("id", "label", F.col("n_below").alias("n_through"))


def depot_service_areas(spark: SparkSession, data_dir: str, depots: Sequence[int] = DEPOTS) -> DataFrame:
    """Which of ``depots`` reaches each place at the least route cost, and that cost."""
    places, routes = _inputs(spark, data_dir)
    g = Graph(place_vertices(places, routes).select("id"), routes)
    areas = paths.nearest_sources(g, depots, run_dir=run_dir(spark, "depot_service_areas", places, routes, depots=sorted(depots)))
    return areas.select("id", F.col("source").alias("depot"), "dist")


def pregel_round_limit(spark: SparkSession, data_dir: str, max_iter: int = 3) -> DataFrame:
    """Place values after ``max_iter`` supersteps of max propagation, and what was still on its way.

    ``pending`` is the largest message that the last superstep sent to the place; null if none.
    """
    places, routes = _inputs(spark, data_dir)
    g = Graph(place_vertices(places, routes).select("id", "value"), routes.select("src", "dst").distinct())
    run = pregel(
        g,
        initial={"value": F.col("value")},
        send=_greater_value(),
        merge=F.max,
        update={"value": F.greatest(F.col("value"), F.col("msg"))},
        max_iter=max_iter,
        run_dir=run_dir(spark, "pregel_round_limit", places, routes, max_iter=max_iter),
        keep_pending=True,
    )
    return run.vertices().join(run.pending, "id", "left").select("id", "value", F.col("msg").cast("int").alias("pending"))


def _route_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    places, routes = _inputs(spark, data_dir)
    ids = places.select("id").distinct()
    return pagerank(Graph(ids, routes), run_dir=run_dir(spark, "route_pagerank", places, routes))


def route_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every place over the routes (damping 0.925, 20 rounds)."""
    return _route_ranks(spark, data_dir)


def route_pagerank_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most central places by PageRank, with their labels."""
    top = top_k(_route_ranks(spark, data_dir), "pagerank", 10)
    named = top.join(_labels(spark, data_dir), "id", "left").select("id", "label", "pagerank")
    return top_k(named, "pagerank", 10)
