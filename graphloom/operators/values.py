"""Value propagation to a fixpoint: largest value, smallest ancestor, hops.

Each function takes a :class:`~graphloom.graph.Graph` whose vertices are
unique by ``id`` and returns one row per vertex. Edges may repeat; for these
rules a repeated edge carries nothing new, so the layout keeps one row per
``(src, dst)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import workspace
from graphloom.graph import Graph, join_key
from graphloom.operators import chains
from graphloom.rounds import RoundStore


def _store(spark: SparkSession, job: str, run_dir: str | None) -> RoundStore:
    return RoundStore(spark, run_dir or workspace.job_dir(spark, job))


def _pairs(graph: Graph) -> DataFrame:
    """One edge per ``(src, dst)`` with a unit transfer ``a``."""
    return graph.edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).groupBy(
        "src", "dst"
    ).agg(F.min(F.lit(1)).alias("a"))


def propagate_max(graph: Graph, value: str = "value", run_dir: str | None = None) -> DataFrame:
    """Each vertex's largest non-null value among itself and every vertex with
    a directed path to it: ``(id, value)``. Null when all of those are null.

    Chains are contracted first; then every vertex with a value sends, and
    afterwards only vertices whose value just rose send.
    """
    spark = graph.vertices.sparkSession
    store = _store(spark, "propagate_max", run_dir)
    start = graph.vertices.select("id", F.col(value).alias("val"))
    out = chains.solve(spark, start, _pairs(graph), chains.carry_unchanged("max"), store)
    return out.select("id", F.col("val").alias(value))


def propagate_min_id(graph: Graph, run_dir: str | None = None) -> DataFrame:
    """Each vertex's smallest id among itself and every vertex that reaches it:
    ``(id, min_ancestor)``."""
    spark = graph.vertices.sparkSession
    store = _store(spark, "propagate_min_id", run_dir)
    start = graph.vertices.select("id", F.col("id").alias("val"))
    out = chains.solve(spark, start, _pairs(graph), chains.carry_unchanged("min"), store)
    return out.select("id", F.col("val").alias("min_ancestor"))


def bfs_hops(graph: Graph, source: Column | object, run_dir: str | None = None) -> DataFrame:
    """Fewest edges on a directed path from ``source`` to each vertex:
    ``(id, hops)``, 0 for the source and null where it is unreachable.

    ``source`` is an id value. After chains are contracted, the frontier
    grows one hop of the contracted graph per round.
    """
    spark = graph.vertices.sparkSession
    store = _store(spark, "bfs_hops", run_dir)
    is_source = F.col("id") == F.lit(source)
    start = graph.vertices.select("id", F.when(is_source, F.lit(0)).alias("val"))
    out = chains.solve(spark, start, _pairs(graph), chains.add_weight(), store, keep=is_source)
    return out.select("id", F.col("val").alias("hops"))


def max_offers(graph: Graph, value: str = "value") -> DataFrame:
    """One message round: for each vertex offered a value, ``(id, value, offer)``.

    An edge ``u -> v`` offers ``u``'s value when it is non-null and ``v``'s
    value is null or smaller. The offers are first reduced per destination
    and value class, then compared with the destination: an edge offers
    only if ``value(u) > value(v)``, so the largest offer is the largest
    incoming value, kept when it beats ``v``.
    """
    v = graph.vertices.select("id", F.col(value).alias("_val"))
    incoming = (
        graph.edges.select("src", "dst")
        .join(v.withColumnRenamed("id", "_src"), join_key("src") == join_key("_src"))
        .where(F.col("_val").isNotNull())
        .groupBy("dst")
        .agg(F.max("_val").alias("offer"))
    )
    return (
        v.join(incoming, F.col("id") == F.col("dst"))
        .where(F.col("_val").isNull() | (F.col("offer") > F.col("_val")))
        .select("id", F.col("_val").alias(value), "offer")
    )

