"""Connected components of an undirected graph given as a table of edges.

Two steps alternate until nothing changes. In the first, every node ties its
larger neighbours to the smallest node it knows; in the second, every node ties
its smaller neighbours, and itself, to the smallest of them. Each keeps the
components as they are and flattens them, and they end as stars around their
smallest node after a number of rounds that grows with the logarithm of the
longest path.

No neighbour list is ever gathered: a node's smallest neighbour is an
aggregate, and comes back to its edges by a join. It is written to a table
first, so that adaptive execution can split the edges of a node that holds a
large share of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.store import saved


def _hang(edges: DataFrame, smaller: bool) -> DataFrame:
    """One step over edges ``(a, b)`` with ``a > b``; returns edges of the same form."""
    if smaller:
        sides = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    else:
        sides = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
    least = saved(sides.groupBy("node").agg(F.min("other").alias("least")), "least")
    if smaller:
        tied = sides.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        tied = tied.union(least.select("node", "least"))
    else:
        tied = (
            sides.where("other > node")
            .join(least, "node")
            .select(F.col("other").alias("a"), F.least("node", "least").alias("b"))
        )
    return tied.where("a > b").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``(node, component)`` for every node of ``edges``.

    A component is named by its smallest node. Node ids can have any type that
    sorts. An edge with a null end is ignored, and an edge from a node to itself
    makes a component of that node alone. No edges give no rows.
    """
    given = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    given = saved(given.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    now, before = given.where("a > b"), None
    while True:
        now = saved(_hang(_hang(now, smaller=False), smaller=True), "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = given.select(F.col("b").alias("node")).union(given.select("a")).distinct()
    return nodes.join(now.select(F.col("a").alias("node"), "b"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )
