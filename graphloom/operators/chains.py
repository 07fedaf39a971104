"""Chain contraction for the fixpoint operators.

Graphs often hold long thin chains: vertices with exactly one incoming and
one outgoing edge (over distinct neighbours). A fixpoint loop needs one round
per chain link, so a chain of 120 routes costs 120 rounds however small the
rest of the graph is. Contraction removes them first:

* every chain vertex ``c`` with predecessor ``p`` satisfies
  ``val(c) = base ⊕ T_xfer(val(p))``, with ``base`` its own starting value
  and ``xfer`` the transfer of the edge ``p -> c``;
* pointer doubling composes these relations, so after about
  ``log2(length)`` rounds each chain vertex is expressed from the first
  vertex before its chain (its head): ``val(c) = base ⊕ T_xfer(val(head))``;
* the chain's last edge into a non-chain vertex ``w`` becomes one edge
  ``head -> w`` with the composed transfer, and the constant part is merged
  into ``w``'s starting value;
* the loop runs on the contracted graph, and each chain vertex is then filled
  in from its head with one join.

Vertices on a cycle made only of chain vertices have no head; after enough
doublings to go round the cycle their ``base`` already holds every value the
cycle can bring, which is their final value.

This relies on the transfer distributing over the merge
(``T(a ⊕ b) = T(a) ⊕ T(b)``), which holds for the monotone rules used here:
carrying a value unchanged (largest value, smallest id) and adding a weight
(costs, hops), merged with ``max`` or ``min``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.columns import merge_agg
from graphloom.rounds import RoundStore


@dataclass(frozen=True)
class PathRule:
    """How values travel along edges and merge at vertices.

    ``apply(val, a)`` is the value carried over a path with transfer ``a``
    (null for a null value); ``compose(first, then)`` is the transfer of a
    path made of two parts; ``mode`` merges values with ``min`` or ``max``.
    """

    mode: str
    apply: Callable[[Column, Column], Column]
    compose: Callable[[Column, Column], Column]

    def best(self, a: Column, b: Column) -> Column:
        # least/greatest skip nulls, so a null value means "none yet".
        return F.least(a, b) if self.mode == "min" else F.greatest(a, b)


def carry_unchanged(mode: str) -> PathRule:
    """Values pass along edges unchanged (largest value, smallest id)."""
    return PathRule(mode, lambda v, a: v, lambda x, y: x)


def add_weight() -> PathRule:
    """Values and transfers are numbers that add up (hop counts)."""
    return PathRule("min", lambda v, a: v + a, lambda x, y: x + y)


def add_cost_and_hops() -> PathRule:
    """Values and transfers are ``struct(dist, hops)``, added field by field
    and compared in that order (least cost, then fewest hops)."""

    def add(x: Column, y: Column) -> Column:
        return F.when(
            x.isNotNull() & y.isNotNull(),
            F.struct((x["dist"] + y["dist"]).alias("dist"), (x["hops"] + y["hops"]).alias("hops")),
        )

    return PathRule("min", add, add)


def add_cost_from_source() -> PathRule:
    """Values are ``struct(dist, source, hops)``: costs that name where they began.

    Transfers are ``struct(dist, hops)`` as in :func:`add_cost_and_hops`, and the
    source is carried along unchanged.
    """

    def carry(v: Column, a: Column) -> Column:
        return F.when(
            v.isNotNull() & a.isNotNull(),
            F.struct((v["dist"] + a["dist"]).alias("dist"), v["source"].alias("source"), (v["hops"] + a["hops"]).alias("hops")),
        )

    return PathRule("min", carry, add_cost_and_hops().compose)


@dataclass
class Contraction:
    vertices: DataFrame  # (id, val): non-chain vertices with chain constants merged in
    edges: DataFrame  # (src, dst, a): edges between non-chain vertices, chains composed
    chains: DataFrame  # (id, anc, xfer, base, open): every chain vertex expressed from its head
    figures: dict


def contract(
    spark: SparkSession,
    start: DataFrame,
    edges: DataFrame,
    rule: PathRule,
    store: RoundStore,
    keep: Column | None = None,
) -> Contraction:
    """Contract chains of ``edges`` (``src, dst, a``; one row per pair).

    ``start`` holds ``(id, val)`` for every vertex. Vertices where ``keep``
    (an expression over ``id``) is true are never contracted, such as the
    source of a shortest-path search.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    ).select("e.*")
    deg = ends.groupBy("id").agg(F.sum("o").alias("outd"), F.sum("i").alias("ind"))
    is_chain = (F.col("outd") == 1) & (F.col("ind") == 1)
    if keep is not None:
        is_chain = is_chain & ~F.coalesce(keep, F.lit(False))
    chain_path = f"{store.scratch('contract')}/chain_ids"
    deg.where(is_chain).select("id").write.mode("errorifexists").parquet(chain_path)
    chain_ids = spark.read.parquet(chain_path)

    # Each chain vertex expressed from its one predecessor.
    first = (
        edges.join(chain_ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        .join(start.select(F.col("id").alias("dst"), F.col("val").alias("base")), "dst", "left")
        .join(chain_ids.select(F.col("id").alias("src"), F.lit(True).alias("open")), "src", "left")
        .select(
            F.col("dst").alias("id"),
            F.col("src").alias("anc"),
            F.col("a").alias("xfer"),
            "base",
            F.coalesce("open", F.lit(False)).alias("open"),
        )
    )
    counts = {"open": F.sum(F.col("open").cast("long")), "rows": F.count(F.lit(1))}
    table, figures = store.write(first, 0, counts, name="chains")
    limit = math.ceil(math.log2(int(figures["rows"] or 0) + 2)) + 1
    k = 0
    previous = None
    while int(figures["open"] or 0) > 0 and k < limit:
        still_open = int(figures["open"] or 0)
        # While chains remain, some rows close in every round. Once the
        # count stops falling only rows on pure cycles are left, and they
        # are complete as soon as 2^k covers every one of them.
        if still_open == previous and 2**k >= still_open:
            break
        previous = still_open
        up = table.select(
            F.col("id").alias("_uid"), F.col("anc").alias("_uanc"), F.col("xfer").alias("_ux"),
            F.col("base").alias("_ub"), F.col("open").alias("_uopen"),
        )
        # Closed rows are done and stay out of the join.
        j = table.where("open").join(up, F.col("anc") == F.col("_uid"), "left")
        hop = F.col("_uid").isNotNull()
        nxt = j.select(
            "id",
            F.when(hop, F.col("_uanc")).otherwise(F.col("anc")).alias("anc"),
            F.when(hop, rule.compose(F.col("_ux"), F.col("xfer"))).otherwise(F.col("xfer")).alias("xfer"),
            F.when(hop, rule.best(F.col("base"), rule.apply(F.col("_ub"), F.col("xfer")))).otherwise(F.col("base")).alias("base"),
            F.when(hop, F.col("_uopen")).otherwise(F.col("open")).alias("open"),
        )
        table, figures = store.write(nxt.unionByName(table.where(~F.col("open"))), k + 1, counts, name="chains")
        k += 1

    # Edges that leave a chain become one edge from the chain's head.
    closed = table.where(~F.col("open"))
    leaving = edges.join(chain_ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        chain_ids.withColumnRenamed("id", "dst"), "dst", "left_anti"
    )
    through = leaving.join(closed.withColumnRenamed("id", "src"), "src").select(
        F.col("anc").alias("src"),
        "dst",
        rule.compose(F.col("xfer"), F.col("a")).alias("a"),
        rule.apply(F.col("base"), F.col("a")).alias("const"),
    )
    direct = edges.join(chain_ids.withColumnRenamed("id", "src"), "src", "left_anti").join(
        chain_ids.withColumnRenamed("id", "dst"), "dst", "left_anti"
    )
    contracted = direct.select("src", "dst", "a").unionByName(through.select("src", "dst", "a"))
    contracted = contracted.groupBy("src", "dst").agg(merge_agg(F.col("a"), "min").alias("a"))
    consts = through.where(F.col("const").isNotNull()).groupBy(F.col("dst").alias("_cid")).agg(
        merge_agg(F.col("const"), rule.mode).alias("const")
    )
    kept = start.join(chain_ids, "id", "left_anti")
    vertices = kept.join(consts, F.col("id") == F.col("_cid"), "left").select(
        "id", rule.best(F.col("val"), F.col("const")).alias("val")
    )
    figures = dict(figures, chain_vertices=int(figures["rows"] or 0), doubling_rounds=k)
    return Contraction(vertices, contracted, table, figures)


def expand(contraction: Contraction, final: DataFrame, rule: PathRule) -> DataFrame:
    """Final ``(id, val)`` of every vertex from the contracted graph's result."""
    heads = final.select(F.col("id").alias("_hid"), F.col("val").alias("_hval"))
    chain_vals = contraction.chains.join(heads, F.col("anc") == F.col("_hid"), "left").select(
        "id",
        F.when(F.col("open"), F.col("base")).otherwise(rule.best(F.col("base"), rule.apply(F.col("_hval"), F.col("xfer")))).alias("val"),
    )
    return final.select("id", "val").unionByName(chain_vals)


def solve(
    spark: SparkSession,
    start: DataFrame,
    edges: DataFrame,
    rule: PathRule,
    store: RoundStore,
    keep: Column | None = None,
    **loop_options,
) -> DataFrame:
    """Fixpoint ``(id, val)`` of every vertex: contract chains, run the
    frontier loop on what is left, then fill the chains back in.

    ``start`` is ``(id, val)`` (a null value has nothing to send), and ids
    that only edges have are added with a null value; ``edges`` is ``(src, dst, a)`` with one row per pair. ``loop_options`` go to
    :func:`graphloom.operators.propagate.propagate`.
    """
    from graphloom.operators.layout import build_layout
    from graphloom.operators.propagate import propagate

    if store.latest("result") is not None:
        return store.read(0, "result")
    # The edges are read many times, and ids that only they have start without a value.
    path = store.scratch("solve")
    edges.write.mode("errorifexists").parquet(f"{path}/edges")
    edges = spark.read.parquet(f"{path}/edges")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    start.unionByName(ends.join(start, "id", "left_anti"), allowMissingColumns=True).write.mode("errorifexists").parquet(f"{path}/start")
    start = spark.read.schema(start.schema).parquet(f"{path}/start")
    c = contract(spark, start, edges, rule, store, keep)
    layout, _ = build_layout(spark, c.edges, store)
    try:
        begin = c.vertices.select("id", "val", F.col("val").isNotNull().alias("active"))
        run = propagate(spark, begin, layout, rule.apply(F.col("val"), F.col("a")), rule.mode, store, **loop_options)
    finally:
        layout.release()
    result, _ = store.write(expand(c, run.state, rule), 0, name="result")
    return result
