"""Monotone frontier propagation: the engine under the graph's fixpoint jobs.

Each vertex holds a value ``val``; a value only ever moves one way (down for
``min``, up for ``max``). In each round the vertices whose value changed in the
previous round send a candidate along their out-edges, candidates are merged
per destination with ``min`` or ``max``, and a destination takes the merged
candidate when it beats its value. The loop ends when no value changes, or
after ``max_rounds``. This is Pregel with the update rule fixed to "keep the
better value", which covers maximum-value propagation, shortest paths with a
predecessor (a struct compared field by field), breadth-first hops,
reachability and smallest-ancestor labelling.

Plan per round (one Spark job):

1. senders: rows of the last round's state with ``active`` set, repeated per
   salt bucket for hot sources;
2. join to the cached edge layout on ``(src, salt)``: only the sender side is
   shuffled;
3. candidates are merged per destination with a partial aggregate, so a
   destination with a huge in-degree gets at most one row per map task;
4. a left join of the state to the merged candidates gives the new state,
   which is written as the next round's table, its changed-row count
   gathered by ``observe`` during that write.

Candidates are merged before they are compared with the destination's value,
so no round joins the edges to the destination side.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.columns import improves, merge_agg
from graphloom.operators.layout import EdgeLayout
from graphloom.rounds import RoundStore


#: The round after which values are first searched for a negative cycle.
FIRST_CYCLE_CHECK = 16


class NegativeCycleError(RuntimeError):
    """Raised when a cycle that lowers its own values is reachable."""


@dataclass
class Propagation:
    state: DataFrame  # id, val
    rounds: int  # the last round written; round 0 is the starting state
    converged: bool  # False when stopped by max_rounds with changes pending
    figures: dict


def propagate(
    spark: SparkSession,
    start: DataFrame,
    layout: EdgeLayout,
    candidate: Column,
    mode: str,
    store: RoundStore,
    max_rounds: int | None = None,
    fail_after_vertex_count: bool = False,
    start_metrics: dict[str, Column] | None = None,
    check_start=None,
) -> Propagation:
    """Run rounds from ``start`` (``id, val, active``) until nothing changes.

    ``candidate`` is the value a sender offers over one edge, from the
    sender's ``id`` and ``val`` and the edge's columns (``src``, ``dst`` and
    any properties); a null candidate sends nothing. With
    ``fail_after_vertex_count``, a change in a round numbered at least the
    vertex count raises :class:`NegativeCycleError` (no shortest path uses
    that many edges), and so does a cycle found earlier, at round
    ``FIRST_CYCLE_CHECK`` and each time the number of rounds has doubled.
    Every edge must then make a value worse or strictly better, never leave it
    as it is; costs that also count edges do. ``start_metrics`` are observed while the starting
    state is written and passed to ``check_start``, which may raise before
    any round runs. Rounds already completed in ``store`` are resumed.
    """
    if mode not in ("min", "max"):
        raise ValueError("mode is 'min' or 'max'")
    latest = store.latest()
    if latest is None:
        metrics = {"n_active": F.sum(F.col("active").cast("long")), "n_vertices": F.count(F.lit(1))}
        metrics.update(start_metrics or {})
        state, figures = store.write(start.select("id", "val", "active"), 0, metrics)
        k = 0
    else:
        k, figures = latest
        state = store.read(k)
    start_figures = store.figures(0)
    if check_start is not None:
        check_start(start_figures)
    n_vertices = int(start_figures.get("n_vertices") or 0)
    active = int(figures.get("n_active") or 0)

    while active > 0 and (max_rounds is None or k < max_rounds):
        senders = layout.senders(state.where("active").select("id", "val"))
        offered = layout.send(senders).select(F.col("dst"), candidate.alias("cand"))
        merged = offered.where(F.col("cand").isNotNull()).groupBy("dst").agg(merge_agg(F.col("cand"), mode).alias("msg"))
        better = improves(F.col("msg"), F.col("val"), mode)
        nxt = (
            state.select("id", "val")
            .join(merged.hint("shuffle_hash"), F.col("id") == F.col("dst"), "left")
            .select("id", F.when(better, F.col("msg")).otherwise(F.col("val")).alias("val"), better.alias("active"))
        )
        state, figures = store.write(nxt, k + 1, {"n_active": F.sum(F.col("active").cast("long"))})
        k += 1
        active = int(figures.get("n_active") or 0)
        if not fail_after_vertex_count or active == 0:
            continue
        if k >= FIRST_CYCLE_CHECK and k & (k - 1) == 0 and _best_offers_form_a_cycle(state, layout, candidate, mode, store, k):
            raise NegativeCycleError(f"round {k} shows a negative-weight cycle that is reachable from the source")
        if k >= n_vertices:
            raise NegativeCycleError(
                f"values still improve in round {k} of a graph with {n_vertices} vertices: "
                "a negative-weight cycle is reachable from the source"
            )
    return Propagation(state.select("id", "val"), k, active == 0, start_figures)


def _best_offers_form_a_cycle(
    state: DataFrame, layout: EdgeLayout, candidate: Column, mode: str, store: RoundStore, k: int
) -> bool:
    """Whether some vertices of round ``k`` owe their values to each other.

    Every vertex points to the sender of the best offer that it has, if that is
    no worse than its value. Going once round a cycle of such pointers then
    improves on every value in it, so it is a negative cycle. Pointers are
    followed by doubling: each step joins them to themselves, and those that
    reach a vertex without one, such as the source, are gone.
    """
    sent = layout.send(layout.senders(state.where(F.col("val").isNotNull()).select("id", "val")))
    offers = sent.select("dst", candidate.alias("cand"), "src").where("cand IS NOT NULL")
    best = offers.groupBy("dst").agg(merge_agg(F.struct("cand", "src"), mode).alias("best"))
    worse = improves(F.col("val"), F.col("best.cand"), mode)
    pointers = state.join(best, F.col("id") == F.col("dst")).where(~worse).select("id", F.col("best.src").alias("to"))
    name, count = f"pointers-{k}", {"n": F.count(F.lit(1))}
    pointers, figures = store.write(pointers, 0, count, name)
    total, step = int(figures.get("n") or 0), 0
    while int(figures.get("n") or 0) > 0:
        if 1 << step > total:
            return True
        onward = pointers.select(F.col("id").alias("to"), F.col("to").alias("next"))
        step += 1
        pointers, figures = store.write(pointers.join(onward, "to").select("id", F.col("next").alias("to")), step, count, name)
    return False
