"""General message passing (Pregel) with Column expressions, and its trace.

The caller gives:

* ``initial``: state columns, as expressions over the vertex columns;
* ``send``: an expression over the structs ``src``, ``edge`` and ``dst`` (each
  endpoint struct holds the vertex's columns and state) giving the message
  sent along the edge to ``dst``; a null sends nothing;
* ``merge``: an aggregate that combines the messages for one vertex, such
  as ``F.max`` or ``F.min``;
* ``update``: new state columns, as expressions over the vertex's row and
  ``msg``, the merged message.

Superstep 0 starts from ``initial`` and every edge may send. In superstep
``s >= 1`` each vertex that received messages takes ``update``, and only the
out-edges of those vertices send, against the state after all updates of
that superstep. The loop ends when nothing is sent, or after ``max_iter``
supersteps. ``superstep()`` may be used inside ``send`` and ``update``.

Because the expressions stay Column expressions, Catalyst compiles them with
the rest of each round's plan; no Python runs per row. Each superstep is one
Spark job that writes the new state to the run's folder, which cuts the
lineage and lets a stopped run resume.

The specialised operators in :mod:`graphloom.operators.propagate` avoid the
join to the destination's state that ``send`` may need; use them when the
update rule is "keep the better value".
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import workspace
from graphloom.graph import Graph
from graphloom.operators.layout import build_layout
from graphloom.rounds import RoundStore

_STEP = "_superstep"


def superstep() -> Column:
    """The current superstep number, for use inside ``send`` and ``update``."""
    return F.col(_STEP)


class RoundLimitError(RuntimeError):
    """Raised when messages are still being sent at the round limit and the
    caller asked for that to be an error."""


@dataclass
class PregelRun:
    """Outcome of a run: the final vertex table and, if traced, every round."""

    spark: SparkSession
    store: RoundStore
    supersteps: int
    converged: bool
    state_columns: list[str]
    traced: bool
    pending: DataFrame | None = None  # (id, msg): messages that the last superstep sent, if they were asked for

    def vertices(self) -> DataFrame:
        """The final vertex table: ``id``, the vertex columns and the state."""
        df = self.store.read(self.supersteps)
        if self.traced:
            df = df.where(F.col("_kind") == "state")
        return df.drop("active", "_msg", "_before", "_kind", "_m_superstep", "_m_src", "_m_dst", "_m_msg")

    def _all_rounds(self) -> DataFrame:
        # One scan over every round; the round=<n> folders become a column.
        return self.store.read_all("state", last=self.supersteps + 1)

    def trace_states(self) -> DataFrame:
        """One row per superstep ``s >= 1`` and vertex updated in it:
        ``superstep, id, before (struct of the old state), msg, after (struct)``."""
        self._need_trace()
        rows = self._all_rounds().where(
            (F.col("_kind") == "state") & F.col("active") & (F.col("round") >= 1) & (F.col("round") <= self.supersteps)
        )
        return rows.select(
            F.col("round").cast("int").alias("superstep"),
            "id",
            F.col("_before").alias("before"),
            F.col("_msg").alias("msg"),
            F.struct(*self.state_columns).alias("after"),
        )

    def trace_messages(self) -> DataFrame:
        """One row per message sent: ``superstep, src, dst, msg``; an edge row
        sends on its own, so repeated edges give repeated rows."""
        self._need_trace()
        rows = self._all_rounds().where(F.col("_kind") == "message")
        return rows.select(
            F.col("_m_superstep").alias("superstep"),
            F.col("_m_src").alias("src"),
            F.col("_m_dst").alias("dst"),
            F.col("_m_msg").alias("msg"),
        )

    def _need_trace(self):
        if not self.traced:
            raise ValueError("run pregel with trace=True to keep the rounds")


def pregel(
    graph: Graph,
    initial: dict[str, Column],
    send: Column,
    merge: Callable[[Column], Column],
    update: dict[str, Column],
    max_iter: int | None = None,
    run_dir: str | None = None,
    trace: bool = False,
    fail_at_limit: bool = False,
    keep_pending: bool = False,
) -> PregelRun:
    """Run message passing over ``graph``; see the module text for the rules.

    Vertices must be unique by ``id``; edges whose endpoints are not both
    vertices take no part. With ``trace``, every round's state and every
    sent message are kept, for :meth:`PregelRun.trace_states` and
    :meth:`PregelRun.trace_messages`. With ``keep_pending``, the messages that the last
    superstep sends, merged for each vertex, are worked out and kept although nothing
    receives them; a run that ends by itself has none.
    """
    if set(update) - set(initial):
        raise ValueError("update may only set state columns named in initial")
    spark = graph.vertices.sparkSession
    store = RoundStore(spark, run_dir or workspace.job_dir(spark, "pregel"), keep=None if trace else 2)
    vcols = [c for c in graph.vertices.columns if c not in initial]
    state_cols = list(initial)
    ecols = [c for c in graph.edges.columns if c not in ("src", "dst")]
    layout, _ = build_layout(spark, graph.edges, store)

    row_cols = vcols + state_cols

    def sent_messages(state: DataFrame, k: int) -> DataFrame:
        """What the active vertices of superstep ``k`` send: ``superstep, src, dst, msg``."""
        src = state.where("active").select("id", F.struct(*row_cols).alias("_srow"))
        dst = state.select(F.col("id").alias("_dst_id"), F.struct(*row_cols).alias("dst"))
        sent = layout.send(layout.senders(src)).select(
            F.col("_srow").alias("src"), F.struct("src", "dst", *ecols).alias("edge"), F.col("dst").alias("_to")
        )
        # The destination states are the hash side: one row per vertex,
        # spread evenly, while the edge rows (skewed towards hubs) stream.
        trip = sent.join(dst.hint("shuffle_hash"), F.col("_to") == F.col("_dst_id")).withColumn(_STEP, F.lit(k))
        return trip.select(
            F.lit(k).alias("superstep"), F.col("edge.src").alias("src"), F.col("edge.dst").alias("dst"), send.alias("msg")
        ).where(F.col("msg").isNotNull())

    latest = store.latest()
    try:
        if latest is None:
            start = graph.vertices.select(*vcols, *[c.alias(n) for n, c in initial.items()]).withColumn("active", F.lit(True))
            if trace:
                start = start.withColumn("_kind", F.lit("state"))
            state, figures = store.write(start, 0, {"n_active": F.count(F.lit(1))})
            k = 0
        else:
            k, figures = latest
            state = store.read(k)
        while int(figures.get("n_active") or 0) > 0 and (max_iter is None or k < max_iter):
            if trace:
                state = state.where(F.col("_kind") == "state").drop(
                    "_kind", "_m_superstep", "_m_src", "_m_dst", "_m_msg"
                )
            msgs = sent_messages(state, k)
            merged = msgs.groupBy(F.col("dst").alias("_mid")).agg(merge(F.col("msg")).alias("msg"))
            joined = state.drop("active", "_msg", "_before").join(merged.hint("shuffle_hash"), F.col("id") == F.col("_mid"), "left").withColumn(
                _STEP, F.lit(k + 1)
            )
            got = F.col("_mid").isNotNull()
            new_cols = [
                F.when(got, update[c]).otherwise(F.col(c)).alias(c) if c in update else F.col(c) for c in state_cols
            ]
            out = [*vcols, *new_cols, got.alias("active")]
            nxt = joined.select(*out)
            if trace:
                # The round's table holds the new states and the messages
                # that produced them, so tracing costs no extra write.
                out += [F.col("msg").alias("_msg"), F.when(got, F.struct(*[F.col(c) for c in state_cols])).alias("_before")]
                sent_rows = msgs.select(
                    F.lit("message").alias("_kind"),
                    F.col("superstep").cast("int").alias("_m_superstep"),
                    F.col("src").alias("_m_src"),
                    F.col("dst").alias("_m_dst"),
                    F.col("msg").alias("_m_msg"),
                )
                nxt = joined.select(F.lit("state").alias("_kind"), *out).unionByName(sent_rows, allowMissingColumns=True)
            n_active = F.sum((F.coalesce(F.col("active"), F.lit(False))).cast("long"))
            state, figures = store.write(nxt, k + 1, {"n_active": n_active})
            k += 1
        pending = None
        if keep_pending:
            left = state.where(F.col("_kind") == "state") if trace else state
            left = sent_messages(left, k).groupBy(F.col("dst").alias("id")).agg(merge(F.col("msg")).alias("msg"))
            pending, _ = store.write(left, k, name="pending")
    finally:
        layout.release()
    converged = int(figures.get("n_active") or 0) == 0
    if fail_at_limit and not converged:
        raise RoundLimitError(f"messages are still sent after {k} supersteps")
    # A last round that received nothing repeats the one before it: the run
    # ended at the superstep before it, which sent no messages.
    last = k - 1 if converged and k > 0 else k
    return PregelRun(spark, store, last, converged, state_cols, trace, pending)


def aggregate_messages(graph: Graph, send: Column, merge: Callable[[Column], Column]) -> DataFrame:
    """One round of message passing: ``(id, msg)`` for every vertex sent a message.

    ``send`` is an expression over the structs ``src``, ``edge`` and ``dst``
    (a null sends nothing) and ``merge`` an aggregate such as ``F.max``. It is
    the triplet join followed by a partial aggregation per destination; no
    state is kept and nothing is written.
    """
    messages = graph.triplets().select(F.col("edge.dst").alias("id"), send.alias("msg")).where(F.col("msg").isNotNull())
    return messages.groupBy("id").agg(merge(F.col("msg")).alias("msg"))
