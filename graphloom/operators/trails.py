"""Where one-way trails lead: every vertex has at most one edge out, and following it
ends at a vertex without one, or goes round in a loop.

Pointers are doubled: in round ``k`` a vertex points ``2**k`` steps ahead, so about
``log2`` of the longest trail rounds follow them all. A vertex whose pointer has come
to an end is written once and takes no further part. Each round's pointers are kept, and
the trails asked for are written out with them, longest stride first, so no vertex
carries a list of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom import workspace
from graphloom.graph import join_key
from graphloom.rounds import RoundStore


def longest_trails(edges: DataFrame, run_dir: str | None = None) -> DataFrame:
    """The longest trail to each end, and every loop: ``(end, kind, steps, trail)``.

    ``edges`` has ``(src, dst)``; a ``src`` leads to its smallest ``dst``, and edges with a
    null end lead nowhere. For kind ``chain``, ``end`` leads nowhere and ``trail`` lists the
    ids from the farthest one to it, both included; of several equally far, from the
    smallest. For kind ``loop``, ``trail`` lists the loop's ids in order, each once, from
    its smallest, which is ``end``. ``steps`` counts the edges of either. Trails that enter
    a loop from outside have no row. A rerun with the same ``run_dir`` reads the result back.
    """
    spark = edges.sparkSession
    results = RoundStore(spark, run_dir or workspace.job_dir(spark, "longest_trails"))
    if results.latest("trails") is not None:
        return results.read(0, "trails")
    work = results.scratch("work")
    store = RoundStore(spark, work, keep=None)
    last = _follow(edges, store)

    ended = store.read_all("pointers").where("steps > 0").groupBy(F.col("at").alias("end"))
    farthest = ended.agg(F.min(F.struct((-F.col("steps")).alias("back"), "id")).alias("b"))
    chains = farthest.select("end", F.lit("chain").alias("kind"), (-F.col("b.back")).alias("steps"), F.col("b.id").alias("first"))
    # So far ahead, pointers are on the loops, and have passed all of each.
    looping = store.read(last, "pointers").where("steps IS NULL")
    on_loop = looping.select(F.col("at").alias("id")).distinct().join(looping, "id")
    loops = on_loop.groupBy(F.col("least").alias("end")).agg(F.count(F.lit(1)).alias("steps"))
    loops = loops.select("end", F.lit("loop").alias("kind"), "steps", F.col("end").alias("first"))
    asked, _ = store.write(chains.unionByName(loops), 0, name="asked")

    # A loop comes back to its first id, which is not listed twice.
    until = F.col("steps") - F.when(F.col("kind") == "loop", 1).otherwise(0)
    store.write(asked.select("first", until.alias("until"), F.lit(0).cast("long").alias("place"), F.col("first").alias("at")), 0, name="walked")
    for written, k in enumerate(range(last, -1, -1), 1):
        stride = store.read(k, "pointers").where("steps IS NULL").select("id", F.col("at").alias("next"))
        place = F.col("place") + F.lit(1 << k)
        further = store.read_all("walked").where(place <= F.col("until")).join(stride, F.col("at") == F.col("id"))
        store.write(further.select("first", "until", place.alias("place"), F.col("next").alias("at")), written, name="walked")
    trails = store.read_all("walked").groupBy("first").agg(F.sort_array(F.collect_list(F.struct("place", "at"))).alias("t"))
    found, _ = results.write(asked.join(trails, "first").select("end", "kind", "steps", F.col("t.at").alias("trail")), 0, name="trails")
    workspace.remove(spark, work)
    return found


def _follow(edges: DataFrame, store: RoundStore) -> int:
    """Double the pointers until only those that loop are left; returns the last round.

    Round ``k`` of table ``pointers`` holds ``(id, at, least, steps)``. Where ``steps`` is null,
    ``at`` is ``2**k`` steps ahead and ``least`` the smallest id before it. Else the vertex has
    just come to its end ``at``, after ``steps``, and later rounds leave it out.
    """
    count = {"open": F.count(F.when(F.col("steps").isNull(), 1))}
    known = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    hops, _ = store.write(known.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("at")), 0, name="hops")
    reached = hops.select(F.col("at").alias("end")).distinct()
    ends = reached.join(hops, F.col("end") == F.col("id"), "left_anti")
    none = F.lit(None).cast("long")
    start = hops.select("id", "at", F.col("id").alias("least"), none.alias("steps"))
    start = start.unionByName(ends.select(F.col("end").alias("id"), F.col("end").alias("at"), F.col("end").alias("least"), F.lit(0).cast("long").alias("steps")))
    pointers, figures = store.write(start, 0, count, name="pointers")
    k, left = 0, int(figures.get("open") or 0)
    while left:
        onward = store.read_all("pointers").where(F.col("steps").isNotNull() | (F.col("round") == k))
        onward = onward.select(*[F.col(c).alias(f"_{c}") for c in ("id", "at", "least", "steps")])
        moved = pointers.where("steps IS NULL").join(onward, join_key("at") == join_key("_id")).select(
            "id", F.col("_at").alias("at"), F.least("least", "_least").alias("least"), (F.col("_steps") + F.lit(1 << k)).alias("steps")
        )
        # Whoever still has an end 2**(k + 1) steps ahead has more than 2**k others
        # on the way, so with no more than that left, all the rest loop.
        only_loops = left <= 1 << k
        k += 1
        pointers, figures = store.write(moved, k, count, name="pointers")
        left = int(figures.get("open") or 0)
        if only_loops:
            break
    return k
