"""What each quality filter removes from a corpus, in every order the filters could run in.

Filters overlap, so what one removes depends on those before it. Running 120
orders of five filters over a corpus is out of the question, and not needed: what
happens to a text depends only on the set of filters that it fails, its mask. The
corpus is read once and reduced to counts by part and mask.

Orders are numbered as they stand in a dictionary, their Lehmer rank. All orders
that begin alike then have consecutive numbers. A text with a given mask is removed
at a given step by exactly those orders that begin with some filters it passes and
then one it fails, so by whole intervals of numbers. Its count is added where such
an interval begins and taken off where it ends, and one running sum over the
numbers gives the result for every order.
"""

from __future__ import annotations

import itertools
import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from graphloom.llm import textbytes
from graphloom.llm.store import saved

#: What is counted of the texts of a mask.
COUNTS = ("n", "good", "toxic")


def removal_intervals(filters: int) -> list[tuple[int, int, int, int]]:
    """``(mask, step, low, high)``: orders ``low`` to ``high - 1`` remove a text of ``mask`` at ``step``.

    Bit ``f`` of a mask is set if the text fails filter ``f``. Steps count from 1.
    """
    found = []

    def extend(passed: tuple[int, ...], low: int) -> None:
        left = [f for f in range(filters) if f not in passed]
        size = math.factorial(len(left) - 1)
        for digit, f in enumerate(left):
            start = low + digit * size
            for mask in range(1 << filters):
                if mask >> f & 1 and not any(mask >> g & 1 for g in passed):
                    found.append((mask, len(passed) + 1, start, start + size))
            if len(left) > 1:
                extend((*passed, f), start)

    extend((), 0)
    return found


def order_effects(failures: DataFrame, filters: str) -> DataFrame:
    """What each filter does at each step of each order, for each ``part``.

    ``failures`` has ``part``, ``mask`` and the counts ``n``, ``good`` and ``toxic``;
    rows of the same part and mask are summed. ``filters`` has one letter for each
    filter, in ascending order. Returns, for every part, order and step, the counts
    ``kept``, ``removed``, ``redundant`` (fail this filter, but were removed
    earlier), ``unique_fails`` (fail this filter only), ``good_lost``, ``toxic_lost``
    and ``shapley`` (removed by this filter, summed over all orders). Parts without
    rows have none.
    """
    spark, steps = failures.sparkSession, len(filters)
    orders = ["".join(order) for order in itertools.permutations(filters)]
    # A fixed table: 840 rows for five filters.
    intervals = spark.createDataFrame(removal_intervals(steps), "mask int, step int, low int, high int")

    def fails(test) -> Column:
        return F.array(*[F.sum(F.when(test(1 << f), F.col("n")).otherwise(0)) for f in range(steps)])

    parts = failures.groupBy("part").agg(
        F.sum("n").alias("total"),
        fails(lambda bit: F.col("mask").bitwiseAND(bit) != 0).alias("fails"),
        fails(lambda bit: F.col("mask") == bit).alias("unique"),
    )
    begins = F.struct(F.col("low").alias("rank"), *COUNTS)
    ends = F.struct(F.col("high").alias("rank"), *[(-F.col(c)).alias(c) for c in COUNTS])
    changes = failures.join(F.broadcast(intervals), "mask").select("part", "step", F.explode(F.array(begins, ends)).alias("at"))
    every = parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step")).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"), *[F.lit(0).cast("long").alias(c) for c in COUNTS]
    )
    along = Window.partitionBy("part", "step").orderBy("rank")
    removed = (
        changes.select("part", "step", "at.*")
        .unionByName(every)
        .groupBy("part", "step", "rank")
        .agg(*[F.sum(c).alias(c) for c in COUNTS])
        .select("part", "step", "rank", *[F.sum(c).over(along).alias(c) for c in COUNTS])
        .where(F.col("rank") < len(orders))
    )
    order = F.element_at(F.array(*[F.lit(o) for o in orders]), F.col("rank") + 1)
    filter_no = F.instr(F.lit(filters), F.substring("filter_order", F.col("step"), F.lit(1)))
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return (
        removed.join(parts, "part")
        .withColumn("filter_order", order)
        .withColumn("filter_no", filter_no)
        .select(
            "part",
            "filter_order",
            "step",
            (F.col("total") - F.sum("n").over(so_far)).alias("kept"),
            F.col("n").alias("removed"),
            (F.element_at("fails", F.col("filter_no")) - F.col("n")).alias("redundant"),
            F.element_at("unique", F.col("filter_no")).alias("unique_fails"),
            F.col("good").alias("good_lost"),
            F.col("toxic").alias("toxic_lost"),
            F.sum("n").over(Window.partitionBy("part", "filter_no")).alias("shapley"),
        )
    )


def _some(*characters: str) -> np.ndarray:
    """A truth value for each byte: whether it is one of ``characters``."""
    return np.isin(np.arange(256), list("".join(characters).encode()))


_CAPITALS, _SIGNS = _some(string.ascii_uppercase), _some("#$%&*|")
#: Bytes that begin a character, so there are as many as code points.
_FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80


@F.arrow_udf(IntegerType())
def failed_filters(texts: pa.Array) -> pa.Array:
    """The mask of filters that each text fails by itself, a null text as an empty one.

    Bit 0: under 100 words. Bit 1: under 80 per cent of its words are different. Bit 2:
    over 10 per cent of its characters are A to Z. Bit 3: it holds one of ``#$%&*|``.
    Words are what white space parts, and case counts. Words of one text are told
    apart by hashes of at least 50 bits.
    """
    masks = [np.zeros(0, dtype=np.int32)]
    for chunk in textbytes.chunks(texts):

        def count(table: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(table[chunk.data])])[chunk.bounds])

        starts, ends, firsts = chunk.words(textbytes.NOT_SPACE)
        words, bits = np.diff(firsts), np.uint64(max(1, (len(chunk) - 1).bit_length()))
        text = np.repeat(np.arange(len(chunk), dtype=np.uint64), words)
        keys = np.unique(text << (np.uint64(64) - bits) | chunk.hashes(starts, ends) >> bits)
        different = np.bincount((keys >> (np.uint64(64) - bits)).astype(np.int64), minlength=len(chunk))
        tests = [words < 100, 100 * different < 80 * words, 100 * count(_CAPITALS) > 10 * count(_FIRST_BYTES), count(_SIGNS) > 0]
        masks.append(sum(test.astype(np.int32) << k for k, test in enumerate(tests)))
    return pa.array(np.concatenate(masks))


def filter_interactions(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """How five filters act on ``docs`` in all 120 orders, for each value of ``part_col``.

    Filters A to D are the bits of :func:`failed_filters`; E removes a text that equals
    one of a smaller ``doc_id``, wherever that one is and whatever becomes of it. See
    :func:`order_effects` for the columns. ``good_lost`` and ``toxic_lost`` count texts
    that ``labels`` marks with ``quality`` or ``toxic`` 1; of repeated labels, any counts.

    A null part is the empty string, and a null text an empty one. Of rows that repeat
    both id and text, one is the first and the others are copies; a null id comes
    first and has no labels. An empty table gives no rows.
    """
    marked = labels.groupBy("doc_id").agg(
        *[F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    )
    marked = marked.where("doc_id IS NOT NULL AND (good = 1 OR toxic = 1)")
    text = F.coalesce("text", F.lit(""))
    facts = saved(
        docs.select(
            "doc_id",
            F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
            failed_filters("text").alias("mask"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        ),
        "filter-facts",
    )
    # Rows without an id would all meet under one null key, so they stay out of the join.
    unlabelled = facts.where("doc_id IS NULL").select("*", F.lit(0).alias("good"), F.lit(0).alias("toxic"))
    labelled = saved(facts.where("doc_id IS NOT NULL").join(marked, "doc_id", "left").fillna(0, ["good", "toxic"]).unionByName(unlabelled), "filter-labels")

    # Only the first of equal texts passes filter E: all rows are counted as copies, then the first ones moved.
    copy = F.col("mask").bitwiseOR(16).alias("mask")
    kinds = labelled.groupBy("part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    first = labelled.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "good", "toxic", "mask")).alias("first"))
    firsts = first.groupBy("first.part", "first.mask", "first.good", "first.toxic").agg(F.count(F.lit(1)).alias("n"))

    def counted(rows: DataFrame, mask: Column, sign: int) -> DataFrame:
        n = sign * F.col("n")
        return rows.select("part", mask, n.alias("n"), (n * F.col("good")).alias("good"), (n * F.col("toxic")).alias("toxic"))

    firsts = saved(firsts, "filter-firsts")
    failures = counted(kinds, copy, 1).union(counted(firsts, copy, -1)).union(counted(firsts, F.col("mask"), 1))
    return order_effects(saved(failures, "filter-failures"), "ABCDE")


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the filters act on the ``documents`` table, for each language."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return filter_interactions(docs, labels)
