"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a row of slots, each filled with one block of words from one source.
Slot ``t`` looks at the point ``t / golden ratio``, modulo 1, on a line on which
each source has a stretch as long as its share of the mix. These points fall so
evenly that after any number of slots each source has had its share, give or
take a few blocks.

The ``k``-th slot of a source takes the ``k``-th block of its documents, which
are laid end to end in the order of a hash of their id and cut into blocks of
equal size. A source that the mix needs more than once is read again from its
first document. The last block is cut where the source's target is met. The few
blocks that still have no slot at the end of the schedule follow after it.

Nothing here depends on task order, so a rerun gives the same mix. Ranks and
positions within a source are running totals in parts, so one source may hold
most of the corpus.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.running import running_total
from graphloom.llm.store import saved

#: Words of a block.
BLOCK = 128
#: Rows that one part of a running total has on average.
PART = 5_000
#: The golden-ratio sequence is taken modulo 2**31, so products fit in a long.
_PERIOD = 1 << 31
_STEP = 1327217885


def target_words(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Divide ``share`` times all words among the sources by weight.

    No source gets more than ``most`` times its own words; what it would have
    had beyond goes to the others by weight, until none is above.
    """
    targets = [0.0] * len(sizes)
    free, left = set(range(len(sizes))), share * sum(sizes)
    while free:
        weight = sum(weights[k] for k in free)
        above = {k for k in free if left * weights[k] / weight > most * sizes[k]}
        for k in above or free:
            targets[k] = most * sizes[k] if above else left * weights[k] / weight
        if not above:
            break
        left -= sum(targets[k] for k in above)
        free -= above
    return targets


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """Return the mix, and the documents with their sizes.

    The mix has one row per stretch of a document in a slot: ``slot, source_no,
    row, id, repeat`` (which reading of the source), ``first`` (its first word)
    and ``words``. The documents have ``row, id, source_no, size, source_size,
    target``. ``row`` tells documents apart that share an id or have none.

    Sources are numbered in code-point order, a null source last, and have the
    ``weights`` in turn. Words are separated by ASCII white space. A document
    without words, or with a null text, has size 0 and no row in the mix. The
    table of sources must fit in the driver's memory.
    """
    spark = docs.sparkSession
    sized = saved(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.col(id_col)).alias("place"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    sources = sources.orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [row["size"] for row in sources]
    targets = target_words(sizes, [weights[k % len(weights)] for k in range(len(sizes))], share, most)
    table = spark.createDataFrame(
        [(k, row["source"], row["size"], target) for k, (row, target) in enumerate(zip(sources, targets))],
        f"source_no int, _source {sized.schema['source'].dataType.simpleString()}, source_size long, target double",
    )
    n = sum(row["n"] for row in sources)
    parts = max(1, math.ceil(n / PART))
    placed = sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source"))).select(
        "row", "id", "source_no", "size", "source_size", "target", "place",
        F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * parts).cast("int").alias("part"),
    )
    placed = saved(placed, "placed")
    laid = running_total(placed.where("size > 0"), "source_no", "part", ["place", "id", "size", "row"], "size", "start")

    # The second reading of a source begins where the first one ends, and so on.
    wanted = F.floor("target")
    repeats = F.greatest(F.ceil((F.col("target") - F.col("start")) / F.col("source_size")).cast("int"), F.lit(0))
    read = laid.where(repeats > 0).withColumn("repeat", F.explode(F.sequence(F.lit(0), repeats - 1)))
    read = read.withColumn("start", F.col("start") + F.col("repeat") * F.col("source_size"))
    read = read.withColumn("end", F.least(F.col("start") + F.col("size"), wanted)).where("end > start")
    block = F.explode(F.sequence(F.floor(F.col("start") / BLOCK), F.floor((F.col("end") - 1) / BLOCK)))
    pieces = read.withColumn("block", block).select(
        "row", "id", "source_no", "repeat", "block",
        F.greatest(F.col("block") * BLOCK - F.col("start"), F.lit(0)).alias("first"),
        (F.least(F.col("end"), (F.col("block") + 1) * BLOCK) - F.greatest(F.col("start"), F.col("block") * BLOCK)).alias("words"),
    )
    blocks = [math.ceil(target / BLOCK) for target in targets]
    mix = pieces.join(schedule(spark, blocks), ["source_no", "block"], "left")
    late = F.lit(sum(blocks)) + F.col("block") * len(blocks) + F.col("source_no")
    return mix.withColumn("slot", F.coalesce("slot", late)).select("slot", "source_no", "row", "id", "repeat", "first", "words"), placed.drop("place", "part")


def schedule(spark: SparkSession, blocks: list[int]) -> DataFrame:
    """Return ``slot, source_no, block``: which block of which source fills each slot.

    There are as many slots as ``blocks`` (of each source) in all. A source may
    be a few slots short of its blocks at the end, and others have a few more.
    """
    slots = sum(blocks)
    edges = np.cumsum(blocks) / max(slots, 1)

    def choose(batches):
        for batch in batches:
            slot = batch.column(0).to_numpy()
            points = (slot % _PERIOD) * _STEP % _PERIOD / _PERIOD
            source = np.minimum(np.searchsorted(edges, points, side="right"), max(len(edges) - 1, 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(source.astype(np.int32))], names=["slot", "source_no"])

    rows = spark.range(slots).withColumnRenamed("id", "slot").mapInArrow(choose, "slot long, source_no int")
    rows = saved(rows.select("*", F.floor(F.col("slot") / PART).alias("part"), F.lit(1).alias("one")), "slots")
    return running_total(rows, "source_no", "part", ["slot"], "one", "block").select("slot", "source_no", "block")


WEIGHTS = [5.0, 2.0, 1.0]


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Sources weigh 5, 2 and 1 in turn and share one and a half times all words;
    none is read more than twice. Returns ``doc_id, size, source_size, target``
    (of its source), ``taken``, and ``first_slot``, the first place of the document in
    the mix (null if it has none).
    """
    mix, docs = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"), WEIGHTS)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return docs.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"
    )


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix has them, all columns kept, in the order of the mix.

    A document of which a reading takes half or more is in the result once for
    that reading, at the slot where it begins. One without words takes no room in the
    mix and stays once, before all others. Documents that share an id, or have none,
    are counted as one and stay or leave together.
    """
    mix, sizes = mix_sources(docs, WEIGHTS)
    sizes = sizes.groupBy("id").agg(F.sum("size").alias("size"))
    read = mix.groupBy(F.col("id").alias("read_id"), "repeat").agg(F.sum("words").alias("words"), F.min("slot").alias("slot"))
    read = read.join(sizes, F.col("read_id").eqNullSafe(F.col("id"))).where("words * 2 >= size")
    places = saved(read.select("id", "slot").union(sizes.where("size = 0").select("id", F.lit(-1))), "mix-places")
    # Columns of ``docs`` can have any names, so both sides are named.
    met = docs.join(places, docs["doc_id"].eqNullSafe(places["id"]))
    order = [places["slot"], F.xxhash64(places["id"])]
    return met.repartitionByRange(*order).sortWithinPartitions(*order).select(*[docs[c] for c in docs.columns])
