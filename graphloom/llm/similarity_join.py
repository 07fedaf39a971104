"""Join of near-duplicate texts by the Jaccard similarity of their word shingles.

A chosen-path join. Every distinct shingle set is split off along a path of
tokens: at each step a random order of all tokens, shared by all sets, picks one
token of the set, and sets that pick the same token stay together. Two sets of
similarity ``s`` pick the same one with probability ``s``, while sets that share
little part at once. A bucket that is small enough is compared by brute force;
a larger one is split again, down to ``depth`` tokens. The whole is repeated
``runs`` times with other orders, as many as the target recall needs.

How it stays small on skewed input:

* Equal shingle sets are one row that carries its number of documents, so copies
  never meet each other.
* Buckets of one set are dropped, and of buckets with the same members one is
  kept, before any shingles travel.
* A bucket that even the longest path leaves large (thousands of near copies of
  one text) is compared in blocks, each a bounded task of its own. Inside a
  block, intersections are a matrix product; no pair becomes a row.
* A pair that meets in several buckets counts in the first of them only. Every
  set carries the list of its buckets, so this needs no exchange.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import textbytes
from graphloom.llm.components import connected_components
from graphloom.llm.groups import small_batches, sorted_groups
from graphloom.llm.membership import likely_in
from graphloom.llm.store import saved

#: Sets of a large bucket that are one block of its comparison.
BLOCK = 1000


def runs_for(threshold: float, depth: int, recall: float) -> int:
    """Runs after which a pair at ``threshold`` has met with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth))


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def _chunk_shingles(column: pa.Array, words: int):
    """For each chunk of texts: all shingles, where each text's begin, and the distinct ones by text."""
    for chunk in textbytes.chunks(column, lower=True):
        starts, ends, firsts = chunk.words(textbytes.WORD)
        hashes, bounds = textbytes.shingles(chunk.hashes(starts, ends), firsts, words)
        yield hashes, bounds, [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _set_key(shingles: np.ndarray) -> bytes | None:
    """Sixteen bytes that name a set of shingles; none for an empty one."""
    if not len(shingles):
        return None
    weighted = textbytes.mix(shingles) * np.arange(1, 2 * len(shingles), 2, dtype=np.uint64)
    return shingles.sum().tobytes() + weighted.sum().tobytes()


def _paths(hashes: np.ndarray, bounds: np.ndarray, runs: int, depth: int) -> np.ndarray:
    """For each text, ``runs`` by ``depth`` hashes that name the steps of its paths.

    Every step multiplies all tokens by an odd number, which orders them anew,
    and picks the text's first token in that order.
    """
    full = np.diff(bounds) > 0
    firsts = bounds[:-1][full]
    out = np.zeros((len(full), runs, depth), dtype=np.uint64)
    orders = textbytes.mix(np.arange(1, runs * depth + 1, dtype=np.uint64)) | np.uint64(1)
    if not len(firsts):
        return out
    for run in range(runs):
        path = np.full(len(firsts), run + 1, dtype=np.uint64)
        for step in range(depth):
            picked = np.minimum.reduceat(hashes * orders[run * depth + step], firsts)
            path = textbytes.mix(path * np.uint64(0xC2B2AE3D27D4EB4F) + picked)
            out[full, run, step] = path
    return out


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    words: int = 5,
    recall: float = 0.9999,
    depth: int = 3,
    bucket: int = 300,
) -> DataFrame:
    """One row per document: ``id, class_id, links``.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``threshold``. ``class_id`` is the
    smallest id that links lead to, and ``links`` the number of other documents
    linked to this one, copies included. A pair at exactly the threshold is
    found with probability ``recall``, and a more similar one more surely.

    Words are runs of ASCII letters and digits and of other characters, without
    regard to case. A text of fewer words is one shingle. A null text, or one
    without words, is linked to nothing. Rows with a null id are left out, and
    repeated rows are copies of each other.
    """
    runs = runs_for(threshold, depth, recall)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    id_type = texts.schema["id"].dataType.simpleString()

    def outline(batches):
        for batch in small_batches(batches):
            keys, paths = [], []
            for hashes, bounds, sets in _chunk_shingles(batch.column(1), words):
                keys += [_set_key(s) for s in sets]
                paths.append(_signed(_paths(hashes, bounds, runs, depth)).ravel())
            flat = np.concatenate(paths) if paths else np.zeros(0, dtype=np.int64)
            offsets = np.arange(len(keys) + 1, dtype=np.int32) * (runs * depth)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary()), lists], names=["id", "set", "paths"])

    outlines = saved(texts.mapInArrow(outline, f"id {id_type}, set binary, paths array<long>"), "outlines")
    sets = saved(
        outlines.where("set IS NOT NULL")
        .groupBy("set")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("paths").alias("paths")),
        "sets",
    )
    members = _split(sets, runs, depth, bucket)

    own = members.groupBy("set").agg(F.sort_array(F.collect_list("path")).alias("buckets"))
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    places = (
        members.join(own, "set")
        .withColumn("part", F.pmod(F.xxhash64("set", "path"), parts).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            "set", "path", "buckets", "part",
            F.xxhash64("path", F.least("part", "with"), F.greatest("part", "with")).alias("task"),
            (F.col("part") != F.col("with")).alias("across"),
        )
    )

    def read_sets(batches):
        for batch in small_batches(batches):
            found = [s for _, _, sets in _chunk_shingles(batch.column(2), words) for s in sets]
            same = pa.array([_set_key(s) == key for s, key in zip(found, batch.column(0).to_pylist())], pa.bool_())
            lists = pa.array([_signed(s) for s in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], names=["set", "copies", "shingles"]).filter(same)

    wanted = saved(sets.join(own.select("set"), "set", "left_semi").select("set", "copies", "id"), "wanted")
    contents = wanted.join(texts.where(likely_in(wanted, "id")(F.col("id"))), "id").select("set", "copies", "text")
    contents = contents.mapInArrow(read_sets, "set binary, copies long, shingles array<long>").dropDuplicates(["set"])
    compared = saved(
        sorted_groups(places.join(contents, "set"), "task", lambda rows: _compare(rows, threshold), "set binary, other binary, links long"),
        "compared",
    )
    links = compared.groupBy("set").agg(F.sum("links").alias("links"))
    joined = connected_components(compared, "set", "other").withColumnRenamed("node", "set")
    found = (
        sets.select("set", "id", "copies")
        .join(links, "set", "left")
        .join(joined, "set", "left")
        .withColumn("component", F.coalesce("component", "set"))
    )
    named = found.groupBy("component").agg(F.min("id").alias("class_id"))
    found = saved(
        found.join(named, "component").select("set", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")),
        "classes",
    )
    return outlines.select("id", "set").join(found, "set", "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )


def _split(sets: DataFrame, runs: int, depth: int, bucket: int) -> DataFrame:
    """Follow every set's paths until its bucket is small; returns ``set, path, n``.

    ``n`` is the size of the bucket that ``path`` names. Buckets of one set are
    gone, and one stands for all that have the same sets.
    """
    starts = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda run: F.slice("paths", run * depth + 1, depth))
    live = sets.select("set", F.explode(starts).alias("steps"))
    ended = []
    for step in range(depth):
        live = live.withColumn("path", F.col("steps")[step])
        sizes = live.groupBy("path").agg(
            F.count("*").alias("n"), F.sum(F.xxhash64("set").cast("decimal(20,0)")).alias("members")
        )
        met = saved(live.join(saved(sizes.where("n > 1"), "sizes"), "path"), "split")
        small = F.col("n") <= (bucket if step + 1 < depth else F.col("n"))
        ended.append(met.where(small).select("set", "path", "n", "members"))
        live = met.where(~small).select("set", "steps")
    every = ended[0]
    for more in ended[1:]:
        every = every.union(more)
    one = saved(every.groupBy("n", "members").agg(F.min("path").alias("path")), "kept")
    return saved(every.join(one.select("path"), "path").select("set", "path", "n"), "members")


def _compare(rows: pa.Table, threshold: float) -> pa.Table | None:
    """Links within one bucket, or between two blocks of it.

    Returns each set's number of linked documents that this bucket is the first
    to show, and the smallest set that links lead to here.
    """
    n = rows.num_rows
    if n < 2:
        return None
    rows = rows.sort_by("set").combine_chunks()
    lists = _one(rows.column("shingles"))
    shingles, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
    shared = _overlaps(shingles, sizes)
    near = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
    np.fill_diagonal(near, False)
    across = rows.column("across").to_numpy()
    if across[0]:
        part = rows.column("part").to_numpy()
        near &= part[:, None] != part[None, :]
    if not near.any():
        return None

    # A pair counts in the first bucket that both sets are in.
    lists = _one(rows.column("buckets"))
    buckets, each = lists.flatten().to_numpy(), np.repeat(np.arange(n), lists.value_lengths().to_numpy())
    earlier = buckets < rows.column("path")[0].as_py()
    counted = near & (_overlaps(buckets[earlier], np.bincount(each[earlier], minlength=n)) == 0)
    links = counted @ rows.column("copies").to_numpy()

    # Rows are in order of their keys, so the smallest key is the smallest row.
    label = np.arange(n, dtype=np.int32)
    while True:
        lower = np.minimum(label, np.where(near, label[None, :], np.int32(n)).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    sets = rows.column("set")
    out = pa.table({"set": sets, "other": sets.take(pa.array(label)), "links": pa.array(links.astype(np.int64))})
    return out.filter(pa.array((links > 0) | (label != np.arange(n))))


def _one(column: pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) and column.num_chunks != 1 else column.chunk(0)


def _overlaps(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many values each two rows share; ``values`` holds ``sizes`` distinct ones of each row."""
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    _, place, seen = np.unique(values, return_inverse=True, return_counts=True)
    # A value of one row only cannot be shared; the others become columns.
    column, common = np.cumsum(seen > 1) - 1, seen[place] > 1
    owner, place = owner[common], column[place[common]]
    shared = np.zeros((n, n), dtype=np.float32)
    width = 2048
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for low in range(0, int((seen > 1).sum()), width):
        a, b = np.searchsorted(place, [low, low + width])
        block = np.zeros((n, min(width, int((seen > 1).sum()) - low)), dtype=np.float32)
        block[owner[a:b], place[a:b] - low] = 1
        shared += block @ block.T
    return shared


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumnRenamed("id", "doc_id")


def one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without those that near-duplicate one of a smaller id in their class.

    Of rows that repeat both id and text, one stays. Rows with a null id all stay.
    """
    found = near_duplicates(docs)
    # Ids to look at again: those of near duplicates, and those that several rows share.
    marked = found.groupBy("id").agg(F.max(F.col("id") != F.col("class_id")).alias("dropped"), F.count(F.lit(1)).alias("rows"))
    marked = saved(marked.where("dropped OR rows > 1").select(F.col("id").alias("doc_id"), "dropped"), "marked")
    maybe = F.coalesce(likely_in(marked, "doc_id")(docs["doc_id"]), F.lit(False))
    again = docs.where(maybe).join(marked.where("dropped"), "doc_id", "left_anti").select(*docs.columns)
    return docs.where(~maybe).union(again.dropDuplicates(["doc_id", "text"]))
