"""Remove long passages that occur more than once, in one text or in several.

Every stretch of ``length`` bytes is a suffix cut off at that length. The suffixes
are dealt into buckets and one bucket is worked through at a time, so memory is
bounded by a bucket. A suffix belongs to the bucket of its anchor: of all its
short stretches, the one with the least hash. Equal suffixes have equal anchors,
and neighbouring suffixes mostly share one, so a bucket gets a run of suffixes as
one row with the text that they span, and not a row for each byte.

* Texts that occur as a whole more than once are found by their hash; one stands
  for all of them.
* Anchors that occur once cannot have equal suffixes and are dropped before any
  text travels.
* Runs that are equal as a whole, as in the middle of a copied passage, are found by
  their hash. All their suffixes repeat, and one run stands for all of them when
  suffixes are compared, so a bucket holds each text once, however often it is copied.
* An anchor whose runs differ and have very many suffixes would be too large a
  bucket. Its suffixes are counted by their own hashes in a grouped aggregation instead.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import textbytes
from graphloom.llm.groups import small_batches, sorted_groups
from graphloom.llm.membership import likely_in
from graphloom.llm.store import saved

#: Bytes of an anchor.
ANCHOR = 64
#: Suffixes of an anchor's bucket from which on they are counted one by one.
LARGE = 500_000
#: Bytes of text that are hashed at a time; each needs about a hundred bytes of memory.
CHUNK = 200_000


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, from running minima of blocks."""
    n = len(values)
    blocks = -(-n // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:n] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _anchor_runs(chunk: textbytes.Chunk, length: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with one anchor: text, anchor's hash, hash of all they span, first suffix, number."""
    none = np.zeros(0, dtype=np.int64)
    if len(chunk.data) < length:
        return none, none, none, none, none
    at = np.arange(len(chunk.data) - ANCHOR + 1)
    hashes = chunk.hashes(at, at + ANCHOR)
    # The place in the low bits makes the first of equal anchors the least.
    bits = np.uint64(max(1, len(chunk.data).bit_length()))
    least = _least_in_windows((hashes >> bits) << bits | at.astype(np.uint64), length - ANCHOR + 1)
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    sizes = np.diff(chunk.bounds)
    text = np.repeat(np.arange(len(chunk)), sizes)[: len(anchor)]
    start = np.arange(len(anchor))
    inside = start + length <= chunk.bounds[1:][text]
    text, start, anchor = text[inside], start[inside], anchor[inside]
    if not len(start):
        return none, none, none, none, none
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
    count = np.diff(np.append(first, len(start)))
    text, low = text[first], start[first]
    spanned = chunk.hashes(low, low + count + length - 1)
    return text, hashes[anchor[first]].view(np.int64), spanned.view(np.int64), low - chunk.bounds[text], count


def _repeats(rows: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the runs of ``rows``: each suffix's row, its number there, and its hash."""
    row, number, hashes = [], [], []
    for chunk in textbytes.chunks(rows.column("context").cast(pa.large_binary()).combine_chunks(), size=CHUNK, text=False):
        counts = np.maximum(np.diff(chunk.bounds) - length + 1, 0)
        own = np.repeat(np.arange(len(chunk)), counts)
        k = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = chunk.bounds[own] + k
        row.append(own + chunk.first_row)
        number.append(k)
        hashes.append(chunk.hashes(start, start + length))
    return tuple(np.concatenate(x) for x in (row, number, hashes))


def without_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row.

    A byte of the UTF-8 text is removed if a stretch of ``length`` bytes that
    covers it also starts anywhere else, in the same text or another one.
    Stretches are judged on the texts as given, and may overlap. ``n_spans``
    counts the removed runs. ``kept`` holds the remaining bytes of a text that
    lost some but not all, else null: it is then the whole text or nothing.

    A null text is an empty one, and repeated rows count as copies. Rows that
    share an id, or have none, are each judged by their own text. Stretches are
    compared by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sha = F.sha2("text", 256).alias("sha")
    # Sixteen bytes that name a row by its id and text, as ids alone may repeat.
    row_name = F.unhex(F.md5(F.concat_ws(":", F.col("id").cast("string"), "sha").cast("binary")))

    def find_anchors(batches):
        for batch in small_batches(batches):
            found = [[[] for _ in range(batch.num_rows)] for _ in range(4)]
            for chunk in textbytes.chunks(batch.column(1), size=CHUNK):
                text, *columns = _anchor_runs(chunk, length)
                cuts = np.searchsorted(text, np.arange(len(chunk) + 1))
                for k in np.unique(text):
                    for column, values in zip(found, columns):
                        column[chunk.first_row + k] = values[cuts[k] : cuts[k + 1]]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[2:], *(pa.array(column, pa.list_(t)) for column, t in zip(found, types))],
                names=["id", "size", "sha", "keys", "bodies", "firsts", "counts"],
            )

    hashed = texts.select("id", "text", F.octet_length("text").cast("long").alias("size"), sha)
    outline_schema = f"id {id_type}, size long, sha string, keys array<long>, bodies array<long>, firsts array<int>, counts array<int>"
    outlines = saved(hashed.mapInArrow(find_anchors, outline_schema).withColumn("row", row_name), "anchors")
    whole = saved(outlines.groupBy("sha").agg(F.min("row").alias("row"), F.count("*").alias("copies")), "texts")
    runs = outlines.join(whole.select("row"), "row", "left_semi")
    runs = runs.select("row", F.explode(F.arrays_zip("keys", "bodies", "firsts", "counts")).alias("run")).select("row", "run.*")
    differ = (F.min("bodies") != F.max("bodies")).alias("differ")
    shared = saved(runs.groupBy("keys").agg(F.count("*").alias("n"), differ).where("n > 1").drop("n"), "shared")
    met = saved(runs.join(shared, "keys"), "met")
    # One run of each kind stands for its copies wherever an anchor has several kinds.
    place = F.struct("row", "firsts")
    kinds = met.where("differ").groupBy("keys", "bodies").agg(F.count("*").alias("copies"), F.min(place).alias("one"), F.first("counts").alias("n"))
    kinds = saved(kinds, "kinds")
    large = saved(kinds.groupBy("keys").agg(F.sum("n").alias("n")).where(F.col("n") > LARGE).select("keys", F.lit(True).alias("large")), "large")
    judged = met.join(kinds.drop("n"), ["keys", "bodies"], "left").join(large, "keys", "left")
    compared = F.when(F.col("one") == place, F.struct("keys", "firsts", "counts", F.coalesce("large", F.lit(False)).alias("large")))
    copied = F.when(~F.col("differ") | (F.col("copies") > 1), F.struct(F.col("firsts").alias("low"), (F.col("firsts") + F.col("counts") + (length - 1)).alias("high")))
    wanted = judged.groupBy("row").agg(F.collect_list(compared).alias("runs"), F.collect_list(copied).alias("covered"))
    wanted = saved(wanted, "wanted")
    named = texts.select("id", "text", sha).select(row_name.alias("row"), "text")
    partial = saved(named.where(likely_in(wanted, "row")(F.col("row"))).join(wanted, "row"), "partial")

    def cut_contexts(batches):
        for batch in small_batches(batches):
            found: list[tuple] = []
            for key, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                found += [(run["keys"], key, run["firsts"], data[run["firsts"] : run["firsts"] + run["counts"] + length - 1]) for run in runs]
            columns = list(zip(*found)) or [[]] * 4
            types = [pa.int64(), batch.schema.field(0).type, pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["anchor", "row", "first", "context"])

    def contexts(in_large: bool) -> DataFrame:
        runs = F.filter("runs", lambda run: run["large"] == in_large).alias("runs")
        some = partial.select("row", "text", runs).where(F.size("runs") > 0)
        return some.mapInArrow(cut_contexts, "anchor long, row binary, first int, context binary")

    def repeats_of_bucket(rows: pa.Table) -> pa.Table | None:
        row, number, hashes = _repeats(rows, length)
        _, place, seen = np.unique(hashes, return_inverse=True, return_counts=True)
        twice = seen[place] > 1
        row, number = row[twice], number[twice]
        if not len(row):
            return None
        begin = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (number[1:] != number[:-1] + 1)))
        end = np.append(begin[1:], len(row)) - 1
        first = rows.column("first").to_numpy()[row[begin]]
        return pa.table({
            "row": rows.column("row").take(pa.array(row[begin])),
            "low": pa.array((first + number[begin]).astype(np.int32)),
            "high": pa.array((first + number[end] + length).astype(np.int32)),
        })

    span_schema = "row binary, low int, high int"
    small = sorted_groups(contexts(False), "anchor", repeats_of_bucket, span_schema, rows=2000)

    def list_suffixes(batches):
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            for part in range(0, rows.num_rows, 1000):
                some = rows.slice(part, 1000)
                row, number, hashes = _repeats(some, length)
                yield pa.RecordBatch.from_arrays(
                    [some.column("row").take(pa.array(row)).combine_chunks(), pa.array((some.column("first").to_numpy()[row] + number).astype(np.int32)), pa.array(hashes.view(np.int64))],
                    names=["row", "low", "suffix"],
                )

    if large.isEmpty():
        spans = small
    else:
        suffixes = contexts(True).mapInArrow(list_suffixes, "row binary, low int, suffix long")
        suffixes = saved(suffixes, "suffixes")
        twice = saved(suffixes.groupBy("suffix").agg(F.count("*").alias("n")).where("n > 1").select("suffix"), "twice")
        spans = small.union(suffixes.join(twice, "suffix").select("row", "low", (F.col("low") + length).alias("high")))
    removed = spans.groupBy("row").agg(F.collect_list(F.struct("low", "high")).alias("spans"))

    def cut_out(batches):
        for batch in small_batches(batches):
            rows = []
            for key, text, *spans in zip(*batch.columns):
                key, data = key.as_py(), np.frombuffer(text.as_py().encode(), dtype=np.uint8)
                change = np.zeros(len(data) + 1, dtype=np.int64)
                for some in spans:
                    if some.values is not None:
                        np.add.at(change, some.values.field("low").to_numpy(), 1)
                        np.add.at(change, some.values.field("high").to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = data[~gone].tobytes()
                n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((key, int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows)) or [[]] * 5
            types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["row", "n_removed", "n_spans", "kept_sha256", "kept"])

    cut = partial.select("row", "text", "covered").join(removed, "row", "left").where("size(covered) > 0 OR spans IS NOT NULL")
    cut = cut.mapInArrow(cut_out, "row binary, n_removed long, n_spans long, kept_sha256 string, kept binary").dropDuplicates(["row"])
    copied = whole.where("copies > 1").select("sha", F.lit(True).alias("copied"))
    every = outlines.select("id", "size", "sha", "row").join(copied, "sha", "left").join(cut, "row", "left")
    gone = F.col("copied").isNotNull() & (F.col("size") >= length)
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return every.select(
        "id",
        F.col("size").alias("n_bytes"),
        F.when(gone, F.col("size")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(gone, nothing).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"),
        F.when(~gone & (F.col("n_removed") < F.col("size")), F.col("kept")).alias("kept"),
    )


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that repeat."""
    found = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.drop("kept").withColumnRenamed("id", "doc_id")
