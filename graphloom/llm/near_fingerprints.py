"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

A fingerprint has a bit for each bit of the hashes of a text's word shingles, set
where more than half of them have it. Similar texts get similar fingerprints.

Fingerprints within ``distance`` bits of each other are found by the pigeonring
principle. The 64 bits are a ring of segments. If two fingerprints differ in few
bits, then from at least one segment on, the differences along every chain of
consecutive segments stay within that chain's proportional share of ``distance``.
While that share is below one bit, the segments must be equal, and these are the key
by which fingerprints meet. The rest of the chain's budgets prune the pairs that meet,
and only what is left is compared in full.

How it stays small on skewed input:

* Equal fingerprints are one row, however many texts have them.
* Fingerprints that meet in a large bucket are dealt out again by a ring over the
  bits that they do not share yet. The bits run out after a few such steps, so the last
  buckets have a bound that does not depend on the data.
* A bucket yields at most one link for each fingerprint, to the smallest one that
  links lead to there, and never all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from graphloom.llm.components import connected_components
from graphloom.llm.groups import sorted_groups
from graphloom.llm.store import saved

SEGMENTS = 8
#: Fingerprints of a bucket that are compared at once, at least 64; larger buckets are dealt out again.
BUCKET = 2000
#: Hashes whose bits are counted at once.
_COUNTED = 1 << 16


def _majority(hashes: np.ndarray) -> np.uint64:
    """The number whose bits are those that more than half of ``hashes`` have."""
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _COUNTED):
        some = hashes[at : at + _COUNTED].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]


def _fingerprint(text: bytes, words: int) -> np.uint64:
    found = text.lower().split()
    if not found:
        return np.uint64(0)
    # Every shingle is a stretch of the words joined by single spaces.
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(found) - words + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(words, len(found)) - 1 :].tolist())
    hashed = xxhash.xxh64_intdigest
    return _majority(np.array([hashed(joined[a:b], 42) for a, b in spans], dtype=np.uint64))


def simhash(text: Column, words: int = 3) -> Column:
    """The 64-bit fingerprint of each text, as a long.

    A to Z are taken as lower case, words are what white space parts, and a shingle is
    ``words`` consecutive ones, joined by spaces and hashed by XXH64 with seed 42;
    repeats count. A text of fewer words is one shingle. A text without words, or a
    null one, has fingerprint 0.
    """

    @F.arrow_udf(LongType())
    def of(texts: pa.Array) -> pa.Array:
        binary = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
        found = np.fromiter((_fingerprint(text.as_py(), words) for text in binary), dtype=np.uint64, count=len(binary))
        return pa.array(found.view(np.int64))

    return of(text)


def chains(bits: list[int], segments: int, distance: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For each segment of a ring over ``bits``: the bits that must be equal, and the budgets.

    The first is a mask of the segments from this one on that have no difference to
    spend. A budget is the mask of a longer chain and the most differences that it may
    have; of chains with the same number, only the longest is listed.
    """
    ring = [sum(1 << b for b in part.tolist()) for part in np.array_split(np.array(bits), segments)]
    found = []
    for start in range(len(ring)):
        mask, budgets = 0, {0: 0}
        for length in range(1, len(ring)):
            mask |= ring[(start + length - 1) % len(ring)]
            budgets[length * distance // len(ring)] = mask
        found.append((budgets.pop(0), [(longest, most) for most, longest in budgets.items()]))
    return found


def _links(keys: np.ndarray, budgets: list[tuple[int, int]], distance: int) -> np.ndarray:
    """For each fingerprint, the smallest place that links lead to among ``keys``."""
    differ = keys[:, None] ^ keys[None, :]
    near = np.ones(differ.shape, dtype=bool)
    for mask, most in budgets:
        near &= np.bitwise_count(differ & np.uint64(mask)) <= most
    # Only pairs within all budgets are compared in full.
    left = np.nonzero(near)
    near[left] = np.bitwise_count(differ[left]) <= distance
    label = np.arange(len(keys), dtype=np.int32)
    while True:
        lower = np.where(near, label[None, :], np.int32(len(keys))).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def near_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``distance`` bits of each other.

    ``prints`` has one column ``print`` of distinct longs. Two of them are joined by a
    series of links if and only if they are by a series of near pairs.
    """
    if not 0 <= distance < SEGMENTS:
        raise ValueError(f"distance is from 0 to {SEGMENTS - 1}")
    found = []
    # Fingerprints with the bucket where they last met, and for each ring the bits that its fingerprints do not share yet.
    rows, unshared = prints.select("print", F.lit(0).cast("long").alias("met"), F.lit(0).alias("ring")), [list(range(64))]
    while True:
        rings = [chain for bits in unshared for chain in chains(bits, SEGMENTS, distance)]
        same = F.array(*[F.lit(_signed(mask)) for mask, _ in rings])
        chain = F.explode(F.sequence(F.col("ring") * SEGMENTS, F.col("ring") * SEGMENTS + SEGMENTS - 1))
        dealt = rows.select("print", "met", chain.alias("chain"))
        dealt = dealt.select("print", "chain", F.xxhash64("met", "chain", F.col("print").bitwiseAND(same[F.col("chain")])).alias("bucket"))
        sizes = saved(dealt.groupBy("chain", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "fingerprint-buckets")
        met = saved(dealt.join(sizes, ["chain", "bucket"]), "fingerprints-met")
        # Where so few bits are left, no bucket can be large.
        free = [[b for b in unshared[k // SEGMENTS] if not mask >> b & 1] for k, (mask, _) in enumerate(rings)]
        large = [chain for (chain,) in sizes.where(F.col("n") > BUCKET).select("chain").distinct().collect()]
        large = sorted(chain for chain in large if 1 << len(free[chain]) > BUCKET)
        again = F.col("chain").isin(large) & (F.col("n") > BUCKET)
        found.append(_compared(met.where(~again), [budgets for _, budgets in rings], distance))
        if not large:
            break
        place = F.array_position(F.array(*map(F.lit, large)), F.col("chain")) - 1
        rows = met.where(again).select("print", F.col("bucket").alias("met"), place.cast("int").alias("ring"))
        unshared = [free[chain] for chain in large]
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _compared(met: DataFrame, budgets: list[list[tuple[int, int]]], distance: int) -> DataFrame:
    """Links within each bucket of ``met``."""

    def compare(rows: pa.Table) -> pa.Table | None:
        keys = np.sort(rows.column("print").to_numpy())
        label = _links(keys.view(np.uint64), budgets[rows.column("chain")[0].as_py()], distance)
        linked = label != np.arange(len(keys))
        return pa.table({"a": keys[linked], "b": keys[label[linked]]}) if linked.any() else None

    return saved(sorted_groups(met.select("print", "chain", "bucket"), "bucket", compare, "a long, b long"), "fingerprint-links")


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """``id, print, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the row's own included; two
    texts are linked if their fingerprints (see :func:`simhash`) differ in at most
    ``distance`` bits. Texts without words are linked like all others. Rows that
    repeat an id each have a row; a null id names no component, so only rows that are
    linked to nothing but null ids have a null one. An empty table gives no rows.
    """
    rows = saved(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), words).alias("print")), "simhashes")
    prints = saved(rows.groupBy("print").agg(F.min("id").alias("first")), "distinct-simhashes")
    joined = connected_components(near_fingerprints(prints.select("print"), distance))
    named = prints.join(joined.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    named = saved(named, "named-simhashes")
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = saved(named.join(least, "component").select("print", "component_id"), "simhash-components")
    return rows.join(named, "print").select("id", "print", "component_id")


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near duplicates that it is in."""
    found = fingerprint_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")
