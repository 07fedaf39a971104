"""Exact search for the vectors with the highest inner products.

Rows are dealt into shards and queries into blocks, and each block meets each
shard in one task of bounded size. Within a shard every dimension is a posting
list with a bound on what it can add to a query's score. MaxScore splits a
query's dimensions by these bounds: the essential ones, which can lift a row into
the results, are read for all rows; the others are only probed for rows that can
still compete with the best scores so far, a few dimensions at a time. The
shards' best rows are merged at the end.

Components are multiplied by ``scale`` and rounded down first. Scores of whole
numbers are the same in whatever order they are added, so ties are real ones.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.llm.groups import sorted_groups

#: Rows of a shard and queries of a block, on average.
SHARD, BLOCK = 20_000, 1000
#: Dimensions that are probed before rows are dropped again.
_PROBES = 8


def best_in_shard(query: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, own: slice) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the ``k`` best scores of ``query`` and all ties, and the scores.

    ``postings`` has one row per dimension, ``low`` and ``high`` its least and
    greatest component. ``own`` are the places of rows with the query's own id.
    """
    bounds = np.maximum(query * low, query * high)
    spread = bounds - np.minimum(query * low, query * high)
    order = np.argsort(-spread, kind="stable")
    # What all later dimensions can add at most.
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
    rows = np.delete(np.arange(postings.shape[1]), own)
    if len(rows) > k:
        essential = order[:_PROBES]
        partial = query[essential] @ postings[essential]
        ahead = rows[np.argpartition(-partial[rows], k - 1)[:k]]
        floor = (query @ postings[:, ahead]).min()
        partial = partial[rows]
    else:
        partial, floor = np.zeros(len(rows)), -np.inf
        return rows, query @ postings[:, rows]
    at = _PROBES
    while True:
        keep = partial + rest[min(at, len(order))] >= floor
        rows, partial = rows[keep], partial[keep]
        if at >= len(order):
            break
        more = order[at : at + _PROBES]
        partial = partial + query[more] @ postings[np.ix_(more, rows)]
        at += _PROBES
    if len(rows) > k:
        last = np.partition(partial, len(partial) - k)[len(partial) - k]
        rows, partial = rows[partial >= last], partial[partial >= last]
    return rows, partial


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``query_id, rank, id, score``: the ``k`` best other rows of each query.

    Queries are the rows for which ``is_query`` holds, candidates all rows but
    the query's own id. Ties go to the smaller id. Vectors that are null or
    empty, or hold a null or a component that is not finite, take no part, nor do
    rows with a null id. A shorter vector counts as if filled up with zeros. Rows that
    repeat an id are each a candidate, never for each other, and one of them asks.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite & F.col(id_col).isNotNull())
    whole = whole.select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    n, asked = whole.agg(F.count("*"), F.coalesce(F.sum(F.col("asks").cast("int")), F.lit(0))).first()
    shards, blocks = max(1, math.ceil(n / SHARD)), max(1, math.ceil(asked / BLOCK))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int, asks: bool) -> DataFrame:
        return (
            rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
            .select((F.col("shard") * blocks + F.col("block")).cast("long").alias("task"), "id", "vector", F.lit(asks).alias("asks"))
        )

    met = dealt(whole, "shard", shards, "block", blocks, False).union(
        dealt(whole.where("asks"), "block", blocks, "shard", shards, True)
    )

    def search(table: pa.Table) -> pa.Table | None:
        ids, asks = table.column("id").to_numpy(), table.column("asks").to_numpy()
        lists = table.column("vector").combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        matrix = np.zeros((len(ids), sizes.max()))
        matrix[np.arange(matrix.shape[1])[None, :] < sizes[:, None]] = lists.flatten().to_numpy()
        rows, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
        queries = queries[np.unique(ids[queries], return_index=True)[1]]
        if not len(rows) or not len(queries):
            return None
        if np.abs(matrix).max() ** 2 * matrix.shape[1] >= 2**53:
            # Doubles would round; Python's whole numbers do not.
            matrix = np.array([[int(x) for x in row] for row in matrix], dtype=object)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        postings, names = np.ascontiguousarray(matrix[rows].T), ids[rows]
        low, high = postings.min(axis=1), postings.max(axis=1)
        out = []
        for q in queries:
            own = slice(np.searchsorted(names, ids[q]), np.searchsorted(names, ids[q], side="right"))
            found, scores = best_in_shard(matrix[q], postings, low, high, k, own)
            # Rows are in order of their ids, so a stable sort leaves ties right.
            best = np.argsort(-scores, kind="stable")[:k]
            out.append((np.full(len(best), ids[q]), names[found[best]], scores[best].astype(np.int64)))
        return pa.table({name: pa.array(np.concatenate([x[c] for x in out])) for c, name in enumerate(("query_id", "id", "score"))})

    found = sorted_groups(met, "task", search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found = top_products(vectors, F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
