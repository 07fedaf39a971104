"""Edge layout shared by the iterative operators.

Every round of message passing joins the edges with the vertices that send.
Two things make that join expensive at scale, and the layout deals with both
once, before the first round:

* **Repeated shuffles of the edges.** The edges are written to the run's
  folder, read back, hash-partitioned by ``(src, salt)`` and cached. Each
  round then shuffles only the vertex side, which is far smaller; the edge
  side keeps its partitioning. If an executor is lost, its cached blocks are
  rebuilt from the written table, not from the whole job.
* **Hot sources.** A vertex with a huge out-degree would put all its edges in
  one task. Its edges are spread over ``n_salt`` buckets by a hash of the
  destination, where ``n_salt`` is its out-degree divided by the target edges
  per partition. Its state row is repeated once per bucket when it sends.
  Only sources with more edges than one partition's share are salted, so
  there are at most as many of them as partitions, and the salt table has a
  proven bound of twice the partition count: it is safe to broadcast.

Parallel edges can be collapsed first (``compact``), which turns a group of
exact copies, however large, into one row that carries a count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from graphloom.rounds import RoundStore, observed


@dataclass
class EdgeLayout:
    """Cached, salted edges ``(src, salt, dst, ...)`` and the salt table."""

    edges: DataFrame
    salts: DataFrame  # (id, salt) for salted sources only; at most 2 * partitions rows
    partitions: int
    edge_rows: int
    salted_sources: int = 0

    def senders(self, state: DataFrame) -> DataFrame:
        """Repeat each hot sender's row once per salt bucket (others get salt 0)."""
        # A literal 0 would be folded out of the join keys, and the edges, which
        # are partitioned by both, would be shuffled again in every round.
        zero = F.pmod(F.hash("id"), F.lit(1))
        if not self.salted_sources:
            return state.withColumn("salt", zero)
        return state.join(F.broadcast(self.salts), "id", "left").withColumn("salt", F.coalesce(F.col("salt"), zero))

    def send(self, senders: DataFrame) -> DataFrame:
        """Join sender rows (``id``, ``salt``, ...) to their out-edges.

        The senders are the hash side: at most one row per vertex and salt
        bucket, spread evenly by ``(id, salt)``. The cached edges stream
        through without being shuffled or sorted again.
        """
        e = self.edges
        senders = senders.hint("shuffle_hash")
        return senders.join(e, (senders["id"] == e["src"]) & (senders["salt"] == e["salt"])).drop(e["salt"])

    def release(self) -> None:
        self.edges.unpersist()


def partitions_for(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_layout(
    spark: SparkSession,
    edges: DataFrame,
    store: RoundStore,
    aggregates: dict[str, Column] | None = None,
    checks: dict[str, Column] | None = None,
) -> tuple[EdgeLayout, dict]:
    """Write, salt, partition and cache the edges of one run.

    ``edges`` needs ``src`` and ``dst``. With ``aggregates``, parallel edges
    collapse to one row per ``(src, dst)`` holding those aggregates;
    otherwise every edge row is kept with all its columns. ``checks`` are
    figures observed over the input rows while they are written (for
    example, a count of null weights); they are returned with the row count.
    """
    metrics = dict(checks or {})
    metrics["input_rows"] = F.count(F.lit(1))
    # Observe the input rows while they are written, then collapse or keep them.
    obs = Observation("edge_input")
    src_rows = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).observe(
        obs, *[c.alias(n) for n, c in metrics.items()]
    )
    if aggregates is not None:
        compact = src_rows.groupBy("src", "dst").agg(*[c.alias(n) for n, c in aggregates.items()])
    else:
        compact = src_rows
    n_parts = partitions_for(spark)
    layout_path = f"{store.scratch('layout')}/edges"
    compact_obs = Observation("edge_layout")
    compact.observe(compact_obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(layout_path)
    written = spark.read.parquet(layout_path)
    figures = observed(obs, written)
    rows = int(observed(compact_obs, written).get("rows") or 0)

    # Sources with more edges than one partition's share are salted.
    chunk = max(1, -(-rows // n_parts))
    hot_path = f"{store.scratch('layout')}/hot"
    hot_obs = Observation("hot_sources")
    (
        written.groupBy("src")
        .agg(F.count(F.lit(1)).alias("deg"))
        .where(F.col("deg") > chunk)
        .select(F.col("src").alias("id"), F.ceil(F.col("deg") / F.lit(chunk)).cast("int").alias("n_salt"))
        .observe(hot_obs, F.count(F.lit(1)).alias("hot"))
        .write.mode("errorifexists")
        .parquet(hot_path)
    )
    hot = spark.read.parquet(hot_path)
    salts = hot.select("id", F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1)).alias("salt"))

    salted = (
        written.join(F.broadcast(hot.withColumnRenamed("id", "src")), "src", "left")
        .withColumn(
            "salt",
            F.when(F.col("n_salt").isNull(), F.lit(0)).otherwise(
                # The row position spreads even a hot group of exact copies;
                # it is fixed by the written table, so a recomputed block
                # gets the same buckets.
                F.pmod(F.xxhash64("dst", F.monotonically_increasing_id()), F.col("n_salt")).cast("int")
            ),
        )
        .drop("n_salt")
        .repartition(n_parts, "src", "salt")
        .persist()
    )
    # The first job that reads the layout fills the cache; no extra pass.
    figures["edge_rows"] = rows
    hot_count = int(observed(hot_obs, hot).get("hot") or 0)
    figures["salted_sources"] = hot_count
    return EdgeLayout(salted, salts, n_parts, rows, hot_count), figures
