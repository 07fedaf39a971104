"""A stored table with one row per key, which micro-batches merge into.

Rows are spread over buckets by a hash of the key. A batch rewrites only the buckets
that hold its keys, each into a new folder, and then publishes a version: a small
file that names the current folder of every bucket. Readers follow the newest version, so
a read costs as much as the table, however many batches made it, and a merge that
was cut short is never seen. A batch that is replayed finds its version and does nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import workspace


class KeyedTable:
    """The table under ``root``, with ``schema`` and one row per ``key``.

    ``fold`` reduces rows that share a key to one; merging must not depend on
    their order. ``buckets`` counts for a new table only: choose it so that one bucket's rows
    fit a task. One writer at a time may merge.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, fold: Callable[[DataFrame], DataFrame], buckets: int = 64):
        self.spark, self.root, self.schema, self.key, self.fold = spark, root.rstrip("/"), schema, key, fold
        self.buckets = buckets
        self._made: set[str] = set()

    def _versions(self) -> list[int]:
        names = workspace.list_children(self.spark, f"{self.root}/versions")
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def _version(self, batch_id: int) -> dict:
        return json.loads(workspace.read_text(self.spark, f"{self.root}/versions/{batch_id}.json"))

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/data/{f}" for f in folders])

    def read(self) -> DataFrame:
        """The rows of the newest version."""
        versions = self._versions()
        return self._rows(sorted(self._version(versions[-1])["folders"].values()) if versions else [])

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Fold ``rows`` into the table, once for each ``batch_id``; these must rise."""
        versions = self._versions()
        if batch_id in versions:
            return
        if versions and versions[-1] > batch_id:
            raise ValueError(f"batch {batch_id} comes after batch {versions[-1]}")
        last = self._version(versions[-1]) if versions else {"buckets": self.buckets, "folders": {}}
        folders = last["folders"]
        bucket = F.pmod(F.xxhash64(self.key), F.lit(last["buckets"])).cast("int")
        rows = self.fold(rows).persist()
        try:
            touched = [str(r["b"]) for r in rows.select(bucket.alias("b")).distinct().collect()]
            stored = self._rows([folders[b] for b in touched if b in folders])
            merged = self.fold(stored.unionByName(rows)).withColumn("bucket", bucket)
            attempt = f"batch={batch_id}-{uuid.uuid4().hex[:12]}"
            if touched:
                merged.repartition(len(touched), "bucket").write.partitionBy("bucket").parquet(f"{self.root}/data/{attempt}")
        finally:
            rows.unpersist()
        new = folders | {b: f"{attempt}/bucket={b}" for b in touched}
        name = f"versions/{batch_id}.json"
        workspace.publish_text(self.spark, f"{self.root}/{name}", json.dumps({"buckets": last["buckets"], "folders": new}))
        needed = {f"data/{f}" for f in [*folders.values(), *new.values()]} | {f"versions/{v}.json" for v in versions[-1:]}
        self._drop_replaced(needed, {f"data/{new[b]}" for b in touched} | {name})

    def _drop_replaced(self, needed: set[str], made: set[str]) -> None:
        """Remove what this writer made, but for the new version, the one before and their buckets."""
        for path in self._made - needed:
            workspace.remove(self.spark, f"{self.root}/{path}")
        self._made = (self._made & needed) | made
