"""A directed property multigraph held as two DataFrames.

``vertices`` has an ``id`` column and any properties; ``edges`` has ``src``
and ``dst`` columns and any properties. Ids may be integral or text; text ids
compare exactly (case and spaces matter). Parallel edges and self-loops are
ordinary edges.

Everything here is a lazy DataFrame transformation; nothing runs until a
result is written or collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_by_smallest(df: DataFrame, key: str, props: list[str], count_col: str | None = None) -> DataFrame:
    """One row per non-null ``key``, keeping the row whose ``props`` are smallest.

    Rows compare field by field in the order of ``props``; a null field sorts
    before any value, and text compares by code point. ``count_col``, if
    given, counts the key's rows, repeats included. The aggregate is
    partial, so a key that holds a large share of the rows is first reduced
    within each input partition before it is shuffled.
    """
    aggs = [F.min(F.struct(*[F.col(p) for p in props])).alias("_best")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_best.{p}").alias(p) for p in props]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct non-null ids that occur as ``src`` or ``dst``."""
    ids = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    return ids.where(F.col("id").isNotNull()).distinct()


def edge_only_ids(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Ids seen in edges but with no vertex row."""
    return endpoint_ids(edges).join(vertices.select("id"), "id", "left_anti")


@dataclass(frozen=True)
class Graph:
    """Immutable pair of a vertex table and an edge table."""

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self):
        if "id" not in self.vertices.columns:
            raise ValueError("vertices need an 'id' column")
        missing = {"src", "dst"} - set(self.edges.columns)
        if missing:
            raise ValueError(f"edges need columns {sorted(missing)}")
        vt = self.vertices.schema["id"].dataType
        for c in ("src", "dst"):
            et = self.edges.schema[c].dataType
            if et != vt:
                raise TypeError(f"edges.{c} is {et.simpleString()} but vertices.id is {vt.simpleString()}")

    @property
    def properties(self) -> list[str]:
        return [c for c in self.vertices.columns if c != "id"]

    def dedup_vertices(self, count_col: str | None = None) -> Graph:
        """Collapse repeated vertex ids to the row with the smallest properties."""
        return Graph(dedup_by_smallest(self.vertices, "id", self.properties, count_col), self.edges)

    def with_default_vertices(self, **defaults) -> Graph:
        """Add a vertex for every id seen only in edges.

        Properties named in ``defaults`` take that value; the others are null.
        Existing vertex rows are kept as they are.
        """
        extra = edge_only_ids(self.vertices, self.edges)
        cols = [F.col("id")]
        for field in self.vertices.schema.fields:
            if field.name == "id":
                continue
            value = defaults.get(field.name)
            cols.append(F.lit(value).cast(field.dataType).alias(field.name))
        return Graph(self.vertices.unionByName(extra.select(*cols)), self.edges)

    def drop_dangling_edges(self) -> Graph:
        """Keep only edges whose both endpoints are vertices."""
        return Graph(self.vertices, valid_edges(self.vertices, self.edges))

    def triplets(self) -> DataFrame:
        """Each edge with both endpoint rows, as structs ``src``, ``edge``, ``dst``."""
        v = self.vertices
        e = self.edges.select(
            F.col("src").alias("_s"), F.col("dst").alias("_d"), F.struct(*self.edges.columns).alias("edge")
        )
        vs = v.select(F.col("id").alias("_sid"), F.struct(*v.columns).alias("src"))
        vd = v.select(F.col("id").alias("_did"), F.struct(*v.columns).alias("dst"))
        return (
            e.join(vd, join_key("_d") == join_key("_did"))
            .join(vs, join_key("_s") == join_key("_sid"))
            .select("src", "edge", "dst")
        )

    def out_degrees(self) -> DataFrame:
        """``(id, out_degree)`` for every id that starts an edge; repeats count."""
        return self.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))

    def in_degrees(self) -> DataFrame:
        """``(id, in_degree)`` for every id that ends an edge; repeats count."""
        return self.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))

    def degrees(self) -> DataFrame:
        """``(id, out_degree, in_degree)`` for every vertex, 0 when none.

        Both counts come from one aggregation over the edges unpivoted into
        ``(id, is_out)`` rows, so the edges are read and shuffled once.
        """
        ends = self.edges.select(
            F.explode(
                F.array(
                    F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                    F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
                )
            ).alias("e")
        ).select("e.*")
        counts = ends.groupBy("id").agg(F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree"))
        return (
            self.vertices.select("id")
            .join(counts, "id", "left")
            .select("id", F.coalesce("out_degree", F.lit(0)).alias("out_degree"), F.coalesce("in_degree", F.lit(0)).alias("in_degree"))
        )

    def show(self, n: int = 20) -> None:
        """Print both schemas and the first ``n`` rows of each table."""
        print(f"vertices: {self.vertices.schema.simpleString()}")
        print(f"edges: {self.edges.schema.simpleString()}")
        self.vertices.show(n, truncate=False)
        self.edges.show(n, truncate=False)


def join_key(column: str) -> Column:
    """``column`` as a key for joins of edges with unique vertex rows.

    Unique rows come out of an aggregate, already partitioned by their id. A join
    on the id itself would reuse that partitioning, and so would an aggregate
    after it, and adaptive execution then cannot split the edges of a hub. Wrapped
    in a struct, the key gets a shuffle of its own, which it can split. Of two such
    joins in a row it splits the first, so that one is on ``dst``, where hubs are.
    """
    return F.struct(F.col(column).alias("id"))


def valid_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges whose ``src`` and ``dst`` are both vertex ids (null ids never match)."""
    ids = vertices.select("id").where(F.col("id").isNotNull()).distinct()
    starts, ends = ids.withColumnRenamed("id", "_src"), ids.withColumnRenamed("id", "_dst")
    return edges.join(ends, join_key("dst") == join_key("_dst"), "left_semi").join(
        starts, join_key("src") == join_key("_src"), "left_semi"
    )
