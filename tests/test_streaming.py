"""Streaming ingestion: restarts lose and repeat nothing; upserts ignore arrival order."""

import os

import pytest
from pyspark.sql import functions as F

from graphloom.streaming import ingest
from graphloom.streaming.keyed import KeyedTable

LINK_BATCHES = [
    ["1\t2", "1\t3", "bad line", "2\t3\textra", "1\t2"],
    ["", "3\t1\r", " 4\t1", "1\t2"],
]
PAGE_BATCHES = [
    ["1\tAlpha", "2\tbeta", "1\t alpha", "no tab"],
    ["2\tBeta", "3\t", "1\tAlpha"],
]


def drop_file(spark, folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.parquet(f"{folder}/{name}")


def run_links(spark, root):
    q = ingest.ingest_link_lines(
        ingest.read_line_stream(spark, f"{root}/in/*"), f"{root}/links", f"{root}/bad", f"{root}/ck"
    )
    q.awaitTermination()


def test_link_ingest_survives_restart(spark, tmp_path):
    root = str(tmp_path)
    drop_file(spark, f"{root}/in", "a", LINK_BATCHES[0])
    run_links(spark, root)
    run_links(spark, root)  # a restart with nothing new adds nothing
    drop_file(spark, f"{root}/in", "b", LINK_BATCHES[1])
    run_links(spark, root)
    links = sorted(tuple(r) for r in ingest.read_links(spark, f"{root}/links").collect())
    assert links == sorted(
        [("1", "2"), ("1", "3"), ("2", "3\textra"), ("1", "2"), ("3", "1\r"), (" 4", "1"), ("1", "2")]
    )
    bad = sorted(r["line"] for r in ingest.read_quarantine(spark, f"{root}/bad").collect())
    assert bad == ["", "bad line"]


def run_pages(spark, root, folder):
    q = ingest.ingest_page_lines(
        ingest.read_line_stream(spark, f"{root}/{folder}/*"), f"{root}/pages", f"{root}/bad", f"{root}/ck"
    )
    q.awaitTermination()


def test_page_upsert_is_order_free(spark, tmp_path):
    expected = {("1", " alpha", 3), ("2", "Beta", 2), ("3", "", 1)}
    for order in ([0, 1], [1, 0]):
        root = str(tmp_path / f"order{order[0]}")
        for i in order:
            drop_file(spark, f"{root}/in", f"f{i}", PAGE_BATCHES[i])
            run_pages(spark, root, "in")
        table = ingest.read_page_table(spark, f"{root}/pages")
        assert {tuple(r) for r in table.collect()} == expected
        snap = ingest.compact_page_table(spark, f"{root}/pages", f"{root}/snapshot")
        assert {tuple(r) for r in snap.collect()} == expected


def test_keyed_table_stores_one_row_per_key(spark, tmp_path):
    """Replayed batches change nothing, cut-off merges are not seen, and old buckets go."""
    def fold(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    def rows(*pairs):
        return spark.createDataFrame(pairs, "k string, n long")

    def stored():
        return sorted((tuple(r) for r in table.read().collect()), key=str)

    root = str(tmp_path / "table")
    table = KeyedTable(spark, root, "k string, n long", "k", fold, buckets=3)
    assert stored() == []
    table.merge(rows(("a", 1), ("b", 1), ("a", 2)), 0)
    table.merge(rows(("a", 9)), 0)
    assert stored() == [("a", 3), ("b", 1)]
    rows(("a", 100)).write.parquet(f"{root}/data/batch=1-cut/bucket=0")  # no version names it
    restarted = KeyedTable(spark, root, "k string, n long", "k", fold, buckets=7)
    for batch in range(1, 5):
        restarted.merge(rows(("a", 1), (None, 1)), batch)
    restarted.merge(spark.createDataFrame([], "k string, n long"), 5)
    assert stored() == [("a", 7), ("b", 1), (None, 4)]
    assert len(list((tmp_path / "table" / "versions").glob("*.json"))) == 3
    left = [p for p in (tmp_path / "table" / "data").glob("batch=*/bucket=*") if "=1-cut" not in str(p)]
    assert len(left) <= 3 * 3
    with pytest.raises(ValueError, match="comes after"):
        restarted.merge(rows(("a", 1)), -1)


def test_running_out_degree(spark, tmp_path):
    root = str(tmp_path)
    for i, batch in enumerate(LINK_BATCHES):
        drop_file(spark, f"{root}/in", f"f{i}", batch)
        q = ingest.stream_out_degrees(ingest.read_line_stream(spark, f"{root}/in/*"), f"{root}/counts", f"{root}/ck")
        q.awaitTermination()
    got = {tuple(r) for r in ingest.read_out_degrees(spark, f"{root}/counts").collect()}
    assert got == {("1", 4), ("2", 1), ("3", 1), (" 4", 1)}


def test_only_the_named_table_is_read_and_a_new_one_counts(spark, tmp_path):
    import shutil

    def put(name, lines):
        folder = tmp_path / f"made-{name}"
        spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.parquet(str(folder))
        shutil.copy(next(folder.glob("part-*.parquet")), tmp_path / name)

    put("link_lines.parquet", ["1\t2"])
    put("link_lines.parquet.old", ["8\t9"])
    assert [r["dst"] for r in ingest.link_lines_stream_ingest(spark, str(tmp_path)).collect()] == ["2"]
    shutil.rmtree(tmp_path / "made-link_lines.parquet")
    put("link_lines.parquet", ["1\t3", "1\t4", "bad"])
    assert {r["dst"] for r in ingest.link_lines_stream_ingest(spark, str(tmp_path)).collect()} == {"3", "4"}
