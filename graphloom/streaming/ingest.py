"""Structured Streaming ingestion of arriving page and link lines.

Lines arrive as files in a source folder (Parquet files of one ``line``
column, or UTF-8 text). Each query keeps its progress in a checkpoint
folder, so after a stop it restarts from the first micro-batch it had not
committed.

Sinks use ``foreachBatch`` and write each micro-batch to a folder of its own,
``batch_id=<n>/attempt=<a>``, but for the page table. A batch replayed after a failure holds the same
rows, so readers take one complete attempt per batch: no row is lost or
counted twice, and nothing already written is overwritten or removed.

* :func:`ingest_link_lines` appends parsed links to an edge table and lines
  without a tab to a quarantine table.
* :func:`ingest_page_lines` quarantines bad lines and upserts pages into a
  :class:`~graphloom.streaming.keyed.KeyedTable`, which stores one row per id.
  Each batch contributes ``(id, smallest title, line count)``; merging keeps the
  smallest title and adds the counts, so the table is the same whatever the
  arrival order or batching. :func:`compact_page_table` copies it to a folder.
* :func:`stream_out_degrees` keeps a running link count per source page in
  the stream's state store and writes the changed counts of each batch;
  the count table keeps each page's latest count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphloom.plans.common import library_digest
from graphloom.sources import lines, tables
from graphloom.streaming.keyed import KeyedTable
from graphloom import workspace

LINK_SCHEMA = "src string, dst string"
PAGE_SCHEMA = "id string, title string, n_lines long"
BAD_SCHEMA = "line string"
COUNT_SCHEMA = "src string, n_links long"


def read_line_stream(spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``line`` rows from files arriving under ``source``
    (a folder or a glob)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.schema(tables.LINES).parquet(source)
    if fmt == "text":
        return reader.option("lineSep", "\n").text(source).select(F.col("value").alias("line"))
    raise ValueError("fmt is 'parquet' or 'text'")


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("errorifexists").parquet(f"{root}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}")


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of one complete attempt per batch, with a ``batch_id`` column.

    The attempt folders are picked from the folder listing (one entry per
    batch), so the data itself is read once.
    """
    paths = []
    for batch in sorted(workspace.list_children(spark, root)):
        if not batch.startswith("batch_id="):
            continue
        for attempt in sorted(workspace.list_children(spark, f"{root}/{batch}")):
            path = f"{root}/{batch}/{attempt}"
            if attempt.startswith("attempt=") and workspace.exists(spark, f"{path}/_SUCCESS"):
                paths.append(path)
                break
    full = f"{schema}, batch_id long, attempt string"
    if not paths:
        return spark.createDataFrame([], full).drop("attempt")
    return spark.read.schema(full).option("basePath", root).parquet(*paths).drop("attempt")


def ingest_link_lines(
    lines_stream: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start a query appending parsed links to ``table_dir`` and bad lines to
    ``quarantine_dir``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch(lines.bad_lines(batch), quarantine_dir, batch_id)
            _write_batch(lines.parse_link_lines(batch), table_dir, batch_id)
        finally:
            batch.unpersist()

    writer = lines_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _page_table(spark: SparkSession, table_dir: str, buckets: int = 64) -> KeyedTable:
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(F.min("title").alias("title"), F.sum("n_lines").alias("n_lines"))

    return KeyedTable(spark, table_dir, PAGE_SCHEMA, "id", fold, buckets)


def ingest_page_lines(
    lines_stream: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str, available_now: bool = True, buckets: int = 64
) -> StreamingQuery:
    """Start a query upserting pages into ``table_dir`` and quarantining bad lines.

    A new table is spread over ``buckets``; a batch rewrites those that hold its ids.
    """
    table = _page_table(lines_stream.sparkSession, table_dir, buckets)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch(lines.bad_lines(batch), quarantine_dir, batch_id)
            table.merge(lines.parse_page_lines(batch).withColumn("n_lines", F.lit(1).cast("long")), batch_id)
        finally:
            batch.unpersist()

    writer = lines_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_out_degrees(
    lines_stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start a query keeping ``(src, n_links)`` up to date in ``table_dir``."""
    counts = lines.parse_link_lines(lines_stream).groupBy("src").agg(F.count(F.lit(1)).alias("n_links"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, table_dir, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_links(spark: SparkSession, table_dir: str) -> DataFrame:
    return _read_batches(spark, table_dir, LINK_SCHEMA).select("src", "dst")


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return _read_batches(spark, quarantine_dir, BAD_SCHEMA).select("line")


def read_page_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The page table keyed by id: ``(id, title, n_lines)``."""
    return _page_table(spark, table_dir).read()


def compact_page_table(spark: SparkSession, table_dir: str, snapshot_dir: str) -> DataFrame:
    """Copy the page table to a new snapshot folder and return it."""
    read_page_table(spark, table_dir).write.mode("errorifexists").parquet(snapshot_dir)
    return spark.read.parquet(snapshot_dir)


def read_out_degrees(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest count per source page: ``(src, n_links)``."""
    return (
        _read_batches(spark, table_dir, COUNT_SCHEMA)
        .groupBy("src")
        .agg(F.max_by("n_links", "batch_id").alias("n_links"))
    )


def _files(spark: SparkSession, source: str) -> str:
    """``source`` as a stream can read it: a folder, or a pattern that only one file fits."""
    return source if workspace.file_version(spark, source) is None else f"{source[:-1]}[{source[-1]}]"


def _stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """Progress folder of a job. A source that is one file may be replaced, and
    then counts as new; a folder keeps its progress while files arrive."""
    params = {"job": job, "source": source, "library": library_digest(), "file": workspace.file_version(spark, source)}
    key = workspace.key_of([], params)
    return workspace.job_dir(spark, job, key)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def link_lines_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``link_lines`` as a stream; return the links table once every
    line has been read."""
    source = tables.table_path(data_dir, "link_lines")
    base = _stream_dir(spark, "link_lines_stream_ingest", source)
    _run(ingest_link_lines(read_line_stream(spark, _files(spark, source)), f"{base}/links", f"{base}/quarantine", f"{base}/checkpoint"))
    return read_links(spark, f"{base}/links")


def page_lines_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``page_lines`` as a stream with upserts; return the page table."""
    source = tables.table_path(data_dir, "page_lines")
    base = _stream_dir(spark, "page_lines_stream_ingest", source)
    _run(ingest_page_lines(read_line_stream(spark, _files(spark, source)), f"{base}/pages", f"{base}/quarantine", f"{base}/checkpoint"))
    return read_page_table(spark, f"{base}/pages")


def link_out_degree_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running links-per-source count over ``link_lines`` read as a stream."""
    source = tables.table_path(data_dir, "link_lines")
    base = _stream_dir(spark, "link_out_degree_stream", source)
    _run(stream_out_degrees(read_line_stream(spark, _files(spark, source)), f"{base}/counts", f"{base}/checkpoint"))
    return read_out_degrees(spark, f"{base}/counts")
