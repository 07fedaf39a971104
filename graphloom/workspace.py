"""Durable working folders for multi-step and iterative jobs.

Iterative graph jobs cut their lineage by writing each round to a table in a
shared folder, so that a lost executor, or a stopped job, costs at most one
round. The shared folder is the one the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh folder of its own.

File-system access goes through the Hadoop ``FileSystem`` of the session, so
the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_ROOT_KEY = "graphloom.workspace.root"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for durable intermediate tables.

    Order of preference: the ``spark.checkpoint.dir`` setting, then the folder
    given to ``SparkContext.setCheckpointDir``. A local session with neither
    gets a new temporary folder; any other session must be configured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir(d) checkpoints under d/<application uuid>; the
        # parent stays the same across applications, which resuming needs.
        return current.rstrip("/").rsplit("/", 1)[0]
    remembered = spark.conf.get(_ROOT_KEY, None)
    if remembered:
        return remembered
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative graph jobs need a shared "
            "folder that every executor can read and write"
        )
    root = tempfile.mkdtemp(prefix="graphloom-")
    sc.setCheckpointDir(root)
    spark.conf.set(_ROOT_KEY, root)
    return root


def job_dir(spark: SparkSession, job: str, key: str | None = None) -> str:
    """Folder for one job run. A ``key`` makes the folder stable, so a rerun
    with the same key finds, and resumes from, what an earlier run wrote."""
    return f"{checkpoint_root(spark)}/graphloom/{job}/{key or uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a text file that readers see whole or not at all; one that is already there stays."""
    draft = f"{path}.{uuid.uuid4().hex[:12]}.tmp"
    write_text(spark, draft, text)
    fs, p = _fs(spark, path)
    if fs.exists(p) or not fs.rename(_fs(spark, draft)[1], p):
        remove(spark, draft)
        if not fs.exists(p):
            raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def input_fingerprint(spark: SparkSession, *frames: DataFrame, params: dict | None = None) -> str:
    """A key that changes when the input files or the parameters change.

    It hashes each input file's path, length and modification time (file
    metadata only, no data) with the parameters. Frames without files, such
    as ones built in memory, get a random key, so nothing is resumed for them.
    """
    items = []
    for df in frames:
        files = sorted(df.inputFiles())
        if not files:
            return uuid.uuid4().hex
        for f in files:
            fs, p = _fs(spark, f)
            st = fs.getFileStatus(p)
            items.append([f, int(st.getLen()), int(st.getModificationTime())])
    return key_of(items, params)


def key_of(items: list, params: dict | None) -> str:
    """A short key of file versions and parameters."""
    blob = json.dumps({"inputs": items, "params": params or {}}, sort_keys=True, default=str)
    return hashlib.sha1(blob.encode("utf-8")).hexdigest()[:20]


def file_version(spark: SparkSession, path: str) -> list[int] | None:
    """Length and modification time of a file; None for a folder."""
    fs, p = _fs(spark, path)
    st = fs.getFileStatus(p)
    return None if st.isDirectory() else [int(st.getLen()), int(st.getModificationTime())]
