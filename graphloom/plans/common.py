"""Helpers shared by the jobs: stable run folders and report outputs."""

from __future__ import annotations

import hashlib
import time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from graphloom import workspace

_LIBRARY_DIGEST: str | None = None


def library_digest() -> str:
    """Hash of this library's source, so runs of a changed library never
    resume from rounds an older one wrote."""
    global _LIBRARY_DIGEST
    if _LIBRARY_DIGEST is None:
        h = hashlib.sha1()
        root = Path(__file__).resolve().parent.parent
        for f in sorted(root.rglob("*.py")):
            h.update(f.relative_to(root).as_posix().encode())
            h.update(f.read_bytes())
        _LIBRARY_DIGEST = h.hexdigest()[:12]
    return _LIBRARY_DIGEST


def run_dir(spark: SparkSession, job: str, *inputs: DataFrame, **params) -> str:
    """The folder of a job's rounds, keyed by its inputs and parameters.

    Rerunning a job over unchanged input files with the same parameters
    finds the same folder and resumes from the last completed round.
    """
    params = dict(params, library=library_digest())
    return workspace.job_dir(spark, job, workspace.input_fingerprint(spark, *inputs, params=params))


class Output:
    """The results of one job over one state of its inputs.

    Each result is written to ``<folder>/<name>/<time>-<key>``, where ``key``
    stands for the input files and the parameters. The newest complete folder is
    the current result. It is read back if its key is still right; else the
    result is written anew. Nothing that is already there is touched, so a
    write that was cut short never stands in the way of the next one.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str):
        self.spark, self.folder, self.key = spark, folder, key

    def _current(self, name: str) -> str | None:
        base = f"{self.folder}/{name}"
        for child in sorted(workspace.list_children(self.spark, base), reverse=True):
            if workspace.exists(self.spark, f"{base}/{child}/_SUCCESS"):
                return f"{base}/{child}" if child.endswith(f"-{self.key}") else None
        return None

    def _new(self, name: str) -> str:
        return f"{self.folder}/{name}/{time.time_ns():020d}-{self.key}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return it read back from storage."""
        path = self._current(name)
        if path is None:
            path = self._new(name)
            df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def lines(self, df: DataFrame, name: str, col: str = "line") -> str:
        """Write one line per row as UTF-8 text and return the folder; rows without one are skipped."""
        path = self._current(name)
        if path is None:
            path = self._new(name)
            df.select(col).where(df[col].isNotNull()).write.mode("errorifexists").text(path)
        return path


def output_dir(spark: SparkSession, job: str, out_dir: str | None, *inputs: DataFrame, **params) -> Output:
    """Where a job writes its results: under ``out_dir`` if given, else under
    the shared checkpoint folder."""
    run = run_dir(spark, job, *inputs, **params)
    return Output(spark, (out_dir or f"{run}/output").rstrip("/"), run.rsplit("/", 1)[1])


_SQL_DIR = Path(__file__).resolve().parent / "sql"


def sql_text(name: str) -> str:
    """Reference SQL (DuckDB dialect, over the base tables as views) stored
    beside the jobs as ``sql/<name>.sql``; tests compare the jobs with it."""
    return (_SQL_DIR / f"{name}.sql").read_text()
