"""Per-round tables of an iterative job, written durably so a job can resume.

Each round's state is written as Parquet to
``<run_dir>/<name>/round=<k>/attempt=<a>``, where ``a`` is unique to the
writing run. Once the write has committed, a small ``_round.json`` beside the
data records the round's observed figures (such as how many vertices
changed). A round counts as completed only when that file exists, so a round
cut short by a stop is simply computed again, into a new attempt folder:
nothing an earlier run wrote is overwritten or removed. The figures are
gathered with ``DataFrame.observe`` during the write itself, so a round costs
one Spark job.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from graphloom import workspace

_MARK = "_round.json"


def observed(obs: Observation, written: DataFrame) -> dict:
    """Figures gathered by an ``Observation`` while ``written`` was written.

    When the observed rows are empty, Spark may prune the observation from
    the plan; the figures are then missing, which callers read as zero rows.
    Missing figures of a table that has rows are an error.
    """
    try:
        figures = dict(obs.get)
    except Exception:
        if written.isEmpty():
            return {}
        raise
    if not figures and not written.isEmpty():
        raise RuntimeError("the figures of a written table are missing")
    return figures


class RoundStore:
    """Durable store for the rounds of one run of an iterative job."""

    def __init__(self, spark: SparkSession, run_dir: str, keep: int | None = 2):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        # How many most recent rounds to keep; None keeps all (for traces).
        self.keep = keep
        self.attempt = uuid.uuid4().hex[:12]
        self._written: dict[str, list[int]] = {}
        self._done: dict[tuple[str, int], str] = {}

    def scratch(self, name: str) -> str:
        """A folder for this run's own working tables (never shared with
        another run, so it is never overwritten)."""
        return f"{self.run_dir}/{name}/attempt={self.attempt}"

    def _round_dir(self, k: int, name: str) -> str:
        return f"{self.run_dir}/{name}/round={k:06d}"

    def _find(self, k: int, name: str) -> str | None:
        if (name, k) in self._done:
            return self._done[(name, k)]
        base = self._round_dir(k, name)
        for child in sorted(workspace.list_children(self.spark, base)):
            path = f"{base}/{child}"
            if child.startswith("attempt=") and workspace.exists(self.spark, f"{path}/{_MARK}"):
                self._done[(name, k)] = path
                return path
        return None

    def path(self, k: int, name: str = "state") -> str:
        """The folder of completed round ``k``."""
        found = self._find(k, name)
        if found is None:
            raise FileNotFoundError(f"round {k} of {name} is not complete in {self.run_dir}")
        return found

    def completed(self, name: str = "state") -> list[int]:
        done = []
        for child in workspace.list_children(self.spark, f"{self.run_dir}/{name}"):
            if child.startswith("round="):
                k = int(child.split("=", 1)[1])
                if self._find(k, name) is not None:
                    done.append(k)
        return sorted(done)

    def latest(self, name: str = "state") -> tuple[int, dict] | None:
        """The last completed round and its figures, or None."""
        done = self.completed(name)
        if not done:
            return None
        k = done[-1]
        return k, self.figures(k, name)

    def figures(self, k: int, name: str = "state") -> dict:
        return json.loads(workspace.read_text(self.spark, f"{self.path(k, name)}/{_MARK}"))

    def write(
        self,
        df: DataFrame,
        k: int,
        metrics: dict[str, Column] | None = None,
        name: str = "state",
        extra: dict | None = None,
    ) -> tuple[DataFrame, dict]:
        """Write round ``k``; return it read back from storage, and its figures."""
        path = f"{self._round_dir(k, name)}/attempt={self.attempt}"
        figures: dict = dict(extra or {})
        if metrics:
            obs = Observation(f"{name}_{k}")
            df = df.observe(obs, *[c.alias(n) for n, c in metrics.items()])
            df.write.mode("errorifexists").parquet(path)
            figures.update(observed(obs, self.spark.read.schema(df.schema).parquet(path)))
        else:
            df.write.mode("errorifexists").parquet(path)
        workspace.write_text(self.spark, f"{path}/{_MARK}", json.dumps(figures, default=str))
        self._done[(name, k)] = path
        self._written.setdefault(name, []).append(k)
        self._prune(name)
        return self.read(k, name), figures

    def read(self, k: int, name: str = "state") -> DataFrame:
        return self.spark.read.parquet(self.path(k, name))

    def read_all(self, name: str = "state", last: int | None = None) -> DataFrame:
        """Every completed round in one scan, with a ``round`` column."""
        rounds = [k for k in self.completed(name) if last is None or k <= last]
        paths = [self.path(k, name) for k in rounds]
        reader = self.spark.read.option("mergeSchema", "true").option("basePath", f"{self.run_dir}/{name}")
        return reader.parquet(*paths).drop("attempt")

    def _prune(self, name: str) -> None:
        if self.keep is None:
            return
        # Only rounds this run wrote are removed; rounds found from an
        # earlier run are left where they are.
        written = self._written.get(name, [])
        while len(written) > self.keep:
            old = written.pop(0)
            if old == 0:
                continue  # the starting state and its figures stay
            path = self._done.pop((name, old), None)
            if path is not None and path.endswith(f"attempt={self.attempt}"):
                workspace.remove(self.spark, path)
