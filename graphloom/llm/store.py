"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from graphloom import workspace


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and return it read back.

    This cuts the lineage: executors lost later cost a read of these files and
    not a second run of what made them. It also fixes the rows, so two readers
    of a table that depends on task order see the same one.
    """
    spark = df.sparkSession
    path = workspace.job_dir(spark, f"text-{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
