"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: str, part: str, order: list[str | Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its ``group``.

    Rows come in order of ``part`` (a number that rises with ``order``) and then
    of ``order``. A group that holds much of the table is summed in parts, one
    task each, and only the sums of the parts meet. ``group`` and ``part`` must
    not be null. ``df`` is read twice, so it should be a written table.
    """
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(F.col(group).alias("_group"), F.col(part).alias("_part")).agg(F.sum(value).alias("_sum"))
    sums = sums.select("_group", "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    met = rows.join(sums, (rows[group] == sums["_group"]) & (rows[part] == sums["_part"]))
    return met.withColumn(name, F.col(name) + F.col("_before")).drop("_group", "_part", "_before")
