"""Column expressions shared by the graph jobs.

All are built from ``pyspark.sql.functions``, so they run in the JVM under
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shown(c: Column) -> Column:
    """Text of a value as a report prints it: a null prints as ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def max_value_line(max_value: Column) -> Column:
    """``<max> is the maximum value in the graph``; null when there is no maximum."""
    return F.concat(max_value.cast("string"), F.lit(" is the maximum value in the graph"))


def cost_line(source_label: Column, target_label: Column, dist: Column) -> Column:
    """``Minimum cost to get from <s> to <t> is <dist>``, or ``No path from <s> to <t>``."""
    s, t = shown(source_label), shown(target_label)
    return F.when(dist.isNull(), F.concat(F.lit("No path from "), s, F.lit(" to "), t)).otherwise(
        F.concat(F.lit("Minimum cost to get from "), s, F.lit(" to "), t, F.lit(" is "), dist.cast("string"))
    )


def path_line(source_label: Column, target_label: Column, path_labels: Column, dist: Column) -> Column:
    """``Minimum cost to get from <s> to <t> is [A, C, E] with cost <dist>``, or
    ``No path from <s> to <t>``; null labels inside the path print as ``null``."""
    s, t = shown(source_label), shown(target_label)
    return F.when(dist.isNull(), F.concat(F.lit("No path from "), s, F.lit(" to "), t)).otherwise(
        F.concat(
            F.lit("Minimum cost to get from "),
            s,
            F.lit(" to "),
            t,
            F.lit(" is ["),
            F.array_join(path_labels, ", ", "null"),
            F.lit("] with cost "),
            dist.cast("string"),
        )
    )


def normalized_kind(kind: Column) -> Column:
    """Relationship kind without surrounding spaces and tabs, lower-cased; null stays null."""
    return F.lower(F.btrim(kind, F.lit(" \t")))


def improves(candidate: Column, current: Column, mode: str) -> Column:
    """True where a non-null candidate beats the current value (null = none yet).

    ``mode`` is ``"min"`` or ``"max"``. Structs compare field by field, which
    gives lexicographic order for composite values.
    """
    better = candidate < current if mode == "min" else candidate > current
    return candidate.isNotNull() & (current.isNull() | better)


def merge_agg(c: Column, mode: str) -> Column:
    """The aggregate that merges messages: ``min`` or ``max``."""
    return F.min(c) if mode == "min" else F.max(c)
