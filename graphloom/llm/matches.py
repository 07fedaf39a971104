"""Places of regular-expression matches, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACES = "array<struct<value:string,start:int,end:int,left:string,right:string>>"


def match_places(text: Column, pattern: str, context: int = 0) -> Column:
    """Every match of ``pattern`` as ``array<struct<value, start, end, left, right>>``.

    Matches are the leftmost ones that do not overlap. ``start`` and ``end`` count
    code points from 0, the end exclusive. ``left`` and ``right`` are up to
    ``context`` characters around the match, as far as the neighbouring
    matches. ``pattern`` must not match the empty string. A null text has none.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What lies between the matches, with the text's beginning and end.
    gaps = F.split(text, pattern, -1)
    sizes = F.flatten(F.zip_with(gaps, values, lambda gap, value: F.array(F.length(gap), F.coalesce(F.length(value), F.lit(0)))))
    ends = F.aggregate(sizes, F.array(F.lit(0)), lambda done, size: F.concat(done, F.array(F.element_at(done, -1) + size)))

    def placed(parts: Column) -> Column:
        return F.transform(
            parts["values"],
            lambda value, k: F.struct(
                value.alias("value"),
                parts["ends"][2 * k + 1].alias("start"),
                parts["ends"][2 * k + 2].alias("end"),
                F.right(parts["gaps"][k], F.lit(context)).alias("left"),
                F.left(parts["gaps"][k + 1], F.lit(context)).alias("right"),
            ),
        )

    # A one-row transform names the parts, so each is worked out once.
    parts = F.transform(F.array(F.struct(values.alias("values"), gaps.alias("gaps"), ends.alias("ends"))), placed)
    return F.when(text.rlike(pattern), parts[0]).otherwise(F.array().cast(PLACES))
