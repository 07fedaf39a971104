"""Column functions: report lines, kind normalisation and merge helpers."""

from graphloom.functions.columns import (
    cost_line,
    improves,
    max_value_line,
    merge_agg,
    normalized_kind,
    path_line,
    shown,
)

__all__ = [
    "cost_line",
    "improves",
    "max_value_line",
    "merge_agg",
    "normalized_kind",
    "path_line",
    "shown",
]
