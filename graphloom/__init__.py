"""graphloom: graph analytics on Spark DataFrames.

A directed property graph is a pair of DataFrames, vertices ``(id, ...)`` and
edges ``(src, dst, ...)``. On top of them: message passing with Column
expressions, value propagation to a fixpoint, weighted shortest paths with
their paths, PageRank and top-k, tab-separated line sources, and streaming
ingestion of arriving lines. Every operator runs as Spark joins and
aggregations and returns a DataFrame.
"""

from graphloom.graph import Graph

__all__ = ["Graph"]
