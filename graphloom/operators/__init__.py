"""Graph operators: layout, propagation, shortest paths, PageRank, Pregel."""
