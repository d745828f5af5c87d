"""linkloom: graph analytics over link data, written as Spark DataFrame jobs.

Graphs are plain DataFrames: an edge table ``(src, dst, ...)`` and, where
needed, a vertex table ``(node_id, ...)``.  Every operator is a composition
of Catalyst-optimised DataFrame expressions; iterative algorithms loop on the
driver but move only one small aggregate per step back to it.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
