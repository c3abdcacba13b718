"""relgraph: relationship-graph analytics on Spark DataFrames.

Vertices and edges live in ordinary tables. Every operator takes and returns
DataFrames and is built from joins, aggregates, windows and shuffles, so the
work is partitioned by Spark and grows with the cluster.
"""

from relgraph.graph import Graph

__all__ = ["Graph"]
