"""Weakly connected components by alternating large-star and small-star rounds.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each round is two aggregates and two joins over the edge list, the edge
list shrinks as it turns into stars, and the number of rounds grows with the
logarithm of the graph size rather than its diameter. The result labels
every vertex with the smallest id of its component; any orderable id type
works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.runtime import cut_lineage


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the least of its closed neighbourhood."""
    both = e.select(F.col("p").alias("x"), F.col("c").alias("y")).unionByName(
        e.select(F.col("c").alias("x"), F.col("p").alias("y"))
    )
    low = both.groupBy("x").agg(F.min("y").alias("m"))
    return (
        both.where(F.col("y") > F.col("x"))
        .join(low, "x")
        .select(F.least("x", "m").alias("p"), F.col("y").alias("c"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the least of them."""
    low = e.groupBy("c").agg(F.min("p").alias("m"))
    joined = e.join(low, "c")
    others = joined.where(F.col("p") != F.col("m")).select(F.col("m").alias("p"), F.col("p").alias("c"))
    return others.unionByName(low.select(F.col("m").alias("p"), "c")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when no parent is also a child and every child has one parent."""
    parents = e.select(F.col("p").alias("v")).distinct()
    if not e.select(F.col("c").alias("v")).join(parents, "v", "left_semi").isEmpty():
        return False
    return e.groupBy("c").count().where(F.col("count") > 1).isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``id, component`` for every vertex; direction, repeats and self-loops are ignored.

    Raises ``RuntimeError`` if the rounds do not settle within ``max_rounds``.
    """
    e = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("p"), F.greatest("src", "dst").alias("c"))
        .distinct()
    )
    e = cut_lineage(e)
    for _ in range(max_rounds):
        e = cut_lineage(_small_star(_large_star(e)))
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    parent = e.select(F.col("c").alias("id"), F.col("p").alias("component"))
    return (
        vertices.select("id").distinct()
        .join(parent, "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )
