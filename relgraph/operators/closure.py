"""All pairs of vertices that a directed graph connects, over chains of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame

from relgraph.runtime import cut_lineage


def _then(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pairs joined by a step of ``a`` followed by one of ``b``, without those from a vertex to itself."""
    return (
        a.withColumnRenamed("dst", "_mid").join(b.withColumnRenamed("src", "_mid"), "_mid")
        .where("src <> dst").select("src", "dst").distinct()
    )


def reachable_pairs(edges: DataFrame) -> DataFrame:
    """``src, dst`` for every vertex and each other vertex that its edges lead to.

    The distance covered doubles with each round, so a chain of a million edges
    takes 20 rounds. ``exact`` holds the pairs whose distance is the current
    power of two and ``near`` those below it. Any pair less than twice as far
    apart has a vertex on its way at exactly that power, so the two tables make
    up all of the next round. The work follows the number of pairs returned.
    """
    exact = cut_lineage(edges.where("src <> dst").select("src", "dst").distinct())
    near = exact.limit(0)
    while not exact.isEmpty():
        known = near.unionByName(exact)
        further = _then(exact, near).join(known, ["src", "dst"], "left_anti")
        near = cut_lineage(known.unionByName(further))
        exact = cut_lineage(_then(exact, exact).join(near, ["src", "dst"], "left_anti"))
    return near
