"""Triangle counts per vertex, ignoring direction, repeats and self-loops.

Edges are oriented from the lower to the higher (degree, id) end (Suri and
Vassilvitskii, WWW 2011). A vertex then has at most about sqrt(2E) out-edges,
so the two-step paths joined below stay within O(E^1.5) even when one hub
holds a large share of all edges: the hub's edges point into it. Each
triangle is found once, from its lowest-ranked corner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.runtime import cut_lineage


def triangle_count(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, triangles`` for every vertex, 0 when it is in none."""
    und = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )
    und = cut_lineage(und)
    deg = (
        und.select(F.col("a").alias("id")).unionByName(und.select(F.col("b").alias("id")))
        .groupBy("id").agg(F.count("*").alias("deg"))
    )
    ranked = (
        und.join(deg.select(F.col("id").alias("a"), F.col("deg").alias("da")), "a")
        .join(deg.select(F.col("id").alias("b"), F.col("deg").alias("db")), "b")
    )
    a_first = F.struct("da", "a") < F.struct("db", "b")
    oriented = cut_lineage(
        ranked.select(
            F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
            F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
        )
    )
    first = oriented.select(F.col("u").alias("x"), F.col("v").alias("y"))
    second = oriented.select(F.col("u").alias("y"), F.col("v").alias("z"))
    closing = oriented.select(F.col("u").alias("x"), F.col("v").alias("z"))
    triangles = first.join(second, "y").join(closing, ["x", "z"], "left_semi")
    corners = triangles.select(F.explode(F.array("x", "y", "z")).alias("id"))
    counts = corners.groupBy("id").agg(F.count("*").alias("triangles"))
    return (
        vertices.select("id").distinct()
        .join(counts, "id", "left")
        .select("id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))
    )
