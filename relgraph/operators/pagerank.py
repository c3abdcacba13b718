"""PageRank with a fixed number of rounds.

Every rank starts at 1.0 and each round sets
``r(v) = reset + (1 - reset) * sum(r(u) / out_degree(u))`` over edges
``u -> v``. Rank held by a vertex without out-edges is not passed on. After
the last round all ranks are rescaled once so that they sum to the vertex
count. Edge weights are not used; parallel edges count separately.

A round shuffles the ranks to the edges of their vertices, where adaptive
execution splits very active ones, and then sums per destination, combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.runtime import cut_lineage


def pagerank(
    vertices: DataFrame, edges: DataFrame, reset: float = 0.15, iterations: int = 15
) -> DataFrame:
    """``id, pagerank`` for every vertex (unrounded)."""
    e = cut_lineage(edges.select("src", "dst"))
    ids = cut_lineage(vertices.select("id").distinct())
    out_deg = e.groupBy("src").agg(F.count("*").alias("_n"))
    weighted = cut_lineage(
        e.join(out_deg, "src")
        .select("src", "dst", (F.lit(1.0) / F.col("_n")).alias("_w"))
    )
    ranks = ids.select("id", F.lit(1.0).alias("rank"))
    for _ in range(iterations):
        sums = (
            weighted.join(ranks, weighted["src"] == ranks["id"])
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("_w")).alias("_s"))
        )
        ranks = cut_lineage(
            ids.join(sums, "id", "left").select(
                "id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("_s", F.lit(0.0))).alias("rank")
            )
        )
    row = ranks.agg(F.sum("rank"), F.count("*")).first()
    total, count = row[0], row[1]
    scale = (count / total) if total else 1.0
    return ranks.select("id", (F.col("rank") * F.lit(scale)).alias("pagerank"))
