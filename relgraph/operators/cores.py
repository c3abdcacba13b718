"""Core numbers of an undirected graph: how deep a vertex sits in its closely connected heart.

A vertex has core number k if it belongs to a group whose members each have k
neighbours inside the group, and to no such group for k + 1. Every vertex begins
with its degree as an estimate. It then lowers it to the largest k for which k
neighbours claim at least k, and tells its neighbours (after Montresor et al.,
"Distributed k-core decomposition", 2013). Estimates only fall, and they end at
the core numbers.

Only vertices whose estimate fell send messages. What a vertex has heard is kept
as counts by estimate, so a vertex with a million neighbours is no large group.
These counts are only added to, and each round reads those of the receivers. The
first rounds concern most vertices and are joined by shuffles; in the many late
ones a few vertices are looked up in tables that stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.graph import Graph
from relgraph.operators.messages import aggregate_messages
from relgraph.runtime import work_path, written


# Tables with more rows are never sent whole to every task.
LARGE = 500_000


def _sized(df: DataFrame, rows: int) -> DataFrame:
    """``df`` for a join; Spark would take a well compressed table of many rows for a small one."""
    return df.hint("merge") if rows > LARGE else df


def _supported(heard: DataFrame, state: DataFrame) -> DataFrame:
    """``id, core, new``: the largest k, at most the last estimate ``core``, that k neighbours support."""
    # Estimates above a vertex's own support it as much as equal ones.
    level = F.least("value", "core").alias("level")
    counts = heard.join(state.select("id", "core").hint("merge"), "id").groupBy("id", "core", level).agg(F.sum("n").alias("n"))
    down = Window.partitionBy("id").orderBy(F.desc("level"))
    at_least = counts.select("id", "core", "level", F.sum("n").over(down).alias("n"))
    return at_least.groupBy("id", "core").agg(F.max(F.least("level", "n")).alias("new"))


def core_numbers(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``id, core`` for every vertex; 0 for one without links.

    ``links`` has ``src`` and ``dst``, which have to be vertices. Direction,
    repeats and self-loops don't matter.
    """
    pairs = links.where("src <> dst").select("src", "dst")
    both = written(pairs.union(pairs.select("dst", "src")).distinct(), "core-links")
    degrees = both.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("core"))
    state = written(degrees, "core-state")
    # Vertices with a new estimate, and the one that they told their neighbours before.
    senders = state.withColumn("before", F.lit(None).cast("long"))
    spark, heard, turn = both.sparkSession, work_path(both.sparkSession, "core-heard"), 0
    while n_senders := senders.count():
        turn += 1
        told = aggregate_messages(
            Graph(_sized(senders, n_senders), both), F.count("msg").alias("n"),
            to_dst=F.struct("src.before", "src.core"), by=F.col("msg"), reads=("src",),
        )
        change = F.explode(F.array(
            F.struct(F.col("by.core").alias("value"), "n"), F.struct(F.col("by.before").alias("value"), (-F.col("n")).alias("n"))
        ))
        changes = told.select("id", change.alias("change")).select("id", "change.*").where(F.col("value").isNotNull())
        changes.write.parquet(f"{heard}/turn={turn}")
        fresh = spark.read.schema(changes.schema).parquet(f"{heard}/turn={turn}")
        receivers = _sized(fresh.select("id").distinct(), fresh.count())
        counts = spark.read.schema(changes.schema).parquet(heard).select("id", "value", "n")
        supported = _supported(counts.join(receivers, "id", "left_semi"), state.join(receivers, "id", "left_semi"))
        senders = written(
            supported.where("new < core").select("id", F.col("new").alias("core"), F.col("core").alias("before")), "core-senders"
        )
        fell = _sized(senders.select("id", F.col("core").alias("new")), senders.count())
        state = written(state.join(fell, "id", "left").select("id", F.coalesce("new", "core").alias("core")), "core-state")
    return vertices.select("id").join(state, "id", "left").select("id", F.coalesce("core", F.lit(0)).cast("long").alias("core"))
