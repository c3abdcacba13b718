"""Communities of an undirected graph: groups with far more links inside than chance would give.

Modularity compares the share of links inside the groups with the share that
vertices of the same degrees would have if linked at random. After Blondel et
al., "Fast unfolding of communities in large networks" (2008), every vertex
moves to the neighbouring group where it adds most; then each group becomes one
vertex, and the groups are grouped in turn. Groups joined early are never parted
that way, so in the end single vertices move between the final groups again,
which mends most of what the early turns got wrong. All vertices decide at once
in a Spark job for each turn. Only half of them, drawn anew each time, are asked, so
two neighbours don't keep swapping places and only that half hears from its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relgraph.operators.components import connected_components
from relgraph.runtime import written

# Turns go on while more than this share of the vertices asked want to move: in graphs of
# groups, whose faults the last turns mend, and in those last turns.
COARSE, FINE = 0.4, 0.01
# They also end after so many turns without fewer of them than ever before.
PATIENCE = 5
# Small graphs are kept in fewer parts than Spark's shuffles make.
LINKS_A_PART = 10_000


def modularity(links: DataFrame, groups: DataFrame) -> float:
    """Modularity of ``groups`` (``id, community``) over ``links``, which hold each link both ways."""
    at = lambda end: groups.select(F.col("id").alias(end), F.col("community").alias(f"_{end}"))
    ends = links.join(at("src"), "src").join(at("dst"), "dst")
    by_group = ends.groupBy("_src").agg(F.count("*").alias("n"), F.count_if(F.col("_src") == F.col("_dst")).alias("inside"))
    total = by_group.agg(F.sum("n").alias("n"), F.sum("inside").alias("inside"), F.sum(F.col("n").cast("double") ** 2).alias("squares")).first()
    return total["inside"] / total["n"] - total["squares"] / total["n"] ** 2 if total["n"] else 0.0


def _asked(vertex: str, turn: int) -> Column:
    """Whether a vertex may move in this turn: half of them, drawn anew each time."""
    return F.pmod(F.xxhash64(vertex, F.lit(turn)), F.lit(2)) == 0


def _wishes(edges: DataFrame, state: DataFrame, total: float, turn: int) -> DataFrame:
    """``id, k, c, best`` for the vertices asked in a turn: degree, group, and the group where each adds most."""
    sums = state.groupBy("c").agg(F.sum("k").alias("group_k"))
    known = state.join(sums, "c")
    asked = known.where(_asked("id", turn))
    near = (
        edges.where(_asked("src", turn))
        .join(known.select(F.col("id").alias("dst"), "c", "group_k"), "dst")
        .select(F.col("src").alias("id"), "c", "group_k", "w")
        # A vertex can always stay, also where it has no link to its own group.
        .unionByName(asked.select("id", "c", "group_k", F.lit(0.0).alias("w")))
        # All that follows is by vertex, so what it hears is shuffled once.
        .repartition("id")
        .groupBy("id", "c").agg(F.sum("w").alias("w"), F.first("group_k").alias("group_k"))
    )
    own = F.col("c") == F.col("own")
    others = F.col("group_k") - F.when(own, F.col("k")).otherwise(0.0)
    return (
        near.join(asked.select("id", "k", F.col("c").alias("own")), "id")
        .groupBy("id", "k", "own")
        .agg(F.max(F.struct((F.col("w") - F.col("k") * others / total).alias("gain"), own.alias("stays"), "c")).alias("best"))
        .select("id", "k", F.col("own").alias("c"), F.col("best.c").alias("best"))
    )


def _placed(edges: DataFrame) -> DataFrame:
    """``edges`` kept by ``dst`` on the executors, so that turns send groups to them and don't shuffle them."""
    most = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.repartition(min(most, edges.count() // LINKS_A_PART + 1), "dst").persist()


def _settled(edges: DataFrame, state: DataFrame, total: float, share: float) -> DataFrame:
    """``id, k, c`` after as many turns as it takes until at most ``share`` of the vertices asked want to move."""
    fewest, waited, turn = float("inf"), 0, 0
    edges = _placed(edges)
    while waited < PATIENCE:
        turn += 1
        wishes = _wishes(edges, state, total, turn).select("id", "k", F.col("best").alias("c"), (F.col("best") != F.col("c")).alias("moved"))
        rest = state.where(~_asked("id", turn)).withColumn("moved", F.lit(None).cast("boolean"))
        after = written(wishes.unionByName(rest), "group-state")
        state = after.drop("moved")
        asked, moved = after.agg(F.count("moved"), F.count_if("moved")).first()
        wanting = moved / asked if asked else 0.0
        if asked and wanting <= share:
            break
        waited = 0 if wanting < fewest else waited + 1
        fewest = min(fewest, wanting)
    edges.unpersist()
    return state


def communities(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``id, community`` for every vertex; ``community`` is the least id in it.

    ``links`` has ``src`` and ``dst``; direction, repeats and self-loops don't
    matter. Every community is connected by the links inside it, and vertices
    without links are alone. Modularity is never negative: should it be, the
    graph's connected components are returned instead.
    """
    pairs = links.where("src <> dst").select("src", "dst")
    both = written(pairs.union(pairs.select("dst", "src")).distinct(), "friend-links")
    total = float(both.count())
    edges = both.withColumn("w", F.lit(1.0))
    # Every vertex with the group it is in so far; the groups are the vertices of the next graph.
    groups = written(both.groupBy(F.col("src").alias("id")).agg(F.count("*").cast("double").alias("k")).withColumn("c", F.col("id")), "groups")
    size = groups.count()
    while size:
        state = written(groups.groupBy(F.col("c").alias("id")).agg(F.sum("k").alias("k")).withColumn("c", F.col("id")), "group-state")
        state = _settled(edges, state, total, COARSE)
        step = state.select(F.col("id").alias("c"), F.col("c").alias("_next"))
        groups = written(groups.join(step, "c").select("id", "k", F.col("_next").alias("c")), "groups")
        before, size = size, state.select("c").distinct().count()
        if size == before:
            break
        to = lambda end: state.select(F.col("id").alias(end), F.col("c").alias(f"_{end}"))
        # Links inside a group count in its degree only.
        edges = written(
            edges.join(to("src"), "src").join(to("dst"), "dst").where("_src <> _dst")
            .groupBy(F.col("_src").alias("src"), F.col("_dst").alias("dst")).agg(F.sum("w").alias("w")),
            "group-links",
        )
    groups = _settled(both.withColumn("w", F.lit(1.0)), groups, total, FINE)
    at = lambda end: groups.select(F.col("id").alias(end), F.col("c").alias(f"_{end}"))
    inside = both.join(at("src"), "src").join(at("dst"), "dst").where("_src = _dst").select("src", "dst")
    found = written(connected_components(vertices, inside).withColumnRenamed("component", "community"), "communities")
    if modularity(both, found) >= 0:
        return found
    return connected_components(vertices, both).withColumnRenamed("component", "community")
