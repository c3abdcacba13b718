"""The strangers each vertex shares the most neighbours with.

Every vertex sends the list of its neighbours to each of them, who counts how often
others turn up in such lists. At a hub (a vertex with more than ``hub_degree``
neighbours) that would be far too many, so hubs are counted in another way: each
vertex keeps the set of its hubs, and two vertices share what their sets have in
common. Vertices with equal sets form a profile and store the set once.

Two vertices that meet at hubs alone are looked at only if they can win. Of all
neighbours of a hub, or all members of a profile, those with the least ids win
ties. A vertex with d neighbours therefore needs the first k + d + 1 of them: at
most d + 1 are its neighbours or itself, and the k others beat whoever comes later.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.runtime import written

HUB_DEGREE = 1000
# Tasks that share the work of one hub, and counted rows for each task.
HUB_PARTS, TASK_ROWS = 64, 2_000_000
# Stands for a tie where others have a number of shared neighbours.
TIED = -1


def _first_ids(members: DataFrame, key: str, n: int) -> DataFrame:
    """``key, firsts``: the ``n`` members of each key with the least ids, in order."""
    place = F.row_number().over(Window.partitionBy(key).orderBy("id"))
    return (
        members.select(key, "id", "profile").withColumn("_place", place).where(F.col("_place") <= n)
        .groupBy(key).agg(F.array_sort(F.collect_list(F.struct("id", "profile"))).alias("firsts"))
    )


def _meetings_at_hubs(people: DataFrame, to_hubs: DataFrame, profiles: DataFrame, k: int, hub_degree: int) -> DataFrame:
    """``id, profile, other`` for vertices that may win although they share hubs alone."""
    needed = hub_degree + k + 1
    at_hubs = written(to_hubs.join(people, "id"), "at-hubs")
    usual = F.col("degree") <= hub_degree
    winners = F.explode(F.slice("firsts", 1, F.col("degree").cast("int") + k + 1)).alias("other")
    one_hub = at_hubs.where(usual).join(_first_ids(at_hubs, "hub", needed), "hub").select("id", "profile", winners)
    # Hubs are few, and each may have more neighbours than a list of firsts holds.
    of_hubs = at_hubs.where(~usual).select("hub", "id", "profile").join(
        at_hubs.select("hub", F.struct("id", "profile").alias("other")), "hub"
    ).drop("hub")
    several = profiles.where(F.size("hubs") > 1).select("profile", F.explode("hubs").alias("hub"))
    alike = (
        several.join(several.withColumnRenamed("profile", "near"), "hub")
        .groupBy("profile", "near").agg(F.count("*").alias("common")).where("common > 1")
    )
    members = people.where(F.col("profile").isNotNull())
    more_hubs = (
        members.where(usual).join(alike, "profile")
        .join(_first_ids(members, "profile", needed).withColumnRenamed("profile", "near"), "near")
        .select("id", "profile", winners)
    )
    return one_hub.unionByName(of_hubs).unionByName(more_hubs)


def suggestions(ties: DataFrame, k: int = 10, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """``id, rank, suggested_id, common``: for each vertex the ``k`` best it isn't tied to.

    ``ties`` holds ``src, dst`` once for each direction, without repeats or
    self-loops. Only vertices with a shared neighbour are suggested; equal
    counts go by the smaller id. ``hub_degree`` changes the work, not the result.
    """
    ties = written(ties.select("src", "dst"), "suggestion-ties")
    degrees = ties.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("degree"))
    hubs = written(degrees.where(F.col("degree") > hub_degree).select(F.col("id").alias("hub")), "hubs")
    to_hubs = ties.join(hubs, F.col("dst") == F.col("hub")).select(F.col("src").alias("id"), "hub")
    sets = written(to_hubs.groupBy("id").agg(F.array_sort(F.collect_list("hub")).alias("hubs")), "hub-sets")
    profiles = written(sets.groupBy("hubs").agg(F.min("id").alias("profile")), "hub-profiles")
    people = written(degrees.join(sets.join(profiles, "hubs").drop("hubs"), "id", "left"), "people")

    # Vertices tied to hubs get what their sets share on top; that needs looking at each two of them.
    fans = (
        ties.join(hubs, F.col("src") == F.col("hub"), "left_anti")
        .join(people.where(F.col("profile").isNotNull()).select(F.col("id").alias("dst"), "profile"), "dst")
        .select(F.col("src").alias("middle"), F.struct(F.col("dst").alias("id"), "profile").alias("end"))
    )
    met = fans.withColumnRenamed("end", "x").join(fans.withColumnRenamed("end", "y"), "middle").where("x.id < y.id").select("x", "y")
    at_hubs = _meetings_at_hubs(people, to_hubs, profiles, k, hub_degree).where("id <> other.id").select(
        F.struct("id", "profile").alias("x"), F.col("other").alias("y")
    ).select(F.when(F.col("x.id") < F.col("y.id"), F.struct("x", "y")).otherwise(
        F.struct(F.col("y").alias("x"), F.col("x").alias("y"))).alias("pair")).select("pair.*")
    sharing = (
        met.union(at_hubs).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.profile").alias("pa"), F.col("y.profile").alias("pb"))
        .distinct()
        .join(profiles.select(F.col("profile").alias("pa"), F.col("hubs").alias("ha")), "pa")
        .join(profiles.select(F.col("profile").alias("pb"), F.col("hubs").alias("hb")), "pb")
        .select("a", "b", F.array_size(F.array_intersect("ha", "hb")).alias("n")).where("n > 0")
    )
    shared = sharing.select("n", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))

    # Each neighbour of a vertex in the middle gets the list of them all, which is far
    # smaller than a row for every two. A hub gets single rows, to be dealt to many tasks.
    # Ids that fit into four bytes are sent as such.
    ends = ties.agg(F.min("src"), F.max("src")).first()
    narrow = ends[0] is not None and -2**31 <= ends[0] and ends[1] < 2**31
    lists = written(
        ties.join(hubs, F.col("src") == F.col("hub"), "left_anti").join(hubs, F.col("dst") == F.col("hub"), "left")
        .groupBy("src").agg(
            F.collect_list(F.when(F.col("hub").isNull(), F.col("dst"))).alias("usual"), F.collect_list("hub").alias("hubs")
        ).select("usual", "hubs", F.concat("usual", "hubs").cast("array<int>" if narrow else "array<bigint>").alias("others")),
        "neighbour-lists",
    )
    single = (
        lists.select(F.explode("hubs").alias("id"), "others")
        .select("id", F.explode(F.col("others").cast("array<bigint>")).alias("other"), F.lit(1).alias("n"))
        .union(shared.select("pair.a", "pair.b", "n")).union(ties.select("src", "dst", F.lit(TIED)))
    )
    part = F.when(F.col("hub").isNotNull(), F.pmod(F.xxhash64("other"), F.lit(HUB_PARTS))).otherwise(0).cast("int").alias("part")
    rows = lists.select(F.explode("usual").alias("id"), F.lit(0).alias("part"), "others", F.lit(1).alias("n")).union(
        single.join(hubs, F.col("id") == F.col("hub"), "left")
        .select("id", part, F.array("other").cast(lists.schema["others"].dataType), "n")
    )
    work = lists.agg(F.sum(F.pow(F.size("others"), F.lit(2)))).first()[0] or 0
    counted = (
        rows.repartition(max(1, math.ceil(work / TASK_ROWS)), "id", "part")
        .select("id", "part", F.explode(F.col("others").cast("array<bigint>")).alias("suggested_id"), "n").where("id <> suggested_id")
        .groupBy("id", "part", "suggested_id").agg(F.sum("n").alias("common"), F.min("n").alias("least"))
        .where(F.col("least") != TIED).select("id", "suggested_id", "common")
    )
    best = Window.partitionBy("id").orderBy(F.col("common").desc(), "suggested_id")
    return counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "id", "rank", "suggested_id", "common"
    )
