"""The people around each member: friends, whichever side declared it, and their communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.operators.communities import communities
from relgraph.operators.cores import core_numbers
from relgraph.operators.suggestions import suggestions
from relgraph.plans.social import SocialGraph, load_social


def friend_pairs(g: SocialGraph) -> DataFrame:
    """``src, dst`` for each two friends, once in each direction."""
    return g.edges.union(g.edges.select("dst", "src")).distinct()


def member_neighbour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: number of friends, their mean known age, and how many live in the same city.

    Members without friends are included. An unknown city matches no other.
    """
    g = load_social(spark, data_dir)
    friend = g.members.select(F.col("id").alias("dst"), F.col("age").alias("_age"), F.col("city").alias("_city"))
    around = (
        friend_pairs(g).join(friend, "dst")
        .join(g.members.select(F.col("id").alias("src"), "city"), "src")
        .groupBy(F.col("src").alias("id")).agg(
            F.count("*").alias("friends"), F.avg("_age").alias("avg_friend_age"),
            F.count_if(F.col("city") == F.col("_city")).alias("same_city"),
        )
    )
    return g.members.select("id").join(around, "id", "left").select(
        "id", F.coalesce("friends", F.lit(0)).cast("long").alias("friends"), "avg_friend_age",
        F.coalesce("same_city", F.lit(0)).cast("long").alias("same_city"),
    )


def member_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community of each member, found from friendships alone and named after its least id."""
    g = load_social(spark, data_dir)
    return communities(g.members.select("id"), g.edges)


def member_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each member sits in the closely connected heart of the network.

    A member with core number k belongs to a group in which everyone has k
    friends. That tells well-rooted members from those with many loose contacts.
    """
    g = load_social(spark, data_dir)
    return core_numbers(g.members.select("id"), g.edges)


def friend_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every member, the ``k`` people they don't know yet but share the most friends with."""
    return suggestions(friend_pairs(load_social(spark, data_dir)), k).withColumnRenamed("common", "common_friends")


MEMBER_NEIGHBOUR_PROFILE_SQL = """
WITH m AS (SELECT DISTINCT id, age, city FROM members),
f AS (SELECT src_id AS a, dst_id AS b FROM friendships UNION SELECT dst_id, src_id FROM friendships),
p AS (SELECT x.id, y.age, x.city = y.city AS same
      FROM f JOIN m x ON x.id = f.a JOIN m y ON y.id = f.b WHERE f.a <> f.b)
SELECT m.id, count(p.id) AS friends, avg(p.age) AS avg_friend_age, count(*) FILTER (p.same) AS same_city
FROM m LEFT JOIN p ON p.id = m.id GROUP BY m.id
"""

FRIEND_SUGGESTIONS_SQL = """
WITH m AS (SELECT DISTINCT id FROM members),
f AS (SELECT src_id AS a, dst_id AS b FROM friendships UNION SELECT dst_id, src_id FROM friendships),
p AS (SELECT a, b FROM f WHERE a <> b AND a IN (SELECT id FROM m) AND b IN (SELECT id FROM m)),
c AS (SELECT x.a AS id, y.b AS suggested_id, count(*) AS common_friends
      FROM p x JOIN p y ON x.b = y.a WHERE x.a <> y.b GROUP BY ALL),
r AS (SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY common_friends DESC, suggested_id) AS INT) AS rank,
             suggested_id, common_friends
      FROM c ANTI JOIN p ON p.a = c.id AND p.b = c.suggested_id)
SELECT * FROM r WHERE rank <= 10
"""
