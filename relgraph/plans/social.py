"""Social network: members and their directed friendship edges.

The graph is cleaned once: vertices are the distinct member rows (a repeated
id repeats the whole row) and edges are the distinct ordered pairs of
friendship rows that join two different known members. Metrics are computed
on that graph; the profiling queries read the tables as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.operators.components import connected_components
from relgraph.operators.degrees import in_degrees, out_degrees
from relgraph.operators.pagerank import pagerank
from relgraph.operators.triangles import triangle_count
from relgraph.runtime import cut_lineage, work_path
from relgraph.sources.store import GraphStore, pick_one
from relgraph.sources.tables import read_back, read_table, write_parquet

RANK_DIGITS = 5
TOP_INFLUENCERS = 25
TOP_CITIES = 5


@dataclass(frozen=True)
class SocialGraph:
    members: DataFrame      # id, name, age, city: one row per member
    edges: DataFrame        # src, dst: distinct ordered pairs between known members

    @property
    def vertices(self) -> DataFrame:
        return self.members


def clean_edges(members: DataFrame, friendships: DataFrame) -> DataFrame:
    """Friendship rows that can be edges: two different ends, both known members."""
    ids = members.select("id").distinct()
    return (
        friendships.where(F.col("src_id") != F.col("dst_id"))
        .join(ids.withColumnRenamed("id", "src_id"), "src_id", "left_semi")
        .join(ids.withColumnRenamed("id", "dst_id"), "dst_id", "left_semi")
    )


def build_social(members: DataFrame, friendships: DataFrame) -> SocialGraph:
    # Rows sharing an id are copies, so deduplicating by id keeps column pruning intact.
    members = members.dropDuplicates(["id"])
    edges = (
        clean_edges(members, friendships)
        .select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
        .distinct()
    )
    return SocialGraph(members, edges)


def load_social(spark: SparkSession, data_dir: str, typed: bool = False) -> SocialGraph:
    return build_social(
        read_table(spark, data_dir, "members", typed=typed),
        read_table(spark, data_dir, "friendships", typed=typed),
    )


def ranked_members(g: SocialGraph) -> DataFrame:
    """``id, name, city, pagerank`` (rounded) for every member."""
    pr = pagerank(g.members.select("id"), g.edges)
    return g.members.join(pr, "id").select(
        "id", "name", "city", F.round("pagerank", RANK_DIGITS).alias("pagerank")
    )


# ---------------------------------------------------------------- queries


def member_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every member, 15 rounds, reset 0.15, rescaled to the member count."""
    return ranked_members(load_social(spark, data_dir))


def member_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected component (smallest member id) of every member."""
    g = load_social(spark, data_dir)
    return connected_components(g.members.select("id"), g.edges)


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per weakly connected component."""
    comp = member_components(spark, data_dir)
    return comp.groupBy("component").agg(F.count("*").alias("size"))


def member_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles each member belongs to, direction ignored."""
    g = load_social(spark, data_dir)
    tri = triangle_count(g.members.select("id"), g.edges)
    return g.members.join(tri, "id").select("id", "name", "city", "triangles")


def member_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming edges per member that has any."""
    return in_degrees(load_social(spark, data_dir).edges)


def member_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing edges per member that has any."""
    return out_degrees(load_social(spark, data_dir).edges)


def members_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per city value as stored, largest first."""
    members = read_table(spark, data_dir, "members").select("id", "city").distinct()
    return members.groupBy("city").agg(F.count("*").alias("user_count")).orderBy(
        F.col("user_count").desc(), F.col("city").asc_nulls_last()
    )


def friendship_weight_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least, greatest and mean non-NULL friendship weight over all rows as read."""
    return read_table(spark, data_dir, "friendships").agg(
        F.min("weight").alias("min_w"), F.max("weight").alias("max_w"), F.avg("weight").alias("avg_w")
    )


def top_friendship_source_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five cities whose members send the most edges (ties: city, NULL last)."""
    g = load_social(spark, data_dir)
    per_city = (
        g.edges.join(g.members.select(F.col("id").alias("src"), "city"), "src")
        .groupBy("city").agg(F.count("*").alias("outgoing_friendships"))
    )
    return per_city.orderBy(
        F.col("outgoing_friendships").desc(), F.col("city").asc_nulls_last()
    ).limit(TOP_CITIES)


def social_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows as read, vertices and edges as built, and friendship rows dropped."""
    members = read_table(spark, data_dir, "members")
    friendships = read_table(spark, data_dir, "friendships")
    g = build_social(members, friendships)
    m = members.agg(F.count("*"), F.count_distinct("id")).first()
    f_rows = friendships.count()
    kept = clean_edges(g.members, friendships).count()
    edges = g.edges.count()
    return spark.createDataFrame(
        [(m[0], f_rows, m[1], edges, f_rows - kept)],
        "member_rows long, friendship_rows long, vertices long, edges long, dropped_edge_rows long",
    )


def edge_properties(members: DataFrame, friendships: DataFrame) -> DataFrame:
    """One row per graph edge with ``since`` and ``weight`` taken together from one row."""
    kept = clean_edges(members, friendships)
    return pick_one(kept, ["src_id", "dst_id"])


def friendship_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge with the name and city of both members."""
    g = load_social(spark, data_dir)
    props = edge_properties(g.members, read_table(spark, data_dir, "friendships"))
    m = g.members
    return (
        props.join(m.select(F.col("id").alias("src_id"), F.col("name").alias("src_name"),
                            F.col("city").alias("src_city")), "src_id")
        .join(m.select(F.col("id").alias("dst_id"), F.col("name").alias("dst_name"),
                       F.col("city").alias("dst_city")), "dst_id")
        .select("src_id", "src_name", "src_city", "dst_id", "dst_name", "dst_city", "since", "weight")
    )


def component_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component: size, edges, triangles and the member with the highest rank."""
    g = load_social(spark, data_dir)
    comp = cut_lineage(connected_components(g.members.select("id"), g.edges))
    ranks = ranked_members(g).select("id", "pagerank")
    tri = triangle_count(g.members.select("id"), g.edges)
    per_member = comp.join(ranks, "id").join(tri, "id")
    members = per_member.groupBy("component").agg(
        F.count("*").alias("size"),
        (F.sum("triangles") / 3).cast("long").alias("triangles"),
        F.max(F.struct("pagerank", (-F.col("id")).alias("_neg"))).alias("_top"),
    )
    edges = (
        g.edges.join(comp.select(F.col("id").alias("src"), "component"), "src")
        .groupBy("component").agg(F.count("*").alias("edges"))
    )
    return members.join(edges, "component", "left").select(
        "component", "size", F.coalesce("edges", F.lit(0)).cast("long").alias("edges"),
        "triangles", (-F.col("_top._neg")).alias("top_member"),
        F.col("_top.pagerank").alias("top_pagerank"),
    )


def city_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: members, summed rounded PageRank and the highest-ranked member."""
    g = load_social(spark, data_dir)
    ranks = ranked_members(g)
    return ranks.groupBy("city").agg(
        F.count("*").alias("members"),
        F.sum("pagerank").alias("total_pagerank"),
        F.max(F.struct("pagerank", (-F.col("id")).alias("_neg"))).alias("_top"),
    ).select(
        "city", "members", "total_pagerank",
        (-F.col("_top._neg")).alias("top_member"), F.col("_top.pagerank").alias("top_pagerank"),
    )


def top_influencers(g: SocialGraph, ranks: DataFrame, k: int = TOP_INFLUENCERS) -> DataFrame:
    """The ``k`` members with the highest rounded rank (ties: smaller id), with degrees."""
    top = ranks.orderBy(F.col("pagerank").desc(), F.col("id").asc()).limit(k)
    return (
        top.join(in_degrees(g.edges), "id", "left")
        .join(out_degrees(g.edges), "id", "left")
        .select(
            "id", "name", "city", "pagerank",
            F.coalesce("in_degree", F.lit(0)).cast("int").alias("in_degree"),
            F.coalesce("out_degree", F.lit(0)).cast("int").alias("out_degree"),
        )
    )


@dataclass(frozen=True)
class SocialReport:
    top_influencers: DataFrame
    tables: dict[str, tuple[int, str]]   # name -> (rows read back, schema)


def write_social_network_report(spark: SparkSession, data_dir: str, out_dir: str) -> SocialReport:
    """Compute ranks, components, triangles and degrees; save and reload each table."""
    g = load_social(spark, data_dir, typed=True)
    ranks = cut_lineage(ranked_members(g))
    comp = connected_components(g.members.select("id"), g.edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("size"))
    tri = g.members.join(triangle_count(g.members.select("id"), g.edges), "id").select(
        "id", "name", "city", "triangles"
    )
    top = top_influencers(g, ranks)
    tables = {}
    for name, df in (("pagerank", ranks), ("components", sizes), ("triangles", tri),
                     ("top_influencers", top)):
        path = write_parquet(df, f"{out_dir}/{name}")
        rows, schema = read_back(spark, path)
        tables[name] = (rows, schema.simpleString())
    return SocialReport(spark.read.parquet(f"{out_dir}/top_influencers"), tables)


def social_network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the social metrics, save every result table, return the top 25 influencers."""
    report = write_social_network_report(spark, data_dir, work_path(spark, "social-report"))
    return report.top_influencers


def store_social_graph(spark: SparkSession, data_dir: str, store_root: str) -> tuple[DataFrame, DataFrame]:
    """Upsert members as ``User`` nodes and friendships as ``FRIENDS`` relationships."""
    members = read_table(spark, data_dir, "members")
    friendships = read_table(spark, data_dir, "friendships")
    store = GraphStore(spark, store_root)
    users = store.upsert("User", members, ["id"])
    rels = clean_edges(users, friendships)
    friends = store.upsert("FRIENDS", rels, ["src_id", "dst_id"])
    return users, friends


def social_graph_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the social graph into a store; report stored nodes and relationships."""
    users, friends = store_social_graph(spark, data_dir, work_path(spark, "social-store"))
    return spark.createDataFrame(
        [(users.count(), friends.count())], "user_count long, friendship_count long"
    )


def friendship_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge friendship rows into relationships keyed by ordered pair, in a new location."""
    members = read_table(spark, data_dir, "members")
    friendships = read_table(spark, data_dir, "friendships")
    store = GraphStore(spark, work_path(spark, "friendships"))
    merged = store.upsert("FRIENDS", clean_edges(members, friendships), ["src_id", "dst_id"])
    return merged.select("src_id", "dst_id", "since", "weight")


def member_update_order() -> list:
    """Winner among updates of one id: newest batch, latest change, then smallest values."""
    return [
        F.col("batch_no").desc(), F.col("changed_at").desc(),
        F.col("name").asc_nulls_first(), F.col("age").asc_nulls_first(),
        F.col("city").asc_nulls_first(),
    ]


def apply_member_updates(store: GraphStore, updates: DataFrame) -> DataFrame:
    """Apply change batches to the stored ``members`` table; NULL values overwrite."""
    winners = pick_one(updates, ["id"], member_update_order())
    return store.upsert("members", winners.select("id", "name", "age", "city"), ["id"])


def member_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge member change batches into the stored member table, newest change winning."""
    store = GraphStore(spark, work_path(spark, "members"))
    store.upsert("members", read_table(spark, data_dir, "members").distinct(), ["id"])
    merged = apply_member_updates(store, read_table(spark, data_dir, "member_updates"))
    return merged.select("id", "name", "age", "city")


def friendship_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friendship rows that cannot become edges: self-loops and unknown members."""
    ids = read_table(spark, data_dir, "members").select("id").distinct()
    f = read_table(spark, data_dir, "friendships")
    known = ids.select(F.col("id").alias("_k"), F.lit(True).alias("_ok"))
    x = (
        f.join(known.select(F.col("_k").alias("src_id"), F.col("_ok").alias("_sok")), "src_id", "left")
        .join(known.select(F.col("_k").alias("dst_id"), F.col("_ok").alias("_dok")), "dst_id", "left")
    )
    reason = F.when(F.col("src_id") == F.col("dst_id"), F.lit("self_loop")).when(
        F.col("_sok").isNull() | F.col("_dok").isNull(), F.lit("unknown_member")
    )
    return x.select("src_id", "dst_id", "since", "weight", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what some of the queries above return. Tests compare the two.

_SOCIAL_GRAPH_SQL = """
m AS (SELECT DISTINCT id, name, age, city FROM members),
e AS (SELECT DISTINCT src_id AS src, dst_id AS dst FROM friendships
      WHERE src_id <> dst_id AND src_id IN (SELECT id FROM m) AND dst_id IN (SELECT id FROM m))"""


def _pagerank_rounds_sql(iterations: int = 15, reset: float = 0.15) -> str:
    parts = [
        "od AS (SELECT src, count(*) AS n FROM e GROUP BY src)",
        "r0 AS MATERIALIZED (SELECT id, 1.0::DOUBLE AS r FROM m)",
    ]
    for i in range(1, iterations + 1):
        parts.append(
            f"r{i} AS MATERIALIZED (SELECT m.id, {reset} + {1 - reset} * coalesce(s.s, 0.0) AS r FROM m "
            f"LEFT JOIN (SELECT e.dst AS id, sum(p.r / od.n) AS s FROM e JOIN od ON e.src = od.src "
            f"JOIN r{i - 1} p ON p.id = e.src GROUP BY e.dst) s ON s.id = m.id)"
        )
    parts.append(
        f"pr AS (SELECT id, round(r * (SELECT count(*) FROM m) / (SELECT sum(r) FROM r{iterations}), 5) "
        f"AS pagerank FROM r{iterations})"
    )
    return ",\n".join(parts)


MEMBERS_BY_CITY_SQL = """
SELECT city, count(*) AS user_count FROM (SELECT DISTINCT * FROM members) GROUP BY city
"""

FRIENDSHIP_WEIGHT_STATS_SQL = """
SELECT min(weight) AS min_w, max(weight) AS max_w, avg(weight) AS avg_w FROM friendships
"""

TOP_FRIENDSHIP_SOURCE_CITIES_SQL = f"""
WITH {_SOCIAL_GRAPH_SQL}
SELECT m.city, count(*) AS outgoing_friendships FROM e JOIN m ON e.src = m.id
GROUP BY m.city ORDER BY outgoing_friendships DESC, m.city ASC NULLS LAST LIMIT 5
"""

SOCIAL_GRAPH_SIZE_SQL = f"""
WITH {_SOCIAL_GRAPH_SQL}
SELECT (SELECT count(*) FROM members) AS member_rows,
       (SELECT count(*) FROM friendships) AS friendship_rows,
       (SELECT count(DISTINCT id) FROM members) AS vertices,
       (SELECT count(*) FROM e) AS edges,
       (SELECT count(*) FROM friendships WHERE src_id = dst_id
           OR src_id NOT IN (SELECT id FROM m) OR dst_id NOT IN (SELECT id FROM m)) AS dropped_edge_rows
"""

MEMBER_IN_DEGREES_SQL = f"""
WITH {_SOCIAL_GRAPH_SQL}
SELECT dst AS id, count(*) AS in_degree FROM e GROUP BY dst
"""

MEMBER_OUT_DEGREES_SQL = f"""
WITH {_SOCIAL_GRAPH_SQL}
SELECT src AS id, count(*) AS out_degree FROM e GROUP BY src
"""

FRIENDSHIP_QUARANTINE_SQL = """
SELECT src_id, dst_id, since, weight,
       CASE WHEN src_id = dst_id THEN 'self_loop' ELSE 'unknown_member' END AS reason
FROM friendships
WHERE src_id = dst_id
   OR src_id NOT IN (SELECT id FROM members) OR dst_id NOT IN (SELECT id FROM members)
"""

MEMBER_TRIANGLES_SQL = f"""
WITH {_SOCIAL_GRAPH_SQL},
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e),
t AS (SELECT x.a, x.b, y.b AS c FROM u x JOIN u y ON x.a = y.a AND x.b < y.b
      JOIN u z ON z.a = x.b AND z.b = y.b),
k AS (SELECT v AS id, count(*) AS n FROM (SELECT a AS v FROM t UNION ALL SELECT b FROM t
                                          UNION ALL SELECT c FROM t) GROUP BY v)
SELECT m.id, m.name, m.city, coalesce(k.n, 0) AS triangles FROM m LEFT JOIN k USING (id)
"""

MEMBER_PAGERANK_SQL = f"""
WITH {_SOCIAL_GRAPH_SQL},
{_pagerank_rounds_sql()}
SELECT m.id, m.name, m.city, pr.pagerank FROM m JOIN pr USING (id)
"""

CITY_INFLUENCE_SQL = f"""
WITH {_SOCIAL_GRAPH_SQL},
{_pagerank_rounds_sql()},
x AS (SELECT m.id, m.city, pr.pagerank FROM m JOIN pr USING (id))
SELECT city, count(*) AS members, sum(pagerank) AS total_pagerank,
       arg_max(id, (pagerank, -id)) AS top_member, max(pagerank) AS top_pagerank
FROM x GROUP BY city
"""

MEMBER_UPSERT_SQL = """
WITH w AS (SELECT id, name, age, city FROM member_updates
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, changed_at DESC,
                   name ASC NULLS FIRST, age ASC NULLS FIRST, city ASC NULLS FIRST) = 1)
SELECT * FROM w
UNION ALL
SELECT DISTINCT id, name, age, city FROM members WHERE id NOT IN (SELECT id FROM w)
"""
