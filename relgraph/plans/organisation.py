"""Organisation network: staff members, customer accounts and their connections.

Staff and account keys both start at 1 and collide, so a connection names the
label of each end (``Staff`` or ``Customer``). In the graph the two labels
share one vertex table through prefixed string ids (``S:12``, ``C:12``).
Only the exact spellings ``Staff`` and ``Customer`` are labels; rows with any
other type are set aside, as are rows whose ids do not exist under their
label. Searches ignore direction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.functions.paths import MISSING_NAME, label_paths
from relgraph.operators.closure import reachable_pairs
from relgraph.operators.pairs import pair_grid, pairs_except
from relgraph.operators.reach_counts import numbered, pairs_within, sources_at
from relgraph.operators.search import all_shortest_chains, hop_paths, set_levels
from relgraph.runtime import cut_lineage, work_path
from relgraph.sources.store import GraphStore
from relgraph.sources.tables import read_table, write_parquet

# The two endpoint labels and the id prefix of each.
LABEL_PREFIXES = {"Staff": "S:", "Customer": "C:"}
KEY_PRIORITY = "KEY"
MAX_HOPS = 6


def typed_id(type_col: Column, id_col: Column) -> Column:
    """Prefixed vertex id for a typed endpoint; NULL for a type that is no label."""
    expr = None
    for label, prefix in LABEL_PREFIXES.items():
        branch = F.concat(F.lit(prefix), id_col.cast("string"))
        expr = F.when(type_col == label, branch) if expr is None else expr.when(type_col == label, branch)
    return expr


def _known_type(c: str) -> Column:
    return F.col(c).isin(*LABEL_PREFIXES)


def typed_vertices(staff: DataFrame, accounts: DataFrame) -> DataFrame:
    """``id, name, node_type, group`` for staff (group: department) and accounts (segment)."""
    s = staff.select(
        F.concat(F.lit(LABEL_PREFIXES["Staff"]), F.col("staff_id").cast("string")).alias("id"),
        "name", F.lit("Staff").alias("node_type"), F.col("department").alias("group"),
    )
    c = accounts.select(
        F.concat(F.lit(LABEL_PREFIXES["Customer"]), F.col("customer_id").cast("string")).alias("id"),
        "name", F.lit("Customer").alias("node_type"), F.col("segment").alias("group"),
    )
    return s.unionByName(c)


def typed_edges(connections: DataFrame) -> DataFrame:
    """Connections between labelled ends as ``src, dst, rel_type, strength``; repeats kept."""
    return connections.where(_known_type("src_type") & _known_type("dst_type")).select(
        typed_id(F.col("src_type"), F.col("src_id")).alias("src"),
        typed_id(F.col("dst_type"), F.col("dst_id")).alias("dst"),
        "rel_type", "strength",
    )


def undirected_typed_edges(connections: DataFrame) -> DataFrame:
    """Typed edges in both directions, fully equal rows kept once."""
    e = typed_edges(connections)
    rev = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "rel_type", "strength")
    return e.unionByName(rev).distinct()


@dataclass(frozen=True)
class OrgNetwork:
    staff: DataFrame
    accounts: DataFrame
    connections: DataFrame

    @property
    def vertices(self) -> DataFrame:
        return typed_vertices(self.staff, self.accounts)

    @property
    def ties(self) -> DataFrame:
        """Typed edges whose two ends exist under their labels (one row per connection)."""
        ids = self.vertices.select("id")
        return (
            typed_edges(self.connections)
            .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        )

    @property
    def undirected(self) -> DataFrame:
        t = self.ties
        rev = t.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "rel_type", "strength")
        return t.unionByName(rev)

    def staff_ids(self) -> DataFrame:
        return self.staff.select(
            F.concat(F.lit(LABEL_PREFIXES["Staff"]), F.col("staff_id").cast("string")).alias("id"),
            "staff_id",
        )

    def account_ids(self, key_only: bool = False) -> DataFrame:
        a = self.accounts.where(F.col("priority") == KEY_PRIORITY) if key_only else self.accounts
        return a.select(
            F.concat(F.lit(LABEL_PREFIXES["Customer"]), F.col("customer_id").cast("string")).alias("id"),
            "customer_id",
        )


def load_org(spark: SparkSession, data_dir: str) -> OrgNetwork:
    return OrgNetwork(
        read_table(spark, data_dir, "staff"),
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "connections"),
    )


def staff_account_hops(net: OrgNetwork, key_only: bool, with_paths: bool = True) -> DataFrame:
    """``staff_id, customer_id, hops[, path]`` for every pair reached within 6 ties.

    The search starts from whichever side has fewer vertices.
    """
    staff = net.staff_ids()
    accounts = net.account_ids(key_only)
    backward = accounts.count() < staff.count()
    seeds, ends = (accounts, staff) if backward else (staff, accounts)
    found = hop_paths(
        net.undirected, seeds.select("id"), max_hops=MAX_HOPS,
        backward=backward, symmetric=True, with_paths=with_paths, ends=ends.select("id"),
    )
    src, tgt = ("id", "seed") if backward else ("seed", "id")
    found = found.select(
        F.col(src).alias("s_vid"), F.col(tgt).alias("c_vid"), "hops",
        *(["path"] if with_paths else []),
    )
    return (
        found.join(staff.select(F.col("id").alias("s_vid"), "staff_id"), "s_vid")
        .join(accounts.select(F.col("id").alias("c_vid"), "customer_id"), "c_vid")
        .drop("s_vid", "c_vid")
    )


def introduction_chains(net: OrgNetwork, with_paths: bool = True) -> DataFrame:
    """Staff-account pairs without a direct tie whose shortest chain has 2..6 ties."""
    return staff_account_hops(net, key_only=False, with_paths=with_paths).where(F.col("hops") >= 2)


# ---------------------------------------------------------------- queries


def org_typed_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff and accounts in one vertex table with prefixed ids."""
    net = load_org(spark, data_dir)
    return net.vertices


def org_typed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections between prefixed ids; rows of unknown endpoint type dropped."""
    return typed_edges(read_table(spark, data_dir, "connections"))


def org_undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed edges in both directions without fully equal repeats."""
    return undirected_typed_edges(read_table(spark, data_dir, "connections"))


def connection_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections rows as read, counted by source type, target type and kind."""
    return read_table(spark, data_dir, "connections").groupBy(
        "src_type", "dst_type", "rel_type"
    ).agg(F.count("*").alias("count"))


def connection_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections rows that cannot become ties, with the reason."""
    net = load_org(spark, data_dir)
    ids = net.vertices.select("id", F.lit(True).alias("ok"))
    x = (
        net.connections
        .withColumn("_s", typed_id(F.col("src_type"), F.col("src_id")))
        .withColumn("_d", typed_id(F.col("dst_type"), F.col("dst_id")))
        .join(ids.select(F.col("id").alias("_s"), F.col("ok").alias("_sok")), "_s", "left")
        .join(ids.select(F.col("id").alias("_d"), F.col("ok").alias("_dok")), "_d", "left")
    )
    reason = F.when(~(_known_type("src_type") & _known_type("dst_type")), F.lit("unknown_type")).when(
        F.col("_sok").isNull() | F.col("_dok").isNull(), F.lit("unknown_endpoint")
    )
    return x.select(
        "src_id", "src_type", "dst_id", "dst_type", "rel_type", "strength", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def key_account_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest-tie chain from every staff member to every KEY account; NULL when unreached."""
    net = load_org(spark, data_dir)
    found = staff_account_hops(net, key_only=True)
    pairs = pair_grid(
        net.staff.select("staff_id"),
        net.accounts.where(F.col("priority") == KEY_PRIORITY).select("customer_id"),
    )
    return pairs.join(found, ["staff_id", "customer_id"], "left").select(
        "staff_id", "customer_id", "hops", "path"
    )


def _vertex_labels(net: OrgNetwork) -> DataFrame:
    """``id`` and ``label`` (``Staff:name`` / ``Customer:name``, ``?`` for no name)."""
    return net.vertices.select(
        "id",
        F.concat(F.col("node_type"), F.lit(":"), F.coalesce("name", F.lit(MISSING_NAME))).alias("label"),
    )


@dataclass(frozen=True)
class IntroductionReport:
    chains: DataFrame          # the written chains table, read back
    histogram: DataFrame       # hops, pairs
    farthest_chains: DataFrame # every shortest chain of the farthest pair
    rows_written: int


def write_introduction_paths_report(
    spark: SparkSession, data_dir: str, out_dir: str
) -> IntroductionReport:
    """Find, label and save the shortest chain of every unconnected staff-account pair.

    Writes ``chains``, ``hop_histogram`` and ``farthest_chains`` (every shortest
    chain of the farthest pair) below ``out_dir`` and reads them back.
    """
    net = load_org(spark, data_dir)
    found = cut_lineage(introduction_chains(net))
    labelled = label_paths(
        found, ["staff_id", "customer_id"], "path", _vertex_labels(net), F.col("label"), "path_nodes"
    )
    chains = (
        labelled.join(
            net.staff.select("staff_id", F.col("name").alias("staff_name"), "department"), "staff_id"
        )
        .join(
            net.accounts.select("customer_id", F.col("name").alias("customer_name"), "segment"),
            "customer_id",
        )
        .select(
            "staff_id", "staff_name", "department", "customer_id", "customer_name", "segment",
            "hops", "path_nodes",
        )
    )
    chains_path = write_parquet(chains, f"{out_dir}/chains")
    written = spark.read.parquet(chains_path)
    histogram = written.groupBy("hops").agg(F.count("*").alias("pairs"))
    write_parquet(histogram, f"{out_dir}/hop_histogram")
    farthest_path = write_parquet(farthest_pair_chains(net, found), f"{out_dir}/farthest_chains")
    farthest = spark.read.parquet(farthest_path)
    return IntroductionReport(written, histogram, farthest, written.count())


def farthest_pair_chains(net: OrgNetwork, chains: DataFrame) -> DataFrame:
    """Every shortest chain, with its ties, of the pair whose shortest chain is longest."""
    top = chains.orderBy(F.col("hops").desc(), "staff_id", "customer_id").limit(1)
    return chains_of_pair(net, top)


def farthest_pair(net: OrgNetwork) -> DataFrame:
    """``staff_id, customer_id`` of the pair whose shortest chain is longest, without listing pairs.

    The staff member comes from how many accounts each has within every number
    of ties; one search from there finds the account.
    """
    edges = net.undirected.select("src", "dst")
    accounts = net.account_ids().withColumn("number", F.col("customer_id").cast("long"))
    last = (
        sources_at(edges, accounts, net.staff_ids(), MAX_HOPS).where("hops > 1")
        .join(net.staff_ids(), "id").orderBy(F.col("hops").desc(), "staff_id").limit(1)
    )
    last = cut_lineage(last.select("id", "staff_id", "hops"))
    around = set_levels(edges, last, MAX_HOPS).join(net.account_ids(), "id")
    return around.join(last.select("staff_id", F.col("hops").alias("d")), "d").orderBy("customer_id").limit(1).select(
        "staff_id", "customer_id"
    )


def chains_of_pair(net: OrgNetwork, pair: DataFrame) -> DataFrame:
    """Every shortest chain, with its ties, of one ``staff_id, customer_id``."""
    top = cut_lineage(pair.select("staff_id", "customer_id"))
    start = top.select(F.concat(F.lit(LABEL_PREFIXES["Staff"]), F.col("staff_id").cast("string")).alias("id"))
    end = top.select(F.concat(F.lit(LABEL_PREFIXES["Customer"]), F.col("customer_id").cast("string")).alias("id"))
    edges = net.undirected.distinct()
    found = all_shortest_chains(edges, start, end, max_hops=MAX_HOPS, props=("rel_type", "strength"))
    return found.select(
        "hops", "path", F.col("rel_types").alias("rels"), F.col("strengths").alias("strengths")
    )


def introduction_paths_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest 2-6 tie chain of every unconnected staff-account pair, labelled and saved."""
    report = write_introduction_paths_report(spark, data_dir, work_path(spark, "introduction-paths"))
    return report.chains


def intro_hop_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unconnected staff-account pairs by the length (2-6) of their shortest chain."""
    within = staff_account_pairs_within(load_org(spark, data_dir))
    counts = [(h, within[h] - within[h - 1]) for h in range(2, MAX_HOPS + 1)]
    return spark.createDataFrame([c for c in counts if c[1]], "hops long, pairs long")


def staff_account_pairs_within(net: OrgNetwork) -> list[int]:
    """Number of staff-account pairs within 0, 1, ... ``MAX_HOPS`` ties of each other."""
    staff = net.staff_ids().withColumn("number", F.col("staff_id").cast("long"))
    return pairs_within(net.undirected, staff, net.account_ids(), MAX_HOPS)


def department_segment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staff department and account segment: chained pairs, least and mean hops."""
    net = load_org(spark, data_dir)
    staff = numbered(net.staff_ids().join(net.staff.select("staff_id", "department"), "staff_id"), by="department")
    found = sources_at(net.undirected, staff, net.account_ids(), MAX_HOPS, by="department").where(F.col("hops") >= 2)
    segments = net.account_ids().join(net.accounts.select("customer_id", "segment"), "customer_id").select("id", "segment")
    return found.join(segments, "id").groupBy("department", "segment").agg(
        F.sum("sources").alias("pairs"),
        F.min("hops").alias("min_hops"),
        (F.sum(F.col("hops") * F.col("sources")) / F.sum("sources")).alias("avg_hops"),
    )


def farthest_pair_all_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shortest chain of the staff-account pair whose shortest chain is longest."""
    net = load_org(spark, data_dir)
    return chains_of_pair(net, farthest_pair(net))


def unconnected_staff_account_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staff-account pair with no direct tie in either direction."""
    net = load_org(spark, data_dir)
    direct = (
        net.undirected.where(F.col("src").startswith(LABEL_PREFIXES["Staff"])
                             & F.col("dst").startswith(LABEL_PREFIXES["Customer"]))
        .select(F.col("src").alias("s_vid"), F.col("dst").alias("c_vid"))
        .distinct()
        .join(net.staff_ids().withColumnRenamed("id", "s_vid"), "s_vid")
        .join(net.account_ids().withColumnRenamed("id", "c_vid"), "c_vid")
        .select("staff_id", "customer_id")
    )
    return pairs_except(net.staff.select("staff_id"), net.accounts.select("customer_id"), direct)


# Distance buckets of the approximate histogram, in order.
HOP_BUCKETS = ("1", "2", "3", "4", "5", "6", "unreached")


def approx_intro_hop_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff-account pairs at each distance 1..6 and unreached, without listing the pairs."""
    net = load_org(spark, data_dir)
    within = staff_account_pairs_within(net)
    total = net.staff.count() * net.accounts.count()
    counts = [b - a for a, b in zip(within, within[1:])] + [total - within[MAX_HOPS]]
    return spark.createDataFrame(list(zip(HOP_BUCKETS, counts)), "bucket string, pairs long")


def store_org_graph(spark: SparkSession, data_dir: str, store_root: str) -> DataFrame:
    """Upsert staff and account nodes and route connections to typed relationships.

    Relationships are keyed by ``(src_type, src_id, dst_type, dst_id)`` and
    written partitioned by the endpoint types, so a type pair with no rows
    writes no folder. Returns the stored relationships.
    """
    net = load_org(spark, data_dir)
    store = GraphStore(spark, store_root)
    staff = store.upsert("Staff", net.staff, ["staff_id"])
    accounts = store.upsert("Customer", net.accounts, ["customer_id"])
    c = net.connections.where(_known_type("src_type") & _known_type("dst_type"))
    staff_keys = staff.select(F.lit("Staff").alias("_t"), F.col("staff_id").alias("_id"))
    account_keys = accounts.select(F.lit("Customer").alias("_t"), F.col("customer_id").alias("_id"))
    keys = staff_keys.unionByName(account_keys)
    kept = c.join(
        keys.withColumnRenamed("_t", "src_type").withColumnRenamed("_id", "src_id"),
        ["src_type", "src_id"], "left_semi",
    ).join(
        keys.withColumnRenamed("_t", "dst_type").withColumnRenamed("_id", "dst_id"),
        ["dst_type", "dst_id"], "left_semi",
    )
    rels = kept.select("src_type", "src_id", "dst_type", "dst_id", "rel_type", "strength")
    return store.upsert(
        "CONNECTED", rels, ["src_type", "src_id", "dst_type", "dst_id"],
        partition_by=["src_type", "dst_type"],
    ).select("src_type", "src_id", "dst_type", "dst_id", "rel_type", "strength")


def connection_typed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the mixed connections table to stored relationships by endpoint labels."""
    return store_org_graph(spark, data_dir, work_path(spark, "org-store"))


def org_graph_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the organisation graph into a store and count relationships per type pair."""
    rels = store_org_graph(spark, data_dir, work_path(spark, "org-store"))
    return rels.groupBy("src_type", "dst_type").agg(F.count("*").alias("relationships"))


def account_referral_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account that referred others: how many it brought in, directly and in all.

    Referrals are followed from referrer to referred over any number of steps.
    An account counts once and never for itself, also where referrals form a
    circle. ``key_reached`` are those of KEY priority.
    """
    accounts = read_table(spark, data_dir, "accounts").select("customer_id", "name", "priority")
    ids = accounts.select("customer_id")
    referrals = (
        read_table(spark, data_dir, "connections")
        .where("src_type = 'Customer' AND dst_type = 'Customer' AND rel_type = 'REFERRED' AND src_id <> dst_id")
        .select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")).distinct()
        .join(ids.withColumnRenamed("customer_id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("customer_id", "dst"), "dst", "left_semi")
        .select("src", "dst")
    )
    reached = (
        reachable_pairs(referrals)
        .join(accounts.select(F.col("customer_id").alias("dst"), "priority"), "dst")
        .groupBy(F.col("src").alias("customer_id"))
        .agg(F.count("*").alias("reached"), F.count_if(F.col("priority") == KEY_PRIORITY).alias("key_reached"))
    )
    direct = referrals.groupBy(F.col("src").alias("customer_id")).agg(F.count("*").alias("direct"))
    return (
        accounts.join(direct, "customer_id").join(reached, "customer_id")
        .select("customer_id", "name", "direct", "reached", "key_reached")
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what some of the queries above return. Tests compare the two.

_ORG_GRAPH_SQL = """
v AS (SELECT 'S:' || CAST(staff_id AS VARCHAR) AS id, name, 'Staff' AS node_type, department AS "group"
      FROM staff
      UNION ALL
      SELECT 'C:' || CAST(customer_id AS VARCHAR), name, 'Customer', segment FROM accounts),
te AS (SELECT CASE src_type WHEN 'Staff' THEN 'S:' ELSE 'C:' END || CAST(src_id AS VARCHAR) AS src,
              CASE dst_type WHEN 'Staff' THEN 'S:' ELSE 'C:' END || CAST(dst_id AS VARCHAR) AS dst,
              rel_type, strength
       FROM connections
       WHERE src_type IN ('Staff', 'Customer') AND dst_type IN ('Staff', 'Customer')),
ties AS (SELECT * FROM te WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
sc AS (SELECT DISTINCT src, dst FROM (SELECT src, dst FROM ties UNION ALL SELECT dst, src FROM ties)),
srcs AS (SELECT 'S:' || CAST(staff_id AS VARCHAR) AS id FROM staff)"""


def _org_levels_sql(max_hops: int) -> str:
    parts = ["l0 AS MATERIALIZED (SELECT id AS source, id, [id] AS path FROM srcs)"]
    for h in range(1, max_hops + 1):
        seen = " UNION ALL ".join(f"SELECT source, id FROM l{k}" for k in range(max(0, h - 2), h))
        parts.append(
            f"l{h} AS MATERIALIZED (SELECT l.source, st.dst AS id, min(list_append(l.path, st.dst)) AS path "
            f"FROM l{h - 1} l JOIN sc st ON l.id = st.src "
            f"WHERE (l.source, st.dst) NOT IN ({seen}) GROUP BY l.source, st.dst)"
        )
    found = " UNION ALL ".join(
        f"SELECT source, id, CAST({h} AS BIGINT) AS hops, path FROM l{h}" for h in range(max_hops + 1)
    )
    return ",\n".join(parts) + f",\nfound AS ({found})"


CONNECTION_TYPE_CENSUS_SQL = """
SELECT src_type, dst_type, rel_type, count(*) AS count FROM connections GROUP BY ALL
"""

ORG_TYPED_VERTICES_SQL = f"""
WITH {_ORG_GRAPH_SQL}
SELECT id, name, node_type, "group" FROM v
"""

ORG_TYPED_EDGES_SQL = f"""
WITH {_ORG_GRAPH_SQL}
SELECT src, dst, rel_type, strength FROM te
"""

ORG_UNDIRECTED_EDGES_SQL = f"""
WITH {_ORG_GRAPH_SQL}
SELECT DISTINCT * FROM (SELECT src, dst, rel_type, strength FROM te
                        UNION ALL SELECT dst, src, rel_type, strength FROM te)
"""

CONNECTION_QUARANTINE_SQL = f"""
WITH {_ORG_GRAPH_SQL}
SELECT src_id, src_type, dst_id, dst_type, rel_type, strength,
       CASE WHEN src_type NOT IN ('Staff', 'Customer') OR dst_type NOT IN ('Staff', 'Customer')
            THEN 'unknown_type' ELSE 'unknown_endpoint' END AS reason
FROM connections c
WHERE src_type NOT IN ('Staff', 'Customer') OR dst_type NOT IN ('Staff', 'Customer')
   OR (CASE src_type WHEN 'Staff' THEN 'S:' ELSE 'C:' END || CAST(src_id AS VARCHAR)) NOT IN (SELECT id FROM v)
   OR (CASE dst_type WHEN 'Staff' THEN 'S:' ELSE 'C:' END || CAST(dst_id AS VARCHAR)) NOT IN (SELECT id FROM v)
"""

UNCONNECTED_STAFF_ACCOUNT_PAIRS_SQL = f"""
WITH {_ORG_GRAPH_SQL}
SELECT s.staff_id, a.customer_id FROM staff s CROSS JOIN accounts a
WHERE ('S:' || CAST(s.staff_id AS VARCHAR), 'C:' || CAST(a.customer_id AS VARCHAR))
      NOT IN (SELECT src, dst FROM sc)
"""

KEY_ACCOUNT_HOP_PATHS_SQL = f"""
WITH {_ORG_GRAPH_SQL},
{_org_levels_sql(MAX_HOPS)}
SELECT s.staff_id, a.customer_id, f.hops, f.path
FROM staff s CROSS JOIN (SELECT customer_id FROM accounts WHERE priority = 'KEY') a
LEFT JOIN found f ON f.source = 'S:' || CAST(s.staff_id AS VARCHAR)
                 AND f.id = 'C:' || CAST(a.customer_id AS VARCHAR)
"""

INTRO_HOP_HISTOGRAM_SQL = f"""
WITH {_ORG_GRAPH_SQL},
{_org_levels_sql(MAX_HOPS)}
SELECT hops, count(*) AS pairs FROM found WHERE id LIKE 'C:%' AND hops >= 2 GROUP BY hops
"""

DEPARTMENT_SEGMENT_REACH_SQL = f"""
WITH {_ORG_GRAPH_SQL},
{_org_levels_sql(MAX_HOPS)}
SELECT s.department, a.segment, count(*) AS pairs, min(f.hops) AS min_hops, avg(f.hops) AS avg_hops
FROM found f
JOIN staff s ON f.source = 'S:' || CAST(s.staff_id AS VARCHAR)
JOIN accounts a ON f.id = 'C:' || CAST(a.customer_id AS VARCHAR)
WHERE f.hops >= 2
GROUP BY s.department, a.segment
"""

INTRODUCTION_PATHS_REPORT_SQL = f"""
WITH {_ORG_GRAPH_SQL},
{_org_levels_sql(MAX_HOPS)},
lab AS (SELECT id, node_type || ':' || coalesce(name, '?') AS label FROM v)
SELECT s.staff_id, s.name AS staff_name, s.department, a.customer_id, a.name AS customer_name,
       a.segment, f.hops,
       (SELECT list(l.label ORDER BY i) FROM range(1, len(f.path) + 1) r(i)
        JOIN lab l ON l.id = f.path[r.i]) AS path_nodes
FROM found f
JOIN staff s ON f.source = 'S:' || CAST(s.staff_id AS VARCHAR)
JOIN accounts a ON f.id = 'C:' || CAST(a.customer_id AS VARCHAR)
WHERE f.hops >= 2
"""

ACCOUNT_REFERRAL_REACH_SQL = """
WITH RECURSIVE r AS (
    SELECT DISTINCT src_id AS a, dst_id AS b FROM connections
    WHERE src_type = 'Customer' AND dst_type = 'Customer' AND rel_type = 'REFERRED' AND src_id <> dst_id
      AND src_id IN (SELECT customer_id FROM accounts) AND dst_id IN (SELECT customer_id FROM accounts)),
w AS (SELECT a, b FROM r UNION SELECT w.a, r.b FROM w JOIN r ON r.a = w.b)
SELECT c.customer_id, c.name, (SELECT count(*) FROM r WHERE r.a = c.customer_id) AS direct,
       count(*) AS reached, count(*) FILTER (d.priority = 'KEY') AS key_reached
FROM w JOIN accounts c ON c.customer_id = w.a JOIN accounts d ON d.customer_id = w.b
WHERE w.a <> w.b GROUP BY c.customer_id, c.name
"""
