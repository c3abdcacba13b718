"""Introductions network: who can introduce a staff member to a key customer.

Nodes are people and shared contexts (companies, events, schools); ties are
undirected relationships with an integer cost, 1 the warmest and 5 the
weakest. Staff nodes are the search sources and KEY customer nodes the
targets. A tie is usable when it has a cost, joins two different nodes and
both ends are known nodes; it links both ways.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.functions.paths import chain_text, hop_status, id_with_name
from relgraph.operators.components import connected_components
from relgraph.operators.kpaths import k_cheapest_simple_paths
from relgraph.operators.pair_chains import CHEAPEST, FEWEST, best_chains
from relgraph.operators.reach_counts import numbered, sources_at, sources_within
from relgraph.operators.skew import SaltedSide
from relgraph.operators.search import (
    all_shortest_chains, cheapest_paths, cheapest_starts, set_levels,
)
from relgraph.runtime import checkpoint_dir, work_path
from relgraph.sources.store import GraphStore
from relgraph.sources.tables import read_table, write_parquet

# Node type of search sources, node type and priority of search targets.
SOURCE_TYPE = "STAFF"
TARGET_TYPE = "CUSTOMER"
TARGET_PRIORITY = "KEY"
# Node types that count as shared contexts.
CONTEXT_TYPES = ("COMPANY", "EVENT", "SCHOOL")
MAX_HOPS = 6


@dataclass(frozen=True)
class IntroNetwork:
    """Distinct nodes, usable tie rows and both orientations of every tie."""

    nodes: DataFrame      # id, name, type, priority
    ties: DataFrame       # usable tie rows: src, dst, rel, strength
    edges: DataFrame      # src, dst, rel, strength in both orientations

    @property
    def sources(self) -> DataFrame:
        return self.nodes.where(F.col("type") == SOURCE_TYPE)

    @property
    def targets(self) -> DataFrame:
        return self.nodes.where(
            (F.col("type") == TARGET_TYPE) & (F.col("priority") == TARGET_PRIORITY)
        )

    def step_costs(self) -> DataFrame:
        """``src, dst, cost``: the least cost among the ties joining two nodes."""
        return self.edges.groupBy("src", "dst").agg(F.min("strength").cast("double").alias("cost"))

    def without(self, node_ids: DataFrame) -> "IntroNetwork":
        """The network with the given nodes and every tie touching them removed."""
        drop = node_ids.select(F.col("node_id").alias("id")).distinct()
        nodes = self.nodes.join(drop, "id", "left_anti")
        return build_network(nodes, self.ties)


def usable_ties(nodes: DataFrame, ties: DataFrame) -> DataFrame:
    """Tie rows with a cost, two different ends, both ends known nodes."""
    ids = nodes.select("id")
    return (
        ties.where(F.col("strength").isNotNull() & (F.col("src") != F.col("dst")))
        .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        .select("src", "dst", "rel", "strength")
    )


def build_network(nodes: DataFrame, ties: DataFrame) -> IntroNetwork:
    # Rows sharing an id are copies, so deduplicating by id keeps column pruning intact.
    nodes = nodes.select("id", "name", "type", "priority").dropDuplicates(["id"])
    usable = usable_ties(nodes, ties)
    edges = usable.unionByName(
        usable.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "rel", "strength")
    )
    return IntroNetwork(nodes, usable, edges)


def load_network(spark: SparkSession, data_dir: str) -> IntroNetwork:
    return build_network(
        read_table(spark, data_dir, "intro_nodes"), read_table(spark, data_dir, "intro_ties")
    )


def anchor_pair_search(net: IntroNetwork, kinds: list[str], named: bool = False) -> DataFrame:
    """``source, target`` and the best chain of each kind for every staff / KEY customer pair.

    Chains have ``cost, hops, path`` and are NULL for pairs not reached. With
    ``named`` every node is a struct of its ``id`` and ``name``, in paths too, so
    that no chain has to look up its names.
    """
    steps, sources, targets = net.step_costs(), net.sources, net.targets
    if named:
        node = F.struct("id", "name")
        for end in ("src", "dst"):
            steps = steps.join(net.nodes.select(F.col("id").alias(end), node.alias("_node")), end).drop(end).withColumnRenamed("_node", end)
        sources, targets = sources.select(node.alias("id")), targets.select(node.alias("id"))
    return best_chains(steps, sources, targets, kinds, max_hops=MAX_HOPS)


# ---------------------------------------------------------------- queries


def intro_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search anchors: staff nodes as sources, KEY customer nodes as targets."""
    net = load_network(spark, data_dir)
    return net.sources.select("id", "name", F.lit("source").alias("role")).unionByName(
        net.targets.select("id", "name", F.lit("target").alias("role"))
    )


def pairwise_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest-tie chain (then smallest id list) for every staff / KEY customer pair."""
    net = load_network(spark, data_dir)
    return anchor_pair_search(net, [FEWEST]).select("source", "target", "fewest.hops", "fewest.path")


def default_source(net: IntroNetwork) -> str | None:
    """The staff node with the smallest id: the default start of one-source searches."""
    row = net.sources.agg(F.min("id")).first()
    return row[0] if row else None


def weighted_distances(
    spark: SparkSession, data_dir: str, source: str | None = None, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Least total cost within ``max_hops`` ties from one node to every node; +inf if unreached."""
    net = load_network(spark, data_dir)
    source = default_source(net) if source is None else source
    seed = spark.createDataFrame([(source,)], "id string")
    found = cheapest_paths(net.step_costs(), seed, max_hops=max_hops, with_paths=False)
    return net.nodes.join(found.select("id", F.col("cost").alias("dist")), "id", "left").select(
        "id", "name", "type", F.coalesce("dist", F.lit(float("inf"))).alias("dist")
    )


def weighted_paths(
    spark: SparkSession, data_dir: str, source: str | None = None, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Cheapest chain of at most ``max_hops`` ties from one node to every node it reaches."""
    net = load_network(spark, data_dir)
    source = default_source(net) if source is None else source
    seed = spark.createDataFrame([(source,)], "id string").join(net.nodes.select("id"), "id", "left_semi")
    found = cheapest_paths(net.step_costs(), seed, max_hops=max_hops)
    return found.join(net.nodes, "id").select(
        "id", "name", "type", F.col("cost").alias("total_strength"), "path"
    )


def warm_introductions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staff / KEY customer pair: fewest-hop chain and warmest chain, printed."""
    net = load_network(spark, data_dir)
    pairs = anchor_pair_search(net, [FEWEST, CHEAPEST], named=True)
    chain = lambda path: chain_text(F.transform(path, lambda n: id_with_name(n["id"], n["name"])))
    return pairs.select(
        F.col("source.id").alias("source"), F.col("source.name").alias("source_name"),
        F.col("target.id").alias("target"), F.col("target.name").alias("target_name"),
        hop_status(F.col("fewest.hops")).alias("status"),
        "fewest.hops", F.col("fewest.path.id").alias("hop_path"), chain("fewest.path").alias("hop_chain"),
        "cheapest.cost", F.col("cheapest.hops").alias("cost_hops"), F.col("cheapest.path.id").alias("warm_path"),
        chain("cheapest.path").alias("warm_chain"),
    )


def consented_warm_introductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-introduction search after removing every node that opted out."""
    net = load_network(spark, data_dir).without(read_table(spark, data_dir, "opt_outs"))
    return anchor_pair_search(net, [FEWEST, CHEAPEST]).select(
        "source", "target", "fewest.hops", F.col("fewest.path").alias("hop_path"),
        "cheapest.cost", F.col("cheapest.hops").alias("cost_hops"), F.col("cheapest.path").alias("warm_path"),
    )


def warm_short_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reached pairs whose warmest chain differs from their fewest-tie chain."""
    net = load_network(spark, data_dir)
    differ = anchor_pair_search(net, [FEWEST, CHEAPEST]).where(F.col("fewest.path") != F.col("cheapest.path"))
    return differ.select(
        "source", "target", "fewest.hops", F.col("fewest.path").alias("hop_path"), F.col("fewest.cost").alias("hop_cost"),
        F.col("cheapest.hops").alias("warm_hops"), F.col("cheapest.path").alias("warm_path"), F.col("cheapest.cost").alias("warm_cost"),
    )


def key_customer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per KEY customer: staff within 6 ties, fewest ties, least cost and best staff member."""
    net = load_network(spark, data_dir)
    targets = net.targets.select("id")
    within = sources_within(net.edges, numbered(net.sources.select("id")), targets, MAX_HOPS)
    reach = within.groupBy("id").agg(F.max("sources").alias("staff_reach"), F.min("hops").alias("min_hops"))
    best = cheapest_starts(net.step_costs(), net.sources, max_hops=MAX_HOPS, ends=targets)
    return (
        targets.join(reach, "id", "left")
        .join(best.select("id", F.col("cost").alias("min_cost"), F.col("start").alias("best_staff")), "id", "left")
        .select(
            F.col("id").alias("target"),
            F.coalesce("staff_reach", F.lit(0)).cast("long").alias("staff_reach"),
            "min_hops", "min_cost", "best_staff",
        )
    )


def uncovered_key_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """KEY customer nodes that no staff node reaches within 6 ties."""
    net = load_network(spark, data_dir)
    reached = set_levels(net.edges, net.sources.select("id"), MAX_HOPS)
    return net.targets.join(reached, "id", "left_anti").select("id", "name")


def staff_reach_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staff node and distance 1..6: how many KEY customers lie exactly that far."""
    net = load_network(spark, data_dir)
    found = sources_at(net.edges, numbered(net.targets.select("id")), net.sources, MAX_HOPS)
    return found.where(F.col("hops") >= 1).select(F.col("id").alias("source"), "hops", F.col("sources").alias("targets"))


def connector_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner nodes of the warmest staff-to-KEY chains, by how many chains use them."""
    net = load_network(spark, data_dir)
    warm = anchor_pair_search(net, [CHEAPEST]).select("cheapest.path")
    inner = warm.where(F.size("path") > 2).select(
        F.explode(F.slice("path", 2, F.size("path") - 2)).alias("id")
    )
    counts = inner.groupBy("id").agg(F.count("*").alias("chains"))
    return counts.join(net.nodes, "id").select("id", "name", "type", "chains")


def key_customer_distance_index(
    spark: SparkSession, data_dir: str, out_path: str | None = None
) -> DataFrame:
    """From every KEY customer: cheapest cost, hops and path to each node within 6 ties.

    The index is written partitioned by customer so that a lookup for one
    customer reads one folder.
    """
    net = load_network(spark, data_dir)
    found = cheapest_paths(net.step_costs(), net.targets.select("id"), max_hops=MAX_HOPS)
    index = found.select(F.col("seed").alias("customer"), "id", "cost", "hops", "path")
    out_path = out_path or work_path(spark, "key-customer-distance-index")
    # Rows are grouped first, so each customer's folder gets about one file.
    write_parquet(index.repartition("customer"), out_path, partition_by=["customer"])
    # Declared types keep ids such as 0012 from being read back as numbers.
    return spark.read.schema(index.schema).parquet(out_path).select(*index.columns)


def cheapest_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each node, the neighbour across its cheapest usable tie (ties: smaller id)."""
    net = load_network(spark, data_dir)
    best = net.edges.groupBy(F.col("src").alias("id")).agg(
        F.min(F.struct(F.col("strength").alias("cost"), F.col("dst").alias("neighbour"))).alias("_b")
    )
    return best.select("id", F.col("_b.neighbour").alias("neighbour"), F.col("_b.cost").alias("cost"))


def intro_node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct neighbours and usable tie rows of every node."""
    net = load_network(spark, data_dir)
    deg = net.edges.groupBy(F.col("src").alias("id")).agg(
        F.count_distinct("dst").alias("neighbours"), F.count("*").alias("ties")
    )
    return net.nodes.join(deg, "id", "left").select(
        "id", "type",
        F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"),
        F.coalesce("ties", F.lit(0)).cast("long").alias("ties"),
    )


def intro_tie_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tie rows as read, counted by kind and endpoint node types, with missing costs."""
    nodes = read_table(spark, data_dir, "intro_nodes").select("id", "type").distinct()
    ties = read_table(spark, data_dir, "intro_ties")
    typed = (
        ties.join(nodes.select(F.col("id").alias("src"), F.col("type").alias("src_type")), "src", "left")
        .join(nodes.select(F.col("id").alias("dst"), F.col("type").alias("dst_type")), "dst", "left")
    )
    return typed.groupBy("rel", "src_type", "dst_type").agg(
        F.count("*").alias("ties"),
        F.count_if(F.col("strength").isNull()).alias("missing_cost"),
    )


def intro_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Islands of the network: size, staff and KEY customers per component."""
    net = load_network(spark, data_dir)
    comp = connected_components(net.nodes.select("id"), net.ties.select("src", "dst"))
    flagged = comp.join(net.nodes, "id").select(
        "component",
        (F.col("type") == SOURCE_TYPE).cast("int").alias("_s"),
        ((F.col("type") == TARGET_TYPE) & (F.col("priority") == TARGET_PRIORITY)).cast("int").alias("_k"),
    )
    return flagged.groupBy("component").agg(
        F.count("*").alias("size"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("staff"),
        F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("key_customers"),
    )


def direct_introducers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For staff and KEY customers without a tie, every node tied to both."""
    net = load_network(spark, data_dir)
    steps = net.step_costs()
    to_introducer = steps.join(
        net.sources.select(F.col("id").alias("src")), "src", "left_semi"
    ).select(F.col("src").alias("source"), F.col("dst").alias("introducer"), F.col("cost").alias("c1"))
    from_introducer = steps.join(
        net.targets.select(F.col("id").alias("dst")), "dst", "left_semi"
    ).select(F.col("src").alias("introducer"), F.col("dst").alias("target"), F.col("cost").alias("c2"))
    direct = steps.select(F.col("src").alias("source"), F.col("dst").alias("target"))
    # An introducer tied to very many staff and customers is split by target.
    found = (
        SaltedSide(from_introducer, "introducer", ["target"])
        .join(to_introducer.withColumnRenamed("introducer", "_via"), "_via")
        .drop("_via")
        .join(direct, ["source", "target"], "left_anti")
    )
    names = net.nodes.select(
        F.col("id").alias("introducer"),
        F.col("name").alias("introducer_name"),
        F.col("type").alias("introducer_type"),
    )
    return found.join(names, "introducer").select(
        "source", "target", "introducer", "introducer_name", "introducer_type",
        (F.col("c1") + F.col("c2")).alias("cost"),
    )


def all_shortest_staff_key_chains(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS,
    from_ids: list[str] | None = None, to_ids: list[str] | None = None,
) -> DataFrame:
    """Every least-length chain between two sets of nodes, with its ties.

    By default the chains lead from the staff nodes to the KEY customers.
    """
    net = load_network(spark, data_dir)

    def chosen(ids: list[str] | None, default: DataFrame) -> DataFrame:
        if ids is None:
            return default.select("id")
        return net.nodes.select("id").join(spark.createDataFrame([(i,) for i in ids], "id string"), "id", "left_semi")

    return all_shortest_chains(
        net.edges.distinct(), chosen(from_ids, net.sources), chosen(to_ids, net.targets),
        max_hops=max_hops, props=("rel", "strength"),
    )


WARM_CHAINS_K = 3


def warm_chain_table(net: IntroNetwork, k: int = WARM_CHAINS_K) -> DataFrame:
    """The k warmest simple chains of at most 6 ties for every reached staff / KEY pair."""
    return k_cheapest_simple_paths(
        net.step_costs(), net.sources.select("id"), net.targets.select("id"), k=k, max_hops=MAX_HOPS
    )


def warm_chain_table_refresh(
    spark: SparkSession, data_dir: str, k: int = WARM_CHAINS_K, store_root: str | None = None
) -> DataFrame:
    """The k warmest distinct simple chains per staff / KEY customer pair, as a stored table.

    Every run commits a new version of the table ``warm_chains`` in the store at
    ``store_root`` (by default one fixed store in the session's work folder)
    and so replaces the last one; a run that fails leaves it in place.
    """
    store = GraphStore(spark, store_root or f"{checkpoint_dir(spark)}/relgraph-warm-chains")
    store.write("warm_chains", warm_chain_table(load_network(spark, data_dir), k))
    return store.read("warm_chains")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what some of the queries above return. Tests compare the two.

_USABLE_TIES_SQL = """
n AS (SELECT DISTINCT id, name, type, priority FROM intro_nodes),
u AS (SELECT src, dst, rel, strength FROM intro_ties
      WHERE strength IS NOT NULL AND src <> dst
        AND src IN (SELECT id FROM n) AND dst IN (SELECT id FROM n)),
e AS (SELECT src, dst, strength FROM u UNION ALL SELECT dst, src, strength FROM u),
sc AS (SELECT src, dst, CAST(min(strength) AS DOUBLE) AS cost FROM e GROUP BY src, dst),
srcs AS (SELECT id FROM n WHERE type = 'STAFF'),
tgts AS (SELECT id FROM n WHERE type = 'CUSTOMER' AND priority = 'KEY')"""

INTRO_TIE_CENSUS_SQL = """
WITH n AS (SELECT DISTINCT id, type FROM intro_nodes)
SELECT t.rel, s.type AS src_type, d.type AS dst_type, count(*) AS ties,
       count(*) FILTER (WHERE t.strength IS NULL) AS missing_cost
FROM intro_ties t LEFT JOIN n s ON t.src = s.id LEFT JOIN n d ON t.dst = d.id
GROUP BY ALL
"""

INTRO_ANCHORS_SQL = f"""
WITH {_USABLE_TIES_SQL}
SELECT id, name, 'source' AS role FROM n WHERE type = 'STAFF'
UNION ALL
SELECT id, name, 'target' FROM n WHERE type = 'CUSTOMER' AND priority = 'KEY'
"""

CHEAPEST_NEIGHBOUR_SQL = f"""
WITH {_USABLE_TIES_SQL}
SELECT src AS id, dst AS neighbour, strength AS cost FROM e
QUALIFY row_number() OVER (PARTITION BY src ORDER BY strength, dst) = 1
"""

INTRO_NODE_DEGREES_SQL = f"""
WITH {_USABLE_TIES_SQL},
d AS (SELECT src AS id, count(DISTINCT dst) AS neighbours, count(*) AS ties FROM e GROUP BY src)
SELECT n.id, n.type, coalesce(d.neighbours, 0) AS neighbours, coalesce(d.ties, 0) AS ties
FROM n LEFT JOIN d USING (id)
"""

DIRECT_INTRODUCERS_SQL = f"""
WITH {_USABLE_TIES_SQL}
SELECT a.src AS source, b.dst AS target, a.dst AS introducer, n.name AS introducer_name,
       n.type AS introducer_type, a.cost + b.cost AS cost
FROM sc a JOIN sc b ON a.dst = b.src JOIN n ON n.id = a.dst
WHERE a.src IN (SELECT id FROM srcs) AND b.dst IN (SELECT id FROM tgts)
  AND NOT EXISTS (SELECT 1 FROM sc x WHERE x.src = a.src AND x.dst = b.dst)
"""


def _hop_levels_sql(max_hops: int) -> str:
    """Breadth-first levels from every source, one materialised CTE per level."""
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


def _cost_rounds_sql(max_hops: int, seeds: str) -> str:
    """Hop-bounded cheapest paths: one materialised CTE per round."""
    parts = [f"b0 AS MATERIALIZED (SELECT id AS source, id, {{'c': 0.0::DOUBLE, 'h': 0::BIGINT, 'p': [id]}} AS b FROM {seeds})"]
    for h in range(1, max_hops + 1):
        parts.append(
            f"b{h} AS MATERIALIZED (SELECT source, id, min(b) AS b FROM ("
            f"SELECT source, id, b FROM b{h - 1} UNION ALL "
            f"SELECT x.source, st.dst, {{'c': x.b.c + st.cost, 'h': x.b.h + 1, 'p': list_append(x.b.p, st.dst)}} "
            f"FROM b{h - 1} x JOIN sc st ON x.id = st.src) GROUP BY source, id)"
        )
    return ",\n".join(parts)


PAIRWISE_HOP_PATHS_SQL = f"""
WITH {_USABLE_TIES_SQL},
{_hop_levels_sql(MAX_HOPS)}
SELECT s.id AS source, t.id AS target, f.hops, f.path
FROM srcs s CROSS JOIN tgts t LEFT JOIN found f ON f.source = s.id AND f.id = t.id
"""

STAFF_REACH_PROFILE_SQL = f"""
WITH {_USABLE_TIES_SQL},
{_hop_levels_sql(MAX_HOPS)}
SELECT source, hops, count(*) AS targets FROM found
WHERE id IN (SELECT id FROM tgts) AND hops >= 1 GROUP BY source, hops
"""

UNCOVERED_KEY_CUSTOMERS_SQL = f"""
WITH {_USABLE_TIES_SQL},
{_hop_levels_sql(MAX_HOPS)}
SELECT id, name FROM n WHERE id IN (SELECT id FROM tgts) AND id NOT IN (SELECT id FROM found)
"""

WEIGHTED_DISTANCES_SQL = f"""
WITH {_USABLE_TIES_SQL},
one AS (SELECT min(id) AS id FROM srcs),
{_cost_rounds_sql(MAX_HOPS, "one")}
SELECT n.id, n.name, n.type, coalesce(b.b.c, 'infinity'::DOUBLE) AS dist
FROM n LEFT JOIN b{MAX_HOPS} b ON b.id = n.id
"""

WEIGHTED_PATHS_SQL = f"""
WITH {_USABLE_TIES_SQL},
one AS (SELECT min(id) AS id FROM srcs),
{_cost_rounds_sql(MAX_HOPS, "one")}
SELECT n.id, n.name, n.type, b.b.c AS total_strength, b.b.p AS path
FROM b{MAX_HOPS} b JOIN n ON b.id = n.id
"""

WARM_SHORT_DIVERGENCE_SQL = f"""
WITH {_USABLE_TIES_SQL},
{_hop_levels_sql(MAX_HOPS)},
{_cost_rounds_sql(MAX_HOPS, "srcs")},
hop AS (SELECT f.source, f.id AS target, f.hops, f.path FROM found f WHERE f.id IN (SELECT id FROM tgts)),
warm AS (SELECT source, id AS target, b.h AS warm_hops, b.p AS warm_path, b.c AS warm_cost
         FROM b{MAX_HOPS} WHERE id IN (SELECT id FROM tgts)),
hc AS (SELECT h.source, h.target, sum(st.cost) AS hop_cost
       FROM hop h, range(1, CAST(h.hops AS BIGINT) + 1) r(i)
       JOIN sc st ON st.src = h.path[r.i] AND st.dst = h.path[r.i + 1]
       GROUP BY h.source, h.target)
SELECT h.source, h.target, h.hops, h.path AS hop_path, hc.hop_cost, w.warm_hops, w.warm_path, w.warm_cost
FROM hop h JOIN warm w USING (source, target) JOIN hc USING (source, target)
WHERE h.path <> w.warm_path
"""

KEY_CUSTOMER_COVERAGE_SQL = f"""
WITH {_USABLE_TIES_SQL},
{_hop_levels_sql(MAX_HOPS)},
{_cost_rounds_sql(MAX_HOPS, "srcs")},
r AS (SELECT id AS target, count(*) AS staff_reach, min(hops) AS min_hops FROM found
      WHERE id IN (SELECT id FROM tgts) GROUP BY id),
w AS (SELECT id AS target, min({{'c': b.c, 'h': b.h, 's': source}}) AS m FROM b{MAX_HOPS}
      WHERE id IN (SELECT id FROM tgts) GROUP BY id)
SELECT t.id AS target, coalesce(r.staff_reach, 0) AS staff_reach, r.min_hops,
       w.m.c AS min_cost, w.m.s AS best_staff
FROM tgts t LEFT JOIN r ON r.target = t.id LEFT JOIN w ON w.target = t.id
"""
