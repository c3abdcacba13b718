"""Queries whose answers plain Python or the raw tables can give."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F
from relgraph.plans import introductions as intro
from relgraph.plans import organisation as org
from relgraph.plans import social
from tests.oracle import duck


def _neighbours(folder, sql):
    near = defaultdict(set)
    for a, b in duck(folder).execute(sql).fetchall():
        near[a].add(b)
        near[b].add(a)
    return near


def _islands(ids, near):
    least = {}
    for start in sorted(ids):
        todo = [] if start in least else [start]
        while todo:
            at = todo.pop()
            if at not in least:
                least[at] = start
                todo += near[at]
    return least


TIES = """
SELECT src, dst FROM intro_ties WHERE strength IS NOT NULL AND src <> dst
AND src IN (SELECT id FROM intro_nodes) AND dst IN (SELECT id FROM intro_nodes)
"""
FRIENDS = """
SELECT DISTINCT src_id, dst_id FROM friendships WHERE src_id <> dst_id
AND src_id IN (SELECT id FROM members) AND dst_id IN (SELECT id FROM members)
"""


def test_histogram_without_pairs_equals_listed_pairs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {r.bucket: r.pairs for r in org.approx_intro_hop_histogram(spark, folder).collect()}
    listed = {str(r.hops): r.pairs for r in org.intro_hop_histogram(spark, folder).collect()}
    assert {b: n for b, n in found.items() if "2" <= b <= "6" and n} == listed
    staff, accounts = duck(folder).execute("SELECT (SELECT count(*) FROM staff), (SELECT count(*) FROM accounts)").fetchone()
    assert sum(found.values()) == staff * accounts


def test_chains_between_named_sets(spark, data_root):
    folder = f"{data_root}/sf0.001"
    start, end = duck(folder).execute(TIES + " ORDER BY src, dst LIMIT 1").fetchone()
    found = intro.all_shortest_staff_key_chains(spark, folder, from_ids=[start], to_ids=[end, "nobody"]).collect()
    assert found and all(r.path == [start, end] for r in found)
    assert intro.all_shortest_staff_key_chains(spark, folder, from_ids=[], to_ids=[end]).isEmpty()


def test_default_chains_and_farthest_chains_walk_known_ties(spark, data_root):
    folder = f"{data_root}/sf0.001"
    near = _neighbours(folder, TIES)
    for r in intro.all_shortest_staff_key_chains(spark, folder).collect():
        assert len(r.path) == r.hops + 1 and all(b in near[a] for a, b in zip(r.path, r.path[1:]))
    longest = max(r.hops for r in org.intro_hop_histogram(spark, folder).collect())
    assert {r.hops for r in org.farthest_pair_all_chains(spark, folder).collect()} == {longest}


def test_farthest_pair_is_the_first_of_the_longest_chains(spark, data_root):
    for size in ("sf0.001", "odd"):
        net = org.load_org(spark, f"{data_root}/{size}")
        chains = org.introduction_chains(net, with_paths=False).collect()
        want = min(chains, key=lambda r: (-r.hops, r.staff_id, r.customer_id))
        assert [tuple(r) for r in org.farthest_pair(net).collect()] == [(want.staff_id, want.customer_id)]


def test_report_saves_the_farthest_pair_s_chains(spark, data_root, scratch):
    report = org.write_introduction_paths_report(spark, f"{data_root}/sf0.001", scratch)
    saved = spark.read.parquet(f"{scratch}/farthest_chains")
    assert saved.count() == report.farthest_chains.count() > 0


def test_chain_table_is_replaced_by_the_next_run(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    three = intro.warm_chain_table_refresh(spark, folder, store_root=scratch)
    assert three.agg(F.max("rank")).first()[0] == 3
    intro.warm_chain_table_refresh(spark, folder, k=1, store_root=scratch)
    latest = intro.GraphStore(spark, scratch).read("warm_chains")
    assert latest.agg(F.max("rank")).first()[0] == 1
    assert latest.count() == three.where("rank = 1").count()


def test_distance_index_keeps_ids_as_text(spark, scratch):
    # Made-up ids that look like numbers.
    nodes = [("0012", "n", "CUSTOMER", "KEY"), ("7", "m", "STAFF", None)]
    spark.createDataFrame(nodes, "id string, name string, type string, priority string").write.parquet(f"{scratch}/intro_nodes.parquet")
    spark.createDataFrame([("7", "0012", "MET_AT", 2)], "src string, dst string, rel string, strength int").write.parquet(f"{scratch}/intro_ties.parquet")
    found = intro.key_customer_distance_index(spark, scratch, f"{scratch}/index")
    assert sorted((r.customer, r.id, r.cost) for r in found.collect()) == [("0012", "0012", 0.0), ("0012", "7", 2.0)]


def test_islands_match_a_plain_search(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ids = [r[0] for r in duck(folder).execute("SELECT DISTINCT id FROM intro_nodes").fetchall()]
    sizes = Counter(_islands(ids, _neighbours(folder, TIES)).values())
    found = intro.intro_graph_components(spark, folder)
    assert found.count() == len(sizes)
    members = [r[0] for r in duck(folder).execute("SELECT DISTINCT id FROM members").fetchall()]
    near = _neighbours(folder, FRIENDS)
    want = Counter(_islands(members, near).values())
    profile = social.component_profile(spark, folder).collect()
    assert len(profile) == len(want)


def test_triplets_have_both_members(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert social.friendship_triplets(spark, folder).count() == len(duck(folder).execute(FRIENDS).fetchall())


def test_consented_chains_avoid_who_opted_out(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = {r[0] for r in duck(folder).execute("SELECT node_id FROM opt_outs").fetchall()}
    found = intro.consented_warm_introductions(spark, folder)
    ends = {x for r in found.select("source", "target").collect() for x in r}
    assert ends and not ends & out


def test_stored_graph_has_each_edge_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert not social.social_graph_store_load(spark, folder).isEmpty()
    assert social.friendship_upsert(spark, folder).count() == len(duck(folder).execute(FRIENDS).fetchall())
