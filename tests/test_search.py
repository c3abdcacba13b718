import random

import pytest
from pyspark.sql import functions as F

from relgraph.operators.search import all_shortest_chains, cheapest_paths, hop_paths
from relgraph.plans import introductions as intro
from tests import brute
from tests.graphs import GOLDEN_ANSWERS, GOLDEN_NODES, GOLDEN_TIES, write_intro_tables


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return write_intro_tables(spark, str(tmp_path_factory.mktemp("golden")), GOLDEN_NODES, GOLDEN_TIES)


def _edges(spark, triples):
    return spark.createDataFrame(triples, "src string, dst string, cost double")


def test_golden_fewest_hop_chains(spark, golden_dir):
    rows = intro.pairwise_hop_paths(spark, golden_dir).collect()
    got = {(r.source, r.target): (r.hops, " ".join(r.path)) for r in rows}
    assert len(got) == 9
    for pair, (hop_path, _, _) in GOLDEN_ANSWERS.items():
        assert got[pair] == (len(hop_path.split()) - 1, hop_path)


def test_golden_warm_report(spark, golden_dir):
    rows = intro.warm_introductions_report(spark, golden_dir).collect()
    assert len(rows) == 9
    for r in rows:
        hop_path, cost, warm_path = GOLDEN_ANSWERS[(r.source, r.target)]
        assert " ".join(r.hop_path) == hop_path
        assert " ".join(r.warm_path) == warm_path
        assert r.cost == cost
        assert r.cost_hops == len(warm_path.split()) - 1
        assert r.status == f"{r.hops} hops"
        assert r.hop_chain.split("  →  ")[0] == f"{r.source} (Name {r.source})"
    divergent = intro.warm_short_divergence(spark, golden_dir).collect()
    assert [(r.source, r.target) for r in divergent] == [("s1", "c1")]
    assert divergent[0].hop_cost == 4.0 and divergent[0].warm_cost == 3.0


def test_golden_two_hop_bound(spark, golden_dir):
    net = intro.load_network(spark, golden_dir)
    found = cheapest_paths(net.step_costs(), net.sources.select("id"), max_hops=2)
    got = {
        (r.seed, r.id): r.cost
        for r in found.join(net.targets.select("id"), "id", "left_semi").collect()
    }
    assert got == {("s1", "c1"): 4.0, ("s2", "c2"): 3.0, ("s3", "c3"): 6.0}


def test_golden_coverage_and_connectors(spark, golden_dir):
    cov = {r.target: r for r in intro.key_customer_coverage(spark, golden_dir).collect()}
    assert cov["c1"].staff_reach == 3 and cov["c1"].min_hops == 2
    assert cov["c1"].min_cost == 3.0 and cov["c1"].best_staff == "s1"
    assert cov["c2"].min_cost == 3.0 and cov["c2"].best_staff == "s2"
    assert intro.uncovered_key_customers(spark, golden_dir).count() == 0
    leaders = {r.id: r.chains for r in intro.connector_leaderboard(spark, golden_dir).collect()}
    # p4 lies on s1-c2, s2-c1, s2-c2, s3-c1 and s3-c2.
    assert leaders["p4"] == 5


def test_late_improvement_respects_hop_bound(spark):
    e = _edges(spark, [("a", "b", 10.0), ("a", "c", 1.0), ("c", "d", 1.0), ("d", "b", 1.0), ("b", "e", 1.0)])
    seed = spark.createDataFrame([("a",)], "id string")
    for bound, want in ((6, {"b": 3.0, "e": 4.0}), (3, {"b": 3.0, "e": 11.0}), (2, {"b": 10.0, "e": 11.0})):
        got = {r.id: r.cost for r in cheapest_paths(e, seed, max_hops=bound).collect()}
        assert {k: got[k] for k in want} == want


def test_tie_rule_and_all_shortest(spark):
    e = _edges(spark, [("a", "b", 1.0), ("a", "c", 1.0), ("b", "d", 1.0), ("c", "d", 1.0)])
    seed = spark.createDataFrame([("a",)], "id string")
    hop = {r.id: r.path for r in hop_paths(e, seed).collect()}
    assert hop["d"] == ["a", "b", "d"]
    warm = {r.id: r.path for r in cheapest_paths(e, seed).collect()}
    assert warm["d"] == ["a", "b", "d"]
    chains = all_shortest_chains(e, seed, spark.createDataFrame([("d",)], "id string"))
    assert sorted(r.path for r in chains.collect()) == [["a", "b", "d"], ["a", "c", "d"]]


def test_chain_bound(spark):
    nodes = [f"n{i}" for i in range(8)]
    e = _edges(spark, [(a, b, 1.0) for a, b in zip(nodes, nodes[1:])])
    seed = spark.createDataFrame([("n0",)], "id string")
    hop = {r.id: r.hops for r in hop_paths(e, seed).collect()}
    assert hop["n6"] == 6 and "n7" not in hop
    assert "n7" not in {r.id for r in cheapest_paths(e, seed).collect()}


def test_empty_sources(spark):
    e = _edges(spark, [("a", "b", 1.0)])
    none = spark.createDataFrame([], "id string")
    assert hop_paths(e, none).count() == 0
    assert cheapest_paths(e, none).count() == 0
    assert all_shortest_chains(e, none, none).count() == 0


def _random_graph(rng, n, m):
    names = [f"v{i:02d}" for i in range(n)]
    edges = set()
    while len(edges) < m:
        a, b = rng.sample(names, 2)
        edges.add((a, b, float(rng.randint(1, 5))))
    return names, sorted(edges)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_searches_match_brute_force(spark, seed):
    rng = random.Random(seed)
    names, edges = _random_graph(rng, 12, 22)
    sym = edges + [(b, a, c) for a, b, c in edges]
    adj = brute.adjacency(sym)
    sources = rng.sample(names, 3)
    e = _edges(spark, sym)
    seeds = spark.createDataFrame([(s,) for s in sources], "id string")
    for bound in (2, 6):
        got_hop = {(r.seed, r.id): (r.hops, r.path) for r in hop_paths(e, seeds, bound, symmetric=True).collect()}
        got_cost = {(r.seed, r.id): (r.cost, r.hops, r.path) for r in cheapest_paths(e, seeds, max_hops=bound).collect()}
        want_hop, want_cost = {}, {}
        for s in sources:
            for t, v in brute.best_hop_paths(adj, s, bound).items():
                want_hop[(s, t)] = v
            for t, v in brute.best_cost_paths(adj, s, bound).items():
                want_cost[(s, t)] = v
        assert got_hop == want_hop
        assert got_cost == want_cost


@pytest.mark.parametrize("seed", [4, 5])
def test_backward_search_keeps_tie_rule(spark, seed):
    rng = random.Random(seed)
    names, edges = _random_graph(rng, 10, 18)
    sym = edges + [(b, a, c) for a, b, c in edges]
    adj = brute.adjacency(sym)
    e = _edges(spark, sym)
    target = names[0]
    seeds = spark.createDataFrame([(target,)], "id string")
    got = {r.id: (r.cost, r.hops, r.path) for r in cheapest_paths(e, seeds, backward=True).collect()}
    for s in names:
        want = brute.best_cost_paths(adj, s, 6).get(target)
        assert got.get(s) == want
    got_hop = {r.id: (r.hops, r.path) for r in hop_paths(e, seeds, backward=True, symmetric=True).collect()}
    for s in names:
        assert got_hop.get(s) == brute.best_hop_paths(adj, s, 6).get(target)


def test_all_shortest_chains_counts_parallel_edges(spark):
    e = spark.createDataFrame(
        [("a", "b", "X", 1), ("a", "b", "Y", 2), ("b", "c", "X", 1), ("a", "d", "X", 1), ("d", "c", "X", 1)],
        "src string, dst string, rel string, strength int",
    )
    out = all_shortest_chains(
        e, spark.createDataFrame([("a",)], "id string"), spark.createDataFrame([("c",)], "id string"),
        props=("rel", "strength"),
    ).collect()
    assert sorted((r.path, r.rels) for r in out) == [
        (["a", "b", "c"], ["X", "X"]), (["a", "b", "c"], ["Y", "X"]), (["a", "d", "c"], ["X", "X"]),
    ]
    both = all_shortest_chains(
        e, spark.createDataFrame([("a",)], "id string"), spark.createDataFrame([("a",)], "id string"),
        props=("rel", "strength"),
    ).collect()
    assert [(r.hops, r.path, r.rels) for r in both] == [(0, ["a"], [])]


def test_hot_keys_are_split_without_changing_results(spark, data_root):
    from relgraph.operators.skew import HOT_ROWS_CONF
    from tests.oracle import duck, rows_of_spark, rows_of_sql

    rng = random.Random(21)
    names, edges = _random_graph(rng, 12, 30)
    hub_edges = [("v00", n, 1.0) for n in names[1:]]
    sym = edges + hub_edges
    sym = sym + [(b, a, c) for a, b, c in sym]
    adj = brute.adjacency(sym)
    e = _edges(spark, sym)
    seeds = spark.createDataFrame([(s,) for s in names[:4]], "id string")
    spark.conf.set(HOT_ROWS_CONF, "3")
    try:
        got = {(r.seed, r.id): (r.cost, r.hops, r.path) for r in cheapest_paths(e, seeds).collect()}
        got_hop = {(r.seed, r.id): (r.hops, r.path) for r in hop_paths(e, seeds, symmetric=True).collect()}
        folder = f"{data_root}/sf0.001"
        introducers = rows_of_spark(intro.direct_introducers(spark, folder))
    finally:
        spark.conf.unset(HOT_ROWS_CONF)
    want = {(s, t): v for s in names[:4] for t, v in brute.best_cost_paths(adj, s, 6).items()}
    want_hop = {(s, t): v for s in names[:4] for t, v in brute.best_hop_paths(adj, s, 6).items()}
    assert got == want
    assert got_hop == want_hop
    assert introducers == rows_of_sql(duck(folder), intro.DIRECT_INTRODUCERS_SQL)


@pytest.mark.parametrize("seed", [41, 42])
def test_fused_search_matches_both_searches(spark, seed):
    from relgraph.operators.search import hop_and_cheapest_paths

    rng = random.Random(seed)
    names, edges = _random_graph(rng, 12, 24)
    sym = edges + [(b, a, c) for a, b, c in edges]
    adj = brute.adjacency(sym)
    sources = rng.sample(names, 3)
    e = _edges(spark, sym)
    seeds = spark.createDataFrame([(s,) for s in sources], "id string")
    for backward in (False, True):
        got = {
            (r.seed, r.id): ((r.hops, r.hop_path), (r.cost, r.cost_hops, r.cost_path))
            for r in hop_and_cheapest_paths(e, seeds, backward=backward).collect()
        }
        want = {}
        for s in sources:
            for t in names:
                # Forward paths run seed -> vertex; backward paths run vertex -> seed,
                # which on a symmetric graph are the best paths from that vertex.
                frm, to = (s, t) if not backward else (t, s)
                hop = brute.best_hop_paths(adj, frm, 6).get(to)
                warm = brute.best_cost_paths(adj, frm, 6).get(to)
                if hop is not None:
                    want[(s, t)] = (hop, warm)
        assert got == want


def test_a_hub_gets_buckets_for_all_searches_that_meet_it(spark):
    from relgraph.operators.skew import hot_keys

    ties = spark.createDataFrame([("hub", i) for i in range(500)] + [("leaf", 1)], "src string, dst long")
    assert [tuple(r) for r in hot_keys(ties, "src", 1000).collect()] == []
    assert [tuple(r) for r in hot_keys(ties, "src", 1000, rows_per_match=600).collect()] == [("hub", 300)]


def test_splitting_every_key_gives_the_same_answers(spark):
    from relgraph.operators.pagerank import pagerank
    from relgraph.operators.search import hop_and_cheapest_paths
    from relgraph.operators.skew import HOT_ROWS_CONF

    rng = random.Random(51)
    names, edges = _random_graph(rng, 12, 24)
    sym = edges + [(b, a, c) for a, b, c in edges]
    adj = brute.adjacency(sym)
    e = _edges(spark, sym)
    sources = names[:3]
    seeds = spark.createDataFrame([(s,) for s in sources], "id string")
    spark.conf.set(HOT_ROWS_CONF, "1")
    try:
        cost = {(r.seed, r.id): (r.cost, r.hops, r.path) for r in cheapest_paths(e, seeds).collect()}
        fused = {(r.seed, r.id): (r.hops, r.hop_path) for r in hop_and_cheapest_paths(e, seeds).collect()}
        ranks = {r.id: r.pagerank for r in pagerank(
            spark.createDataFrame([(n,) for n in names], "id string"),
            e.select("src", "dst").distinct(),
        ).collect()}
    finally:
        spark.conf.unset(HOT_ROWS_CONF)
    assert cost == {(s, t): v for s in sources for t, v in brute.best_cost_paths(adj, s, 6).items()}
    assert fused == {(s, t): v for s in sources for t, v in brute.best_hop_paths(adj, s, 6).items()}
    want = brute.pagerank(names, sorted({(a, b) for a, b, _ in sym}))
    assert all(abs(ranks[k] - want[k]) < 1e-9 for k in want)


@pytest.mark.parametrize("seed", [61, 62])
def test_pruning_to_ends_keeps_end_rows_exact(spark, seed):
    from relgraph.operators.search import hop_and_cheapest_paths

    rng = random.Random(seed)
    names, edges = _random_graph(rng, 14, 20)
    sym = edges + [(b, a, c) for a, b, c in edges]
    adj = brute.adjacency(sym)
    e = _edges(spark, sym)
    sources, ends = names[:3], names[-4:]
    seeds = spark.createDataFrame([(s,) for s in sources], "id string")
    end_df = spark.createDataFrame([(t,) for t in ends], "id string")
    for bound in (3, 6):
        hop = {(r.seed, r.id): (r.hops, r.path)
               for r in hop_paths(e, seeds, bound, symmetric=True, ends=end_df).collect() if r.id in ends}
        cost = {(r.seed, r.id): (r.cost, r.hops, r.path)
                for r in cheapest_paths(e, seeds, max_hops=bound, ends=end_df).collect() if r.id in ends}
        fused = {(r.seed, r.id): ((r.hops, r.hop_path), (r.cost, r.cost_hops, r.cost_path))
                 for r in hop_and_cheapest_paths(e, seeds, max_hops=bound, ends=end_df).collect() if r.id in ends}
        want_hop = {(s, t): v for s in sources for t, v in brute.best_hop_paths(adj, s, bound).items() if t in ends}
        want_cost = {(s, t): v for s in sources for t, v in brute.best_cost_paths(adj, s, bound).items() if t in ends}
        assert hop == want_hop
        assert cost == want_cost
        assert fused == {k: (want_hop[k], want_cost[k]) for k in want_hop}
