"""Core numbers against peeling off the vertex with the fewest neighbours, one by one."""

import random
from collections import defaultdict

from relgraph.operators import cores
from relgraph.operators.cores import core_numbers
from relgraph.plans import friends, social


def peeled(ids, links):
    near = defaultdict(set)
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    core, k, left = {}, 0, {i: set(near[i]) for i in ids}
    while left:
        least = min(left, key=lambda i: len(left[i]))
        k = max(k, len(left[least]))
        core[least] = k
        for other in left.pop(least):
            left[other].discard(least)
    return core


def test_core_numbers_of_random_graphs(spark):
    rng = random.Random(5)
    ids = range(120)
    dense = [(rng.randrange(25), rng.randrange(25)) for _ in range(250)]
    loose = [(min(rng.randrange(120), rng.randrange(120)), rng.randrange(110)) for _ in range(200)]
    chain = [(i, i + 1) for i in range(60, 100)]
    hub = [(7, i) for i in range(30, 110)]
    links = dense + loose + chain + hub + hub[:10]
    found = core_numbers(spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(links, "src long, dst long"))
    assert dict(map(tuple, found.collect())) == peeled(ids, links)


def test_without_links_all_cores_are_empty(spark):
    found = core_numbers(spark.range(3), spark.createDataFrame([], "src long, dst long"))
    assert [tuple(r) for r in found.orderBy("id").collect()] == [(0, 0), (1, 0), (2, 0)]


def test_member_core_numbers(spark, data_root):
    g = social.load_social(spark, f"{data_root}/odd")
    ids = [r["id"] for r in g.members.collect()]
    want = peeled(ids, [tuple(r) for r in g.edges.collect()])
    found = friends.member_core_numbers(spark, f"{data_root}/odd").collect()
    assert len(found) == len(ids) and dict(map(tuple, found)) == want


def test_tables_of_many_rows_are_not_sent_to_every_task(spark, monkeypatch):
    # A path's ends fall one after the other, so there are many rounds.
    links = [(i, i + 1) for i in range(12)] + [(20, 21), (21, 22), (22, 20)]
    joins = []

    def looked_at(df, name):
        joins.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df, name)

    written = cores.written
    monkeypatch.setattr(cores, "written", looked_at)
    monkeypatch.setattr(cores, "LARGE", -1, raising=False)
    ids = {i for link in links for i in link}
    found = core_numbers(spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(links, "src long, dst long"))
    assert dict(map(tuple, found.collect())) == peeled(ids, links)
    assert any("Join" in plan for plan in joins) and not any("BroadcastHashJoin" in plan for plan in joins)
