import random

import pytest

from relgraph.operators.components import connected_components
from relgraph.operators.degrees import in_degrees, out_degrees
from relgraph.operators.pagerank import pagerank
from relgraph.operators.triangles import triangle_count
from tests import brute


def _graph(spark, vertices, edges):
    v = spark.createDataFrame([(x,) for x in vertices], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    return v, e


def test_multigraph_counts(spark):
    v, e = _graph(spark, [1, 2, 3, 4], [(1, 2), (1, 2), (2, 1), (2, 3), (3, 1), (1, 1)])
    tri = {r.id: r.triangles for r in triangle_count(v, e).collect()}
    assert tri == {1: 1, 2: 1, 3: 1, 4: 0}
    assert {r.id: r.in_degree for r in in_degrees(e).collect()} == {1: 3, 2: 2, 3: 1}
    assert {r.id: r.out_degree for r in out_degrees(e).collect()} == {1: 3, 2: 2, 3: 1}
    comp = {r.id: r.component for r in connected_components(v, e).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 4}


def test_pagerank_with_sinks(spark):
    v, e = _graph(spark, [1, 2, 3, 4, 5, 6], [(1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (5, 6)])
    got = {r.id: round(r.pagerank, 5) for r in pagerank(v, e).collect()}
    assert got == {1: 1.49962, 2: 1.63357, 3: 1.05152, 4: 0.80321, 5: 0.35511, 6: 0.65696}
    v7, _ = _graph(spark, [1, 2, 3, 4, 5, 6, 7], [])
    got7 = [round(r.pagerank, 5) for r in pagerank(v7, e).orderBy("id").collect()]
    assert got7 == [1.6518, 1.79934, 1.15823, 0.88472, 0.39115, 0.72362, 0.39115]


def test_no_edges(spark):
    v, e = _graph(spark, [1, 2, 3], [])
    assert {r.pagerank for r in pagerank(v, e).collect()} == {1.0}
    assert {r.id: r.component for r in connected_components(v, e).collect()} == {1: 1, 2: 2, 3: 3}
    assert {r.triangles for r in triangle_count(v, e).collect()} == {0}


def test_long_chain_components(spark):
    n = 300
    order = list(range(n))
    random.Random(7).shuffle(order)
    v, e = _graph(spark, order, list(zip(order, order[1:])))
    comp = {r.component for r in connected_components(v, e).collect()}
    assert comp == {0}


@pytest.mark.parametrize("seed", [11, 12])
def test_metrics_match_brute_force(spark, seed):
    rng = random.Random(seed)
    vertices = list(range(40))
    edges = [(rng.choice(vertices[:30]), rng.choice(vertices[:30])) for _ in range(90)]
    v, e = _graph(spark, vertices, edges)
    assert {r.id: r.component for r in connected_components(v, e).collect()} == brute.components(
        vertices, [(a, b) for a, b in edges if a != b]
    )
    assert {r.id: r.triangles for r in triangle_count(v, e).collect()} == brute.triangles(vertices, edges)
    distinct = sorted({(a, b) for a, b in edges if a != b})
    ev = spark.createDataFrame(distinct, "src long, dst long")
    want = brute.pagerank(vertices, distinct)
    got = {r.id: r.pagerank for r in pagerank(v, ev).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    assert abs(sum(got.values()) - len(vertices)) < 1e-6


def test_string_ids_components(spark):
    v = spark.createDataFrame([("b",), ("a",), ("c",), ("z",)], "id string")
    e = spark.createDataFrame([("c", "b"), ("b", "a")], "src string, dst string")
    assert {r.id: r.component for r in connected_components(v, e).collect()} == {
        "a": "a", "b": "a", "c": "a", "z": "z"
    }
