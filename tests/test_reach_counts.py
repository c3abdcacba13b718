import pytest
from relgraph.operators.search import cheapest_starts
from relgraph.plans import introductions as intro
from tests.graphs import GOLDEN_ANSWERS, GOLDEN_NODES, GOLDEN_TIES, write_intro_tables


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return write_intro_tables(spark, str(tmp_path_factory.mktemp("golden")), GOLDEN_NODES, GOLDEN_TIES)


def test_staff_reach_is_counted_without_a_row_for_each_pair(spark, golden_dir, monkeypatch):
    monkeypatch.setattr(intro, "anchor_pair_search", None)
    want = {}
    for (source, _), (hop_path, _, _) in GOLDEN_ANSWERS.items():
        key = source, len(hop_path.split()) - 1
        want[key] = want.get(key, 0) + 1
    assert {(r.source, r.hops): r.targets for r in intro.staff_reach_profile(spark, golden_dir).collect()} == want


def test_coverage_finds_the_best_staff_without_a_row_for_each_pair(spark, golden_dir, monkeypatch):
    monkeypatch.setattr(intro, "anchor_pair_search", None)
    got = {r.target: (r.staff_reach, r.min_hops, r.min_cost, r.best_staff) for r in intro.key_customer_coverage(spark, golden_dir).collect()}
    assert got == {"c1": (3, 2, 3.0, "s1"), "c2": (3, 2, 3.0, "s2"), "c3": (3, 2, 6.0, "s3")}


def test_cheapest_start_keeps_to_the_hop_bound(spark):
    # The cheap way from a has one step too many, so b wins although it costs more.
    steps = [("a", "m", 1.0), ("m", "n", 1.0), ("n", "t", 1.0), ("b", "t", 5.0), ("c", "t", 5.0)]
    edges = spark.createDataFrame(steps, "src string, dst string, cost double")
    starts = spark.createDataFrame([("c",), ("b",), ("a",)], "id string")
    ends = spark.createDataFrame([("t",)], "id string")
    assert [tuple(r) for r in cheapest_starts(edges, starts, max_hops=2, ends=ends).where("id = 't'").collect()] == [("t", 5.0, 1, "b")]
    assert [tuple(r) for r in cheapest_starts(edges, starts, max_hops=3).where("id = 't'").collect()] == [("t", 3.0, 3, "a")]
