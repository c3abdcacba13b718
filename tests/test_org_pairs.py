"""Staff-account pairs of the organisation network that are counted or listed without searching each."""

import pytest

from relgraph.operators.pairs import pairs_except
from relgraph.plans import organisation as org


@pytest.fixture(scope="module")
def org_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("org"))
    tables = {
        "staff": ([(1, "Ann", "Sales"), (2, "Bo", None), (3, "Cy", "Sales")], "staff_id long, name string, department string"),
        "accounts": ([(1, "One", "SMB", "KEY"), (2, "Two", None, None), (3, "Three", "SMB", None)],
                     "customer_id long, name string, segment string, priority string"),
        "connections": ([(1, "Staff", 1, "Customer"), (2, "Staff", 1, "Staff"), (1, "Customer", 2, "Customer")],
                        "src_id long, src_type string, dst_id long, dst_type string"),
    }
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema)
        if name == "connections":
            df = df.selectExpr("*", "'MET' as rel_type", "1.0d as strength")
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_department_reach_is_counted_without_a_row_for_each_pair(spark, org_dir, monkeypatch):
    monkeypatch.setattr(org, "hop_paths", None)
    got = {(r.department, r.segment): (r.pairs, r.min_hops, r.avg_hops) for r in org.department_segment_reach(spark, org_dir).collect()}
    assert got == {("Sales", None): (1, 2, 2.0), (None, "SMB"): (1, 2, 2.0), (None, None): (1, 3, 3.0)}


def test_pairs_except_keeps_repeats_and_leaves_out_only_what_is_excluded(spark):
    left = spark.createDataFrame([(i,) for i in (1, 2, 2)], "a long")
    right = spark.createDataFrame([(i,) for i in (*range(10), 9)], "b long")
    excluded = spark.createDataFrame([(2, 3), (2, 9), (7, 1)], "a long, b long")
    got = sorted(tuple(r) for r in pairs_except(left, right, excluded, block_keys=3).collect())
    assert got == sorted((a, b) for a in (1, 2, 2) for b in (*range(10), 9) if (a, b) not in {(2, 3), (2, 9)})
