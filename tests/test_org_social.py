from pyspark.sql import functions as F

from relgraph.plans import organisation as org
from relgraph.plans import social


def _write_org(spark, folder):
    spark.createDataFrame(
        [(1, "Ann", "r", "Sales", "X"), (2, "Bob", "r", "Sales", "X")],
        "staff_id long, name string, role string, department string, city string",
    ).write.parquet(f"{folder}/staff.parquet")
    spark.createDataFrame(
        [(1, None, "SMB", "i", "X", "KEY")],
        "customer_id long, name string, segment string, industry string, city string, priority string",
    ).write.parquet(f"{folder}/accounts.parquet")
    spark.createDataFrame(
        [(1, "Staff", 2, "Staff", "REPORTS_TO", 0.5), (1, "Customer", 2, "Staff", "MET", 0.4),
         (7, "Vendor", 1, "Staff", "MET", 0.3)],
        "src_id long, src_type string, dst_id long, dst_type string, rel_type string, strength double",
    ).write.parquet(f"{folder}/connections.parquet")
    return folder


def test_typed_ids_and_unnamed_vertex(spark, scratch):
    d = _write_org(spark, scratch)
    assert org.org_typed_vertices(spark, d).count() == 3
    assert org.org_typed_edges(spark, d).count() == 2
    chains = org.introduction_paths_report(spark, d).collect()
    assert [(r.staff_id, r.customer_id, r.hops) for r in chains] == [(1, 1, 2)]
    assert chains[0].path_nodes == ["Staff:Ann", "Staff:Bob", "Customer:?"]
    reasons = {r.reason for r in org.connection_quarantine(spark, d).collect()}
    assert reasons == {"unknown_type"}


def test_org_store_load_is_repeatable(spark, scratch):
    d = _write_org(spark, f"{scratch}/tables")
    first = sorted(map(tuple, org.store_org_graph(spark, d, f"{scratch}/store").collect()))
    second = sorted(map(tuple, org.store_org_graph(spark, d, f"{scratch}/store").collect()))
    assert first == second and len(first) == 2


def test_social_report_writes_every_table(spark, data_root, scratch):
    report = social.write_social_network_report(spark, f"{data_root}/odd", scratch)
    assert set(report.tables) == {"pagerank", "components", "triangles", "top_influencers"}
    assert report.top_influencers.count() == 25
    n_members = spark.read.parquet(f"{data_root}/odd/members.parquet").select("id").distinct().count()
    assert report.tables["pagerank"][0] == n_members
    sizes = spark.read.parquet(f"{scratch}/components").agg(F.sum("size")).first()[0]
    assert sizes == n_members
