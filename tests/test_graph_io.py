from pyspark.sql import functions as F

from relgraph.graph import Graph
from relgraph.operators.messages import aggregate_messages
from relgraph.sources.tables import SCHEMAS, read_back, read_csv, write_csv, write_parquet


def _graph(spark):
    v = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, name string")
    e = spark.createDataFrame([(1, 2, 0.5), (2, 3, 0.7), (3, 9, 0.1), (1, 2, 0.9)], "src long, dst long, w double")
    return Graph(v, e)


def test_dangling_edges_undirected_and_triplets(spark):
    g = _graph(spark).without_dangling_edges()
    assert g.edges.count() == 3
    both = g.undirected()
    assert both.edges.count() == 6
    assert both.edges.join(
        both.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")), ["src", "dst"], "left_anti"
    ).count() == 0
    t = {(r.src.name, r.dst.name, r.edge.w) for r in g.triplets().collect()}
    assert t == {("a", "b", 0.5), ("b", "c", 0.7), ("a", "b", 0.9)}


def test_aggregate_messages_min_struct(spark):
    g = _graph(spark).without_dangling_edges()
    out = aggregate_messages(
        g,
        F.min("msg").alias("best"),
        to_dst=F.struct(F.col("edge.w").alias("w"), F.col("src.name").alias("from")),
    )
    got = {r.id: (r.best.w, r.best["from"]) for r in out.collect()}
    assert got == {2: (0.5, "a"), 3: (0.7, "b")}
    both = aggregate_messages(g, F.count("msg").alias("n"), to_src=F.lit(1), to_dst=F.lit(1))
    assert {r.id: r.n for r in both.collect()} == {1: 2, 2: 3, 3: 1}


def test_csv_with_declared_schema(spark, scratch):
    path = f"{scratch}/friendships.csv"
    with open(path, "w") as f:
        # Made-up rows; the third has a malformed weight and the fourth a bad date.
        f.write("src_id,dst_id,since,weight\n1,2,2020-01-02,0.5\n2,3,2021-05-06,0.25\n3,1,2022-01-01,heavy\n4,1,notadate,0.1\n")
    df = read_csv(spark, path, SCHEMAS["friendships"])
    rows = sorted(df.collect())
    assert [r.src_id for r in rows] == [1, 2, 3, 4]
    assert rows[2].weight is None and rows[3].since is None
    assert df.schema == SCHEMAS["friendships"]
    out = write_csv(df, f"{scratch}/copy")
    assert read_csv(spark, out, SCHEMAS["friendships"]).count() == 4


def test_parquet_round_trip_reports_rows_and_schema(spark, scratch):
    df = spark.createDataFrame([(1, "x"), (2, None)], "id long, city string")
    path = write_parquet(df, f"{scratch}/t")
    rows, schema = read_back(spark, path)
    assert rows == 2 and [f.name for f in schema.fields] == ["id", "city"]


def test_messages_that_read_one_end_do_not_look_up_the_other(spark):
    senders = spark.createDataFrame([(1, 5), (2, 7)], "id long, v long")
    edges = spark.createDataFrame([(1, 3), (2, 3), (3, 1)], "src long, dst long")
    out = aggregate_messages(Graph(senders, edges), F.sum("msg").alias("v"), to_dst=F.col("src.v"), reads=("src",))
    assert [tuple(r) for r in out.collect()] == [(3, 12)]
