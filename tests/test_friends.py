"""Communities, reachable pairs, and tables read from CSV exports."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from relgraph.operators.closure import reachable_pairs
from relgraph.operators.communities import _wishes, communities, modularity
from relgraph.plans import friends, organisation, social
from relgraph.plans.exports import EXPORTED, ingest_csv_exports
from relgraph.sources.tables import CSV_FORMAT, FORMAT_CONF, SCHEMAS, csv_path, read_csv, read_table, write_csv


def test_two_cliques_with_one_link_are_two_communities(spark):
    clique = lambda ids: [(a, b) for a in ids for b in ids if a < b]
    links = clique(range(1, 7)) + clique(range(11, 17)) + [(6, 11), (3, 3), (2, 1)]
    vertices = spark.createDataFrame([(i,) for i in [*range(1, 7), *range(11, 17), 99]], "id long")
    found = communities(vertices, spark.createDataFrame(links, "src long, dst long"))
    assert {r.id: r.community for r in found.collect()} == {
        **{i: 1 for i in range(1, 7)}, **{i: 11 for i in range(11, 17)}, 99: 99,
    }
    alone = communities(vertices, spark.createDataFrame([], "src long, dst long"))
    assert all(r.id == r.community for r in alone.collect())


def test_a_turn_asks_half_of_the_vertices_and_shuffles_what_they_hear_once(spark):
    pairs = [(a, b) for a in range(40) for b in range(a) if (a * b + a) % 7 == 0]
    near = {v: {a + b - v for a, b in pairs if v in (a, b)} for v in range(40)}
    near = {v: others for v, others in near.items() if others}
    group, total = {v: v % 5 for v in near}, float(2 * len(pairs))
    links = spark.createDataFrame([(a, b, 1.0) for v in near for a, b in [(v, o) for o in near[v]]], "src long, dst long, w double")
    state = spark.createDataFrame([(v, float(len(near[v])), group[v]) for v in near], "id long, k double, c long")
    asked = set()
    for turn in (1, 2):
        wishes = _wishes(links, state, total, turn)
        rows = wishes.collect()
        assert 0 < len(rows) < len(near)
        for r in rows:
            gain = {
                c: sum(group[o] == c for o in near[r.id]) - r.k * sum(len(near[o]) for o in near if group[o] == c and o != r.id) / total
                for c in {group[o] for o in near[r.id]} | {r.c}
            }
            assert r.c == group[r.id] and gain[r.best] == pytest.approx(max(gain.values()))
        asked.add(frozenset(r.id for r in rows))
        plan = wishes._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("RepartitionByExpression") + plan.count("REPARTITION_BY_COL") == 1
    assert len(asked) == 2


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_member_communities_are_as_close_knit_as_cities(spark, data_root, size):
    folder = f"{data_root}/{size}"
    g = social.load_social(spark, folder)
    pairs = friends.friend_pairs(g)
    found = friends.member_communities(spark, folder)
    assert found.count() == g.members.count()
    assert found.groupBy("community").agg(F.min("id").alias("least")).where("least <> community").isEmpty()
    cities = g.members.select("id", F.coalesce("city", F.lit("(unknown)")).alias("community"))
    assert modularity(pairs, found) >= max(0, 0.9 * modularity(pairs, cities))


def test_reachable_pairs_follow_chains_and_circles(spark):
    edges = [(i, i + 1) for i in range(1, 12)] + [(20, 21), (21, 22), (22, 20), (22, 5), (7, 7), (1, 2)]
    want = set()
    for start in {a for a, _ in edges}:
        todo, seen = [start], set()
        while todo:
            at = todo.pop()
            new = {b for a, b in edges if a == at} - seen
            seen |= new
            todo += new
        want |= {(start, x) for x in seen if x != start}
    found = [tuple(r) for r in reachable_pairs(spark.createDataFrame(edges, "src long, dst long")).collect()]
    assert len(found) == len(want) and set(found) == want


@pytest.fixture(scope="module")
def exports(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("exports"))
    for name in EXPORTED:
        write_csv(read_table(spark, f"{data_root}/odd", name), csv_path(folder, name))
    return folder


def test_exports_become_the_same_tables(spark, data_root, exports, scratch):
    profile = {(r.table_name, r.column_name): r for r in ingest_csv_exports(spark, exports, f"{scratch}/out").collect()}
    for name in EXPORTED:
        source, saved = read_table(spark, f"{data_root}/odd", name), read_table(spark, f"{scratch}/out", name)
        assert saved.dtypes == source.dtypes
        assert saved.exceptAll(source).isEmpty() and source.exceptAll(saved).isEmpty()
        assert {profile[name, c].rows for c in source.columns} == {source.count()}
        assert profile[name, source.columns[1]].distinct_values == source.select(source.columns[1]).dropna().distinct().count()
    with pytest.raises(AnalysisException):
        ingest_csv_exports(spark, f"{scratch}/nothing")


def test_csv_keeps_unusual_text(spark, scratch):
    # Made-up names with everything that CSV treats specially.
    names = ["", None, " x ", 'q"u,o"te', "a\nb\r\nc\rd", "\\N", '\\"', '""', "ends\\", "\t", "é", "#c"]
    rows = spark.createDataFrame([(i, n, None, n) for i, n in enumerate(names)], "id long, name string, age int, city string")
    write_csv(rows, csv_path(scratch, "members"))
    spark.conf.set(FORMAT_CONF, "csv")
    try:
        assert sorted(read_table(spark, scratch, "members").collect()) == sorted(rows.collect())
    finally:
        spark.conf.unset(FORMAT_CONF)


def test_csv_columns_bind_by_name(spark, scratch):
    rows = spark.createDataFrame([(1, "Ann", 30, "Ulm"), (2, None, None, "Bonn")], "id long, name string, age int, city string")
    schema = SCHEMAS["members"]
    swapped = write_csv(rows.select("city", "id", F.lit("x").alias("extra"), "name", "age"), f"{scratch}/swapped")
    assert sorted(read_csv(spark, swapped, schema).collect()) == sorted(rows.collect())
    with pytest.raises(AnalysisException):
        read_csv(spark, write_csv(rows.drop("age"), f"{scratch}/short"), schema)
    rows.select("name", "id", "age", "city").write.mode("append").options(**CSV_FORMAT).csv(swapped)
    with pytest.raises(Exception, match="CSV header"):
        read_csv(spark, swapped, schema).collect()


def test_queries_read_csv_folders(spark, data_root, exports):
    want = sorted(map(tuple, organisation.org_undirected_edges(spark, f"{data_root}/odd").collect()), key=repr)
    spark.conf.set(FORMAT_CONF, "csv")
    try:
        got = sorted(map(tuple, organisation.org_undirected_edges(spark, exports).collect()), key=repr)
    finally:
        spark.conf.unset(FORMAT_CONF)
    assert got == want
