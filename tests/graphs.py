"""Small graphs built by the tests, written as tables the queries can read."""

from __future__ import annotations

from pyspark.sql import SparkSession

# A 17-node introductions network: three staff, three KEY customers, seven
# people and four shared contexts, joined by 24 ties with costs 1-5.
GOLDEN_NODES = [
    ("s1", "STAFF"), ("s2", "STAFF"), ("s3", "STAFF"),
    ("c1", "CUSTOMER"), ("c2", "CUSTOMER"), ("c3", "CUSTOMER"),
    ("p1", "PERSON"), ("p2", "PERSON"), ("p3", "PERSON"), ("p4", "PERSON"),
    ("p5", "PERSON"), ("p6", "PERSON"), ("p7", "PERSON"),
    ("o1", "SCHOOL"), ("o2", "COMPANY"), ("o3", "EVENT"), ("o4", "COMPANY"),
]
GOLDEN_TIES = [
    ("s1", "p1", "COLLEAGUE", 1), ("p1", "p6", "COLLEAGUE", 1), ("p4", "c2", "COLLEAGUE", 1),
    ("p7", "c3", "COLLEAGUE", 2),
    ("s2", "p4", "EX_COLLEAGUE", 2), ("s2", "o2", "EX_COLLEAGUE", 2), ("p3", "o2", "EX_COLLEAGUE", 2),
    ("p4", "p6", "EX_COLLEAGUE", 2), ("p5", "p4", "EX_COLLEAGUE", 3),
    ("s1", "p2", "ALUMNI", 2), ("s1", "o1", "ALUMNI", 2), ("p2", "o1", "ALUMNI", 2),
    ("o1", "c1", "ALUMNI", 2),
    ("s3", "p5", "MET_AT", 3), ("s3", "o3", "MET_AT", 3), ("p5", "o3", "MET_AT", 3),
    ("o3", "c3", "MET_AT", 3), ("p3", "o3", "MET_AT", 3),
    ("p6", "c1", "BOARD", 1), ("o4", "c1", "BOARD", 1), ("p6", "o4", "BOARD", 1),
    ("s2", "p3", "FRIEND", 1), ("p2", "p7", "FRIEND", 2), ("p5", "p7", "FRIEND", 2),
]
# Published answers: fewest-hop chain and cheapest chain for every staff / KEY pair.
GOLDEN_ANSWERS = {
    ("s1", "c1"): ("s1 o1 c1", 3, "s1 p1 p6 c1"),
    ("s1", "c2"): ("s1 p1 p6 p4 c2", 5, "s1 p1 p6 p4 c2"),
    ("s1", "c3"): ("s1 p2 p7 c3", 6, "s1 p2 p7 c3"),
    ("s2", "c1"): ("s2 p4 p6 c1", 5, "s2 p4 p6 c1"),
    ("s2", "c2"): ("s2 p4 c2", 3, "s2 p4 c2"),
    ("s2", "c3"): ("s2 p3 o3 c3", 7, "s2 p3 o3 c3"),
    ("s3", "c1"): ("s3 p5 p4 p6 c1", 9, "s3 p5 p4 p6 c1"),
    ("s3", "c2"): ("s3 p5 p4 c2", 7, "s3 p5 p4 c2"),
    ("s3", "c3"): ("s3 o3 c3", 6, "s3 o3 c3"),
}


def write_intro_tables(spark: SparkSession, folder: str, nodes, ties) -> str:
    """Write ``intro_nodes`` and ``intro_ties`` tables; names are made up from ids."""
    node_rows = [
        (i, f"Name {i}", t, "KEY" if t == "CUSTOMER" else None) for i, t in nodes
    ]
    spark.createDataFrame(node_rows, "id string, name string, type string, priority string") \
        .write.mode("overwrite").parquet(f"{folder}/intro_nodes.parquet")
    spark.createDataFrame(ties, "src string, dst string, rel string, strength int") \
        .write.mode("overwrite").parquet(f"{folder}/intro_ties.parquet")
    return folder
