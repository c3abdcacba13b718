"""Erasing people who withdrew all consent from the introductions network and its feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.runtime import work_path
from relgraph.sources.tables import read_table, table_path

ALL_CONSENT = "ALL"
# Columns of each table that name a person or context.
PERSON_COLUMNS = {
    "intro_nodes": ["id"],
    "intro_ties": ["src", "dst"],
    "interactions": ["src", "dst"],
    "intro_outcomes": ["requester_id", "introducer_id", "target_id"],
}


def without_ids(df: DataFrame, columns: list[str], ids: DataFrame) -> DataFrame:
    """Rows of ``df`` in which none of ``columns`` holds one of ``ids``; repeated rows stay."""
    kept = df
    for c in columns:
        kept = kept.join(ids.select(F.col("id").alias(c)), c, "left_anti")
    return kept.select(*df.columns)


def opt_out_erasure(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the network's tables without erased people and count the rows removed from each.

    An id is erased once any of its opt-outs has the scope ``ALL``. The tables
    go to ``out_dir`` under their own names, so every query can read that folder
    next; a table that is there already is an error. Each written table is
    searched for erased ids before anything is reported.
    """
    out_dir = out_dir or work_path(spark, "erased")
    erased = (
        read_table(spark, data_dir, "opt_outs").where(F.col("scope") == ALL_CONSENT)
        .select(F.col("node_id").alias("id")).distinct()
    )
    rows = []
    for name, columns in PERSON_COLUMNS.items():
        table = read_table(spark, data_dir, name)
        without_ids(table, columns, erased).write.parquet(table_path(out_dir, name))
        saved = spark.read.schema(table.schema).parquet(table_path(out_dir, name))
        before, left = table.count(), saved.count()
        if without_ids(saved, columns, erased).count() != left:
            raise RuntimeError(f"{name} still holds erased ids")
        rows.append((name, before, before - left, left))
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_removed long, rows_left long")


OPT_OUT_ERASURE_SQL = """
WITH x AS (SELECT DISTINCT node_id AS id FROM opt_outs WHERE scope = 'ALL'),
t AS (
    SELECT 'intro_nodes' AS table_name, id IN (FROM x) AS gone FROM intro_nodes
    UNION ALL SELECT 'intro_ties', src IN (FROM x) OR dst IN (FROM x) FROM intro_ties
    UNION ALL SELECT 'interactions', src IN (FROM x) OR dst IN (FROM x) FROM interactions
    UNION ALL SELECT 'intro_outcomes',
        requester_id IN (FROM x) OR introducer_id IN (FROM x) OR target_id IN (FROM x) FROM intro_outcomes)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (gone) AS rows_removed,
       count(*) FILTER (NOT gone) AS rows_left
FROM t GROUP BY table_name
"""
