"""Taking in CSV exports of the social and organisation networks as typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.runtime import work_path
from relgraph.sources.tables import SCHEMAS, csv_path, read_csv, table_path

EXPORTED = ("members", "friendships", "staff", "accounts", "connections")


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """``table_name, column_name, data_type, rows, nulls, distinct_values`` for each column."""
    counts = df.agg(
        F.count("*").alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in df.columns],
        *[F.count_distinct(c).alias(f"distinct_{c}") for c in df.columns],
    )
    return counts.select(F.inline(F.array(*[
        F.struct(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"),
            F.col("rows"), F.col(f"nulls_{c}").alias("nulls"), F.col(f"distinct_{c}").alias("distinct_values"),
        )
        for c, kind in df.dtypes
    ])))


def ingest_csv_exports(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the exports below ``csv_dir`` as typed Parquet tables and profile what was stored.

    Each table is a folder ``<name>.csv`` of headed files. A missing folder, or a
    cell that doesn't fit its column's declared type, is an error. All rows are
    kept, repeated ones too. A table that ``out_dir`` holds already is an error.
    """
    out_dir = out_dir or work_path(spark, "exports")
    exports = {name: read_csv(spark, csv_path(csv_dir, name), SCHEMAS[name], "FAILFAST") for name in EXPORTED}
    for name, rows in exports.items():
        rows.write.parquet(table_path(out_dir, name))
    saved = [column_profile(spark.read.parquet(table_path(out_dir, name)), name) for name in EXPORTED]
    return reduce(DataFrame.unionByName, saved)
