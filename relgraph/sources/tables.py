"""Typed access to the graph tables kept as Parquet or CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMAT_CONF = "relgraph.tables.format"

# Declared column types of the tables this library reads.
SCHEMAS: dict[str, T.StructType] = {
    "members": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
    ]),
    "friendships": T.StructType([
        T.StructField("src_id", T.LongType()),
        T.StructField("dst_id", T.LongType()),
        T.StructField("since", T.DateType()),
        T.StructField("weight", T.DoubleType()),
    ]),
    "staff": T.StructType([
        T.StructField("staff_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("city", T.StringType()),
    ]),
    "accounts": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("priority", T.StringType()),
    ]),
    "connections": T.StructType([
        T.StructField("src_id", T.LongType()),
        T.StructField("src_type", T.StringType()),
        T.StructField("dst_id", T.LongType()),
        T.StructField("dst_type", T.StringType()),
        T.StructField("rel_type", T.StringType()),
        T.StructField("strength", T.DoubleType()),
    ]),
    "intro_nodes": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("priority", T.StringType()),
    ]),
    "intro_ties": T.StructType([
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("rel", T.StringType()),
        T.StructField("strength", T.IntegerType()),
    ]),
    "interactions": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("duration_min", T.IntegerType()),
        T.StructField("subject", T.StringType()),
    ]),
    "member_updates": T.StructType([
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]),
    "opt_outs": T.StructType([
        T.StructField("node_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("scope", T.StringType()),
    ]),
    "intro_outcomes": T.StructType([
        T.StructField("attempt_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("requester_id", T.StringType()),
        T.StructField("introducer_id", T.StringType()),
        T.StructField("target_id", T.StringType()),
        T.StructField("meeting_booked", T.IntegerType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def csv_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.csv"


def read_table(spark: SparkSession, data_dir: str, name: str, typed: bool = False) -> DataFrame:
    """Read the table ``name`` of a folder; ``typed`` applies the declared schema.

    The session setting ``relgraph.tables.format`` says what the folder holds:
    ``parquet`` (the default), or ``csv`` for headed files of declared types.
    """
    if spark.conf.get(FORMAT_CONF, "parquet") == "csv":
        return read_csv(spark, csv_path(data_dir, name), SCHEMAS[name])
    reader = spark.read
    if typed and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


# Quotes inside a value are doubled, and spaces around it belong to it.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Stands for a quoted empty value while a file is read, as Spark would take it for NULL.
_EMPTY = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, mode: str = "PERMISSIVE") -> DataFrame:
    """Read a headed CSV file or folder with a declared schema (no inference).

    Columns bind by the names in the header, in any order; others are ignored. A
    missing column or path raises an error when the read is planned, and a file
    with another header than its neighbours when it is read. Malformed cells become NULL; with the mode ``FAILFAST`` they are
    an error. Text may hold line breaks, so a file is read by one task: large
    exports should be folders of many files. An empty cell is NULL, a quoted
    empty one is empty text.
    """
    reader = spark.read.options(**CSV_FORMAT, multiLine=True, lineSep="\n", emptyValue=_EMPTY, mode=mode, enforceSchema=False)
    declared = {f.name: f for f in schema}
    found = [declared.get(c, T.StructField(c, T.StringType())) for c in reader.csv(path).columns]
    rows = reader.schema(T.StructType(found)).csv(path).select(*declared)
    text = [f.name for f in schema if f.dataType == T.StringType()]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c)) for c in text})


def write_csv(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").options(**CSV_FORMAT).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the Parquet table at ``path`` and return the path."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_back(spark: SparkSession, path: str) -> tuple[int, T.StructType]:
    """Reload a written table and report its row count and schema."""
    df = spark.read.parquet(path)
    return df.count(), df.schema
