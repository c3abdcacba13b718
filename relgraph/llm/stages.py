"""Helpers the corpus operations share: tables kept between steps, and row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.runtime import work_path
from relgraph.sources.tables import read_table

ROWS_PER_BUCKET = 200_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def keep(df: DataFrame, name: str, options: dict[str, object] | None = None) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and return it as read back.

    Later steps read the files instead of computing ``df`` again, whichever
    executors are lost meanwhile. ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: list[str], order: list[str], rows: int, name: str = "rank",
             weight: Column | None = None, bucket: Column | None = None) -> DataFrame:
    """Add ``name``: each row's place from 0 within its group, in one fixed order.

    Every group is cut by a hash of ``order`` into buckets of about
    ``ROWS_PER_BUCKET`` rows (``rows`` is the row count of ``df``), so a group
    that holds most rows is still counted by many tasks. ``order`` has to tell
    rows apart; rows equal in it get different places all the same. With
    ``weight``, the place is the sum of the weights before the row. ``bucket``
    replaces the hash where rows already have a part that ascends with their
    order, such as the file they stand in.
    """
    from pyspark.sql import Window

    if bucket is None:
        bucket = F.pmod(F.xxhash64(*order), F.lit(max(1, -(-rows // ROWS_PER_BUCKET)))).cast("int")
    df = df.withColumn("_bucket", bucket)
    size = F.lit(1) if weight is None else weight
    sums = df.groupBy(*group, "_bucket").agg(F.sum(size).alias("_size"))
    through = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*group, "_bucket", F.coalesce(F.sum("_size").over(through), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, "_bucket").orderBy(*order)
    if weight is None:
        place = F.row_number().over(within).cast("long") - 1
    else:
        place = F.coalesce(F.sum(weight).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        df.withColumn("_place", place)
        .join(before, [*group, "_bucket"])
        .withColumn(name, (F.col("_place") + F.col("_before")).cast("long"))
        .drop("_place", "_before", "_bucket")
    )
