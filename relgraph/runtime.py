"""Session-level helpers: the shared work folder and lineage cutting.

Iterative graph operators (searches, PageRank, components) add a join and an
aggregate per round. Each round's state is written with a reliable checkpoint
so that plans stay small and a lost executor only recomputes one round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder for intermediate tables, which all executors have to share.

    It is the session's checkpoint folder, as set by ``spark.checkpoint.dir`` or
    ``setCheckpointDir``; without one, a folder below ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/relgraph-checkpoints")
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/relgraph-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint and return the new frame.

    An eager checkpoint computes the frame once and writes it to the shared
    checkpoint folder in the same job; later reads come from those files and
    survive the loss of an executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table below the shared folder and return it as read back.

    Unlike a checkpoint, the result carries over none of the plan's known
    conditions, which pile up where a loop derives each state from the last.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
