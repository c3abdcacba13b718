"""Splitting hot keys in joins where both sides hold many rows per key.

A search expands its frontier along edges with a join on the vertex id. At a
hub, say an event tied to a third of all people, the frontier holds one row
per search that reached it and the edge table one row per neighbour, so the
product would land in a single task. Hot keys are found once from a count
per key; their rows on the large side are spread over ``n`` salt buckets by a
hash of another column, and their rows on the small side are copied once per
bucket. Other keys keep salt 0 and are joined as before.

How many buckets a key gets follows from the rows its join makes, without an
upper limit. Spark chooses by size how the table of hot keys is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relgraph.runtime import cut_lineage

# Joined rows per key above which a key is split, and per bucket of a split key.
DEFAULT_HOT_ROWS = 200_000
HOT_ROWS_CONF = "relgraph.skew.hotKeyRows"


def hot_rows_setting(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))


def hot_keys(df: DataFrame, key: str, hot_rows: int, rows_per_match: int = 1) -> DataFrame:
    """``key, _nb``: keys whose join makes ``hot_rows`` rows or more, and their bucket count.

    Each row of ``df`` meets up to ``rows_per_match`` rows of the other side. A
    key gets no more buckets than it has rows.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("_n"))
    made = F.col("_n") * F.lit(rows_per_match)
    return counts.where((made >= hot_rows) & (F.col("_n") > 1)).select(
        key, F.least(F.col("_n"), F.ceil(made / F.lit(hot_rows))).cast("int").alias("_nb")
    )


class SaltedSide:
    """The large side of a join on ``key``, with its hot keys split into buckets."""

    def __init__(
        self, df: DataFrame, key: str, spread_by: list[str], hot_rows: int | None = None,
        rows_per_match: int = 1,
    ):
        self.key = key
        hot_rows = hot_rows or hot_rows_setting(df)
        hot = cut_lineage(hot_keys(df, key, hot_rows, rows_per_match))
        self.hot = None if hot.isEmpty() else hot
        if self.hot is None:
            self.df = df
        else:
            salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.col("_nb"))
            self.df = cut_lineage(
                df.join(self.hot, key, "left")
                .withColumn("_salt", F.coalesce(salt, F.lit(0)).cast("int"))
                .drop("_nb")
            )

    def join(self, other: DataFrame, other_key: str, how: str = "inner") -> DataFrame:
        """Join ``other`` (the side with few rows per key) on ``other[other_key] == key``."""
        if self.hot is None:
            return other.join(self.df, other[other_key] == self.df[self.key], how)
        hot = self.hot.withColumnRenamed(self.key, "_hk")
        copies = (
            other.join(hot, other[other_key] == hot["_hk"], "left")
            .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_nb"), F.lit(1)) - 1)))
            .drop("_hk", "_nb")
        )
        cond: Column = (copies[other_key] == self.df[self.key]) & (copies["_salt"] == self.df["_salt"])
        joined = copies.join(self.df, cond, how)
        return joined.drop(copies["_salt"]).drop(self.df["_salt"])
