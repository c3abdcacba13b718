"""One row per pair of two key sets, for results that list every pair.

Some reports return a row for every (source, target) pair, reached or not.
The pair list is built as a block grid: each side is cut into hash blocks,
left rows are copied once per right block and right rows once per left
block, and an equi-join on the block coordinates gives each task one cell
of the grid. Neither side is sent whole to every task, and every cell holds
about the same share of the pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_grid(left: DataFrame, right: DataFrame, cells: int | None = None) -> DataFrame:
    """All pairs of ``left`` and ``right`` rows (columns of both must differ)."""
    spark = left.sparkSession
    if cells is None:
        cells = int(spark.conf.get("spark.sql.shuffle.partitions"))
    side = max(1, int(math.isqrt(max(1, cells))))
    l_block = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(side))
    r_block = F.pmod(F.xxhash64(*[F.col(c) for c in right.columns]), F.lit(side))
    lx = left.select(
        "*", l_block.alias("_row"), F.explode(F.sequence(F.lit(0), F.lit(side - 1))).alias("_col")
    )
    rx = right.select(
        "*", r_block.alias("_col"), F.explode(F.sequence(F.lit(0), F.lit(side - 1))).alias("_row")
    )
    return lx.join(rx, ["_row", "_col"]).drop("_row", "_col")


# Right keys that share one block of pairs_except.
BLOCK_KEYS = 512
# Pairs that one task of pairs_except makes, unless there are few.
TASK_PAIRS = 5_000_000


def pairs_except(left: DataFrame, right: DataFrame, excluded: DataFrame, block_keys: int = BLOCK_KEYS) -> DataFrame:
    """All pairs of two key columns without the ``excluded`` ones, which has both columns.

    Only a row for each left key and block of right keys is shuffled, with the
    few keys that it excludes. The pairs are made where they are written.
    """
    (l,), (r,) = left.columns, right.columns
    keys = right.count()
    n = keys // block_keys + 1
    # The shuffled rows are few and small, so the number of tasks follows from the pairs.
    tasks = max(int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), left.count() * keys // TASK_PAIRS)
    block = F.pmod(F.xxhash64(r), F.lit(n)).alias("_block")
    blocks = right.groupBy(block).agg(F.sort_array(F.collect_list(r)).alias("_keys"))
    without = excluded.groupBy(l, block).agg(F.collect_set(r).alias("_without"))
    cells = pair_grid(left, blocks.select("_block")).join(without, [l, "_block"], "left")
    # The rows of a block follow each other, so its keys repeat in the files and compress well.
    cells = cells.repartitionByRange(tasks, "_block", l).sortWithinPartitions("_block", l)
    kept = F.when(F.col("_without").isNull(), F.col("_keys")).otherwise(
        F.filter("_keys", lambda k: ~F.array_contains("_without", k))
    )
    return cells.join(blocks, "_block").select(l, F.explode(kept).alias(r))
