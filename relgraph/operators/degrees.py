"""In- and out-degrees: edges per vertex, parallel edges counted.

Vertices without edges in that direction get no row. The count is a hash
aggregate with a map-side combine, so a vertex that receives a large share of
all edges adds one partial count per task, not one row per edge, to the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))
