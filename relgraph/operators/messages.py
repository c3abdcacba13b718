"""Message aggregation along edges.

An expression is evaluated on every edge triplet and the values are reduced
per receiving vertex, the building block of vertex-centric algorithms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relgraph.graph import Graph


def aggregate_messages(
    graph: Graph,
    agg: Column,
    to_src: Column | None = None,
    to_dst: Column | None = None,
    by: Column | None = None,
    reads: tuple[str, ...] = ("src", "dst"),
) -> DataFrame:
    """``id`` and the aggregate ``agg`` of the ``msg`` column sent to it.

    ``to_src`` and ``to_dst`` are expressions over the triplet structs
    ``src``, ``edge`` and ``dst``; ``agg`` reads ``F.col("msg")``. Vertices
    that receive nothing get no row. With ``by``, an expression that reads
    ``F.col("msg")`` too, each vertex gets one row for each of its values, which
    are in the column ``by``. ``reads`` names the ends whose properties the
    expressions read; see :meth:`Graph.triplets`.
    """
    if to_src is None and to_dst is None:
        raise ValueError("give to_src, to_dst or both")
    t = graph.triplets(reads)
    parts = []
    if to_dst is not None:
        parts.append(t.select(F.col("dst.id").alias("id"), to_dst.alias("msg")))
    if to_src is not None:
        parts.append(t.select(F.col("src.id").alias("id"), to_src.alias("msg")))
    msgs = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return msgs.groupBy("id", *([] if by is None else [by.alias("by")])).agg(agg)
