"""A property graph as a pair of DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    """Vertices with an ``id`` column and edges with ``src`` and ``dst``.

    Other columns are properties and ride along untouched. The graph is
    immutable: every method returns a new ``Graph`` or DataFrame.
    """

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_tables(
        cls,
        vertices: DataFrame,
        edges: DataFrame,
        vertex_key: str = "id",
        src_key: str = "src",
        dst_key: str = "dst",
    ) -> "Graph":
        """Pair two tables after renaming their keys to ``id``, ``src``, ``dst``."""
        v = vertices.withColumnRenamed(vertex_key, "id") if vertex_key != "id" else vertices
        e = edges
        if src_key != "src":
            e = e.withColumnRenamed(src_key, "src")
        if dst_key != "dst":
            e = e.withColumnRenamed(dst_key, "dst")
        return cls(v, e)

    def without_dangling_edges(self) -> "Graph":
        """Drop edges whose ends are not vertices (two semi-joins on the key)."""
        ids = self.vertices.select("id")
        e = self.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        e = e.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        return Graph(self.vertices, e.select(*self.edges.columns))

    def undirected(self, distinct: bool = False) -> "Graph":
        """Add the reverse of every edge; optionally keep fully equal rows once."""
        cols = [c for c in self.edges.columns if c not in ("src", "dst")]
        fwd = self.edges.select("src", "dst", *cols)
        rev = self.edges.select(
            F.col("dst").alias("src"), F.col("src").alias("dst"), *cols
        )
        both = fwd.unionByName(rev)
        return Graph(self.vertices, both.distinct() if distinct else both)

    def triplets(self, reads: tuple[str, ...] = ("src", "dst")) -> DataFrame:
        """Every edge with ``src``, ``edge`` and ``dst`` structs of properties.

        An end that is not in ``reads`` has its ``id`` only and isn't looked up
        among the vertices.
        """
        v = self.vertices
        t = self.edges.select(
            F.col("src").alias("_src"), F.col("dst").alias("_dst"),
            F.struct(*self.edges.columns).alias("edge"),
        )
        for end in ("src", "dst"):
            if end in reads:
                t = t.join(v.select(F.col("id").alias(f"_{end}"), F.struct(*v.columns).alias(end)), f"_{end}")
            else:
                t = t.withColumn(end, F.struct(F.col(f"_{end}").alias("id")))
        return t.select("src", "edge", "dst")
