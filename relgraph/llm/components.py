"""Connected components of links by alternating large-star and small-star steps.

After Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A
large-star step points every larger neighbour of a vertex to the least of its
neighbourhood, a small-star step does so for the smaller ones. The links turn
into stars within a logarithmic number of rounds. No step gathers the
neighbours of a vertex: it joins them with one least id for each vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.llm.stages import keep


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("v"), F.col("low").alias("n")).union(links.select("low", "high"))
    least = both.groupBy("v").agg(F.min("n").alias("m"))
    return (
        both.where("n > v").join(least, "v")
        .select(F.least("v", "m").alias("low"), F.col("n").alias("high")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("m"))
    others = links.join(least, "high").where("low > m").select(F.col("m").alias("low"), F.col("low").alias("high"))
    return others.union(least.select(F.col("m").alias("low"), "high")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every high end has one low end, which is nobody's high end."""
    if not links.groupBy("high").agg(F.count("*").alias("n")).where("n > 1").isEmpty():
        return False
    return links.join(links.select(F.col("high").alias("low")), "low", "left_semi").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``high, low``: for each linked id but the least of its component, that least id.

    ``links`` has ids ``low < high``; ids without a link do not appear.
    """
    links = keep(links.select("low", "high").distinct(), "links")
    while not _are_stars(links):
        links = keep(_small_star(_large_star(links)), "links")
    return links.select("high", "low")
