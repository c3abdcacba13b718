"""Interleave sources so that every stretch of the corpus follows target weights.

Each source's documents, in a hashed order, are cut into blocks of equal text
size. The blocks are the unit jobs of a fair schedule: with weight ``w``, block
``j`` of a source may not run before slot ``floor(j / w)`` and has to run before
slot ``ceil((j + 1) / w)``. Taking in each slot the released block with the
earliest deadline meets all of them, so after any number of slots every source
is less than one block away from its share.

With weights in whole parts of a period the schedule repeats after that many
slots. The driver makes one period; Spark gives every block its slot from it.
Once a source has run out its slots stay empty, so the others go on in the
proportions they have to each other. Every document is kept, once.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.stages import documents, keep, numbered

# Slots of a period: as many for each source, and so many at least.
PERIOD = 1000
SLOTS_PER_SOURCE = 20
BLOCK_CHARS = 1 << 16
# Sources scheduled on their own, which bounds the period. The smallest beyond them share one weight.
MAX_SOURCES = 10_000
# Default weights are proportional to size to this power, which lifts small sources.
FLATTEN = 0.5

REST = "(other)"


def whole_parts(weights: dict[str, float], period: int = PERIOD) -> dict[str, int]:
    """Weights as whole parts of ``period``, at least one each, by largest remainder."""
    total = sum(weights.values())
    spare = period - len(weights)
    exact = {s: spare * w / total for s, w in weights.items()}
    parts = {s: 1 + math.floor(x) for s, x in exact.items()}
    by_remainder = sorted(weights, key=lambda s: (math.floor(exact[s]) - exact[s], s))
    for s in by_remainder[: period - sum(parts.values())]:
        parts[s] += 1
    return parts


def fair_period(parts: dict[str, int]) -> list[tuple[str, int]]:
    """``(source, block of the period)`` for each slot, earliest deadline first."""
    period = sum(parts.values())
    waiting = [(0, s, 0) for s in sorted(parts)]  # release, source, block
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []  # deadline, source, block
    slots = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, s, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * period // parts[s]), s, j))
        deadline, s, j = heapq.heappop(ready)
        assert slot < deadline
        slots.append((s, j))
        if j + 1 < parts[s]:
            heapq.heappush(waiting, ((j + 1) * period // parts[s], s, j + 1))
    return slots


def mix(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, source, n_chars, block, slot, place, all_sources`` for every document.

    Sorting by ``slot, place`` gives the mixed corpus. While ``all_sources`` is
    true no source has run out, and the mixture is that of ``weights``; by
    default they follow the square root of the sources' sizes. Sources without a weight, and a null
    source, share the weight of ``"(other)"`` (by default their share of the
    text). A document belongs to the block that its first character falls in; an
    empty or null text takes one character. Other columns are ignored.
    """
    sized = docs.select(
        "doc_id",
        F.coalesce(F.col("source").cast("string"), F.lit(REST)).alias("source"),
        F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)).cast("long").alias("n_chars"),
    )
    sized = keep(sized, "document-sizes")
    by_source = sized.groupBy("source").agg(F.sum("n_chars").alias("chars"), F.count("*").alias("n"))
    named = by_source.where(F.col("source") != REST)
    if weights is None:
        top = named.orderBy(F.desc("chars"), "source").limit(MAX_SOURCES).collect()
        weights = {r["source"]: r["chars"] ** FLATTEN for r in top}
    else:
        top = named.where(F.col("source").isin([s for s in weights if s != REST])).collect()
    total = by_source.agg(F.sum("chars").alias("chars"), F.sum("n").alias("n")).first()
    if not total["n"]:
        return sized.select(
            "doc_id", "source", "n_chars", *[F.lit(None).cast("long").alias(c) for c in ("block", "slot", "place")],
            F.lit(None).cast("boolean").alias("all_sources"),
        )
    chars = {r["source"]: r["chars"] for r in top if weights.get(r["source"], 0) > 0}
    rest = total["chars"] - sum(chars.values())
    if rest:
        known = sum(weights[s] for s in chars)
        share = known * rest / sum(chars.values()) if chars else 1.0
        weights = {REST: share if known else 1.0} | weights
        chars[REST] = rest
    slots = max(PERIOD, SLOTS_PER_SOURCE * len(chars))
    parts = whole_parts({s: weights[s] for s in chars}, slots)
    period = fair_period(parts)
    at = {job: slot for slot, job in enumerate(period)}
    last = {s: -(-n // block_chars) - 1 for s, n in chars.items()}
    first_end = min(n // parts[s] * slots + at[s, n % parts[s]] for s, n in last.items())
    # One row for each slot of a period, and one for each source with a weight.
    plan = docs.sparkSession.createDataFrame(
        [(s, j, slot) for slot, (s, j) in enumerate(period)], "team string, turn long, at long"
    )
    teams = docs.sparkSession.createDataFrame([(s, s) for s in chars], "source string, team string")
    dealt = sized.join(F.broadcast(teams), "source", "left").withColumn("team", F.coalesce("team", F.lit(REST)))
    part_table = docs.sparkSession.createDataFrame(list(parts.items()), "team string, parts long")
    placed = numbered(
        dealt.withColumn("_mixed", F.xxhash64("doc_id")),
        ["team"], ["_mixed", "doc_id"], total["n"], "place", weight=F.col("n_chars"),
    ).withColumn("block", F.floor(F.col("place") / block_chars))
    return (
        placed.join(F.broadcast(part_table), "team").withColumn("turn", F.pmod("block", "parts"))
        .join(F.broadcast(plan), ["team", "turn"])
        .withColumn("slot", F.floor(F.col("block") / F.col("parts")) * slots + F.col("at"))
        .select("doc_id", "source", "n_chars", "block", "slot", "place", (F.col("slot") <= first_end).alias("all_sources"))
    )


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The rows of ``docs``, unchanged, in the order of the mixed corpus.

    Written as files, they hold the mixture from the first row of the first file
    to the last row of the last. Rows with equal ``doc_id`` stand together.
    """
    places = mix(docs, weights).groupBy("doc_id").agg(F.min(F.struct("slot", "place")).alias("at"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return (
        rows.join(places.hint("merge"), rows["row.doc_id"].eqNullSafe(places["doc_id"]), "left")
        .orderBy("at.slot", "at.place")
        .select("row.*")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' places in a corpus mixed by the square root of the sources' sizes."""
    return mix(documents(spark, data_dir))
