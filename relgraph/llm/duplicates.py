"""Near-duplicate documents: groups linked by shared five-word shingles.

Each document's set of shingles is sketched by the minima of many universal
hashes. Documents that agree in a band of minima become candidates, joined
through the least id of their bucket, and the candidates' components are small
clusters. Within a cluster, pairs whose signatures agree well enough are
compared on their full sets, and the true links give the final groups.

Documents with equal sets are one candidate, and no step lists the pairs of a
bucket or cluster: a search that starts at one document takes all its
neighbours out of the unvisited rest at once. Large clusters are cut into
blocks, and every two blocks are compared by a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.components import components
from relgraph.llm.stages import documents, keep
from relgraph.llm.words import TextSlice, mix, runs, slices

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# A pair at the threshold shares one of 40 bands of 5 minima in all but one of 50,000 cases.
BANDS, BAND_ROWS = 40, 5
# Signatures of a pair at the threshold agree in 75 % of the minima; under 55 % is 6.5 deviations off.
MIN_AGREEMENT = 0.55
BLOCK_SHINGLES = 2_000_000

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
_TERMS = _rng.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)


def shingle_sets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts of a slice, sorted within each text, and their offsets.

    A text of fewer than five words has its whole word sequence as one shingle.
    """
    h = part.hashes()
    n_words = np.diff(part.word_at)
    long = n_words >= SHINGLE_WORDS
    owner = np.repeat(np.arange(len(part)), np.where(long, n_words - SHINGLE_WORDS + 1, 0))
    grams = runs(h, SHINGLE_WORDS)
    row = np.repeat(np.arange(len(part)), n_words)
    grams = grams[row[: len(grams)] == row[SHINGLE_WORDS - 1 : SHINGLE_WORDS - 1 + len(grams)]] if len(grams) else grams
    short = np.flatnonzero(~long & (n_words > 0))
    whole = np.zeros(len(short), np.uint64)
    for i in range(SHINGLE_WORDS - 1):
        has = n_words[short] > i
        whole[has] = mix(whole[has] + h[part.word_at[short[has]] + i] + np.uint64(i + 1))
    owner = np.concatenate([owner, short])
    order = np.argsort(owner, kind="stable")
    owner, found = owner[order], np.concatenate([grams, whole])[order]
    bounds = np.searchsorted(owner, np.arange(len(part) + 1))
    for a, b in zip(bounds, bounds[1:]):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(part) + 1))


def signatures(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Minima of all hash functions for every non-empty set, one row each."""
    full = np.flatnonzero(np.diff(offsets))
    starts = offsets[:-1][full]
    x = mix(sets).astype(np.uint32)
    out = np.empty((len(full), len(_FACTORS)), np.uint32)
    for i, (a, b) in enumerate(zip(_FACTORS, _TERMS)):
        out[:, i] = np.minimum.reduceat(x * a + b, starts) if len(full) else 0
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_shingles", "set1", "set2", "bands"]
    salts = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        for part in slices(batch.column(1), lower=True):
            sets, offsets = shingle_sets(part)
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            sums = np.zeros((2, len(part)), np.uint64)
            bands = np.zeros((0, BANDS), np.uint64)
            if len(full):
                for i in (0, 1):
                    sums[i, full] = np.add.reduceat(mix(sets + np.uint64(7919 * i + 1)), offsets[:-1][full])
                minima = signatures(sets, offsets).reshape(len(full), BANDS, BAND_ROWS).astype(np.uint64)
                bands = np.broadcast_to(salts, (len(full), BANDS)).copy()
                for i in range(BAND_ROWS):
                    bands = mix(bands + minima[:, :, i])
            ends = np.concatenate([[0], np.cumsum(sizes > 0) * BANDS]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(part.first, len(part)),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64))),
                ],
                names,
            )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets and signatures as bytes, beside the other columns."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text"))
        rest = batch.drop_columns(["text"])
        for part in slices(texts, lower=True):
            sets, offsets = shingle_sets(part)
            minima = signatures(sets, offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    *rest.slice(part.first, len(part)).columns,
                    pa.array([sets[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary()),
                    pa.array([x.tobytes() for x in minima], pa.binary()),
                ],
                [*rest.schema.names, "shingles", "minima"],
            )


def links_within(ids: list[int], sets: list[np.ndarray], minima: np.ndarray, percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """``(least id, id)`` for all but the least id of each group of documents that links connect."""
    order = np.argsort(ids, kind="stable")
    sizes = np.array([len(s) for s in sets])
    words, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(words), bool)
    rest = order
    found = []
    while len(rest):
        root, rest = rest[0], rest[1:]
        queue = [root]
        while queue and len(rest):
            at = queue.pop()
            near = 100 * np.minimum(sizes[rest], sizes[at]) >= percent * np.maximum(sizes[rest], sizes[at])
            near[near] = (minima[rest[near]] == minima[at]).mean(axis=1) >= MIN_AGREEMENT
            tried = rest[near]
            if not len(tried):
                continue
            marked[codes[at]] = True
            begins = np.cumsum(sizes[tried]) - sizes[tried]
            common = np.add.reduceat(marked[np.concatenate([codes[i] for i in tried])].astype(np.int64), begins)
            marked[codes[at]] = False
            linked = 100 * common >= percent * (sizes[tried] + sizes[at] - common)
            found += [(ids[root], ids[i]) for i in tried[linked]]
            queue += list(tried[linked])
            near[near] = linked
            rest = rest[~near]
    return found


def _tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each tile; the rows of a tile follow each other."""
    tile, ids, sets, minima = None, [], [], []

    def close() -> pa.RecordBatch:
        found = links_within(ids, sets, np.stack(minima)) if len(ids) > 1 else []
        return pa.RecordBatch.from_arrays(
            [pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], ["low", "high"]
        )

    for batch in batches:
        for *key, doc, shingles, least in zip(*(c.to_pylist() for c in batch.columns)):
            if key != tile:
                if ids:
                    yield close()
                tile, ids, sets, minima = key, [], [], []
            ids.append(doc)
            sets.append(np.frombuffer(shingles, np.uint64))
            minima.append(np.frombuffer(least, np.uint32))
    if ids:
        yield close()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked if their sets of lower-cased five-word shingles overlap
    by at least three quarters. ``component_id`` is the least id that links lead
    to, and only the document with that id is kept. A document without a word
    has no shingle and no link. Ids are integers; rows that share an id count as
    one document, and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketch = keep(
        docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set1 long, set2 long, bands array<long>"), "shingle-sketches"
    )
    groups = sketch.where("n_shingles > 0").groupBy("set1", "set2").agg(
        F.min("doc_id").alias("first"), F.max("n_shingles").alias("size")
    )
    firsts = keep(groups, "equal-shingle-sets")
    banded = sketch.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", F.explode("bands").alias("band")
    )
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("top")).where("low < top")
    candidates = banded.join(shared, "band").where("doc_id > low").select("low", F.col("doc_id").alias("high"))
    clusters = components(candidates)

    members = keep(
        clusters.select(F.col("high").alias("first"), F.col("low").alias("cluster"))
        .union(clusters.select("low", "low").distinct())
        .join(firsts.select("first", "size"), "first"),
        "duplicate-clusters",
    )
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("own")) | (F.col("blocks") == 1))
    sets = (
        # Members grow with the documents, so this join is shuffled at every size.
        docs.join(members.join(blocks, "cluster").select(F.col("first").alias("doc_id"), "cluster", "blocks").hint("merge"), "doc_id")
        .select("cluster", "blocks", "doc_id", "text")
        .mapInArrow(_full_sets, "cluster long, blocks int, doc_id long, shingles binary, minima binary")
    )
    tiles = (
        sets.withColumn("own", own).withColumn("other", F.explode(others))
        .select("cluster", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "doc_id", "shingles", "minima")
        .repartition("cluster", "a", "b").sortWithinPartitions("cluster", "a", "b")
    )
    found = components(tiles.mapInArrow(_tile_links, "low long, high long").where("low < high"))
    return (
        sketch.select("doc_id", "n_shingles", "set1", "set2")
        .join(firsts.drop("size"), ["set1", "set2"], "left")
        .join(found.select(F.col("high").alias("first"), "low"), "first", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("low", "first")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without all but one document of each group; columns stay as they are."""
    gone = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone.hint("merge"), docs["doc_id"] == gone["doc_id"], "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stays."""
    return near_duplicates(documents(spark, data_dir))
