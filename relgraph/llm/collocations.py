"""Find phrases whose words occur together far more often than by chance.

Set-oriented mining on occurrence relations. The relation for length k tells
where each frequent phrase of k words begins, sorted by piece of text and
position. Merging it with itself at neighbouring positions gives the candidates
of k + 1 words; their occurrences are counted by group over the whole corpus,
and only those of frequent groups stay in the next relation. So each relation is
a table that is smaller than the one before.

A row of a relation holds the occurrences in a stretch of text as sorted arrays,
so the merge takes one pass over the row and nothing but counts is shuffled.
Words are known by 64-bit ids that depend on the language too. The semi-join with
the frequent groups goes through a bitmap of their hashed ids, whose size is
bounded. What it lets through by chance costs time, but changes no result: every
count is taken by the phrase's words in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgraph.llm.stages import documents, keep
from relgraph.llm.words import TextSlice, mix, slices

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
UNKNOWN = "und"

# Bits of a filter: so many for each frequent group, within these bounds (as powers of 2).
FILTER_BITS = 32
LEAST_FILTER, LARGEST_FILTER = 20, 29
# Groups that a task counts before it hands them on.
COUNTED = 2_000_000
# Occurrences in a row of a relation, unless one piece of text has more, rows that a
# worker gets at once, and bytes that are read from the table at once. All bound memory only.
ROW = 1 << 14
ROWS_AT_ONCE = 32
READ_AT_ONCE = 16 << 20

_CUTS = np.zeros(256, bool)
_CUTS[[*b".,;:!?", *range(10, 14)]] = True
_SPACES = _CUTS.copy()
_SPACES[[9, 32]] = True
_MUL = np.uint64(0x9E3779B97F4A7C15)

_RELATION = "places array<int>, words array<long>, begins array<boolean>"


def _text_slices(batch: pa.RecordBatch, which: int) -> Iterator[tuple[TextSlice, np.ndarray, np.ndarray, list[str]]]:
    """Slices of the batch's texts with each word's id, its text's row in the slice, and the texts' languages."""
    langs = [x or UNKNOWN for x in batch.column(1).to_pylist()]
    seeds = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in set(langs)}
    of_text = np.array([seeds[x] for x in langs], np.uint64)
    for part in slices(batch.column(0), lower=True, spaces=_SPACES):
        row = np.repeat(np.arange(len(part)), np.diff(part.word_at))
        yield part, mix(part.hashes(which) ^ of_text[part.first + row]), row, langs[part.first : part.first + len(part)]


def word_counts(docs: DataFrame, which: int = 0) -> DataFrame:
    """``id, lang, word, n`` of every different word; ``which`` picks one of two ways to make ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, ids, row, langs in _text_slices(batch, which):
                if not len(ids):
                    continue
                ids, at, n = np.unique(ids, return_index=True, return_counts=True)
                lengths = (part.ends - part.starts)[at]
                ends = np.cumsum(lengths)
                letters = np.repeat(part.starts[at] - ends + lengths, lengths) + np.arange(ends[-1])
                data = part.lowered()[letters]
                offsets = np.concatenate([[0], ends]).astype(np.int64)
                words = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes()))
                lang = pa.array(langs, pa.string()).take(pa.array(row[at]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids.view(np.int64)), lang, words.cast(pa.string()), pa.array(n)], ["id", "lang", "word", "n"]
                )

    return docs.select("text", "lang").mapInArrow(count, "id long, lang string, word string, n long").groupBy("id", "lang", "word").agg(
        F.sum("n").alias("n")
    )


def _same_id(words: DataFrame, frequent: DataFrame) -> bool:
    """Whether a frequent word shares its id with another word."""
    shared = words.join(frequent.select("id"), "id", "left_semi").groupBy("id").agg(F.count("*").alias("n"))
    return not shared.where("n > 1").isEmpty()


def id_filter(groups: DataFrame) -> np.ndarray:
    """A bitmap in which the bit of each ``id`` is set, and few others."""
    n = groups.count()
    bits = 1 << min(max((FILTER_BITS * n).bit_length(), LEAST_FILTER), LARGEST_FILTER)
    bit = F.col("id").bitwiseAND(F.lit(bits - 1)) + 1
    maps = groups.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("map"))
    out = np.zeros(bits // 8, np.uint8)
    for r in maps.toLocalIterator():  # the size of the filter at most
        out[(r["bucket"] - 1) * 4096 : r["bucket"] * 4096] = np.frombuffer(r["map"], np.uint8)
    return out


def _passes(ids: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    bit = ids & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def first_relation(docs: DataFrame, frequent: np.ndarray, which: int = 0) -> DataFrame:
    """The occurrences of frequent words. Places of words next to each other in a piece of text differ by one."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, ids, row, _ in _text_slices(batch, which):
                cuts = np.cumsum(_CUTS[part.data], dtype=np.int32)[part.starts]
                apart = np.diff(cuts, prepend=cuts[:1]) + np.diff(row, prepend=row[:1]) > 0
                places = np.arange(len(ids)) + np.cumsum(apart)
                here = _passes(ids, shared.value)
                pieces = places[apart]  # where pieces begin, except for the first
                ends = pieces[np.searchsorted(pieces, np.arange(ROW, len(ids), ROW)).clip(max=len(pieces) - 1)] if len(pieces) else []
                places, ids = places[here], ids[here]
                cuts = np.unique(np.searchsorted(places, ends))
                for some, words in zip(np.split(places, cuts), np.split(ids, cuts)):
                    yield _relation(some, words, np.ones(len(some), bool))

    return docs.select("text", "lang").mapInArrow(occurrences, _RELATION)


@contextmanager
def _few_rows_at_once(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside hand workers only a few of a relation's rows, which are large, at a time."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(ROWS_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _relation(places: np.ndarray, words: np.ndarray, begins: np.ndarray) -> pa.RecordBatch:
    """One row of a relation."""
    offsets = pa.array([0, len(places)], pa.int32())
    columns = pa.array(places.astype(np.int32)), pa.array(words.view(np.int64)), pa.array(begins)
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, c) for c in columns], ["places", "words", "begins"])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for places, words, begins in zip(*batch.columns):
            yield (places.values.to_numpy(), words.values.to_numpy().view(np.uint64), begins.values.to_numpy(zero_copy_only=False))


def _merged(places: np.ndarray, begins: np.ndarray, length: int) -> np.ndarray:
    """Where phrases of ``length`` words begin whose first and last ``length - 1`` words are frequent phrases."""
    if len(places) < length:
        return np.zeros(0, np.int64)
    n = len(places) - length + 1
    return np.flatnonzero(begins[:n] & begins[1 : n + 1] & (places[length - 1 :] == places[:n] + length - 1))


def _phrase_ids(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    ids = words[at]
    for i in range(1, length):
        ids = mix(ids * _MUL + words[at + i])
    return ids


def candidate_counts(relation: DataFrame, length: int) -> DataFrame:
    """``id, n``: how often each candidate of ``length`` words occurs, given the relation of one word less."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def summed() -> tuple[np.ndarray, np.ndarray]:
            ids, n = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(ids)
            ids, n = ids[order], n[order]
            first = np.flatnonzero(np.diff(ids, prepend=~ids[:1]))
            return ids[first], np.add.reduceat(n, first)

        for places, words, begins in _rows(batches):
            at = _merged(places, begins, length)
            if not len(at):
                continue
            held.append(np.unique(_phrase_ids(words, at, length), return_counts=True))
            size += len(held[-1][0])
            if size > COUNTED:
                ids, n = summed()
                held, size = [], 0
                if len(ids) > COUNTED // 2:
                    yield _counts(ids, n)
                else:
                    held, size = [(ids, n)], len(ids)
        if held:
            yield _counts(*summed())

    return relation.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _counts(ids: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(n.astype(np.int64))], ["id", "n"])


def next_relation(relation: DataFrame, length: int, frequent: np.ndarray) -> DataFrame:
    """The occurrences of frequent phrases of ``length`` words, given the relation of one word less."""
    shared = relation.sparkSession.sparkContext.broadcast(frequent)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, words, begins in _rows(batches):
            at = _merged(places, begins, length)
            at = at[_passes(_phrase_ids(words, at, length), shared.value)]
            new, inside = np.zeros(len(places), bool), np.zeros(len(places), bool)
            new[at] = True
            for i in range(length):
                inside[at + i] = True
            if len(at):
                yield _relation(places[inside], words[inside], new[inside])

    return relation.mapInArrow(extend, _RELATION)


def phrase_counts(relation: DataFrame, length: int) -> DataFrame:
    """``words, a``: each phrase of the relation as its words' ids, and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, begins in _rows(batches):
            at = np.flatnonzero(begins)
            _, first, n = np.unique(_phrase_ids(words, at, length), return_index=True, return_counts=True)
            phrases = words[at[first][:, None] + np.arange(length)].view(np.int64).ravel()
            offsets = pa.array(np.arange(len(n) + 1, dtype=np.int32) * length)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(phrases)), pa.array(n)], ["words", "a"])

    return relation.mapInArrow(count, "words array<long>, a long").groupBy("words").agg(F.sum("a").alias("a"))


def collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Phrases are two to ``longest`` words in a row without punctuation or a line
    break between them, in lower case (A to Z only), that occur ``min_count``
    times (``a``). ``score`` is 1000 a n / (l r), rounded down: ``n`` counts all
    words of the language, ``l`` and ``r`` the two parts of the phrase, cut where
    the score is lowest. A phrase that occurs only inside a longer one is left out.

    Documents without a language are counted as ``und``; null and empty texts
    have no words. Repeated rows count each; other columns are ignored.
    """
    which = 0
    words = keep(word_counts(docs, which), "words")
    frequent = words.where(F.col("n") >= min_count)
    if _same_id(words, frequent):
        which = 1
        words = keep(word_counts(docs, which), "words")
        frequent = words.where(F.col("n") >= min_count)
    blocks = {"parquet.block.size": READ_AT_ONCE}
    relation = keep(first_relation(docs, id_filter(frequent), which), "occurrences", blocks)
    counts = frequent.select(F.array("id").alias("words"), F.col("n").alias("a"))
    with _few_rows_at_once(docs.sparkSession):
        for length in range(2, longest + 1):
            groups = keep(candidate_counts(relation, length).where(F.col("n") >= min_count), "frequent-groups")
            relation = keep(next_relation(relation, length, id_filter(groups)), "occurrences", blocks)
            counts = counts.union(phrase_counts(relation, length).where(F.col("a") >= min_count))
        counts = keep(counts, "phrase-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return _ranked(_outermost(_named(_scored(counts, frequent, totals), frequent), counts), top)


def _scored(counts: DataFrame, frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """``words, lang, a, l, r, n, score`` of every phrase at its lowest-scoring cut."""
    size = F.size("words")
    cuts = (
        counts.where(size > 1)
        .join(frequent.select("id", "lang"), F.col("words")[0] == F.col("id")).drop("id").join(totals, "lang")
        .select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
        .select("*", F.slice("words", 1, F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("rest"))
    )
    parts = cuts.join(counts.select(F.col("words").alias("first"), F.col("a").alias("l")), "first").join(
        counts.select(F.col("words").alias("rest"), F.col("a").alias("r")), "rest"
    )
    exact = lambda c: f"cast({c} as decimal(17, 0))"  # products pass 64 bits
    score = F.expr(f"(cast(1000 as decimal(4, 0)) * {exact('a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return parts.groupBy("words", "lang", "a", "n").agg(best.alias("cut")).select("words", "lang", "a", "cut.l", "cut.r", "n", "cut.score")


def _named(phrases: DataFrame, frequent: DataFrame) -> DataFrame:
    """Add the text of each phrase."""
    each = phrases.select("*", F.posexplode("words").alias("at", "id")).join(frequent.select("id", "word"), "id")
    text = F.array_join(F.array_sort(F.collect_list(F.struct("at", "word")))["word"], " ")
    return each.groupBy(*phrases.columns).agg(text.alias("phrase"))


def _outermost(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Leave out phrases that a longer one contains and equals in number."""
    size = F.size("words")
    inner = (
        counts.where(size > 2)
        .select("words", "a", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
        .select("words", "a", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("from"))
        .groupBy(F.slice("words", F.col("from"), F.col("length")).alias("words")).agg(F.max("a").alias("outer"))
    )
    return phrases.join(inner, "words", "left").where(F.col("outer").isNull() | (F.col("outer") < F.col("a")))


def _ranked(phrases: DataFrame, top: int) -> DataFrame:
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        phrases.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language over all documents."""
    return collocations(documents(spark, data_dir))
