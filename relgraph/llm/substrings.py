"""Remove word passages that already occur earlier in the corpus.

Seed and extend: of every window of 20 words, the run of eight words with the
least hash is its seed, so equal windows have equal seeds at equal places.
Neighbouring windows mostly share a seed; such a stretch is a segment. Seeds
that occur in several documents are joined first. Around those alone the
segments are extended to both sides, by comparing all windows that contain the
seed with those of the other documents. Overlapping windows that occur earlier
add up to the maximal repeated passages.

Copies are told apart before anything is shuffled: of equal segments that meet
in a task only the first goes on. So a passage that a large part of all
documents holds comes to one row for each task, not for each document.

Many different texts may hold one common phrase, each with other words around
it. The windows of such a busy seed are compared by their own hash instead of
the seed's, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.stages import documents, keep
from relgraph.llm.words import TextSlice, mix, runs, slices

WINDOW_WORDS = 20
SEED_WORDS = 8
BUSY_SEED = 5000  # occurrences from which on a seed's windows are dealt out singly
_NO_ID = -(1 << 63)


@dataclass
class Segments:
    """Stretches of windows that share a seed, over all texts of a slice."""

    text: np.ndarray  # number of the text in the slice
    at: np.ndarray  # word of the text that the first window starts at
    first: np.ndarray  # number of the first window in ``windows``
    size: np.ndarray  # number of windows
    seed: np.ndarray
    windows: np.ndarray  # hash of each window, by its first word in the slice

    def contents(self) -> np.ndarray:
        """A hash of all windows of each segment."""
        if not len(self.first):
            return np.zeros(0, np.uint64)
        place = np.arange(int(self.size.sum())) - np.repeat(np.cumsum(self.size) - self.size, self.size)
        values = mix(self.windows[np.repeat(self.first, self.size) + place] + place.astype(np.uint64))
        return mix(np.add.reduceat(values, np.cumsum(self.size) - self.size) ^ self.seed)

    def take(self, which: np.ndarray) -> Segments:
        return Segments(self.text[which], self.at[which], self.first[which], self.size[which], self.seed[which], self.windows)

    def split(self, which: np.ndarray) -> tuple[Segments, np.ndarray]:
        """The segments with those in ``which`` cut into single windows, and the segment each came from.

        A single window's seed is its own hash.
        """
        pieces = np.where(which, self.size, 1)
        origin = np.repeat(np.arange(len(pieces)), pieces)
        step = np.arange(len(origin)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        cut, single = self.take(origin), which[origin]
        first = cut.first + step
        return Segments(
            cut.text, cut.at + step, first, np.where(single, 1, cut.size),
            np.where(single, mix(self.windows[first]), cut.seed), self.windows,
        ), origin


def segments(part: TextSlice) -> Segments:
    words = part.hashes()
    n = max(0, len(words) - WINDOW_WORDS + 1)
    grams = runs(words, SEED_WORDS)
    least = grams[:n].copy()
    place = np.arange(n)
    for i in range(1, WINDOW_WORDS - SEED_WORDS + 1):
        other = grams[i : i + n]
        lower = other < least
        np.copyto(least, other, where=lower)
        place[lower] = np.flatnonzero(lower) + i
    text = np.repeat(np.arange(len(part)), np.diff(part.word_at))
    inside = np.flatnonzero(text[:n] == text[WINDOW_WORDS - 1 :]) if n else np.zeros(0, int)
    new = np.ones(len(inside), bool)
    new[1:] = (place[inside[1:]] != place[inside[:-1]]) | (text[inside[1:]] != text[inside[:-1]])
    first = inside[new]
    begins = np.flatnonzero(new)
    size = np.diff(np.append(begins, len(inside)))
    return Segments(text[first], first - part.word_at[text[first]], first, size, least[first], runs(words, WINDOW_WORDS))


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for part in slices(batch.column(1)):
            found = segments(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.seed.view(np.int64)), pa.array(ids[part.first + found.text]), pa.array(found.at.astype(np.int32))],
                ["seed", "doc_id", "at"],
            )


def _lists(column: pa.Array, first: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and values of ``n`` lists of integers from ``first`` on."""
    part = column.slice(first, n)
    sizes = np.array(part.value_lengths().fill_null(0))
    return np.repeat(np.arange(n), sizes), part.flatten().to_numpy(zero_copy_only=False)


def _extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows around the joined seeds, once for each content in the task.

    Rows come by ascending ``doc_id``. A segment that an earlier document of the
    task has too is passed on without windows: all of them occur earlier. One
    that its own document has had before is left to ``covered``. Segments of a
    busy seed are passed on window by window.
    """
    seen: dict[int, int] = {}
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for part in slices(batch.column(1)):
            found = segments(part)
            row, at = _lists(batch.column(2), part.first, len(part))
            found = found.take(np.isin(found.text << 40 | found.at, row << 40 | at))
            row, at = _lists(batch.column(3), part.first, len(part))
            busy = np.isin(found.text << 40 | found.at, row << 40 | at)
            new = np.ones(len(found.text), bool)
            earlier = np.zeros(len(found.text), bool)
            for i, (content, doc) in enumerate(zip(found.contents().tolist(), ids[part.first + found.text].tolist())):
                holder = seen.get(content)
                if holder is None:
                    seen[content] = doc
                elif holder == doc:
                    new[i] = False
                else:
                    earlier[i] = True
            found, earlier, busy = found.take(new), earlier[new], busy[new]
            found, origin = found.split(busy & ~earlier)
            earlier = earlier[origin]
            docs = ids[part.first + found.text]
            windows = found.windows
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.where(earlier, mix(docs.view(np.uint64)), found.seed).view(np.int64)),
                    pa.array(docs),
                    pa.array(found.at.astype(np.int32)),
                    pa.array(found.size.astype(np.int32)),
                    pa.array([b"" if e else windows[a : a + n].tobytes() for a, n, e in zip(found.first, found.size, earlier)], pa.binary()),
                ],
                ["seed", "doc_id", "at", "size", "windows"],
            )


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, at, later``: bit ``i`` is set if window ``at + i`` occurs in an earlier document.

    Rows come by seed, document and place, so the first of equal windows is the
    earliest. The windows of a seed that goes on in the next batch are carried over.
    """
    last_seed, carried = None, np.zeros(0, np.uint64)
    for batch in batches:
        if not len(batch):
            continue
        seed = batch.column(0).to_numpy()
        size = batch.column(3).to_numpy().astype(np.int64)
        blobs = batch.column(4)
        known = np.array(pc.binary_length(blobs)) // 8
        windows = np.frombuffer(b"".join(blobs.to_pylist()), np.uint64)
        group = np.cumsum(np.append(0, seed[1:] != seed[:-1]))
        if seed[0] != last_seed:
            carried = carried[:0]
        keys = np.concatenate([carried, mix(windows + mix(np.repeat(group, known).astype(np.uint64) + np.uint64(1)))])
        # Windows carried over belong to the batch's first seed.
        if len(carried):
            keys[: len(carried)] = mix(carried + mix(np.ones(1, np.uint64)))
        later = np.ones(len(keys), bool)
        later[np.unique(keys, return_index=True)[1]] = False
        own = later[len(carried) :].astype(np.int64)
        begins = np.cumsum(known) - known
        bits = (np.int64(1) << size) - 1  # all windows, for segments without any of their own
        full = known > 0
        if full.any():
            own <<= np.arange(len(own)) - np.repeat(begins, known)
            bits[full] = np.add.reduceat(own, begins[full])
        tail = np.repeat(seed == seed[-1], known)
        same = seed[0] == seed[-1]
        carried = np.unique(np.concatenate([carried, windows]) if same else windows[tail])
        last_seed = seed[-1]
        hit = np.flatnonzero(bits)
        yield pa.RecordBatch.from_arrays(
            [batch.column(1).take(pa.array(hit)), batch.column(2).take(pa.array(hit)), pa.array(bits[hit])], ["doc_id", "at", "later"]
        )


def covered(part: TextSlice, text: np.ndarray, at: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Which words of the slice lie in a window that occurs earlier, in another document or the same."""
    windows = runs(part.hashes(), WINDOW_WORDS)
    edges = np.zeros(len(part.starts) + 1, np.int64)
    for i in range(WINDOW_WORDS - SEED_WORDS + 1):
        start = (part.word_at[text] + at + i)[later >> i & 1 == 1]
        np.add.at(edges, start, 1)
        np.add.at(edges, start + WINDOW_WORDS, -1)
    for a, b in zip(part.word_at, part.word_at[1:]):
        n = b - a - WINDOW_WORDS + 1
        if n > 1:
            first = np.unique(windows[a : a + n], return_index=True)[1]
            if len(first) < n:
                again = np.ones(n, bool)
                again[first] = False
                start = a + np.flatnonzero(again)
                edges[start] += 1
                edges[start + WINDOW_WORDS] -= 1
    return np.cumsum(edges[:-1]) > 0


def without_repeats(docs: DataFrame, busy_seed: int = BUSY_SEED) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` with the words left, joined by single spaces.

    A word goes if it lies in a window of 20 words whose word sequence starts
    earlier too: in a document with a smaller ``doc_id``, or further up in the
    same one. Windows are judged on the texts as they come in. A null text has
    no words. Rows that share an id count as one document, whose rows are not
    compared; null ids come first and count as one too. Other columns are ignored.
    ``busy_seed`` changes how the work is shared out, not the result.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    seeds = rows.mapInArrow(_seeds, "seed long, doc_id long, at int")
    shared = seeds.groupBy("seed").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("top"), (F.count("*") >= busy_seed).alias("busy")
    ).where("low < top")
    places = keep(
        seeds.join(shared.select("seed", "busy"), "seed").groupBy("doc_id").agg(
            F.collect_list("at").alias("places"), F.collect_list(F.when(F.col("busy"), F.col("at"))).alias("busy")
        ), "shared-seeds"
    )
    # Both joins below deal the texts out by id, which Spark does once.
    later = (
        rows.join(places.hint("merge"), "doc_id", "left").sortWithinPartitions("doc_id")
        .mapInArrow(_extensions, "seed long, doc_id long, at int, size int, windows binary")
        .repartition("seed").sortWithinPartitions("seed", "doc_id", "at")
        .mapInArrow(_repeated, "doc_id long, at int, later long")
        .groupBy("doc_id").agg(F.collect_list(F.struct("at", "later")).alias("found"))
        .select("doc_id", F.col("found.at").alias("at"), F.col("found.later").alias("later"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                text, at = _lists(batch.column(2), part.first, len(part))
                _, later = _lists(batch.column(3), part.first, len(part))
                gone = covered(part, text, at.astype(np.int64), later.astype(np.int64))
                data = part.data.tobytes()
                left = np.flatnonzero(~gone)
                words = [data[a:b] for a, b in zip(part.starts[left].tolist(), part.ends[left].tolist())]
                bounds = np.searchsorted(left, part.word_at)
                n_words = np.diff(part.word_at)
                ids = [None if i == _NO_ID else i for i in batch.column(0).slice(part.first, len(part)).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, pa.int64()),
                        pa.array(n_words.astype(np.int64)),
                        pa.array((n_words - np.diff(bounds)).astype(np.int64)),
                        pa.array([b" ".join(words[a:b]).decode() for a, b in zip(bounds, bounds[1:])], pa.string()),
                    ],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    return rows.join(later.hint("merge"), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words repeat earlier passages, and the hash of what is left."""
    return without_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256")
    )
