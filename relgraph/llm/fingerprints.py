"""Locality-sensitive fingerprints of texts, and how alike two of them are.

Every window of five bytes gives six triplets, each of which is hashed to one
of 256 buckets. The digest says for each bucket in which quartile of all
buckets its count lies, so an edit moves few of its parts, and it begins with
the text's length on a logarithmic scale.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.stages import documents

BUCKETS = 256
WINDOW = 5
SLICE_BYTES = 2 << 20

# Which bytes of a window (0 is its first) make up each triplet.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 1, 4), (0, 2, 3), (0, 2, 4), (0, 3, 4))
_FACTORS = np.array([0x9E3B, 0x85EB, 0xC2B3, 0x27D5], np.uint16)

# Difference score of a bucket whose quartiles are 0, 1, 2 or 3 apart, and the
# score at which two texts count as wholly different: what buckets filled at
# random would differ by.
STEP_SCORES = np.array([0, 1, 2, 6], np.int64)
LENGTH_SCORE = 4
FULL_SCORE = int(1.625 * BUCKETS)


def _length_code(n: np.ndarray) -> np.ndarray:
    """The length in steps of about a tenth; 0 for an empty text."""
    return np.minimum(255, np.ceil(np.log(n + 1) / np.log(1.1))).astype(np.uint8)


def digests(texts: list[bytes]) -> np.ndarray:
    """One row of ``1 + BUCKETS`` small numbers for each text: length code, then quartiles.

    Texts of fewer than five bytes are filled up with zero bytes; an empty text
    has quartile 0 in every bucket.
    """
    out = np.zeros((len(texts), 1 + BUCKETS), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    out[:, 0] = _length_code(sizes)
    begin = 0
    while begin < len(texts):
        end = begin + 1
        total = sizes[begin]
        while end < len(texts) and total + sizes[end] <= SLICE_BYTES:
            total += sizes[end]
            end += 1
        out[begin:end, 1:] = _quartiles(_counts(texts[begin:end]))
        begin = end
    return out


def _counts(texts: list[bytes]) -> np.ndarray:
    padded = [t if len(t) >= WINDOW else t.ljust(WINDOW, b"\0") if t else b"" for t in texts]
    data = np.frombuffer(b"".join(padded), np.uint8).astype(np.uint16)
    sizes = np.array([len(t) for t in padded], np.int64)
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros((len(texts), BUCKETS), np.int64)
    windows = np.maximum(sizes - WINDOW + 1, 0)
    starts = np.cumsum(sizes) - sizes
    # Windows that cross from one text into the next are left out.
    inside = np.zeros(n + 1, np.int8)
    full = sizes > 0
    np.add.at(inside, starts[full], 1)
    np.add.at(inside, np.minimum(starts + windows, n)[full], -1)
    inside = np.cumsum(inside[:n]).astype(bool)
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * BUCKETS, windows)
    counts = np.zeros(len(texts) * BUCKETS, np.int64)
    for salt, (a, b, c) in enumerate(TRIPLETS):
        h = data[a : a + n] * _FACTORS[0] + data[b : b + n] * _FACTORS[1]
        h ^= h >> np.uint16(7)
        h = (h + data[c : c + n]) * _FACTORS[2] + np.uint16(salt * 0x3C6F & 0xFFFF)
        h ^= h >> np.uint16(5)
        h *= _FACTORS[3]
        counts += np.bincount(row + (h[inside] >> np.uint16(8)), minlength=len(counts))
    return counts.reshape(len(texts), BUCKETS)


def _quartiles(counts: np.ndarray) -> np.ndarray:
    ordered = np.sort(counts, axis=1)
    out = np.zeros(counts.shape, np.uint8)
    for q in (1, 2, 3):
        out += counts > ordered[:, q * BUCKETS // 4 - 1, None]
    return out


def to_text(digest: np.ndarray) -> list[str]:
    """Digests as hexadecimal: the length code, then two bits for each bucket."""
    parts = digest[:, 1:].reshape(len(digest), -1, 4)
    packed = parts[:, :, 0] | parts[:, :, 1] << 2 | parts[:, :, 2] << 4 | parts[:, :, 3] << 6
    return [x.tobytes().hex() for x in np.concatenate([digest[:, :1], packed], axis=1)]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike the digests in equal rows are: 1 if equal, 0 if as different as random ones or more."""
    apart = np.abs(a.astype(np.int16) - b)
    score = STEP_SCORES[apart[:, 1:]].sum(axis=1) + LENGTH_SCORE * apart[:, 0]
    return 1 - np.minimum(score, FULL_SCORE) / FULL_SCORE


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` for every row; a null text is an empty one."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = to_text(digests([(t or "").encode() for t in batch.column(1).to_pylist()]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {dict(docs.dtypes)['doc_id']}, fingerprint string")


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """``part, tail, doc_id, text`` so that each row's successor by ``doc_id`` stands below it.

    The ids are cut into ``parts`` ranges, each sorted and read by one task. The
    first row of every range is repeated at the end of the range before, with
    ``tail`` true; that of the first range closes the last. So each text is
    shuffled once, however the ids are spread.
    """
    cuts = docs.select(
        F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], F.lit(50 * parts)).alias("cuts")
    ).first()["cuts"]
    cuts = np.unique(np.array(cuts or [], np.int64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.searchsorted(cuts, ids, "right"), pa.int32()), *batch.columns], ["part", *batch.schema.names]
            )

    heads = dict(
        docs.select("doc_id").mapInArrow(place, "part int, doc_id long").groupBy("part").agg(F.min("doc_id")).collect()
    )
    order = sorted(heads)
    first = np.array([heads[p] for p in order], np.int64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            at = np.searchsorted(first, ids, "right") - 1
            is_head = np.flatnonzero(first[at] == ids)
            names = ["part", "tail", "doc_id", "text"]
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(np.zeros(len(ids), bool)), *batch.columns], names)
            if len(is_head):
                copies = batch.take(pa.array(is_head))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((at[is_head] - 1) % len(first), pa.int32()), pa.array(np.ones(len(is_head), bool)), *copies.columns],
                    names,
                )

    return (
        docs.select("doc_id", "text")
        .mapInArrow(spread, "part int, tail boolean, doc_id long, text string")
        .repartition(parts, "part")
        .sortWithinPartitions("part", "tail", "doc_id", "text")
    )


def edited_fingerprints(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint every text and a half-replaced version of it, and compare.

    The edited text keeps the first half of the code points and goes on with
    the beginning of the next document's text, by ascending ``doc_id``; after
    the last comes the first. ``near_edited`` and ``near_next`` are the
    likeness of the text's fingerprint to the edited text's and to the next
    document's. A null text is an empty one, a null ``doc_id`` sorts first (and
    is returned as null), rows with equal ids follow each other by text, and a
    single document is its own next one. Other columns are ignored.
    """
    least = -(1 << 63)
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(least)).alias("doc_id"), "text")
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    def compare(ids: list[int], texts: list[str]) -> pa.RecordBatch:
        """``texts`` has one more than ``ids``: the text after the last."""
        sizes = [len(t) for t in texts[:-1]]
        edited = [(t[: n - n // 2] + after[: n // 2]).encode() for t, n, after in zip(texts, sizes, texts[1:])]
        own = digests([t.encode() for t in texts])
        other = digests(edited)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([None if i == least else i for i in ids], pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array([hashlib.sha256(t).hexdigest() for t in edited], pa.string()),
                pa.array(to_text(own[:-1]), pa.string()),
                pa.array(to_text(other), pa.string()),
                pa.array(likeness(own[:-1], other)),
                pa.array(likeness(own[:-1], own[1:])),
            ],
            [x.split()[0] for x in schema.split(", ")],
        )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        texts: list[str] = []
        size = 0
        closed = None  # the range whose successor row has been seen
        for batch in batches:
            for part, tail, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                if tail and closed == part:
                    continue  # more rows with the id that heads the next range
                texts.append(text)
                if tail:
                    closed = part
                    yield compare(ids, texts)
                    ids, texts, size = [], [], 0
                    continue
                if size > SLICE_BYTES:
                    yield compare(ids, texts)
                    ids, texts, size = [], [text], 0
                ids.append(doc)
                size += len(text)

    return with_next(rows, parts).mapInArrow(work, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, held against an edited version and the next document."""
    return edited_fingerprints(documents(spark, data_dir))
