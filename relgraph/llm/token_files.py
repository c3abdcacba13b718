"""Store the token ids of a corpus in packed blocks, and read any stretch of them back.

The ids of all documents stand one after another, by ascending ``doc_id``. They
are cut into segments of whole documents and those into blocks of 128 ids. A
block keeps its least id, the differences to it in as many bits as most of them
need, and the few that need more in a list of exceptions (patched frame of
reference). Each segment begins with an index of its blocks, so a reader unpacks
only the blocks it wants.

A store is a folder of two tables. ``segments`` has one row per segment and is
read by Spark like any other table, wherever it lies; ``parts`` tells how many
ids stand before each of its parts. A segment's bytes are little-endian:

    number of ids (4), then for each block where its bytes begin (4), and for each block
    least id (4), width in bits (1), number of exceptions (1),
    128 differences of that width, places of the exceptions (1 each), their differences (4 each)
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgraph.llm.stages import documents
from relgraph.llm.tokens import fast_ids, read_tokenizer, tokenizer_path
from relgraph.runtime import work_path

BLOCK = 128
# Share of a block's differences that have to fit its width.
PERCENTILE = 0.98
# A segment ends with the first document that brings it to this many ids.
SEGMENT_IDS = 1 << 16
END_ID = 0

_SEGMENTS = "part int, first long, n_ids long, doc_ids array<long>, lengths array<long>, blocks binary"


def _bits(values: np.ndarray) -> np.ndarray:
    """The number of bits that each value needs."""
    return np.frexp(values.astype(np.float64))[1]


def pack_blocks(ids: np.ndarray) -> bytes:
    """The ids, unsigned 32-bit numbers, as the bytes of a segment."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    if not blocks:
        return np.uint32(0).tobytes()
    table = np.full(blocks * BLOCK, ids[-1], np.uint32)
    table[:n] = ids
    table = table.reshape(blocks, BLOCK)
    least = table.min(axis=1)
    apart = table - least[:, None]
    bits = _bits(apart)
    at = int(np.ceil(PERCENTILE * BLOCK)) - 1
    width = np.partition(bits, at, axis=1)[:, at]
    rows, places = np.nonzero(bits > width[:, None])
    exceptions = np.bincount(rows, minlength=blocks)

    begin = 4 * (1 + blocks) + np.concatenate([[0], np.cumsum(6 + width * (BLOCK // 8) + 5 * exceptions)])
    out = np.zeros(begin[-1], np.uint8)
    out[:4] = np.array([n], "<u4").view(np.uint8)
    out[4 : begin[0]] = begin[:-1].astype("<u4").view(np.uint8)
    out[begin[:-1, None] + np.arange(4)] = least.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[begin[:-1] + 4] = width
    out[begin[:-1] + 5] = exceptions
    each = np.unpackbits(apart.astype("<u4").view(np.uint8).reshape(blocks, BLOCK, 4), axis=2, bitorder="little")
    for w in np.unique(width[width > 0]):
        same = np.flatnonzero(width == w)
        packed = np.packbits(each[same, :, :w].reshape(len(same), BLOCK * w), axis=1, bitorder="little")
        out[begin[same, None] + 6 + np.arange(packed.shape[1])] = packed
    if len(rows):
        lists = begin[:-1] + 6 + width * (BLOCK // 8)
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
        out[lists[rows] + nth] = places
        values = lists[rows] + exceptions[rows] + 4 * nth
        out[values[:, None] + np.arange(4)] = apart[rows, places].astype("<u4").view(np.uint8).reshape(-1, 4)
    return out.tobytes()


def unpack_blocks(segment: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids ``first`` to ``last`` (not included) of a segment, unpacking only their blocks."""
    data = np.frombuffer(segment, np.uint8)
    n = int(data[:4].view("<u4")[0])
    last = n if last is None else min(last, n)
    if first >= last:
        return np.zeros(0, np.uint32)
    low, high = first // BLOCK, -(-last // BLOCK)
    begin = data[4 * (1 + low) : 4 * (1 + high)].view("<u4").astype(np.int64)
    least = np.ascontiguousarray(data[begin[:, None] + np.arange(4)]).view("<u4")
    width, exceptions = data[begin + 4].astype(np.int64), data[begin + 5].astype(np.int64)
    each = np.zeros((len(begin), BLOCK, 32), np.uint8)
    for w in np.unique(width[width > 0]):
        same = np.flatnonzero(width == w)
        packed = data[begin[same, None] + 6 + np.arange(w * (BLOCK // 8))]
        each[same, :, :w] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(same), BLOCK, w)
    apart = np.packbits(each, axis=2, bitorder="little").view("<u4")[:, :, 0]
    rows = np.repeat(np.arange(len(begin)), exceptions)
    if len(rows):
        lists = begin + 6 + width * (BLOCK // 8)
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
        values = lists[rows] + exceptions[rows] + 4 * nth
        apart[rows, data[lists[rows] + nth]] = np.ascontiguousarray(data[values[:, None] + np.arange(4)]).view("<u4")[:, 0]
    return (apart + least).reshape(-1)[first - low * BLOCK : last - low * BLOCK]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str):
    return fast_ids(tokenizer)


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Write a store of the ids of ``docs`` to ``path``, which must not exist yet.

    ``end_id`` closes every document; a null text is an empty one, which is the
    closing id alone. Documents without an id come first. Rows that repeat an id
    are stored each, in an order given by their texts. Columns other than
    ``doc_id`` and ``text`` are ignored; no rows give an empty store.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _encoder(tokenizer)
        part, first = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        ids: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            row = [part], [first], [sum(lengths)], [doc_ids], [lengths], [pack_blocks(np.concatenate(ids))]
            kinds = pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
            return pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(row, kinds)], ["part", "first", "n_ids", "doc_ids", "lengths", "blocks"]
            )

        held = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(np.array([*ids_of(text or ""), end_id], np.uint32))
                doc_ids.append(doc)
                lengths.append(len(ids[-1]))
                held += lengths[-1]
                if held >= SEGMENT_IDS:
                    yield segment()
                    first += held
                    doc_ids, lengths, ids, held = [], [], [], 0
        if held:
            yield segment()

    order = ["doc_id", "text_hash"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    in_order.mapInArrow(encode, _SEGMENTS).write.parquet(f"{path}/segments")
    segments = docs.sparkSession.read.schema(_SEGMENTS).parquet(f"{path}/segments")
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))  # one row for each file
    parts.select("part", F.coalesce(before, F.lit(0)).alias("before")).write.parquet(f"{path}/parts")


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store, with ``start``: how many ids of the corpus stand before each."""
    parts = spark.read.schema("part int, before long").parquet(f"{path}/parts")
    segments = spark.read.schema(_SEGMENTS).parquet(f"{path}/segments")
    return segments.join(parts, "part").withColumn("start", F.col("before") + F.col("first"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a store.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit numbers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, blocks in zip(*batch.columns):
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes)
                ids = pa.py_buffer(unpack_blocks(blocks.as_py()).astype("<u4").tobytes())
                offsets = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int64).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes),
                     pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, offsets, ids]).cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return _segments(spark, path).select("start", "doc_ids", "lengths", "blocks").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_stretch(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """``start, ids`` of the ids ``first`` to ``last`` (not included) of the corpus, in rows that follow each other.

    Only the segments that the stretch touches are decoded, and of those only
    its blocks. Places beyond the end of the corpus give nothing.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, blocks in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = unpack_blocks(blocks.as_py(), max(0, first - start), last - start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([max(first, start)], pa.int64()), pa.array([ids.tolist()], pa.list_(pa.int64()))], ["start", "ids"]
                )

    inside = (F.col("start") < last) & (F.col("start") + F.col("n_ids") > first)
    return _segments(spark, path).where(inside).select("start", "blocks").mapInArrow(decode, "start long, ids array<long>")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ids of all documents, read them back, and tell each document's place, length and checksum."""
    path = work_path(spark, "token-files")
    write_tokens(documents(spark, data_dir), read_tokenizer(tokenizer_path()), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
