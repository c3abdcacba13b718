"""Pack tokenised documents into as few fixed-length sequences as can be found.

Only the lengths of the pieces matter for packing, and a length is at most the
capacity of a sequence. So Spark counts the pieces of each length, the driver
plans on those counts alone (at most ``capacity`` numbers, however large the
corpus), and Spark then hands every piece its place by its rank among the
pieces of equal length.

Sequences follow the order of the documents: every kind of filling is spread
evenly over the corpus, shorter pieces join a longer one that stood near them, and
sequences are numbered by the first of their pieces.

The plan is a bin completion search: take the largest length left, list the
undominated fillings of the room beside it, and go down the best of them
first, each as many times as the counts allow. A filling of few long pieces keeps
the short ones, which fit anywhere, for later. So the search is run with several
bounds on the waste of a sequence, and takes the fewest pieces within the bound.
Branches whose waste rules out a better result than the best so far are cut. A
best-fit packing is the first result to beat, so the plan is never worse than
best fit.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgraph.llm.stages import ROWS_PER_BUCKET, documents, keep, numbered
from relgraph.llm.tokens import fast_ids, read_tokenizer, tokenizer_path

SEQUENCE_TOKENS = 1024
END_ID = 2

# Bounds on the waste in a sequence, as shares of its capacity, in the order they are tried.
WASTE = (0.008, 0.012, 0.006, 0.004, 0.02, 0.0)
# Search effort for each bound: branches tried, and fillings listed for each sequence.
BRANCHES = 3
FILLINGS = 2
# Multiples of the golden ratio, without their whole part, spread evenly over 0 to 1.
GOLDEN = (5**0.5 - 1) / 2
# Sequences that one row of the plan stands for at most.
RUN = 100_000

Filling = tuple[int, ...]


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Best-fit decreasing on counts: ``(lengths in a sequence, how many such sequences)``."""
    groups: dict[int, Counter[Filling]] = {}  # by the room left
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            room = min((r for r in groups if r >= length), default=None)
            if room is None:
                each = min(capacity // length, n)
                groups.setdefault(capacity - each * length, Counter())[(length,) * each] += n // each
                n -= n // each * each
                continue
            filling, there = next(iter(groups[room].items()))
            fits = min(room // length, n)
            times = min(there, n // fits)
            groups[room][filling] -= times
            if not groups[room][filling]:
                del groups[room][filling]
                if not groups[room]:
                    del groups[room]
            groups.setdefault(room - fits * length, Counter())[filling + (length,) * fits] += times
            n -= times * fits
    return [(filling, n) for group in groups.values() for filling, n in group.items()]


def fillings(counts: np.ndarray, room: int, waste: int, limit: int = FILLINGS) -> list[Filling]:
    """Undominated ways to fill ``room``: those of the fewest pieces that leave at most ``waste``, fullest first.

    A filling is dominated if a piece could still be added to it, or one of its
    pieces exchanged for a longer one. So of all with the same number of pieces
    only the fullest count. If none keeps within ``waste``, the fullest of all is
    the only one.
    """
    lengths = np.flatnonzero(counts[: room + 1])[::-1].tolist()
    there = {x: int(counts[x]) for x in lengths}
    reached: dict[int, Filling] = {0: ()}
    newest = [0]
    while newest and not any(x >= room - waste for x in newest):
        longer: dict[int, Filling] = {}
        for total in newest:
            chosen = reached[total]
            for x in lengths[bisect_left(lengths, -min(room - total, *chosen[-1:], room), key=neg) :]:
                if total + x not in reached and total + x not in longer and chosen.count(x) < there[x]:
                    longer[total + x] = (*chosen, x)
        reached |= longer
        newest = list(longer)
    full = sorted((x for x in newest if x >= room - waste), reverse=True)[:limit] or [max(reached)]
    return [reached[x] for x in full]


def plan_sequences(counts: dict[int, int], capacity: int, branches: int = BRANCHES) -> list[tuple[Filling, int]]:
    """Sequences for all pieces: ``(lengths in a sequence, how many such sequences)``."""
    least = -(-sum(length * n for length, n in counts.items()) // capacity)
    best = best_fit(counts, capacity)
    for share in WASTE:
        fewest = sum(n for _, n in best)
        if fewest <= least:
            break
        best = _search(counts, capacity, round(share * capacity), fewest, branches) or best
    return best


def _search(counts: dict[int, int], capacity: int, bound: int, fewest: int, branches: int) -> list[tuple[Filling, int]] | None:
    """A plan of fewer than ``fewest`` sequences, if one turns up within ``branches`` branches."""
    total = sum(length * n for length, n in counts.items())
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    path: list[tuple[Filling, int]] = []
    options: list[list[Filling]] = []
    waste = tried = 0
    deeper = True
    while tried < branches:
        if deeper:
            longest = int(left.nonzero()[0][-1]) if left.any() else 0
            if not longest:
                return path
            left[longest] -= 1
            found = [(longest, *x) for x in fillings(left, capacity - longest, bound)]
            left[longest] += 1
            options.append(found[::-1])
        if len(path) == len(options):  # undo the last choice of this depth
            filling, times = path.pop()
            for x in filling:
                left[x] += times
            waste -= times * (capacity - sum(filling))
        if not options[-1]:
            options.pop()
            deeper = False
            if not options:
                break
            continue
        filling = options[-1].pop()
        times = min(int(left[x]) // k for x, k in Counter(filling).items())
        for x in filling:
            left[x] -= times
        waste += times * (capacity - sum(filling))
        path.append((filling, times))
        deeper = waste <= (fewest - 1) * capacity - total
        tried += not deeper
    return None


@lru_cache(maxsize=1)
def _ids(tokenizer: str) -> Callable[[str], list[int]]:
    return fast_ids(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """Every document's ids, closed by ``end_id`` and cut into pieces that fit a sequence.

    ``position`` ascends with the rows of ``docs`` within each stretch of a file
    that is read at once; ``file`` and ``begin`` tell where the stretch stands.
    Documents of up to ``capacity`` ids are one piece. Longer ones are cut into
    pieces of ``capacity``, of which the first may be shorter. ``with_ids`` adds
    the ids themselves as little-endian 32-bit numbers.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, position long, file string, begin long" + ", ids binary" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _ids(tokenizer)
        for batch in batches:
            rows: list[list] = [[] for _ in range(8 + with_ids)]
            for doc, text, position, file, start in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.array(encode(text or ""), "<u4").tobytes() + end
                n = len(ids) // 4
                begin = 0
                for piece in range(-(-n // capacity)):
                    length = (n % capacity or capacity) if piece == 0 else capacity
                    part = ids[4 * begin : 4 * (begin + length)]
                    for column, x in zip(rows, (doc, piece, begin, length, zlib.crc32(part), position, file, start, part)):
                        column.append(x)
                    begin += length
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(rows, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "position", "file", "begin", "ids"][: len(rows)],
            )

    return docs.select(
        F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id(), F.input_file_name(), F.input_file_block_start()
    ).mapInArrow(cut, schema)


def in_file_order(pieces: DataFrame) -> DataFrame:
    """``pieces`` with a ``position`` that ascends from the first row of the first file to the last of the last.

    Spark reads large files first, and large ones in several stretches. Files
    follow each other by folder, then by the number of the part, then by name.
    Rows that come from no file keep the order of their partitions.
    """
    read = F.shiftright("position", 33).alias("read")  # the partition that the row was read in
    number = F.regexp_extract("file", r"/part-(\d+)[^/]*$", 1).try_cast("long")
    order = [F.regexp_extract("file", "^(.*/)", 1), number, "file", "begin", "read"]
    stretches = (
        pieces.select("file", "begin", read).distinct()
        .withColumn("stretch", F.row_number().over(Window.orderBy(*order)).cast("long") - 1)
    )
    within = F.col("position").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        pieces.withColumn("read", read).join(F.broadcast(stretches), ["file", "begin", "read"])
        .withColumn("position", F.shiftleft("stretch", 33).bitwiseOR(within))
        .drop("file", "begin", "read", "stretch")
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece (``doc_id, piece, length, ...``) a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` should be a stored table, as it is read several times. Pieces of
    equal length are used up by ascending ``position``, and ``sequence_id`` ascends with the least position in a sequence. Sequences have no gaps. Rows that repeat a document are packed each.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # one row a length
    total = sum(counts.values())
    runs = []
    base = 0
    for kind, (filling, times) in enumerate(plan_sequences(counts, capacity)):
        offset, shift = 0, kind * GOLDEN % 1
        for length, k in sorted(Counter(filling).items(), reverse=True):
            runs += [(length, k, offset, base, times, shift, i, min(i + RUN, times)) for i in range(0, times, RUN)]
            offset += length * k
        base += times
    # A few rows for each length up to the capacity, and one more for each RUN sequences.
    plan = spark.createDataFrame(runs, "length long, k long, off long, base long, times long, shift double, low long, high long")
    slots = (
        plan.select("*", F.explode(F.sequence("low", F.col("high") - 1)).alias("turn"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("nth"))
        .select(
            "length", (F.col("base") + F.col("turn")).alias("sequence"), (F.col("off") + F.col("nth") * F.col("length")).alias("offset"),
            ((F.col("turn") + F.col("shift")) / F.col("times")).alias("time"),  # from 0 to 1 over the corpus
        )
    )
    buckets = -(-total // ROWS_PER_BUCKET)
    slots = numbered(slots, ["length"], ["time", "sequence", "offset"], total, bucket=F.floor(F.col("time") * buckets))
    ranked = numbered(pieces, ["length"], ["position", "piece"], total, bucket=F.shiftright("position", 33))
    placed = keep(ranked.join(slots.hint("merge"), ["length", "rank"]).drop("rank"), "placed-pieces")
    # The longest piece of a sequence stays. The others are dealt again, so that they stood near it.
    longest, others = placed.where("offset = 0"), placed.where("offset > 0")
    near = others.select("length", "sequence", "offset").join(longest.select("sequence", F.col("position").alias("near")), "sequence")
    file = lambda position: F.shiftright(position, 33)
    near = numbered(near, ["length"], ["near", "sequence", "offset"], total, bucket=file("near")).drop("near")
    others = numbered(others.drop("sequence", "offset"), ["length"], ["position", "piece"], total, bucket=file("position"))
    dealt = others.join(near.hint("merge"), ["length", "rank"]).drop("rank")
    placed = keep(longest.unionByName(dealt), "placed-pieces")
    order = numbered(
        placed.groupBy("sequence").agg(F.min("position").alias("least")), [], ["least", "sequence"], total, "sequence_id",
        bucket=F.shiftright("least", 33),
    )
    return placed.join(order, "sequence").select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, position, sequence_id, offset`` for all pieces of ``docs``.

    A null text is an empty one, which is the closing id alone. Columns other
    than ``doc_id`` and ``text`` are ignored; no rows give no rows. ``docs`` may
    read one table at most: store a join before packing it.
    """
    pieces = keep(token_pieces(docs, tokenizer, capacity, with_ids=with_ids), "token-pieces")
    return pack(in_file_order(pieces), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 1,024 tokens."""
    return pack_documents(documents(spark, data_dir), read_tokenizer(tokenizer_path()))
