"""Repair the structure of conversations with as few edits as possible.

A well-formed conversation has an optional system turn and then pairs of a user
and an assistant turn. Every turn can be kept, given another role or deleted, and
empty turns can be inserted, at a cost each. The cheapest repair is found by
parsing: the grammar's symbols are pairs of states ("what may come next, before
and after"), and a cell holds, for a span of turns and each symbol, the least
cost of turning the span into that symbol and the edits that do so. Insertions
are part of every cell. Cells of neighbouring spans are joined into one for the
longer span, from single turns up to the whole conversation.

Turns are sorted once and cut into stretches of a few hundred turns, which are parsed
apart, so that a very long conversation is shared by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.llm.stages import keep

# Turns in a stretch are 2 to this power, and so are the cells joined at once beyond it.
SPAN_BITS = 8
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# States: 0 at the start, 1 after the system turn, 2 after a user, 3 after an assistant turn.
STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
SYMBOLS = [(0, 0), (0, 1), (0, 2), (0, 3), (1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 2), (3, 3)]
WHOLE = (0, 0), (0, 3)
# Each symbol's rules: the pairs of symbols that make it up.
RULES = [
    [(i, j) for i, (p, r) in enumerate(SYMBOLS) for j, (s, q) in enumerate(SYMBOLS) if r == s and (p, q) == symbol]
    for symbol in SYMBOLS
]
IMPOSSIBLE = 1 << 50

Cell = tuple[tuple[int, str], ...]  # cost and edits for each symbol

SPACES = " \t\n\x0b\x0c\r"


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans; equal costs are told apart by the edits' order as text."""
    cell = []
    for ways in RULES:
        cost = min(left[i][0] + right[j][0] for i, j in ways)
        if cost >= IMPOSSIBLE:
            cell.append((IMPOSSIBLE, ""))
        else:
            cell.append((cost, min(left[i][1] + right[j][1] for i, j in ways if left[i][0] + right[j][0] == cost)))
    return tuple(cell)


def _cell(ways: Iterable[tuple[int, int, int, str]]) -> Cell:
    best = {symbol: (IMPOSSIBLE, "") for symbol in SYMBOLS}
    for before, after, cost, edits in ways:
        best[before, after] = min(best[before, after], (cost, edits))
    return tuple(best.values())


def _insertions() -> Cell:
    """The cell of no turns at all: nothing, or inserted user and assistant turns."""
    none = [(p, p, 0, "") for p in range(4)]
    one = _cell([*none, *((p, q, INSERT, "I") for role in "ua" for p, q in STEPS[role].items())])
    return join_cells(one, one)


INSERTIONS = _insertions()


@lru_cache
def turn_cell(role: str, fault: str) -> Cell:
    """The cell of one turn, given its role's first letter and its fault."""
    ways = [(p, p, DELETE, "D") for p in range(4)]
    if fault not in "bd":
        extra = TRUNCATED * (fault == "t")
        ways += [(p, q, extra, "K") for p, q in STEPS.get(role, {}).items()]
        ways += [(p, q, extra + REROLE, "R") for new in "ua" for p, q in STEPS[new].items()]
    return join_cells(join_cells(INSERTIONS, _cell(ways)), INSERTIONS)


def join_all(cells: list[Cell]) -> Cell:
    """Join neighbours, then neighbours of those, and so on."""
    while len(cells) > 1:
        pairs = [join_cells(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2 :]
    return cells[0]


@lru_cache(maxsize=10_000)
def parse(roles: str, faults: str) -> Cell:
    """The cell of a stretch of turns, given as one letter each for their roles and faults."""
    return join_all([turn_cell(r, f) for r, f in zip(roles, faults)])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv, turn, role, text, at``: all turns, where ``at`` ascends within each conversation.

    ``conv`` wraps the conversation's id, so that a null id is one like any other.
    """
    rows = turns.select(
        F.struct("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = ["conv", "turn", "role", "text"]
    return keep(
        rows.repartitionByRange("conv", "turn", "role", F.substring("text", 1, 40)).sortWithinPartitions(*order)
        .select(*order, F.monotonically_increasing_id().alias("at")),
        "ordered-turns",
    )


def with_faults(rows: DataFrame) -> DataFrame:
    """``conv, turn, at, role, fault`` of ordered turns, with one letter for the role and one for the first fault.

    Faults are ``b`` blank, ``d`` duplicate of an earlier turn, ``t`` truncated
    (no end of a sentence) and ``.`` for none.
    """
    first = F.substring("role", 1, 1)
    solid = F.rtrim("text", F.lit(SPACES))
    short = rows.select(
        "conv", "turn", "at", F.when(first.isin(*STEPS), first).otherwise("x").alias("letter"),
        F.when(solid == "", "b").when(F.substring(solid, -1, 1).isin(".", "!", "?"), ".").otherwise("t").alias("fault"),
        F.xxhash64("role", "text").alias("hash1"), F.xxhash64(F.lit("again"), "role", "text").alias("hash2"),
    )
    key = ["conv", "hash1", "hash2"]
    again = short.groupBy(*key).agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeats = (F.col("at") > F.col("first")) & (F.col("fault") != "b")
    return short.join(again, key, "left").select(
        "conv", "turn", "at", F.col("letter").alias("role"), F.when(repeats, "d").otherwise(F.col("fault")).alias("fault")
    )


def _stretches(faults: DataFrame) -> DataFrame:
    """``conv, stretch, nth, roles, faults, n, blank, duplicate, truncated, illegal`` of turns in a row."""
    turns = F.array_sort(F.collect_list(F.struct("at", "role", "fault")))
    count = lambda fault: F.sum((F.col("fault") == fault).cast("long"))
    grouped = faults.groupBy("conv", F.shiftright("at", SPAN_BITS).alias("stretch")).agg(
        turns.alias("turns"), F.count("*").alias("n"), count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated")
    )
    in_order = Window.partitionBy("conv").orderBy("stretch")
    text = grouped.select(
        "*", F.array_join("turns.role", "").alias("roles"), F.array_join("turns.fault", "").alias("faults")
    ).drop("turns")
    before = F.coalesce(F.substring(F.lag("roles").over(in_order), -1, 1), F.lit(""))
    linked = text.withColumn("linked", F.concat(before, "roles")).withColumn("nth", F.row_number().over(in_order).cast("long") - 1)
    pairs = F.sequence(F.lit(1), F.length("linked") - 1)
    wrong = F.filter(pairs, lambda i: ~F.col("linked").substr(i, F.lit(2)).isin("su", "ua", "au"))
    return linked.withColumn("illegal", F.when(F.length("linked") > 1, F.size(wrong)).otherwise(0).cast("long")).drop("linked")


def _cells(frame: DataFrame, make) -> DataFrame:
    """``conv, nth, costs, edits``: the cell that ``make`` gives for the columns of each row after the first two."""
    conv = frame.schema["conv"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [make(*x) for x in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([[c for c, _ in x] for x in cells], pa.list_(pa.int64())),
                 pa.array([[e for _, e in x] for x in cells], pa.list_(pa.string()))],
                ["conv", "nth", "costs", "edits"],
            )

    return frame.mapInArrow(run, f"conv {conv}, nth long, costs array<long>, edits array<string>")


def _repairs(stretches: DataFrame) -> DataFrame:
    """``conv, cost, audit`` of every conversation."""
    cells = keep(_cells(stretches.select("conv", "nth", "roles", "faults"), parse), "cells")
    while not cells.where("nth > 0").isEmpty():
        spans = F.array_sort(F.collect_list(F.struct("nth", "costs", "edits")))
        longer = cells.groupBy("conv", F.shiftright("nth", SPAN_BITS).alias("nth")).agg(spans.alias("spans"))
        make = lambda costs, edits: join_all([tuple(zip(c, e)) for c, e in zip(costs, edits)])
        cells = keep(_cells(longer.select("conv", "nth", "spans.costs", "spans.edits"), make), "cells")
    whole = [F.struct(F.col("costs")[i].alias("cost"), F.col("edits")[i].alias("audit")) for i in map(SYMBOLS.index, WHOLE)]
    return cells.select("conv", F.array_min(F.array(*whole)).alias("best")).select("conv", "best.*")


def _pieces(repairs: DataFrame, stretches: DataFrame) -> DataFrame:
    """``conv, stretch, edits, place, system``: the edits of each stretch, and how many repaired turns come before them.

    ``system`` is 1 if the repaired conversation begins with a system turn, else 0.
    """
    parts = stretches.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("stretch", "n", "roles"))).alias("parts"))
    frame = repairs.join(parts, "conv").select("conv", "audit", "parts.stretch", "parts.n", F.array_join("parts.roles", "").alias("roles"))
    conv = frame.schema["conv"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for i, (audit, stretches, sizes, roles) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                begin = place = 0
                deleted = len(audit) - len(audit.lstrip("D"))
                system = int(audit[deleted : deleted + 1] == "K" and roles[deleted] == "s")
                for stretch, n in zip(stretches, sizes):
                    end, left = begin, n
                    while left:
                        left -= audit[end] != "I"
                        end += 1
                    if stretch == stretches[-1]:
                        end = len(audit)
                    rows.append((i, stretch, audit[begin:end], place, system))
                    place += end - begin - audit.count("D", begin, end)
                    begin = end
            at, *columns = zip(*rows) if rows else [()] * 5
            kinds = pa.int64(), pa.string(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["conv", "stretch", "edits", "place", "system"],
            )

    return frame.mapInArrow(cut, f"conv {conv}, stretch long, edits string, place long, system long")


def _edited(rows: DataFrame, pieces: DataFrame) -> DataFrame:
    """``conv, place, role, text, edit``: the turns of the repaired conversations."""
    turns = rows.select("conv", F.shiftright("at", SPAN_BITS).alias("stretch"), "at", "role", "text")
    # The edits of a stretch come before its turns, in the place of a role.
    heads = pieces.select("conv", "stretch", F.lit(-1).cast("long").alias("at"), F.col("edits").alias("role"), F.lit("").alias("text"), "place", "system")
    both = turns.unionByName(heads, allowMissingColumns=True)
    dealt = both.repartition("conv", "stretch").sortWithinPartitions("conv", "stretch", "at")
    kind = rows.schema["conv"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, place, shift = "", 0, 0, 0
        conv = None
        for batch in batches:
            out: list[tuple] = []
            # A repaired conversation alternates, so the place tells a new turn's role.
            new = lambda: ("user", "assistant")[(place - shift) % 2]

            def inserted() -> None:
                nonlocal at, place
                while at < len(edits) and edits[at] == "I":
                    out.append((conv, place, new(), "", "I"))
                    at, place = at + 1, place + 1

            for conv, _, mark, role, text, start, system in zip(*(c.to_pylist() for c in batch.columns)):
                if mark < 0:
                    edits, at, place, shift = role, 0, start, system
                    inserted()
                    continue
                done = edits[at]
                at += 1
                if done != "D":
                    out.append((conv, place, role if done == "K" else new(), text, done))
                    place += 1
                inserted()
            kinds = batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()
            columns = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv", "place", "role", "text", "edit"])

    return dealt.mapInArrow(edit, f"conv {kind}, place long, role string, text string, edit string")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report on every conversation of ``turns`` (``conv_id, turn, role, text``).

    Repaired turns have ``conv_id, place, role, text, edit``: ``place`` runs from
    0, and ``edit`` is K (kept), R (given another role) or I (inserted). The
    report has ``conv_id, gaps`` (missing turn numbers), the number of ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` turns (an illegal one doesn't
    follow its predecessor's role), and the ``cost`` and ``audit`` of the repair:
    one letter for each edit in order, D for deleted turns.

    Turns are ordered by number, nulls first; equal numbers by role and text. A
    null role is one that nothing allows, a null text is blank. Turns without a
    conversation id form one conversation. Other columns are ignored; no rows
    give no rows.
    """
    rows = ordered_turns(turns)
    stretches = keep(_stretches(with_faults(rows)), "stretches")
    repairs = keep(_repairs(stretches), "repairs")
    repaired = _edited(rows, _pieces(repairs, stretches)).select("conv.conv_id", "place", "role", "text", "edit")

    numbers = (
        rows.groupBy("conv", "turn").agg(F.count("*"))
        .groupBy("conv").agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))
    )
    counts = stretches.groupBy("conv").agg(*(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")))
    report = repairs.join(numbers, "conv").join(counts, "conv").select(
        "conv.conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    return repaired, report


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: a hash of each conversation's ``role:text`` lines.

    A conversation is read as a stream, so its length doesn't matter for memory.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    rows = repaired.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done: list[tuple] = []
            lines = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for conv, group in groupby(lines, key=lambda x: x[0]):
                if state is None or conv != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv, hashlib.sha256()
                    state.update(next(group)[1].encode())
                for _, line in group:
                    state.update(b"\n" + line.encode())
            yield _hashes(done, batch.schema.field(0).type)
        if state is not None:
            yield _hashes([(current, state.hexdigest())], batch.schema.field(0).type)

    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
    return in_order.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def _hashes(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    convs, hashes = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(convs, kind), pa.array(hashes, pa.string())], ["conv_id", "repaired_sha256"])
