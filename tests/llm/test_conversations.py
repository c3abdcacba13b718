"""Conversation repair against a shortest-path search on small made-up conversations."""

import hashlib
import heapq
import random
from collections import defaultdict

from relgraph.llm import conversations
from relgraph.llm.conversations import DELETE, INSERT, REROLE, SPACES, STEPS, TRUNCATED

SCHEMA = "conv_id long, turn long, role string, text string, conv string, at int, place int"


def searched(rows):
    """The report of one conversation and its repaired turns, by a search over all edits."""
    seen, faults = set(), []
    for _, role, text in rows:
        solid = text.rstrip(SPACES)
        faults.append("b" if not solid else "d" if (role, text) in seen else "." if solid[-1] in ".!?" else "t")
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    names = {"u": "user", "a": "assistant"}
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, i, state, out = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            return (gaps, *(faults.count(f) for f in "bdt"), illegal, cost, edits), list(out)
        if (i, state) in done:
            continue
        done.add((i, state))
        for new, name in names.items():
            if state in STEPS[new]:
                heapq.heappush(heap, (cost + INSERT, edits + "I", i, STEPS[new][state], (*out, (name, ""))))
        if i == len(rows):
            continue
        _, role, text = rows[i]
        heapq.heappush(heap, (cost + DELETE, edits + "D", i + 1, state, out))
        if faults[i] in "bd":
            continue
        extra = TRUNCATED * (faults[i] == "t")
        if state in STEPS.get(role[:1], {}):
            heapq.heappush(heap, (cost + extra, edits + "K", i + 1, STEPS[role[:1]][state], (*out, (role, text))))
        for new, name in names.items():
            if state in STEPS[new]:
                heapq.heappush(heap, (cost + extra + REROLE, edits + "R", i + 1, STEPS[new][state], (*out, (name, text))))


def made_up(seed, lengths):
    """Random turns, whose texts mean nothing, with every fault that a repair has to deal with."""
    rng = random.Random(seed)
    rows = []
    for conv, n in enumerate(lengths):
        for turn in range(n):
            role = rng.choice(["system", None, "tool"]) if rng.random() < 0.15 else ("user", "assistant")[turn % 2]
            text = rng.choice([f"text {rng.randrange(9)}.", f"text {turn}?", "no end", " \n", "", None, "é! \t"])
            number = None if rng.random() < 0.05 else turn + (rng.random() < 0.1)
            rows.append((conv or None, number, role, text, "c", 1, 2))
    return rows


def check(spark, rows):
    repaired, report = conversations.repair(spark.createDataFrame(rows, SCHEMA).repartition(3))
    reports = {r[0]: tuple(r)[1:] for r in report.collect()}
    turns = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r["place"]):
        assert r["place"] == len(turns[r["conv_id"]])
        turns[r["conv_id"]].append((r["role"], r["text"]))
    hashes = dict(map(tuple, conversations.digests(repaired).collect()))
    by_conv = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        by_conv[conv].append((turn, role or "", text or ""))
    assert reports.keys() == by_conv.keys()
    for conv, these in by_conv.items():
        these.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2].encode()))
        want, out = searched(these)
        assert (reports[conv], turns.get(conv, [])) == (want, out)
        if out:
            assert hashes[conv] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_repairs_are_the_cheapest(spark):
    check(spark, made_up(1, [i % 9 + 1 for i in range(150)]))


def test_a_long_conversation_is_parsed_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SPAN_BITS", 2)
    check(spark, made_up(2, [3, 300, 1, 40]))


def test_no_conversations(spark):
    repaired, report = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert repaired.collect() == report.collect() == conversations.digests(repaired).collect() == []
