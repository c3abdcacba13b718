"""Mixing, sharding and the whole pipeline on small documents."""

import random
import tempfile
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

import corpus_pipeline
from relgraph.llm import sharding, stages
from relgraph.llm.mixing import PERIOD, fair_period, in_mixed_order, mix, whole_parts
from relgraph.llm.sharding import shard
from relgraph.llm.stages import keep
from tests.llm.samples import sentence


def test_every_source_stays_within_one_block_of_its_share():
    parts = whole_parts({"a": 6, "b": 3, "c": 0.9, "d": 0.1, "e": 1e-9})
    assert sum(parts.values()) == PERIOD and min(parts.values()) == 1
    done = Counter()
    for slots, (source, block) in enumerate(fair_period(parts), 1):
        assert block == done[source]
        done[source] += 1
        assert all(abs(done[s] - slots * n / PERIOD) < 1 for s, n in parts.items())
    assert done == parts


def test_mixed_documents_are_complete_and_follow_their_blocks(docs, no_docs, texts):
    found = mix(docs, {"s0": 2, "s1": 1}, block_chars=500).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    teams = defaultdict(set)
    for r in found:
        assert r["block"] == r["place"] // 500
        teams[r["slot"]].add((r["source"] if r["source"] in ("s0", "s1") else "rest", r["block"]))
    assert all(len(t) == 1 for t in teams.values())
    assert mix(no_docs).collect() == []


def test_text_follows_the_weights_from_the_start(spark):
    docs = spark.createDataFrame([(i, "x" * 100, "ab"[i % 4 == 0]) for i in range(2000)], "doc_id long, text string, source string")
    read = Counter()
    for r in sorted(mix(docs, {"a": 2, "b": 1}, block_chars=500).collect(), key=lambda r: (r["slot"], r["place"])):
        read[r["source"]] += r["n_chars"]
        if r["all_sources"]:
            assert abs(read["a"] - sum(read.values()) * 2 / 3) <= 500 + 100
    assert read == {"a": 150_000, "b": 50_000}


def test_many_sources_each_follow_their_own_weight(spark):
    rows = [(i, "x" * 100, f"s{i % 200}") for i in range(20_000)]
    weights = {f"s{k}": 1 + k % 7 for k in range(200)}
    taken, slots = Counter(), set()
    for r in sorted(mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights, block_chars=100).collect(),
                    key=lambda r: r["slot"]):
        taken[r["source"]] += 1
        slots.add(r["slot"])
        if r["all_sources"]:
            parts = whole_parts(weights, 4000)
            assert abs(taken[r["source"]] - len(slots) * parts[r["source"]] / 4000) < 1
    assert sum(taken.values()) == len(rows)


def test_mixed_order_keeps_all_rows(docs, repeated):
    want = [r["doc_id"] for r in sorted(mix(docs).collect(), key=lambda r: (r["slot"], r["place"]))]
    got = in_mixed_order(docs)
    assert got.columns == docs.columns
    assert [r["doc_id"] for r in got.collect()] == want
    assert in_mixed_order(repeated).count() == repeated.count()


def test_shards_are_even_and_keep_copies_together(docs, no_docs, repeated, texts):
    found = shard(docs, 4).collect()
    slots = defaultdict(list)
    where = defaultdict(set)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        if texts[r["doc_id"]]:
            where[texts[r["doc_id"]]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(len(s) == 1 for s in where.values())
    assert Counter(r["doc_id"] for r in shard(repeated, 4).collect()) == Counter({d: 2 for d in texts})
    assert shard(no_docs).collect() == []


def pairs_apart(spark, hot, pairs, alone, shards=8):
    """How many of ``pairs`` texts with two copies are split, beside one text with ``hot`` copies."""
    texts = ["same"] * hot + [f"pair {i // 2}" for i in range(2 * pairs)] + [f"text {i}" for i in range(alone)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    where, sizes = defaultdict(set), Counter()
    for r in shard(docs, shards).collect():
        where[texts[r["doc_id"]]].add(r["shard"])
        sizes[r["shard"]] += 1
    assert max(sizes.values()) - min(sizes.values()) <= 1
    return sum(len(s) > 1 for text, s in where.items() if text.startswith("pair"))


def test_copies_meet_where_there_is_room(spark):
    assert pairs_apart(spark, hot=1000, pairs=600, alone=800) <= 8
    assert pairs_apart(spark, hot=0, pairs=1000, alone=0) <= 16


def test_displaced_copies_stay_together_in_large_tables(spark, monkeypatch):
    monkeypatch.setattr(stages, "ROWS_PER_BUCKET", 100)  # as if there were many rows
    monkeypatch.setattr(sharding, "_settle", lambda teams, *_: teams.select("text1", "text2", "home", F.lit(0).alias("shard")))
    assert pairs_apart(spark, hot=0, pairs=400, alone=0, shards=4) <= 4


def test_copies_beyond_a_quota_are_spread(spark):
    docs = spark.createDataFrame([(i, "same" if i < 60 else f"text {i}") for i in range(100)], "doc_id long, text string")
    sizes = Counter(r["shard"] for r in shard(docs, 4).collect())
    assert set(sizes.values()) == {25}


def test_sequences_follow_the_mixture(spark):
    # Made-up texts; the sources differ in length, and the first files are the smallest.
    rng = random.Random(8)
    rows = [(i, sentence(rng, rng.randint(5, 60) * (1 + i % 2)), "ab"[i % 4 == 0]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    at = {r["doc_id"]: (r["slot"], r["place"]) for r in mix(docs, {"a": 1, "b": 1}, block_chars=2000).collect()}
    mixed = sorted(docs.collect(), key=lambda r: at[r["doc_id"]])
    path = tempfile.mkdtemp(prefix="relgraph-test-")
    for k, (low, high) in enumerate([(0, 100), (100, 400), (400, 1200), (1200, 3000)]):
        part = pa.table({c: [r[c] for r in mixed[low:high]] for c in docs.columns})
        pq.write_table(part, f"{path}/part-{k:05}.parquet")
    packed = dict(corpus_pipeline.STAGES)["packing"](spark, spark.read.parquet(path), "").collect()
    place = {r["doc_id"]: i for i, r in enumerate(mixed)}
    assert [r["doc_id"] for r in sorted(packed, key=lambda r: (r["position"], r["piece"])) if not r["piece"]] == list(place)
    least = defaultdict(lambda: len(rows))
    for r in packed:
        least[r["sequence_id"]] = min(least[r["sequence_id"]], place[r["doc_id"]])
    assert sorted(least) == list(range(len(least)))
    assert [least[i] for i in range(len(least))] == sorted(least.values())
    source, tokens = {r[0]: r[2] for r in rows}, Counter()
    for r in packed:
        if r["sequence_id"] < len(least) // 10:
            tokens[source[r["doc_id"]]] += r["length"]
    assert abs(tokens["b"] / sum(tokens.values()) - 0.5) < 0.1


def test_stages_leave_columns_of_any_name_alone(spark):
    extra = ("_at", "_gone", "_drop", "_drop_id", "_lines", "n_dropped_lines", "at", "row", "lines", "low", "place")
    rows = [(i, f"made-up text number {i} of this test\nEnd", None, "s", 9, *(f"{c} {i}" for c in extra)) for i in range(12)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in extra)
    table = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = keep(stage(spark, table, ""), "test-stage")
        assert table.columns == schema.replace(",", "").split()[::2], name
    left = table.collect()
    assert left and all(r[c] == f"{c} {r['doc_id']}" for r in left for c in extra)


def test_pipeline_stages_take_each_other_s_tables(spark, docs, no_docs, texts):
    table = docs
    for name, stage in corpus_pipeline.STAGES:
        before, table = table, keep(stage(spark, table, ""), "test-stage")
        if name != "packing":
            assert table.columns == docs.columns
    assert {r["doc_id"] for r in table.collect()} == {r["doc_id"] for r in before.collect()} <= set(texts)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, "").collect() == []
