"""Packed token ids: exact round trips through blocks and through whole stores."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from relgraph.llm import packing, token_files, tokens


@pytest.mark.parametrize("n", [0, 1, 127, 128, 129, 5000])
@pytest.mark.parametrize("highest", [0, 1, 300, 50_257, 2**32 - 1])
def test_blocks_give_back_the_ids(n, highest):
    ids = (np.random.default_rng(n).pareto(1, n) * highest / 50).clip(0, highest).astype(np.uint32)
    packed = token_files.pack_blocks(ids)
    assert token_files.unpack_blocks(packed).tolist() == ids.tolist()
    assert token_files.unpack_blocks(packed, 100, 300).tolist() == ids[100:300].tolist()


def test_a_few_large_ids_do_not_widen_a_block():
    ids = np.arange(128 * 50, dtype=np.uint32) % 16
    plain = len(token_files.pack_blocks(ids))
    ids[::128] = 4_000_000_000
    assert len(token_files.pack_blocks(ids)) == plain + 50 * 5


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.read_tokenizer(tokens.tokenizer_path())


def test_stores_hold_the_documents_in_order(spark, repeated, texts, tokenizer, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 2000)
    token_files.write_tokens(repeated.repartition(5), tokenizer, f"{scratch}/ids")
    library = Tokenizer.from_str(tokenizer)
    corpus, want = [], []
    for doc in sorted([*texts, *texts]):
        ids = [*library.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        want.append((doc, len(corpus), ids))
        corpus += ids
    found = sorted(token_files.read_tokens(spark, f"{scratch}/ids").collect(), key=lambda r: r["start"])
    assert [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found] == want
    assert all(r["n_tokens"] == len(r["ids"]) // 4 for r in found)
    for first, last in [(0, 10), (1990, 9001), (len(corpus) - 5, len(corpus) + 5), (len(corpus), len(corpus) + 1)]:
        rows = sorted(token_files.read_stretch(spark, f"{scratch}/ids", first, last).collect())
        assert sum((r["ids"] for r in rows), []) == corpus[first:last]


def test_an_empty_store(spark, no_docs, tokenizer, scratch):
    token_files.write_tokens(no_docs, tokenizer, f"{scratch}/ids")
    assert token_files.read_tokens(spark, f"{scratch}/ids").collect() == []


def test_long_runs_of_white_space_are_encoded_and_packed(spark, tokenizer):
    text = "a" + "\n" * 2_000_000 + "b"
    ids = tokens.fast_ids(tokenizer)(text)
    assert ids == Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids
    rows = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), tokenizer).collect()
    assert sum(r["length"] for r in rows) == len(ids) + 1
