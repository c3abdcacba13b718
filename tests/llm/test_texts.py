"""Token counts, packing, fingerprints, quality rules and languages on small documents."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from relgraph.llm import fingerprints, languages, packing, quality, tokens
from tests.llm.samples import SCHEMA, WORDS, rows


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.read_tokenizer(tokens.tokenizer_path())


def test_token_counts_are_the_library_s(docs, no_docs, texts, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    found = {r["doc_id"]: tuple(r)[1:] for r in tokens.token_counts(docs, tokenizer).collect()}
    for doc, text in texts.items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[doc] == (len((text or "").encode()), n, n > 512)
    assert tokens.token_counts(no_docs, tokenizer).collect() == []


def test_usual_characters_are_cut_as_the_library_does(tokenizer):
    library = Tokenizer.from_str(tokenizer)
    encoder, fast = tokens.Encoder(tokenizer, list), tokens.fast_ids(tokenizer)
    usual = [c for c in map(chr, range(0xD800)) if not tokens.UNUSUAL.search(c)]
    for i in range(0, len(usual), 500):
        text = "".join(f"a{c}b {c}{c}1 {c} " for c in usual[i : i + 500])
        want = library.encode(text, add_special_tokens=False).ids
        assert sum(next(encoder.look_up([text])), []) == want
        assert fast(text) == want


def test_pieces_give_back_the_ids_and_fill_sequences_without_gaps(docs, no_docs, texts, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer, with_ids=True).collect():
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text in texts.items():
        pieces = sorted(by_doc[doc], key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert all(zlib.crc32(r["ids"]) == r["ids_crc32"] for r in pieces)
        assert all(r["length"] == 1024 for r in pieces[1:])
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack_documents(no_docs, tokenizer).collect() == []


@pytest.mark.parametrize("low, high, n", [(1, 100, 40), (1, 100, 3000), (30, 60, 500), (20, 100, 900), (100, 100, 5)])
def test_plans_hold_all_pieces_and_are_no_worse_than_best_fit(low, high, n):
    counts = Counter(np.random.default_rng(n).integers(low, high + 1, n).tolist())
    plan = packing.plan_sequences(counts, 100)
    held = Counter()
    for filling, times in plan:
        assert sum(filling) <= 100
        for length in filling:
            held[length] += times
    assert held == counts
    assert sum(t for _, t in plan) <= sum(t for _, t in packing.best_fit(counts, 100))


def test_plans_of_few_short_pieces_reach_the_lower_bound():
    rng = np.random.default_rng(5)
    counts = Counter(rng.integers(1, 1024, 3000).tolist() + rng.integers(1, 200, 300).tolist())
    least = -(-sum(length * n for length, n in counts.items()) // 1024)
    assert sum(t for _, t in packing.plan_sequences(counts, 1024)) == least < sum(t for _, t in packing.best_fit(counts, 1024))


def test_a_plan_beats_best_fit_where_it_can():
    # 50+30+20 twice; best fit puts the 50s together and wastes room.
    assert sum(t for _, t in packing.plan_sequences({50: 2, 30: 2, 20: 2}, 100)) == 2
    assert sum(t for _, t in packing.plan_sequences({44: 2, 24: 3, 22: 1, 21: 2, 17: 1, 8: 1, 6: 2}, 61)) <= 5


@pytest.mark.parametrize("parts", [1, 4])
def test_fingerprints_follow_the_next_document(docs, no_docs, texts, parts):
    found = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(docs, parts).collect()}
    ids = sorted(texts)
    for doc, after in zip(ids, ids[1:] + ids[:1]):
        text, half = texts[doc] or "", len(texts[doc] or "") // 2
        edited = text[: len(text) - half] + (texts[after] or "")[:half]
        assert found[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[doc]["near_next"] <= 1
    prints = defaultdict(set)
    for doc, text in texts.items():
        prints[text or ""].add(found[doc]["fingerprint"])
    assert all(len(p) == 1 for p in prints.values())
    assert fingerprints.edited_fingerprints(no_docs, parts).collect() == []


def test_small_edits_are_nearer_than_other_texts():
    base = " ".join(f"word{i * 7919 % 1000}" for i in range(400)).encode()
    edited, other = base.replace(b"word5", b"term"), " ".join(f"sample {i * i}" for i in range(400)).encode()
    a, b, c = fingerprints.digests([base, edited, other])
    assert fingerprints.likeness(a[None], b[None])[0] > fingerprints.likeness(a[None], c[None])[0] + 0.3
    assert fingerprints.likeness(a[None], a[None])[0] == 1


def test_quality_measures_match_plain_counts(docs, no_docs, texts):
    for r in quality.ledger(docs).collect():
        text = texts[r["doc_id"]] or ""
        words = WORDS.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        twice = {i + k for i, x in enumerate(zip(words, words[1:], words[2:])) if runs[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice)
        )
        assert bool(r["failed"] & quality.BASE.mask) == (len(words) < 50 or 100 * len(twice) > 50 * len(words))
    assert quality.ledger(no_docs).collect() == []


def test_ablation_counts_what_each_rule_decides(spark):
    ledger = spark.createDataFrame([(b,) for b in (0, 1, 1, 2, 3, 4, 8)], "failed long")
    found = {r["rule"]: (r["fails"], r["only"]) for r in quality.ablation(ledger, quality.BASE).collect()}
    assert found == {"few_words": (3, 2), "repeated_phrases": (2, 1)}


def test_every_one_of_many_languages_is_learned(spark):
    # Made-up languages of three letters each.
    rng = np.random.default_rng(2)
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 1800)]
    text = lambda k: " ".join("".join(rng.choice(letters[3 * k : 3 * k + 3], 3)) for _ in range(12))
    rows = [(i, text(i % 600), f"l{i % 600}") for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = languages.predict(docs, languages.train(docs)).collect()
    right = sum(r["lang_pred"] == f"l{r['doc_id'] % 600}" for r in found)
    assert right > 0.95 * len(rows) and len({r["lang_pred"] for r in found}) > 590


def test_languages_of_held_out_documents(spark, no_docs):
    learned, unseen = (spark.createDataFrame(rows(seed, 300), SCHEMA) for seed in (3, 4))
    model = languages.train(learned)
    found = {r["doc_id"]: r for r in languages.predict(unseen, model).collect()}
    right = [found[r[0]]["lang_pred"] == r[2] for r in rows(4, 300)[:300] if len(r[1]) > 20]
    assert sum(right) > 0.97 * len(right)
    for doc, text, *_ in rows(4, 300):
        assert (found[doc]["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", text or ""))
        assert 0 <= found[doc]["score"] <= 1
    assert languages.train(no_docs) is None
    assert {r["lang_pred"] for r in languages.predict(unseen, None).collect()} == {"und"}
    assert languages.with_known_language(unseen, model).columns == unseen.columns
