"""Repeated passages, near duplicates and recurring lines against plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from relgraph.llm.boilerplate import without_boilerplate
from relgraph.llm.components import components
from relgraph.llm.duplicates import links_within, near_duplicates, without_near_duplicates
from relgraph.llm.substrings import without_repeats
from tests.llm.samples import WORDS, sentence


def kept_words(texts):
    seen, out = set(), {}
    for doc in sorted(texts):
        words = WORDS.findall(texts[doc] or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        out[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


def groups(texts):
    sets = {}
    for doc, text in texts.items():
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    least = {d: d for d in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if least[a] < least[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[b] = least[a]
                    changed = True
    return {d: (len(sets[d]), least[d], least[d] == d) for d in texts}


@pytest.mark.parametrize("busy_seed", [1, 4, 5000])
def test_passages_go_where_they_occur_again(docs, texts, busy_seed):
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in without_repeats(docs, busy_seed).collect()}
    want = kept_words(texts)
    assert found == want
    assert sum(n for _, n, _ in want.values()) > 3000


def test_a_common_phrase_in_different_texts(spark):
    rng = random.Random(5)
    phrase = " ".join(f"p{i}" for i in range(14))
    some = lambda n: " ".join(f"w{rng.randrange(2)}" for _ in range(n))
    texts = {i: f"{some(rng.randrange(12))} {phrase} {some(rng.randrange(12))}" for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    want = kept_words(texts)
    for busy_seed in (1, 100, 5000):
        found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in without_repeats(docs, busy_seed).collect()}
        assert found == want
    assert sum(n > 0 for _, n, _ in want.values()) > 100


def test_passages_of_repeated_rows_and_of_no_rows(repeated, no_docs, texts):
    found = without_repeats(repeated).collect()
    want = kept_words(texts)
    assert len(found) == 2 * len(texts)
    assert all((r["n_words"], r["n_removed"], r["text"]) == want[r["doc_id"]] for r in found)
    assert without_repeats(no_docs).collect() == []


def test_near_duplicates_match_all_pairs(docs, texts):
    found = {r["doc_id"]: tuple(r)[1:] for r in near_duplicates(docs).collect()}
    want = groups(texts)
    assert found == want
    assert sum(not kept for *_, kept in want.values()) >= 8


def test_one_document_of_each_group_stays(docs, no_docs, texts):
    stay = without_near_duplicates(docs)
    assert stay.columns == docs.columns
    assert sorted(r["doc_id"] for r in stay.collect()) == sorted(d for d, (_, _, kept) in groups(texts).items() if kept)
    assert near_duplicates(no_docs).collect() == []


def test_links_need_the_original_in_the_middle():
    # Copies that each lost another fifth of an original are linked through it only.
    rng = np.random.default_rng(3)
    original = np.sort(rng.integers(0, 1 << 62, 100).astype(np.uint64))
    sets = [np.delete(original, range(i * 20, i * 20 + 20)) for i in range(4)] + [original]
    same = np.zeros((5, 10), np.uint32)
    assert set(links_within([9, 8, 7, 6, 5], sets, same)) == {(5, 6), (5, 7), (5, 8), (5, 9)}
    assert links_within([1, 2, 3, 4], sets[:4], same) == []


def test_components_of_chains_and_a_hub(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(0, 60) if i != 30] + [(100, i) for i in range(101, 400)]
    rng.shuffle(links)
    found = dict(components(spark.createDataFrame(links, "low long, high long")).collect())
    assert found == {i: 0 for i in range(1, 31)} | {i: 31 for i in range(32, 61)} | {i: 100 for i in range(101, 400)}


def test_only_lines_shared_by_different_documents_are_cut(spark):
    rng = random.Random(5)
    note = "Copyright 2019 by the made-up company of testers"
    varied = [f"Page {i} of the made-up catalogue for {sentence(rng, 1)}" for i in range(15)]
    rows = [(i, f"{sentence(rng, 40)}\n{note}\n{varied[i]}\nEnd.", i) for i in range(15)]
    copy = "\n".join(sentence(rng, 9) for _ in range(8))
    rows += [(i, copy, i) for i in range(20, 40)] + [(50, None, 1), (51, "", 1), (52, note, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line int")
    found = {r["doc_id"]: r for r in without_boilerplate(docs).collect()}
    assert len(found) == len(rows)
    for i, text, line in rows:
        lines = (text or "").split("\n")
        want = "\n".join(x for x in lines if x not in (note, "End.") and not x.startswith("Page")) if i < 15 or i == 52 else text
        assert (found[i]["text"], found[i]["line"]) == (want, line)
    assert without_boilerplate(docs.limit(0)).collect() == []


def test_copies_do_not_shield_the_boilerplate_they_hold(spark):
    rng = random.Random(6)
    note = "Licensed under the made-up terms of testers"
    copy = "\n".join(sentence(rng, 9) for _ in range(8))
    texts = [sentence(rng, 60) for _ in range(15)] + [copy] * 40
    docs = spark.createDataFrame([(i, f"{text}\n{note}") for i, text in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in without_boilerplate(docs).collect()} == dict(enumerate(texts))


def cut_plainly(texts, least=10, max_share=0.4, short_share=0.05):
    """The lines left in each text, by the rules for recurring lines in plain loops."""
    variable = lambda token: any(c in "0123456789" for c in token)
    parsed = {t: [line.split() for line in t.split("\n")] for t in set(texts)}
    leaf = lambda line: (len(line), *("*" if variable(x) else x for x in line[:6]))
    in_leaf, in_place = defaultdict(set), defaultdict(set)
    for text, lines in parsed.items():
        for line in lines:
            in_leaf[leaf(line)].add(text)
            for place, token in enumerate(line[6:]):
                in_place[leaf(line), place, token].add((text, *line))

    def template(line):
        fixed = [not variable(x) and len(in_place[leaf(line), i, x]) >= least for i, x in enumerate(line[6:])]
        lead = sum(not variable(x) for x in line[:6])
        if len(in_leaf[leaf(line)]) >= least and 2 * sum(fixed) >= len(fixed) and 2 * (lead + sum(fixed)) >= len(line):
            return leaf(line), *((i, x) for i, (x, f) in enumerate(zip(line[6:], fixed)) if f)

    found = {text: [template(line) if line else None for line in lines] for text, lines in parsed.items()}

    def often(texts):
        held = Counter(t for text in texts for t in set(found[text]) if t)
        return {t for t, n in held.items() if n >= (max(least, short_share * len(parsed)) if t[0][0] < 4 else least)}

    common = often(parsed)
    share = {text: sum(len(x) for x, t in zip(lines, found[text]) if t in common) / max(1, sum(map(len, lines))) for text, lines in parsed.items()}
    gone = often([text for text in parsed if share[text] < max_share]) & common
    return ["\n".join(x for x, t in zip(text.split("\n"), found[text]) if not t or t not in gone) for text in texts]


def without_lines(spark, texts, **limits):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return [r["text"] for r in sorted(without_boilerplate(docs, **limits).collect())]


def test_recurring_lines_are_those_of_plain_loops(spark):
    rng = random.Random(9)
    notes = ["All rights reserved", "Read more", "Page {n} of {n}", "{n} {n} {n} {n} {n}", "Sent on behalf of all the {w} team of made-up testers here",
             "Sent on behalf of all the other offices {w} nobody has ever", "one two three four five six {w} {w} {w}", "a b c"]
    chances = [0.5, 0.03, 0.2, 0.3, 0.2, 0.2, 0.3, 0.02]
    texts = []
    for _ in range(300):
        lines = [sentence(rng, rng.randint(1, 25)) for _ in range(rng.randint(3, 9))]
        for note, chance in zip(notes, chances):
            if rng.random() < chance:
                note = note.replace("{n}", str(rng.randrange(99))).replace("{w}", sentence(rng, 1))
                lines.insert(rng.randrange(len(lines)), note)
        texts.append("\n".join(lines))
    texts += [texts[0]] * 30 + ["", " \n"]
    found = without_lines(spark, texts, short_share=0.05)
    assert found == cut_plainly(texts)
    left = "\n".join(found)
    assert "All rights" not in left and "Page" not in left and "made-up" not in left and "nobody" not in left
    assert "Read more" in left and "one two three four five six" in left and "a b c" in left


def test_sentences_that_only_begin_alike_stay(spark):
    rng = random.Random(3)
    texts = [f"{sentence(rng, 40)}\nThe prize of this year goes to {sentence(rng, 4)}" for _ in range(30)]
    assert without_lines(spark, texts) == texts


def test_short_lines_go_if_many_documents_hold_them(spark):
    rng = random.Random(4)
    texts = [sentence(rng, 40) for _ in range(300)]
    assert without_lines(spark, [f"{text}\nAll rights reserved" for text in texts]) == texts
