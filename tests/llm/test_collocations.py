"""Collocations against a plain count over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

from relgraph.llm import collocations
from tests.llm.samples import SCHEMA

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, longest, least, top):
    count, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                count[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = Counter()
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inner[p[i : i + k]] = max(inner[p[i : i + k]], a)
        found = []
        for p, a in often.items():
            if inner[p] < a:
                score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_up(seed, n):
    """Texts of a few words in random order, with some fixed phrases among them."""
    rng = random.Random(seed)
    words = ["la", "Le", "LI", "é", " x", "of", "t'", *"abcdefgh"]
    phrases = ["new york city hall", "la la la la", "at once", "by the way of all"]
    rows = []
    for i in range(n):
        parts = [rng.choice(phrases if rng.random() < 0.2 else words) for _ in range(rng.randint(0, 60))]
        text = "".join(p + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ",", "\x0b"]) for p in parts)
        rows.append((i, text, ["xa", "xo", None][i % 3], "s", len(text), i, "t"))
    return [*rows, *rows[:20], (n, None, "xa", "s", 0, 0, "t"), (n + 1, "a b " * 5000, "xz", "s", 0, 0, "t"), (n + 2, " \n", "xy", "s", 0, 0, "t")]


def test_phrases_are_those_of_a_plain_count(spark, monkeypatch):
    rows = made_up(1, 400)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = plain(rows, 5, 12, 30)
    assert len({r[0] for r in want}) == 4
    assert sorted(map(tuple, collocations.collocations(docs, min_count=12, top=30).collect())) == want
    # A crowded filter and small counting tables change nothing.
    monkeypatch.setattr(collocations, "LEAST_FILTER", 15)
    monkeypatch.setattr(collocations, "LARGEST_FILTER", 15)
    monkeypatch.setattr(collocations, "COUNTED", 50)
    monkeypatch.setattr(collocations, "ROW", 40)
    assert sorted(map(tuple, collocations.collocations(docs, min_count=12, top=30).collect())) == want


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3 * 10**13 + 1
    counts = spark.createDataFrame([([1], big), ([2], big), ([1, 2], big - 7)], "words array<long>, a long")
    frequent = spark.createDataFrame([(1, "xa", "a", big), (2, "xa", "b", big)], "id long, lang string, word string, n long")
    totals = spark.createDataFrame([("xa", 2 * big)], "lang string, n long")
    row = collocations._scored(counts, frequent, totals).first()
    assert row["score"] == 1000 * (big - 7) * 2 * big // (big * big)


def test_no_documents(no_docs):
    assert collocations.collocations(no_docs).collect() == []
