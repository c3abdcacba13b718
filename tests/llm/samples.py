"""Small made-up documents with the odd rows that every operation has to stand."""

import random
import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank int, team string"


def sentence(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def rows(seed: int = 1, n: int = 60) -> list[tuple]:
    """Texts of two made-up languages, with copies, near copies, a shared passage and odd rows.

    ``rank`` and ``team`` are columns whose names the operations use inside.
    """
    rng = random.Random(seed)
    passage = sentence(rng, 30)
    texts: list[tuple] = []
    for i in range(n):
        lang, letters = ("xa", "abcdefghij") if i % 3 else ("xo", "opqrstuvwé")
        texts.append((sentence(rng, rng.randint(1, 150), letters), lang))
    texts += [texts[3]] * 4 + [texts[7]]  # exact copies
    words = texts[5][0].split() + sentence(rng, 100).split()
    texts.append((" ".join(words), "xa"))
    for i in (10, 60):  # near copies: one word differs
        texts.append((" ".join([*words[:i], "zzz", *words[i + 1 :]]), "xa"))
    texts += [(f"{sentence(rng, 12)}\n{passage}\t{sentence(rng, 3)}", "xa") for _ in range(4)]
    texts += [
        (None, "xa"), ("", "xa"), (" \n\t ", None), ("...", "xo"), ("one", None), ("A b C", "xa"), ("a b c", "xa"),
        ("la " * 3000, "xa"), (sentence(rng, 20_000), "xa"), ("x" * 5000, None), ("naïve ½ ᾳ 𝒳 <|endoftext|> \x1c end", "xa"),
    ]
    return [
        (3 * i + 1, t, lang, f"s{i % 5 % 3}" if i % 11 else None, len(t or ""), i, "t") for i, (t, lang) in enumerate(texts)
    ]
