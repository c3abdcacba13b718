"""Token counts of whole texts through cached lengths of their pre-tokens.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with its
leading space, a run of digits, ...) and then encodes each of them on its own.
So the token count of a text is a sum over its pre-tokens, and only new
pre-tokens have to be encoded. Lengths are looked up in two tiers: a table of
the corpus's frequent pre-tokens, broadcast once, and a cache that each Python
worker fills with what it met besides. No pre-token is shuffled, apart from
the short lists of candidates that the frequent table is chosen from.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.stages import documents

TOKENIZER_FILE = "byte_bpe_50k.json"
LONG_DOCUMENT_TOKENS = 512

# Size of the broadcast table, of each partition's candidate list, and of the
# longest pre-token (in characters) that either takes. They bound memory and
# have no influence on any count.
FREQUENT = 30_000
CANDIDATES = 40_000
LONGEST_FREQUENT = 24
# Entries that a worker caches before it starts afresh.
CACHED = 600_000

# The fast encoder's regular expression overflows its stack on runs of about a
# million white-space characters, so texts with a run of this length avoid it.
LONG_SPACE = re.compile(r"\s{50000}")

# How the tokenizer cuts a text, written for Python's re module.
PRETOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Characters that re may class differently (numbers that are no digits, rare
# scripts, separators 1C-1F). Texts that have one go to the tokenizer whole.
UNUSUAL = re.compile(
    "[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0250-\u036f\u0530-\u200f\u2028-\u202f\u205f-\u209f\u20c0-\u3040"
    "\u3097-\u30a0\u30fb-\u4dff\u9fa6-\uabff\ud7a4-\U0010ffff]"
)


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the tokenizer's file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON, after checking that it cuts texts the way this module does."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    spec = json.loads(text)
    cut = spec.get("pre_tokenizer") or {}
    if cut.get("type") != "ByteLevel" or not cut.get("use_regex", True) or cut.get("add_prefix_space") or spec.get("normalizer"):
        raise ValueError(f"{path} is not a byte-level BPE tokenizer with the standard pre-token pattern")
    return text


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in the vocabulary.

    Bytes that Latin-1 prints stand for themselves; the others, in order, for
    the characters from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(others)}


class Encoder(dict):
    """What ``value`` makes of the ids of each pre-token; missing ones are encoded and cached."""

    def __init__(self, tokenizer: str, value: Callable[[list[int]], object]):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer)
        self.model = self.library.model
        self.value = value
        self.letters = _byte_letters()
        self.frequent: dict[str, object] = {}
        self.special = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]

    def start(self, frequent: dict[str, object]) -> None:
        """Take ``frequent`` as the entries that are never given up."""
        if self.frequent is not frequent:
            self.frequent = frequent
            self.update(frequent)

    def __missing__(self, pretoken: str) -> object:
        letters = pretoken.encode().decode("latin-1").translate(self.letters)
        value = self[pretoken] = self.value([t.id for t in self.model.tokenize(letters)])
        return value

    def look_up(self, texts: Iterable[str]) -> Iterator[list]:
        """For each text the values of its pre-tokens, or one value for the whole text."""
        for text in texts:
            if UNUSUAL.search(text) or any(s in text for s in self.special):
                yield [self.value(self.library.encode(text, add_special_tokens=False).ids)]
                continue
            if len(self) > CACHED + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            yield list(map(self.__getitem__, PRETOKEN.findall(text)))


def fast_ids(tokenizer: str) -> Callable[[str], list[int]]:
    """A function from a text to its ids, for work that needs the ids of every token.

    It runs the same vocabulary in tiktoken, which is faster on whole texts, and
    leaves texts with unusual characters, special strings or very long runs of
    white space to tokenizers.
    """
    import tiktoken

    encoder = Encoder(tokenizer, len)
    codes = {chr(letter): byte for byte, letter in encoder.letters.items()}
    vocabulary = json.loads(tokenizer)["model"]["vocab"]
    ranks = {bytes(codes.get(c, ord(c)) for c in w): i for w, i in vocabulary.items() if w not in encoder.special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    fast = tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def ids(text: str) -> list[int]:
        if UNUSUAL.search(text) or LONG_SPACE.search(text) or any(s in text for s in encoder.special):
            return encoder.library.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return ids


@lru_cache(maxsize=1)
def _length_encoder(tokenizer: str) -> Encoder:
    return Encoder(tokenizer, len)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent pre-tokens of a partition; rare ones are let go whenever the count grows large."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(PRETOKEN.findall(text or ""))
            if len(counts) > 10 * CANDIDATES:
                counts = Counter(dict(heapq.nlargest(5 * CANDIDATES, counts.items(), key=lambda x: x[1])))
    top = heapq.nlargest(CANDIDATES, ((n, w) for w, n in counts.items() if n > 1 and len(w) <= LONGEST_FREQUENT))
    yield pa.RecordBatch.from_arrays(
        [pa.array([w for _, w in top], pa.string()), pa.array([n for n, _ in top], pa.int64())], ["pretoken", "n"]
    )


def frequent_lengths(docs: DataFrame, tokenizer: str, size: int = FREQUENT) -> dict[str, int]:
    """Token counts of the ``size`` most frequent pre-tokens over all documents."""
    top = (
        docs.select("text")
        .mapInArrow(_candidates, "pretoken string, n long")
        .groupBy("pretoken").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "pretoken").limit(size)
        .collect()
    )
    words = [r["pretoken"] for r in top]
    encoder = _length_encoder(tokenizer)
    return dict(zip(words, (len(e.ids) for e in encoder.library.encode_batch(words, add_special_tokens=False))))


def token_counts(docs: DataFrame, tokenizer: str, limit: int = LONG_DOCUMENT_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``tokenizer`` is the JSON from ``read_tokenizer``. Counts are those of the
    tokenizers library with its defaults and no added special tokens. A null
    text counts as an empty one, with 0 bytes and 0 tokens; repeated rows are
    counted each; other columns of ``docs`` are ignored.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _length_encoder(tokenizer)
        encoder.start(frequent.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            tokens = [sum(x) for x in encoder.look_up(texts)]
            sizes = [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    return token_counts(documents(spark, data_dir), read_tokenizer(tokenizer_path()))
