"""Language identification with a sparse linear model on character n-grams.

Features are hashed runs of one to three characters, weighted by TF-IDF. A
multinomial logistic regression is trained on them with the
follow-the-regularised-leader update, whose L1 part leaves most weights at
exactly zero, and a temperature fitted on rows kept out of training turns its
outputs into honest probabilities.

Document frequencies are counted over all labelled documents. The weights are
learned on a bounded sample, at most about ``PER_LANGUAGE`` documents of each
language, whose features are gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.stages import documents

DIMENSIONS = 1 << 15
ORDERS = (1, 2, 3)
# Documents to learn from: at most about so many in all, and of each language.
LEARNED_FROM = 60_000
PER_LANGUAGE = 1500
UNKNOWN = "und"
MIN_SCORE = 0.5
SLICE_CHARS = 1 << 20
FOLDS = 5

# Follow-the-regularised-leader: learning rate, its smoothing, L1 and L2 penalty.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.1
EPOCHS = 3
# Average TF-IDF values are small fractions; this brings a text's to the order of 1.
SCALE = 20.0


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: np.ndarray  # DIMENSIONS x languages, with the inverse document frequencies worked in
    bias: np.ndarray
    temperature: float


def _features(texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of texts: first text, their number, each text's first n-gram, all n-grams' hashes.

    Texts are joined by as many zero characters as the longest n-gram has, so no
    n-gram spans two texts; those at an end of a text hold zeros and say so.
    """
    gap = "\0" * max(ORDERS)
    begin = 0
    while begin < len(texts):
        end, size = begin, 0
        while end < len(texts) and (end == begin or size + len(texts[end]) <= SLICE_CHARS):
            size += len(texts[end])
            end += 1
        lowered = [t.lower() for t in texts[begin:end]]
        sizes = np.array([len(t) + len(gap) for t in lowered])
        chars = np.frombuffer((gap.join(lowered) + 2 * gap).encode("utf-32-le", "replace"), np.uint32)
        n = int(sizes.sum())
        grams = np.empty((n, len(ORDERS)), np.uint16)
        h = np.zeros(n, np.uint32)
        for i, order in enumerate(ORDERS):
            h = (h ^ chars[order - 1 : order - 1 + n]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
            grams[:, i] = (h + np.uint32(order * 7919)) & np.uint32(DIMENSIONS - 1)
        yield begin, end - begin, np.cumsum(sizes) - sizes, grams
        begin = end


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(DIMENSIONS, np.int64)
    seen = np.zeros(DIMENSIONS, bool)
    for batch in batches:
        for _, n, starts, grams in _features([t or "" for t in batch.column(0).to_pylist()]):
            for a, b in zip(starts, [*starts[1:], len(grams)]):
                seen[:] = False
                seen[grams[a:b].ravel()] = True
                counts += seen
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())], ["feature", "n"])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct features and their shares of all its n-grams."""
    for batch in batches:
        features, shares = [], []
        for _, n, starts, grams in _features([t or "" for t in batch.column(1).to_pylist()]):
            for a, b in zip(starts, [*starts[1:], len(grams)]):
                f, k = np.unique(grams[a:b].ravel(), return_counts=True)
                features.append(f.astype(np.int32))
                shares.append((k / k.sum()).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(features, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
            ["lang", "features", "shares"],
        )


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(rows: list[tuple[int, np.ndarray, np.ndarray]], languages: int, epochs: int = EPOCHS,
                      l1: float = L1, l2: float = L2, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias from ``(label, features, values)`` rows, one row at a time."""
    z = np.zeros((DIMENSIONS + 1, languages))
    n = np.zeros((DIMENSIONS + 1, languages))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        rate = (BETA + np.sqrt(n[at])) / ALPHA + l2
        return np.where(np.abs(z[at]) <= l1, 0.0, -(z[at] - np.sign(z[at]) * l1) / rate)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            label, features, values = rows[i]
            at = np.append(features, DIMENSIONS)  # the last row is the bias
            x = np.append(values, 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA
            z[at] += g - step * w
            n[at] += g * g
    w = weights(slice(None))
    return w[:-1], w[-1]


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the outputs under which the labels are likeliest."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 120)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> Model | None:
    """Learn from ``text`` and ``lang`` of ``labelled``, which has ``doc_id`` to sample by.

    Rows without text or language teach nothing; without any row left there is
    no model. Every language is learned: where there are many, ``LEARNED_FROM``
    is shared by all of them.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    top = labelled.groupBy("lang").count().collect()
    if not top:
        return None
    languages = sorted(r["lang"] for r in top)
    per_language = min(per_language, max(1, LEARNED_FROM // len(languages)))
    share = F.create_map(*[F.lit(x) for r in top for x in (r["lang"], min(1.0, per_language / r["count"]))])
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1_000_000)) / 1e6
    sample = (
        labelled.where(draw < share[F.col("lang")]).select("lang", "text")
        .mapInArrow(_frequencies, "lang string, features array<int>, shares array<float>")
        .toArrow()
    )
    found = labelled.select("text").mapInArrow(_document_frequencies, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(DIMENSIONS)
    frequency[found["feature"].to_numpy()] = found["n"].to_numpy()
    idf = SCALE * (1 + np.log((1 + sum(r["count"] for r in top)) / (1 + frequency)))

    code = {lang: i for i, lang in enumerate(languages)}
    rows = []
    for lang, features, shares in zip(*(sample[c] for c in ("lang", "features", "shares"))):
        f = features.values.to_numpy()
        rows.append((code[lang.as_py()], f, shares.values.to_numpy() * idf[f]))
    order = np.random.default_rng(11).permutation(len(rows))
    rows = [rows[i] for i in order]
    kept_out = len(rows) // FOLDS
    weights, bias = follow_the_leader(rows[kept_out:], len(languages))
    logits = np.array([x @ weights[f] + bias for _, f, x in rows[:kept_out]]).reshape(kept_out, -1)
    temperature = _temperature(logits, np.array([y for y, _, _ in rows[:kept_out]], int))
    return Model(languages, (weights * idf[:, None]).astype(np.float32), bias, temperature)


def _told(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """For each text the number of its language and the score; score 0 for a text without a letter."""
    texts = texts.fill_null("")
    known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
    best = np.zeros(len(texts), int)
    score = np.zeros(len(texts))
    for first, n, starts, grams in _features(texts.to_pylist()):
        total = np.zeros((n, len(model.languages)))
        for column in grams.T:
            total += np.add.reduceat(model.weights[column], starts)
        counts = np.diff([*starts, len(grams)])[:, None] * len(ORDERS)
        odds = _softmax((total / counts + model.bias) / model.temperature)
        best[first : first + n] = odds.argmax(axis=1)
        score[first : first + n] = odds.max(axis=1)
    return best, np.where(known, score, 0.0)


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, lang_pred, score`` from ``text`` alone, over the whole text.

    ``und`` with score 0 stands for a null text, one without a letter, and any
    text when there is no model. Repeated rows are predicted each.
    """
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = _told(batch.column(1), model)
            names = [model.languages[i] if s else UNKNOWN for i, s in zip(best, score)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: Model | None, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` whose language is told with at least ``min_score``.

    All columns stay as they are. Without a model nothing can be told, and every row stays.
    """
    if model is None:
        return docs
    text = docs.columns.index("text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_told(batch.column(text), model)[1] >= min_score))

    return docs.mapInArrow(work, docs.schema)


def held_out() -> Column:
    """One document in five, told by its id, is never learned from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % FOLDS == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a known one."""
    docs = documents(spark, data_dir)
    found = predict(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
