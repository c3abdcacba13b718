"""A ledger of quality rules, and keep-or-drop policies applied to it afterwards.

Every rule is evaluated once. The ledger keeps the measurements and one bit for
each failed rule, so a new policy, or the question what a rule costs, needs the
ledger only and never the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.stages import documents

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Each rule by name, with the condition on the measurements under which a text
# fails it. A rule's place in this list is its bit; new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
}


@dataclass(frozen=True)
class Policy:
    """A text is dropped if it fails any of ``rules``."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", ("few_words", "repeated_phrases"))
PROSE = Policy("prose-1", tuple(RULES))


def repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words within three-word runs that occur more than once in ``words``.

    The hashes of all runs are sorted with their places, so equal runs stand
    side by side. The places of those with an equal neighbour are sorted again,
    and each covers the words up to the next one, three at most. Every step is
    a column of its own, so that it is computed once.
    """
    word = lambda i: F.try_element_at("words", i)
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1))),
        lambda i: F.struct(F.xxhash64(word(i), word(i + 1), word(i + 2)).alias("h"), i.alias("i")),
    )
    runs = F.sort_array(runs)
    after = lambda c: F.slice(c, 2, F.greatest(F.size(c), F.lit(1)))
    pairs = F.zip_with("_runs", after("_runs"), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    places = F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs))))
    covered = F.zip_with("_places", after("_places"), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    return (
        df.withColumn("_runs", runs)
        .withColumn("_places", places)
        .withColumn("n_repeat_words", F.aggregate(covered, F.lit(0), lambda total, x: total + x).cast("long"))
        .drop("_runs", "_places")
    )


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and what the rules look at; a null text has no words."""
    words = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("t")).select(
        "doc_id", "t",
        F.array_remove(F.split("t", SPACES), "").alias("words"),
        F.filter(F.split("t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    return repeated_words(words).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("t") - F.length(F.translate("t", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").cast("long").alias("n_lines"),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements, and ``failed``: bit ``i`` is set if rule ``i`` of RULES fails.

    One row for each row of ``docs``, repeated ones included; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    bits = sum((F.when(F.expr(c), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(RULES.values())), F.lit(0))
    return measured(docs).withColumn("failed", bits.cast("long"))


def fails(policy: Policy) -> Column:
    """Whether a row of the ledger fails ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) != 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """``rule, fails, only`` for each rule of ``policy``.

    ``fails`` is how many texts the rule fails, and ``only`` how many would be
    kept if it alone were taken out. The ledger is first counted by failure
    bits, of which there are few, whatever its length.
    """
    failed = F.col("failed").bitwiseAND(F.lit(policy.mask))
    by_bits = rows.groupBy(failed.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in policy.rules])
    each = by_bits.select("bits", "n", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("only"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base and the prose policy."""
    return ledger(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(BASE).alias("base_failed"),
        (~(fails(BASE) | fails(PROSE))).alias("kept"),
        "failed",
    )
