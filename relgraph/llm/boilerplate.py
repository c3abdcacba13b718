"""Drop lines that recur across documents, such as licence notes and page furniture.

Lines are parsed down a tree of fixed depth: by their number of tokens, then by
their leading tokens, where a token with a digit counts as a variable field. The
lines that reach a leaf are then told apart by their other tokens. A token that
enough texts have in the same place is fixed, any other one a variable field. Lines
with the same fixed tokens share a template, if half of those other tokens and half
of all are fixed.

Copies of a whole document make each of its lines recur as well. Those are no
boilerplate: the documents that hold them consist of recurring lines, while
boilerplate stands in documents that are otherwise different. A template is
dropped only if enough different texts hold it in which recurring lines make up
a small share of the words. Then it goes from copied documents too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.stages import documents, keep

DEPTH = 6
MIN_DOCUMENTS = 10
MAX_RECURRING_SHARE = 0.4
# Lines of fewer tokens recur by chance, so this share of all different texts has to hold them.
SHORT_TOKENS = 4
SHORT_SHARE = 0.005

SPACES = r"[\x20\x09\x0B-\x0D]+"
_ROW = ["doc_id", "text_hash"]


def parsed_lines(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``doc_id, text_hash, line, n_tokens, leaf, lead_fixed, rest, rest_hash`` for every line with a token.

    Lines are numbered from 0. ``lead_fixed`` counts the leading tokens that are
    no variable fields, ``rest`` has the tokens after them. Together, ``doc_id``
    and ``text_hash`` tell rows of ``docs`` apart, unless they are the same.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line", "raw"))
    lead = F.substring_index("words", " ", depth)
    masked = F.regexp_replace(lead, "[^ ]*[0-9][^ ]*", "\n")
    tokens = lambda c: F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit(""))) + 1
    return (
        lines.select(*_ROW, "line", F.trim(F.regexp_replace("raw", SPACES, " ")).alias("words"))
        .where(F.col("words") != "")
        .select(*_ROW, "line", "words", tokens(F.col("words")).alias("n_tokens"), masked.alias("lead"), F.length(lead).alias("to"))
        .select(
            *_ROW, "line", "n_tokens", F.xxhash64("n_tokens", "lead").alias("leaf"),
            (tokens(F.col("lead")) - F.length("lead") + F.length(F.replace("lead", F.lit("\n"), F.lit("")))).alias("lead_fixed"),
            F.expr("substr(words, to + 2)").alias("rest"),
        )
        .withColumn("rest_hash", F.xxhash64("rest"))
    )


def with_templates(lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id, text_hash, line, n_tokens, template`` for the lines that may share a template with others."""
    leaves = lines.select("leaf", "text_hash").distinct().groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    found = keep(lines.join(leaves.select("leaf"), "leaf"), "lines-in-leaves")
    form = ["leaf", "rest_hash"]
    forms = (
        found.groupBy(*form, "text_hash").agg(*(F.first(c).alias(c) for c in ("rest", "n_tokens", "lead_fixed")))
        .groupBy(*form).agg(F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("rest", "n_tokens", "lead_fixed")))
    )
    forms = keep(forms, "line-forms")
    tokens = forms.where("rest <> ''").select(*form, "n", F.posexplode(F.split("rest", " ")).alias("place", "token"))
    here = ["leaf", "place", "token"]
    fixed = (
        tokens.where(~F.col("token").rlike("[0-9]"))
        .groupBy(*here).agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents).select(*here)
    )
    kept = tokens.join(fixed, here).groupBy(*form).agg(
        F.count("*").alias("fixed"), F.bit_xor(F.xxhash64("place", "token")).alias("tokens")
    )
    fixed_tokens, others = F.coalesce("fixed", F.lit(0)), F.greatest(F.col("n_tokens") - DEPTH, F.lit(0))
    alike = (2 * fixed_tokens >= others) & (2 * (F.col("lead_fixed") + fixed_tokens) >= F.col("n_tokens"))
    templates = forms.join(kept, form, "left").where(alike).select(*form, F.xxhash64("leaf", "tokens").alias("template"))
    return found.join(templates, form).select(*_ROW, "line", "n_tokens", "template")


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, max_share: float = MAX_RECURRING_SHARE,
                    short_share: float = SHORT_SHARE) -> DataFrame:
    """``doc_id, text_hash, lines``: the numbers of the lines to drop from each document.

    A template is dropped if ``min_documents`` different texts hold it in which
    recurring lines have a share of less than ``max_share``. One of fewer than
    ``SHORT_TOKENS`` tokens needs ``short_share`` of all different texts besides.
    """
    lines = keep(parsed_lines(docs), "lines")
    found = keep(with_templates(lines, min_documents), "recurring-lines")
    words = lines.groupBy(*_ROW).agg(F.sum("n_tokens").alias("all_words"))
    texts = lines.select("text_hash").distinct().count()
    enough = F.when(F.col("n_tokens") < SHORT_TOKENS, F.greatest(F.lit(short_share * texts), F.lit(min_documents))).otherwise(min_documents)
    held = found.select("text_hash", "template", "n_tokens").distinct().groupBy("template", "n_tokens").agg(F.count("*").alias("n"))
    often = keep(found.join(held.where(F.col("n") >= enough).select("template"), "template"), "recurring-lines")
    share = (
        often.groupBy(*_ROW).agg(F.sum("n_tokens").alias("words"))
        .join(words, _ROW).select(*_ROW, (F.col("words") / F.col("all_words")).alias("share"))
    )
    dropped = (
        often.join(share.where(F.col("share") < max_share), _ROW)
        .select("template", "text_hash", "n_tokens").distinct()
        .groupBy("template", "n_tokens").agg(F.count("*").alias("n"))
        .where(F.col("n") >= enough).select("template")
    )
    return often.join(dropped, "template").groupBy(*_ROW).agg(F.array_sort(F.collect_set("line")).alias("lines"))


def without_boilerplate(docs: DataFrame, count_as: str | None = None, **limits: float) -> DataFrame:
    """``docs`` with recurring lines cut out of ``text``.

    All rows and their other columns stay; ``n_chars``, if there is one, follows
    the text. A null text stays null, and a text of nothing but boilerplate
    becomes empty. ``count_as`` names a new column for the number of lines that
    a text has lost. ``limits`` are those of ``recurring_lines``.
    """
    drop = recurring_lines(docs.select("doc_id", "text"), **limits)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_hash"))
    here = rows.join(
        drop.hint("merge"), rows["row.doc_id"].eqNullSafe(drop["doc_id"]) & (rows["text_hash"] == drop["text_hash"]), "left"
    ).select("row", "lines")
    left = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(text).cast(dict(docs.dtypes)["n_chars"])
    count = [F.coalesce(F.size("lines"), F.lit(0)).alias(count_as)] if count_as else []
    return here.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns), *count)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that recur in ten or more different ones, and short ones that recur in many."""
    docs = documents(spark, data_dir).select("doc_id", "text", "n_chars")
    return without_boilerplate(docs, count_as="n_dropped_lines")
