"""From raw documents to packed training sequences, in five steps.

Each step takes the table the step before has written and decides on all of it:

1. language: drop documents whose language can't be told
2. lines: cut out lines that recur across documents
3. near-duplicates: keep one document of each group
4. mixture: put the documents in an order that follows the sources' target weights
5. packing: tokenise and pack them into sequences, in that order

``run`` applies them to the documents of a folder. ``TOKENIZER_DIR`` names the
folder with the tokenizer's file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from relgraph.llm import boilerplate, duplicates, languages, mixing, packing
from relgraph.llm.stages import documents, keep
from relgraph.llm.tokens import read_tokenizer, tokenizer_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is told with a score of at least one half."""
    return languages.with_known_language(docs, languages.train(docs))


def cut_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return boilerplate.without_boilerplate(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return duplicates.without_near_duplicates(docs)


def order_by_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, read_tokenizer(tokenizer_path()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("lines", cut_recurring_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("mixture", order_by_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of all documents that the steps keep."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
