"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and works on all that the stage before
it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.llm import decontamination, packing, quality, simhash, toxicity
from tradelake.llm.queries import GOOD, TOXIC, tokenizer_file
from tradelake.llm.text import save
from tradelake.session import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not toxic."""
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, read_table(spark, root, "labels")), TOXIC)


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of good quality."""
    return quality.drop_low_quality(docs, quality.train_quality(docs, read_table(spark, root, "labels")), GOOD)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with benchmark passages cut out."""
    return decontamination.remove_items(docs, read_table(spark, root, "benchmark"), window=10)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a data folder; each result is written before the next stage reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, root), name)
    return docs
