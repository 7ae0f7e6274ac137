"""Training-data jobs over a data folder: each takes ``(spark, root)`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import (
    decontamination,
    licenses,
    neighbours,
    packing,
    quality,
    simhash,
    tokenfiles,
    toxicity,
    urls,
    whitening,
)
from tradelake.session import new_work_dir, read_table

#: Host, path and verdict of the crawl's URL rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
TOXIC, GOOD = 0.7, 0.3


def tokenizer_file(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: one of ``parts`` shares by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents, packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in benchmark passages of ten words, and in which items."""
    found = decontamination.find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is kept from training."""
    docs, held = read_table(spark, root, "documents"), held_out(5, 0)
    model = quality.train_quality(docs, read_table(spark, root, "labels").filter(~held))
    return quality.score_quality(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document names."""
    return licenses.find_licenses(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the crawl's rules allow or block every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read_table(spark, root, "pages"), rules)


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all others."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score and offending places of every document; a third of the labels is kept from training."""
    docs, held = read_table(spark, root, "documents"), held_out(3, 1)
    model = toxicity.train_toxicity(docs, read_table(spark, root, "labels").filter(~held))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "spans")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector along the four directions of largest variance."""
    found = whitening.whiten(read_table(spark, root, "embeddings"), components=4, scale=256)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """The place, length and checksum of every document's token ids, read back from the files written for them."""
    path = new_work_dir(spark, "token-files")
    tokenfiles.write_token_files(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), path, end_id=1)
    return tokenfiles.read_token_files(spark, path).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
