"""The operators applied to the tables of a data folder, each as ``(spark, data_dir)``.

Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundleforge.llm import (decontamination, exact_dedup, language, minhash, packing, quality, sharding, simhash,
                             token_counts, urls)

SHARD_BYTES = 64 << 20
TOKEN_LIMIT = 1024
GOOD_FROM = 0.3
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(column: str, divisor: int) -> F.Column:
    """crc32 of the id as text, modulo ``divisor``: a fixed split into learning and held-out rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts and the one that stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False))
    languages = language.learn_languages(docs.filter(~held_out))
    return language.identify_languages(docs, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    found = decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated", F.size("near_ids").cast("long").alias("n_near_items"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints over three-word shingles and groups within three bits."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and the one that stays."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=4)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and whether they exceed the context of a small model."""
    counts = token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, none above 64 MiB of text unless one document is."""
    return sharding.extendible_shards(table(spark, data_dir, "documents"), SHARD_BYTES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by its URL."""
    pages = table(spark, data_dir, "pages")
    return urls.judge_urls(pages, urls.learn_urls(pages), URL_RULES)
