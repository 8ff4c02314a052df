"""From raw documents to packed training sequences, one written table per stage.

Every stage takes what its predecessor kept; all but the last return the
columns of ``documents``.  Rows are told apart by id and text, so rows that share
an id are judged one by one.  Null texts count as empty; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundleforge.llm import decontamination, exact_dedup, language, packing, simhash
from bundleforge.llm.queries import table, tokenizer_file
from bundleforge.session import ensure_checkpoint_dir

ROW = "_row"


def with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with an id that only rows equal in id and text share.  It orders by ``doc_id`` first."""
    return docs.withColumn(ROW, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


def keep(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``docs`` whose row id is in ``rows``."""
    return docs.join(rows.select(F.col(ROW).alias("_kept")), F.col(ROW).eqNullSafe(F.col("_kept")), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, null texts included, and those that no language explains better than another."""
    languages, docs = language.learn_languages(docs), with_row(docs)
    return keep(docs, language.identify_languages(docs, languages, ROW).filter("accepted")).drop(ROW)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of identical texts, keep the document with the largest id; of repeated rows, one."""
    docs = with_row(docs)
    kept = exact_dedup.exact_duplicates(docs, ROW).filter("kept").groupBy(ROW).agg(F.count("*").alias("n"))
    repeated = keep(docs, kept.filter("n > 1")).dropDuplicates([ROW])
    return keep(docs, kept.filter("n = 1")).unionByName(repeated).drop(ROW)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, keep the document with the smallest id."""
    docs = with_row(docs)
    return keep(docs, simhash.near_duplicates(docs, ROW).filter(F.col(ROW).eqNullSafe(F.col("component_id")))).drop(ROW)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    docs = with_row(docs)
    return keep(docs, decontamination.contamination(docs, table(spark, sf_dir, "benchmark"), ROW).filter("NOT contaminated")).drop(ROW)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens, one row each with its token ids."""
    return packing.packed_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written under the checkpoint folder and read again."""
    folder = os.path.join(ensure_checkpoint_dir(spark), "corpus", uuid.uuid4().hex)
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
