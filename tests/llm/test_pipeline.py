"""Every stage of the corpus pipeline on small tables.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)
WORDS = {"x": ["river", "tree", "stone", "cloud", "green", "walking", "under", "about"],
         "y": ["fluvo", "arbo", "ŝtono", "nubo", "verda", "promeni", "malsupre", "ĉirkaŭ"]}


def text(seed, lang="x", n=120):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


def stage(spark, name, rows, data_dir=""):
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], SCHEMA)
    result = STAGES[name](spark, docs, data_dir)
    assert result.columns == docs.columns and STAGES[name](spark, docs.filter("false"), data_dir).count() == 0
    return sorted(((r["doc_id"], r["text"]) for r in result.collect()), key=str)


def test_language_stage_drops_what_no_language_explains(spark):
    good = [(i, text(i, lang), lang) for i in range(20) for lang in "xy"]  # rows share ids
    bad = [(50, None, "x"), (51, "", None), (52, "12 ... !", "y"), (1, "0101 0101", "x"), (None, "??", None)]
    assert stage(spark, "language", good + bad) == sorted(((i, t) for i, t, _ in good), key=str)


def test_exact_stage_keeps_one_row_of_each_text(spark):
    a, b = text(1), text(2)
    rows = [(1, a, "x"), (7, a, "x"), (7, a, "x"), (7, b, "x"), (9, b, "x"), (None, text(3), "x"), (None, text(3), "x"), (4, None, "x"), (3, "", "x")]
    assert stage(spark, "exact duplicates", rows) == sorted([(7, a), (9, b), (None, text(3)), (4, None)], key=str)


def test_near_stage_keeps_the_smallest_id(spark):
    base = text(5, n=600)
    rows = [(5, f"{base} end", "x"), (3, f"{base} ends", "x"), (3, text(6, "y"), "y"), (8, text(7, n=600), "x")]
    kept = stage(spark, "near duplicates", rows)
    assert (3, f"{base} ends") in kept and (3, text(6, "y")) in kept and (5, f"{base} end") not in kept


def test_benchmark_stage_drops_only_rows_with_a_passage(spark, scratch):
    item = text(8, "y", 15)
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    rows = [(1, f"{text(1)} {item} {text(2)}", "x"), (1, text(1), "x"), (2, None, "x"), (2, None, "x")]
    assert stage(spark, "benchmark passages", rows, scratch) == sorted([(1, text(1)), (2, None), (2, None)], key=str)


def test_whole_pipeline_on_odd_rows(spark, odd_dir):
    sequences = corpus_pipeline.run(spark, odd_dir).collect()
    documents = {p["id"] for s in sequences for p in s["pieces"]}
    assert sequences and all(len(s["input_ids"]) <= 4 * 4096 for s in sequences)
    assert documents <= {r["doc_id"] for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
