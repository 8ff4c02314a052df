"""Benchmark windows in documents against a plain search.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from urllib.parse import urlsplit

import pyarrow.parquet as pq

from bundleforge.llm.decontamination import contamination

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, items, width):
    windows = {}
    for item_id, text in items:
        own = words(text)
        for at in range(max(1, len(own) - width + 1) if own else 0):
            windows.setdefault(tuple(own[at:at + width]), set()).add(str(item_id))
    found = []
    for doc_id, text in docs:
        own, hit, ids = words(text), set(), set()
        for window, names in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    ids |= names
        found.append((str(doc_id), len(own), len(hit), sorted(ids)))
    return sorted(found)


def test_hits_match_a_plain_search(spark):
    chance = random.Random(6)
    vocabulary = ["The", "cat", "sat", "é", "7", "on", "mat", "Über"]
    text = lambda k: chance.choice([" ", ", ", "--"]).join(chance.choices(vocabulary, k=k))
    docs = [(i, text(chance.choice([0, 1, 5, 60, 400]))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, "..."), (103, "sat on"), (None, "the cat sat on the mat"),
             (5, "sat on mat"), (5, "sat on mat"), (5, "Über cat sat on the mat"), (None, "é 7")]
    items = [(i, text(chance.choice([4, 5, 9]))) for i in range(25)]
    items += [(30, "on mat"), (31, None), (32, ""), (33, "unseen words here"), (34, docs[3][1]), (34, "é 7 é 7 é")]
    # A passage that crosses from one document to the next is none.
    items.append((35, f"{(docs[10][1] + ' cat').split()[-1]} {docs[11][1][:20]} sat on sat on é"))
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, hits int")
    tests = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_search(docs, items, 5)
    for part_bytes in (1 << 20, 40):
        found = contamination(table, tests, window_words=5, part_bytes=part_bytes).collect()
        assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["item_ids"]) for r in found) == expected
        assert all(r["contaminated"] == (r["n_hit"] > 0) for r in found)
    assert contamination(table.filter("doc_id < 0"), tests).count() == 0
    assert not contamination(table, tests.filter("item_id < 0")).filter("contaminated").count()


def test_words_out_of_place_are_near(spark):
    docs = spark.createDataFrame([(1, "one two three four five"), (2, "one two so three four five"), (3, "five four")], "doc_id long, text string")
    items = spark.createDataFrame([(9, "one two three four five")], "item_id long, text string")
    found = {r["doc_id"]: (r["item_ids"], r["near_ids"]) for r in contamination(docs, items, window_words=5).collect()}
    assert found == {1: (["9"], []), 2: ([], ["9"]), 3: ([], [])}


def test_items_without_an_id_count_once(spark):
    docs = spark.createDataFrame([(1, "six seven eight"), (2, "nine")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "seven eight"), (None, "six"), (5, "eight")], "item_id long, text string")
    found = {r["doc_id"]: (r["item_ids"], r["n_hit"]) for r in contamination(docs, items).collect()}
    assert found == {1: (["5", None], 3), 2: ([], 0)}


def test_few_segments_of_a_stored_index_are_in_memory(spark):
    docs = spark.range(9).coalesce(1).selectExpr("id AS doc_id", "repeat('word ', 500000) AS text")  # a segment each
    found = contamination(docs, spark.createDataFrame([(1, "word end")], "item_id long, text string"))
    files = [pq.ParquetFile(urlsplit(f).path).metadata for f in found.inputFiles()]
    sizes = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
    assert sum(sizes) == 9 and max(sizes) <= 4
    assert [r["n_words"] for r in found.collect()] == [500_000] * 9
