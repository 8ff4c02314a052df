"""Positions and top-k within groups, including one group holding most rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bundleforge.operators.ordering import ordinal, top_k


def skewed_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 else f"g{rnd.randrange(40)}"
        rows.append((g, rnd.randrange(50), f"k{i:05d}"))
    return rows


def test_ordinal_is_dense_per_group(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "g string, a int, b string").repartition(7)
    got = {(r.g, r.b): r.pos for r in ordinal(df, ["g"], ["a", "b"], "pos").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        want.update({(g, r[2]): i for i, r in enumerate(ranked)})
    assert got == want


def test_top_k_keeps_the_best_per_group(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "g string, a int, b string")
    got = {(r.g, r.rank, r.b) for r in top_k(df, ["g"], [F.col("a").desc(), "b"], 5, "rank", ["b"]).collect()}
    want = set()
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:5]
        want |= {(g, i + 1, r[2]) for i, r in enumerate(ranked)}
    assert got == want
