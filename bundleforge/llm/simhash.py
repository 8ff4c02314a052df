"""Near duplicates by SimHash fingerprints.

A fingerprint has 64 bits in eight bytes.  Two that differ in at most three
bits share at least five bytes in place.  An inverted index lists fingerprints
by bytes and their positions; pairs that meet there are kept if they share
enough bytes, then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bundleforge.llm.batches import by_bytes
from bundleforge.operators.components import connected_components
from bundleforge.session import materialize, ship_package

LOWER_ASCII = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
# 14 choices of four bytes, such that any five of the eight bytes include one of them whole.
POSTING_KEYS = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42, at_once: int = 1 << 16) -> int:
    """The SimHash of ``text`` as an unsigned number.

    A-Z is lower-cased; words lie between ASCII white space.  A bit is 1 if it
    is set in over half of the XXH64 hashes of all word shingles.  A text with
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:max(1, len(words) - shingle_words + 1)]
    ends = ends[min(shingle_words, len(words)) - 1:]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(starts), at_once):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], seed)
                  for a, b in zip(starts[i:i + at_once].tolist(), ends[i:i + at_once].tolist(), strict=True)]
        votes += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                 batch_bytes: int = 8 << 20) -> DataFrame:
    """``id_col`` and ``bits`` (the fingerprint as a signed long) of every row; a null text counts as empty."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", batch_bytes):
            bits = np.array([fingerprint(t or "", shingle_words) for t in batch.column("text").to_numpy(zero_copy_only=False)],
                            np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits)], ["id", "bits"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([rows.schema["id"], StructField("bits", LongType())])
    return rows.mapInArrow(compute, schema).withColumnRenamed("id", id_col)


def byte_at(bits: F.Column, position: int) -> F.Column:
    return F.shiftright(bits, 8 * position).bitwiseAND(F.lit(255))


def near_links(distinct_bits: DataFrame, max_bits: int = 3, long_list: int = 2000) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints (column ``bits``, no repeats) that
    connect exactly what all pairs with at most ``max_bits`` (0 to 3) different bits would.

    Lists of the inverted index with up to ``long_list`` fingerprints yield
    their matching pairs.  In a longer one, as a large group of near copies
    makes it, pairs would grow with its square: see ``links_by_midpoint``.
    """
    keys = F.array(*(F.struct(F.lit(n).alias("slot"), reduce(
        lambda key, p: key * 256 + byte_at(F.col("bits"), p), positions, F.lit(0).cast("long")).alias("key"))
        for n, positions in enumerate(POSTING_KEYS)))
    postings = distinct_bits.select("bits", F.inline(keys))
    sizes = postings.groupBy("slot", "key").agg(F.count("*").alias("n")).filter("n > 1")
    lists = materialize(postings.join(sizes, ["slot", "key"]))
    short = lists.filter(F.col("n") <= long_list)
    pairs = short.select("slot", "key", F.col("bits").alias("a")).join(
        short.select("slot", "key", F.col("bits").alias("b")), ["slot", "key"]).filter("a < b")
    different = F.col("a").bitwiseXOR(F.col("b"))
    shared = reduce(lambda total, p: total + (byte_at(different, p) == 0).cast("int"), range(8), F.lit(0))
    matching = pairs.filter(shared >= 8 - max_bits).filter(F.bit_count(different) <= max_bits).select("a", "b")
    crowded = lists.filter(F.col("n") > long_list).select("bits").distinct()
    return matching.unionByName(links_by_midpoint(crowded, max_bits))


def links_by_midpoint(crowded: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links that connect the same fingerprints as all pairs within ``max_bits`` bits, at a fixed number per fingerprint.

    Between two such fingerprints lies a point within one bit of the one and
    ``max_bits`` - 1 of the other.  Everything that reaches a point is linked to
    one fingerprint within one bit of it, which is never too far away.
    """
    def masks(most: int) -> F.Column:
        flips = [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(64), n)]
        return F.explode(F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in flips)))

    near = min(1, max_bits)
    hubs = (crowded.select("bits", masks(near).alias("mask"))
            .groupBy(F.col("bits").bitwiseXOR(F.col("mask")).alias("point")).agg(F.min("bits").alias("a")))
    reached = crowded.select("bits", masks(max(0, max_bits - 1)).alias("mask")).select(
        F.col("bits").alias("b"), F.col("bits").bitwiseXOR(F.col("mask")).alias("point"))
    return reached.join(hubs, "point").filter("a != b").select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id reachable over links between fingerprints with at most ``max_bits`` different bits.

    Null and empty texts and those of white space alone share fingerprint 0.
    Rows with equal fingerprints are one node, however many they are.
    """
    known = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = materialize(known.groupBy("bits").agg(F.min(id_col).alias("first")))
    components = connected_components(near_links(nodes.select("bits"), max_bits), "a", "b")
    placed = nodes.join(components, nodes["bits"] == components["node"], "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "component").select("bits", "component_id")
    return known.join(named, "bits").select(
        id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
