"""Shards of bounded size by extendible hashing.

A shard is a bucket of rows that share the first bits of a hash.  Only a
bucket over the byte limit is split, on one more bit, so shards stay below the
limit without a global sort, and a directory of (depth, prefix) finds the
shard of any row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleforge.session import materialize

KEY_BITS, ALL_BITS = 40, 63


def shard_code(id_col: str, text_col: str) -> F.Column:
    """63 bits: 40 of the id's hash, then 23 of the row's text, which spread rows that share an id."""
    return F.shiftrightunsigned(F.xxhash64(id_col), 64 - KEY_BITS) * (1 << (ALL_BITS - KEY_BITS)) + F.shiftrightunsigned(
        F.xxhash64(F.coalesce(F.col(text_col), F.lit("")), F.lit(1)), 64 - (ALL_BITS - KEY_BITS))


def extendible_shards(docs: DataFrame, byte_limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_bytes`` (UTF-8 text), ``depth``,
    ``prefix`` (the shard's first ``depth`` bits), ``shard_id`` (both as text) and ``shard_bytes``.

    Every shard holds at most ``byte_limit`` bytes, unless all its rows have the
    same id and text, or it is a single longer text; those can't be told apart
    by a hash and keep a shard of their own.  A null text has no bytes.  The
    directory starts as deep as the total size needs, so few rounds remain.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    open_rows = materialize(docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
                                        shard_code(id_col, text_col).alias("code")))
    total = open_rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = max(0, (total // byte_limit).bit_length() - 1)
    closed = []
    while True:
        placed = open_rows.withColumn("prefix", F.shiftright("code", ALL_BITS - depth))
        buckets = materialize(placed.groupBy("prefix").agg(
            F.sum("n_bytes").alias("shard_bytes"), F.min("code").alias("low"), F.max("code").alias("high"))
            .withColumn("fits", (F.col("shard_bytes") <= byte_limit) | (F.col("low") == F.col("high"))))
        joined = placed.join(buckets, "prefix")
        closed.append(joined.filter("fits").select(
            id_col, "n_bytes", F.lit(depth).alias("depth"), "prefix",
            F.concat(F.lit(f"{depth}-"), F.col("prefix").cast("string")).alias("shard_id"), "shard_bytes"))
        if buckets.filter("NOT fits").isEmpty():
            return reduce(DataFrame.unionByName, closed)
        open_rows = materialize(joined.filter("NOT fits").select(id_col, "n_bytes", "code"))
        depth += 1


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the rows of ``docs`` as Parquet under ``path``, one folder per shard.  Ids must be unique."""
    placed = docs.join(shards.select(id_col, "shard_id"), id_col)
    placed.repartition("shard_id").write.partitionBy("shard_id").parquet(path)
