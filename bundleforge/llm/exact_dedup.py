"""Exact duplicates by naming blocks of text with integers.

Every text is cut into blocks of a fixed size.  Sorting the blocks gives equal
ones the same integer name.  Adjacent names are then paired and the pairs
named in turn, which halves the number of names per text, until one is left.
Two texts end with the same name, after the same number of steps, exactly if
they are identical: names come from comparing content, never from a hash alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bundleforge.session import materialize

# A value that more than this share of all rows have is named apart, since
# sorting would bring its rows to one task.  Fewer than 1 / share values can be so frequent.
FREQUENT_SHARE = 1 / 256


def name_values(rows: DataFrame, values: list[str], rows_per_bucket: int = 1000) -> DataFrame:
    """Replace the columns ``values`` by ``name``, a long that two rows share
    exactly if they agree in all of ``values`` (null equals null)."""
    hashed = rows.withColumn("_hash", F.xxhash64(*values))
    counted = materialize(hashed.groupBy("_hash").agg(F.count("*").alias("n")))
    total = counted.agg(F.sum("n")).first()[0] or 0
    frequent = [r["_hash"] for r in counted.filter(F.col("n") > max(1, total * FREQUENT_SHARE)).collect()]

    buckets = total // rows_per_bucket + 1
    rank = F.dense_rank().over(Window.partitionBy("_bucket").orderBy("_hash", *values))
    named = (hashed.filter(~F.col("_hash").isin(frequent)) if frequent else hashed).withColumn(
        "_bucket", F.pmod("_hash", F.lit(buckets))).withColumn("name", rank.cast("long") * buckets + F.col("_bucket"))
    if frequent:
        often = hashed.filter(F.col("_hash").isin(frequent))
        names = often.groupBy("_hash", *values).agg(F.count("*").alias("_n")).drop("_n").withColumn(
            "name", -F.row_number().over(Window.orderBy("_hash", *values)).cast("long"))
        same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ["_hash", *values]]
        kept = [F.col(f"a.{c}") for c in rows.columns if c not in values]
        often = often.alias("a").join(F.broadcast(names).alias("b"), same).select(*kept, "b.name")
        return named.select(*often.columns).unionByName(often)
    return named.drop("_hash", "_bucket", *values)


def text_identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    block_bytes: int = 8192) -> DataFrame:
    """Each document's identity: ``id_col``, ``text_hash``, ``steps`` and ``name``.

    Equal texts have equal (``steps``, ``name``) and different texts don't.  A
    null text counts as empty.  ``text_hash`` only tells apart rows that share
    an id; rows equal in both are returned once.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length(data) - 1, F.lit(0)), F.lit(block_bytes))
    blocks = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(data).alias("text_hash"),
        F.size(starts).cast("long").alias("n_names"),
        F.posexplode(F.transform(starts, lambda s: F.substring(data, s + 1, F.lit(block_bytes)))).alias("pos", "block"))
    names = materialize(name_values(blocks, ["block"]))
    steps, done = 0, []
    while True:
        done.append(names.filter("n_names = 1").select("id", "text_hash", F.lit(steps).alias("steps"), "name"))
        longer = names.filter("n_names > 1")
        if longer.isEmpty():
            break
        side = F.col("pos") % 2
        pairs = (longer.groupBy("id", "text_hash", F.expr("cast(pos div 2 AS int)").alias("pos"),
                                F.expr("(n_names + 1) div 2").alias("n_names"))
                 .agg(F.max(F.when(side == 0, F.col("name"))).alias("left"),
                      F.max(F.when(side == 1, F.col("name"))).alias("right")))
        names = materialize(name_values(pairs, ["left", "right"]))
        steps += 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.distinct().withColumnRenamed("id", id_col)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 8192) -> DataFrame:
    """Group documents with identical texts; the one with the largest id stays.

    One row per row of ``docs``: ``id_col``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (lowercase hex of the UTF-8 text).  A null text
    counts as empty; rows that repeat both id and text count in ``group_size``
    and share one decision.
    """
    identities = text_identities(docs, id_col, text_col, block_bytes).withColumnRenamed(id_col, "_id")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text.cast("binary")).alias("row_hash"),
                       F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    known = materialize(rows.join(identities, F.col("id").eqNullSafe(F.col("_id")) & (F.col("row_hash") == F.col("text_hash")))
                        .select("id", "text_sha256", "steps", "name"))
    groups = known.groupBy("steps", "name").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return known.join(groups, ["steps", "name"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
