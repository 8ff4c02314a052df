"""Positions within groups that may be very large, and top-k per group.

A window partitioned by the group puts every row of a hot group in one
task.  ``ordinal`` instead range-partitions by (group, order), numbers rows
within each partition and adds the counts of earlier partitions, so a
group larger than a partition is split across tasks.  ``top_k`` keeps the k
best rows per (group, salt) first, so the last window sees at most
k x buckets rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bundleforge.session import materialize


def ordinal(df: DataFrame, group_cols: list[str], order_cols: list, out: str, out_type: str = "int") -> DataFrame:
    """Add ``out``: the 0-based rank of each row within its group by
    ``order_cols``, which must order the rows of a group totally.  Groups of
    over two billion rows need the ``out_type`` long.

    Rows are range-partitioned and sorted by (group, order); a row's index
    within its partition comes from ``monotonically_increasing_id`` (its
    low bits count records in the partition), so numbering needs no second
    shuffle.  They are stored with that index, since a range partitioning
    that is computed twice may cut elsewhere the second time.  Only the
    per-(group, partition) counts are aggregated, and their running sums
    give each partition's offset within the group."""
    orders = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    groups = [F.col(c) for c in group_cols]
    part = F.spark_partition_id()
    ranged = materialize(df.repartitionByRange(*groups, *orders).sortWithinPartitions(*groups, *orders)
                         .withColumn("_part", part)
                         .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)))
    counts = ranged.groupBy(*group_cols, "_part").agg(F.count("*").alias("_n"), F.min("_idx").alias("_start"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_part", "_start",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    offsets = offsets.select(*[F.col(c).alias(f"_of_{c}") for c in [*group_cols, "_part"]], "_start", "_off")
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*group_cols, "_part"]]
    return (ranged.join(offsets, same)
            .withColumn(out, (F.col("_idx") - F.col("_start") + F.col("_off")).cast(out_type))
            .drop("_part", "_idx", "_start", "_off", *[f"_of_{c}" for c in [*group_cols, "_part"]]))


def top_k(df: DataFrame, group_cols: list[str], order_cols: list, k: int, out: str,
          salt_of: list[str], buckets: int = 64) -> DataFrame:
    """Keep the ``k`` first rows of each group by ``order_cols`` (a total
    order), numbered from 1 in ``out``.  ``salt_of`` columns spread one
    group over ``buckets`` partial rankings."""
    orders = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_of), F.lit(buckets)))
    first = (salted.withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_salt").orderBy(*orders)))
             .filter(F.col("_r") <= k).drop("_r", "_salt"))
    return (first.withColumn(out, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*orders)))
            .filter(F.col(out) <= k)
            .withColumn(out, F.col(out).cast("int")))
