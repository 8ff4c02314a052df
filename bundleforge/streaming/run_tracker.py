"""Continuous run tracking over the export-run event stream.

Run events (saves, updates, deletes) arrive in micro-batches, late and repeated
rows included.  The state store holds, per run, the last save or delete and the
last update by ``seq``.  Taking the latest is commutative and idempotent: the
result is the same for any batch split, a late row counts by its ``seq``, and a
repeated row changes nothing.

A batch passes on only the runs that it touches.  They are appended to a keyed
table under one folder (on a shared file system on a cluster):

- ``changes/batch=<id>``: the new state of the runs that batch touched;
- ``base/batch=<id>``: every few batches, all runs up to that one, without those
  deleted or expired.

The current state of a run is its last row by batch.  Spark's checkpoint records
what each batch read and the state it left, so a restart resumes after the last
finished batch; a batch that runs again writes its folder again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bundleforge.functions.runstate import run_status
from bundleforge.operators.runs import TTL_SECONDS, saved_time
from bundleforge.schemas import RUN_EVENTS
from bundleforge.session import checkpoint_path

CURRENT_COLUMNS = ["run_id", "status", "lifecycle_state", "result_state", "saved_at", "updated_at", "progress"]
SAVE = ["seq", "op", "ts", "status", "saved_at"]
UPDATE = ["seq", "ts", "status", "lifecycle_state", "result_state"]


def event_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Run events under ``path`` (a Parquet file, folder or glob) as a stream.

    A file stream watches a folder, so a single file is read as its folder
    filtered to that file name."""
    reader = spark.readStream.schema(RUN_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.isFile(jpath):
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = jpath.getParent().toString()
    return reader.parquet(path)


def fold_runs(events: DataFrame) -> DataFrame:
    """Per run, the last save or delete (``s``), the last update (``u``) and the latest time seen (``last_ts``).

    On a stream, this is the state that the state store keeps."""
    def last(wanted: Column, fields: list[str]) -> Column:
        return F.max_by(F.when(wanted, F.struct(*fields)), F.when(wanted, F.col("seq")))

    return events.groupBy("run_id").agg(last(F.col("op").isin("save", "delete"), SAVE).alias("s"),
                                        last(F.col("op") == "update", UPDATE).alias("u"), F.max("ts").alias("last_ts"))


def current_states(runs: DataFrame) -> DataFrame:
    """What ``fold_runs`` knows of every stored run, in the columns of the current table.
    An update counts if it follows the save."""
    applied = F.col("u").isNotNull() & (F.col("u.seq") > F.col("s.seq"))
    out = runs.filter(F.col("s.op") == "save").select(
        "run_id", F.when(applied, F.col("u.status")).otherwise(F.col("s.status")).alias("status"),
        F.when(applied, F.col("u.lifecycle_state")).alias("lifecycle_state"), F.when(applied, F.col("u.result_state")).alias("result_state"),
        F.col("s.saved_at").alias("saved_at"), F.when(applied, F.col("u.ts")).otherwise(F.col("s.ts")).alias("updated_at"))
    return out.withColumn("progress", F.when(F.col("lifecycle_state").isNotNull(),
                                             run_status(F.col("lifecycle_state"), F.col("result_state"))["progress"]))


def expired(saved_at: str, as_of: Column, ttl_seconds: int = TTL_SECONDS) -> Column:
    """True for a run saved more than ``ttl_seconds`` before ``as_of``,
    or with a non-empty save time that does not parse."""
    s = F.col(saved_at)
    blank = s.isNull() | (s == "")
    t = saved_time(saved_at)
    cutoff = as_of - F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
    return ~blank & (t.isNull() | (t < cutoff))


class RunTable:
    """The keyed table of run states under ``root``, which grows by the runs that change."""

    def __init__(self, spark: SparkSession, root: str, ttl_seconds: int = TTL_SECONDS, batches_per_base: int = 20):
        self.spark = spark
        self.root = root
        self.ttl_seconds = ttl_seconds
        self.batches_per_base = batches_per_base
        self._written: list[tuple[str, int]] = []

    def _batches(self, kind: str) -> list[int]:
        """The finished batches under ``kind``."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, kind))
        store = folder.getFileSystem(conf)
        if not store.exists(folder):
            return []
        found = [f.getPath() for f in store.listStatus(folder)]
        return sorted(int(p.getName().split("=")[1]) for p in found if store.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self.root, kind, f"batch={batch_id}"))
        self._written.append((kind, batch_id))

    def runs(self, upto: int | None = None) -> DataFrame | None:
        """The state of every run after batch ``upto`` (by default the last one), or None before the first batch."""
        bases = [b for b in self._batches("base") if upto is None or b <= upto]
        changes = [b for b in self._batches("changes") if (upto is None or b <= upto) and (not bases or b > bases[-1])]
        paths = [os.path.join(self.root, "base", f"batch={b}") for b in bases[-1:]]
        paths += [os.path.join(self.root, "changes", f"batch={b}") for b in changes]
        if not paths:
            return None
        rows = self.spark.read.parquet(*paths)
        return rows.groupBy("run_id").agg(F.max_by(F.struct("s", "u", "last_ts"), "written").alias("r")).select("run_id", "r.*")

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Add the runs that a batch changed; every few batches, write all runs as a new base."""
        self._write(changed.withColumn("written", F.lit(batch_id)), "changes", batch_id)
        if (batch_id + 1) % self.batches_per_base:
            return
        runs = self.runs(batch_id)
        as_of = runs.agg(F.max("last_ts")).first()[0]
        stored = (F.col("s.op") == "save") & ~expired("s.saved_at", F.lit(as_of), self.ttl_seconds)
        # The run with the latest event stays, since its time is the clock.
        self._write(runs.filter(F.coalesce(stored, F.lit(False)) | (F.col("last_ts") == as_of)).withColumn("written", F.lit(batch_id)),
                    "base", batch_id)
        self._remove_replaced(batch_id - self.batches_per_base)

    def _remove_replaced(self, upto: int) -> None:
        """Remove what this table wrote in this run up to the base before the last one."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for kind, batch_id in [w for w in self._written if w[1] < upto or w == ("changes", upto)]:
            path = jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, kind, f"batch={batch_id}"))
            path.getFileSystem(conf).delete(path, True)
            self._written.remove((kind, batch_id))

    def current(self) -> DataFrame:
        """The current state of every stored run that has not expired at the latest time seen."""
        runs = self.runs()
        if runs is None:
            runs = fold_runs(self.spark.createDataFrame([], RUN_EVENTS))
        as_of = runs.agg(F.max("last_ts")).first()[0]
        return current_states(runs).filter(~expired("saved_at", F.lit(as_of).cast("timestamp"), self.ttl_seconds)).select(*CURRENT_COLUMNS)


def run_tracker(spark: SparkSession, events_path: str, root: str, ttl_seconds: int = TTL_SECONDS,
                files_per_batch: int | None = None, available_now: bool = True, batches_per_base: int = 20):
    """Start tracking runs from the events under ``events_path``; tables and
    the stream checkpoint go under ``root``.  With ``available_now`` the
    query processes what is there and stops; otherwise it runs until
    stopped.  Returns the streaming query and the table of runs."""
    table = RunTable(spark, os.path.join(root, "tables"), ttl_seconds, batches_per_base)
    writer = (fold_runs(event_stream(spark, events_path, files_per_batch)).writeStream.outputMode("update")
              .foreachBatch(table.upsert)
              .option("checkpointLocation", os.path.join(root, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), table


def track_runs_once(spark: SparkSession, events_path: str, root: str | None = None,
                    ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Process every event now under ``events_path`` and return the current
    run states.  Without ``root`` a fresh folder under the session's
    checkpoint folder is used."""
    root = root or checkpoint_path(spark, f"track_runs/{uuid.uuid4().hex}")
    query, table = run_tracker(spark, events_path, root, ttl_seconds)
    query.awaitTermination()
    return table.current()
