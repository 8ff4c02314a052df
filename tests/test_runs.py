"""Run tracking: the stream's final table equals the batch fold."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bundleforge.functions.runstate import run_status
from bundleforge.operators import runs
from bundleforge.sources.tables import read_table
from bundleforge.streaming.run_tracker import RunTable, fold_runs, run_tracker, track_runs_once


def expected(events):
    as_of = events.agg(F.max("ts")).first()[0]
    kept = runs.expire_runs(runs.latest_run_state(events), as_of)
    progress = F.when(F.col("lifecycle_state").isNotNull(),
                      run_status(F.col("lifecycle_state"), F.col("result_state"))["progress"])
    return sorted(map(tuple, kept.select("run_id", "status", "lifecycle_state", "result_state", "saved_at",
                                         "updated_at", progress.alias("progress")).collect()))


def test_one_pass_equals_batch(spark, odd_dir, scratch):
    events = read_table(spark, odd_dir, "run_events")
    got = track_runs_once(spark, os.path.join(odd_dir, "run_events.parquet"), os.path.join(scratch, "state"))
    assert sorted(map(tuple, got.collect())) == expected(events)


def test_any_split_late_rows_repeats_and_restart(spark, mid_dir, scratch):
    events = read_table(spark, mid_dir, "run_events")
    src = os.path.join(scratch, "events")
    # Files cut by a hash of seq, so later files hold rows older than earlier
    # ones; the last file repeats rows of the first.
    parts = events.withColumn("_b", F.pmod(F.xxhash64("seq"), F.lit(4)))

    def write_part(b):
        parts.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(src, f"p{b}"))

    root = os.path.join(scratch, "state")
    pattern = os.path.join(src, "*", "*.parquet")
    write_part(0)
    write_part(1)
    query, _ = run_tracker(spark, pattern, root, files_per_batch=1, batches_per_base=2)
    query.awaitTermination()
    # More files arrive; a new query on the same folders resumes after the
    # committed batches and reads only the new files.
    write_part(2)
    write_part(3)
    parts.filter(F.col("_b") == 0).drop("_b").limit(40).coalesce(1).write.parquet(os.path.join(src, "p4"))
    query, table = run_tracker(spark, pattern, root, files_per_batch=1, batches_per_base=2)
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == parts.filter("_b > 1").count() + 40
    assert sorted(map(tuple, table.current().collect())) == expected(events)


def test_a_batch_writes_only_the_runs_it_touches(spark, mid_dir, scratch):
    events = read_table(spark, mid_dir, "run_events")
    src, root = os.path.join(scratch, "events"), os.path.join(scratch, "state")
    run_id = events.filter("op = 'save'").agg(F.min("run_id")).first()[0]
    own = F.col("run_id") == run_id
    last = events.filter(own).agg(F.max("seq")).first()[0]
    events.filter(~own | (F.col("seq") != last)).coalesce(1).write.parquet(os.path.join(src, "a"))
    pattern = os.path.join(src, "*", "*.parquet")
    run_tracker(spark, pattern, root)[0].awaitTermination()
    events.filter(own & (F.col("seq") == last)).coalesce(1).write.parquet(os.path.join(src, "b"))
    query, table = run_tracker(spark, pattern, root)
    query.awaitTermination()
    assert [r["run_id"] for r in spark.read.parquet(os.path.join(root, "tables", "changes", "batch=1")).collect()] == [run_id]
    before = sorted(map(tuple, table.current().collect()))
    assert before == expected(events)
    # The same batch delivered again, as after a failure before its commit was recorded, changes nothing.
    table.upsert(fold_runs(events.filter(own)), 1)
    assert sorted(map(tuple, table.current().collect())) == before


def test_no_events_give_no_runs(spark, scratch):
    assert RunTable(spark, scratch).current().count() == 0
