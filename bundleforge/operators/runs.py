"""Export-run state from the append-only run event log.

Events are applied per run in ``seq`` order: a save replaces the state, an
update changes it only while the run exists, a delete removes it.  The fold
is expressed with aggregates: the last save or delete decides existence,
the last later update gives the states, and extra fields merge key by key
from the updates after that save.  Copies of an event change nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bundleforge.functions.runstate import run_status

DEFAULT_AS_OF = _dt.datetime(2026, 3, 15, 0, 0, 0)
TTL_SECONDS = 24 * 3600


def classify_run_status(events: DataFrame) -> DataFrame:
    """Coarse status and progress of every update that carries a state."""
    ups = events.filter((F.col("op") == "update") & F.col("lifecycle_state").isNotNull()) \
        .dropDuplicates(["seq"])
    s = run_status(F.col("lifecycle_state"), F.col("result_state"))
    return ups.select("seq", "run_id", s["run_state"].alias("run_state"), s["progress"].alias("progress"))


def latest_run_state(events: DataFrame, with_lists: bool = False) -> DataFrame:
    """The stored state of every run that exists after all events."""
    last = (events.filter(F.col("op").isin("save", "delete"))
            .groupBy("run_id")
            .agg(F.max_by(F.struct("seq", "op", "ts", "workspace_id", "status", "saved_at", "config_path",
                                   "start_time", "workflows", "pipelines"), "seq").alias("s")))
    saves = last.filter(F.col("s.op") == "save")
    later = (events.filter(F.col("op") == "update")
             .join(saves.select("run_id", F.col("s.seq").alias("_save_seq")), "run_id")
             .filter(F.col("seq") > F.col("_save_seq")))
    last_update = (later.groupBy("run_id")
                   .agg(F.max_by(F.struct("seq", "ts", "status", "lifecycle_state", "result_state", "state_message"),
                                 "seq").alias("u")))
    extra = (later.select("run_id", "seq", F.explode("extra").alias("k", "v"))
             .groupBy("run_id", "k").agg(F.max_by("v", "seq").alias("v"))
             .groupBy("run_id").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("k", "v"))))
                                    .alias("extra")))
    out = saves.join(last_update, "run_id", "left").join(extra, "run_id", "left")
    has_u = F.col("u").isNotNull()
    cols = [
        "run_id", F.col("s.workspace_id").alias("workspace_id"),
        F.when(has_u, F.col("u.status")).otherwise(F.col("s.status")).alias("status"),
        F.col("u.lifecycle_state").alias("lifecycle_state"), F.col("u.result_state").alias("result_state"),
        F.col("u.state_message").alias("state_message"), F.col("s.saved_at").alias("saved_at"),
        F.col("s.start_time").alias("start_time"), F.col("s.config_path").alias("config_path"),
        F.when(has_u, F.col("u.ts")).otherwise(F.col("s.ts")).alias("updated_at"),
        F.coalesce(F.col("extra"), F.create_map().cast("map<string,string>")).alias("extra"),
    ]
    if with_lists:
        cols += [F.col("s.workflows").alias("workflows"), F.col("s.pipelines").alias("pipelines")]
    return out.select(*cols)


def saved_time(saved_at):
    """A zoneless ISO time read as UTC; NULL when it does not parse."""
    return F.col(saved_at).try_cast("timestamp")


def expire_runs(runs: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Runs kept at ``as_of``: those saved at most ``ttl_seconds`` earlier,
    and those without a save time; unreadable save times expire."""
    s = F.col("saved_at")
    blank = s.isNull() | (s == "")
    t = saved_time("saved_at")
    cutoff = F.lit(as_of) - F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
    keep = blank | (t.isNotNull() & (t >= cutoff))
    return runs.filter(keep)


def active_runs(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Stored runs still running or pending, then never-saved runs whose
    last update classifies as running."""
    stored = runs.filter(F.col("status").isin("running", "pending")).select("run_id", F.lit("stored").alias("source"))
    saved_ids = events.filter(F.col("op") == "save").select("run_id").distinct()
    last_up = (events.filter(F.col("op") == "update")
               .groupBy("run_id").agg(F.max_by(F.struct("lifecycle_state", "result_state"), "seq").alias("u")))
    polled = (last_up.join(saved_ids, "run_id", "left_anti")
              .filter(F.col("u.lifecycle_state").isNotNull())
              .filter(run_status(F.col("u.lifecycle_state"), F.col("u.result_state"))["run_state"] == "running")
              .select("run_id", F.lit("polled").alias("source"))
              .join(stored.select("run_id"), "run_id", "left_anti"))
    return stored.unionByName(polled)


def run_summary(runs: DataFrame) -> DataFrame:
    """Total, active and completed runs (failures count as completed)."""
    return runs.agg(F.count("*").cast("bigint").alias("total"),
                    F.count_if(F.col("status").isin("running", "pending")).cast("bigint").alias("active")) \
        .withColumn("completed", F.col("total") - F.col("active"))


def run_report(runs_with_lists: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Elapsed seconds, outcome, exported job names on success and the
    message on failure, per stored run."""
    outcome = F.when(F.col("lifecycle_state").isNotNull(),
                     run_status(F.col("lifecycle_state"), F.col("result_state"))["run_state"])
    as_of_s = F.lit(as_of).cast("timestamp").cast("double")
    names = F.transform(F.filter("workflows", lambda w: ~w["is_active"].eqNullSafe(False)),
                        lambda w: F.coalesce(w["job_name"], F.concat(F.lit("Job "), w["job_id"].cast("string"))))
    r = runs_with_lists.withColumn("outcome", outcome)
    return r.select("run_id", (as_of_s - F.col("start_time")).alias("elapsed_seconds"), "outcome",
                    F.when(F.col("outcome") == "success", names).alias("job_names"),
                    F.when(F.col("outcome") == "failed", F.col("state_message")).alias("message"))


def export_history(events: DataFrame) -> DataFrame:
    """Per workspace and asset: attempts, successes and failures over all runs.

    Every save of a run is one attempt for each asset it lists as active.  Its
    result is the state that the run's last update shows before the next save
    or delete.  Copies of an event (equal ``seq``) count once."""
    events = events.dropDuplicates(["seq"])
    begins = F.when(F.col("op").isin("save", "delete"), F.col("seq"))
    upto = Window.partitionBy("run_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    placed = events.withColumn("_save", F.last(begins, ignorenulls=True).over(upto))
    state = run_status(F.col("u.lifecycle_state"), F.col("u.result_state"))["run_state"]
    results = (placed.filter((F.col("op") == "update") & F.col("lifecycle_state").isNotNull())
               .groupBy(F.col("_save").alias("seq"))
               .agg(F.max_by(F.struct("lifecycle_state", "result_state"), "seq").alias("u")).select("seq", state.alias("result")))

    def listed(column: str, kind: str, id_field: str):
        active = F.filter(column, lambda a: ~a["is_active"].eqNullSafe(False) & a[id_field].isNotNull())
        return F.coalesce(F.transform(active, lambda a: F.struct(
            F.lit(kind).alias("asset_type"), a[id_field].cast("string").alias("asset_id"))), F.array())

    assets = F.array_distinct(F.concat(listed("workflows", "job", "job_id"), listed("pipelines", "pipeline", "pipeline_id")))
    attempts = (events.filter(F.col("op") == "save").select("workspace_id", "seq", "ts", F.explode(assets).alias("a"))
                .join(results, "seq", "left")
                .select("workspace_id", "a.asset_type", "a.asset_id", "seq", "ts", F.coalesce("result", F.lit("running")).alias("result")))
    key = ["workspace_id", "asset_type", "asset_id"]
    won = F.col("result") == "success"
    totals = attempts.groupBy(*key).agg(
        F.count("*").alias("attempts"), F.count_if(won).alias("succeeded"), F.count_if(F.col("result") == "failed").alias("failed"),
        F.max(F.when(won, F.struct("seq", "ts"))).alias("_last"))
    since = (attempts.filter(F.col("result") == "failed").join(totals.select(*key, F.col("_last.seq").alias("_won")), key)
             .filter(F.col("_won").isNull() | (F.col("seq") > F.col("_won"))).groupBy(*key).agg(F.count("*").alias("failures_since")))
    return totals.join(since, key, "left").select(
        *key, "attempts", "succeeded", "failed", F.col("_last.ts").alias("last_success"),
        F.coalesce("failures_since", F.lit(0).cast("bigint")).alias("failures_since"))
