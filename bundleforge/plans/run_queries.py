"""Jobs over the export-run event log."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from bundleforge.operators import runs
from bundleforge.sources.tables import read_table

LATEST_COLUMNS = ["run_id", "workspace_id", "status", "lifecycle_state", "result_state", "state_message",
                  "saved_at", "start_time", "config_path", "updated_at", "extra"]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_events")


def classify_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coarse status and progress of every state-carrying update."""
    return runs.classify_run_status(_events(spark, data_dir))


RUN_STATUS_SQL = """
WITH u AS (
  SELECT DISTINCT ON (seq) seq, run_id, lifecycle_state, result_state FROM run_events
  WHERE op = 'update' AND lifecycle_state IS NOT NULL
), s AS (
  SELECT seq, run_id, upper(regexp_extract(lifecycle_state, '([^.]*)$', 1)) AS s,
         upper(regexp_extract(result_state, '([^.]*)$', 1)) AS r FROM u
)
SELECT seq, run_id,
  CASE WHEN s = 'RUNNING' THEN 'running' WHEN s IN ('PENDING', 'QUEUED') THEN 'running'
       WHEN s = 'TERMINATED' AND r = 'SUCCESS' THEN 'success'
       WHEN s IN ('TERMINATED', 'CANCELLED', 'INTERNAL_ERROR') THEN 'failed' ELSE 'running' END AS run_state,
  CAST(CASE WHEN s = 'RUNNING' THEN 50 WHEN s IN ('PENDING', 'QUEUED') THEN 20
       WHEN s = 'TERMINATED' AND r = 'SUCCESS' THEN 100
       WHEN s IN ('TERMINATED', 'CANCELLED', 'INTERNAL_ERROR') THEN 0 ELSE 30 END AS INTEGER) AS progress
FROM s
"""


def latest_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stored state of every run, folded from the event log."""
    return runs.latest_run_state(_events(spark, data_dir)).select(*LATEST_COLUMNS)


# Stored state per run: the last save (when no delete follows it), the
# last update after it, and extra keys merged from those updates.
LATEST_RUN_STATE_SQL = """
WITH e AS (SELECT DISTINCT * EXCLUDE (extra), extra FROM (SELECT DISTINCT ON (seq) * FROM run_events)),
sd AS (
  SELECT run_id, arg_max(seq, seq) AS sseq, arg_max(op, seq) AS op FROM e
  WHERE op IN ('save', 'delete') GROUP BY run_id
), s AS (
  SELECT e.* FROM e JOIN sd ON e.run_id = sd.run_id AND e.seq = sd.sseq WHERE sd.op = 'save'
), u AS (
  SELECT e.* FROM e JOIN s ON e.run_id = s.run_id WHERE e.op = 'update' AND e.seq > s.seq
), lu AS (
  SELECT run_id, arg_max(seq, seq) AS useq FROM u GROUP BY run_id
), lastu AS (SELECT u.* FROM u JOIN lu ON u.run_id = lu.run_id AND u.seq = lu.useq),
kv AS (
  SELECT run_id, k, arg_max(v, seq) AS v FROM (
    SELECT run_id, seq, unnest(map_keys(extra)) AS k, unnest(map_values(extra)) AS v FROM u) GROUP BY run_id, k
), ex AS (SELECT run_id, map(list(k ORDER BY k), list(v ORDER BY k)) AS extra FROM kv GROUP BY run_id)
SELECT s.run_id, s.workspace_id,
  CASE WHEN lastu.seq IS NOT NULL THEN lastu.status ELSE s.status END AS status,
  lastu.lifecycle_state, lastu.result_state, lastu.state_message, s.saved_at, s.start_time, s.config_path,
  CASE WHEN lastu.seq IS NOT NULL THEN lastu.ts ELSE s.ts END AS updated_at,
  coalesce(ex.extra, MAP {}) AS extra
FROM s LEFT JOIN lastu ON s.run_id = lastu.run_id LEFT JOIN ex ON s.run_id = ex.run_id
"""


def expire_runs(spark: SparkSession, data_dir: str, as_of: _dt.datetime = runs.DEFAULT_AS_OF) -> DataFrame:
    """Stored runs still kept at ``as_of``."""
    return runs.expire_runs(runs.latest_run_state(_events(spark, data_dir)), as_of).select("run_id", "saved_at")


# Runs kept at 2026-03-15 00:00: saved at most 24 h earlier, or no save time.
EXPIRE_RUNS_SQL = """
WITH r AS ({latest})
SELECT run_id, saved_at FROM r
WHERE saved_at IS NULL OR saved_at = ''
   OR try_cast(saved_at AS TIMESTAMP) >= TIMESTAMP '2026-03-15 00:00:00' - INTERVAL 24 HOUR
""".replace("{latest}", LATEST_RUN_STATE_SQL)


def active_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs still in progress, stored or only polled."""
    events = _events(spark, data_dir)
    return runs.active_runs(runs.latest_run_state(events), events)


# Stored running or pending runs, then never-saved runs whose last update
# classifies as running.
ACTIVE_RUNS_SQL = """
WITH r AS ({latest}),
stored AS (SELECT run_id, 'stored' AS source FROM r WHERE status IN ('running', 'pending')),
e AS (SELECT DISTINCT ON (seq) * FROM run_events),
lu AS (
  SELECT run_id, arg_max(lifecycle_state, seq) AS l FROM e WHERE op = 'update' GROUP BY run_id
), polled AS (
  SELECT run_id, 'polled' AS source FROM lu
  WHERE run_id NOT IN (SELECT run_id FROM e WHERE op = 'save')
    AND run_id NOT IN (SELECT run_id FROM stored)
    AND coalesce(upper(regexp_extract(l, '([^.]*)$', 1)), '') NOT IN ('TERMINATED', 'CANCELLED', 'INTERNAL_ERROR')
)
SELECT * FROM stored UNION ALL SELECT * FROM polled
""".replace("{latest}", LATEST_RUN_STATE_SQL)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, active and completed stored runs."""
    return runs.run_summary(runs.latest_run_state(_events(spark, data_dir)))


RUN_SUMMARY_SQL = """
WITH r AS ({latest})
SELECT count(*) AS total, count(*) FILTER (WHERE status IN ('running', 'pending')) AS active,
       count(*) - count(*) FILTER (WHERE status IN ('running', 'pending')) AS completed
FROM r
""".replace("{latest}", LATEST_RUN_STATE_SQL)


def run_report(spark: SparkSession, data_dir: str, as_of: _dt.datetime = runs.DEFAULT_AS_OF) -> DataFrame:
    """Elapsed time and outcome details of every stored run."""
    return runs.run_report(runs.latest_run_state(_events(spark, data_dir), with_lists=True), as_of)


# Elapsed time at 2026-03-15 00:00, and job names or message by outcome.
RUN_REPORT_SQL = """
WITH r AS ({latest}),
e AS (SELECT DISTINCT ON (seq) * FROM run_events),
s AS (SELECT run_id, arg_max(workflows, seq) AS workflows FROM e WHERE op = 'save' GROUP BY run_id),
o AS (
  SELECT r.*, s.workflows, upper(regexp_extract(lifecycle_state, '([^.]*)$', 1)) AS st,
         upper(regexp_extract(result_state, '([^.]*)$', 1)) AS rs
  FROM r LEFT JOIN s ON r.run_id = s.run_id
), c AS (
  SELECT *, CASE WHEN lifecycle_state IS NULL THEN NULL
                 WHEN st = 'TERMINATED' AND rs = 'SUCCESS' THEN 'success'
                 WHEN st IN ('TERMINATED', 'CANCELLED', 'INTERNAL_ERROR') THEN 'failed'
                 ELSE 'running' END AS outcome
  FROM o
)
SELECT run_id, epoch(TIMESTAMP '2026-03-15 00:00:00') - start_time AS elapsed_seconds, outcome,
  CASE WHEN outcome = 'success' THEN
    list_transform(list_filter(workflows, lambda w: w.is_active IS DISTINCT FROM false),
                   lambda w: coalesce(w.job_name, 'Job ' || CAST(w.job_id AS VARCHAR))) END AS job_names,
  CASE WHEN outcome = 'failed' THEN state_message END AS message
FROM c
""".replace("{latest}", LATEST_RUN_STATE_SQL)


def export_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's export record over all runs, to find overdue exports."""
    return runs.export_history(_events(spark, data_dir))


# Each save lists its active assets; its result is the last state before the
# run's next save or delete.
EXPORT_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM run_events),
b AS (SELECT *, lead(seq) OVER (PARTITION BY run_id ORDER BY seq) AS next_seq FROM e WHERE op IN ('save', 'delete')),
u AS (
  SELECT b.seq, arg_max(upper(regexp_extract(e.lifecycle_state, '([^.]*)$', 1)), e.seq) AS s,
         arg_max(coalesce(upper(regexp_extract(e.result_state, '([^.]*)$', 1)), ''), e.seq) AS r
  FROM b JOIN e ON e.run_id = b.run_id AND e.seq > b.seq AND (b.next_seq IS NULL OR e.seq < b.next_seq)
  WHERE e.op = 'update' AND e.lifecycle_state IS NOT NULL GROUP BY b.seq
), listed AS (
  SELECT seq, ts, workspace_id, 'job' AS asset_type, CAST(w.job_id AS VARCHAR) AS asset_id, w.is_active AS active
  FROM (SELECT *, unnest(workflows) AS w FROM b WHERE op = 'save')
  UNION ALL
  SELECT seq, ts, workspace_id, 'pipeline', p.pipeline_id, p.is_active
  FROM (SELECT *, unnest(pipelines) AS p FROM b WHERE op = 'save')
), a AS (
  SELECT DISTINCT listed.seq, ts, workspace_id, asset_type, asset_id,
    CASE WHEN s = 'TERMINATED' AND r = 'SUCCESS' THEN 'success'
         WHEN s IN ('TERMINATED', 'CANCELLED', 'INTERNAL_ERROR') THEN 'failed' ELSE 'running' END AS result
  FROM listed LEFT JOIN u ON u.seq = listed.seq WHERE asset_id IS NOT NULL AND active IS DISTINCT FROM false
), w AS (
  SELECT *, max(CASE WHEN result = 'success' THEN seq END) OVER (PARTITION BY workspace_id, asset_type, asset_id) AS won FROM a
)
SELECT workspace_id, asset_type, asset_id, count(*) AS attempts, count(*) FILTER (WHERE result = 'success') AS succeeded,
  count(*) FILTER (WHERE result = 'failed') AS failed, max(CASE WHEN seq = won THEN ts END) AS last_success,
  count(*) FILTER (WHERE result = 'failed' AND (won IS NULL OR seq > won)) AS failures_since
FROM w GROUP BY workspace_id, asset_type, asset_id
"""
