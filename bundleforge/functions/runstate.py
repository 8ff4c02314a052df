"""Coarse status and progress of a run state."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bundleforge.functions.text import col_


def state_word(c) -> Column:
    """The text after the last '.', upper-cased: 'RunLifeCycleState.RUNNING'
    and 'running' both give 'RUNNING'."""
    return F.upper(F.substring_index(col_(c), ".", -1))


def run_status(lifecycle, result) -> Column:
    """struct<run_state, progress> of a lifecycle and result state.

    RUNNING: running 50.  PENDING, QUEUED: running 20.  TERMINATED: success
    100 when the result is SUCCESS, else failed 0.  CANCELLED,
    INTERNAL_ERROR: failed 0.  Anything else: running 30.
    """
    s = state_word(lifecycle)
    ok = F.coalesce(state_word(result) == "SUCCESS", F.lit(False))
    status = (F.when(s == "RUNNING", "running")
              .when(s.isin("PENDING", "QUEUED"), "running")
              .when((s == "TERMINATED") & ok, "success")
              .when(s.isin("TERMINATED", "CANCELLED", "INTERNAL_ERROR"), "failed")
              .otherwise("running"))
    progress = (F.when(s == "RUNNING", 50)
                .when(s.isin("PENDING", "QUEUED"), 20)
                .when((s == "TERMINATED") & ok, 100)
                .when(s.isin("TERMINATED", "CANCELLED", "INTERNAL_ERROR"), 0)
                .otherwise(30))
    return F.struct(status.alias("run_state"), progress.cast("int").alias("progress"))
