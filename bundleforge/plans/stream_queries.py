"""Continuous jobs over the export-run event stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bundleforge.streaming.run_tracker import track_runs_once


def track_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every export run, kept from the event stream.

    Reads ``run_events`` as a stream, folds every batch into the run table
    and returns that table once all present events are processed."""
    return track_runs_once(spark, os.path.join(data_dir, "run_events.parquet"))
