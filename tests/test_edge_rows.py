"""Rows that the shipped tables rarely hold.  All of them are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
import yaml
from pyspark.sql import functions as F

from bundleforge.operators import manifests, runs
from bundleforge.operators.ordering import ordinal
from bundleforge.plans import export_queries
from bundleforge.sources.yaml_nodes import nodes_of


def test_positions_stay_dense_when_the_input_is_sampled(spark):
    n, groups = 300_000, 20_000
    rows = spark.range(n).select((F.col("id") % groups).alias("g"), F.xxhash64("id").alias("o"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    placed = ordinal(rows, ["g"], ["o"], "at")
    found = placed.groupBy("g").agg(F.count("*").alias("n"), F.count_distinct("at").alias("d"), F.min("at").alias("lo"), F.max("at").alias("hi"))
    assert found.agg(F.sum("n")).first()[0] == n
    assert found.filter("d != n OR lo != 0 OR hi != n - 1").count() == 0


def manifest(spark, text):
    return spark.createDataFrame([("m.yml", "w1", text)], "manifest_path string, workspace_id string, text string")


def test_ids_keep_their_spelling_and_the_global_flag_holds_without_an_id(spark):
    text = """
global_settings: {export_libraries: false}
workflows:
  - {job_id: 012, is_active: true}
  - {is_active: true, export_libraries: true}
  - {job_id: 1_0, is_active: true}
"""
    entries = manifests.ingest_manifests(manifest(spark, text))
    assert [r["asset_id"] for r in entries.orderBy("entry_pos").collect()] == ["012", None, "1_0"]
    assert {r["export_libraries"] for r in manifests.resolve_library_flag(entries).collect()} == {False}


@pytest.mark.parametrize("text", ["a: &x {b: *x}", "&x [1, [*x]]"])
def test_a_document_inside_itself_is_an_error(text):
    assert [n[2] for n in nodes_of(text)] == ["error"]


def test_shared_nodes_are_no_error():
    assert [n[3] for n in nodes_of("a: &x [1]\nb: *x\n") if n[2] == "int"] == ["1", "1"]


EVENT = ("run_id string, workspace_id string, seq bigint, op string, ts timestamp, lifecycle_state string, result_state string, "
         "workflows array<struct<job_name:string,job_id:bigint,is_active:boolean>>, "
         "pipelines array<struct<pipeline_name:string,pipeline_id:string,is_active:boolean>>")


def test_updates_without_a_state_are_not_active(spark):
    events = spark.createDataFrame([("a", "w", 1, "update", None, None, None, None, None), ("b", "w", 2, "update", None, "RUNNING", None, None, None)], EVENT)
    stored = spark.createDataFrame([], "run_id string, status string")
    assert [r["run_id"] for r in runs.active_runs(stored, events).collect()] == ["b"]


def test_export_history(spark):
    jobs, pipes = [("n", 7, None), ("n", 7, True), ("n", None, True), ("n", 8, False)], [("p", "x", True)]
    rows = [("r", 1, "save", None, None, jobs, pipes), ("r", 2, "update", "RUNNING", None, None, None), ("r", 3, "update", "TERMINATED", "SUCCESS", None, None),
            ("r", 4, "update", None, None, None, None), ("r", 5, "save", None, None, jobs, None), ("r", 6, "update", "TERMINATED", "FAILED", None, None),
            ("r", 7, "delete", None, None, None, None), ("r", 8, "update", "TERMINATED", "SUCCESS", None, None), ("q", 9, "save", None, None, None, pipes)]
    events = spark.createDataFrame([(r, "w", s, op, None, life, res, j, p) for r, s, op, life, res, j, p in rows], EVENT).withColumn(
        "ts", F.timestamp_seconds(F.col("seq")))
    found = {r["asset_id"]: tuple(r)[3:] for r in runs.export_history(events.withColumn("last", F.lit(1))).collect()}
    assert {k: (*v[:3], v[3].second if v[3] else None, v[4]) for k, v in found.items()} == {"7": (2, 1, 1, 1, 1), "x": (2, 1, 0, 1, 0)}


def test_quarantined_documents_do_not_parse(spark, odd_dir):
    found = export_queries.document_quarantine(spark, odd_dir).collect()
    assert all(r["message"].strip() and (r["blocked_stage"] == "parse") == (r["role"] == "document") for r in found)
    assert len({(r["manifest_path"], r["asset_type"], r["asset_id"], r["path"]) for r in found}) == len(found)


def test_jobs_of_one_document_keep_their_own_cluster_conf(spark):
    from bundleforge.operators.document_edits import read_nodes, with_cluster_confs, write_text
    from bundleforge.sources.rules import Rule

    def cluster(**conf):
        return {"job_clusters": [{"new_cluster": {"spark_conf": conf}}]}

    tree = {"resources": {"jobs": {"a": cluster(old="1", keep=200), "b": cluster(old="2", new="x"), "c": cluster(other=True)}}}
    staged = spark.createDataFrame([("w", "job", "1", "resources/a.job.yml", yaml.safe_dump(tree))],
                                   "workspace_id string, asset_type string, asset_id string, path string, text string")
    edited = read_nodes(staged).withColumn("nodes", with_cluster_confs(F.col("nodes"), (Rule(0, "old", "was {existing_value}", "new"),)))
    tree["resources"]["jobs"] = {"a": cluster(keep=200, new="was auto"), "b": cluster(new="was x"), "c": cluster(other=True)}
    assert yaml.safe_load(write_text(edited).first()["text"]) == tree
