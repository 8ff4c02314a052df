"""Files and tables that jobs write, and the positions and clashes of planned artifacts."""

from __future__ import annotations

import os
from collections import defaultdict

import yaml
from pyspark.sql import functions as F

from bundleforge.operators.artifacts import artifact_plan
from bundleforge.plans import manifest_queries
from bundleforge.plans.inputs import ExportInputs
from bundleforge.sources.tables import read_table


def readable(text):
    try:
        return bool(yaml.safe_load(text))
    except yaml.YAMLError:
        return False


def test_replaced_manifest_keeps_its_other_sections(spark, mid_dir, scratch):
    first = next(r for r in read_table(spark, mid_dir, "manifest_files").orderBy("manifest_path").collect() if readable(r.text))
    [result] = manifest_queries.write_replaced_manifest(spark, mid_dir, scratch, first.manifest_path).collect()
    assert result.manifest_path == first.manifest_path and result.write_error is None
    with open(f"{scratch}/{result.rel_path}", encoding="utf-8") as file:
        written = yaml.safe_load(file)
    before = yaml.safe_load(first.text)
    wanted = manifest_queries.replace_manifest_section(spark, mid_dir, first.manifest_path).orderBy("entry_pos").collect()
    assert [(str(e["job_id"]), e["job_name"]) for e in written["workflows"]] == [(r.asset_id, r.name) for r in wanted]
    assert {k: v for k, v in written.items() if k != "workflows"} == {k: v for k, v in before.items() if k != "workflows"}


def test_an_unreadable_manifest_is_not_rewritten(spark, odd_dir, scratch):
    path = next(r.manifest_path for r in read_table(spark, odd_dir, "manifest_files").collect() if not readable(r.text))
    [result] = manifest_queries.write_replaced_manifest(spark, odd_dir, scratch, path).collect()
    assert result.rel_path is None and "not valid YAML" in result.write_error


def test_planned_artifacts_are_numbered(spark, odd_dir):
    positions = defaultdict(list)
    for r in ExportInputs(spark, odd_dir).plan.collect():
        positions[r.manifest_path, r.asset_type, r.asset_id].append(r.ord)
    assert positions and all(sorted(p) == list(range(len(p))) for p in positions.values())


def test_shared_destinations_clash_within_a_workspace(spark):
    # Made-up plans of one job and one pipeline per workspace.
    columns = "manifest_path string, workspace_id string, {} string, ord int, category string, type string, path string, dest_path string"
    jobs = spark.createDataFrame([("m", "w", "1", 0, "c", "py", "/a/x.py", "src/x.py"), ("m", "w", "1", 1, "c", "sql", "/a/y.sql", "src/y.sql"),
                                  ("m", "w", "1", 2, "c", "py", "/out", None), ("m", "v", "2", 0, "c", "py", "/b/z.py", "src/z.py")],
                                 columns.format("asset_id")).withColumn("asset_type", F.lit("job"))
    flows = spark.createDataFrame([("m", "w", "p", 0, "c", "py", "/b/x.py", "src/x.py"), ("n", "w", "p", 0, "c", "sql", "/a/y.sql", "src/y.sql"),
                                   ("m", "w", "p", 1, "c", "py", "/other", None), ("m", "w", "p", 2, "c", "py", "/c/z.py", "src/z.py")],
                                  columns.format("pipeline_id"))
    plan = artifact_plan(jobs, flows).collect()
    assert len(plan) == 8 and {r.path for r in plan if r.clash} == {"/a/x.py", "/b/x.py"}
    assert {r.type for r in artifact_plan(jobs, flows, ["sql"]).collect()} == {"sql"}
