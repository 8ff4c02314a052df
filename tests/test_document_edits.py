"""Document edits against plain-Python walks of the parsed documents."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest
import yaml
from pyspark.sql import functions as F

from bundleforge.operators.document_edits import NODE, node_batches, text_batches, with_cluster_confs, with_permissions
from bundleforge.sources.rules import Rule
from bundleforge.sources.tables import read_table

PROTECTED = {"notebook_path", "python_file", "path", "file"}


def walk(node, pos=(), keys=(), parent=None):
    """(pos, keys, node, parent kind) for every node in document order."""
    yield pos, keys, node, parent
    if isinstance(node, dict):
        for i, (k, v) in enumerate(node.items()):
            yield from walk(v, pos + (i,), keys + (str(k),), "map")
    elif isinstance(node, list):
        for i, v in enumerate(node):
            yield from walk(v, pos + (i,), keys + ("[]",), "list")


def documents(spark, data_dir):
    out = []
    for r in read_table(spark, data_dir, "staged_files").filter("path LIKE '%.yml'").collect():
        try:
            out.append((r, yaml.safe_load(r.text)))
        except yaml.YAMLError:
            continue
    return out


def rules(spark, data_dir, rule_set):
    rows = {(r.rule_pos, r.search, r.replacement, r.target_key)
            for r in read_table(spark, data_dir, "rewrite_rules").filter(f"rule_set = '{rule_set}'").collect()}
    return sorted(rows)


def test_documents_are_read_and_written_in_parts():
    text = yaml.safe_dump({"resources": {f"key {i}": [i, None, "a: b"] for i in range(50)}}, sort_keys=False)
    rows = pa.RecordBatch.from_pydict({"id": list(range(250)), "asset_type": ["pipeline"] * 250, "text": [text] * 250})
    read = list(node_batches(iter([rows]), "text", False))
    assert max(len(b.column("nodes").flatten()) for b in read) < 21_000
    assert sum((b.column("id").to_pylist() for b in read), []) == list(range(250))
    tracemalloc.start()
    [written] = text_batches(iter([read[0].slice(0, 50)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 << 20  # the nodes of all 50 documents take more than twice as much
    assert written.column("text").to_pylist() == [text] * 50


def test_each_edit_searches_the_nodes_once_per_body_and_cluster(spark):
    people = "array<struct<acl_pos:int,principal_type:string,principal:string,level:string>>"
    docs = spark.createDataFrame([], f"nodes array<{NODE}>, permissions {people}")
    edits = {", 1, 3)": with_permissions(F.col("nodes"), "jobs", F.col("permissions")),
             ", 1, 7) =": with_cluster_confs(F.col("nodes"), (Rule(0, "old.key", "{existing_value}", "new.key"),))}
    for search, edit in edits.items():
        plan = docs.select(edit.alias("nodes"))._jdf.queryExecution().analyzed().toString()
        assert plan.count(search) == 1
