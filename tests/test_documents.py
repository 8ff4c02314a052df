"""YAML documents as node tables: shredding, rendering and styles."""

from __future__ import annotations

import tracemalloc

import pytest
import yaml
from pyspark.sql import functions as F

from bundleforge import session
from bundleforge.plans import export_queries
from bundleforge.sources.tables import read_table
from bundleforge.sources import yaml_nodes
from bundleforge.sources.yaml_nodes import nodes_of


def test_shred_then_render_round_trips(spark, mid_dir):
    rendered = {(r.workspace_id, r.asset_id, r.path): r.text
                for r in export_queries.render_documents(spark, mid_dir).collect()}
    staged = read_table(spark, mid_dir, "staged_files").filter("path LIKE '%.yml'").collect()
    parsed = 0
    for r in staged:
        try:
            original = yaml.safe_load(r.text)
        except yaml.YAMLError:
            assert (r.workspace_id, r.asset_id, r.path) not in rendered
            continue
        parsed += 1
        text = rendered[(r.workspace_id, r.asset_id, r.path)]
        assert yaml.safe_load(text) == original
        if isinstance(original, dict):
            assert list(yaml.safe_load(text)) == list(original)
    assert parsed > 0


def test_no_task_holds_many_documents(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "TEXTS_A_TASK", 5)
    staged = spark.range(100).selectExpr("'1' workspace_id", "'job' asset_type", "string(id) asset_id", "'a.yml' path", "concat('n: ', id) text")
    staged.write.parquet(f"{scratch}/staged_files.parquet")
    rendered = export_queries.render_documents(spark, scratch)
    per_task = [r["count"] for r in rendered.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 100 and max(per_task) <= 10


def test_invalid_document_gives_one_error_row():
    # Made-up broken text: a tab where YAML expects indentation.
    rows = list(nodes_of("a:\n\tb: 1\n"))
    assert len(rows) == 1 and rows[0][2] == "error" and rows[0][0] is None


def test_a_large_document_takes_little_memory():
    text = "workflows:\n" + "".join(f"  - job_name: load {i}\n    job_id: {i}\n    is_active: true\n" for i in range(15_000))
    tracemalloc.start()
    n = sum(1 for _ in nodes_of(text, as_written=True))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 2 + 4 * 15_000 and peak < 10 * len(text)


# Made-up texts, some of them broken on purpose.
@pytest.mark.parametrize("text", [
    "", "a", "[1, [2, {b: 3}], []]", "a: {}\nb:\n- 012\n- {c: [1, {d: e}]}\n- 2.50\n~: x\n", "a: 1\nb: 2\na: 3", "1: a\n1.0: b",
    "x: &x {a: 1}\ny: {<<: *x, b: 2}", "<<: {a: 1}\nb: 2", "a: &l [1]\nb: *l", "a: &l [1, *l]", "a:\n- &l [1, *l]", "&r a: [*r]",
    "a: !!set {x, y}", "a: [!other 1]", "? [1, 2]\n: 3", "a: 1\n---\nb: 2", "a: [1, 2]\nb: [1"])
def test_documents_read_in_parts_have_the_same_nodes(text, monkeypatch):
    whole = list(nodes_of(text, as_written=True))
    monkeypatch.setattr(yaml_nodes, "TEXT_AT_ONCE", -1)
    assert list(nodes_of(text, as_written=True)) == whole


# Made-up texts, some of them broken on purpose.
@pytest.mark.parametrize("text", [
    "a: {b: [1, x, null], c: {}}\n'*/x': ~", "a: 1\na: {b: 2}\nc: 3", "1: a\n'1': b", "<<: {a: 1}\nb: 2", "a: {=: 3}", "a: !!set {x, y}",
    "[a]: 1", "a: 2024-13-45\n[b]: 1", "!!str {a: 1}", "a: !other [1]", "!!seq x", "a: *b", "a: &b [1]\nc: *b"])
def test_nodes_and_messages_are_those_of_the_yaml_loader(text):
    try:
        expected = list(yaml_nodes.tree_nodes(yaml.load(text, Loader=yaml.CSafeLoader)))
    except Exception as error:
        expected = [(None, None, "error", str(error), None)]
    assert list(nodes_of(text)) == expected


def test_plain_documents_skip_the_constructors_of_the_loader(monkeypatch):
    def constructed(*_):
        raise AssertionError("a map, list or string took the slow way")

    for kind in ("map", "seq", "str"):
        monkeypatch.setitem(yaml_nodes._Loader.yaml_constructors, f"tag:yaml.org,2002:{kind}", constructed)
    assert [n[3] for n in nodes_of("a: [x, {b: 1}]\nc: /dir/*.py\n") if n[2] != "map"] == [None, "x", "1", "/dir/*.py"]
