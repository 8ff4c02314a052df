"""The whole job export: every rewritten document against the same edits
applied in plain Python, in the export's order."""

from __future__ import annotations

import copy

import pytest
import yaml

from bundleforge.plans import export_queries
from test_document_edits import PROTECTED, documents, rules

SLOTS = (("tasks", "[]", "notebook_task", "notebook_path"), ("tasks", "[]", "spark_python_task", "python_file"),
         ("tasks", "[]", "sql_task", "file", "path"), ("tasks", "[]", "libraries", "[]", "whl"),
         ("environments", "[]", "spec", "dependencies", "[]"))


def edit_values(node, keys, fn):
    """Apply fn(value, keys) to every leaf, bottom-up, keeping key order."""
    if isinstance(node, dict):
        return {k: edit_values(v, keys + (str(k),), fn) for k, v in node.items()}
    if isinstance(node, list):
        return [edit_values(v, keys + ("[]",), fn) for v in node]
    return fn(node, keys)


def expected_job_document(doc, perms, value_rules, path_map, conf_rules):
    bodies = doc["resources"]["jobs"]
    for body in bodies.values():
        if isinstance(body, dict):
            sched = body.get("schedule")
            if isinstance(sched, dict):
                sched.pop("pause_status", None)
            if "permissions" not in body:
                body["permissions"] = [{p.principal_type: p.principal, "level": p.level} for p in perms]

    def values(v, keys):
        if isinstance(v, str) and not PROTECTED & set(keys):
            for search, replacement in value_rules:
                v = v.replace(search, replacement)
        return "null" if v is None else v

    doc = edit_values(doc, (), values)

    def remap(v, keys):
        body_keys = keys[3:]
        if isinstance(v, str) and len(keys) > 3 and keys[:2] == ("resources", "jobs") and body_keys in SLOTS:
            return path_map.get(v, v)
        return v

    doc = edit_values(doc, (), remap)
    for body in doc["resources"]["jobs"].values():
        if not isinstance(body, dict):
            continue
        for cluster in body.get("job_clusters") or []:
            nc = cluster.get("new_cluster") if isinstance(cluster, dict) else None
            conf = nc.get("spark_conf") if isinstance(nc, dict) else None
            if not isinstance(conf, dict):
                continue
            rule = next((r for r in conf_rules if r[1] in conf), None)
            if rule is None:
                continue
            _, search, template, target = rule
            existing = "auto" if search == target else conf.get(target, "auto")
            new = {k: v for k, v in conf.items() if k != search}
            new[target] = template.replace("{existing_value}", str(existing))
            nc["spark_conf"] = new
    return doc


def ordered(node):
    """A comparable form that keeps map key order."""
    if isinstance(node, dict):
        return ("map", tuple((k, ordered(v)) for k, v in node.items()))
    if isinstance(node, list):
        return ("list", tuple(ordered(v) for v in node))
    return node


def expected_flow_document(doc, perms, value_rules, path_map):
    bodies = doc["resources"]["pipelines"]
    for body in bodies.values():
        if isinstance(body, dict) and perms:
            body["permissions"] = [{p.principal_type: p.principal, "level": p.level} for p in perms]

    def values(v, keys):
        if isinstance(v, str) and not PROTECTED & set(keys):
            for search, replacement in value_rules:
                v = v.replace(search, replacement)
        if v is None and keys and keys[-1] != "[]":
            return "none"
        return v

    doc = edit_values(doc, (), values)
    return edit_values(doc, (), lambda v, keys: path_map.get(v, v) if isinstance(v, str) else v)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_remap_job_paths(spark, request, which):
    from test_document_edits import walk

    data_dir = request.getfixturevalue(which)
    chosen = {}
    for r in export_queries.discover_staged_files(spark, data_dir).collect():
        if r.asset_type != "job" or r.role == "source":
            continue
        k = (r.manifest_path, r.asset_id)
        rank = (r.role != "document", r.path)
        if k not in chosen or rank < chosen[k]:
            chosen[k] = rank
    maps = {}
    for m in export_queries.build_path_map(spark, data_dir).collect():
        maps.setdefault((m.manifest_path, m.asset_id), {})[m.src] = m.dest
    docs = {(r.asset_id, r.path): doc for r, doc in documents(spark, data_dir) if r.asset_type == "job"}
    want = set()
    for (manifest, asset_id), (_, path) in chosen.items():
        doc = docs.get((asset_id, path))
        if doc is None:
            continue
        for pos, keys, node, _ in walk(doc):
            if isinstance(node, str) and len(keys) > 3 and keys[:2] == ("resources", "jobs") and keys[3:] in SLOTS:
                want.add((manifest, asset_id, pos, node, maps.get((manifest, asset_id), {}).get(node, node)))
    got = {(r.manifest_path, r.asset_id, tuple(r.pos), r.value, r.new_value)
           for r in export_queries.remap_job_paths(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_remap_flow_paths(spark, request, which):
    from test_document_edits import walk

    data_dir = request.getfixturevalue(which)
    maps = {}
    for m in export_queries.match_flow_sources(spark, data_dir).filter("dest IS NOT NULL").collect():
        maps.setdefault((m.manifest_path, m.pipeline_id), {})[m.src] = m.dest
    chosen = {(r.manifest_path, r.asset_id, r.path) for r in export_queries.discover_staged_files(spark, data_dir)
              .collect() if r.asset_type == "pipeline" and r.role != "source"}
    docs = {(r.asset_id, r.path): doc for r, doc in documents(spark, data_dir) if r.asset_type == "pipeline"}
    want = set()
    for manifest, asset_id, path in chosen:
        doc = docs.get((asset_id, path))
        m = maps.get((manifest, asset_id), {})
        if doc is None:
            continue
        for pos, _, node, _ in walk(doc):
            if isinstance(node, str) and node in m and m[node] != node:
                want.add((manifest, asset_id, path, pos, node, m[node]))
    got = {(r.manifest_path, r.asset_id, r.path, tuple(r.pos), r.value, r.new_value)
           for r in export_queries.remap_flow_paths(spark, data_dir).collect()}
    assert got == want
