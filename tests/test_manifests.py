"""Manifest queries against the manifests parsed in plain Python."""

from __future__ import annotations

import datetime as _dt

import pytest
import yaml

from bundleforge.plans import export_queries, manifest_queries
from bundleforge.sources.tables import read_table

SECTIONS = (("workflows", "job", "job_name", "job_id"), ("pipelines", "pipeline", "pipeline_name", "pipeline_id"))
FLAGS = ("is_existing", "is_active", "export_libraries")


def text_of(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, (_dt.date, _dt.datetime)):
        return v.isoformat()
    return None if v is None else str(v)


def flag(d, key):
    if key not in d:
        return None
    v = d[key]
    if v is None:
        return False
    return v if isinstance(v, bool) else None


def parsed_manifests(spark, data_dir):
    out = []
    for r in read_table(spark, data_dir, "manifest_files").collect():
        try:
            doc = yaml.safe_load(r.text)
        except yaml.YAMLError:
            doc = Exception
        out.append((r, doc))
    return out


def expected_entries(spark, data_dir):
    rows = []
    for r, doc in parsed_manifests(spark, data_dir):
        if doc is Exception:
            continue
        doc = doc if isinstance(doc, dict) else {}
        gs = doc.get("global_settings")
        glob = flag(gs, "export_libraries") if isinstance(gs, dict) else None
        iv = doc.get("initial_variables")
        start = text_of(iv.get("v_start_path")) if isinstance(iv, dict) else None
        for section, asset_type, name_key, id_key in SECTIONS:
            items = doc.get(section) or []
            if not isinstance(items, list):
                continue
            for pos, e in enumerate(items):
                e = e if isinstance(e, dict) else {}
                rows.append((r.manifest_path, r.workspace_id, asset_type, pos, text_of(e.get(id_key)),
                             text_of(e.get(name_key)), flag(e, "is_existing"), flag(e, "is_active"),
                             flag(e, "export_libraries"), glob, start))
    return rows


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_ingest_manifests(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = sorted(map(tuple, manifest_queries.ingest_manifests(spark, data_dir).collect()), key=repr)
    assert got == sorted(expected_entries(spark, data_dir), key=repr)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_select_active_and_flags(spark, request, which):
    data_dir = request.getfixturevalue(which)
    entries = expected_entries(spark, data_dir)
    active = [(e[0], e[1], e[2], e[3], e[4], e[5], "Existing" if e[6] is True else "New")
              for e in entries if e[7] is True]
    got = sorted(map(tuple, manifest_queries.select_active(spark, data_dir).collect()), key=repr)
    assert got == sorted(active, key=repr)
    flags = []
    for e in entries:
        if e[7] is not True:
            continue
        if e[9] is False:
            value = False
        else:
            first = min((x for x in entries if x[0] == e[0] and x[2] == e[2] and x[4] == e[4]), key=lambda x: x[3])
            value = True if first[8] is None else first[8]
        flags.append((e[0], e[2], e[3], e[4], value))
    got = sorted(map(tuple, manifest_queries.resolve_library_flag(spark, data_dir).collect()), key=repr)
    assert got == sorted(flags, key=repr)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_validate_manifests(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = set()
    for r, doc in parsed_manifests(spark, data_dir):
        if doc is Exception:
            want.add((r.manifest_path, None, None, "parse"))
            continue
        doc = doc if isinstance(doc, dict) else {}
        for section, asset_type, name_key, id_key in SECTIONS:
            items = doc.get(section) or []
            for pos, e in enumerate(items if isinstance(items, list) else []):
                e = e if isinstance(e, dict) else {}
                for key in (name_key, id_key, *FLAGS):
                    if key not in e:
                        want.add((r.manifest_path, asset_type, pos, f"missing:{key}"))
                v = e.get(id_key)
                if id_key in e:
                    is_int = isinstance(v, int) and not isinstance(v, bool)
                    ok = is_int if asset_type == "job" else (is_int or (isinstance(v, str) and v != ""))
                    if not ok:
                        want.add((r.manifest_path, asset_type, pos, f"type:{id_key}"))
                for key in FLAGS:
                    if key in e and not isinstance(e[key], bool):
                        want.add((r.manifest_path, asset_type, pos, f"type:{key}"))
    got = {tuple(r) for r in manifest_queries.validate_manifests(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_summary_and_conflicts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    entries = expected_entries(spark, data_dir)
    starts, has_active = {}, set()
    for r, doc in parsed_manifests(spark, data_dir):
        if doc is Exception:
            continue
        doc = doc if isinstance(doc, dict) else {}
        iv = doc.get("initial_variables")
        starts[r.manifest_path] = text_of(iv.get("v_start_path")) if isinstance(iv, dict) else None
        for section, asset_type, _, _ in SECTIONS:
            items = doc.get(section) or []
            for pos, e in enumerate(items if isinstance(items, list) else []):
                if isinstance(e, dict) and "is_active" in e:
                    has_active.add((r.manifest_path, asset_type, pos))
    want = set()
    for path, start in starts.items():
        for asset_type in ("job", "pipeline"):
            es = [e for e in entries if e[0] == path and e[2] == asset_type]
            total = len(es)
            existing = sum(1 for e in es if e[6] is True)
            # The key absent counts as active; a value of another type does not.
            active = sum(1 for e in es if e[7] is True or (e[0], e[2], e[3]) not in has_active)
            libs = sum(1 for e in es if e[8] is True)
            want.add((path, asset_type, total, existing, total - existing, active, libs, total == 0,
                      total > 0 and active == 0, start is None or start.strip() == ""))
    got = {tuple(r) for r in manifest_queries.manifest_summary(spark, data_dir).collect()}
    assert got == want
    groups = {}
    for e in entries:
        if e[4] is not None:
            groups.setdefault((e[0], e[2], e[4]), []).append(e)
    conflicts = {(k[0], k[1], k[2], len(v), min(e[3] for e in v), len({(e[6], e[7], e[8]) for e in v}) > 1)
                 for k, v in groups.items() if len(v) >= 2}
    got = {tuple(r) for r in manifest_queries.manifest_conflicts(spark, data_dir).collect()}
    assert got == conflicts


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_attach_definitions(spark, request, which):
    data_dir = request.getfixturevalue(which)
    jobs = {(r.workspace_id, str(r.job_id)): r for r in read_table(spark, data_dir, "job_defs").collect()}
    pipes = {(r.workspace_id, r.pipeline_id): r for r in read_table(spark, data_dir, "pipeline_defs").collect()}

    def job_rows(j):
        s = j.settings
        if s is None:
            return False
        if s.tasks:
            return True
        for env in s.environments or []:
            for d in (env.spec.dependencies if env.spec and env.spec.dependencies else []):
                if d is not None and d.strip() and (d.startswith("/") or d.endswith(".whl")):
                    return True
        return False

    want = set()
    for e in expected_entries(spark, data_dir):
        if e[7] is not True:
            continue
        key = (e[1], e[4])
        if e[2] == "job":
            d = jobs.get(key)
            found = d is not None and job_rows(d)
            reason = None if found else ("unknown_id" if d is None else "no_tasks")
            name = d.settings.name if found else e[5]
        else:
            d = pipes.get(key)
            found = d is not None
            reason = None if found else "unknown_id"
            name = d.name if found else e[5]
        want.add((e[0], e[2], e[3], e[4], found, reason, name))
    got = {tuple(r) for r in export_queries.attach_definitions(spark, data_dir).collect()}
    assert got == want


def test_write_manifest_entries(spark, mid_dir, scratch):
    paths = manifest_queries.write_manifest_entries(spark, mid_dir, scratch)
    written = sorted(map(tuple, spark.read.parquet(paths["entries"]).collect()), key=repr)
    assert written == sorted(expected_entries(spark, mid_dir), key=repr)
    bad = {r.manifest_path for r in spark.read.parquet(paths["quarantine"]).collect()}
    assert bad == {r.manifest_path for r, doc in parsed_manifests(spark, mid_dir) if doc is Exception}
