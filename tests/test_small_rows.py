"""Operators on small rows built here, odd cases included."""

from __future__ import annotations

from bundleforge.operators import staging
from bundleforge.operators.manifests import manifest_nodes, replace_section_entries, replace_section_nodes


def test_validate_path_map_flags_null_then_blank(spark):
    rows = [("m", "1", None, "x", "null"), ("m", "1", "a", None, "null"), ("m", "1", " \t", "x", "blank"),
            ("m", "1", "a", "", "blank"), ("m", "1", "a", "b", None), ("m", "1", "ü", " y ", None)]
    df = spark.createDataFrame([r[:4] for r in rows], "manifest_path string, asset_id string, src string, dest string")
    got = {tuple(r) for r in staging.validate_path_map(df).collect()}
    assert got == {r for r in rows if r[4] is not None}


def test_json_dump_splits_unreadable_records(spark, scratch):
    from bundleforge.sources.tables import read_json_dump

    # Made-up dump lines: two good job records, one broken line, one with a
    # wrongly typed id.
    lines = [
        '{"job_id": 1, "workspace_id": "w", "created_time": 5, "settings": {"name": "a", "tasks": []}}',
        '{"job_id": 2, "workspace_id": "w", "created_time": 6, "settings": null}',
        '{"job_id": 3, "workspace_id": ',
        '{"job_id": "not a number", "workspace_id": "w", "created_time": 7}',
    ]
    path = scratch + "/jobs.json"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    good, bad = read_json_dump(spark, path, "job_defs")
    good, bad = good.cache(), bad.cache()
    assert sorted(r.job_id for r in good.collect()) == [1, 2]
    assert sorted(r.record for r in bad.collect()) == sorted(lines[2:])
    assert "_corrupt_record" not in good.columns
