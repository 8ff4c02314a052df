"""Unused code and table lineage against plain Python."""

from __future__ import annotations

import fnmatch
from collections import defaultdict

import pytest

from bundleforge.operators import catalog


def complete(path):
    return f"/Workspace{path}" if path.startswith(("/Users/", "/Repos/", "/Shared/")) else path


def places_above(path):
    found = [path]
    while path:
        path = path.rpartition("/")[0]
        found.append(path)
    return found


def topmost_unused(files, used):
    """Each idle place whose parent is in use, with the files at or below it."""
    busy = {p for f in files & used for p in places_above(f)}
    below = defaultdict(set)
    for f in files:
        for place in places_above(f):
            below[place].add(f)
    return {place: own for place, own in below.items()
            if place not in busy and (not place or place.rpartition("/")[0] in busy)}


def test_unused_places(spark):
    # Made-up listings: a file that is also a folder, a workspace in which nothing is used, paths without a folder.
    files = {"w": ["/a/x", "/a/b/y", "/a/b/c/z", "/d/e/f", "/d/e/g", "/h", "/h/i", "top", "/j", "/j/k"], "idle": ["/m/n", "/o"]}
    used = {"w": {"/a/x", "/h/i", "/j", "/unlisted"}, "idle": set()}
    objects = spark.createDataFrame([(w, p, "FILE") for w, own in files.items() for p in own + own[:2]] + [("w", "/empty", "DIRECTORY")],
                                    "workspace_id string, path string, object_type string")
    uses = spark.createDataFrame([(w, p) for w, own in used.items() for p in own], "workspace_id string, path string")
    sizes = spark.createDataFrame([("w", "/a/b/y", 5), ("w", "/d/e/f", 7), ("w", "/d/e/g", None)], "workspace_id string, path string, size long")
    known = {"/a/b/y": 5, "/d/e/f": 7}
    want = {(w, place, len(below), sum(known.get(f, 0) if w == "w" else 0 for f in below))
            for w in files for place, below in topmost_unused(set(files[w]), used[w]).items()}
    assert {tuple(r) for r in catalog.unused_places(objects, uses, sizes).collect()} == want
    assert ("idle", "", 2, 0) in want and ("w", "/h", 1, 0) not in want


def test_tables_in_code(spark):
    # Made-up code.
    code = """from datetime import date
from lib.tables import x
SELECT * FROM prod.raw.Orders o JOIN `prod`.`raw`.`items` USING (id) WHERE extract(day from ts) = 1
-- FROM commented.out
  # spark.table('also.out')
df = spark.read.table('prod.raw.customers')
df.write.mode("overwrite").saveAsTable("gold.sales")
INSERT INTO TABLE gold.log SELECT 1; MERGE INTO gold.sales USING src ON 1 = 1
delete from gold.old; create or replace table if not exists new_table (a int)
"""
    files = spark.createDataFrame([("w", "f", bytearray(code.encode())), ("w", "g", bytearray(b"\xff\xfe FROM t")), ("w", "h", bytearray())],
                                  "workspace_id string, path string, content binary")
    found = {(r.path, r.table_name): (r.reads, r.writes) for r in catalog.code_tables(files).collect()}
    reads = {"prod.raw.orders", "prod.raw.items", "prod.raw.customers", "ts"}
    writes = {"gold.sales", "gold.log", "gold.old", "new_table"}
    assert found == {**{("f", t): (True, False) for t in reads}, **{("f", t): (False, True) for t in writes}, ("g", "t"): (True, False)}


def test_lineage_counts_other_writers(spark):
    files = spark.createDataFrame([("w", "job", a, p) for a, p in (("1", "a"), ("1", "b"), ("2", "b"), ("3", "c"))],
                                  "workspace_id string, asset_type string, asset_id string, path string")
    tables = spark.createDataFrame([("w", "a", "t", True, False), ("w", "b", "t", False, True), ("w", "c", "t", True, False)],
                                   "workspace_id string, path string, table_name string, reads boolean, writes boolean")
    found = {r.asset_id: (r.reads, r.writes, r.n_files, r.n_other_writers) for r in catalog.table_lineage(files, tables).collect()}
    assert found == {"1": (True, True, 2, 1), "2": (False, True, 1, 1), "3": (True, False, 1, 2)}
