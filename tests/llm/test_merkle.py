"""Merkle trees against a plain build.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from bundleforge.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes):
    """All levels of the plain tree, leaves first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([h(*last[i:i + 16]) for i in range(0, len(last), 16)])
    return levels


def siblings(levels, i):
    found = []
    for level in levels[:-1]:
        run = level[i // 16 * 16:i // 16 * 16 + 16]
        found += run[:i % 16] + run[i % 16 + 1:]
        i //= 16
    return found


@pytest.mark.parametrize("n", [1, 2, 15, 16, 17, 255, 256, 257, 272, 273, 4095, 4096])
def test_positions_in_the_log(n):
    leaves = [h(str(i)) for i in range(n)]
    levels = levels_of(leaves)
    log = merkle.append_nodes(leaves, merkle.height(n))
    assert len(log) == sum(map(len, levels))
    for level, nodes in enumerate(levels):
        assert [log[merkle.position(level, i, n)] for i in range(len(nodes))] == nodes
    reader = merkle.SiblingReader(bytes.fromhex("".join(log)), 0, n)
    for i in {0, n // 2, n - 1}:
        path = reader.path(i)
        assert "".join(a + b for a, b in path) == "".join(siblings(levels, i))
        assert merkle.fold(leaves[i], path) == levels[-1][0]


def test_field_digest(spark):
    rows = spark.createDataFrame([(1, "é", None), (None, "", 5)], "a long, b string, c int")
    found = [r[0] for r in rows.select(merkle.field_digest(*map(rows.__getitem__, "abc"))).collect()]
    assert found == [h("1:1", "2:é", "-"), h("-", "0:", "1:5")]


def check(spark, rows):
    """Compare every output with the plain trees; rows are (id, group, digest, claimed)."""
    table = spark.createDataFrame(rows, "id long, grp string, digest string, claimed string").repartition(5)
    manifest = merkle.build_manifest(table, "grp", "id", "digest")
    found = merkle.check_rows(manifest, "claimed").collect()
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels_of([r[2] for r in groups[g]]) for g in names}
    top = levels_of([trees[g][-1][0] for g in names])
    expected = []
    for at, g in enumerate(names):
        for i, (doc_id, _, digest, claimed) in enumerate(groups[g]):
            proof = h(*siblings(trees[g], i), *siblings(top, at))
            expected.append((doc_id, g, digest, trees[g][-1][0], top[-1][0], proof, claimed == digest))
    key = lambda r: tuple(map(str, r))
    assert sorted([(r["id"], r["grp"], r["digest"], r["subroot"], r["root"], r["proof_sha256"], r["verified"])
                   for r in found], key=key) == sorted(expected, key=key)
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found)
    return manifest


def test_manifest_of_uneven_groups(spark):
    rows = [(i, "hot", h(f"hot{i}"), h(f"hot{i}") if i % 7 else h("other")) for i in range(5000)]
    rows += [(i, f"g{i % 40}", h(str(i)), h(str(i))) for i in range(300)]
    rows += [(9, None, h("a"), h("a")), (9, None, h("b"), None), (None, None, h("c"), h("c")), (1, "", h("d"), h("d")), (2, "é", h("e"), h("x"))]
    rows += [(77, "twice", h("same"), h("same"))] * 2
    manifest = check(spark, rows)
    single = merkle.proofs(manifest, merkle.F.col("id").isin(4999, 3)).collect()
    assert len(single) == sum(r[0] in (4999, 3) for r in rows)
    for r in single:
        assert merkle.fold(r["digest"], [tuple(s) for s in r["path"]]) == manifest.root


def test_lone_row_and_no_rows(spark):
    assert check(spark, [(1, "a", h("a"), h("a"))]).root == h("a")
    nothing = spark.createDataFrame([], "id long, grp string, digest string, claimed string")
    manifest = merkle.build_manifest(nothing, "grp", "id", "digest")
    assert manifest.root is None and merkle.check_rows(manifest, "claimed").count() == 0
