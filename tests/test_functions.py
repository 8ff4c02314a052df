"""Column expressions against plain-Python statements of the same rule.

Each test builds a small frame of inputs (Hypothesis draws them, plus
hand-picked odd cases), evaluates the expression in Spark once, and checks
every row against a direct Python computation.
"""

from __future__ import annotations

import fnmatch
import posixpath
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bundleforge.functions.paths import ancestor_dirs, destination, glob_dir, glob_regex, rewrite_path
from bundleforge.functions.scoring import fuzzy_score
from bundleforge.functions.text import basename, resource_key, stem
from bundleforge.sources.rules import Rule

FEW = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

NAME_PARTS = st.sampled_from(list("abcdlo_- .xyzé報Ω2") + ["  ", "\t"])
PATH_PARTS = st.sampled_from(list("ab/._*?[]!-x") + ["/a/", ".py"])


def texts(parts, min_size=0, max_size=10):
    return st.lists(parts, min_size=min_size, max_size=max_size).map("".join)


def evaluate(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def py_resource_key(name):
    """Runs of characters other than letters and digits become one '_'
    (Python's \\w is letters, digits and '_' for the characters drawn here)."""
    return re.sub(r"(?:[^\w]|_)+", "_", name).lower().strip("_")


@FEW
@given(st.lists(texts(NAME_PARTS, max_size=12), min_size=1, max_size=20))
def test_resource_key_matches_python(spark, names):
    names = names + ["Café — Déjà vu", "__x__", "", "ÀB-c_d", "報告 load"]
    got = evaluate(spark, names, resource_key)
    assert got == [py_resource_key(n) for n in names]


@FEW
@given(st.lists(texts(PATH_PARTS, max_size=10), min_size=1, max_size=20))
def test_stem_and_basename_match_posixpath(spark, paths):
    paths = paths + ["/a/b.v2.py", "/a/.hidden", "x", "/a/b/", "a.b/c"]
    got_base = evaluate(spark, paths, basename)
    got_stem = evaluate(spark, paths, stem)
    assert got_base == [posixpath.basename(p) for p in paths]
    # The stem drops the text from the last '.', a leading dot included.
    assert got_stem == [posixpath.basename(p).rsplit(".", 1)[0] if "." in posixpath.basename(p)
                        else posixpath.basename(p) for p in paths]


@FEW
@given(st.lists(st.tuples(texts(PATH_PARTS, min_size=1, max_size=8), texts(PATH_PARTS, max_size=10)),
                min_size=1, max_size=25))
def test_glob_regex_matches_fnmatch(spark, pairs):
    pairs = pairs + [("/a/*", "/a/b/c.py"), ("/a/**/*.py", "/a/c.py"), ("/a/[bc]?.py", "/a/bx.py"),
                     ("/a/[!b]*", "/a/c"), ("/a/[x", "/a/[x"), ("*.PY", "a.py")]
    df = spark.createDataFrame(pairs, "pattern string, path string")
    got = [r[0] for r in df.select(F.regexp_like(F.col("path"), glob_regex(F.col("pattern")))).collect()]
    assert got == [fnmatch.fnmatchcase(path, pattern) for pattern, path in pairs]


@FEW
@given(st.lists(texts(PATH_PARTS, min_size=1, max_size=10), min_size=1, max_size=20))
def test_glob_dir_holds_every_match(spark, patterns):
    # Every path a pattern matches lies under the folder the pattern lists.
    df = spark.createDataFrame([(p,) for p in patterns], "p string")
    dirs = [r[0] for r in df.select(glob_dir(F.col("p"))).collect()]
    for p, d in zip(patterns, dirs):
        literal = re.split(r"[*?\[]", p, maxsplit=1)[0]
        assert literal.startswith(d) and (d == "" or d.endswith("/"))


def test_ancestor_dirs(spark):
    got = evaluate(spark, ["/a/b/c.py", "x.py", "/"], ancestor_dirs)
    assert [sorted(g) for g in got] == [sorted(["", "/", "/a/", "/a/b/"]), [""], sorted(["", "/"])]


def test_path_cascade_matches_python(spark):
    rules = (Rule(0, r"^/Workspace/Repos/[^/]+/", "../", None),
             Rule(1, r"^/Workspace/Shared/", "../Shared/", None),
             Rule(2, r"^/Shared/", "../", None),
             Rule(3, r"(\w+)\.py$", r"\1_v.py", None))
    paths = ["/Workspace/Repos/u1/proj/a.py", "/Workspace/Shared/a.py", "/Shared/a.py", "src/x.py",
             "/Workspace/Shared/x$y.py", " /Shared/a.py "]
    got = evaluate(spark, paths, lambda c: rewrite_path(c, rules))
    want = []
    for p in paths:
        for r in rules:
            p = re.sub(r.search, r.replacement, p)
        want.append(p)
    assert got == want


def test_destinations_strip_leading_parents_only(spark):
    got = evaluate(spark, ["../a/b.py", "../../a.py", "a/../b.py", "/abs.py", "x.py"], destination)
    assert [(g.dest_dir, g.dest_path, g.escapes) for g in got] == [
        ("a", "a/b.py", False), ("", "a.py", False), (None, None, True), (None, None, True), ("", "x.py", False)]


def py_fuzzy(name, term):
    """The fuzzy rule, stated directly."""
    if term == "":
        return 1
    if name == "":
        return 0
    if name == term:
        return 1000
    if term in name:
        s = 500 + (200 if name.startswith(term) else 0)
        if any(w.startswith(term) for w in re.split(r"[\s_-]+", name)):
            s += 100
        return s
    ti, last, streak, score, first = 0, -1, 0, 0, None
    for i, ch in enumerate(name):
        if ti < len(term) and ch == term[ti]:
            if first is None:
                first = i
            if i == last + 1:
                streak += 1
                score += 5 * streak
            else:
                streak = 0
            score += 10
            if i == 0 or re.match(r"[\s_-]", name[i - 1]):
                score += 20
            last = i
            ti += 1
    if ti < len(term):
        return 0
    return score + int(len(term) / (last - first + 1) * 50)


@FEW
@given(st.lists(st.tuples(texts(NAME_PARTS, max_size=12), texts(NAME_PARTS, max_size=4)),
                min_size=1, max_size=30))
def test_fuzzy_score_matches_python(spark, pairs):
    pairs = pairs + [("daily_load", t) for t in ["daily_load", "daily", "load", "ail", "dl", "zz"]]
    df = spark.createDataFrame(pairs, "n string, t string")
    got = [r[0] for r in df.select(fuzzy_score("n", "t")).collect()]
    assert got == [py_fuzzy(n, t) for n, t in pairs]
    assert got[-6:] == [1000, 800, 600, 500, 70, 0]
