"""Path rewriting, bundle destinations, artifact typing and glob matching."""

from __future__ import annotations

from functools import reduce

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F

from bundleforge.functions.text import col_
from bundleforge.sources.rules import Rule, java_replacement


def rewrite_path(c, path_rules: tuple[Rule, ...]) -> Column:
    """Apply the ordered regex rules as a cascade: every match of each rule
    is replaced in the previous rule's output.  No rules rewrite nothing."""
    return reduce(lambda acc, r: F.regexp_replace(acc, F.lit(r.search), F.lit(java_replacement(r.replacement))),
                  path_rules, col_(c))


def destination(bundle_path) -> Column:
    """struct<dest_dir, dest_path, escapes> of a rewritten path.

    Leading '../' steps are dropped (only leading ones).  A path that stays
    absolute or still has a '..' segment would escape the bundle: it is
    flagged and gets no destination.
    """
    dest = F.regexp_replace(col_(bundle_path), r"^(\.\./)+", "")
    escapes = dest.startswith("/") | dest.rlike(r"(^|/)\.\.(/|$)")
    return F.struct(
        F.when(~escapes, F.regexp_extract(dest, r"(?s)^(.*)/[^/]*$", 1)).alias("dest_dir"),
        F.when(~escapes, dest).alias("dest_path"),
        escapes.alias("escapes"),
    )


def complete_path(path) -> Column:
    """A workspace path as listings and file contents name it, with '/Workspace' in front."""
    p = col_(path)
    return F.when(p.rlike("^/(Users|Repos|Shared)/"), F.concat(F.lit("/Workspace"), p)).otherwise(p)


def suffix_type(c, mode: str) -> Column:
    """Artifact type of a path by case-sensitive suffix.

    ``suffix``: py, sql, whl, jar, notebook for .ipynb, else auto.
    ``source``: py, sql, else notebook.
    ``glob``: py, sql, whl, jar, else notebook.
    ``resolve``: py, sql, whl, notebook for .ipynb; else whl under '/Volume'; else py.
    ``plan``: py, sql, whl, jar, else notebook (the pipeline plan's rule).
    """
    p = col_(c)
    py, sql, whl, jar, nb = (p.endswith(".py"), p.endswith(".sql"), p.endswith(".whl"),
                             p.endswith(".jar"), p.endswith(".ipynb"))
    if mode == "suffix":
        return (F.when(py, "py").when(sql, "sql").when(whl, "whl").when(jar, "jar")
                .when(nb, "notebook").otherwise("auto"))
    if mode == "source":
        return F.when(py, "py").when(sql, "sql").otherwise("notebook")
    if mode in ("glob", "plan"):
        return F.when(py, "py").when(sql, "sql").when(whl, "whl").when(jar, "jar").otherwise("notebook")
    if mode == "resolve":
        return (F.when(py, "py").when(sql, "sql").when(whl, "whl").when(nb, "notebook")
                .when(p.startswith("/Volume"), "whl").otherwise("py"))
    raise ValueError(f"unknown mode {mode}")


def glob_to_java_regex(pattern: str) -> str:
    """Java regex matching what ``fnmatch.fnmatchcase`` matches for ``pattern``.

    Python's own ``fnmatch.translate`` decides what every '*', '?' and
    bracket means; its output is then carried to Java's dialect: a '[' or a
    leading ']' inside a set is escaped (Java would read a nested set or an
    empty one), the start is anchored with '^' (Spark's RLIKE searches
    rather than matches), and the end anchor becomes '\\z'.
    """
    import fnmatch

    src = fnmatch.translate(pattern)
    out, i, n, in_set, set_start = [], 0, len(src), False, False
    while i < n:
        c = src[i]
        if c == "\\" and i + 1 < n:
            if not in_set and src[i + 1] == "Z" and i + 2 == n:
                out.append("\\z")
            else:
                out.append(src[i:i + 2])
            i += 2
            set_start = False
            continue
        if in_set:
            if c == "[" or (c == "]" and set_start):
                out.append("\\" + c)
            elif c == "]":
                out.append(c)
                in_set = False
            else:
                out.append(c)
            set_start = False
            i += 1
            continue
        if c == "[":
            in_set = True
            out.append(c)
            if i + 1 < n and src[i + 1] == "^":
                out.append("^")
                i += 1
            set_start = True
            i += 1
            continue
        out.append(c)
        i += 1
    return "^" + "".join(out)


def glob_regex(pattern) -> Column:
    """Java regex of each fnmatch pattern in a column: '*' matches any run
    of characters including '/', '?' one character, '[...]' a set and
    '[!...]' its complement; case-sensitive.  Patterns are few (one per glob
    library), so the translation runs in an Arrow-batched UDF."""
    return F.pandas_udf(_translate_globs, "string")(col_(pattern))


def _translate_globs(patterns: pd.Series) -> pd.Series:
    return patterns.map(lambda p: None if p is None else glob_to_java_regex(p))


def glob_dir(pattern) -> Column:
    """The folder a pattern lists: its literal text before the first wildcard,
    cut back to the last '/'.  '' when no '/' precedes a wildcard."""
    return F.regexp_extract(col_(pattern), r"^([^*?\[]*/)", 1)


def ancestor_dirs(path) -> Column:
    """Every folder prefix of a path, each ending in '/', plus ''.

    '/a/b/c.py' gives '', '/', '/a/', '/a/b/'.  Exploding these lets a
    prefix test run as an equi-join on the folder.
    """
    parts = F.split(col_(path), "/")
    n = F.size(parts)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))
    return F.concat(F.array(F.lit("")), F.when(n > 1, prefixes).otherwise(F.array().cast("array<string>")))
