"""Ordered rule sets: path regexes, literal value edits and cluster-conf rules.

Rules are configuration, not data: a handful of rows that every task needs.
They are read once and compiled into literal
column expressions, so that a cascade of N rules is one projection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Rule:
    rule_pos: int
    search: str
    replacement: str
    target_key: str | None = None


@dataclass(frozen=True)
class RuleSets:
    path: tuple[Rule, ...]
    value: tuple[Rule, ...]
    conf: tuple[Rule, ...]


def load_rules(rules: DataFrame) -> RuleSets:
    """Collect the rule table into ordered tuples.

    Copies of a rule (same set and position) count once.
    """
    rows = rules.dropDuplicates(["rule_set", "rule_pos"]).collect()
    by_set: dict[str, list[Rule]] = {"path": [], "value": [], "conf": []}
    for r in rows:
        if r["rule_set"] in by_set and r["rule_pos"] is not None and r["search"] is not None:
            by_set[r["rule_set"]].append(Rule(r["rule_pos"], r["search"], r["replacement"] or "",
                                              r["target_key"]))
    return RuleSets(*(tuple(sorted(by_set[k], key=lambda x: x.rule_pos))
                      for k in ("path", "value", "conf")))


_GROUP_REF = re.compile(r"\\(\d+)|\\g<(\w+)>")


def java_replacement(python_repl: str) -> str:
    """Translate a Python ``re.sub`` replacement into Java's syntax.

    ``\\1`` and ``\\g<name>`` become ``$1`` and ``${name}``; a literal ``$`` or
    backslash is escaped.  Other escapes are rejected.
    """
    out = []
    i = 0
    while i < len(python_repl):
        m = _GROUP_REF.match(python_repl, i)
        if m:
            ref = m.group(1) or m.group(2)
            out.append(f"${ref}" if ref.isdigit() else "${" + ref + "}")
            i = m.end()
            continue
        ch = python_repl[i]
        if ch == "\\":
            nxt = python_repl[i + 1:i + 2]
            if nxt == "\\":
                out.append("\\\\")
                i += 2
                continue
            if nxt in ("n", "t"):
                out.append("\n" if nxt == "n" else "\t")
                i += 2
                continue
            raise ValueError(f"replacement escape not supported: {python_repl!r}")
        out.append("\\$" if ch == "$" else ch)
        i += 1
    return "".join(out)


def value_rules_in_force(rules: tuple[Rule, ...]) -> tuple[Rule, ...]:
    """Value rules that apply: those starting with '(' are ignored, and so
    are empty search texts, which would insert between all characters."""
    return tuple(r for r in rules if r.search and not r.search.startswith("("))
