"""Order-free comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as _dt
import decimal


def norm(v):
    """A hashable, comparable form of one value."""
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values) -> list:
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def assert_same(spark_df, duck_rel) -> None:
    assert spark_df.columns == duck_rel.columns
    got = rows_of(spark_df.collect())
    want = rows_of(duck_rel.fetchall())
    missing = [r for r in want if r not in set(got)][:3]
    extra = [r for r in got if r not in set(want)][:3]
    assert got == want, f"{len(got)} vs {len(want)} rows; only expected: {missing}; only produced: {extra}"
