"""Column expressions on names and paths; all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(c) -> Column:
    """True when the string holds a character other than white space."""
    return col_(c).rlike(r"\S")


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (tabs and newlines too)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def resource_key(name) -> Column:
    """Bundle resource key of a name: each run of characters that are not
    Unicode letters or digits becomes one '_', lower-cased, '_' stripped."""
    return F.btrim(F.lower(F.regexp_replace(col_(name), r"[^\p{L}\p{N}]+", "_")), F.lit("_"))


def basename(c) -> Column:
    """Text after the last '/' (the whole text when there is none)."""
    return F.regexp_extract(col_(c), r"(?s)([^/]*)$", 1)


def stem(c) -> Column:
    """Base name less the text from its last '.'; unchanged without a dot."""
    return F.regexp_replace(basename(c), r"(?s)\.[^.]*$", "")


def parent_dir(c) -> Column:
    """Text before the last '/', or '' when there is none."""
    return F.regexp_extract(col_(c), r"(?s)^(.*)/[^/]*$", 1)
