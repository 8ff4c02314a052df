"""Intake of raw job and pipeline definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleforge.session import materialize
from bundleforge.sources.tables import parse_records


def ingest_definitions(records: DataFrame) -> DataFrame:
    """Read a dump of definitions (``asset_type``, ``asset_id``, JSON ``text``) into typed tables.

    Writes a table of jobs, one of pipelines and, for each, one of unreadable
    records with their text and the reason.  Returns one row per record:
    ``readable``, the definition's ``name`` and ``n_items``, its tasks or libraries."""
    tables = (("job", "job_defs", "settings.name", "settings.tasks"), ("pipeline", "pipeline_defs", "name", "spec.libraries"))
    found = []
    for kind, table, name, items in tables:
        of_kind = records.filter(F.col("asset_type") == kind)
        rows, errors = map(materialize, parse_records(of_kind, "text", table, F.col("asset_id").alias("record_id")))
        count = F.greatest(F.coalesce(F.size(items), F.lit(0)), F.lit(0)).cast("bigint")
        for part, shown in ((rows, (F.lit(True), F.col(name), count)),
                            (errors, (F.lit(False), F.lit(None).cast("string"), F.lit(None).cast("bigint")))):
            values = [c.alias(n) for c, n in zip(shown, ("readable", "name", "n_items"), strict=True)]
            found.append(part.select(F.lit(kind).alias("asset_type"), F.col("record_id").alias("asset_id"), *values))
    first, *others = found
    for part in others:
        first = first.unionByName(part)
    return first
