"""Jobs over export manifests: entries, activity, flags, checks, summaries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundleforge.operators import catalog, document_edits, manifests
from bundleforge.plans.inputs import ExportInputs
from bundleforge.sources import writers


def ingest_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per job or pipeline entry of every parseable manifest."""
    return ExportInputs(spark, data_dir).entries


def write_manifest_entries(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Parse every manifest once and write the entry table and the
    quarantine of manifests that are not valid YAML, each as Parquet."""
    inputs = ExportInputs(spark, data_dir)
    nodes = inputs.manifest_nodes.persist()
    try:
        entries = manifests.ingest_manifests(inputs.table("manifest_files"), nodes)
        quarantine = manifests.manifest_quarantine(nodes)
        paths = {"entries": os.path.join(out_dir, "entries"), "quarantine": os.path.join(out_dir, "quarantine")}
        entries.write.mode("overwrite").parquet(paths["entries"])
        quarantine.write.mode("overwrite").parquet(paths["quarantine"])
        return paths
    finally:
        nodes.unpersist()


def quarantine_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifests that are not valid YAML, with the parser's message; their
    entries are not exported, so a team fixes these first."""
    return manifests.manifest_quarantine(ExportInputs(spark, data_dir).manifest_nodes)


def select_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries marked active, with status Existing or New."""
    return ExportInputs(spark, data_dir).active


def resolve_library_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active entry, whether its libraries are exported."""
    return ExportInputs(spark, data_dir).flags.drop("workspace_id")


def validate_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every structural violation of every entry, and unparseable manifests."""
    return manifests.validate_manifests(ExportInputs(spark, data_dir).manifest_nodes)


def manifest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest and asset type: entry counts and warnings."""
    return manifests.manifest_summary(ExportInputs(spark, data_dir).manifest_nodes)


def manifest_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets listed more than once in one manifest list."""
    return manifests.manifest_conflicts(ExportInputs(spark, data_dir).entries)


def replace_manifest_section(spark: SparkSession, data_dir: str, manifest_path: str | None = None,
                             asset_type: str = "job", term: str = "load") -> DataFrame:
    """New entry list of one manifest section: the assets of that type in the
    manifest's workspace whose name contains ``term``.  Without a manifest
    path, the first manifest by path is used."""
    inputs = ExportInputs(spark, data_dir)
    manifest_path = manifest_path or _first_manifest(inputs)
    names = catalog.asset_names(inputs.table("job_defs"), inputs.table("pipeline_defs"))
    return manifests.replace_section_entries(inputs.table("manifest_files"), names, manifest_path, asset_type, term)


# The default selection: jobs of the first manifest's workspace whose name
# contains 'load', ordered by id text.
REPLACE_SECTION_SQL = """
WITH m AS (SELECT manifest_path, workspace_id FROM manifest_files ORDER BY manifest_path LIMIT 1),
c AS (
  SELECT m.manifest_path, CAST(j.job_id AS VARCHAR) AS asset_id, j.settings.name AS name
  FROM job_defs j JOIN m ON j.workspace_id = m.workspace_id
  WHERE contains(lower(j.settings.name), 'load')
)
SELECT manifest_path, 'job' AS asset_type, CAST(row_number() OVER (ORDER BY asset_id) - 1 AS INTEGER) AS entry_pos,
       asset_id, name, true AS is_existing, true AS is_active, false AS export_libraries
FROM c
"""


def _first_manifest(inputs: ExportInputs) -> str:
    return inputs.table("manifest_files").agg(F.min("manifest_path")).first()[0]


def write_replaced_manifest(spark: SparkSession, data_dir: str, out_dir: str, manifest_path: str | None = None,
                            asset_type: str = "job", term: str = "load") -> DataFrame:
    """Write the manifest with one section replaced as YAML to
    ``out_dir``/<manifest folder>/config.yml; other sections are unchanged.
    Returns one row with the file's ``rel_path`` and ``write_error``, null if it was written."""
    inputs = ExportInputs(spark, data_dir)
    manifest_path = manifest_path or _first_manifest(inputs)
    entries = replace_manifest_section(spark, data_dir, manifest_path, asset_type, term)
    nodes = inputs.manifest_nodes.filter(F.col("manifest_path") == manifest_path)
    edited = manifests.replace_section_nodes(nodes, entries, asset_type)
    key = ["workspace_id", "manifest_path"]
    docs = edited.groupBy(*key).agg(F.collect_list(F.struct("pos", "keys", "kind", "value", F.lit("str").alias("key_kind"))).alias("nodes"))
    texts = document_edits.write_text(docs.withColumn("asset_type", F.lit("manifest")))
    rel = F.concat(F.regexp_replace("manifest_path", r"[^\p{L}\p{N}]+", "_"), F.lit("/config.yml"))
    written = writers.write_contents(texts.select(*key, rel.alias("rel_path"), F.col("text").cast("binary").alias("content")), out_dir)
    # A manifest that does not parse cannot keep its other sections: it is
    # reported as a failed write, never rewritten from the entries alone.
    failed = manifests.manifest_quarantine(nodes).select(
        *key, F.lit(None).cast("string").alias("rel_path"), F.concat(F.lit("manifest is not valid YAML: "), F.col("error")).alias("write_error"))
    return written.unionByName(failed)
