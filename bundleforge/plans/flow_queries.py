"""Jobs over pipeline definitions: kinds, library rows, globs and roots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bundleforge.operators import staging
from bundleforge.plans.inputs import ExportInputs


def classify_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each pipeline is rooted in a folder or lists its files."""
    return ExportInputs(spark, data_dir).classified.drop("spec")


FLOW_KINDS_SQL = """
WITH c AS (
  SELECT workspace_id, pipeline_id, spec.root_path AS spec_root,
    list_sort(list_filter(map_keys(spec.configuration),
                          lambda k: contains(lower(k), 'root') AND contains(lower(k), 'path')))[1] AS first_key,
    spec.configuration AS conf
  FROM pipeline_defs
), r AS (
  SELECT workspace_id, pipeline_id,
    CASE WHEN spec_root IS NOT NULL AND regexp_matches(spec_root, '\\S') THEN spec_root
         WHEN first_key IS NOT NULL THEN conf[first_key] END AS root_path
  FROM c
)
SELECT workspace_id, pipeline_id, root_path,
  CASE WHEN root_path IS NOT NULL AND regexp_matches(root_path, '\\S') THEN 'rooted' ELSE 'legacy' END AS kind
FROM r
"""


def flatten_rooted_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root row plus notebooks stored outside the root, per rooted pipeline."""
    return ExportInputs(spark, data_dir).rooted_rows


def flatten_legacy_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per library (and per listed glob) of each legacy pipeline."""
    return ExportInputs(spark, data_dir).legacy_rows


def flow_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wheel and jar environment dependencies of each pipeline."""
    return ExportInputs(spark, data_dir).flow_deps


FLOW_DEPENDENCIES_SQL = """
WITH d AS (
  SELECT workspace_id, pipeline_id,
    list_filter(spec.environment.dependencies, lambda x: ends_with(x, '.whl') OR ends_with(x, '.jar')) AS dependencies
  FROM pipeline_defs
)
SELECT workspace_id, pipeline_id, 'environment_dependencies' AS library_key, dependencies
FROM d WHERE coalesce(len(dependencies), 0) > 0
"""


def expand_globs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workspace files matched by each pipeline glob pattern."""
    return ExportInputs(spark, data_dir).globs


def expand_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files below each rooted pipeline's root folder, with destinations."""
    return ExportInputs(spark, data_dir).roots


def plan_flow_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files each exported pipeline copies, in order."""
    return ExportInputs(spark, data_dir).flow_plan.drop("workspace_id")


def find_notebook_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each staged pipeline source file, the first notebook naming it."""
    inputs = ExportInputs(spark, data_dir)
    return staging.find_notebook_origin(inputs.staged, inputs.table("pipeline_defs"))


NOTEBOOK_ORIGIN_SQL = """
WITH f AS (
  SELECT workspace_id, asset_id, path,
    regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\\.[^.]*$', '') AS stem
  FROM staged_files
  WHERE asset_type = 'pipeline' AND starts_with(path, 'src/') AND (ends_with(path, '.py') OR ends_with(path, '.sql'))
)
SELECT f.workspace_id, f.asset_id, f.path, f.stem,
  list_filter(p.spec.libraries, lambda e: e.notebook.path IS NOT NULL
              AND contains(regexp_extract(e.notebook.path, '([^/]*)$', 1), f.stem))[1].notebook.path AS origin
FROM f LEFT JOIN pipeline_defs p ON p.workspace_id = f.workspace_id AND p.pipeline_id = f.asset_id
"""
