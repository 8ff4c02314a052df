"""Export jobs: definitions, staged files, plans, path maps, documents,
transfers, outcomes and bindings, up to the end-to-end job and pipeline
exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundleforge.operators import artifacts, catalog, document_edits, documents, outcomes, staging
from bundleforge.plans.inputs import ExportInputs
from bundleforge.schemas import DOCUMENT_KEY
from bundleforge.session import materialize, spread
from bundleforge.sources import writers


def attach_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Definition lookup of every active entry, with the reason it fails."""
    return ExportInputs(spark, data_dir).attached.select(
        "manifest_path", "asset_type", "entry_pos", "asset_id", "found", "reason", "name")


def discover_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource document and source files staged for each exported asset."""
    inputs = ExportInputs(spark, data_dir)
    return staging.discover_staged_files(inputs.exported, inputs.staged).drop("workspace_id")


def verify_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported assets whose resource document was not staged."""
    return ExportInputs(spark, data_dir).missing_documents.drop("workspace_id")


def map_notebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notebook tasks matched to staged sources, with old and new paths."""
    return ExportInputs(spark, data_dir).mapping.select(
        "manifest_path", "asset_id", "task_key", "notebook_path", "src", "dest", "ambiguous")


def build_path_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exported job's old-to-new path map."""
    return ExportInputs(spark, data_dir).path_map.drop("workspace_id")


def validate_path_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path-map entries with a missing or blank side."""
    return staging.validate_path_map(ExportInputs(spark, data_dir).path_map)


def plan_code_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Python and SQL file artifacts of every exported job."""
    return ExportInputs(spark, data_dir).code_rows.select(
        "manifest_path", "asset_id", "task_pos", "task_key", "category", "type", "path", "bundle_path",
        "dest_dir", "dest_path")


def plan_wheel_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wheel artifacts of exported jobs whose library flag is on."""
    return ExportInputs(spark, data_dir).wheel_rows.select(
        "manifest_path", "asset_id", "seq", "task_key", "category", "type", "path", "bundle_path", "dest_dir",
        "dest_path")


def artifact_plan(spark: SparkSession, data_dir: str, types: list[str] | None = None) -> DataFrame:
    """The whole artifact plan of jobs and pipelines, with clash flags."""
    inputs = ExportInputs(spark, data_dir)
    return artifacts.artifact_plan(inputs.job_plan, inputs.flow_plan, types).drop("workspace_id")


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks and planned artifacts of each exported asset, by type."""
    inputs = ExportInputs(spark, data_dir)
    return artifacts.count_by_type(inputs.exported, inputs.tasks, inputs.environments, inputs.rooted_rows,
                                   inputs.legacy_rows, inputs.plan)


def export_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success, or the failing stage and message, of every active entry."""
    return ExportInputs(spark, data_dir).outcomes.select(
        "manifest_path", "asset_type", "entry_pos", "asset_id", "success", "failed_stage", "error_message")


def write_outcomes(spark: SparkSession, data_dir: str, out_dir: str, run_id: str) -> DataFrame:
    """Write one run's outcomes under ``run_id=<id>`` (replacing that run)
    and return the totals of succeeded and failed entries per asset type."""
    inputs = ExportInputs(spark, data_dir)
    res = inputs.outcomes.withColumn("run_id", F.lit(run_id))
    (res.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id")
     .parquet(out_dir))
    written = spark.read.parquet(out_dir).filter(F.col("run_id") == run_id)
    return outcomes.outcome_totals(written)


def binding_rows(inputs: ExportInputs) -> DataFrame:
    return outcomes.bindings(inputs.outcomes, inputs.exported)


def write_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource-key to id bindings of the successful exports."""
    return binding_rows(ExportInputs(spark, data_dir)).select("manifest_path", "asset_type", "job_key", "job_id")


def write_bindings_files(spark: SparkSession, data_dir: str, out_dir: str, run_id: str) -> str:
    """Write the bindings as CSV (header job_key,job_id) per workspace and run."""
    return writers.write_bindings_csv(binding_rows(ExportInputs(spark, data_dir)), out_dir, run_id)


def _unresolved(inputs: ExportInputs) -> DataFrame:
    refs = catalog.asset_references(inputs.table("job_defs"), inputs.classified)
    return catalog.unresolved_references(refs, inputs.objects)


def workspace_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workspace and asset type, how ready the export is."""
    inputs = ExportInputs(spark, data_dir)
    return outcomes.workspace_readiness(inputs.active, inputs.attached, inputs.missing_documents,
                                        _unresolved(inputs), inputs.outcomes)


def _transfers(inputs: ExportInputs) -> DataFrame:
    return outcomes.resolve_transfers(inputs.plan, inputs.table("workspace_files"), inputs.entries)


def transfer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset: transfers in total, succeeded, failed, by type, rate."""
    return outcomes.transfer_summary(_transfers(ExportInputs(spark, data_dir)))


def first_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five failed transfers of each pipeline, all of each job."""
    return outcomes.first_failures(_transfers(ExportInputs(spark, data_dir)))


def remap_job_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path slots of each exported job's document with their remapped value."""
    inputs = ExportInputs(spark, data_dir)
    slots = documents.job_path_slots(inputs.export_doc_nodes).join(inputs.job_documents, DOCUMENT_KEY)
    out = documents.remap_values(slots, inputs.path_map, ["manifest_path", "workspace_id", "asset_id"])
    return out.select("manifest_path", "asset_id", "pos", "value", "new_value")


def match_flow_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy pipelines' '../src/' references and copied libraries mapped to
    their bundle paths; unmatched references have no destination."""
    return ExportInputs(spark, data_dir).flow_path_map.select(
        "manifest_path", F.col("asset_id").alias("pipeline_id"), "src", "dest", "matched")


def remap_flow_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """String values of each exported pipeline's document that equal a
    source of its path map, with the destination that replaces them."""
    inputs = ExportInputs(spark, data_dir)
    strs = (documents.parsed(inputs.export_doc_nodes).filter(F.col("kind") == "str")
            .join(inputs.flow_documents, DOCUMENT_KEY))
    pm = inputs.flow_path_map.filter(F.col("dest").isNotNull())
    out = documents.remap_values(strs, pm, ["manifest_path", "workspace_id", "asset_id"])
    return (out.filter(F.col("new_value") != F.col("value"))
            .select("manifest_path", "asset_id", "path", "pos", "value", "new_value"))


def succeeding(inputs: ExportInputs, docs: DataFrame) -> DataFrame:
    """Documents of entries whose export succeeds.  The others would be
    deployed with what could be read of them, such as an empty access list."""
    good = inputs.outcomes.filter("success").select("manifest_path", "asset_type", "asset_id")
    return docs.join(good, ["manifest_path", "asset_type", "asset_id"], "left_semi")


def edited_documents(inputs: ExportInputs, asset_type: str) -> DataFrame:
    """The document of every job or pipeline whose export succeeds, per manifest:
    ``manifest_path``, the document's key, its ``original`` nodes and, after all edits, its ``nodes``.

    What an edit needs to know of the asset joins the document's row, before it is read."""
    job = asset_type == "job"
    exported = inputs.job_documents if job else inputs.flow_documents
    docs = succeeding(inputs, exported).select("manifest_path", *DOCUMENT_KEY)
    asset = ["workspace_id", "asset_type", "asset_id"]
    permissions = (inputs.permissions.filter(F.col("error").isNull()).groupBy(*asset)
                   .agg(F.array_sort(F.collect_list(F.struct("acl_pos", "principal_type", "principal", "level"))).alias("permissions")))
    paths = (inputs.path_map if job else inputs.flow_path_map).filter(F.col("src").isNotNull() & F.col("dest").isNotNull())
    paths = paths.groupBy("manifest_path", "workspace_id", "asset_id").agg(
        F.map_from_entries(F.collect_list(F.struct("src", "dest"))).alias("path_map"))
    context = (docs.join(permissions, asset, "left").join(paths, ["manifest_path", "workspace_id", "asset_id"], "left")
               .withColumn("permissions", F.coalesce("permissions", F.array().cast(permissions.schema["permissions"].dataType))))
    texts = inputs.staged.select(*DOCUMENT_KEY, "text").join(context, DOCUMENT_KEY)
    read = document_edits.read_nodes(spread(texts, exported.count())).filter(F.col("nodes").isNotNull()).withColumn("original", F.col("nodes"))
    edited = (document_edits.edit_jobs(read, inputs.rules.value, inputs.rules.conf) if job
              else document_edits.edit_flows(read, inputs.rules.value))
    return edited.select("manifest_path", *DOCUMENT_KEY, "original", "nodes")


def exported_documents(inputs: ExportInputs, asset_type: str) -> DataFrame:
    """The rewritten YAML ``text`` of every job or pipeline document whose export succeeds, per manifest."""
    return document_edits.write_text(edited_documents(inputs, asset_type).drop("original"))


def render_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged YAML document read as nodes and written back, in the style of its asset type."""
    texts = ExportInputs(spark, data_dir).staged.filter(F.col("path").endswith(".yml"))
    return document_edits.write_text(document_edits.read_nodes(spread(texts.select(*DOCUMENT_KEY, "text"), texts.count())))


def document_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged documents of exported assets that can't be read as YAML, with
    the parser's message and the stage their entry fails at.  The documents
    are written with their unchanged text beside the other shared tables."""
    inputs = ExportInputs(spark, data_dir)
    files = staging.discover_staged_files(inputs.exported, inputs.staged).filter(
        F.col("role").isin("document", "fallback_document")).distinct()
    texts = inputs.staged.join(files, DOCUMENT_KEY, "left_semi").dropDuplicates(DOCUMENT_KEY)
    errors = documents.document_nodes(texts).filter(F.col("kind") == "error").select(
        *DOCUMENT_KEY, F.when(F.trim("value") == "", "unreadable").otherwise(F.col("value")).alias("message"))
    stages = (inputs.outcomes.groupBy("manifest_path", "asset_type", "asset_id")
              .agg(F.min("failed_stage").alias("failed_stage")))
    quarantined = materialize(errors.join(texts.select(*DOCUMENT_KEY, "text"), DOCUMENT_KEY).join(files, DOCUMENT_KEY)
                              .join(stages, ["manifest_path", "asset_type", "asset_id"], "left"))
    return quarantined.select("manifest_path", "asset_type", "asset_id", "path", "role",
                              F.when(F.col("role") == "document", "parse").alias("blocked_stage"), "failed_stage",
                              F.coalesce("message", F.lit("unreadable")).alias("message"))
