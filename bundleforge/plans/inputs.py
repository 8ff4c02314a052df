"""The tables of one export, read once and derived lazily.

``ExportInputs`` holds the input tables of a data folder and every derived
frame the export jobs share.  Each frame is built once per instance, so a
job that needs, say, the active entries in three places plans them once and
Spark reuses the exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundleforge.functions.paths import rewrite_path
from bundleforge.functions.text import basename, stem
from bundleforge.operators import (acls, artifacts, catalog, document_edits, documents, jobs, manifests, outcomes, pipelines,
                                   staging)
from bundleforge.schemas import DOCUMENT_KEY
from bundleforge.session import materialize, spread
from bundleforge.sources.rules import RuleSets, load_rules
from bundleforge.sources.tables import read_table


class ExportInputs:
    """Input tables under ``data_dir`` and the frames derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    @cached_property
    def rules(self) -> RuleSets:
        return load_rules(self.table("rewrite_rules"))

    # manifests
    @cached_property
    def manifest_nodes(self) -> DataFrame:
        return materialize(manifests.manifest_nodes(self.table("manifest_files")))

    @cached_property
    def entries(self) -> DataFrame:
        return materialize(manifests.ingest_manifests(self.table("manifest_files"), self.manifest_nodes))

    @cached_property
    def active(self) -> DataFrame:
        return manifests.select_active(self.entries)

    @cached_property
    def flags(self) -> DataFrame:
        return materialize(manifests.resolve_library_flag(self.entries, self.active))

    # definitions
    @cached_property
    def definitions(self) -> DataFrame:
        return staging.definitions(self.table("job_defs"), self.table("pipeline_defs"))

    @cached_property
    def attached(self) -> DataFrame:
        return materialize(staging.attach_definitions(self.active, self.definitions))

    @cached_property
    def exported(self) -> DataFrame:
        return staging.exported_assets(self.attached)

    @cached_property
    def exported_jobs(self) -> DataFrame:
        return self.exported.filter(F.col("asset_type") == "job")

    @cached_property
    def exported_pipes(self) -> DataFrame:
        return self.exported.filter(F.col("asset_type") == "pipeline")

    # job rows
    @cached_property
    def tasks(self) -> DataFrame:
        return jobs.flatten_tasks(self.table("job_defs"))

    @cached_property
    def task_libs(self) -> DataFrame:
        return jobs.task_libraries(self.table("job_defs"))

    @cached_property
    def environments(self) -> DataFrame:
        return jobs.flatten_environments(self.table("job_defs"))

    @cached_property
    def notebook_tasks(self) -> DataFrame:
        return jobs.distinct_notebook_tasks(self.tasks)

    # pipeline rows
    @cached_property
    def classified(self) -> DataFrame:
        return pipelines.classify_flows(self.table("pipeline_defs"))

    @cached_property
    def rooted_rows(self) -> DataFrame:
        return pipelines.flatten_rooted_flows(self.classified)

    @cached_property
    def legacy_rows(self) -> DataFrame:
        return pipelines.flatten_legacy_flows(self.classified)

    @cached_property
    def flow_deps(self) -> DataFrame:
        return pipelines.flow_dependencies(self.table("pipeline_defs"))

    @cached_property
    def objects(self) -> DataFrame:
        return self.table("workspace_objects")

    @cached_property
    def globs(self) -> DataFrame:
        return pipelines.expand_globs(self.legacy_rows, self.objects)

    @cached_property
    def roots(self) -> DataFrame:
        return pipelines.expand_roots(self.classified, self.objects, self.rules.path)

    # paths and plans
    @cached_property
    def referenced_paths(self) -> DataFrame:
        job_paths = jobs.referenced_paths(self.table("job_defs")).select("path")
        libs = self.table("pipeline_defs").select(F.explode("spec.libraries").alias("l"))
        pipe_paths = libs.select(F.explode(F.array("l.notebook.path", "l.file.path", "l.whl", "l.jar")).alias("path"))
        return job_paths.unionByName(pipe_paths.filter(F.col("path").isNotNull()))

    @cached_property
    def rewritten(self) -> DataFrame:
        return artifacts.rewrite_paths(self.referenced_paths, self.rules.path)

    @cached_property
    def code_rows(self) -> DataFrame:
        return artifacts.plan_code_artifacts(self.exported_jobs, self.table("job_defs"), self.rules.path)

    @cached_property
    def wheel_rows(self) -> DataFrame:
        return artifacts.plan_wheel_artifacts(self.exported_jobs, self.flags, self.table("job_defs"), self.rules.path)

    @cached_property
    def job_plan(self) -> DataFrame:
        return materialize(artifacts.job_artifact_plan(self.exported_jobs, self.flags, self.table("job_defs"),
                                                       self.rules.path))

    # Exported pipelines only: roots and globs are expanded for the pipelines
    # an export takes, not for every definition (the filter cannot pass the
    # expansion joins by itself).
    @cached_property
    def export_classified(self) -> DataFrame:
        ids = self.exported_pipes.select("workspace_id", F.col("asset_id").alias("pipeline_id"))
        return materialize(self.classified.join(ids, ["workspace_id", "pipeline_id"], "left_semi"))

    def _plan_flows(self, classified: DataFrame) -> DataFrame:
        rooted = pipelines.flatten_rooted_flows(classified)
        legacy = pipelines.flatten_legacy_flows(classified)
        roots = pipelines.expand_roots(classified, self.objects, self.rules.path)
        globs = pipelines.expand_globs(legacy, self.objects)
        deps = self.flow_deps.join(classified.filter(F.col("kind") == "legacy").select("pipeline_id"),
                                   "pipeline_id", "left_semi")
        return materialize(artifacts.plan_flow_artifacts(self.exported_pipes, self.flags, rooted, legacy, roots,
                                                         globs, deps, self.rules.path))

    @cached_property
    def flow_plan(self) -> DataFrame:
        return self._plan_flows(self.export_classified)

    @cached_property
    def legacy_flow_rows(self) -> DataFrame:
        """The plan rows of exported legacy pipelines, in the plan's columns.
        A legacy pipeline has no root, so its positions are the same as in
        the whole plan.  Where ``flow_plan`` is already there, the rows come from
        it; otherwise only legacy pipelines are planned."""
        legacy = self.export_classified.filter(F.col("kind") == "legacy")
        if "flow_plan" in self.__dict__:  # where cached properties keep their values
            rows = self.flow_plan.join(legacy.select("workspace_id", "pipeline_id"), ["workspace_id", "pipeline_id"], "left_semi")
        else:
            rows = self._plan_flows(legacy)
        return rows.select(
            "manifest_path", "workspace_id", F.lit("pipeline").alias("asset_type"),
            F.col("pipeline_id").alias("asset_id"), "ord", "category", "type", "path", "dest_path")

    @cached_property
    def plan(self) -> DataFrame:
        return materialize(artifacts.artifact_plan(self.job_plan, self.flow_plan))

    # staged files and documents
    @cached_property
    def staged(self) -> DataFrame:
        return self.table("staged_files")

    @cached_property
    def doc_nodes(self) -> DataFrame:
        return materialize(documents.document_nodes(self.staged))

    @cached_property
    def job_documents(self) -> DataFrame:
        """The one document per exported job that its export rewrites: the
        resource document, else the first fallback document by path."""
        docs = staging.discover_staged_files(self.exported_jobs, self.staged).filter(
            F.col("role").isin("document", "fallback_document"))
        pick = (docs.groupBy("manifest_path", "workspace_id", "asset_type", "asset_id")
                .agg(F.min(F.struct((F.col("role") != "document").alias("fb"), "path")).alias("d")))
        return materialize(pick.select("manifest_path", "workspace_id", "asset_type", "asset_id",
                                       F.col("d.path").alias("path")))

    @cached_property
    def flow_documents(self) -> DataFrame:
        """Every resource document (or fallback) of each exported pipeline."""
        docs = staging.discover_staged_files(self.exported_pipes, self.staged).filter(
            F.col("role").isin("document", "fallback_document"))
        return materialize(docs.select("manifest_path", "workspace_id", "asset_type", "asset_id", "path"))

    @cached_property
    def export_doc_nodes(self) -> DataFrame:
        """Nodes of the documents the exports edit.  Only these are parsed:
        the semi-join runs before the parser, which filters cannot pass."""
        keys = (self.job_documents.select(*DOCUMENT_KEY).unionByName(self.flow_documents.select(*DOCUMENT_KEY))
                .distinct())
        return materialize(documents.document_nodes(self.staged.join(keys, DOCUMENT_KEY, "left_semi")))

    @cached_property
    def expected_doc_nodes(self) -> DataFrame:
        """Nodes of each exported asset's expected resource document, whose
        parse error fails its export."""
        expected = self.exported.select("workspace_id", "asset_type", "asset_id",
                                        staging.expected_document().alias("path"))
        return documents.document_nodes(self.staged.join(expected, DOCUMENT_KEY, "left_semi"))

    @cached_property
    def permissions(self) -> DataFrame:
        return acls.normalize_acls(self.table("asset_acls"))

    @cached_property
    def mapping(self) -> DataFrame:
        return staging.map_notebooks(self.exported_jobs, self.notebook_tasks, self.staged, self.rules.path)

    @cached_property
    def path_map(self) -> DataFrame:
        return staging.build_path_map(self.mapping, self.code_rows, self.wheel_rows)

    @cached_property
    def missing_documents(self) -> DataFrame:
        return staging.verify_outputs(self.exported, self.staged)

    @cached_property
    def outcomes(self) -> DataFrame:
        return materialize(outcomes.export_outcomes(self.attached, self.exported, self.permissions, self.missing_documents,
                                                    self.expected_doc_nodes))

    @cached_property
    def catalog(self) -> DataFrame:
        return catalog.asset_catalog(self.table("job_defs"), self.table("pipeline_defs"))

    @cached_property
    def flow_path_map(self) -> DataFrame:
        """Per legacy pipeline: each '../src/' reference to the first successful
        transfer with the same stem (taking the reference's extension), plus
        every copied library's own path to its bundle path."""
        legacy = self.classified.filter(F.col("kind") == "legacy").select(
            "workspace_id", F.col("pipeline_id").alias("asset_id"))
        docs = self.flow_documents.join(legacy, ["workspace_id", "asset_id"], "left_semi")
        texts = self.staged.select(*DOCUMENT_KEY, "text").join(docs, DOCUMENT_KEY)
        found = F.filter("nodes", lambda n: (n["kind"] == "str") & n["value"].startswith("../src/")
                         & F.coalesce(F.get(n["keys"], F.size(n["keys"]) - 1) == "path", F.lit(False)))
        refs = (document_edits.read_nodes(spread(texts)).withColumn("ref", F.explode(F.transform(found, lambda n: n["value"])))
                .select("manifest_path", "workspace_id", "asset_id", "ref").distinct()
                .withColumn("stem", stem(F.col("ref"))))
        transfers = (outcomes.resolve_transfers(self.legacy_flow_rows, self.table("workspace_files"), self.entries)
                     .filter(F.col("success"))
                     .withColumn("bundle_path", rewrite_path(F.col("path"), self.rules.path)))
        by_stem = (transfers.withColumn("stem", stem(F.col("path")))
                   .groupBy("manifest_path", "workspace_id", "asset_id", "stem")
                   .agg(F.min(F.struct("ord", "bundle_path")).alias("first")))
        matched = refs.join(by_stem, ["manifest_path", "workspace_id", "asset_id", "stem"], "left")
        dest = F.concat(F.regexp_extract(F.col("first.bundle_path"), r"(?s)^(.*/)", 1), basename(F.col("ref")))
        ref_map = matched.select("manifest_path", "workspace_id", "asset_id", F.col("ref").alias("src"),
                                 F.when(F.col("first").isNotNull(), dest).alias("dest"),
                                 F.col("first").isNotNull().alias("matched"), F.col("first.ord").alias("ord"))
        libs = (transfers.filter(F.col("type").isin("whl", "jar"))
                .join(legacy, ["workspace_id", "asset_id"], "left_semi")
                .select("manifest_path", "workspace_id", "asset_id", F.col("path").alias("src"),
                        F.col("bundle_path").alias("dest"), F.lit(True).alias("matched"), "ord"))
        return materialize(ref_map.unionByName(libs).dropDuplicates(["manifest_path", "asset_id", "src"]))
