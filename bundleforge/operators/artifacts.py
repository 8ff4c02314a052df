"""Artifact plans: which files each exported asset needs and where they land.

Job plans are built inside each job row (the positions come from the
definition's own arrays), so they need no shuffle.  Pipeline plans combine
library rows with glob and root expansions and number rows with the
range-partitioned ``ordinal``, which stays balanced for huge pipelines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleforge.functions.paths import destination, rewrite_path, suffix_type
from bundleforge.operators.jobs import code_plan, task_type, wheel_plan
from bundleforge.operators.ordering import ordinal
from bundleforge.sources.rules import Rule

CODE_TYPES = {"spark_python_task": "py", "sql_task": "sql"}


def rewrite_paths(paths: DataFrame, path_rules: tuple[Rule, ...]) -> DataFrame:
    """Distinct paths with their bundle-relative form."""
    return (paths.select("path").distinct()
            .select("path", rewrite_path(F.col("path"), path_rules).alias("bundle_path")))


def derive_destinations(rewritten: DataFrame) -> DataFrame:
    """Destination folder and file of each rewritten path, or an escape flag."""
    d = destination(F.col("bundle_path"))
    return rewritten.select("path", "bundle_path", d["dest_dir"].alias("dest_dir"),
                            d["dest_path"].alias("dest_path"), d["escapes"].alias("escapes"))


def _with_destination(df: DataFrame, path_rules: tuple[Rule, ...]) -> DataFrame:
    bundle = rewrite_path(F.col("path"), path_rules)
    d = destination(bundle)
    return df.withColumn("bundle_path", bundle).withColumn("dest_dir", d["dest_dir"]) \
        .withColumn("dest_path", d["dest_path"])


def _job_rows(exported_jobs: DataFrame, job_defs: DataFrame) -> DataFrame:
    defs = job_defs.select("workspace_id", F.col("job_id").cast("string").alias("asset_id"), "settings")
    return exported_jobs.select("manifest_path", "workspace_id", "asset_id").join(defs, ["workspace_id", "asset_id"])


def plan_code_artifacts(exported_jobs: DataFrame, job_defs: DataFrame, path_rules: tuple[Rule, ...]) -> DataFrame:
    """A py artifact per Python-file task and a sql artifact per SQL-file
    task with a non-blank path, in task order."""
    rows = _job_rows(exported_jobs, job_defs).select(
        "manifest_path", "workspace_id", "asset_id", F.posexplode("settings.tasks").alias("task_pos", "t"))
    tt = task_type(F.col("t"))
    path = F.when(tt == "spark_python_task", F.col("t.spark_python_task.python_file")) \
        .when(tt == "sql_task", F.col("t.sql_task.file.path"))
    typ = F.when(tt == "spark_python_task", "py").when(tt == "sql_task", "sql")
    planned = (rows.select("manifest_path", "workspace_id", "asset_id", F.col("task_pos").cast("int"),
                           F.col("t.task_key").alias("task_key"), tt.alias("category"), typ.alias("type"),
                           path.alias("path"))
               .filter(F.col("path").isNotNull() & F.col("path").rlike(r"\S")))
    return _with_destination(planned, path_rules)


def plan_wheel_artifacts(exported_jobs: DataFrame, flags: DataFrame, job_defs: DataFrame,
                         path_rules: tuple[Rule, ...]) -> DataFrame:
    """Wheel rows of jobs whose library flag is on, numbered by ``seq``."""
    on = (flags.filter(F.col("asset_type") == "job").filter("export_libraries")
          .select("manifest_path", "asset_id").distinct())
    jobs = exported_jobs.join(on, ["manifest_path", "asset_id"], "left_semi")
    rows = _job_rows(jobs, job_defs).select("manifest_path", "workspace_id", "asset_id",
                                            F.posexplode(wheel_plan(F.col("settings"))).alias("seq", "r"))
    planned = rows.select("manifest_path", "workspace_id", "asset_id", F.col("seq").cast("int"), "r.task_key",
                          "r.category", F.lit("whl").alias("type"), "r.path")
    return _with_destination(planned, path_rules)


def job_artifact_plan(exported_jobs: DataFrame, flags: DataFrame, job_defs: DataFrame,
                      path_rules: tuple[Rule, ...]) -> DataFrame:
    """Per job: code rows (py, then sql), then wheel rows when the library
    flag is on, numbered by ``ord``."""
    on = (flags.filter(F.col("asset_type") == "job")
          .groupBy("manifest_path", "asset_id").agg(F.max(F.col("export_libraries").cast("int")).alias("_on")))
    jobs = exported_jobs.join(on, ["manifest_path", "asset_id"], "left")
    defs = job_defs.select("workspace_id", F.col("job_id").cast("string").alias("asset_id"), "settings")
    rows = jobs.select("manifest_path", "workspace_id", "asset_id", "_on").join(defs, ["workspace_id", "asset_id"])
    code = code_plan(F.col("settings"))
    py = F.filter(code, lambda r: r["category"] == "spark_python_task")
    sql = F.filter(code, lambda r: r["category"] == "sql_task")
    wheels = F.when(F.col("_on") == 1, wheel_plan(F.col("settings"))).otherwise(F.array().cast(
        "array<struct<task_key:string,category:string,path:string>>"))
    exploded = rows.select("manifest_path", "workspace_id", "asset_id",
                           F.posexplode(F.concat(py, sql, wheels)).alias("ord", "r"))
    planned = exploded.select(
        "manifest_path", "workspace_id", F.lit("job").alias("asset_type"), "asset_id", F.col("ord").cast("int"),
        "r.task_key", "r.category",
        F.when(F.col("r.category") == "spark_python_task", "py").when(F.col("r.category") == "sql_task", "sql")
        .otherwise("whl").alias("type"), "r.path")
    return _with_destination(planned, path_rules)


def plan_flow_artifacts(exported_pipes: DataFrame, flags: DataFrame, rooted_rows: DataFrame,
                        legacy_rows: DataFrame, roots: DataFrame, globs: DataFrame, deps: DataFrame,
                        path_rules: tuple[Rule, ...]) -> DataFrame:
    """Files each exported pipeline copies, in order: root files, then
    libraries in list order (glob matches by path), then environment
    dependencies (``deps``: those of legacy pipelines).  Wheels, jars, file libraries and dependencies only when
    the library flag is on; '.py' and '.sql' file libraries never."""
    on = (flags.filter(F.col("asset_type") == "pipeline")
          .groupBy("manifest_path", F.col("asset_id").alias("pipeline_id"))
          .agg(F.max(F.col("export_libraries").cast("int")).alias("_on")))
    pipes = (exported_pipes.select("manifest_path", "workspace_id", F.col("asset_id").alias("pipeline_id"))
             .join(on, ["manifest_path", "pipeline_id"], "left")
             .withColumn("flag", F.coalesce(F.col("_on") == 1, F.lit(False))).drop("_on"))
    empty = F.lit("")

    def rows(df, branch, lib_pos, sub_i, sub_s, category, path, dest=None):
        """Plan rows with their sort key (branch, library, index, text)."""
        dest = dest if dest is not None else F.lit(None).cast("string")
        return df.select("pipeline_id", F.lit(branch).alias("_b"), lib_pos.cast("int").alias("_l"),
                         sub_i.cast("int").alias("_i"), sub_s.alias("_s"), F.lit(category).alias("category"),
                         path.alias("path"), dest.alias("_dest"), F.lit(False).alias("_needs_flag"))

    root_files = rows(roots.filter(F.col("path").isNotNull()), 0, F.lit(0), F.lit(0), F.col("path"),
                      "root_file", F.col("path"), F.col("dest_path"))
    externals = rows(rooted_rows.filter(F.col("library_type") == "notebook"), 1, F.col("lib_pos"), F.lit(0), empty,
                     "notebook", F.col("path"))
    t = F.col("library_type")
    p = F.col("path")
    # Notebooks always; file (not .py or .sql), jar and whl libraries only
    # with the flag.  One projection of the library rows covers all four.
    category = (F.when(t == "notebook", "notebook")
                .when((t == "file") & ~(p.endswith(".py") | p.endswith(".sql")), "file_library")
                .when(t == "jar", "jar_library").when(t == "whl", "whl_library"))
    listed = legacy_rows.withColumn("_category", category).filter(F.col("_category").isNotNull())
    libraries = (listed.select("pipeline_id", F.lit(1).alias("_b"), F.col("lib_pos").cast("int").alias("_l"),
                               F.lit(0).alias("_i"), empty.alias("_s"), F.col("_category").alias("category"),
                               p.alias("path"), F.lit(None).cast("string").alias("_dest"),
                               (F.col("_category") != "notebook").alias("_needs_flag")))
    glob_rows = (globs.join(legacy_rows.select("pipeline_id", "library_key", "lib_pos"),
                            ["pipeline_id", "library_key"]))
    code_suffix = p.endswith(".py") | p.endswith(".sql") | p.endswith(".ipynb")
    lib_suffix = p.endswith(".whl") | p.endswith(".jar")
    globbed = rows(glob_rows.filter(code_suffix | lib_suffix), 1, F.col("lib_pos"), F.lit(0), p, "glob", p) \
        .withColumn("_needs_flag", ~code_suffix)
    dep_rows = deps.select("pipeline_id", F.posexplode("dependencies").alias("dep_pos", "path"))
    env = rows(dep_rows, 2, F.lit(0), F.col("dep_pos"), empty, "environment_library", p) \
        .withColumn("_needs_flag", F.lit(True))
    parts = root_files.unionByName(externals).unionByName(libraries).unionByName(globbed).unionByName(env)
    joined = (pipes.join(parts, "pipeline_id")
              .filter(~F.coalesce(F.col("_needs_flag"), F.lit(False)) | F.col("flag")))
    numbered = ordinal(joined, ["manifest_path", "pipeline_id"], ["_b", "_l", "_i", "_s"], "ord")
    dest = F.coalesce(F.col("_dest"), destination(rewrite_path(F.col("path"), path_rules))["dest_path"])
    return numbered.select("manifest_path", "workspace_id", "pipeline_id", "ord", "category",
                           suffix_type(F.col("path"), "plan").alias("type"), "path", dest.alias("dest_path"))


def artifact_plan(job_plan: DataFrame, flow_plan: DataFrame, types: list[str] | None = None) -> DataFrame:
    """All planned artifacts, jobs and pipelines, with a flag for rows whose
    destination another row of the workspace fills from a different path.
    ``types`` keeps only the listed types; empty or None keeps all."""
    jobs = job_plan.select("manifest_path", "workspace_id", "asset_type", "asset_id", "ord", "category", "type",
                           "path", "dest_path")
    pipes = flow_plan.select("manifest_path", "workspace_id", F.lit("pipeline").alias("asset_type"),
                             F.col("pipeline_id").alias("asset_id"), "ord", "category", "type", "path", "dest_path")
    plan = jobs.unionByName(pipes)
    shared = (plan.filter(F.col("dest_path").isNotNull())
              .groupBy("workspace_id", "dest_path")
              .agg((F.min("path") != F.max("path")).alias("clash")))
    out = (plan.join(shared, ["workspace_id", "dest_path"], "left")
           .withColumn("clash", F.coalesce(F.col("clash"), F.lit(False))))
    if types:
        out = out.filter(F.col("type").isin(*types))
    return out.select("manifest_path", "workspace_id", "asset_type", "asset_id", "ord", "category", "type", "path",
                      "dest_path", "clash")


def classify_artifacts(paths: DataFrame) -> DataFrame:
    """Type of each distinct path under the four classification modes."""
    p = F.col("path")
    return paths.select("path").distinct().select(
        "path", suffix_type(p, "suffix").alias("suffix_mode"), suffix_type(p, "source").alias("source_mode"),
        suffix_type(p, "glob").alias("glob_mode"), suffix_type(p, "resolve").alias("resolve_mode"))


def count_by_type(exported: DataFrame, tasks: DataFrame, environments: DataFrame, rooted_rows: DataFrame,
                  legacy_rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Per exported asset: tasks (or pipeline library rows) by type and
    planned artifacts by type, counts above zero."""
    job_tasks = tasks.select("workspace_id", F.lit("job").alias("asset_type"), "asset_id",
                             F.col("task_type").alias("type"))
    env_tasks = (environments.select("workspace_id", "asset_id", "env_pos").distinct()
                 .select("workspace_id", F.lit("job").alias("asset_type"), "asset_id",
                         F.lit("job_environment").alias("type")))
    pipe_rows = rooted_rows.select("workspace_id", "pipeline_id", "library_type").unionByName(
        legacy_rows.select("workspace_id", "pipeline_id", "library_type"))
    pipe_tasks = pipe_rows.select("workspace_id", F.lit("pipeline").alias("asset_type"),
                                  F.col("pipeline_id").alias("asset_id"), F.col("library_type").alias("type"))
    task_counts = (job_tasks.unionByName(env_tasks).unionByName(pipe_tasks)
                   .groupBy("workspace_id", "asset_type", "asset_id", "type").agg(F.count("*").alias("n")))
    per_entry = (exported.select("manifest_path", "workspace_id", "asset_type", "asset_id")
                 .join(task_counts, ["workspace_id", "asset_type", "asset_id"])
                 .select("manifest_path", "asset_type", "asset_id", F.lit("task").alias("measure"), "type", "n"))
    artifacts = (plan.groupBy("manifest_path", "asset_type", "asset_id", "type").agg(F.count("*").alias("n"))
                 .select("manifest_path", "asset_type", "asset_id", F.lit("artifact").alias("measure"), "type", "n"))
    return per_entry.unionByName(artifacts).withColumn("n", F.col("n").cast("bigint"))
