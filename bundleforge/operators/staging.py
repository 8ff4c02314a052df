"""Definitions, staged files, notebook matching and path maps.

The bundle generator stages, per exported asset, a resource document under
``resources/`` and source files under ``src/``.  These operators look up
each manifest entry's definition, find its staged files, match notebooks to
them and build the old-to-new path map used to rewrite documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleforge.functions.paths import rewrite_path
from bundleforge.functions.text import basename, has_text, resource_key, stem
from bundleforge.operators.jobs import has_task_rows
from bundleforge.sources.rules import Rule

ASSET = ["workspace_id", "asset_type", "asset_id"]


def definitions(job_defs: DataFrame, pipeline_defs: DataFrame) -> DataFrame:
    """Every definition with its name and whether it yields task rows."""
    jobs = job_defs.select("workspace_id", F.lit("job").alias("asset_type"),
                           F.col("job_id").cast("string").alias("asset_id"),
                           F.col("settings.name").alias("def_name"),
                           F.coalesce(has_task_rows(F.col("settings")), F.lit(False)).alias("has_rows"))
    pipes = pipeline_defs.select("workspace_id", F.lit("pipeline").alias("asset_type"),
                                 F.col("pipeline_id").alias("asset_id"), F.col("name").alias("def_name"),
                                 F.lit(True).alias("has_rows"))
    return jobs.unionByName(pipes)


def attach_definitions(active: DataFrame, defs: DataFrame) -> DataFrame:
    """Per active entry: found, the reason it cannot be exported, and the
    name (the definition's once found)."""
    joined = active.join(defs, ASSET, "left")
    known = F.col("has_rows").isNotNull()
    found = known & F.col("has_rows")
    return joined.select(
        "manifest_path", "workspace_id", "asset_type", "entry_pos", "asset_id", "status",
        found.alias("found"),
        F.when(found, F.lit(None).cast("string")).when(known, "no_tasks").otherwise("unknown_id").alias("reason"),
        F.when(found, F.col("def_name")).otherwise(F.col("name")).alias("name"))


def exported_assets(attached: DataFrame) -> DataFrame:
    """Distinct (manifest, asset) pairs that are active and found, with the
    bundle resource key of the definition's name."""
    return (attached.filter("found")
            .select("manifest_path", *ASSET, "name").dropDuplicates(["manifest_path", *ASSET])
            .withColumn("resource_key", resource_key(F.col("name"))))


def expected_document(key_col="resource_key", type_col="asset_type"):
    return F.concat(F.lit("resources/"), F.col(key_col), F.lit("."), F.col(type_col), F.lit(".yml"))


def discover_staged_files(exported: DataFrame, staged: DataFrame) -> DataFrame:
    """Per exported asset, within its own staged files: the resource
    document, or failing that every 'resources/*.<type>.yml', plus every
    source file under 'src/'."""
    files = staged.select(*ASSET, "path")
    rows = exported.join(files, ASSET)
    exact = F.col("path") == expected_document()
    exact_hits = rows.filter(exact).select("manifest_path", *ASSET).distinct().withColumn("_has_exact", F.lit(True))
    rows = rows.join(exact_hits, ["manifest_path", *ASSET], "left")
    p = F.col("path")
    candidate = (p.startswith("resources/") & p.endswith(F.concat(F.lit("."), F.col("asset_type"), F.lit(".yml")))
                 & (F.length(p) >= F.length(F.concat(F.lit("resources/."), F.col("asset_type"), F.lit(".yml")))))
    source = p.startswith("src/") & (p.endswith(".py") | p.endswith(".sql") | p.endswith(".ipynb"))
    role = (F.when(exact, "document")
            .when(candidate & F.col("_has_exact").isNull(), "fallback_document")
            .when(source, "source"))
    return (rows.withColumn("role", role).filter(F.col("role").isNotNull())
            .select("manifest_path", "workspace_id", "asset_type", "asset_id", "path", "role"))


def verify_outputs(exported: DataFrame, staged: DataFrame) -> DataFrame:
    """Exported assets whose expected resource document was not staged."""
    expected = exported.withColumn("path", expected_document())
    present = staged.select(*ASSET, "path")
    return (expected.join(present, [*ASSET, "path"], "left_anti")
            .select("manifest_path", "workspace_id", "asset_type", "asset_id", F.col("path").alias("expected")))


def map_notebooks(exported_jobs: DataFrame, notebook_tasks: DataFrame, staged: DataFrame,
                  path_rules: tuple[Rule, ...]) -> DataFrame:
    """Notebook tasks matched by stem to the job's staged source files.
    Several matches take the greatest path and are flagged ambiguous."""
    tasks = (exported_jobs.select("manifest_path", "workspace_id", "asset_id")
             .join(notebook_tasks, ["workspace_id", "asset_id"])
             .groupBy("manifest_path", "workspace_id", "asset_id", "task_key", "notebook_path")
             .agg(F.min("first_pos").alias("first_pos"))
             .withColumn("stem", stem(F.col("notebook_path"))))
    files = (staged.filter((F.col("asset_type") == "job") & F.col("path").startswith("src/")
                           & ~F.col("path").endswith(".yml"))
             .select("workspace_id", "asset_id", "path", basename(F.col("path")).alias("staged_name"))
             .withColumn("stem", F.regexp_replace(F.col("staged_name"), r"(?s)\.[^.]*$", "")))
    matched = (tasks.join(files, ["workspace_id", "asset_id", "stem"])
               .groupBy("manifest_path", "workspace_id", "asset_id", "task_key", "notebook_path", "first_pos")
               .agg(F.max(F.struct("path", "staged_name")).alias("m"), F.count("*").alias("_n")))
    bundle = rewrite_path(F.col("notebook_path"), path_rules)
    name = F.col("m.staged_name")
    prefix = F.regexp_extract(bundle, r"(?s)^(.*/)", 1)
    dest = F.when(basename(F.col("notebook_path")).contains("."), bundle).otherwise(F.concat(prefix, name))
    return matched.select("manifest_path", "workspace_id", "asset_id", "task_key", "notebook_path", "first_pos",
                          F.col("m.path").alias("staged_path"), F.concat(F.lit("../src/"), name).alias("src"),
                          dest.alias("dest"), (F.col("_n") > 1).alias("ambiguous"))


def build_path_map(mapping: DataFrame, code_rows: DataFrame, wheel_rows: DataFrame) -> DataFrame:
    """Per job and source path, the destination of its last pair: notebook
    pairs in task order, then code artifacts, then wheel artifacts."""
    keys = ["manifest_path", "workspace_id", "asset_id"]
    pairs = (mapping.select(*keys, "src", "dest", F.lit(0).alias("_b"), F.col("first_pos").alias("_p"))
             .unionByName(code_rows.select(*keys, F.col("path").alias("src"), F.col("bundle_path").alias("dest"),
                                           F.lit(1).alias("_b"), F.col("task_pos").alias("_p")))
             .unionByName(wheel_rows.select(*keys, F.col("path").alias("src"), F.col("bundle_path").alias("dest"),
                                            F.lit(2).alias("_b"), F.col("seq").alias("_p"))))
    return (pairs.groupBy(*keys, "src").agg(F.max(F.struct("_b", "_p", "dest")).alias("_w"))
            .select(*keys, "src", F.col("_w.dest").alias("dest")))


def validate_path_map(path_map: DataFrame) -> DataFrame:
    """Entries with a NULL side, else with a blank side."""
    src, dest = F.col("src"), F.col("dest")
    problem = (F.when(src.isNull() | dest.isNull(), "null")
               .when(~has_text(src) | ~has_text(dest), "blank"))
    return (path_map.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("manifest_path", "asset_id", "src", "dest", "problem"))


def find_notebook_origin(staged: DataFrame, pipeline_defs: DataFrame) -> DataFrame:
    """For each staged .py or .sql source of a pipeline, the pipeline's
    first notebook whose base name contains the file's stem."""
    files = (staged.filter((F.col("asset_type") == "pipeline") & F.col("path").startswith("src/")
                           & (F.col("path").endswith(".py") | F.col("path").endswith(".sql")))
             .select("workspace_id", "asset_id", "path", stem(F.col("path")).alias("stem")))
    libs = pipeline_defs.select("workspace_id", F.col("pipeline_id").alias("asset_id"),
                                F.col("spec.libraries").alias("libs"))
    joined = files.join(libs, ["workspace_id", "asset_id"], "left")
    hits = F.filter(F.col("libs"), lambda e: e["notebook"]["path"].isNotNull()
                    & F.regexp_extract(e["notebook"]["path"], r"(?s)([^/]*)$", 1).contains(F.col("stem")))
    return joined.select("workspace_id", "asset_id", "path", "stem",
                         F.get(hits, 0)["notebook"]["path"].alias("origin"))
