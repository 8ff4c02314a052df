"""Pipeline definitions: kind and root, library rows, glob and root expansion.

A rooted pipeline owns a whole source folder; a legacy one lists its
libraries.  Glob patterns and roots are prefix problems; they run as
equi-joins of each pattern's or root's folder against the folders of every
listed object, followed by an exact residual test, so the cost is objects x
depth plus candidates rather than objects x patterns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleforge.functions.paths import ancestor_dirs, destination, glob_dir, glob_regex, rewrite_path
from bundleforge.functions.text import has_text
from bundleforge.sources.rules import Rule

LIB_ROW = "array<struct<library_key:string,library_type:string,path:string>>"


def classify_flows(pipeline_defs: DataFrame) -> DataFrame:
    """Root and kind of every pipeline.  ``spec.root_path`` when not blank;
    else the value of the first configuration key (ascending) naming both
    'root' and 'path' in any case; rooted when that root is not blank."""
    conf = F.col("spec.configuration")
    keys = F.array_sort(F.filter(F.map_keys(conf), lambda k: F.lower(k).contains("root")
                                 & F.lower(k).contains("path")))
    first_key = F.get(keys, 0)
    conf_root = F.when(first_key.isNotNull(), F.try_element_at(conf, first_key))
    spec_root = F.col("spec.root_path")
    root = F.when(spec_root.isNotNull() & has_text(spec_root), spec_root).otherwise(conf_root)
    rooted = root.isNotNull() & has_text(root)
    return pipeline_defs.select(
        "workspace_id", "pipeline_id", root.alias("root_path"),
        F.when(rooted, "rooted").otherwise("legacy").alias("kind"), "spec")


def _root_norm(c):
    return F.regexp_replace(c, "/+$", "")


def flatten_rooted_flows(classified: DataFrame) -> DataFrame:
    """Root row, then each notebook stored outside the root."""
    rooted = classified.filter(F.col("kind") == "rooted")
    norm = _root_norm(F.col("root_path"))

    def outside(e):
        p = e["notebook"]["path"]
        return p.isNotNull() & ~((p == norm) | p.startswith(F.concat(norm, F.lit("/"))))

    external = F.transform(F.filter(F.col("spec.libraries"), outside),
                           lambda e, i: F.struct(F.concat(F.lit("external_notebook_"), (i + 1).cast("string")
                                                          ).alias("library_key"),
                                                 F.lit("notebook").alias("library_type"),
                                                 e["notebook"]["path"].alias("path")))
    rows = F.concat(F.array(F.struct(F.lit("root_path").alias("library_key"), F.lit("root_path").alias("library_type"),
                                     F.col("root_path").alias("path"))),
                    F.coalesce(external, F.array().cast(LIB_ROW)))
    return (rooted.select("workspace_id", "pipeline_id", F.posexplode(rows).alias("lib_pos", "r"))
            .select("workspace_id", "pipeline_id", F.col("lib_pos").cast("int"), "r.library_key",
                    "r.library_type", "r.path"))


def _library_type(e):
    return (F.when(e["notebook"]["path"].isNotNull(), F.lit("notebook"))
            .when(e["glob"]["include"].isNotNull() | e["glob"]["include_list"].isNotNull(), F.lit("glob"))
            .when(e["file"]["path"].isNotNull(), F.lit("file"))
            .when(e["jar"].isNotNull(), F.lit("jar"))
            .when(e["whl"].isNotNull(), F.lit("whl")))


def flatten_legacy_flows(classified: DataFrame) -> DataFrame:
    """One row per library of each legacy pipeline, and per listed glob."""
    legacy = classified.filter(F.col("kind") == "legacy")
    row_type = "array<struct<library_type:string,path:string,listed:boolean>>"

    def rows_of(e):
        typ = _library_type(e)
        path = (F.when(typ == "notebook", e["notebook"]["path"])
                .when(typ == "glob", e["glob"]["include"])
                .when(typ == "file", e["file"]["path"])
                .when(typ == "jar", e["jar"]).when(typ == "whl", e["whl"]))
        listed = F.transform(e["glob"]["include_list"],
                             lambda p: F.struct(F.lit("glob").alias("library_type"), p.alias("path"),
                                                F.lit(True).alias("listed")))
        single = F.array(F.struct(typ.alias("library_type"), path.alias("path"), F.lit(False).alias("listed")))
        return F.when((typ == "glob") & e["glob"]["include_list"].isNotNull(), listed).otherwise(single)

    rows = F.flatten(F.transform(F.coalesce(F.col("spec.libraries"), F.array().cast(
        legacy.schema["spec"].dataType["libraries"].dataType.simpleString())), rows_of))
    out = (legacy.select("workspace_id", "pipeline_id",
                         F.posexplode(F.coalesce(rows, F.array().cast(row_type))).alias("lib_pos", "r"))
           .select("workspace_id", "pipeline_id", F.col("lib_pos").cast("int"), "r.*"))
    typ, path = F.col("library_type"), F.col("path")
    key = F.when(F.col("listed"), F.concat(F.lit("library_"), F.col("lib_pos").cast("string"), F.lit("_"), path)
                 ).otherwise(F.concat(F.lit("library_"), F.col("lib_pos").cast("string")))
    code = typ.isin("notebook", "file")
    return out.select(
        "workspace_id", "pipeline_id", "lib_pos", key.alias("library_key"), "library_type", "path",
        F.when(code & path.endswith(".py"), path).alias("python_file"),
        F.when(code & path.endswith(".sql"), path).alias("sql_file"),
        F.when((typ == "file") & (path.endswith(".whl") | path.endswith(".jar")), path).alias("lib_path"))


def flow_dependencies(pipeline_defs: DataFrame) -> DataFrame:
    """The wheel and jar environment dependencies of each pipeline."""
    deps = F.filter(F.col("spec.environment.dependencies"), lambda d: d.endswith(".whl") | d.endswith(".jar"))
    return (pipeline_defs.select("workspace_id", "pipeline_id", F.lit("environment_dependencies").alias("library_key"),
                                 deps.alias("dependencies"))
            .filter(F.coalesce(F.size("dependencies"), F.lit(0)) > 0))


def files_below(objects: DataFrame, wanted: DataFrame) -> DataFrame:
    """FILE and NOTEBOOK objects below the folders of ``wanted`` (``workspace_id``, ``dir`` ending in '/', or '' for all, and others).

    Only the distinct folders of the listing meet ``wanted``, each once per
    folder above it; files then join on the folder they lie in.  So the listing
    itself is never multiplied by its depth."""
    files = (objects.filter(F.col("object_type").isin("FILE", "NOTEBOOK"))
             .select("workspace_id", "path", F.regexp_extract("path", "(?s)^(.*/)", 1).alias("folder")))
    above = files.select("workspace_id", "folder").distinct().withColumn("dir", F.explode(ancestor_dirs("folder")))
    return files.join(above.join(wanted, ["workspace_id", "dir"]), ["workspace_id", "folder"]).drop("folder")


def files_with_literals(objects: DataFrame, patterns: DataFrame) -> DataFrame:
    """FILE and NOTEBOOK objects that have three letters which each of ``patterns`` needs, with that pattern's columns.

    For patterns that begin with a wildcard and so name no folder.  Each path is
    searched once for the letters of all patterns of its workspace together, and
    only hits become rows."""
    literals = F.split(F.regexp_replace("pattern", r"(?s)\[.*", "*"), r"[*?]+")  # a set may hold anything
    longest = F.array_max(F.transform(literals, lambda part: F.struct(F.length(part).alias("n"), part.alias("part"))))["part"]
    patterns = patterns.withColumn("letters", F.substring(longest, 1, 3))
    wanted = patterns.groupBy("workspace_id").agg(F.collect_set("letters").alias("wanted"))
    files = objects.filter(F.col("object_type").isin("FILE", "NOTEBOOK")).select("workspace_id", "path")
    hits = files.join(wanted, "workspace_id").select(
        "workspace_id", "path", F.explode(F.filter("wanted", lambda letters: F.col("path").contains(letters))).alias("letters"))
    return hits.join(patterns, ["workspace_id", "letters"]).drop("letters")


def expand_globs(legacy_rows: DataFrame, objects: DataFrame) -> DataFrame:
    """Files each glob pattern includes.  A pattern without '*' is returned
    as it is, unchecked; other patterns match whole listed paths.

    Candidates are the files below the folder that a pattern lists (see
    ``files_below``) or, where it names none, those with some of its letters
    (see ``files_with_literals``); its literal end and its regex decide."""
    globs = (legacy_rows.filter((F.col("library_type") == "glob") & F.col("path").isNotNull())
             .select("workspace_id", "pipeline_id", "library_key", F.col("path").alias("pattern")))
    unchecked = (globs.filter(~F.col("pattern").contains("*"))
                 .select("pipeline_id", "library_key", "pattern", F.col("pattern").alias("path"),
                         F.lit(False).alias("matched")))
    # Distinct patterns only: many pipelines can share one.
    wild = globs.filter(F.col("pattern").contains("*"))
    patterns = wild.select("workspace_id", "pattern").distinct().select(
        "workspace_id", "pattern", glob_dir("pattern").alias("dir"), glob_regex("pattern").alias("regex"),
        F.regexp_extract("pattern", r"(?s)([^*?\[\]]*)$", 1).alias("end"))
    rows = files_below(objects, patterns.filter("dir != ''")).unionByName(files_with_literals(objects, patterns.filter("dir = ''")))
    found = rows.filter(F.col("path").endswith(F.col("end")) & F.regexp_like("path", "regex"))
    candidates = found.select("workspace_id", "pattern", "path").distinct().join(wild, ["workspace_id", "pattern"])
    matched = (candidates
               .select("pipeline_id", "library_key", "pattern", "path", F.lit(True).alias("matched"))
               .dropDuplicates(["pipeline_id", "library_key", "path"]))
    return unchecked.unionByName(matched)


def expand_roots(classified: DataFrame, objects: DataFrame, path_rules: tuple[Rule, ...]) -> DataFrame:
    """Every file strictly below each rooted pipeline's root folder, with
    its bundle destination; a root that is not a listed DIRECTORY gives one
    error row."""
    rooted = (classified.filter(F.col("kind") == "rooted")
              .select("workspace_id", "pipeline_id", _root_norm(F.col("root_path")).alias("root")))
    dirs = (objects.filter(F.col("object_type") == "DIRECTORY")
            .select("workspace_id", F.col("path").alias("root")))
    good = rooted.join(dirs, ["workspace_id", "root"], "left_semi")
    bad = (rooted.join(dirs, ["workspace_id", "root"], "left_anti")
           .select("pipeline_id", F.lit(None).cast("string").alias("path"),
                   F.lit(None).cast("string").alias("rel_path"), F.lit(None).cast("string").alias("dest_path"),
                   F.lit("root_not_directory").alias("error")))
    root_dest = destination(rewrite_path(F.col("root"), path_rules))["dest_path"]
    keyed = good.select("workspace_id", "pipeline_id", "root", F.concat(F.col("root"), F.lit("/")).alias("dir"),
                        root_dest.alias("root_dest"))
    files = (files_below(objects, keyed)
             .dropDuplicates(["pipeline_id", "path"]))
    rel = F.substring(F.col("path"), F.length("root") + 2, 1 << 30)
    dest = F.when(F.col("root_dest") == "", rel).otherwise(F.concat(F.col("root_dest"), F.lit("/"), rel))
    return files.select("pipeline_id", "path", rel.alias("rel_path"), dest.alias("dest_path"),
                        F.lit(None).cast("string").alias("error")).unionByName(bad)
