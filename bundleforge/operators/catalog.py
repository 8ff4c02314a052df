"""Asset catalog, descriptions, search, fuzzy ranking and reference checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundleforge.functions.scoring import fuzzy_score
from bundleforge.functions.text import parent_dir, resource_key, strip_ws
from bundleforge.operators.components import connected_components
from bundleforge.operators.ordering import ordinal, top_k
from bundleforge.session import materialize

CHECKED_ROOTS = ("/Workspace/", "/Users/", "/Repos/", "/Shared/")


def asset_catalog(job_defs: DataFrame, pipeline_defs: DataFrame) -> DataFrame:
    """Id, display name, creator, creation time and job type of every asset."""
    jid = F.col("job_id").cast("string")
    jobs = job_defs.select(
        "workspace_id", F.lit("job").alias("asset_type"), jid.alias("asset_id"),
        F.when(F.col("settings").isNull(), F.concat(F.lit("Job "), jid)).otherwise(F.col("settings.name")).alias("name"),
        F.col("creator_user_name").alias("creator"), "created_time",
        F.coalesce(F.col("settings.job_type"), F.lit("Unknown")).alias("job_type"))
    name = F.col("name")
    pipes = pipeline_defs.select(
        "workspace_id", F.lit("pipeline").alias("asset_type"), F.col("pipeline_id").alias("asset_id"),
        F.when(name.isNull() | (name == ""), F.concat(F.lit("Pipeline "), F.col("pipeline_id"))).otherwise(name)
        .alias("name"),
        F.col("creator_user_name").alias("creator"), F.lit(None).cast("bigint").alias("created_time"),
        F.lit(None).cast("string").alias("job_type"))
    return jobs.unionByName(pipes)


def asset_names(job_defs: DataFrame, pipeline_defs: DataFrame) -> DataFrame:
    """(workspace_id, asset_type, asset_id, name) from the definitions."""
    jobs = job_defs.select("workspace_id", F.lit("job").alias("asset_type"),
                           F.col("job_id").cast("string").alias("asset_id"), F.col("settings.name").alias("name"))
    pipes = pipeline_defs.select("workspace_id", F.lit("pipeline").alias("asset_type"),
                                 F.col("pipeline_id").alias("asset_id"), "name")
    return jobs.unionByName(pipes)


def assign_resource_keys(names: DataFrame) -> DataFrame:
    """Bundle resource key of every asset, from its definition name."""
    return names.withColumn("resource_key", resource_key(F.col("name")))


def describe_assets(job_defs: DataFrame, pipeline_defs: DataFrame) -> DataFrame:
    """Description, tags, timeout, pipeline state and compute class."""
    s = F.col("settings")
    compute = (F.when(s.isNull() | (F.coalesce(F.size("settings.job_clusters"), F.lit(0)) > 0), "job_cluster")
               .when(F.col("settings.performance_target") == "PERFORMANCE_OPTIMIZED", "serverless_performance")
               .otherwise("serverless"))
    jobs = job_defs.select(
        "workspace_id", F.lit("job").alias("asset_type"), F.col("job_id").cast("string").alias("asset_id"),
        F.col("settings.description").alias("description"), F.col("settings.tags").alias("tags"),
        F.col("settings.timeout_seconds").alias("timeout_seconds"), F.lit(None).cast("string").alias("state"),
        compute.alias("compute"))
    pipes = pipeline_defs.select(
        "workspace_id", F.lit("pipeline").alias("asset_type"), F.col("pipeline_id").alias("asset_id"),
        F.lit(None).cast("string").alias("description"), F.lit(None).cast("map<string,string>").alias("tags"),
        F.lit(None).cast("int").alias("timeout_seconds"),
        F.coalesce(F.col("state"), F.lit("Unknown")).alias("state"), F.lit(None).cast("string").alias("compute"))
    return jobs.unionByName(pipes)


def _grams(col, sizes=(1, 2, 3)):
    """Distinct substrings of the given lengths of a string column."""
    n = F.length(col)

    # transform() reads a two-argument lambda as (element, index), so the
    # gram size is bound by a factory rather than a default argument.
    def gram_of(size):
        return lambda i: F.substring(col, i, F.lit(size))

    parts = [F.transform(F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1))), gram_of(size))
             for size in sizes]
    return F.array_distinct(F.filter(F.flatten(F.array(*parts)), lambda g: g != ""))


def search_matches(catalog: DataFrame, terms: DataFrame) -> DataFrame:
    """Assets whose lower-cased name contains each distinct ``t`` of ``terms``.

    A name that contains a term contains each of its grams of three characters.
    The index holds the names that have a gram of some term; each term is looked
    up by the gram that the fewest names have, so a common syllable brings no candidates."""
    distinct_terms = terms.select("t").distinct()
    names = catalog.select("asset_type", "asset_id", "name", F.lower(F.col("name")).alias("lname"))
    size = F.least(F.length("t"), F.lit(3))
    own = F.transform(F.sequence(F.lit(1), F.length("t") - size + 1), lambda i: F.substring(F.col("t"), i, size))
    wanted = materialize(distinct_terms.filter("t != ''").select("t", F.explode(F.array_distinct(own)).alias("gram")))
    index = materialize(names.select("*", F.explode(_grams(F.col("lname"))).alias("gram")).join(wanted, "gram", "left_semi"))
    frequency = index.groupBy("gram").agg(F.count("*").alias("n"))
    rarest = (wanted.join(frequency, "gram", "left").groupBy("t")
              .agg(F.min_by("gram", F.struct(F.coalesce("n", F.lit(0)), "gram")).alias("gram")))
    matches = rarest.join(index, "gram").filter(F.col("lname").contains(F.col("t"))).drop("gram", "lname")
    everything = (names.drop("lname").withColumn("t", F.lit(""))
                  .join(distinct_terms, "t", "left_semi"))
    return matches.unionByName(everything)


def search_assets(catalog: DataFrame, search_terms: DataFrame, page_size: int = 10) -> DataFrame:
    """For each term (trimmed, lower-cased), assets whose lower-cased name
    contains it, ordered by asset type and id: page 1, and the match count."""
    terms = search_terms.select("term_id", F.lower(strip_ws(F.col("term"))).alias("t"))
    matches = search_matches(catalog, terms)
    totals = matches.groupBy("t").agg(F.count("*").cast("bigint").alias("total"))
    page = top_k(matches, ["t"], ["asset_type", "asset_id"], page_size, "rank", ["asset_type", "asset_id"])
    per_term = page.join(totals, "t")
    return (terms.join(per_term, "t")
            .select("term_id", "rank", "asset_type", "asset_id", "name", "total"))


def search_pages(catalog: DataFrame, search_terms: DataFrame, page_size: int = 10) -> DataFrame:
    """Every match of each term, in the order of ``search_assets``, with its
    page, its position there and the term's number of pages (all from 1)."""
    terms = search_terms.select("term_id", F.lower(strip_ws(F.col("term"))).alias("t"))
    placed = ordinal(search_matches(catalog, terms), ["t"], ["asset_type", "asset_id"], "at")
    pages = placed.groupBy("t").agg(F.floor((F.count("*") - 1) / page_size).cast("bigint").alias("last"))
    return (terms.join(placed.join(pages, "t"), "t")
            .select("term_id", (F.floor(F.col("at") / page_size) + 1).cast("bigint").alias("page"),
                    (F.col("at") % page_size + 1).cast("int").alias("pos"), "asset_type", "asset_id", "name",
                    (F.col("last") + 1).alias("pages")))


def _characters(text: str) -> Column:
    """64 bits that say which characters ``text`` may have."""
    bits = F.transform(F.split(text, ""), lambda c: F.when(c == "", F.lit(0).cast("long")).otherwise(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(c), F.lit(64)).cast("int"))))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda done, bit: done.bitwiseOR(bit))


def fuzzy_rank(catalog: DataFrame, search_terms: DataFrame, k: int = 5) -> DataFrame:
    """Fuzzy score of the names against each term; the k best per term.

    A name that contains the term scores 500 or more, any other at most what hits
    in every place would give.  A term with k such names and a lower bound for the
    rest needs no others.  For other terms, only names that have all their
    characters are scored."""
    terms = search_terms.select("term_id", F.lower(F.col("term")).alias("t"))
    names = catalog.withColumn("name", F.lower(F.coalesce("name", F.lit(""))))
    containing = materialize(search_matches(names, terms.select("t")))
    length = F.length("t")
    at_most = 30 * length + F.lit(5) * length * (length + 1) / 2 + 50
    known = containing.groupBy("t").agg(F.count("*").alias("n"))
    open_terms = (terms.select("t").distinct().join(known, "t", "left")
                  .filter((F.col("t") != "") & ((F.coalesce("n", F.lit(0)) < k) | (at_most >= 500)))
                  .select("t", _characters("t").alias("needed")))
    having = names.select("asset_type", "asset_id", "name", _characters("name").alias("has"))
    first = open_terms.withColumn("gram", F.substring("t", 1, 1))
    others = (having.withColumn("gram", F.explode(_grams(F.col("name"), (1,)))).join(first, "gram")
              .filter((F.col("has").bitwiseAND(F.col("needed")) == F.col("needed")) & ~F.col("name").contains(F.col("t"))))
    columns = ["t", "asset_type", "asset_id", "name"]
    scored = (containing.select(*columns).unionByName(others.select(*columns))
              .withColumn("score", fuzzy_score("name", "t")).filter(F.col("score") > 0))
    best = top_k(scored, ["t"], [F.col("score").desc(), F.col("asset_type"), F.col("asset_id")], k, "rank",
                 ["asset_type", "asset_id"])
    return terms.join(best, "t").select("term_id", "rank", "asset_type", "asset_id", "score")


def library_usage(task_libs: DataFrame, environments: DataFrame, pipeline_defs: DataFrame,
                  flow_deps: DataFrame) -> DataFrame:
    """Wheel and jar paths with the number of jobs and pipelines using each."""
    job_refs = (task_libs.select("workspace_id", "asset_id", "path")
                .unionByName(environments.select("workspace_id", "asset_id", "path"))
                .withColumn("asset_type", F.lit("job")))
    libs = pipeline_defs.select("workspace_id", F.col("pipeline_id").alias("asset_id"),
                                F.explode("spec.libraries").alias("l"))
    file_path = F.col("l.file.path")
    lib_paths = libs.select("workspace_id", "asset_id", F.explode(F.array(
        F.col("l.whl"), F.col("l.jar"),
        F.when(file_path.endswith(".whl") | file_path.endswith(".jar"), file_path))).alias("path"))
    dep_paths = flow_deps.select("workspace_id", F.col("pipeline_id").alias("asset_id"),
                                 F.explode("dependencies").alias("path"))
    pipe_refs = (lib_paths.unionByName(dep_paths)
                 .filter(F.col("path").isNotNull())
                 .withColumn("asset_type", F.lit("pipeline")))
    refs = job_refs.unionByName(pipe_refs).distinct()
    return (refs.groupBy("workspace_id", "path")
            .agg(F.count_if(F.col("asset_type") == "job").cast("bigint").alias("n_jobs"),
                 F.count_if(F.col("asset_type") == "pipeline").cast("bigint").alias("n_pipelines"))
            .select("workspace_id", "path", F.when(F.col("path").endswith(".jar"), "jar").otherwise("whl").alias("type"),
                    "n_jobs", "n_pipelines"))


def asset_references(job_defs: DataFrame, classified: DataFrame) -> DataFrame:
    """Workspace paths each asset references."""
    jid = F.col("job_id").cast("string")
    tasks = job_defs.select("workspace_id", jid.alias("asset_id"), F.explode("settings.tasks").alias("t"))
    task_refs = tasks.select("workspace_id", "asset_id", F.explode(F.array(
        F.col("t.notebook_task.notebook_path"), F.col("t.spark_python_task.python_file"),
        F.col("t.sql_task.file.path"))).alias("reference"))
    libs = tasks.select("workspace_id", "asset_id", F.explode("t.libraries").alias("l"))
    lib_refs = libs.select("workspace_id", "asset_id", F.explode(F.array("l.whl", "l.jar")).alias("reference"))
    envs = job_defs.select("workspace_id", jid.alias("asset_id"), F.explode("settings.environments").alias("e"))
    env_refs = (envs.select("workspace_id", "asset_id", F.explode("e.spec.dependencies").alias("reference"))
                .filter(F.col("reference").startswith("/")))
    job_refs = task_refs.unionByName(lib_refs).unionByName(env_refs).withColumn("asset_type", F.lit("job"))
    plibs = classified.select("workspace_id", F.col("pipeline_id").alias("asset_id"), "root_path", "kind",
                              F.explode_outer("spec.libraries").alias("l"))
    pipe_refs = plibs.select("workspace_id", "asset_id", F.explode(F.array(
        F.col("l.notebook.path"), F.col("l.file.path"), F.col("l.whl"), F.col("l.jar"),
        F.when(F.col("kind") == "rooted", F.col("root_path")))).alias("reference"))
    return (job_refs.unionByName(pipe_refs.withColumn("asset_type", F.lit("pipeline")))
            .filter(F.col("reference").isNotNull()))


def unresolved_references(refs: DataFrame, objects: DataFrame) -> DataFrame:
    """Checked references with no listed object of that path; a reference
    without the '/Workspace' prefix is looked up with it."""
    r = F.col("reference")
    checked = refs.filter(r.startswith(CHECKED_ROOTS[0]) | r.startswith(CHECKED_ROOTS[1])
                          | r.startswith(CHECKED_ROOTS[2]) | r.startswith(CHECKED_ROOTS[3]))
    keyed = checked.withColumn("path", F.when(r.startswith("/Workspace/"), r).otherwise(F.concat(F.lit("/Workspace"), r)))
    listed = objects.select("workspace_id", "path")
    return (keyed.join(listed, ["workspace_id", "path"], "left_anti")
            .select("workspace_id", "asset_type", "asset_id", "reference").distinct())


def code_files(tasks: DataFrame, pipeline_defs: DataFrame) -> DataFrame:
    """Distinct workspace code files of each job and pipeline, as complete
    paths: ``workspace_id``, ``asset`` ('<type>:<id>') and ``path``."""
    job_files = tasks.select("workspace_id", F.concat(F.lit("job:"), "asset_id").alias("asset"),
                             F.explode(F.array("notebook_path", "python_file", "sql_file")).alias("path"))
    libraries = pipeline_defs.select("workspace_id", F.concat(F.lit("pipeline:"), "pipeline_id").alias("asset"),
                                     F.explode("spec.libraries").alias("l"))
    pipe_files = libraries.select("workspace_id", "asset", F.explode(F.array("l.notebook.path", "l.file.path")).alias("path"))
    path = F.col("path")
    return (job_files.unionByName(pipe_files)
            .filter(path.startswith("/") & ~path.endswith(".whl") & ~path.endswith(".jar"))
            .withColumn("path", F.when(path.rlike("^/(Users|Repos|Shared)/"), F.concat(F.lit("/Workspace"), path)).otherwise(path))
            .distinct())


def migration_groups(job_defs: DataFrame, pipeline_defs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each job and pipeline with the group that shares code files with it,
    directly or through others.  Every asset is linked to the first user of
    each of its files, so a popular file costs one link per user."""
    assets = (job_defs.select("workspace_id", F.lit("job").alias("asset_type"), F.col("job_id").cast("string").alias("asset_id"))
              .unionByName(pipeline_defs.select("workspace_id", F.lit("pipeline").alias("asset_type"),
                                                F.col("pipeline_id").alias("asset_id")))
              .withColumn("asset", F.concat("asset_type", F.lit(":"), "asset_id")))
    files = materialize(code_files(tasks, pipeline_defs))
    first = files.groupBy("workspace_id", "path").agg(F.min("asset").alias("first"))
    links = files.join(first, ["workspace_id", "path"]).select("asset", "first")
    groups = connected_components(links, "asset", "first").select(F.col("node").alias("asset"), "component")
    grouped = materialize(assets.join(groups, "asset", "left")
                          .withColumn("group_id", F.coalesce("component", "asset")).drop("component"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("n_assets"))
    used = (files.join(grouped.select("asset", "group_id"), "asset").groupBy("group_id")
            .agg(F.count_distinct("workspace_id", "path").alias("n_files")))
    return (grouped.join(sizes, "group_id").join(used, "group_id", "left")
            .select("workspace_id", "asset_type", "asset_id", "group_id", "n_assets",
                    F.coalesce("n_files", F.lit(0).cast("bigint")).alias("n_files")))


def unused_places(objects: DataFrame, used: DataFrame, sizes: DataFrame) -> DataFrame:
    """The topmost folders and files of each workspace at or below which nothing is ``used``.

    ``used`` and ``sizes`` have ``workspace_id`` and ``path``, ``sizes`` also
    ``size``.  One row per place: ``path``, ``n_files`` and ``size``; the path '' is a
    whole workspace.  Only folders are compared level by level, never files."""
    files = objects.filter(F.col("object_type").isin("FILE", "NOTEBOOK")).select("workspace_id", "path").distinct()
    parent = parent_dir("path")
    marked = files.join(used.select("workspace_id", "path").distinct().withColumn("used", F.lit(True)), ["workspace_id", "path"], "left")

    def upwards(path: str) -> Column:
        """``path`` and all places above it, the whole workspace last."""
        steps = F.split(path, "/")
        above = F.transform(F.sequence(F.size(steps), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
        return F.array_distinct(F.concat(above, F.array(F.lit(""))))

    busy = (marked.filter("used").select("workspace_id", parent.alias("folder")).distinct()
            .select("workspace_id", F.explode(upwards("folder")).alias("place"))
            .unionByName(marked.filter("used").select("workspace_id", F.col("path").alias("place"))).distinct())
    idle = (marked.filter("used IS NULL").join(sizes, ["workspace_id", "path"], "left")
            .select("workspace_id", "path", parent.alias("folder"), F.coalesce("size", F.lit(0)).alias("size")))
    folders = idle.groupBy("workspace_id", "folder").agg(F.count("*").alias("n_files"), F.sum("size").alias("size"))
    free = (folders.select("workspace_id", "folder", F.explode(upwards("folder")).alias("place"))
            .join(busy, ["workspace_id", "place"], "left_anti")
            .groupBy("workspace_id", "folder").agg(F.min_by("place", F.length("place")).alias("place")))
    whole = folders.join(free, ["workspace_id", "folder"]).select("workspace_id", "place", "n_files", "size")
    # In a folder that is in use, each idle file stands for itself, unless it is also a folder in use.
    single = (idle.join(free, ["workspace_id", "folder"], "left_anti")
              .select("workspace_id", F.col("path").alias("place"), F.lit(1).cast("long").alias("n_files"), "size")
              .join(busy, ["workspace_id", "place"], "left_anti"))
    return (whole.unionByName(single).groupBy("workspace_id", F.col("place").alias("path"))
            .agg(F.sum("n_files").alias("n_files"), F.sum("size").alias("size")))


TABLE_NAME = r"[`]?([A-Za-z_][\w]*[`]?(?:\.[`]?[A-Za-z_][\w]*[`]?){0,2}+)"
QUOTED_NAME = r"\s*\(\s*f?[\"']" + TABLE_NAME + r"[\"']"
# How SQL and DataFrame code reads and writes tables.  Python's own "from x import y" is no read.
TABLE_READS = [r"(?i)(?<!delete )\b(?:from|join)\s++" + TABLE_NAME + r"(?!\s+import\b|[\w(.`])", r"\.table" + QUOTED_NAME]
TABLE_WRITES = [r"(?i)\b(?:insert\s+(?:into|overwrite)|merge\s+into|delete\s+from|create\s+(?:or\s+replace\s+)?table|truncate\s+table)\s++"
                r"(?:table\s++)?(?:if\s+not\s+exists\s++)?" + TABLE_NAME, r"\.(?:saveAsTable|insertInto|writeTo|toTable)" + QUOTED_NAME]


def code_tables(files: DataFrame) -> DataFrame:
    """The tables that each file's ``content`` names: ``workspace_id``, ``path``, ``table_name``, ``reads`` and ``writes``.

    Lines that are comments of Python or SQL don't count."""
    code = F.regexp_replace(F.col("content").cast("string"), r"(?m)^\s*(?:#|--).*$", "")

    def named(patterns: list[str]) -> Column:
        found = F.concat(*(F.regexp_extract_all("code", F.lit(p), F.lit(1)) for p in patterns))
        return F.array_distinct(F.transform(found, lambda t: F.lower(F.replace(t, F.lit("`"), F.lit("")))))

    names = files.select("workspace_id", "path", code.alias("code")).select("workspace_id", "path", named(TABLE_READS).alias("r"), named(TABLE_WRITES).alias("w"))
    return names.withColumn("table_name", F.explode(F.array_union("r", "w"))).select(
        "workspace_id", "path", "table_name", F.array_contains("r", F.col("table_name")).alias("reads"),
        F.array_contains("w", F.col("table_name")).alias("writes"))


def table_lineage(asset_files: DataFrame, tables: DataFrame) -> DataFrame:
    """Per asset and table: whether its code ``reads`` and ``writes`` it, in how many files, and how many other assets write it.

    An asset whose tables all have no other writer can move first."""
    asset = ["workspace_id", "asset_type", "asset_id"]
    uses = asset_files.join(tables, ["workspace_id", "path"]).groupBy(*asset, "table_name").agg(
        F.max("reads").alias("reads"), F.max("writes").alias("writes"), F.count("*").alias("n_files"))
    writers = uses.filter("writes").groupBy("table_name").agg(F.count("*").alias("_writers"))
    others = F.coalesce("_writers", F.lit(0)) - F.col("writes").cast("long")
    return uses.join(writers, "table_name", "left").select(*asset, "table_name", "reads", "writes", "n_files", others.alias("n_other_writers"))
