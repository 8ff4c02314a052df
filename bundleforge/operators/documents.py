"""Edits of YAML documents held as node tables.

Every rewrite the export applies to a document is a projection, filter or
join over nodes (see ``bundleforge.sources.yaml_nodes``): value rules are a
cascade of ``replace`` calls, path remapping a left join on the value, key
removal a filter on the key path, and additions new node rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bundleforge.schemas import DOCUMENT_KEY
from bundleforge.sources.rules import Rule, value_rules_in_force
from bundleforge.sources.yaml_nodes import shred

PROTECTED_KEYS = ("notebook_path", "python_file", "path", "file")


def document_nodes(staged: DataFrame) -> DataFrame:
    """Nodes of every staged '.yml' file."""
    return shred(staged.filter(F.col("path").endswith(".yml")), DOCUMENT_KEY)


def parsed(nodes: DataFrame) -> DataFrame:
    return nodes.filter(F.col("kind") != "error")


def key_at(i: int) -> Column:
    return F.get(F.col("keys"), i)


def last_key() -> Column:
    return F.get(F.col("keys"), F.size("keys") - 1)


def body_path(section: str, *rest: str, size: int | None = None) -> Column:
    """Nodes whose keys are resources.<section>.<any key>.<rest...>."""
    cond = (key_at(0) == "resources") & (key_at(1) == section) & (key_at(2) != "[]")
    for i, k in enumerate(rest):
        cond = cond & (key_at(3 + i) == k)
    n = size if size is not None else 3 + len(rest)
    return cond & (F.size("keys") == n)


def drop_pause_status(nodes: DataFrame) -> DataFrame:
    """Job-document nodes without resources.jobs.<key>.schedule.pause_status
    and its subtree; keys of that name elsewhere stay."""
    jobs = parsed(nodes).filter(F.col("asset_type") == "job")
    hit = ((key_at(0) == "resources") & (key_at(1) == "jobs") & (key_at(2) != "[]")
           & (key_at(3) == "schedule") & (key_at(4) == "pause_status"))
    return jobs.filter(~F.coalesce(hit, F.lit(False)))


def substitute(value: Column, value_rules: tuple[Rule, ...]) -> Column:
    """Cascade of literal replace-all edits, in rule order."""
    return reduce(lambda acc, r: F.replace(acc, F.lit(r.search), F.lit(r.replacement)),
                  value_rules_in_force(value_rules), value)


def substitute_values(nodes: DataFrame, value_rules: tuple[Rule, ...]) -> DataFrame:
    """Every str node with its value after the value rules; nodes under a
    protected key keep their value."""
    protected = F.arrays_overlap(F.col("keys"), F.array(*[F.lit(k) for k in PROTECTED_KEYS]))
    strs = parsed(nodes).filter(F.col("kind") == "str")
    return strs.select(*DOCUMENT_KEY, "pos", "value",
                       F.when(protected, F.col("value")).otherwise(substitute(F.col("value"), value_rules))
                       .alias("new_value"))


def normalize_nulls(nodes: DataFrame) -> DataFrame:
    """Null nodes with their replacement: the string 'null' in job
    documents; in pipeline documents 'none' for map values, list items stay."""
    nulls = parsed(nodes).filter(F.col("kind") == "null")
    is_job = F.col("asset_type") == "job"
    map_value = (F.size("keys") > 0) & (last_key() != "[]")
    new_kind = F.when(is_job | map_value, "str").otherwise("null")
    new_value = F.when(is_job, "null").when(map_value, "none")
    return nulls.select(*DOCUMENT_KEY, "pos", new_kind.alias("new_kind"), new_value.alias("new_value"))


def conf_children(nodes: DataFrame) -> DataFrame:
    """Entries of every job_clusters[].new_cluster.spark_conf map."""
    k = F.col("keys")
    child = (F.size(k) == 8) & (key_at(0) == "resources") & (key_at(1) == "jobs") & (key_at(2) != "[]") \
        & (key_at(3) == "job_clusters") & (key_at(4) == "[]") & (key_at(5) == "new_cluster") \
        & (key_at(6) == "spark_conf")
    return (parsed(nodes).filter((F.col("asset_type") == "job") & child)
            .select(*DOCUMENT_KEY, F.slice("pos", 1, 7).alias("map_pos"), F.get(F.col("pos"), 4).alias("cluster_pos"),
                    F.get(F.col("pos"), 7).alias("idx"), key_at(7).alias("key"), "value"))


def rewrite_cluster_conf(nodes: DataFrame, conf_rules: tuple[Rule, ...]) -> DataFrame:
    """Every spark_conf map that a rule changes, by its cluster's position, as it becomes."""
    if not conf_rules:
        return nodes.sparkSession.createDataFrame(
            [], "workspace_id string, asset_id string, path string, cluster_pos int, rule_pos int, "
                "spark_conf map<string,string>")
    return changed_confs(nodes, conf_rules).select("workspace_id", "asset_id", "path", "cluster_pos", "rule_pos", "spark_conf")


def changed_confs(nodes: DataFrame, conf_rules: tuple[Rule, ...]) -> DataFrame:
    """Per spark_conf map (at ``map_pos`` of its document), the first conf rule
    whose search key is present: that key is removed and the target key set to the template, with
    '{existing_value}' replaced by the target's current value or 'auto'."""
    rules = F.array(*[F.struct(F.lit(r.rule_pos).alias("rule_pos"), F.lit(r.search).alias("search"),
                               F.lit(r.target_key).cast("string").alias("target"),
                               F.lit(r.replacement).alias("template")) for r in conf_rules])
    maps = (conf_children(nodes)
            .groupBy(*DOCUMENT_KEY, "map_pos", "cluster_pos")
            .agg(F.array_sort(F.collect_list(F.struct("idx", "key", "value"))).alias("entries")))
    keys = F.transform("entries", lambda e: e["key"])
    chosen = F.get(F.filter(rules, lambda r: F.array_contains(keys, r["search"])), 0)
    m = maps.withColumn("rule", chosen).filter(F.col("rule").isNotNull())
    search, target = F.col("rule.search"), F.col("rule.target")
    current = F.get(F.filter("entries", lambda e: e["key"] == target), 0)["value"]
    existing = F.when(search == target, F.lit("auto")).otherwise(F.coalesce(current, F.lit("auto")))
    new_value = F.replace(F.col("rule.template"), F.lit("{existing_value}"), existing)
    kept = F.filter("entries", lambda e: e["key"] != search)
    has_target = F.exists(kept, lambda e: e["key"] == target)
    result = F.when(has_target, F.transform(kept, lambda e: F.struct(
        e["key"].alias("key"), F.when(e["key"] == target, new_value).otherwise(e["value"]).alias("value")))
    ).otherwise(F.concat(F.transform(kept, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"))),
                         F.array(F.struct(target.alias("key"), new_value.alias("value")))))
    return m.select(*DOCUMENT_KEY, "map_pos", F.col("cluster_pos").cast("int"),
                    F.col("rule.rule_pos").cast("int").alias("rule_pos"),
                    F.map_from_entries(result).alias("spark_conf"))


def extract_references(nodes: DataFrame, key: str = "path", prefix: str = "../src/") -> DataFrame:
    """String values under ``key`` starting with ``prefix``, in document order."""
    refs = parsed(nodes).filter((F.col("kind") == "str") & (last_key() == key) & F.col("value").startswith(prefix))
    w = Window.partitionBy(*DOCUMENT_KEY).orderBy("pos")
    return refs.select(*DOCUMENT_KEY, (F.row_number().over(w) - 1).cast("int").alias("ref_pos"),
                       F.col("value").alias("ref"), "pos")


def attach_permissions(nodes: DataFrame, permissions: DataFrame) -> DataFrame:
    """Per parsed document: whether permissions were added, kept, replaced
    or left alone, and how many the resulting document holds.  Jobs get the
    list only when the key is absent (even an empty list); pipelines get it,
    replacing any, only when it is non-empty."""
    ok = permissions.filter(F.col("error").isNull())
    counts = ok.groupBy("workspace_id", "asset_type", "asset_id").agg(F.count("*").alias("n_new"))
    docs = parsed(nodes)
    section = F.when(F.col("asset_type") == "job", "jobs").otherwise("pipelines")
    is_body = ((F.size("keys") == 3) & (key_at(0) == "resources") & (key_at(1) == section)
               & (key_at(2) != "[]") & (F.col("kind") == "map"))
    is_perm = ((F.size("keys") == 4) & (key_at(0) == "resources") & (key_at(1) == section)
               & (key_at(2) != "[]") & (key_at(3) == "permissions"))
    is_item = ((F.size("keys") == 5) & (key_at(0) == "resources") & (key_at(1) == section)
               & (key_at(2) != "[]") & (key_at(3) == "permissions"))
    per_doc = docs.groupBy(*DOCUMENT_KEY).agg(
        F.max(is_body.cast("int")).alias("has_body"), F.max(is_perm.cast("int")).alias("has_perm"),
        F.count_if(is_item).alias("n_old"))
    joined = per_doc.join(counts, ["workspace_id", "asset_type", "asset_id"], "left") \
        .withColumn("n_new", F.coalesce(F.col("n_new"), F.lit(0)))
    job = F.col("asset_type") == "job"
    body, perm = F.col("has_body") == 1, F.col("has_perm") == 1
    action = (F.when(~body, "none")
              .when(job & perm, "kept").when(job, "added")
              .when(F.col("n_new") == 0, "none").when(perm, "replaced").otherwise("added"))
    n = (F.when(F.col("action").isin("added", "replaced"), F.col("n_new"))
         .when(perm, F.col("n_old")).otherwise(F.lit(0)))
    return (joined.withColumn("action", action)
            .select(*DOCUMENT_KEY, "action", n.cast("int").alias("n_permissions")))


def classify_documents(nodes: DataFrame) -> DataFrame:
    """Style of each staged pipeline document: glob, legacy or unknown;
    NULL when it does not parse."""
    docs = nodes.filter((F.col("asset_type") == "pipeline") & F.col("path").endswith(".pipeline.yml"))
    is_glob = (F.size("keys") > 0) & (last_key() == "glob")
    is_legacy = ((F.col("kind") == "str") & (F.size("keys") > 0) & (last_key() == "path")
                 & F.col("value").contains("../src/"))
    per = docs.groupBy("workspace_id", "asset_id", "path").agg(
        F.max(F.coalesce(is_glob, F.lit(False)).cast("int")).alias("g"),
        F.max(F.coalesce(is_legacy, F.lit(False)).cast("int")).alias("l"),
        F.max((F.col("kind") == "error").cast("int")).alias("e"))
    style = (F.when(F.col("e") == 1, F.lit(None).cast("string")).when(F.col("g") == 1, "glob")
             .when(F.col("l") == 1, "legacy").otherwise("unknown"))
    return per.select("workspace_id", "asset_id", "path", style.alias("style"))


def job_path_slots(nodes: DataFrame) -> DataFrame:
    """Str nodes of job documents in the five remappable path slots."""
    slots = (body_path("jobs", "tasks", "[]", "notebook_task", "notebook_path")
             | body_path("jobs", "tasks", "[]", "spark_python_task", "python_file")
             | body_path("jobs", "tasks", "[]", "sql_task", "file", "path")
             | body_path("jobs", "tasks", "[]", "libraries", "[]", "whl")
             | body_path("jobs", "environments", "[]", "spec", "dependencies", "[]"))
    return parsed(nodes).filter((F.col("asset_type") == "job") & (F.col("kind") == "str") & slots)


def remap_values(candidates: DataFrame, path_map: DataFrame, keys: list[str]) -> DataFrame:
    """Candidate nodes with ``new_value``: the map's destination when the
    whole value equals a source of the asset's map, else the value."""
    m = path_map.select(*keys, F.col("src").alias("value"), F.col("dest").alias("_dest"))
    return (candidates.join(m, [*keys, "value"], "left")
            .withColumn("new_value", F.coalesce(F.col("_dest"), F.col("value"))).drop("_dest"))
