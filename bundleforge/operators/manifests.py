"""Export manifests: entries, activity, library flags, checks and summaries.

A manifest is a YAML file naming the jobs (``workflows``) and pipelines to
export, with flags per entry, a global library flag and the output root.
Manifests are shredded into nodes inside tasks; everything after that is
Spark aggregation over the nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleforge.functions.text import has_text
from bundleforge.operators.ordering import ordinal
from bundleforge.session import spread
from bundleforge.sources.yaml_nodes import shred

SECTIONS = {"workflows": "job", "pipelines": "pipeline"}
FLAGS = ("is_existing", "is_active", "export_libraries")


def manifest_nodes(manifest_files: DataFrame) -> DataFrame:
    """Nodes of every manifest text, keyed by manifest_path and workspace_id.
    Numbers keep their spelling, since an id such as 012 is text."""
    return shred(spread(manifest_files), ["manifest_path", "workspace_id"], as_written=True)


def manifest_quarantine(nodes: DataFrame) -> DataFrame:
    """Manifests that are not valid YAML, with the parser's message."""
    return (nodes.filter(F.col("kind") == "error")
            .select("manifest_path", "workspace_id", F.col("value").alias("error")))


def _flag(kind, value):
    """A YAML flag: booleans as they are, explicit null false, other types NULL."""
    return F.when(kind == "bool", value == "true").when(kind == "null", F.lit(False))


def manifest_settings(nodes: DataFrame) -> DataFrame:
    """Per parseable manifest: global library flag and output root."""
    k = F.col("keys")
    is_glob = (F.size(k) == 2) & (F.get(k, 0) == "global_settings") & (F.get(k, 1) == "export_libraries")
    is_root = (F.size(k) == 2) & (F.get(k, 0) == "initial_variables") & (F.get(k, 1) == "v_start_path")
    # The root stands for its manifest; entries, which are nearly all nodes, are left out before grouping.
    used = nodes.filter((F.col("kind") == "error") | (F.size(k) == 0) | is_glob | is_root)
    parsed = used.groupBy("manifest_path", "workspace_id").agg(
        F.max(F.when(is_glob, F.col("kind"))).alias("_gk"),
        F.max(F.when(is_glob, F.col("value"))).alias("_gv"),
        F.max(F.when(is_root, F.col("value"))).alias("start_path"),
        F.max((F.col("kind") == "error").cast("int")).alias("_err"),
    )
    return (parsed.filter(F.col("_err") == 0)
            .select("manifest_path", "workspace_id",
                    _flag(F.col("_gk"), F.col("_gv")).alias("global_export_libraries"),
                    "start_path"))


def entry_fields(nodes: DataFrame) -> DataFrame:
    """One row per item of a manifest's workflows or pipelines list, with the
    kind and text of each field that matters (NULL kind: key absent)."""
    k = F.col("keys")
    section = F.get(k, 0)
    in_list = (F.size(k).isin(2, 3) & section.isin(*SECTIONS) & (F.get(k, 1) == "[]"))
    field = F.get(k, 2)
    items = nodes.filter(in_list).withColumn("section", section).withColumn("field", field)
    id_key = F.when(F.col("section") == "workflows", "job_id").otherwise("pipeline_id")
    name_key = F.when(F.col("section") == "workflows", "job_name").otherwise("pipeline_name")

    def kind_of(key):
        return F.max(F.when(F.col("field") == key, F.col("kind")))

    def value_of(key):
        return F.max(F.when(F.col("field") == key, F.col("value")))

    aggs = [
        F.max(F.when(F.col("field") == id_key, F.col("kind"))).alias("id_kind"),
        F.max(F.when(F.col("field") == id_key, F.col("value"))).alias("asset_id"),
        F.max(F.when(F.col("field") == name_key, F.col("kind"))).alias("name_kind"),
        F.max(F.when(F.col("field") == name_key, F.col("value"))).alias("name"),
        value_of("description").alias("description"),
    ]
    for flag in FLAGS:
        aggs += [kind_of(flag).alias(f"{flag}_kind"), value_of(flag).alias(f"{flag}_value")]
    grouped = items.groupBy("manifest_path", "workspace_id", "section",
                            F.get(F.col("pos"), 1).alias("entry_pos")).agg(*aggs)
    asset_type = F.coalesce(*[F.when(F.col("section") == s, F.lit(t)) for s, t in SECTIONS.items()])
    return grouped.withColumn("asset_type", asset_type).drop("section")


def ingest_manifests(manifest_files: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Entry table: one row per list item of every parseable manifest."""
    nodes = nodes if nodes is not None else manifest_nodes(manifest_files)
    fields = entry_fields(nodes)
    settings = manifest_settings(nodes)
    out = fields.join(settings, ["manifest_path", "workspace_id"], "inner")
    return out.select(
        "manifest_path", "workspace_id", "asset_type", F.col("entry_pos").cast("int"),
        "asset_id", "name",
        *[_flag(F.col(f"{f}_kind"), F.col(f"{f}_value")).alias(f) for f in FLAGS],
        "global_export_libraries", "start_path",
    )


def select_active(entries: DataFrame) -> DataFrame:
    """Entries whose is_active is true; status Existing or New."""
    return (entries.filter(F.col("is_active").eqNullSafe(True))
            .select("manifest_path", "workspace_id", "asset_type", "entry_pos", "asset_id", "name",
                    F.when(F.col("is_existing").eqNullSafe(True), "Existing").otherwise("New").alias("status")))


def resolve_library_flag(entries: DataFrame, active: DataFrame | None = None) -> DataFrame:
    """Per active entry: false when the global flag is false, else the flag
    of the asset's first entry in that list (absent means true)."""
    active = active if active is not None else select_active(entries)
    first = (entries.groupBy("manifest_path", "asset_type", "asset_id")
             .agg(F.min(F.struct("entry_pos", "export_libraries", "global_export_libraries")).alias("_f")))
    keys = ["manifest_path", "asset_type", "asset_id"]
    first = first.select(*[F.col(k).alias(f"_first_{k}") for k in keys], "_f")
    joined = active.join(first, [F.col(k).eqNullSafe(F.col(f"_first_{k}")) for k in keys], "left")
    g = F.col("_f.global_export_libraries")
    flag = F.when(g.eqNullSafe(False), F.lit(False)).otherwise(F.coalesce(F.col("_f.export_libraries"), F.lit(True)))
    return joined.select("manifest_path", "workspace_id", "asset_type", "entry_pos", "asset_id",
                         flag.alias("export_libraries"))


def manifest_summary(nodes: DataFrame) -> DataFrame:
    """Per parseable manifest and asset type: counts and warnings."""
    fields = entry_fields(nodes)
    settings = manifest_settings(nodes)
    counts = fields.groupBy("manifest_path", "asset_type").agg(
        F.count("*").alias("total"),
        F.count_if(_flag(F.col("is_existing_kind"), F.col("is_existing_value")).eqNullSafe(True)).alias("existing"),
        F.count_if(F.col("is_active_kind").isNull()
                   | _flag(F.col("is_active_kind"), F.col("is_active_value")).eqNullSafe(True)).alias("active"),
        F.count_if(_flag(F.col("export_libraries_kind"), F.col("export_libraries_value")).eqNullSafe(True)
                   ).alias("libraries"),
    )
    frame = settings.select("manifest_path", "start_path",
                            F.explode(F.array(F.lit("job"), F.lit("pipeline"))).alias("asset_type"))
    out = frame.join(counts, ["manifest_path", "asset_type"], "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    existing = F.coalesce(F.col("existing"), F.lit(0)).cast("bigint")
    active = F.coalesce(F.col("active"), F.lit(0)).cast("bigint")
    return out.select(
        "manifest_path", "asset_type", total.alias("total"), existing.alias("existing"),
        (total - existing).alias("new"), active.alias("active"),
        F.coalesce(F.col("libraries"), F.lit(0)).cast("bigint").alias("libraries"),
        (total == 0).alias("warn_no_entries"),
        ((total > 0) & (active == 0)).alias("warn_no_active"),
        (F.col("start_path").isNull() | ~has_text("start_path")).alias("warn_no_root"),
    )


def manifest_conflicts(entries: DataFrame) -> DataFrame:
    """Assets listed more than once in one manifest list."""
    def enc(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    grouped = (entries.filter(F.col("asset_id").isNotNull())
               .groupBy("manifest_path", "asset_type", "asset_id")
               .agg(F.count("*").alias("n_entries"), F.min("entry_pos").alias("first_pos"),
                    *[F.min(enc(f)).alias(f"_min_{f}") for f in FLAGS],
                    *[F.max(enc(f)).alias(f"_max_{f}") for f in FLAGS]))
    differ = None
    for f in FLAGS:
        d = F.col(f"_min_{f}") != F.col(f"_max_{f}")
        differ = d if differ is None else (differ | d)
    return (grouped.filter(F.col("n_entries") >= 2)
            .select("manifest_path", "asset_type", "asset_id", F.col("n_entries").cast("bigint"),
                    F.col("first_pos").cast("int"), differ.alias("flags_differ")))


def validate_manifests(nodes: DataFrame) -> DataFrame:
    """Every structural violation of every entry, plus one 'parse' row per
    manifest that is not valid YAML."""
    fields = entry_fields(nodes)
    settings = manifest_settings(nodes).select("manifest_path", "workspace_id")
    fields = fields.join(settings, ["manifest_path", "workspace_id"], "left_semi")
    is_job = F.col("asset_type") == "job"
    id_key = F.when(is_job, F.lit("job_id")).otherwise(F.lit("pipeline_id"))
    name_key = F.when(is_job, F.lit("job_name")).otherwise(F.lit("pipeline_name"))
    idk = F.col("id_kind")
    checks = [
        F.when(F.col("name_kind").isNull(), F.concat(F.lit("missing:"), name_key)),
        F.when(idk.isNull(), F.concat(F.lit("missing:"), id_key)),
        F.when(is_job & idk.isNotNull() & (idk != "int"), F.lit("type:job_id")),
        F.when(~is_job & idk.isNotNull()
               & ~((idk == "int") | ((idk == "str") & (F.coalesce(F.col("asset_id"), F.lit("")) != ""))),
               F.lit("type:pipeline_id")),
    ]
    for f in FLAGS:
        kind = F.col(f"{f}_kind")
        checks.append(F.when(kind.isNull(), F.lit(f"missing:{f}")))
        checks.append(F.when(kind.isNotNull() & (kind != "bool"), F.lit(f"type:{f}")))
    violations = fields.select("manifest_path", "asset_type", F.col("entry_pos").cast("int"),
                               F.explode(F.array_compact(F.array(*checks))).alias("violation"))
    parse = (manifest_quarantine(nodes)
             .select("manifest_path", F.lit(None).cast("string").alias("asset_type"),
                     F.lit(None).cast("int").alias("entry_pos"), F.lit("parse").alias("violation")))
    return violations.unionByName(parse)


def replace_section_entries(manifest_files: DataFrame, names: DataFrame, manifest_path: str,
                            asset_type: str, term: str) -> DataFrame:
    """New entry list of one manifest section: every asset of that type in
    the manifest's workspace whose lower-cased name contains ``term``,
    ordered by asset id text, with the writer's defaults (existing and
    active true, libraries false).  The old list is replaced, not merged."""
    target = (manifest_files.filter(F.col("manifest_path") == manifest_path)
              .select("manifest_path", "workspace_id"))
    chosen = (names.filter((F.col("asset_type") == asset_type)
                           & F.lower(F.col("name")).contains(term.lower()))
              .join(target, "workspace_id")
              .select("manifest_path", "asset_id", "name"))
    ranked = ordinal(chosen, ["manifest_path"], ["asset_id"], "entry_pos")
    return ranked.select(
        "manifest_path", F.lit(asset_type).alias("asset_type"), "entry_pos", "asset_id", "name",
        F.lit(True).alias("is_existing"), F.lit(True).alias("is_active"), F.lit(False).alias("export_libraries"))


# Field names of a written entry, per section: name, id, then the three flags.
ENTRY_FIELDS = {
    "job": ("workflows", "job_name", "job_id"),
    "pipeline": ("pipelines", "pipeline_name", "pipeline_id"),
}


def replace_section_nodes(nodes: DataFrame, new_entries: DataFrame, asset_type: str) -> DataFrame:
    """Manifest nodes with one section's list swapped for ``new_entries``.
    The section keeps its place among the top-level keys (or goes last when
    it was absent); every other node is unchanged.  Job ids that are all
    digits are written as integers."""
    section, name_key, id_key = ENTRY_FIELDS[asset_type]
    k = F.col("keys")
    ok = nodes.filter(F.col("kind") != "error")
    top = (ok.filter(F.size(k) == 1)
           .groupBy("manifest_path", "workspace_id")
           .agg(F.max(F.when(F.get(k, 0) == section, F.get(F.col("pos"), 0))).alias("_at"),
                F.max(F.get(F.col("pos"), 0)).alias("_last")))
    slot = top.select("manifest_path", "workspace_id",
                      F.coalesce(F.col("_at"), F.coalesce(F.col("_last") + 1, F.lit(0))).alias("_s"))
    kept = ok.filter(~F.coalesce(F.get(k, 0) == section, F.lit(False)) | (F.size(k) == 0))
    header = slot.select("manifest_path", "workspace_id", F.array("_s").alias("pos"),
                         F.array(F.lit(section)).alias("keys"), F.lit("list").alias("kind"),
                         F.lit(None).cast("string").alias("value"))
    e = new_entries.join(slot, "manifest_path")
    item_pos = F.array("_s", "entry_pos")
    item_keys = F.array(F.lit(section), F.lit("[]"))
    is_int = (F.lit(asset_type == "job")) & F.col("asset_id").rlike(r"^[0-9]+$")
    fields = [
        (0, name_key, F.when(F.col("name").isNull(), "null").otherwise("str"), F.col("name")),
        (1, id_key, F.when(is_int, "int").otherwise("str"), F.col("asset_id")),
        (2, "is_existing", F.lit("bool"), F.lower(F.col("is_existing").cast("string"))),
        (3, "is_active", F.lit("bool"), F.lower(F.col("is_active").cast("string"))),
        (4, "export_libraries", F.lit("bool"), F.lower(F.col("export_libraries").cast("string"))),
    ]
    items = e.select("manifest_path", "workspace_id", item_pos.alias("pos"), item_keys.alias("keys"),
                     F.lit("map").alias("kind"), F.lit(None).cast("string").alias("value"))
    parts = [kept.select("manifest_path", "workspace_id", "pos", "keys", "kind", "value"), header, items]
    for i, key, kind, value in fields:
        parts.append(e.select("manifest_path", "workspace_id", F.concat(item_pos, F.array(F.lit(i))).alias("pos"),
                              F.concat(item_keys, F.array(F.lit(key))).alias("keys"), kind.alias("kind"),
                              value.alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
