"""Export outcomes, transfers, bindings and readiness per workspace.

An asset fails at the first stage that applies (definition, permissions,
document, parse); one asset's failure never touches another, and failed
file copies never fail their asset.  Copy results are rows too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleforge.functions.paths import complete_path
from bundleforge.operators.ordering import top_k
from bundleforge.operators.staging import expected_document

ENTRY = ["manifest_path", "asset_type", "entry_pos"]


def export_outcomes(attached: DataFrame, exported: DataFrame, permissions: DataFrame, missing: DataFrame,
                    doc_nodes: DataFrame) -> DataFrame:
    """Success or the failing stage and message of every active entry."""
    acl_errors = (permissions.filter(F.col("error").isNotNull() & (F.col("asset_type") == "job"))
                  .select("workspace_id", "asset_type", "asset_id", F.col("error").alias("_acl_error")).distinct())
    missing_keys = missing.select("manifest_path", "asset_type", "asset_id", F.lit(True).alias("_missing")).distinct()
    parse_errors = (doc_nodes.filter(F.col("kind") == "error")
                    .select("workspace_id", "asset_type", "asset_id", "path", F.col("value").alias("_parse_error")))
    expected = (exported.select("manifest_path", "workspace_id", "asset_type", "asset_id",
                                expected_document().alias("path"))
                .join(parse_errors, ["workspace_id", "asset_type", "asset_id", "path"])
                .select("manifest_path", "asset_type", "asset_id", "_parse_error"))
    j = (attached.join(acl_errors, ["workspace_id", "asset_type", "asset_id"], "left")
         .join(missing_keys, ["manifest_path", "asset_type", "asset_id"], "left")
         .join(expected, ["manifest_path", "asset_type", "asset_id"], "left"))
    stage = (F.when(~F.col("found"), "definition")
             .when(F.col("_acl_error").isNotNull(), "permissions")
             .when(F.col("_missing").eqNullSafe(True), "document")
             .when(F.col("_parse_error").isNotNull(), "parse"))
    message = (F.when(~F.col("found"), F.col("reason"))
               .when(F.col("_acl_error").isNotNull(), F.col("_acl_error"))
               .when(F.col("_missing").eqNullSafe(True), F.lit(None).cast("string"))
               .when(F.col("_parse_error").isNotNull(), F.col("_parse_error")))
    return j.select("manifest_path", "workspace_id", "asset_type", "entry_pos", "asset_id", "status",
                    stage.isNull().alias("success"), stage.alias("failed_stage"), message.alias("error_message"))


def outcome_totals(outcomes: DataFrame) -> DataFrame:
    """Succeeded and failed entries per asset type."""
    return outcomes.groupBy("asset_type").agg(
        F.count_if("success").cast("bigint").alias("succeeded"),
        F.count_if(~F.col("success")).cast("bigint").alias("failed"))


def bindings(outcomes: DataFrame, exported: DataFrame) -> DataFrame:
    """Resource key to id bindings of successful existing jobs and of all
    successful pipelines."""
    ok = outcomes.filter(F.col("success") & ((F.col("asset_type") == "pipeline") | (F.col("status") == "Existing")))
    keys = exported.select("manifest_path", "asset_type", "asset_id", "resource_key")
    return (ok.join(keys, ["manifest_path", "asset_type", "asset_id"])
            .select("manifest_path", "workspace_id", "asset_type", F.col("resource_key").alias("job_key"),
                    F.col("asset_id").alias("job_id"))
            .dropDuplicates(["manifest_path", "asset_type", "job_id"]))


def workspace_readiness(active: DataFrame, attached: DataFrame, missing: DataFrame, unresolved: DataFrame,
                        outcomes: DataFrame) -> DataFrame:
    """Per workspace and asset type: active entries, missing definitions and
    documents, unresolved references of active assets, successes."""
    keys = ["workspace_id", "asset_type"]
    a = active.groupBy(*keys).agg(F.count("*").alias("active"))
    d = attached.groupBy(*keys).agg(F.count_if(~F.col("found")).alias("missing_definition"))
    m = missing.groupBy(*keys).agg(F.count("*").alias("missing_document"))
    assets = active.select("workspace_id", "asset_type", "asset_id").distinct()
    u = (unresolved.join(assets, ["workspace_id", "asset_type", "asset_id"], "left_semi")
         .select(*keys, "asset_id", "reference").distinct()
         .groupBy(*keys).agg(F.count("*").alias("unresolved")))
    s = outcomes.groupBy(*keys).agg(F.count_if("success").alias("succeeded"))
    out = a.join(d, keys, "left").join(m, keys, "left").join(u, keys, "left").join(s, keys, "left")
    return out.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                               ("active", "missing_definition", "missing_document", "unresolved", "succeeded")])


def resolve_transfers(plan: DataFrame, files: DataFrame, entries: DataFrame) -> DataFrame:
    """One transfer row per planned artifact.  It succeeds if ``files`` holds
    the content of its source.  An empty path, a destination that would escape
    the bundle, a missing file and one that couldn't be read are errors."""
    roots = entries.select("manifest_path", "start_path").distinct()
    stored = files.groupBy("workspace_id", F.col("path").alias("_source")).agg(
        F.max(F.col("content").isNotNull()).alias("_readable"))
    p = F.col("path")
    t = (plan.withColumn("_source", complete_path(p))
         .join(stored, ["workspace_id", "_source"], "left")
         .join(roots, "manifest_path", "left"))
    store = F.when(p.startswith("/Volume"), "volume").otherwise("workspace")
    error = (F.when(p.isNull() | ~p.rlike(r"\S"), "empty path")
             .when(F.col("dest_path").isNull(), "destination escapes the bundle")
             .when(F.col("_readable").isNull(), "source not found")
             .when(~F.col("_readable"), "source could not be read"))
    local = F.when(error.isNull(), F.concat(F.coalesce(F.col("start_path"), F.lit("")), F.col("dest_path")))
    return t.select("manifest_path", "workspace_id", "asset_type", "asset_id", "ord", "category", "type", "path",
                    "dest_path", store.alias("store"), error.isNull().alias("success"),
                    F.coalesce(local, F.lit("")).alias("local_path"), error.alias("error_message"))


def transfer_summary(transfers: DataFrame) -> DataFrame:
    """Per asset: total, succeeded, failed, counts by type and success rate
    in percent (0 when there is nothing to copy)."""
    keys = ["manifest_path", "asset_type", "asset_id"]
    by_type = (transfers.groupBy(*keys, "type").agg(F.count("*").alias("n"))
               .groupBy(*keys).agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("type", "n"))))
                                   .alias("by_type")))
    totals = transfers.groupBy(*keys).agg(F.count("*").alias("total"), F.count_if("success").alias("succeeded"))
    out = totals.join(by_type, keys)
    rate = F.coalesce(F.try_divide(F.col("succeeded") * 100.0, F.col("total")), F.lit(0.0))
    return out.select(*keys, F.col("total").cast("bigint"), F.col("succeeded").cast("bigint"),
                      (F.col("total") - F.col("succeeded")).cast("bigint").alias("failed"), "by_type",
                      F.round(rate, 2).alias("success_rate"))


def first_failures(transfers: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` failed artifacts of each pipeline, every failed
    artifact of each job."""
    failed = transfers.filter(~F.col("success"))
    jobs = failed.filter(F.col("asset_type") == "job").withColumn("rank", F.lit(None).cast("int"))
    pipes = top_k(failed.filter(F.col("asset_type") == "pipeline"), ["manifest_path", "asset_id"], ["ord"], n,
                  "rank", ["ord"])
    cols = ["manifest_path", "asset_type", "asset_id", "ord", "rank", "type", "path", "error_message"]
    return jobs.select(*cols).unionByName(pipes.select(*cols))
