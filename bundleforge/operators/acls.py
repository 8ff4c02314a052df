"""Access lists: one principal and level per entry, and access per principal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRINCIPAL_FIELDS = ("user_name", "group_name", "service_principal_name")


def normalize_acls(acls: DataFrame) -> DataFrame:
    """Per access-list entry, in order: skip the group 'admins' (exact
    text), take the first permission's level and the first non-empty
    principal field; drop entries with none.  An asset with a kept entry
    whose permission list is empty or NULL is unreadable: it gives one error
    row and nothing else.  Repeated identical rows count once."""
    rows = acls.dropDuplicates()
    entries = (rows.select("workspace_id", "asset_type", "asset_id",
                           F.posexplode("access_control_list").alias("acl_pos", "e"))
               .filter(~F.col("e.group_name").eqNullSafe("admins")))

    def nonempty(f):
        c = F.col(f"e.{f}")
        return c.isNotNull() & (c != "")

    principal_type = F.coalesce(*[F.when(nonempty(f), F.lit(f)) for f in PRINCIPAL_FIELDS])
    principal = F.coalesce(*[F.when(nonempty(f), F.col(f"e.{f}")) for f in PRINCIPAL_FIELDS])
    unreadable = F.coalesce(F.size("e.all_permissions"), F.lit(0)) <= 0
    entries = entries.select(
        "workspace_id", "asset_type", "asset_id", F.col("acl_pos").cast("int"),
        principal_type.alias("principal_type"), principal.alias("principal"),
        F.get(F.col("e.all_permissions"), 0)["permission_level"].alias("level"),
        unreadable.alias("_bad"))
    keys = ["workspace_id", "asset_type", "asset_id"]
    bad_assets = entries.filter("_bad").select(*keys).distinct()
    good = (entries.join(bad_assets, keys, "left_anti")
            .filter(F.col("principal").isNotNull())
            .select(*keys, "acl_pos", "principal_type", "principal", "level",
                    F.lit(None).cast("string").alias("error")))
    errors = bad_assets.select(*keys, F.lit(None).cast("int").alias("acl_pos"),
                               F.lit(None).cast("string").alias("principal_type"),
                               F.lit(None).cast("string").alias("principal"),
                               F.lit(None).cast("string").alias("level"),
                               F.lit("no_permission_level").alias("error"))
    return good.unionByName(errors)


def principal_access(permissions: DataFrame) -> DataFrame:
    """Per (principal, level, asset type): distinct assets and workspaces."""
    ok = permissions.filter(F.col("error").isNull())
    per_asset = ok.select("principal_type", "principal", "level", "asset_type", "workspace_id", "asset_id").distinct()
    return (per_asset.groupBy("principal_type", "principal", "level", "asset_type")
            .agg(F.count("*").cast("bigint").alias("n_assets"),
                 F.countDistinct("workspace_id").cast("bigint").alias("n_workspaces")))
