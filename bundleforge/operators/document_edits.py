"""Edits of whole documents, each held in one row.

A document's nodes are an array in the row, beside what its export needs to know:
the asset's permissions and its path map.  Every edit is an array expression over
the row, so a document is read, edited and written where it lies, and no node is
shuffled or joined by itself.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bundleforge.operators.documents import PROTECTED_KEYS, substitute
from bundleforge.session import ship_package
from bundleforge.sources.rules import Rule
from bundleforge.sources.writers import build_tree, dump_document
from bundleforge.sources.yaml_nodes import NODES_AT_ONCE, nodes_of, tree_nodes

NODE = "struct<pos:array<int>,keys:array<string>,kind:string,value:string,key_kind:string>"
NODE_FIELDS = [pa.field("pos", pa.list_(pa.int32())), pa.field("keys", pa.list_(pa.string())),
               *(pa.field(name, pa.string()) for name in ("kind", "value", "key_kind"))]
JOB_SLOTS = [["tasks", "[]", "notebook_task", "notebook_path"], ["tasks", "[]", "spark_python_task", "python_file"],
             ["tasks", "[]", "sql_task", "file", "path"], ["tasks", "[]", "libraries", "[]", "whl"],
             ["environments", "[]", "spec", "dependencies", "[]"]]


def node_batches(batches: Iterator[pa.RecordBatch], text_col: str, as_json: bool) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with ``nodes`` in place of the text, in parts of about ``NODES_AT_ONCE`` nodes."""
    for batch in batches:
        kept = [c for c in batch.schema.names if c != text_col]
        start, found, ends, unread = 0, [], [0], []
        for end, text in enumerate(batch.column(text_col), 1):
            nodes = list(tree_nodes(json.loads(text.as_py())) if as_json else nodes_of(text.as_py() or ""))
            unread.append(nodes[0][2] == "error")
            found += [] if unread[-1] else nodes
            ends.append(len(found))
            if len(found) >= NODES_AT_ONCE or end == batch.num_rows:
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), _node_lists(found, ends, unread)], [*kept, "nodes"])
                start, found, ends, unread = end, [], [0], []


def _node_lists(nodes: list[tuple], ends: list[int], unread: list[bool]) -> pa.Array:
    """``nodes`` as one list per document, cut at ``ends``; null for documents that are ``unread``."""
    columns = zip(*nodes) if nodes else [()] * len(NODE_FIELDS)
    values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, NODE_FIELDS, strict=True)], fields=NODE_FIELDS)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=pa.array(unread, pa.bool_()))


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with the YAML ``text`` in place of their ``nodes``.

    One document at a time becomes Python objects, which take many times its size."""
    for batch in batches:
        kept = [c for c in batch.schema.names if c != "nodes"]
        texts = [dump_document(build_tree([tuple(n.values()) for n in nodes.as_py()]), asset_type == "job")
                 for nodes, asset_type in zip(batch.column("nodes"), batch.column("asset_type").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])


def read_nodes(texts: DataFrame, text_col: str = "text", as_json: bool = False) -> DataFrame:
    """``texts`` with ``nodes`` in place of the YAML (or JSON) text, in document order; null where it can't be read."""
    ship_package(texts.sparkSession)
    kept = [c for c in texts.columns if c != text_col]
    schema = StructType([*(texts.schema[c] for c in kept), *StructType.fromDDL(f"nodes array<{NODE}>")])
    return texts.select(*kept, text_col).mapInArrow(lambda batches: node_batches(batches, text_col, as_json), schema)


def write_text(docs: DataFrame) -> DataFrame:
    """``docs`` with the YAML ``text`` of their ``nodes`` in place of these; ``asset_type`` decides the style."""
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c != "nodes"]
    return docs.filter(F.col("nodes").isNotNull()).select(*kept, "nodes").mapInArrow(
        text_batches, StructType([*(docs.schema[c] for c in kept), StructField("text", StringType())]))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once, also where ``use`` needs it for every node."""
    return F.get(F.transform(F.array(value), use), 0)


def under(node: Column, *path: str | None, size: int | None = None) -> Column:
    """Whether the node's keys start with ``path``, where None is any map key, and are ``size`` long, if given."""
    keys = node["keys"]
    tests = [F.get(keys, i) != "[]" if key is None else F.get(keys, i) == key for i, key in enumerate(path)]
    if size is not None:
        tests.append(F.size(keys) == size)
    return F.coalesce(reduce(Column.__and__, tests), F.lit(False))


def new_node(pos: Column, keys: Column, kind: Column | str, value: Column | None = None) -> Column:
    return F.struct(pos.alias("pos"), keys.alias("keys"), (F.lit(kind) if isinstance(kind, str) else kind).alias("kind"),
                    (F.lit(None) if value is None else value).cast("string").alias("value"), F.lit("str").alias("key_kind")).cast(NODE)


def with_permissions(nodes: Column, section: str, permissions: Column) -> Column:
    """``nodes`` with ``permissions`` (``principal_type``, ``principal``, ``level``) in each asset's body.

    Jobs get the list only where they have none, even an empty one; pipelines get
    it only if it has entries, in place of one they have."""
    return bound(nodes, lambda own: _with_permissions(own, section, permissions))


def _with_permissions(nodes: Column, section: str, permissions: Column) -> Column:
    bodies = F.filter(nodes, lambda n: under(n, "resources", section, None, size=3) & (n["kind"] == "map"))

    def place(body: Column) -> Column:
        return bound(F.filter(nodes, lambda n: under(n, "resources", section, None, size=4) & (F.slice(n["pos"], 1, 3) == body["pos"])),
                     lambda children: place_among(children, body))

    def place_among(children: Column, body: Column) -> Column:
        own = F.filter(children, lambda n: F.get(n["keys"], 3) == "permissions")
        last = F.array_max(F.transform(children, lambda n: F.get(n["pos"], 3)))
        return F.struct(body["pos"].alias("pos"), body["keys"].alias("keys"), (F.size(own) > 0).alias("has"),
                        F.coalesce(F.get(F.get(own, 0)["pos"], 3), last + 1, F.lit(0)).alias("at"))

    places = F.filter(F.transform(bodies, place), lambda p: ~p["has"] if section == "jobs" else F.size(permissions) > 0)

    def without_own(places: Column) -> Column:
        replaced = F.transform(F.filter(places, lambda p: p["has"]), lambda p: F.concat(p["pos"], F.array(p["at"])))
        return bound(replaced, lambda gone: F.when(F.size(gone) == 0, nodes).otherwise(
            F.filter(nodes, lambda n: ~F.array_contains(gone, F.slice(n["pos"], 1, 4)))))

    def listed(p: Column) -> Column:
        pos, keys = F.concat(p["pos"], F.array(p["at"])), F.concat(p["keys"], F.array(F.lit("permissions")))

        def entry(who: Column, i: Column) -> Column:
            own_pos, own_keys = F.concat(pos, F.array(i)), F.concat(keys, F.array(F.lit("[]")))
            level = F.when(who["level"].isNull(), "null").otherwise("str")
            return F.array(new_node(own_pos, own_keys, "map"),
                           new_node(F.concat(own_pos, F.array(F.lit(0))), F.concat(own_keys, F.array(who["principal_type"])), "str", who["principal"]),
                           new_node(F.concat(own_pos, F.array(F.lit(1))), F.concat(own_keys, F.array(F.lit("level"))), level, who["level"]))

        return F.concat(F.array(new_node(pos, keys, "list")), F.flatten(F.transform(permissions, entry)))

    return bound(places, lambda found: F.concat(without_own(found), F.flatten(F.transform(found, listed))))


def each_value(nodes: Column, edit: Callable[[Column], tuple[Column, Column]]) -> Column:
    """``nodes`` with the kind and value that ``edit`` gives for each."""
    def changed(n: Column) -> Column:
        kind, value = edit(n)
        return n.withField("kind", kind).withField("value", value)

    return F.transform(nodes, changed)


def with_value_rules(nodes: Column, rules: tuple[Rule, ...]) -> Column:
    """String values after the literal ``rules``, but for those below a key that names a file."""
    protected = F.array(*map(F.lit, PROTECTED_KEYS))
    return each_value(nodes, lambda n: (n["kind"], F.when((n["kind"] == "str") & ~F.arrays_overlap(n["keys"], protected),
                                                          substitute(n["value"], rules)).otherwise(n["value"])))


def without_nulls(nodes: Column, section: str) -> Column:
    """Nulls as text: ``null`` everywhere in jobs, ``none`` for map values of pipelines."""
    def edit(n: Column) -> tuple[Column, Column]:
        map_value = F.coalesce(F.get(n["keys"], F.size(n["keys"]) - 1) != "[]", F.lit(False))
        null = (n["kind"] == "null") & (F.lit(True) if section == "jobs" else map_value)
        return F.when(null, "str").otherwise(n["kind"]), F.when(null, "null" if section == "jobs" else "none").otherwise(n["value"])

    return each_value(nodes, edit)


def with_new_paths(nodes: Column, section: str, path_map: Column) -> Column:
    """String values that are a key of ``path_map`` replaced by its value; in jobs, only in places for paths."""
    def edit(n: Column) -> tuple[Column, Column]:
        slot = F.lit(True) if section == "pipelines" else under(n, "resources", section, None) & F.array_contains(
            F.array(*(F.array(*map(F.lit, s)) for s in JOB_SLOTS)), F.slice(n["keys"], F.lit(4), F.greatest(F.size(n["keys"]) - 3, F.lit(0))))
        return n["kind"], F.when((n["kind"] == "str") & slot, F.coalesce(F.try_element_at(path_map, n["value"]), n["value"])).otherwise(n["value"])

    return each_value(nodes, edit)


def with_cluster_confs(nodes: Column, rules: tuple[Rule, ...]) -> Column:
    """Each cluster's ``spark_conf`` after the first rule whose search key it has: that key goes, and the
    target key gets the template, in which ``{existing_value}`` stands for its value so far, or ``auto``."""
    return bound(nodes, lambda own: _with_cluster_confs(own, rules)) if rules else nodes


def _with_cluster_confs(nodes: Column, rules: tuple[Rule, ...]) -> Column:
    known = F.array(*(F.struct(F.lit(r.search).alias("search"), F.lit(r.target_key).cast("string").alias("target"),
                               F.lit(r.replacement).alias("template")) for r in rules))
    place = ("resources", "jobs", None, "job_clusters", "[]", "new_cluster", "spark_conf")
    entry_key = lambda n: F.get(n["keys"], 7)

    def confs(n: Column) -> Column:
        return bound(F.filter(nodes, lambda e: under(e, *place, size=8) & (F.slice(e["pos"], 1, 7) == n["pos"])),
                     lambda entries: with_rule(n, entries))

    def with_rule(n: Column, entries: Column) -> Column:
        keys = F.transform(entries, entry_key)
        return F.struct(n["pos"].alias("pos"), n["keys"].alias("keys"), entries.alias("entries"),
                        F.get(F.filter(known, lambda r: F.array_contains(keys, r["search"])), 0).alias("rule"))

    maps = F.filter(F.transform(F.filter(nodes, lambda n: under(n, *place, size=7) & (n["kind"] == "map")), confs),
                    lambda m: m["rule"].isNotNull())

    def rewritten(m: Column) -> Column:
        rule = m["rule"]
        target = F.get(F.filter(m["entries"], lambda e: entry_key(e) == rule["target"]), 0)
        existing = F.when(rule["search"] == rule["target"], F.lit("auto")).otherwise(F.coalesce(target["value"], F.lit("auto")))
        value = F.replace(rule["template"], F.lit("{existing_value}"), existing)
        left = F.filter(m["entries"], lambda e: entry_key(e) != rule["search"])
        # An entry that keeps its value keeps its type.
        changed = F.transform(left, lambda e: F.when((entry_key(e) == rule["target"]) & ~e["value"].eqNullSafe(value),
                                                     e.withField("kind", F.lit("str")).withField("value", value)).otherwise(e))
        added = F.concat(changed, F.array(new_node(m["pos"], F.concat(m["keys"], F.array(rule["target"])), "str", value)))
        entries = F.when(F.exists(left, lambda e: entry_key(e) == rule["target"]), changed).otherwise(added)
        return F.transform(entries, lambda e, i: e.withField("pos", F.concat(m["pos"], F.array(i))))

    def replaced(maps: Column) -> Column:
        kept = bound(F.transform(maps, lambda m: m["pos"]), lambda places: F.filter(
            nodes, lambda n: (F.size(n["pos"]) <= 7) | ~F.array_contains(places, F.slice(n["pos"], 1, 7))))
        return F.concat(kept, F.flatten(F.transform(maps, rewritten)))

    return bound(maps, lambda found: F.when(F.size(found) == 0, nodes).otherwise(replaced(found)))


def without_pause_status(nodes: Column) -> Column:
    return F.filter(nodes, lambda n: ~under(n, "resources", "jobs", None, "schedule", "pause_status"))


def edit_jobs(docs: DataFrame, value_rules: tuple[Rule, ...], conf_rules: tuple[Rule, ...]) -> DataFrame:
    """Job documents as their export rewrites them, in this order: pause status, permissions, value rules, nulls, paths, cluster confs.

    ``docs`` has ``nodes``, ``permissions`` and ``path_map``."""
    steps = [without_pause_status, lambda n: with_permissions(n, "jobs", F.col("permissions")), lambda n: with_value_rules(n, value_rules),
             lambda n: without_nulls(n, "jobs"), lambda n: with_new_paths(n, "jobs", F.col("path_map")),
             lambda n: with_cluster_confs(n, conf_rules)]
    return reduce(lambda done, step: done.withColumn("nodes", step(F.col("nodes"))), steps, docs)


def edit_flows(docs: DataFrame, value_rules: tuple[Rule, ...]) -> DataFrame:
    """Pipeline documents as their export rewrites them: permissions, value rules, nulls, then the path map."""
    steps = [lambda n: with_permissions(n, "pipelines", F.col("permissions")), lambda n: with_value_rules(n, value_rules),
             lambda n: without_nulls(n, "pipelines"), lambda n: with_new_paths(n, "pipelines", F.col("path_map"))]
    return reduce(lambda done, step: done.withColumn("nodes", step(F.col("nodes"))), steps, docs)


def with_glob_lists(nodes: Column) -> Column:
    """Pipeline ``nodes`` whose globs name a list of patterns by ``include``, instead of ``include_list`` beside it."""
    glob = ("resources", "pipelines", None, "libraries", "[]", "glob")
    found = F.transform(F.filter(nodes, lambda n: under(n, *glob, "include_list", size=7)), lambda n: F.slice(n["pos"], 1, 6))
    left = bound(found, lambda lists: F.filter(
        nodes, lambda n: ~(under(n, *glob, "include", size=7) & F.array_contains(lists, F.slice(n["pos"], 1, 6)))))
    rest = lambda keys: F.slice(keys, F.lit(8), F.greatest(F.size(keys) - 7, F.lit(0)))
    return F.transform(left, lambda n: F.when(under(n, *glob, "include_list"), n.withField(
        "keys", F.concat(F.slice(n["keys"], 1, 6), F.array(F.lit("include")), rest(n["keys"])))).otherwise(n))


def is_notebook_path(node: Column) -> Column:
    """Whether the node names the notebook of a job's task or of a pipeline."""
    return (under(node, "resources", "jobs", None, "tasks", "[]", "notebook_task", "notebook_path", size=7)
            | under(node, "resources", "pipelines", None, "libraries", "[]", "notebook", "path", size=7))
