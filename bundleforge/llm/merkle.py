"""Merkle trees over a grouped dataset, with proofs for single rows.

Each group of rows (a source, say) has its own tree and the roots of all groups
form one more.  A tree is a log: every node is appended when its last
descendant is, so it lies after its whole subtree.  Where a node lies then
follows from the number of leaves alone, by adding up subtree sizes, and no
links between nodes are stored.  Builders take aligned blocks of leaves, append
the nodes above them independently and leave one node each to the next round.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bundleforge.operators.ordering import ordinal
from bundleforge.session import materialize, ship_package

FANOUT = 16
LEVELS_PER_BLOCK = 3
BLOCK = FANOUT ** LEVELS_PER_BLOCK
HEX = 64  # digits of one digest
PATH = "array<struct<left:string,right:string>>"


def field_digest(*fields: F.Column) -> F.Column:
    """SHA-256 (lowercase hex) of the fields, each written as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)).cast("binary"), 256)


def digest_of(children: str) -> str:
    return sha256(children.encode("ascii")).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def position(level: int, index: int, leaves: int) -> int:
    """Where the ``index``-th node of ``level`` lies in the log of a tree of ``leaves`` leaves (all from 0).

    Before its first leaf lie all earlier leaves and every node complete by then;
    then comes its own subtree, which it ends.
    """
    first = index * FANOUT ** level
    own = min(leaves - first, FANOUT ** level)
    return sum(first // FANOUT ** k - (-own // FANOUT ** k) for k in range(level + 1)) + sum(
        first // FANOUT ** k for k in range(level + 1, height(leaves) + 1)) - 1


def append_nodes(leaves: list[str], levels: int) -> list[str]:
    """The log over ``leaves``: each node follows as soon as its run of children is complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def append(level: int, digest: str) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if level < levels and len(waiting[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        children = "".join(waiting[level])
        waiting[level].clear()
        append(level + 1, digest_of(children))

    for leaf in leaves:
        append(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def block_levels(leaves: int) -> int:
    """Levels that one builder appends in a tree of ``leaves`` leaves."""
    return min(height(leaves), LEVELS_PER_BLOCK)


class SiblingReader:
    """Finds the siblings on the way up from the leaves of one block, by their positions in its log."""

    def __init__(self, log: bytes, block: int, leaves: int):
        digests, self.levels = log.hex(), block_levels(leaves)
        own = min(leaves - block * BLOCK, BLOCK)
        self.runs = []
        for level in range(self.levels):
            nodes = -(-own // FANOUT ** level)
            at = [HEX * position(level, i, own) for i in range(nodes)]
            self.runs.append(["".join(digests[p:p + HEX] for p in at[i:i + FANOUT]) for i in range(0, nodes, FANOUT)])

    def path(self, leaf: int) -> list[tuple[str, str]]:
        """The digests left and right of the node on each level, from ``leaf`` (its number in the block) up."""
        sides = []
        for runs in self.runs:
            leaf, place = divmod(leaf, FANOUT)
            sides.append((runs[leaf][:HEX * place], runs[leaf][HEX * (place + 1):]))
        return sides


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that ``leaf`` and the siblings on its path lead to."""
    return reduce(lambda digest, sides: digest_of(sides[0] + digest + sides[1]), path, leaf)


def append_blocks(nodes: DataFrame) -> DataFrame:
    """Build each aligned block of ``nodes`` (``tree``, ``i``, ``n`` nodes in that tree, ``digest``):
    one row ``tree``, ``block``, ``n``, ``log`` (32 bytes per node)."""
    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("i")
        n = block["n"][0].as_py()
        log = append_nodes(block["digest"].to_pylist(), block_levels(n))
        return pa.table({"tree": block["tree"][:1], "block": block["block"][:1], "n": block["n"][:1],
                         "log": pa.array([bytes.fromhex("".join(log))])})

    blocks = nodes.select("tree", F.expr(f"i div {BLOCK}").alias("block"), "i", "n", "digest")
    return blocks.groupBy("tree", "block").applyInArrow(build, "tree long, block long, n long, log binary")


def build_trees(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of every round, lowest first, and each ``tree``'s root ``digest``."""
    top = F.lower(F.hex(F.expr("substring(log, -32)")))
    rounds, roots = [], []
    while True:
        blocks = materialize(append_blocks(nodes))
        rounds.append(blocks)
        roots.append(blocks.filter(F.col("n") <= BLOCK).select("tree", top.alias("digest")))
        higher = blocks.filter(F.col("n") > BLOCK)
        if higher.isEmpty():
            return rounds, reduce(DataFrame.unionByName, roots)
        nodes = higher.select("tree", F.col("block").alias("i"), F.ceil(F.col("n") / BLOCK).alias("n"), top.alias("digest"))


def paths_below(blocks: DataFrame) -> DataFrame:
    """``tree``, ``i`` and ``above`` (the path to the root) of every leaf of ``blocks``, which hold the path of their top."""
    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                reader = SiblingReader(row["log"], row["block"], row["n"])
                upper = [(s["left"], s["right"]) for s in row["above"]]
                first, end = row["block"] * BLOCK, min(row["n"], (row["block"] + 1) * BLOCK)
                for start in range(first, end, 256):
                    own = range(start, min(end, start + 256))
                    paths = [[{"left": a, "right": b} for a, b in reader.path(i - first) + upper] for i in own]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["tree"]] * len(own), pa.int64()), pa.array(own, pa.int64()),
                         pa.array(paths, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))],
                        ["tree", "i", "above"])

    return blocks.mapInArrow(read, f"tree long, i long, above {PATH}")


def with_paths(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest blocks with the path ``above`` each; ``tops`` has ``tree`` and the path ``above`` its root."""
    known = None
    for blocks in reversed(rounds):
        found = blocks.filter(F.col("n") <= BLOCK).join(tops, "tree")
        if known is not None:
            lower = known.withColumnRenamed("i", "block")
            found = found.unionByName(blocks.filter(F.col("n") > BLOCK).join(lower, ["tree", "block"]))
        found = materialize(found)
        known = paths_below(found) if blocks is not rounds[0] else None
    return found


@dataclass
class DatasetManifest:
    """``rows``: the input with its place (``tree``, ``block``, ``i``) and its group's ``subroot``;
    ``blocks``: the logs over them with the path ``above`` each; ``root``: one digest for all, None without rows."""

    rows: DataFrame
    blocks: DataFrame
    root: str | None


def build_manifest(rows: DataFrame, group_col: str, order_col: str, digest_col: str) -> DatasetManifest:
    """Build a tree per value of ``group_col`` and one over their roots.

    Leaves are the digests in ``digest_col``, ordered by ``order_col`` and, where
    that repeats or is null (first), by digest; groups are ordered by value, null
    first.  Every row is a leaf, repeated ones too.  All other columns stay.
    """
    ship_package(rows.sparkSession)
    numbered = ordinal(materialize(rows), [group_col], [order_col, digest_col], "i", "long")
    groups = numbered.groupBy(F.col(group_col).alias("_group")).agg(F.count("*").alias("n"))
    groups = materialize(ordinal(groups, [], ["_group"], "tree", "long"))
    placed = materialize(numbered.join(groups, numbered[group_col].eqNullSafe(groups["_group"])).drop("_group"))
    rounds, roots = build_trees(placed.select("tree", "i", "n", F.col(digest_col).alias("digest")))
    trees = groups.count()
    upper, top = build_trees(roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("i"),
                                          F.lit(trees).cast("long").alias("n"), "digest"))
    root = top.first()
    nothing_above = top.select("tree", F.array().cast(PATH).alias("above"))
    tops = paths_below(with_paths(upper, nothing_above)).select(F.col("i").alias("tree"), "above")
    blocks = with_paths(rounds, tops)
    subroots = roots.select("tree", F.col("digest").alias("subroot"))
    return DatasetManifest(placed.join(subroots, "tree").withColumn("block", F.expr(f"i div {BLOCK}")),
                           blocks, root["digest"] if root else None)


def proofs(manifest: DatasetManifest, wanted: F.Column) -> DataFrame:
    """The rows that ``wanted`` selects, each with the ``path`` of siblings from its leaf to the root."""
    rows = manifest.rows.filter(wanted)
    touched = manifest.blocks.join(rows.select("tree", "block").distinct(), ["tree", "block"], "left_semi")
    return rows.join(paths_below(touched).withColumnRenamed("above", "path"), ["tree", "i"])


def check_rows(manifest: DatasetManifest, claimed_col: str) -> DataFrame:
    """Check every row's digest in ``claimed_col`` against the root, by its proof.

    Adds ``proof_sha256`` (the digest of all siblings on the path, level by level),
    ``folded_root`` (where the claimed digest leads) and ``verified``.  A null
    claim leads nowhere and isn't verified.
    """
    rows = manifest.rows.drop("n")
    schema = StructType([*rows.schema, StructField("proof_sha256", StringType()), StructField("folded_root", StringType())])

    def check(rows: pa.Table, block: pa.Table) -> pa.Table:
        [own] = block.to_pylist()
        reader = SiblingReader(own["log"], own["block"], own["n"])
        upper = [(s["left"], s["right"]) for s in own["above"]]
        above = "".join(left + right for left, right in upper)
        siblings, folded = [], []
        for i, claim in zip(rows["i"].to_pylist(), rows[claimed_col].to_pylist(), strict=True):
            path = reader.path(i % BLOCK)
            siblings.append(digest_of("".join(left + right for left, right in path) + above))
            folded.append(None if claim is None else fold(claim, path + upper))
        return (rows.append_column("proof_sha256", pa.array(siblings, pa.string()))
                .append_column("folded_root", pa.array(folded, pa.string())))

    checked = rows.groupBy("tree", "block").cogroup(manifest.blocks.groupBy("tree", "block")).applyInArrow(check, schema)
    return checked.withColumn("root", F.lit(manifest.root).cast("string")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
