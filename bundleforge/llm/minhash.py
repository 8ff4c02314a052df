"""Near duplicates by MinHash signatures that are compared only as far as needed.

Two signatures agree in each place with a chance equal to the similarity of the
sets behind them.  Sets that agree in a whole band of places are candidates.
Their signatures are compared batch by batch; after each, a candidate is dropped
once its similarity is too unlikely to reach the threshold, given the matches so
far.  What remains is compared exactly, on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from bundleforge.llm.batches import by_bytes
from bundleforge.operators.components import connected_components
from bundleforge.session import materialize, ship_package

# 32 bands of 5: of pairs with a similarity of 0.8, 3 in a million share no band.
BANDS, BAND_PLACES = 32, 5
PLACES = BANDS * BAND_PLACES
BATCH_PLACES = 32
ODD = np.uint64(0x9E3779B97F4A7C15)  # 2**64 over the golden ratio


class WordHashes(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * ODD
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, shingle_words: int, known: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct word shingles of ``text``.

    A-Z is lower-cased; words lie between ASCII white space.  A text with fewer
    words is one shingle; one without words, or null, has none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(shingle_words, len(words))
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        shingles = mixed(shingles) + hashes[i:i + len(shingles)]
    return np.unique(mixed(shingles))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``PLACES`` minima for each of the non-empty ``sets``."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    seeds = mixed(np.arange(1, PLACES + 1, dtype=np.uint64) * ODD)
    return np.stack([np.minimum.reduceat((values ^ seed) * (seed | np.uint64(1)), starts) for seed in seeds], axis=1)


def sketches(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, batch_bytes: int = 1 << 20) -> DataFrame:
    """``id``, ``text_hash``, ``n_shingles``, ``set_id`` (equal for equal sets), ``signature`` (16 bits a place) and ``bands``."""
    ship_package(docs.sparkSession)
    names = ["n_shingles", "set_id", "signature", "bands"]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in by_bytes(batches, "text", batch_bytes):
            if len(known) > 1 << 20:
                known.clear()
            sets = [shingle_set(t, shingle_words, known) for t in batch.column("text").to_pylist()]
            full = [i for i, s in enumerate(sets) if len(s)]
            columns = [[len(s) for s in sets], *([None] * len(sets) for _ in range(3))]
            if full:
                minima = signatures([sets[i] for i in full])
                keys = np.zeros((len(full), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for place in range(BAND_PLACES):
                    keys = mixed(keys) + minima[:, place::BAND_PLACES]
                kept = (minima >> np.uint64(16)).astype(np.uint16)
                for i, places, bands in zip(full, kept, mixed(keys).view(np.int64), strict=True):
                    columns[1][i] = xxhash.xxh3_128_digest(sets[i].tobytes())
                    columns[2][i] = places.tobytes()
                    columns[3][i] = bands
            types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), *map(pa.array, columns, types)], ["id", "text_hash", *names])

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    types = [LongType(), BinaryType(), BinaryType(), ArrayType(LongType())]
    return rows.mapInArrow(sketch, StructType([rows.schema["id"], rows.schema["text_hash"], *map(StructField, names, types)]))


def fewest_matches(compared: int, similarity: float, miss: float) -> int:
    """The matches in ``compared`` places from which on the chance of at least ``similarity`` is ``miss`` or more.

    Before any comparison all similarities are equally likely.  The chance is then
    that of as many or fewer hits in ``compared`` + 1 draws with ``similarity``."""
    chance = 0.0
    for matches in range(compared + 1):
        chance += comb(compared + 1, matches) * similarity ** matches * (1 - similarity) ** (compared + 1 - matches)
        if chance >= miss:
            return matches
    return compared


def needed_matches(similarity: float, miss: float) -> list[tuple[int, int]]:
    """After how many places to decide, and the matches that a pair then needs to go on."""
    return [(end, fewest_matches(end, similarity, miss)) for end in range(BATCH_PLACES, PLACES + 1, BATCH_PLACES)]


def not_ruled_out(left: np.ndarray, right: np.ndarray, alive: np.ndarray, needed: list[tuple[int, int]]) -> np.ndarray:
    """Those of the rows ``alive`` whose signatures agree often enough after every batch of places."""
    matches = np.zeros(len(right), np.int64)
    for end, least in needed:
        own = slice(end - BATCH_PLACES, end)
        other = left[alive, own] if len(left) == len(right) else left[:, own]
        matches[alive] += (other == right[alive, own]).sum(axis=1)
        alive = alive[matches[alive] >= least]
    return alive


def likely_pairs(pairs: DataFrame, nodes: DataFrame, similarity: float, miss: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that no batch of their signatures rules out."""
    needed = needed_matches(similarity, miss)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, PLACES)
                           for c in ("a_signature", "b_signature"))
            yield batch.select(["a", "b"]).take(pa.array(not_ruled_out(left, right, np.arange(batch.num_rows), needed)))

    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("signature").alias(f"{name}_signature"))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_signature", "b_signature").mapInArrow(
        compare, "a long, b long")


def member_sets(wanted: DataFrame, docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``node`` and ``members`` (its sorted shingle hashes) of the nodes ``wanted``, which name a document each."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in by_bytes(batches, "text", 1 << 20):
            if len(known) > 1 << 20:
                known.clear()
            sets = [shingle_set(t, shingle_words, known).view(np.int64) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "members"])

    texts = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"), F.col(text_col).alias("text")).join(
        wanted.select("node", "id", "text_hash"), F.col("_id").eqNullSafe(F.col("id")) & (F.col("_hash") == F.col("text_hash")))
    # Rows repeated as a whole name the same node.
    return texts.select("node", "text").mapInArrow(build, "node long, members array<long>").dropDuplicates(["node"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose full sets share at least ``percent`` of their union."""
    both = pairs.join(sets.withColumnsRenamed({"node": "a", "members": "a_members"}), "a").join(
        sets.withColumnsRenamed({"node": "b", "members": "b_members"}), "b")
    shared = F.size(F.array_intersect("a_members", "b_members"))
    union = F.size("a_members") + F.size("b_members") - shared
    return both.filter(100 * shared.cast("long") >= percent * union.cast("long")).select("a", "b")


def links_between_groups(clusters: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int, miss: float,
                         block_shingles: int = 1 << 20) -> DataFrame:
    """Links ``a``, ``b`` between nodes of one cluster that join its groups exactly as all links would.

    ``clusters`` has ``leader``, ``node`` and ``group``.  Within a cluster, the nodes
    outside its largest group are compared with all others.  Both sides are dealt
    into blocks of about ``block_shingles``, so no task holds a whole cluster. Groups that
    a block has joined need no more links there, so it returns fewer links than it has groups."""
    needed = needed_matches(percent / 100, miss)

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        asked = block["asked"].to_numpy(zero_copy_only=False)
        node, group = block["node"].to_numpy(), block["group"].to_numpy().copy()
        signature = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint16).reshape(-1, PLACES)
        members = [m.values.to_numpy() for m in block["members"]]
        others = np.flatnonzero(~asked)
        found = []
        for row in np.flatnonzero(asked):
            likely = not_ruled_out(signature[row:row + 1], signature, others[group[others] != group[row]], needed)
            if not len(likely):
                continue
            own, sizes = np.sort(members[row]), np.array([len(members[i]) for i in likely])
            values = np.concatenate([members[i] for i in likely])
            hits = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
            shared = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
            for i in likely[100 * shared >= percent * (len(own) + sizes - shared)]:
                if group[i] != group[row]:
                    found.append((node[row], node[i]))
                    group[group == group[i]] = group[row]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    def blocks(shingles: str) -> F.Column:
        return F.expr(f"1 + {shingles} div {block_shingles}")

    sized = clusters.join(nodes.select("node", "n_shingles"), "node")
    by_group = sized.groupBy("leader", "group").agg(F.sum("n_shingles").alias("own"), F.count("*").alias("n"))
    mixed_clusters = by_group.groupBy("leader").agg(
        F.max_by("group", F.struct("n", "group")).alias("main"), F.count("*").alias("groups"),
        blocks("sum(own)").alias("wide"), blocks("(sum(own) - max_by(own, struct(n, group)))").alias("high")).filter("groups > 1")
    rows = clusters.join(mixed_clusters, "leader")
    spread = F.xxhash64("node")
    asked = rows.filter(F.col("group") != F.col("main")).select(
        "leader", "node", "group", F.lit(True).alias("asked"), F.pmod(spread, "high").alias("i"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("wide") - 1)).alias("j"))
    others = rows.select("leader", "node", "group", F.lit(False).alias("asked"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("high") - 1)).alias("i"), F.pmod(spread, "wide").alias("j"))
    whole = asked.unionByName(others).join(nodes.select("node", "signature"), "node").join(sets, "node")
    return whole.groupBy("leader", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """Group documents whose sets of word shingles share at least ``percent`` of their union, directly or through others.

    One row per row of ``docs``: ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id reachable) and ``kept`` (whether that is its own).  Documents
    without words are linked with nothing.  ``miss`` is the chance at which a
    batch of signatures rules a pair out.

    Equal sets are one node.  A large group of near copies shares its bands, and
    its pairs would grow with its square.  So the members of each band are first
    compared with one leader, the member that shares the most bands with others, as
    the text that the others were made from does.  After that, only members that
    are still in different groups are compared with each other.
    """
    known = materialize(sketches(docs, id_col, text_col, shingle_words))
    nodes = materialize(known.filter("n_shingles > 0").dropDuplicates(["set_id"])
                        .withColumn("node", F.monotonically_increasing_id()))
    postings = nodes.select("node", F.explode("bands").alias("band"))
    crowded = postings.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    lists = materialize(postings.join(crowded, "band"))
    weights = materialize(lists.groupBy("node").agg(F.sum("n").alias("weight")))
    leaders = lists.join(weights, "node").groupBy("band").agg(F.max(F.struct("weight", "node"))["node"].alias("leader"))
    clusters = materialize(lists.join(leaders, "band").select("leader", "node").distinct())
    sets = materialize(member_sets(nodes.join(lists.select("node").distinct(), "node", "left_semi"), docs, id_col, text_col, shingle_words))

    stars = clusters.filter("leader != node").select(F.col("leader").alias("a"), F.col("node").alias("b"))
    links = materialize(confirmed(likely_pairs(stars, nodes, percent / 100, miss), sets, percent))
    # Until all links are known, a node belongs to the weightiest leader that it is linked to; leaders, to themselves.
    joined = links.join(weights.withColumnRenamed("node", "a"), "a")
    own = joined.select(F.col("b").alias("node"), F.struct(F.lit(0).alias("self"), "weight", F.col("a").alias("group")).alias("best")).unionByName(
        joined.select(F.col("a").alias("node"), F.struct(F.lit(1).alias("self"), "weight", F.col("a").alias("group")).alias("best")))
    groups = own.groupBy("node").agg(F.max("best")["group"].alias("component"))
    grouped = clusters.join(groups, "node", "left").select("leader", "node", F.coalesce("component", "node").alias("group"))
    more = links_between_groups(grouped, nodes, sets, percent, miss)
    groups = connected_components(links.unionByName(more), "a", "b")

    distinct = known.filter("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("first")).join(nodes.select("set_id", "node"), "set_id")
    placed = distinct.join(groups, "node", "left").select("set_id", "first", F.coalesce("component", "node").alias("group"))
    smallest = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "group").select("set_id", "component_id")
    component = F.coalesce("component_id", "id")
    return known.join(named, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
