"""Exact and near duplicates against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from bundleforge.llm.exact_dedup import exact_duplicates, name_values
from bundleforge.llm.simhash import POSTING_KEYS, fingerprint, links_by_midpoint, near_duplicates, near_links
from bundleforge.operators.components import connected_components


def groups_of(nodes, links):
    """The smallest node reachable from each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_equal_texts_share_one_identity(spark):
    chance = random.Random(1)
    texts = ["".join(chance.choices("ab", k=chance.randint(0, 6))) * chance.choice([1, 1, 7, 60]) for _ in range(400)]
    rows = [*enumerate(texts), *((1000 + i, "the same hot text, longer than a block") for i in range(300)), (2000, None), (2001, "é" * 40),
            (2001, "another text under one id"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, name string")
    found = exact_duplicates(docs, block_bytes=16).collect()
    assert len(found) == len(rows)
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    for r in found:
        group = groups[r["text_sha256"]]
        keep = max((i for i in group if i is not None), default=None)
        assert r["doc_id"] in group
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(group), r["doc_id"] == keep)
    assert exact_duplicates(docs.filter("doc_id < 0")).count() == 0


def test_names_follow_values(spark):
    rows = [(i, i % 7 if i % 3 else None, "hot" if i % 2 else str(i % 50)) for i in range(3000)]
    named = name_values(spark.createDataFrame(rows, "id long, a int, b string"), ["a", "b"], rows_per_bucket=100).collect()
    by_name, by_value = defaultdict(set), defaultdict(set)
    for r in named:
        value = rows[r["id"]][1:]
        by_name[r["name"]].add(value)
        by_value[value].add(r["name"])
    assert len(named) == len(rows)
    assert all(len(v) == 1 for v in [*by_name.values(), *by_value.values()])


def plain_fingerprint(text):
    words = text.encode().lower().split() if text.isascii() else text.encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


@pytest.mark.parametrize("text", ["", " \n", "One", "one two", "One two\tTHREE", "a b c d a b c d", "é ü ß 漢字 é ü ß", "x " * 999])
def test_fingerprints(text):
    assert fingerprint(text, at_once=4) == plain_fingerprint(text)


def near_values(seed):
    chance = random.Random(seed)
    centre = chance.getrandbits(64)
    values = {centre ^ sum(1 << b for b in chance.sample(range(64), chance.randint(0, 4))) for _ in range(150)}
    values |= {chance.getrandbits(64) for _ in range(50)} | {0, 7, (1 << 64) - 1}
    return sorted(v - (1 << 64) if v >> 63 else v for v in values)


def test_five_shared_bytes_hold_a_key():
    assert len(POSTING_KEYS) == 14
    assert all(any(set(k) <= set(shared) for k in POSTING_KEYS) for shared in combinations(range(8), 5))


@pytest.mark.parametrize("long_list", [2000, 5])
def test_links_connect_all_pairs_within_three_bits(spark, long_list):
    values = near_values(4)
    pairs = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    bits = spark.createDataFrame([(v,) for v in values], "bits long")
    links = [(r["a"], r["b"]) for r in near_links(bits, 3, long_list).collect()]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for a, b in links)
    assert groups_of(values, links) == groups_of(values, pairs)


def test_midpoints_need_no_pairs(spark):
    values = near_values(9)
    pairs = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    links = links_by_midpoint(spark.createDataFrame([(v,) for v in values], "bits long")).collect()
    assert groups_of(values, [(r["a"], r["b"]) for r in links]) == groups_of(values, pairs)


def test_components(spark):
    chance = random.Random(2)
    links = [(chance.randint(0, 300), chance.randint(0, 300)) for _ in range(180)] + [(i, i + 1) for i in range(1000, 1060)]
    table = spark.createDataFrame([*links, (5, None), (None, None)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(table, "a", "b").collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == groups_of(linked, links)
    assert connected_components(table.filter("a < 0"), "a", "b").count() == 0


def test_near_duplicates(spark):
    chance = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    base = chance.choices(words, k=600)
    texts = [" ".join(base), " ".join([*base[:-1], "changed"]), " ".join(chance.choices(words, k=600)), "", None, " \t ", "short"]
    docs = spark.createDataFrame([(i + 10, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, bits int")
    prints = {i + 10: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    pairs = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
    found = near_duplicates(docs).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in found} == groups_of(prints, pairs)
    assert near_duplicates(docs.filter("doc_id < 0")).count() == 0
